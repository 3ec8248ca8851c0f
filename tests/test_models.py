"""Sentiment from market words, on made-up posts."""

import json

from streamfold.functions import records as R
from streamfold.plans.posts import model_entity_sentiment
from tests.logs import log


def post(i, lang, text):
    return json.dumps({"CreatedAt": 0, "Id": i, "Text": text, "Lang": lang, "Retweet": False})


def test_sentiment_follows_market_words_near_the_mention(spark):
    # Made-up posts: one rising, one falling, one neutral, one in another language.
    texts = [("en", "bitcoin rally pump moon"), ("en", "ethereum crash dump sell"),
             ("en", "bitcoin is a coin"), ("ko", "bitcoin 상승"), ("en", "ethereum bitcoin")]
    posts = R.decode_posts(log(spark, "tweets", [(None, post(i, l, t), 0, i, 0) for i, (l, t) in enumerate(texts)]))
    rows = {(r.id, r.entity): r for r in model_entity_sentiment(posts).collect()}
    assert rows[(0, "bitcoin")].sentiment_score > 0.5
    assert rows[(1, "ethereum")].sentiment_score < 0.5
    assert rows[(2, "bitcoin")].sentiment_score == 0.5 and rows[(2, "bitcoin")].sentiment_magnitude == 0.0
    assert (3, "bitcoin") not in rows and rows[(4, "ethereum")].salience == 0.5
    for r in rows.values():
        assert 0 <= r.sentiment_score < 1 and 0 <= r.sentiment_magnitude < 1 and 0 < r.salience <= 1
