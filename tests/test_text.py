"""Tokenizer and watched-word extraction of the post pipeline."""

import json

from streamfold.plans.posts import entity_sentiment
from streamfold.functions import records as R
from tests.logs import log


def post(i, lang, retweet, text):
    return json.dumps({"CreatedAt": 1704067200000 + i, "Id": i, "Text": text, "Lang": lang, "Retweet": retweet})


# Made-up posts exercising case, hashtags, punctuation, newlines and language rules.
CASES = [
    ("en", False, "#BITCOIN or Ethereum today", ["bitcoin", "ethereum"]),
    ("en", True, "bitcoin again", []),
    ("en", False, "RT bitcoin bitcoin", ["bitcoin", "bitcoin"]),
    ("en", False, "bitcoin. ethereum!", []),
    ("en", False, "bit#coin", ["bitcoin"]),
    ("en", False, "bitcoin\nethereum", []),
    ("fr", False, "ethereum monte", ["ethereum"]),
    ("EN", False, "bitcoin", ["bitcoin"]),
    ("en", False, "two  spaces bitcoin", ["bitcoin"]),
]


def test_entities_follow_the_tokenizer_rules(spark):
    records = [(None, post(i, lang, rt, text), 0, i, 0) for i, (lang, rt, text, _) in enumerate(CASES)]
    posts = R.decode_posts(log(spark, "tweets", records))
    got = {}
    for r in entity_sentiment(posts).collect():
        got.setdefault(r.id, []).append((r.position, r.entity, r.text))
        assert 0 <= r.sentiment_score < 1 and 0 <= r.sentiment_magnitude < 1 and 0 <= r.salience < 1
    for i, (lang, _, text, expected) in enumerate(CASES):
        rows = sorted(got.get(i, []))
        assert [e for _, e, _ in rows] == expected, text
        prefixed = lang != "en"
        for pos, _, out_text in rows:
            assert out_text == ("Translated: " + text if prefixed else text)
    # Positions count the prefix token and empty tokens.
    assert sorted(got[6]) == [(1, "ethereum", "Translated: ethereum monte")]
    assert sorted(got[8]) == [(3, "bitcoin", "two  spaces bitcoin")]


def test_scores_are_repeatable(spark):
    records = [(None, post(1, "en", False, "bitcoin"), 0, 0, 0)]
    posts = R.decode_posts(log(spark, "tweets", records))
    a = entity_sentiment(posts).collect()
    b = entity_sentiment(posts).collect()
    assert a == b
