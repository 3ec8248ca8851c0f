"""Sentiment of watched words in English posts, from the market words around them.

Rising and falling words are counted in a window of tokens around each mention.
All of it runs inside Spark's generated code: windows are array slices.  A
learned translator or scorer plugs in through ``operators.transforms.apply_udf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market words that read as rising (positive) or falling (negative).
POSITIVE_WORDS = ("rise", "rises", "rally", "pump", "moon", "breakout", "up", "buy", "upgrade", "launch", "bull",
                  "gain", "high")
NEGATIVE_WORDS = ("fall", "falls", "dip", "down", "sell", "short", "bear", "risk", "crash", "dump", "drop", "loss")

# Tokens on each side of a mention that count towards its sentiment.
CONTEXT_TOKENS = 5


def _count_in(tokens: Column, words) -> Column:
    return F.size(F.filter(tokens, lambda t: t.isin(*words)))


def mention_sentiment(tokens: Column, position: Column, mentions: Column, entity_mentions: Column) -> list[Column]:
    """Scores of the mention at zero-based ``position`` of ``tokens``:

    * sentiment_score: 0.5 + 0.5 * (pos - neg) / (pos + neg + 1), in (0, 1);
      above 0.5 reads as rising, below as falling;
    * sentiment_magnitude: (pos + neg) / (pos + neg + 1), in [0, 1);
    * salience: the share of the post's watched-word mentions that name this
      entity, in (0, 1].

    pos and neg count rising and falling words among the CONTEXT_TOKENS
    tokens on each side of the mention.
    """
    start = F.greatest(position - F.lit(CONTEXT_TOKENS), F.lit(0)) + 1
    window = F.slice(tokens, start, F.lit(2 * CONTEXT_TOKENS + 1))
    pos = _count_in(window, POSITIVE_WORDS).cast("double")
    neg = _count_in(window, NEGATIVE_WORDS).cast("double")
    return [
        (F.lit(0.5) + F.lit(0.5) * (pos - neg) / (pos + neg + 1)).alias("sentiment_score"),
        ((pos + neg) / (pos + neg + 1)).alias("sentiment_magnitude"),
        (entity_mentions.cast("double") / mentions.cast("double")).alias("salience"),
    ]
