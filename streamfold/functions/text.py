"""Text helpers of the post pipeline, all JVM-side Column expressions.

Translation and sentiment are placeholders: ``translate_text`` only marks the
text, and ``placeholder_score`` gives a repeatable number in [0, 1) derived
from a hash, so retries and replays produce the same rows.  A real model can
be plugged in with ``streamfold.operators.transforms.apply_udf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default watched words and the translation mark of the post pipeline.
DEFAULT_WATCHLIST = ("bitcoin", "ethereum")
TRANSLATED_PREFIX = "Translated: "
ENGLISH = "en"

# Names of the three placeholder scores, in output order.
SCORE_NAMES = ("sentiment_score", "sentiment_magnitude", "salience")


def is_english(lang: Column) -> Column:
    """Only exactly 'en' is English ('EN', 'en-US' and '' are not)."""
    return F.coalesce(lang == F.lit(ENGLISH), F.lit(False))


def translate_text(text: Column, prefix: str = TRANSLATED_PREFIX) -> Column:
    """Placeholder translation: prepend the mark."""
    return F.concat(F.lit(prefix), text)


def translated_unless_english(text: Column, lang: Column, prefix: str = TRANSLATED_PREFIX) -> Column:
    return F.when(is_english(lang), text).otherwise(translate_text(text, prefix))


def tokenize(text: Column) -> Column:
    """Lower-case, remove every '#', split at each single space (empty tokens kept)."""
    return F.split(F.replace(F.lower(text), F.lit("#"), F.lit("")), " ", -1)


def indexed_matches(tokens: Column, watchlist=DEFAULT_WATCHLIST) -> Column:
    """Array of struct(position, entity) for tokens equal to a watched word, repeats kept.

    Positions are zero-based indexes in the full token array; tokens are
    filtered inside the array so unmatched tokens never become rows.
    """
    words = [F.lit(w) for w in watchlist]
    pairs = F.transform(tokens, lambda t, i: F.struct(i.alias("position"), t.alias("entity")))
    return F.filter(pairs, lambda s: s["entity"].isin(*words))


def placeholder_score(post_id: Column, position: Column, name: str) -> Column:
    """A repeatable uniform number in [0, 1) from md5(id:position:name)."""
    h = F.md5(F.concat_ws(":", post_id.cast("string"), position.cast("string"), F.lit(name)))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
