"""Mentions of watched coins in posts, by name or ticker and in several scripts."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.transforms import filter_not
from streamfold.plans import inputs

# The names of each asset, in lower case.
ASSETS = {
    "bitcoin": ("bitcoin", "btc", "비트코인", "ビットコイン"),
    "ethereum": ("ethereum", "eth", "이더리움", "イーサリアム"),
}
# Letters, marks and decimal digits of any script.
WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def words_of(text: str) -> list[str]:
    """Words in Unicode form NFKC and lower case, so that full-width and accented letters compare as one expects."""
    return WORD.findall(unicodedata.normalize("NFKC", text.replace("#", "")).lower())


def asset_words(text: Column, assets: Mapping[str, tuple[str, ...]]) -> Column:
    """An array of (position, asset, word) for the words that name an asset; Arrow batches of texts go to Python."""
    by_name = {name: asset for asset, names in assets.items() for name in names}

    @F.pandas_udf("array<struct<position:int,asset:string,word:string>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"position": i, "asset": by_name[w], "word": w} for i, w in enumerate(words_of(t or "")) if w in by_name])

    return find(text)


def asset_mentions(posts: DataFrame, assets: Mapping[str, tuple[str, ...]] = ASSETS) -> DataFrame:
    """One row for each word of a post, retweets left out, that names an asset; a record delivered twice counts once."""
    found = filter_not(posts, F.col("retweet")).select("partition", "offset", "id", "created_at", F.explode(asset_words(F.col("text"), assets)).alias("m"))
    return found.select("partition", "offset", "id", "created_at", "m.*").dropDuplicates(["partition", "offset", "position"])


def post_asset_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asset_mentions(inputs.posts(spark, tables_dir))
