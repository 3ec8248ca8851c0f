"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but the
last return the columns of ``documents``; the last places the texts that are
left in token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm import contamination, packing, pii, quality, simhash
from streamfold.llm.frames import stored


def with_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with a text that has changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the word, repetition and compression rules."""
    return quality.keep_good(docs)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents, with passages of the benchmark cut out."""
    return with_length(contamination.remove_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents, with personal data replaced by its kind."""
    return with_length(pii.redact(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' places in sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", first_of_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents, each starting from the stored result of the one before."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
