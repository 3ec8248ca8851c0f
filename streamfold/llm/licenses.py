"""Whole texts that are a known licence, found by the digest of their canonical form.

Copies of one licence differ in case, line breaks, punctuation, the copyright
line and some spellings.  Once these are evened out, equal licences have equal
digests, so one equi-join on the digest names them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.license_texts import license_forms

# A notice that only states who holds the copyright, as opposed to a line that speaks of copyright.  It may go on for
# two lines more, up to a blank one, unless these grant something.
STATEMENT = (
    r"(?:copyright\s*+(?:\(c\)|©|&copy;|:|[0-9<\[{])|copyright [^\n]{1,100}(?:19|20)[0-9]{2}[ .\r]*$|\(c\)|©|all rights reserved)"
)
MORE = r"(?:(?:\n(?![^\n]*(?:permi|redistribut|licen[cs]e))[^\n]*[^\s][^\n]*+){1,2}(?=\n\s*?\n|\s*\z))?"
COPYRIGHT_LINE = rf"(?m)^[\s*#/]*+{STATEMENT}[^\n]*+{MORE}"
# The clause that protects a name has the holder's own in many copies; both in canonical form.
HOLDER = r"neither the name of (?:[^ ]+ ){1,12}?nor the names"
ANY_HOLDER = "neither the name of the copyright holder nor the names"
# Spellings that mean the same in a licence; both sides in canonical form.
EQUIVALENT = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("favour", "favor"),
    ("wilful", "willful"),
    ("per cent", "percent"),
    ("acknowledgement", "acknowledgment"),
    ("https ", "http "),
)


def canonical(text: Column) -> Column:
    """The text in lower case, as words with single spaces between them, without
    copyright notices and holders' names, and with one spelling for words that have several."""
    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]++", " "))
    for word, same in EQUIVALENT:
        out = F.replace(out, F.lit(word), F.lit(same))
    return F.regexp_replace(out, HOLDER, ANY_HOLDER)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licence texts as (license_id, text), one row for each usual form."""
    return spark.createDataFrame(license_forms(), "license_id string, text string")


def with_digest(texts: DataFrame, key: str) -> DataFrame:
    """(key, text_digest); texts without words have no digest."""
    words = texts.select(key, canonical(F.col("text")).alias("words"))
    return words.select(key, F.when(F.col("words") != "", F.sha2("words", 256)).alias("text_digest"))


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Give each document the known licence that its entire text is.

    ``licenses`` holds (license_id, text); of two with the same canonical text
    the first id counts, and those with no words match nothing.  Returns doc_id,
    text_digest (null for null and wordless texts) and license_id (null if the
    text is no known licence), one row for each input row.  Other columns are
    ignored; empty tables on either side are allowed.  The planner broadcasts
    the licences only if they are small.
    """
    known = (
        with_digest(licenses, "license_id")
        .where("text_digest IS NOT NULL")
        .groupBy("text_digest")
        .agg(F.min("license_id").alias("license_id"))
    )
    found = with_digest(docs, "doc_id")
    return found.join(known, "text_digest", "left").select("doc_id", "text_digest", "license_id")
