"""Quality rules: word counts, repetition and zstandard compression bands.

Ordinary prose compresses to a fairly narrow share of its size, which depends
on its length.  Text far below that band repeats itself; text far above it is
noise such as encoded or random characters.
"""

from __future__ import annotations

from collections import Counter

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from streamfold.llm.frames import annotate, free_name, unpack

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

# Compressed size / size at level 3: (texts below this many bytes, least, most).  Below 2 KB the most lies just above
# what pieces of English licence texts reach: 0.82, 0.79 and 0.73.
BANDS = (
    (350, 0.25, 0.83),
    (512, 0.25, 0.79),
    (2_048, 0.20, 0.73),
    (8_192, 0.15, 0.72),
    (65_536, 0.12, 0.70),
    (float("inf"), 0.08, 0.70),
)
CHUNK_BYTES = 4_096
MAX_BAD_CHUNK_SHARE = 0.3

FIELDS = StructType(
    [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
    + [StructField(n, DoubleType()) for n in ("ratio", "bad_chunk_share")]
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def in_band(size: int, ratio: float, bands=BANDS) -> bool:
    return next(low <= ratio <= high for below, low, high in bands if size < below)


def measure_text(text: str | None, zstd: zstandard.ZstdCompressor, bands=BANDS) -> tuple:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    ratio = bad = 0.0
    if data:
        ratio = len(zstd.compress(data)) / len(data)
        # A short tail joins the chunk before it, so that each chunk is judged at its usual size.
        starts = range(0, max(1, len(data) - CHUNK_BYTES // 2), CHUNK_BYTES)
        ends = [*starts[1:], len(data)]
        chunks = [data[a:b] for a, b in zip(starts, ends)]
        if len(chunks) > 1:
            bad = sum(not in_band(len(c), len(zstd.compress(c)) / len(c), bands) for c in chunks) / len(chunks)
    kept = not failed and in_band(len(data), ratio, bands) and bad <= MAX_BAD_CHUNK_SHARE
    return (
        len(words),
        len(text) - sum(text.count(c) for c in SPACES),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        kept,
        ratio,
        bad,
    )


def with_quality(docs: DataFrame, into: str, text: str = "text", keep: list[str] | None = None, bands=BANDS) -> DataFrame:
    """Judge each whole text; the result is a struct column ``into``.

    A text is kept if it has enough words, does not mostly repeat its own
    three-word windows, its compression ratio lies in the band for its length,
    and so do most of its fixed chunks.  Null and empty texts have no words and
    are not kept.  Repeated rows are judged alike; other columns, whatever their
    names, are untouched; an empty table gives an empty table.
    """

    def measure(texts: list) -> list[tuple]:
        zstd = zstandard.ZstdCompressor(level=3)
        return [measure_text(t, zstd, bands) for t in texts]

    return annotate(docs, measure, FIELDS, into, text, keep)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose text passes, with their columns unchanged."""
    verdict = free_name(docs, "quality")
    return with_quality(docs, verdict).where(F.col(f"{verdict}.kept")).drop(verdict)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts, compression ratios and the verdict for each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return unpack(with_quality(docs, "quality", keep=["doc_id"]), "quality", "doc_id")
