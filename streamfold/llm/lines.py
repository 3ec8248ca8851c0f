"""Lines that many documents share, such as menus and notices, dropped but for their last document.

Each line is known by a 128-bit digest of its key: the line without white space
at its ends, in lower case.  The digests are sorted over the whole cluster, each
with its documents from the largest id down, and streamed: the first document of
a digest keeps its line, the others lose it.  Ranges are cut by digest, document
and line, so a line that every document has is spread over many tasks; the few
digests at the ends of a range are settled afterwards.

What leaves the sort is one compressed bitmap for each document that loses
lines, not its text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from streamfold.llm.frames import steps, stored

MIN_CHARS = 20
MIN_DOCS = 3
SPACE = " \t\n\v\f\r"
ENDS = ("high", "low")

LINES = StructType([StructField(n, LongType()) for n in (*ENDS, "doc_id")] + [StructField("line", IntegerType())])


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(high, low, doc_id, line): the digest of each line that is long enough, and where it stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, 1):
                lines = pc.split_pattern(part.column(1).cast(pa.large_string()), "\n")
                n = pc.fill_null(pc.list_value_length(lines), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=SPACE))
                long = pc.greater_equal(pc.utf8_length(keys), min_chars)
                at = np.flatnonzero(long.to_numpy(zero_copy_only=False))
                digests = b"".join(xxhash.xxh3_128_digest(k) for k in keys.filter(long).to_pylist())
                high, low = np.frombuffer(digests, ">i8").astype(np.int64).reshape(-1, 2).T
                doc = np.repeat(part.column(0).to_numpy(zero_copy_only=False), n)[at]
                line = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))[at].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (high, low, doc, line)], names=LINES.names)

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, LINES)


def later_lines(rows: Iterator[tuple], min_docs: int) -> Iterator[tuple]:
    """Stream one range of sorted (high, low, doc, line), documents from the largest id down.

    Yields (None, None, doc, line) for each line that goes.  A digest that the
    ranges before or after may share is left open: its lines come out with the
    digest.  Where a document is told only to be counted, the line is None.
    """
    key, opened, docs, held = None, True, [], []
    for high, low, doc, line in rows:
        if (high, low) != key:
            # The first digest may have begun in the range before.
            opened = key is None
            key, docs, held = (high, low), [], []
        if opened:
            yield high, low, doc, line
            continue
        if len(docs) < min_docs and (not docs or docs[-1] != doc):
            docs.append(doc)
            if len(docs) == min_docs:
                yield from ((None, None, *h) for h in held)
                held = []
        if doc != docs[0]:
            if len(docs) < min_docs:
                held.append((doc, line))
            else:
                yield None, None, doc, line
    if not opened:
        yield from ((*key, doc, None) for doc in docs)
        yield from ((*key, *h) for h in held)


def dropped_lines(keys: DataFrame, min_docs: int) -> DataFrame:
    """(doc_id, line) of the lines that go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out = []
        for row in later_lines(rows, min_docs):
            out.append(row)
            if len(out) == 50_000:
                yield packed(out)
                out = []
        if out:
            yield packed(out)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=LINES.names)

    order = ["high", "low", F.desc("doc_id"), "line"]
    found = stored(keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, LINES), "later-lines")
    left_open = found.where("high IS NOT NULL")
    spread = left_open.select(*ENDS, "doc_id").distinct().groupBy(*ENDS).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
    # At most two digests for each range, so they fit into every task, while one of them may have most of the lines.
    spread = F.broadcast(spread.where(F.col("docs") >= min_docs))
    settled = left_open.where("line IS NOT NULL").join(spread, list(ENDS)).where("doc_id < last")
    return found.where("high IS NULL").select("doc_id", "line").unionByName(settled.select("doc_id", "line"))


def pack_bits(gone: np.ndarray) -> bytes:
    """The lines up to the last dropped one as compressed bits, 1 for each that stays; the last byte is filled with ones."""
    keep = np.ones(int(gone.max()) // 8 * 8 + 8, bool)
    keep[gone] = False
    return zlib.compress(np.packbits(keep, bitorder="little").tobytes())


def kept_mask(bitmap: bytes | None, n: int) -> np.ndarray:
    """Which of a document's ``n`` lines stay; those beyond the bitmap do."""
    keep = np.ones(n, bool)
    if bitmap:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")[:n]
        keep[: len(bits)] = bits
    return keep


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, keep): a compressed bitmap for each document that loses lines.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents have stays only in the one with the largest doc_id, there as often
    as it occurs.  Documents without a row keep all lines.  Null and empty texts
    have no line that counts.  Rows with equal doc_ids are one document and
    should hold the same text; rows without a doc_id neither lose nor cause
    anything.  Other columns are ignored; an empty table gives an empty table.
    """
    keys = stored(line_keys(docs, min_chars), "line-keys")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [pack_bits(lines.values.to_numpy()) for lines in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], names=["doc_id", "keep"])

    lines = dropped_lines(keys, min_docs).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    return lines.mapInArrow(run, StructType([StructField("doc_id", LongType()), StructField("keep", BinaryType())]))


KEPT = StructType(
    [StructField("doc_id", LongType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    + [StructField("kept_sha256", StringType()), StructField("keep", BinaryType()), StructField("text", StringType())]
)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Each document without the lines that ``keep_bitmaps`` drops.

    Returns doc_id (long), n_lines (before), n_dropped, kept_sha256 (of the lines
    that stay, joined by line feeds), keep (the bitmap, null if all lines stay)
    and text.  A null text is one empty line; each repeated row is returned.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, 1):
                rows = []
                for doc, text, keep in zip(*(c.to_pylist() for c in part.columns)):
                    lines = (text or "").split("\n")
                    mask = kept_mask(keep, len(lines))
                    text = "\n".join(line for line, k in zip(lines, mask) if k) if keep else text or ""
                    rows.append((doc, len(lines), int((~mask).sum()), hashlib.sha256(text.encode()).hexdigest(), keep, text))
                types = [pa.int64()] * 3 + [pa.string(), pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=KEPT.names)

    bitmaps = keep_bitmaps(docs, min_chars, min_docs)
    return texts.join(bitmaps, "doc_id", "left").select("doc_id", "text", "keep").mapInArrow(run, KEPT)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because a later one has them, and a digest of the rest."""
    return drop_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text")
