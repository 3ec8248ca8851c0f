"""Phrases of two to five words that occur together more often than by chance.

All counts come from a weighted graph of the longest phrases.  Its nodes are four
words in a row, and an edge leads to the node that begins one word later; its
weight is how often the five words occur.  A node's own count is the sum of its
edges, plus the times that it ends a piece of text, where no edge goes on; in the
same way three and two words are counted from the nodes that begin with them.  A
node whose whole count passes through one edge lies on an unbranched path: it is
no phrase of its own, but part of the longer one.

Only the frequent part of the graph can hold phrases, so rare words, then rare pairs
and longer rows, end an edge first.  Which are frequent is told to all tasks by
bitmaps of a fixed size, indexed by digest.  A rare row that shares its bit with a
frequent one stays in the graph and is dropped by its own count in the end, so the
bitmaps change the work and never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from streamfold.llm.frames import steps, stored

LEAST = 100
LONGEST = 5
TOP = 2_000
SHARES = 256
# Text that a task holds until it cuts off a block, and the bits of each bitmap.
HELD_BYTES = 8_000_000
BITS = 1 << 26
# The part of a digest that rare rows are told apart by; fewer bits make less to shuffle.
DIGEST = np.uint64((1 << 40) - 1)
UNKNOWN_LANG = "und"

# What each byte is: part of a word, space, or the end of a piece.
WORD, SPACE, END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\v\f\r")] = END
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# A block is text of one language: its different words, how often each occurs, and the number of the word at each
# place, -1 where a piece ends.
BLOCKS = StructType(
    [StructField("lang", StringType()), StructField("words", ArrayType(StringType()))]
    + [StructField("counts", ArrayType(LongType())), StructField("line", BinaryType())]
)


def numbered(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The different words of some texts, and the line of their numbers with -1 after each piece."""
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    kinds = KINDS[data]
    word = kinds == WORD
    edges = np.flatnonzero(np.diff(word, prepend=False))
    if not len(edges):
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    # Words and gaps take turns; the last gap reaches to the end.
    both = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    coded = both.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int64)
    piece = np.cumsum(kinds == END)[edges[::2]]
    last = np.flatnonzero(np.diff(piece, append=-1))
    return coded.dictionary.cast(pa.string()), np.insert(ids, last + 1, -1)


def text_blocks(docs: DataFrame) -> DataFrame:
    """The texts in blocks of one language each."""

    def block(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        words, line = numbered(texts)
        if len(words):
            counts = pa.array(np.bincount(line[line >= 0], minlength=len(words)), pa.int64())
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (words, counts)]
            # The number of places comes first, since unpacking needs it.
            packed = len(line).to_bytes(8, "little") + pa.compress(line.astype("<i4").tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang]), *lists, pa.array([packed], pa.binary())], names=BLOCKS.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size: Counter[str] = Counter()
        for batch in batches:
            for part in steps(batch, 1):
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    held.setdefault(lang, []).append(text.encode())
                    size[lang] += len(text)
                while size.total() > HELD_BYTES:
                    lang = max(size, key=size.get)
                    del size[lang]
                    yield from block(lang, held.pop(lang))
        for lang, texts in held.items():
            yield from block(lang, texts)

    texts = docs.where("text IS NOT NULL").select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), "text")
    return stored(texts.mapInArrow(cut, BLOCKS), "phrase-blocks")


def opened(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Language, words, their digests and the line of each block."""
    for batch in blocks:
        for i in range(len(batch)):
            lang, words, line = batch.column("lang")[i].as_py(), batch.column("words")[i].values, batch.column("line")[i].as_py()
            seed = xxhash.xxh64_intdigest(lang, 42)
            digests = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))
            line = np.frombuffer(pa.decompress(line[8:], 4 * int.from_bytes(line[:8], "little"), "zstd"), "<i4")
            yield lang, words, digests, line.astype(np.int64)


def bitmap(digests: DataFrame, digest: Column) -> np.ndarray:
    """A bit for each digest's last places; the bitmap has ``BITS`` bits, however many digests there are."""
    bit = digest.bitwiseAND(F.lit(BITS - 1)) + 1
    parts = digests.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(BITS // 8, np.uint8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def marked(bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    at = digests & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


COUNTS = StructType([StructField("digest", LongType()), StructField("n", LongType())])
EDGES = StructType([StructField("lang", StringType()), StructField("words", ArrayType(StringType())), StructField("n", LongType())])


def rows_from(digests: np.ndarray, line: np.ndarray, known: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each place the digest of the row of words that begins there, and whether it may be frequent.

    There is one pair for each length from one word on: ``known`` has the bitmaps
    of frequent rows by length, and rows one word longer than the last of them may
    be frequent if they begin and end with a frequent row.
    """
    word = np.r_[digests, np.uint64(0)][line]
    row, fine = word, (line >= 0) & marked(known[0], word)
    found = [(row, fine)]
    for k in range(1, len(known) + 1):
        row = row * np.uint64(0x9E3779B97F4A7C15) + np.r_[word[k:], np.zeros(k, np.uint64)][: len(word)]
        fine = fine & np.r_[fine[1:], False]
        if k < len(known):
            fine &= marked(known[k], row)
        found.append((row, fine))
    return found


def frequent_rows(blocks: DataFrame, known: list[np.ndarray], least: int) -> np.ndarray:
    """The bitmap of rows that are one word longer than the last known ones and occur ``least`` times or more."""
    shared = blocks.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, digests, line in opened(batches):
            row, fine = rows_from(digests, line, shared.value)[-1]
            row, counts = np.unique(row[fine] & DIGEST, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(row.view(np.int64)), pa.array(counts, pa.int64())], names=COUNTS.names)

    rows = blocks.mapInArrow(run, COUNTS).groupBy("digest").agg(F.sum("n").alias("n"))
    return bitmap(rows.where(F.col("n") >= least), F.col("digest"))


def edges_of(lang: str, words: pa.Array, line: np.ndarray, width: np.ndarray) -> pa.RecordBatch:
    """How often each row of words occurs in a block; ``width`` tells how many begin at each place."""
    row = np.flatnonzero(width > 1)
    width = width[row]
    # A number stands for all words that came before, so rows are compared exactly.
    group = line[row]
    for k in range(1, LONGEST):
        after = np.where(width > k, line[(row + k) % len(line)], len(words))
        group = np.unique(group * (len(words) + 1) + after, return_inverse=True)[1]
    _, first, counts = np.unique(group, return_index=True, return_counts=True)
    row, width = row[first], width[first]
    ends = np.cumsum(width)
    flat = line[np.repeat(row - (ends - width), width) + np.arange(ends[-1] if len(ends) else 0)]
    phrases = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), words.take(pa.array(flat)))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(row), pa.string()), phrases, pa.array(counts, pa.int64())], names=EDGES.names)


def graph_edges(blocks: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """(lang, words, n): the edges of the graph's frequent part."""
    shared = blocks.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, digests, line in opened(batches):
            yield edges_of(lang, words, line, np.sum([fine for _, fine in rows_from(digests, line, shared.value)], axis=0))

    return blocks.mapInArrow(run, EDGES).groupBy("lang", "words").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of each phrase of up to ``LONGEST`` words found ``least`` times or more; (lang, total) words."""
    blocks = text_blocks(docs)
    totals = blocks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    totals = stored(totals.groupBy("lang").agg(F.sum("n").alias("total")), "word-totals")
    terms = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("t"))
    words = terms.groupBy("lang", F.col("t.words").alias("phrase")).agg(F.sum("t.counts").alias("n"))
    words = stored(words.where(F.col("n") >= least), "frequent-words")
    known = [bitmap(words, F.xxhash64("lang", "phrase"))]
    while len(known) < LONGEST - 1:
        known.append(frequent_rows(blocks, known, least))
    edges = graph_edges(blocks, known)
    # Each edge adds its weight to everything that it begins with.
    begins = F.transform(F.sequence(F.lit(2), F.size("words")), lambda k: F.array_join(F.slice("words", 1, k), " "))
    counts = edges.select("lang", F.explode(begins).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(words.unionByName(counts.where(F.col("n") >= least)), "phrases"), totals


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase occurs ``a`` >= ``least`` times within pieces of text, which end at
    punctuation and line breaks.  Its score is floor(1000 * a * n / (l * r)): how
    much oftener it occurs than its two parts, found ``l`` and ``r`` times among
    ``n`` words, would meet by chance.  The cut with the lowest score counts, at
    ties the first.  A phrase that never occurs outside a longer one is left out.
    Ties in score go to the more frequent phrase, then to the first in UTF-8 order.

    Null texts are empty; a null ``lang`` is "und".  Repeated rows count as often
    as they occur, other columns are ignored, an empty table gives an empty table.
    Counts are exact up to 10**15 for a phrase and 10**17 for all words.
    """
    counts, totals = phrase_counts(docs, least)
    parts = F.split("phrase", " ", -1)
    size = F.size("parts")
    phrases = counts.withColumn("parts", parts).where(size > 1)
    # The parts of a phrase that lack its first or its last word have the same count if they only occur in it.
    shorter = F.array(F.slice("parts", F.lit(1), size - 1), F.slice("parts", F.lit(2), size - 1))
    inner = phrases.where(size > 2).select("lang", F.explode(F.transform(shorter, lambda p: F.array_join(p, " "))).alias("phrase"), "n").distinct()
    phrases = phrases.join(inner, ["lang", "phrase", "n"], "left_anti")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "parts", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("parts", F.col("k") + 1, size), " ").alias("rest"))
    left, right = (counts.select("lang", F.col("phrase").alias(p), F.col("n").alias(c)) for p, c in (("first", "l"), ("rest", "r")))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals.withColumnRenamed("total", "n"), "lang")
    score = F.expr("(1000 * CAST(a AS decimal(15,0)) * CAST(n AS decimal(17,0))) div (CAST(l AS decimal(17,0)) * CAST(r AS decimal(17,0)))")
    least_cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    found = cuts.groupBy("lang", "phrase", "a", "n").agg(least_cut).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # Ranked within shares of a language first, so the last ranking sees at most SHARES * top of its phrases.
    order, share = [F.desc("score"), F.desc("a"), "phrase"], F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    for groups in (["lang", share], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
