"""Benchmark decontamination: benchmark passages inside training documents.

Each shard of documents gets an FM-index over its words.  All test phrases are
searched in it together, backwards, with ranks from a wavelet tree; occurrences
are located by walking to the nearest sampled suffix position.  The spans that
phrases cover in a document are then merged, and can be cut out.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from streamfold.llm.frames import annotate, free_name

WINDOW_WORDS = 10
# Test items are searched in blocks of about this much text, so the phrases that a task holds stay few.
BLOCK_BYTES = 16_000_000
SAMPLE_EVERY = 8

# Words are runs of figures, letters and everything beyond ASCII; A to Z count as a to z.
WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
TO_WORDS = bytes(b if b in WORD_BYTES else 0x20 for b in bytes(range(256)).lower())
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


class Wavelets:
    """Ranks over a sequence of small integers, one level of bits at a time."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.bits = range(max(1, int(top).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            is_one = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.r_[0, np.cumsum(is_one, dtype=np.int32)])
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        start = np.zeros_like(end)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def at(self, i: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(i)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[i + 1] > ones[i]
            symbol = symbol * 2 + one
            i = np.where(one, zeros + ones[i], i - ones[i])
        return symbol


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of strings that each end with a zero.

    Zeros count as different from each other, in the order of their places, so
    no comparison goes on past the end of a string.
    """
    stops = text == 0
    rank = np.where(stops, np.cumsum(stops) - 1, text.astype(np.int64) + stops.sum())
    width, n = 1, len(text)
    while True:
        after = rank[np.minimum(np.arange(n) + width, n - 1)]
        order = np.argsort(rank * (rank.max() + 1) + after, kind="stable")
        a, b = rank[order], after[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.r_[0, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        if new[order[-1]] == n - 1:
            return order
        rank, width = new, width * 2


class FMIndex:
    """Finds phrases in strings of symbols from 1 on; each string ends with a zero."""

    def __init__(self, text: np.ndarray, top: int):
        order = suffix_order(text)
        self.before = Wavelets(text[order - 1], top)
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=top + 1))]
        # Walking back never has to leave a string, as its first position is sampled.
        starts = np.r_[True, text[:-1] == 0]
        sampled = (np.arange(len(text)) % SAMPLE_EVERY == 0) | starts
        self.place = np.where(sampled[order], order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix rows [first, last) that start with each phrase."""
        first = np.zeros(len(phrases), np.int64)
        last = np.full(len(phrases), len(self.place), np.int64)
        for at in range(phrases.shape[1] - 1, -1, -1):
            on = np.flatnonzero((lengths > at) & (first < last))
            symbol = phrases[on, at]
            first[on] = self.first[symbol] + self.before.rank(symbol, first[on])
            last[on] = self.first[symbol] + self.before.rank(symbol, last[on])
        return first, np.maximum(first, last)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix row."""
        found, steps = self.place[rows], np.zeros(len(rows), np.int64)
        while len(lost := np.flatnonzero(found < 0)):
            symbol = self.before.at(rows[lost])
            rows = rows.copy()
            rows[lost] = self.first[symbol] + self.before.rank(symbol, rows[lost])
            steps[lost] += 1
            found[lost] = self.place[rows[lost]]
        return found + steps


class Phrases:
    """The windows of the test items: distinct phrases over the items' own vocabulary."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + window]), set()).add(item)
        self.owners = [*owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.ids = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.ids, owners):
            row[: len(phrase)] = phrase

    def find(self, docs: list[list[bytes]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each document the (first word, end word) and phrase number of every occurrence."""
        none = (np.zeros((0, 2), np.int64), np.zeros(0, np.int64))
        if not self.owners:
            return [none] * len(docs)
        # Words that no item uses end a string, and so do documents.
        sizes = np.array([len(d) + 1 for d in docs])
        symbols = np.zeros(sizes.sum(), np.int64)
        at = 0
        for doc in docs:
            symbols[at : at + len(doc)] = np.fromiter(map(self.vocabulary.get, doc, repeat(0)), np.int64, len(doc))
            at += len(doc) + 1
        # A string that is shorter than every phrase holds none and is left out of the index.
        known = np.r_[False, symbols > 0]
        edges = np.flatnonzero(known[1:] != known[:-1])
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.lengths.min()
        starts, ends = starts[long], ends[long] + 1
        if not len(starts):
            return [none] * len(docs)
        length = ends - starts
        origin = np.repeat(starts - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
        index = FMIndex(symbols[origin], len(self.vocabulary))
        first, last = index.search(self.ids, self.lengths)
        hits = last - first
        phrase = np.repeat(np.arange(len(hits)), hits)
        rows = np.arange(hits.sum()) + np.repeat(first - np.r_[0, np.cumsum(hits)[:-1]], hits)
        place = origin[index.locate(rows)]
        order = np.argsort(place, kind="stable")
        place, phrase = place[order], phrase[order]
        doc_start = np.r_[0, np.cumsum(sizes)]
        cuts = np.searchsorted(place, doc_start)
        return [
            (np.stack([place[a:b] - s, place[a:b] - s + self.lengths[phrase[a:b]]], axis=1), phrase[a:b])
            for a, b, s in zip(cuts, cuts[1:], doc_start)
        ]


def merged_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Sorted (start, end) with overlapping and touching ones joined."""
    if not len(spans):
        return []
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return [*zip(spans[new, 0].tolist(), reach[np.r_[np.flatnonzero(new)[1:] - 1, len(spans) - 1]].tolist())]


SPAN = StructType([StructField(n, LongType()) for n in ("first_word", "end_word", "start", "end")])
FIELDS = StructType(
    [StructField("n_words", LongType()), StructField("spans", ArrayType(SPAN)), StructField("items", ArrayType(LongType()))]
)


def with_matches(docs: DataFrame, items: DataFrame, into: str, window: int = WINDOW_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Find the test items' phrases in each whole text; the result is a struct column ``into``.

    A phrase is ``window`` consecutive words of an item, or all of a shorter
    one.  ``into`` holds n_words, ``spans`` (the words that phrases cover, as
    word numbers and as code points, merged and sorted) and ``items`` (the
    item_ids with a phrase in the text).  An item without an id is searched but
    not named.  Null and wordless texts and items match nothing; repeated rows
    count alike; other columns are untouched; either table may be empty.

    The items are read to the driver in blocks of bounded size and searched
    block by block, each against all documents.
    """
    slim = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    out, parts = docs, []
    kept = docs.columns if keep is None else keep
    for block in range(blocks):
        rows = slim.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([tuple(r) for r in rows], window)

        def measure(texts: list, phrases: Phrases = phrases) -> list[tuple]:
            found = []
            docs = [words_of(t) for t in texts]
            for text, words, (spans, phrase) in zip(texts, docs, phrases.find(docs)):
                merged, items = merged_spans(spans), set()
                for p in set(phrase.tolist()):
                    items |= phrases.owners[p]
                places = [m.span() for m in WORD.finditer(text)] if merged else []
                found.append((
                    len(words),
                    [{"first_word": a, "end_word": b, "start": places[a][0], "end": places[b - 1][1]} for a, b in merged],
                    sorted(i for i in items if i is not None),
                ))
            return found

        parts.append(free_name(out, f"{into}_{block}"))
        last = block == blocks - 1
        out = annotate(out, measure, FIELDS, parts[-1], keep=[*kept, *parts[:-1]] if last else None)
    found = F.struct(
        F.col(f"{parts[0]}.n_words").alias("n_words"),
        F.array_sort(F.flatten(F.array(*(f"{p}.spans" for p in parts)))).alias("spans"),
        F.array_distinct(F.flatten(F.array(*(f"{p}.items" for p in parts)))).alias("items"),
    )
    return out.withColumn(into, found).drop(*parts)


def covered(spans: Column) -> Column:
    """How many words the spans cover; those of different blocks may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end_word"]).alias("end"),
        (acc["n"] + F.greatest(F.lit(0).cast("long"), s["end_word"] - F.greatest(acc["end"], s["first_word"]))).alias("n"),
    )
    return F.aggregate(spans, start, step, lambda acc: acc["n"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the characters of the sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("kept"))
    piece = lambda a, b: F.substring(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    step = lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["kept"], piece(acc["at"], s["start"])).alias("kept")
    )
    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["kept"], piece(acc["at"], F.char_length(text).cast("long"))))


def remove_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The same rows and columns, with the passages of test items cut out of ``text``."""
    found = free_name(docs, "matches")
    text = F.when(F.size(f"{found}.spans") > 0, without_spans(F.col("text"), F.col(f"{found}.spans"))).otherwise(F.col("text"))
    return with_matches(docs, items, found, window).withColumn("text", text).drop(found)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the words covered by benchmark passages and the items they come from."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = with_matches(docs, items, "found", keep=["doc_id"])
    names = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select("doc_id", "found.n_words", covered(F.col("found.spans")).alias("n_hit"), names.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
