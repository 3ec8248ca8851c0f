"""Best-fit packing: documents into as few fixed-length token sequences as possible.

Bins are completed one at a time around the largest document left.  Only
fillings that no other filling dominates are tried, in order of the space they
waste, and a branch is cut once its waste proves that it cannot beat the best
packing found so far.

There are at most as many different lengths as a sequence has tokens, so the
search runs over counts of lengths, whatever the number of documents.  Its
result is a list of fillings and how often each is used; documents then find
their places by their rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from streamfold.llm.frames import annotate, stored

CAPACITY = 1024
END_ID = 2
# Bounds of the search: fillings tried around one document, and steps over all.
MAX_FILLINGS = 8
MAX_STEPS = 2_000
# Pieces of one length are ranked in at least this many groups, and in one more for every so many
# pieces, so that no length is ranked by one task and no group grows with the corpus.
RANK_GROUPS = 64
GROUP_PIECES = 1_000_000

# How byte-level BPE splits a text before it merges anything.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
MAX_CACHED = 400_000
MAX_CACHED_CHARS = 40
# A space inside or at the end of a longer run of white space may belong to one token with its neighbours.
RUN_OF_SPACE = re.compile(r"\s (?:\s|\Z)")


class CachedEncoder:
    """Token ids as little-endian unsigned 32-bit bytes.

    Byte-level BPE always splits a text before a space that follows and precedes
    other characters, so what lies between spaces can be encoded on its own,
    once for each distinct word.  Texts with two spaces in a row, with a space
    amid other white space, or with the end-of-text string, which has an id of
    its own, are encoded whole.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if "  " in text or END_OF_TEXT in text or RUN_OF_SPACE.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        known = self.known
        ids = [known.get(w) for w in words]
        if None in ids:
            for i, word in enumerate(words):
                if ids[i] is None:
                    ids[i] = known.get(word) or self.whole(" " + word)
                    if len(known) < MAX_CACHED and len(word) <= MAX_CACHED_CHARS:
                        known[word] = ids[i]
        return self.whole(first) + b"".join(ids)

    def whole(self, text: str) -> bytes:
        return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece: full ones, and before them the shorter rest."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((s, capacity) for s in range(first, n_tokens, capacity))]


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode whole documents, end each with the end id, and cut those that are too long."""
    piece = StructType(
        [StructField("piece", IntegerType())] + [StructField(n, LongType()) for n in ("start", "length", "ids_crc32")]
    )
    fields = StructType([StructField("pieces", ArrayType(piece))])
    end = np.array([END_ID], "<u4").tobytes()
    encoders: list[CachedEncoder] = []

    def measure(texts: list) -> list[tuple]:
        if not encoders:
            encoders.append(CachedEncoder(ranks_file))
        rows = []
        for text in texts:
            ids = encoders[0].encode(text or "") + end
            spans = cut(len(ids) // 4, capacity)
            rows.append(([{"piece": i, "start": s, "length": n, "ids_crc32": zlib.crc32(ids[4 * s : 4 * (s + n)])} for i, (s, n) in enumerate(spans)],))
        return rows

    return annotate(docs, measure, fields, "tokens", keep=["doc_id"]).select("doc_id", F.inline("tokens.pieces"))


def fillings(counts: dict[int, int], largest: int, capacity: int, limit: int = MAX_FILLINGS) -> list[tuple[int, ...]]:
    """Ways to fill up a bin that holds ``largest``, least waste first, none dominated.

    A filling is dominated if one of its lengths could be swapped for a longer
    one that is still free and fits: then the other is at least as good.
    """
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    best: list[tuple[int, tuple[int, ...]]] = []
    budget = [2_000]

    def extend(room: int, at: int, chosen: tuple[int, ...]) -> None:
        if budget[0] <= 0 or (len(best) >= limit and best[-1][0] == 0):
            return
        budget[0] -= 1
        used = False
        for i in range(at, len(lengths)):
            n = lengths[i]
            if n <= room and chosen.count(n) + (n == largest) < counts[n]:
                used = True
                extend(room - n, i, (*chosen, n))
                if budget[0] <= 0 or (len(best) >= limit and best[-1][0] == 0):
                    return
        if not used and not dominated(room, chosen):
            best.append((room, chosen))
            best.sort(key=lambda f: f[0])
            del best[limit:]

    def dominated(room: int, chosen: tuple[int, ...]) -> bool:
        for n in set(chosen):
            i = np.searchsorted(ascending, n, side="right")
            j = np.searchsorted(ascending, n + room, side="right")
            if any(chosen.count(m) + (m == largest) < counts[m] for m in ascending[i:j].tolist()):
                return True
        return False

    ascending = np.array(lengths[::-1])
    extend(capacity - largest, 0, ())
    return [f for _, f in best] or [()]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts of lengths: the first packing to beat."""
    left = {n: c for n, c in counts.items() if c}
    out = []
    while left:
        largest = max(left)
        bin_, room = [largest], capacity - largest
        need = {largest: 1}
        while fit := max((n for n in left if n <= room and need.get(n, 0) < left[n]), default=0):
            need[fit] = need.get(fit, 0) + 1
            bin_.append(fit)
            room -= fit
        times = min(left[n] // k for n, k in need.items())
        out.append((tuple(bin_), times))
        for n, k in need.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return out


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY, max_steps: int = MAX_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often each is used, for as few bins as the search finds.

    Bin completion by branch and bound: the bin of the largest length left is
    filled in each undominated way, and a filling is used as often as the counts
    allow.  No packing needs fewer bins than the total length fills, so the
    waste that a packing may have is known: a branch that has wasted more than
    would let it beat the best packing is cut.  The search ends once the bound
    is met or after ``max_steps``, with the best packing found.
    """
    total = sum(n * c for n, c in counts.items())
    bound = -(-total // capacity)
    best = best_fit(counts, capacity)
    size = sum(t for _, t in best)
    steps = 0
    # Each entry: lengths left, fillings chosen so far, bins used, space wasted.
    stack = [({n: c for n, c in counts.items() if c}, (), 0, 0)]
    while stack and size > bound and steps < max_steps:
        left, chosen, bins, waste = stack.pop()
        steps += 1
        if waste > (size - 1) * capacity - total:
            continue
        if not left:
            if bins < size:
                best, size = unwind(chosen), bins
            continue
        largest = max(left)
        branches = []
        for filling in fillings(left, largest, capacity):
            bin_ = (largest, *filling)
            need = {n: bin_.count(n) for n in bin_}
            times = min(left[n] // k for n, k in need.items())
            rest = {n: c - need.get(n, 0) * times for n, c in left.items() if c > need.get(n, 0) * times}
            lost = waste + times * (capacity - sum(bin_))
            branches.append((rest, (chosen, (bin_, times)), bins + times, lost))
        stack += reversed(branches)  # the filling that wastes least comes first
    return best


def unwind(chosen: tuple) -> list[tuple[tuple[int, ...], int]]:
    out = []
    while chosen:
        chosen, last = chosen
        out.append(last)
    return out[::-1]


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan as runs of places for one length.

    (length, first rank, end rank, copies in a bin, first bin, offset in the
    bin): the documents of a length with these ranks fill ``copies`` places in
    each of the bins from ``first bin`` on.
    """
    out, used, first_bin = [], {}, 0
    for bin_, times in plan:
        at = 0
        for n in dict.fromkeys(bin_):
            copies = bin_.count(n)
            start = used.get(n, 0)
            used[n] = start + copies * times
            out.append((n, start, used[n], copies, first_bin, at))
            at += n * copies
        first_bin += times
    return out


def ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add ``rank``: a number from 0 for each piece among those of equal length.

    ``counts`` holds the number of pieces of each length.  Ranks are counted
    within hashed groups and then shifted by the sizes of the groups before, a
    table of one row for each group.
    """
    groups = [(n, RANK_GROUPS + c // GROUP_PIECES) for n, c in counts.items()]
    sizes = pieces.sparkSession.createDataFrame(groups, "length long, groups long")
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("groups"))
    pieces = pieces.join(F.broadcast(sizes), "length").withColumn("group", group).drop("groups")
    inner = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    dealt = pieces.withColumn("within", F.row_number().over(inner) - 1)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    shift = pieces.groupBy("length", "group").count()
    shift = shift.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    return dealt.join(F.broadcast(shift), ["length", "group"]).withColumn("rank", F.col("within") + F.col("shift")).drop("group", "within", "shift")


def pack(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (tokens of the document
    before it), length, ids_crc32, sequence_id and offset.  Only documents that
    are longer than a sequence are cut.  Sequences have no gaps, and only the
    last tokens of one may be free.  A null text is an empty one: its end id
    alone.  Repeated rows are packed as often as they occur.  Other columns are
    ignored; an empty table gives an empty table.

    The driver sees only the number of pieces of each length, at most
    ``capacity`` rows.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, ranks_file, capacity), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = places(pack_lengths(counts, capacity))
    table = spark.createDataFrame(runs, "length long, first long, last long, copies long, bin long, at long")
    # A length has few runs, and each rank lies in exactly one of them.
    runs_of = table.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("first", "last", "copies", "bin", "at"))).alias("runs"))
    found = ranked(pieces, counts).join(F.broadcast(runs_of), "length")
    run = F.filter("runs", lambda r: (r["first"] <= F.col("rank")) & (F.col("rank") < r["last"]))[0]
    found = found.withColumn("run", run).withColumn("k", F.col("rank") - F.col("run.first"))
    return found.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("run.bin") + F.floor(F.col("k") / F.col("run.copies"))).cast("long").alias("sequence_id"),
        (F.col("run.at") + F.col("k") % F.col("run.copies") * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of each document, or piece of one, in sequences of 1,024 tokens.

    ``tokenizer_dir`` holds the vocabulary; by default TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
