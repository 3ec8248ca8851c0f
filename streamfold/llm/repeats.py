"""Exact repeats across documents, removed with longest-previous-factor arrays.

A byte goes if it lies in a string of ``MIN_BYTES`` that also starts in a
document with a smaller id; the first copy stays.

All suffixes of a corpus cannot be sorted in one place, so they are dealt out by
an anchor: the smallest hash of the short byte strings within the next
``MIN_BYTES``.  Equal strings have equal anchors and so meet in the same bucket,
at any scale.  Neighbouring positions mostly share their anchor and travel as
one *stretch* of text.  Each bucket sorts the suffixes of its stretches; the
previous and next suffix in that order with a smaller owner give the longest match
in an earlier document, which counts if it reaches ``MIN_BYTES``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from streamfold.llm.frames import steps

MIN_BYTES = 50
ANCHOR_BYTES = 12
# Text whose stretches are sent together, and text for each bucket of suffixes.
SHARE_BYTES = 12_000_000
BUCKET_BYTES = 4_000_000
# Positions that are hashed together: small enough for the processor's cache.
SLICE = 400_000

ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
OTHER = np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = x * ODD
    x ^= x >> np.uint64(29)
    x *= OTHER
    x ^= x >> np.uint64(32)
    return x


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number whose order is that of the bytes."""
    x = data.astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] << np.uint64(8 * width) | x[width:]
    return x


def anchors(data: np.ndarray, least: int = MIN_BYTES) -> np.ndarray:
    """For each string of ``least`` bytes the smallest hash of the anchor-sized strings in it."""
    x = mixed(eights(data))
    gap = ANCHOR_BYTES - 8
    x = mixed(x[:-gap] + x[gap:] * ODD)
    width, done = least - ANCHOR_BYTES + 1, 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def stretches(data: np.ndarray, least: int = MIN_BYTES) -> tuple[np.ndarray, ...]:
    """Runs of positions with one anchor: (anchor, first position, length in bytes, digest of these)."""
    found = []
    for at in range(0, len(data) - least + 1, SLICE):
        part = data[at : at + SLICE + least - 1]
        a = anchors(part, least)
        first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        length = np.diff(np.r_[first, len(a)]) + least - 1
        found.append((a[first], first + at, length, digests(part, first, length)))
    return tuple(np.concatenate(c) for c in zip(*found))


def ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first``, one range after the other."""
    return np.arange(length.sum()) + np.repeat(first - (np.cumsum(length) - length), length)


def digests(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each range of bytes (of eight at least), in one pass over the data."""
    x = mixed(eights(data))
    turns = np.full(len(x), ODD_INVERSE)
    turns[0] = 1
    sums = np.r_[np.uint64(0), np.cumsum(x * np.cumprod(turns))]
    back = np.full(len(x), ODD)
    back[0] = 1
    return (sums[first + length - 7] - sums[first]) * np.cumprod(back)[first]


def digests_in_slices(data: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The digests of strings that lie one after the other, a slice of the data at a time."""
    ends = np.cumsum(length)
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(SLICE, ends[-1], SLICE)), len(length)])
    out = []
    for a, b in zip(cuts, cuts[1:]):
        start = ends[a] - length[a]
        out.append(digests(data[start : ends[b - 1]], ends[a:b] - length[a:b] - start, length[a:b]))
    return np.concatenate(out)


def same_strings(anchor: np.ndarray, digest: np.ndarray, length: np.ndarray, data: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort stretches so that equal ones are together: (order, whether a new string begins).

    Digests bring them together; then each is compared, byte by byte, with the one before.
    """
    key = mixed(anchor + digest * OTHER + length.astype(np.uint64))
    order = np.argsort(key)
    key = key[order]
    new = np.r_[True, (key[1:] != key[:-1]) | (length[order[1:]] != length[order[:-1]])]
    again = np.flatnonzero(~new)
    size = length[order[again]]
    ends = np.cumsum(size)
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(SLICE, ends[-1] if len(ends) else 0, SLICE)), len(again)])
    for a, b in zip(cuts, cuts[1:]):
        here, there = (data[ranges(place[order[again[a:b] - back]], size[a:b])] for back in (0, 1))
        new[again[a:b]] = np.logical_or.reduceat(here != there, ends[a:b] - size[a:b] - (ends[a] - size[a]))
    return order, new


class Share:
    """The stretches of some documents, packed for the buckets that they go to."""

    def __init__(self, buckets: int, least: int):
        self.buckets, self.least, self.held, self.size = buckets, least, [], 0

    def add(self, doc: int, text: bytes) -> None:
        if len(text) >= self.least:
            self.held.append((doc, text))
            self.size += len(text)

    def packed(self) -> Iterator[tuple[int, bytes]]:
        """(bucket, payload).  Of equal stretches only the first owner's travel with
        their text.  The others already have their earlier match; they go to
        buckets below zero, spread by document, so common text crowds nowhere."""
        if not self.held:
            return
        data = np.frombuffer(b"".join(t for _, t in self.held), np.uint8)
        parts, at = [], 0
        for doc, text in self.held:
            anchor, first, length, digest = stretches(data[at : at + len(text)], self.least)
            parts.append((anchor, first + at, length, digest, np.full(len(first), doc), first))
            at += len(text)
        anchor, place, length, digest, doc, first = (np.concatenate(c) for c in zip(*parts))
        self.held, self.size = [], 0
        order, new = same_strings(anchor, digest, length, data, place)
        owner = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        later = doc[order] > owner
        gone, sent = np.sort(order[later]), np.sort(order[~later])
        bucket = -1 - (doc[gone] % self.buckets)
        yield from pack(bucket, doc[gone], first[gone], length[gone])
        bucket = (anchor[sent] % np.uint64(self.buckets)).astype(np.int64)
        yield from pack(bucket, doc[sent], first[sent], length[sent], anchor[sent], data, place[sent])


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their first bytes together, then their second ones: this compresses well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(4, -1).T).view("<i4").ravel()


def pack(bucket, doc, first, length, anchor=None, data=None, place=None) -> Iterator[tuple[int, bytes]]:
    """(bucket, payload) for rows in the order of the documents: counts, document ids, then columns."""
    zstd = zstandard.ZstdCompressor(level=6)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=np.iinfo(np.int64).min))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        rows = order[a:b]
        ids, which = np.unique(doc[rows], return_inverse=True)
        columns = [ids.astype("<i8").tobytes(), planes(which), planes(first[rows]), planes(length[rows])]
        if anchor is not None:
            columns += [planes(anchor[rows] >> np.uint64(32)), data[ranges(place[rows], length[rows])].tobytes()]
        yield int(bucket[rows[0]]), np.array([len(rows), len(ids)], "<i8").tobytes() + zstd.compress(b"".join(columns))


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """doc, first position and length of each stretch; with text also half the anchor, and the text."""
    n, n_ids = np.frombuffer(payload, "<i8", 2)
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(payload[16:]), np.uint8)
    ids, raw = raw[: 8 * n_ids].view("<i8"), raw[8 * n_ids :]
    columns = [from_planes(raw[at : at + 4 * n]) for at in range(0, min(len(raw), 16 * n), 4 * n)]
    out = [ids[columns[0]], columns[1].astype(np.int64), columns[2].astype(np.int64)]
    return out if len(columns) == 3 else [*out, columns[3].view(np.uint32).astype(np.uint64), raw[16 * n :]]


def suffix_runs(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns their order and whether each differs, within that depth, from the
    one before.  Eight bytes are compared at a time, and only suffixes that
    still agree with a neighbour are compared further.
    """
    words = eights(data)
    order = np.argsort(words[starts])
    key = words[starts[order]]
    new = np.r_[True, key[1:] != key[:-1]]
    for at in [*range(8, depth - 8, 8), depth - 8]:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        run = np.cumsum(new)[tied]
        key = words[starts[order[tied]] + at]
        by = np.lexsort((key, run))
        order[tied] = order[tied][by]
        key = key[by]
        new[tied] |= np.r_[True, key[1:] != key[:-1]]
    return order, new


def previous_smaller(owners: np.ndarray, run: np.ndarray) -> np.ndarray:
    """The last place before each one, in its run, with a smaller owner; -1 if there is none."""
    found = np.arange(-1, len(owners) - 1)
    open_ = np.arange(len(owners))
    while len(open_):
        # All between a place and the one found so far have no smaller owner, so what was found there is next.
        at = found[open_]
        inside = (at >= 0) & (run[at] == run[open_])
        found[open_[~inside]] = -1
        open_, at = open_[inside], at[inside]
        higher = owners[at] >= owners[open_]
        open_ = open_[higher]
        found[open_] = found[at[higher]]
    return found


def has_previous_factor(order: np.ndarray, new: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether the longest previous factor of each suffix reaches the depth to which they are sorted.

    Among the suffixes of documents before its owner, the one that agrees longest
    with it is the nearest before or the nearest after it in the order.  Either
    agrees for the whole depth just if it is in the same run.
    """
    tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
    owners, run = owner[order[tied]], np.cumsum(new)[tied]
    before, after = previous_smaller(owners, run), previous_smaller(owners[::-1], run[::-1])[::-1]
    found = np.zeros(len(order), bool)
    found[order[tied]] = (before >= 0) | (after >= 0)
    return found


def repeated_spans(payloads: list[bytes], least: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, end) of the repeats in one bucket."""
    parts = [unpack_columns(p) for p in payloads]
    if len(parts[0]) == 3:
        doc, first, length = (np.concatenate(c) for c in zip(*parts))
        return doc, first, first + length
    doc, first, length, anchor, data = (np.concatenate(c) for c in zip(*parts))
    place = np.cumsum(length) - length
    # A stretch whose anchor occurs in one document only has no match elsewhere.
    order = np.argsort(anchor)
    new = np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[0]]) != 0)
    docs = doc[order]
    shared = np.minimum.reduceat(docs, new) != np.maximum.reduceat(docs, new)
    rows = np.sort(order[np.repeat(shared, np.diff(np.r_[new, len(order)]))])
    if not len(rows):
        return doc[:0], first[:0], first[:0]
    doc, first, length, anchor = doc[rows], first[rows], length[rows], anchor[rows]
    data = data[ranges(place[rows], length)]
    place = np.cumsum(length) - length
    # Equal stretches are one string, owned by its first document; later documents lose it whole.
    order, new = same_strings(anchor, digests_in_slices(data, length), length, data, place)
    string = np.empty(len(order), np.int64)
    string[order] = np.cumsum(new) - 1
    heads = order[new]
    owner = np.minimum.reduceat(doc[order], np.flatnonzero(new))
    later = doc > owner[string]
    count = length[heads] - least + 1
    starts, owners = ranges(place[heads], count), np.repeat(owner, count)
    found = has_previous_factor(*suffix_runs(data, starts, least), owners)
    # Runs of matching positions within each string.
    edge = np.zeros(len(found) + 1, bool)
    edge[np.cumsum(count) - count] = True
    begin = found & (edge[:-1] | ~np.r_[False, found[:-1]])
    end = found & (edge[1:] | np.r_[~found[1:], True])
    begin, end = np.flatnonzero(begin), np.flatnonzero(end)
    which = np.repeat(np.arange(len(heads)), count)[begin]
    offset = (np.cumsum(count) - count)[which]
    # Every place where an owner has the string gets the string's runs.
    own = np.flatnonzero(~later)
    own = own[np.argsort(string[own], kind="stable")]
    n_runs = np.bincount(which, minlength=len(heads))
    run0 = np.cumsum(n_runs) - n_runs
    times = n_runs[string[own]]
    runs, rows = ranges(run0[string[own]], times), np.repeat(own, times)
    return (
        np.concatenate([doc[later], doc[rows]]),
        np.concatenate([first[later], first[rows] + begin[runs] - offset[runs]]),
        np.concatenate([first[later] + length[later], first[rows] + end[runs] - offset[runs] + least]),
    )


def find_repeats(docs: DataFrame, least: int = MIN_BYTES) -> DataFrame:
    """(doc_id, start, end) of byte ranges that an earlier document also has; they may overlap."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            for bucket, payload in share.packed():
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), pa.array([payload], pa.binary())], names=["bucket", "payload"])

        share = Share(buckets, least)
        for batch in batches:
            for part in steps(batch, 1):
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    share.add(doc, (text or "").encode())
                if share.size >= SHARE_BYTES:
                    yield from rows()
        yield from rows()

    def match(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("doc_id", "start", "end"), repeated_spans(table.column("payload").to_pylist(), least))))

    sent = docs.mapInArrow(send, StructType([StructField("bucket", LongType()), StructField("payload", BinaryType())]))
    return sent.groupBy("bucket").applyInArrow(match, StructType([StructField(n, LongType()) for n in ("doc_id", "start", "end")]))


def cut_out(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The bytes outside the ranges, how many went and in how many runs."""
    if not len(starts):
        return data, 0, 0
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, np.minimum(starts, len(data)), 1)
    np.add.at(depth, np.minimum(ends, len(data)), -1)
    gone = np.cumsum(depth[:-1]) > 0
    runs = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]]))
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


REPORT = StructType(
    [StructField("doc_id", LongType())]
    + [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    + [StructField("kept_sha256", StringType()), StructField("text", StringType())]
)


def remove_repeats(docs: DataFrame, least: int = MIN_BYTES) -> DataFrame:
    """Each document without the strings that documents before it have.

    Returns doc_id (long), n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the bytes that are left) and text (the same, where a cut
    inside a character leaves U+FFFD).  Null texts are empty ones.  Strings are
    judged on the input, so removals do not depend on each other, and repeats
    within one document stay.  Equal doc_ids belong to one document, whose rows
    should hold the same text: they are not compared with each other, and each
    row is returned.  Rows without a doc_id neither lose nor cause anything.
    Other columns are ignored; an empty table gives an empty table.
    """
    spans = find_repeats(docs, least).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part in steps(batch, 1):
                data = [zstd.compress((t or "").encode()) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(data, pa.binary())], names=["doc_id", "data"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdDecompressor()
        none = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(at, 500)
                for doc, packed, starts, ends in zip(part.column(0).to_pylist(), *(part.column(i) for i in (1, 2, 3))):
                    data = zstd.decompress(packed.as_py())
                    a, b = (x.values.to_numpy() if x.is_valid else none for x in (starts, ends))
                    kept, removed, runs = cut_out(data, a, b)
                    rows.append((doc, len(data), removed, runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
                types = [pa.int64()] * 4 + [pa.string()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=REPORT.names)

    # Texts travel compressed to the tasks that cut them.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.mapInArrow(squeeze, StructType([StructField("doc_id", LongType()), StructField("data", BinaryType())]))
    return texts.join(spans, "doc_id", "left").select("doc_id", "data", "starts", "ends").mapInArrow(cut, REPORT)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text")
