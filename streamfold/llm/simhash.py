"""Near-duplicates by SimHash: fingerprints that differ in few bits.

Fingerprints are compared by walking a binary trie against itself.  Two nodes
are visited together as long as the bits that led to them differ in no more
places than allowed, so whole subtrees that are too far apart are never
compared.  The trie is spread over the cluster by cutting the bits into one
block more than may differ: two close fingerprints agree in at least one block,
so each block's values head subtries that can be joined on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamfold.llm.frames import annotate, stored
from streamfold.llm.graph import components

SHINGLE_WORDS = 3
MAX_BITS = 3
BITS = 64
SEED = 42
# Subtries with more fingerprints than this are cut again, by the bits that are still free.
SUBTRIE_ROWS = 20_000
# Node pairs that are expanded together; more wait on a stack.
FRONT = 200_000


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Each bit is the majority of that bit over the hashes of all word shingles, as a signed long."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(width)))] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        octets = hashes[at : at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The component of each of n points under the links a-b, named by its first point."""
    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        if (ra == rb).all():
            return root
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]


def trie_links(group: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Join the tries of several groups with themselves.

    ``group`` and ``prints`` (distinct within a group) are sorted together.
    Returns for each row the first row it is connected to, over links of at
    most ``max_bits`` differing bits.  A trie node is a range of sorted rows.
    """
    n = len(prints)
    root = np.arange(n)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], n]
    # For each bit, how many rows before row i have a zero there: this gives a node's two children.
    zeros = np.zeros((BITS, n + 1), np.int32)
    for bit in range(BITS):
        np.cumsum((prints >> np.uint64(BITS - 1 - bit)) & np.uint64(1) == 0, out=zeros[bit, 1:])
    many = ends - starts > 1
    # A stack of fronts: (bit, first node's range, second node's range, bits that differ so far).
    stack = [(0, starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int8))]
    while stack:
        bit, a0, a1, b0, b1, apart = stack.pop()
        if len(a0) > FRONT:
            half = len(a0) // 2
            stack += [(bit, *(x[half:] for x in (a0, a1, b0, b1, apart))), (bit, *(x[:half] for x in (a0, a1, b0, b1, apart)))]
            continue
        # Nodes so deep that no budget is left to exceed are linked as a whole, not pair by pair.
        near = apart + (BITS - bit) <= max_bits
        if near.any():
            link_ranges(root, a0[near], a1[near], b0[near], b1[near])
        single = ~near & (a1 - a0 == 1) & (b1 - b0 == 1)
        pairs = single & (a0 != b0)
        x, y = a0[pairs], b0[pairs]
        close = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
        root = merge(root, x[close], y[close])
        rest = ~near & ~single
        if bit == BITS or not rest.any():
            continue
        a0, a1, b0, b1, apart = (v[rest] for v in (a0, a1, b0, b1, apart))
        am, bm = a0 + zeros[bit, a1] - zeros[bit, a0], b0 + zeros[bit, b1] - zeros[bit, b0]
        same = a0 == b0
        children = (
            (a0, am, b0, bm, apart),
            (am, a1, bm, b1, apart),
            (a0, am, bm, b1, apart + 1),
            *((v[~same] for v in (am, a1, b0, bm, apart + 1)),),
        )
        nxt = [np.concatenate(v) for v in zip(*(tuple(c) for c in children))]
        alive = (nxt[1] > nxt[0]) & (nxt[3] > nxt[2]) & (nxt[4] <= max_bits)
        alive &= ~((nxt[0] == nxt[2]) & (nxt[1] - nxt[0] == 1))
        if alive.any():
            stack.append((bit + 1, *(v[alive] for v in nxt)))
    return root


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if not len(a):
        return root
    above = roots(len(root), root[a], root[b])
    return above[root]


def link_ranges(root: np.ndarray, a0, a1, b0, b1) -> None:
    """Connect all rows of each pair of ranges, in place, with one link for each row."""
    for lo, hi in ((a0, a1), (b0, b1)):
        length = hi - lo
        rows = np.repeat(lo, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        root[:] = merge(root, rows, np.repeat(a0, length))


def blocks(free: list[int], parts: int) -> list[list[int]]:
    return [list(map(int, b)) for b in np.array_split(free, parts)]


def subtries(prints: DataFrame, max_bits: int, limit: int) -> DataFrame:
    """Deal (fingerprint, node) out into subtries: (path, prefix, fingerprint, node).

    ``path`` says which bits are fixed and ``prefix`` what they are.  A subtrie
    that holds more than ``limit`` fingerprints is cut again by its free bits,
    in the same way, so that even fingerprints that crowd together are spread.
    """
    parts = max_bits + 1
    free, masks = {0: list(range(BITS))}, {0: 0}
    done, todo = [], prints.withColumns({"path": F.lit(0), "prefix": F.lit(0).cast("long")})
    # Below this depth so few bits are free that a subtrie is small by itself.
    while todo is not None:
        cut = {}
        for path in free:
            for i, block in enumerate(blocks(free[path], parts)):
                child = path * parts + i + 1
                masks[child] = masks[path] | sum(1 << b for b in block)
                cut[child] = [b for b in free[path] if b not in set(block)]
        free = cut
        signed = [m - (1 << BITS) if m >> (BITS - 1) else m for _, m in sorted(masks.items())]
        mask = F.element_at(F.array(*(F.lit(m).cast("long") for m in signed)), F.col("path") + 1)
        todo = (
            todo.withColumn("path", F.explode(F.sequence(F.col("path") * parts + 1, F.col("path") * parts + parts)))
            .withColumn("prefix", F.col("fingerprint").bitwiseAND(mask))
        )
        sizes = todo.groupBy("path", "prefix").count()
        crowded = stored(sizes.where(F.col("count") > limit).drop("count"), "crowded-subtries")
        if min(map(len, free.values())) < 2 * BITS // parts or crowded.isEmpty():
            done.append(todo)
            break
        done.append(todo.join(crowded, ["path", "prefix"], "left_anti"))
        todo = stored(todo.join(crowded, ["path", "prefix"], "left_semi"), "crowded-fingerprints")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, limit: int = SUBTRIE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct fingerprints with one node id each.  Within a
    subtrie a component of m fingerprints gives m - 1 links, never all pairs.
    """
    dealt = subtries(prints, max_bits, limit).repartition("path", "prefix").sortWithinPartitions("path", "prefix", "fingerprint")
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def links(path: np.ndarray, prefix: np.ndarray, prints: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.r_[False, (path[1:] != path[:-1]) | (prefix[1:] != prefix[:-1])])
        order = np.lexsort((prints.view(np.uint64), group))
        top = trie_links(group[order], prints.view(np.uint64)[order], max_bits)
        node, linked = node[order], top != np.arange(len(top))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[top[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = new if held is None else [np.concatenate(p) for p in zip(held, new)]
            # The last subtrie may go on in the next batch.
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1])) if len(held[0]) else []
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield links(*(c[:cut] for c in held))
                held = [c[cut:] for c in held]
        if held is not None and len(held[0]):
            yield links(*held)

    return dealt.select("path", "prefix", "fingerprint", "node").mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates of each document: doc_id, fingerprint, component_id.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id that can be reached, the own
    one included.  Equal fingerprints are joined as one, so copies cost one row
    each.  Null, empty and wordless texts have fingerprint zero and are linked
    like any other.  ``doc_id`` is a long; rows with a null id or with equal
    ids are kept.  Other columns are ignored; an empty table gives an empty one.
    """
    into = "simhash"
    measure = lambda texts: [(fingerprint(t, width),) for t in texts]
    fields = StructType([StructField("fingerprint", LongType())])
    prints = stored(annotate(docs, measure, fields, into, keep=["doc_id"]).select("doc_id", f"{into}.fingerprint"), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    groups = components(close_links(classes.where("node IS NOT NULL"), max_bits))
    named = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, that with the smallest id, with its columns unchanged."""
    kept = near_duplicates(docs, width, max_bits).where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint (hexadecimal) and the first document of its group."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
