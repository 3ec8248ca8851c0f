"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one binary tree for each group, and the groups' roots are
the leaves of a last tree.  Every node is labelled with the interval of leaf
ranks that it covers.  A node's ancestors are those whose intervals contain its
own, and its sibling covers what is left of the parent's interval without it.

Levels are handled in bands of ``BAND``: within a band a node's subtree is one
bucket of bounded size, named by the upper bits of its ranks, so that containment
is an equality join.  A tree of n leaves needs log(n) / BAND joins, and what lies
above a bucket is attached once for all its rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from streamfold.llm.frames import stored

# Levels to a band: a bucket holds at most 2 ** BAND nodes.
BAND = 12

PATH = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))
NODES = StructType(
    [StructField("tree", StringType()), *(StructField(n, LongType()) for n in ("size", "level", "lo", "hi"))]
    + [StructField("digest", StringType())]
)
NODE = pa.schema([("tree", pa.string()), *((n, pa.int64()) for n in ("size", "level", "lo", "hi")), ("digest", pa.string())])
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def digest_of(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked_leaves(items: DataFrame, order: list[str]) -> DataFrame:
    """Items (tree, digest, ...) with their rank in the tree as the interval lo to hi, and the tree's size.

    The sort is spread over the cluster, so a tree with most of the rows is no
    hot spot; ranks are places within a range plus the rows of the ranges before.
    """
    line = items.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    line = stored(line.withColumn("place", F.monotonically_increasing_id()).withColumn("range", F.shiftright("place", 33)), "leaves")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = line.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    starts = starts.select("tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    lo = F.col("place") + F.col("shift")
    return line.join(stored(starts, "ranges"), ["tree", "range"]).withColumns({"lo": lo, "hi": lo + 1}).drop("place", "shift", "range")


def parents(nodes: pa.Table, band: int) -> pa.Table:
    """All nodes above those of one bucket, up to the top of the band or the tree."""
    nodes = nodes.sort_by("lo")
    lo, hi, digests = nodes.column("lo").to_numpy(), nodes.column("hi").to_numpy(), nodes.column("digest").to_pylist()
    tree, size, level = (nodes.column(c)[0].as_py() for c in ("tree", "size", "level"))
    found, top = [], level + band
    while level < top and 1 << level < size:
        level += 1
        lo, hi = lo[::2], hi[np.minimum(np.arange(1, len(hi) + 1, 2), len(hi) - 1)]
        digests = [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
        n = len(digests)
        found.append(pa.table([[tree] * n, [size] * n, [level] * n, lo, hi, digests], schema=NODE))
    return pa.concat_tables(found) if found else NODE.empty_table()


def siblings(nodes: pa.Table, above: pa.Table) -> pa.Array:
    """For each node of one bucket what stands before and after it on every level up to the root.

    ``above`` has the nodes over them, and the path from the bucket's top node on.
    """
    lo, hi = nodes.column("lo").to_numpy(), nodes.column("hi").to_numpy()
    levels, digests = above.column("level").to_numpy(), above.column("digest").to_pylist()
    order = np.argsort(above.column("lo").to_numpy(), kind="stable")
    rest = next((p for p in above.column("path").to_pylist() if p), [])
    own, at_lo = np.argsort(lo, kind="stable"), np.sort(lo)
    pool = [nodes.column("digest")[int(i)].as_py() for i in own]
    steps = []
    for up in sorted(set(levels.tolist())):
        over = order[levels[order] == up]
        over_lo, over_hi = (above.column(c).to_numpy()[over] for c in ("lo", "hi"))
        parent = np.searchsorted(over_lo, lo, "right") - 1
        # The parent's interval without the node's own: at most one part is left.
        before, after = lo > over_lo[parent], hi < over_hi[parent]
        first = np.array(pool + [""], object)
        left = np.where(before, np.searchsorted(at_lo, over_lo[parent]), len(pool))
        right = np.where(after, np.searchsorted(at_lo, hi), len(pool))
        steps.append((first[left], first[right]))
        lo, hi, at_lo, pool = over_lo[parent], over_hi[parent], over_lo, [digests[i] for i in over]
    n = len(nodes)
    columns = [np.stack([s[side] for s in steps], axis=1) if steps else np.zeros((n, 0), object) for side in (0, 1)]
    columns = [np.concatenate([c, np.tile(np.array([s[key] for s in rest], object), (n, 1))], axis=1) for c, key in zip(columns, ("before", "after"))]
    width = columns[0].shape[1]
    flat = pa.StructArray.from_arrays([pa.array(c.ravel(), pa.string()) for c in columns], fields=list(STEP))
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), flat)


def with_siblings(nodes: pa.Table, above: pa.Table) -> pa.Table:
    return nodes.append_column("path", siblings(nodes, above))


def with_paths(leaves: DataFrame, band: int) -> tuple[DataFrame, DataFrame]:
    """Ranked leaves with ``path``, their siblings on the way to the root; and the roots (tree, top)."""

    def grow(nodes: pa.Table) -> pa.Table:
        return parents(nodes, band)

    largest = leaves.agg(F.max("size")).first()[0] or 0
    bands, level = [], 0
    nodes = leaves.select("tree", "size", F.lit(0).cast("long").alias("level"), "lo", "hi", "digest")
    tops = nodes.where("size = 1")
    while 1 << level < largest:
        inner = stored(nodes.groupBy("tree", F.shiftright("lo", level + band)).applyInArrow(grow, NODES), "nodes")
        tops = tops.unionByName(inner.where("lo = 0 AND hi = size"))
        bands.append((level, nodes, inner.withColumn("path", F.lit(None).cast(PATH))))
        level += band
        nodes = inner.where(F.col("level") == level)
    above = None
    for level, nodes, inner in reversed(bands):
        # The top node of each bucket brings the path that goes on from it.
        over = inner if above is None else inner.where(F.col("level") < level + band).unionByName(above)
        below = nodes if level else leaves
        bucket = F.shiftright("lo", level + band)
        above = below.groupBy("tree", bucket).cogroup(over.groupBy("tree", bucket)).applyInArrow(
            with_siblings, StructType([*below.schema, StructField("path", PATH)])
        )
    found = leaves.withColumn("path", F.array().cast(PATH)) if above is None else above
    return found, tops.select("tree", F.col("digest").alias("top"))


def root_of(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to, hashed anew with its siblings."""
    return F.aggregate(path, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings, from the leaf's to the root's, each from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def manifest(docs: DataFrame, columns: list[str], group: str = "lang", order: str = "doc_id", keep: tuple[str, ...] = (), band: int = BAND) -> DataFrame:
    """One row (order, group, leaf, subroot, root, path, then the columns ``keep``) for each row of ``docs``.

    ``leaf`` is the digest of ``columns``.  A group's leaves stand in the order of
    ``order``, equal ones in that of their digests; groups in that of their names,
    null first.  ``path`` has the siblings from the leaf up to ``root``:
    ``root_of(leaf, path)`` gives the root again unless something has changed.
    A lone leaf is its group's subroot, and a lone subroot the root.  Repeated
    rows are leaves of their own; an empty table gives an empty table.  ``band``
    levels are built and attached at a time.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    kept = F.struct(F.col(group).alias("group"), *(F.col(c) for c in keep))
    leaves = docs.select(tree.alias("tree"), F.col(order).alias("by"), digest_of(*(F.col(c) for c in columns)).alias("digest"), kept.alias("kept"))
    rows, tops = with_paths(ranked_leaves(stored(leaves, "digests"), ["by", "digest"]), band)
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("digest"))
    groups, root = with_paths(ranked_leaves(groups, ["of"]), band)
    groups = groups.join(root, "tree").select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("onward"))
    return rows.join(stored(groups, "subroots"), "tree").select(
        F.col("by").alias(order), F.col("kept.group").alias(group), F.col("digest").alias("leaf"), "subroot", "root",
        F.concat("path", "onward").alias("path"), *(F.col(f"kept.`{c}`") for c in keep),
    )


COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def document_manifest(spark: SparkSession, tables_dir: str, band: int = BAND) -> DataFrame:
    """Each document's place in the manifest, checked against a copy in which some documents were changed.

    In the copy one character more is noted for about every seventh document;
    ``verified`` tells whether the copy's row still leads to the root.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    changed = digest_of(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in COLUMNS))
    seventh = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = manifest(docs.withColumn("found", F.when(seventh & F.col("n_chars").isNotNull(), changed)), COLUMNS, keep=("found",), band=band)
    rows = rows.withColumn("folded_root", root_of(F.coalesce("found", "leaf"), F.col("path")))
    return rows.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
