"""Masked pseudo-likelihood: how well each word fits between its neighbours.

A small network sees the two words before and the two words after a position
and predicts the word that is masked there.  The sum of the log-probabilities
of all words of a document is its pseudo-likelihood.

A word is predicted along a path of two steps, a class and a leaf within it,
learned from the words that it stands next to.  The most frequent words of a
class have a leaf each; rarer ones share a leaf with words of like contexts and
are told apart there by their exact share of the leaf's occurrences.

Every word has a row in a table of counts and contexts, and the number of paths
grows with that table.  Texts are cut into blocks with a dictionary each, so
that only a block's different words, not all its words, are joined to the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from streamfold.llm.frames import steps, stored, unpack

BLOCK_BYTES = 8_000_000
SPLIT_CHARS = 1_000_000
HIDDEN = 32
AROUND = (-2, -1, 1, 2)
BATCH = 4_096
# Positions scored at a time.
SLICE = 16_384
RATE = 1.0
# Each document trains in one of the rounds; the tasks' models are averaged after each.
ROUNDS = 2
# Signs, each 0 or 1, by which a neighbour is noted, on each side; a word's sums of them describe its contexts.
SIGNS = 8
# Weights that are averaged together.
PIECE = 4_096

BLOCKS = StructType([StructField("block", LongType()), StructField("words", ArrayType(StringType())), StructField("rows", BinaryType())])
CONTEXTS = [f"c{i}" for i in range(2 * SIGNS)]
# Places of a line, and those of the word before and after each.
NEXT_TO = ((slice(1, None), slice(None, -1)), (slice(None, -1), slice(1, None)))


def to_bytes(columns: list[pa.Array]) -> bytes:
    """Columns of one length, whatever their types, as compressed bytes."""
    batch = pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> list[pa.Array]:
    with pa.ipc.open_stream(data) as stream:
        return stream.read_next_batch().columns


def runs(texts: list) -> Iterator[list]:
    """The texts in runs of about ``SPLIT_CHARS``, as splitting them into words takes many times their memory."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held > SPLIT_CHARS:
            yield texts[start : i + 1]
            start, held = i + 1, 0
    yield texts[start:]


def numbered_words(texts: list) -> tuple[pa.Array, pa.Array]:
    """The different words of some texts in lower case, and each text as a list of their numbers."""
    coded, lengths = [], []
    for part in runs(texts):
        lists = pc.ascii_split_whitespace(pa.array([(t or "").lower() for t in part], pa.large_string()))
        coded.append(lists.flatten().dictionary_encode())
        lengths.append(pc.list_value_length(lists).to_numpy())
    coded = pa.chunked_array(coded, pa.dictionary(pa.int32(), pa.large_string())).unify_dictionaries().combine_chunks()
    ids, words = coded.indices.to_numpy(), coded.dictionary
    # Space at the ends of a text leaves empty strings.
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    kept = real[ids] if len(ids) else np.zeros(0, bool)
    ends = np.r_[0, np.cumsum(kept)][np.cumsum(np.concatenate([[0], *lengths]))]
    ids = (np.cumsum(real) - 1)[ids[kept]].astype(np.int32)
    return words.filter(pa.array(real)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))


def text_blocks(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Documents in blocks: (block, its different words, rows with the columns ``keep`` and the numbers of the words)."""
    used = docs.select(*dict.fromkeys([*keep, "text"]))
    at, kept = used.columns.index("text"), [used.columns.index(c) for c in keep]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in steps(batch, at, BLOCK_BYTES):
                words, ids = numbered_words(part.column(at).to_pylist())
                rows = to_bytes([*(part.column(i) for i in kept), ids])
                words = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string()))
                columns = [pa.array([number]), words, pa.array([rows], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=BLOCKS.names)
                number += 1

    return stored(used.mapInArrow(cut, BLOCKS), "text-blocks")


def line_of(docs: pa.ListArray, edge: int) -> np.ndarray:
    """The numbers of all texts in one line, with ``edge`` before, between and after them."""
    lengths, width = pc.list_value_length(docs).to_numpy(), max(AROUND)
    flat = docs.flatten().to_numpy()
    line = np.full(len(flat) + width * (len(docs) + 1), edge, np.min_scalar_type(edge))
    line[np.arange(len(flat)) + width * (1 + np.repeat(np.arange(len(docs)), lengths))] = flat
    return line


def windows(docs: pa.ListArray, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers around each word, and each word's own; ``edge`` stands beyond a text's ends."""
    line = line_of(docs, edge)
    at = np.flatnonzero(line != edge)
    return np.stack([line[at + o] for o in AROUND]), line[at]


def sums_by(key: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys and the sum of the rows of each."""
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order].astype(np.int64), prepend=-1))
    return key[order[first]], np.add.reduceat(values.take(order, axis=0), first, axis=0)


def word_contexts(blocks: DataFrame) -> DataFrame:
    """Each word of the corpus with its exact count and the summed signs of its neighbours."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, rows in zip(batch.column(0), batch.column(1)):
                words = words.values
                if not len(words):
                    continue
                hashes = np.array([zlib.crc32(w.encode()) for w in words.to_pylist()], np.uint32)
                bits = np.unpackbits(((hashes * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)[:, None], axis=1)
                signs = np.r_[bits.astype(float), np.zeros((1, SIGNS))].T.copy()
                line = line_of(from_bytes(rows.as_py())[-1], len(words))
                # The line starts and ends with an edge, which takes the sums of what stands beside it.
                sums = [np.bincount(line[here], sign[line[there]], len(words) + 1)[:-1] for here, there in NEXT_TO for sign in signs]
                columns = [words, pa.array(np.bincount(line)[:-1]), *(pa.array(c.astype(np.int64)) for c in sums)]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "n", *CONTEXTS])

    schema = StructType([StructField("word", StringType()), *(StructField(c, LongType()) for c in ("n", *CONTEXTS))])
    rows = blocks.select("words", "rows").mapInArrow(count, schema)
    return stored(rows.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", *CONTEXTS))), "word-contexts")


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def centres_of(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` centres by k-means."""
    centres = points[np.random.default_rng(7).permutation(len(points))[np.arange(n) % len(points)]]
    for _ in range(10):
        which, sums = sums_by(nearest(points, centres), np.c_[points, np.ones(len(points))])
        centres[which] = sums[:, :-1] / sums[:, -1:]
    return centres


@dataclass
class Paths:
    """How words find their leaf; leaf // width is the class."""

    width: int
    mean: np.ndarray
    classes: np.ndarray
    shared: np.ndarray
    own: dict[str, int]

    @classmethod
    def learn(cls, contexts: DataFrame) -> Paths:
        """Learn classes from the most frequent words; how many there are follows the size of the vocabulary."""
        size, total, *sums = contexts.agg(F.count("*"), F.sum("n"), *(F.sum(c) for c in CONTEXTS)).first()
        width = max(2, int(np.ceil(max(min(size**0.5, 32), size**0.25))))
        mean = np.array([s or 0 for s in sums], float) / (total or 1)
        few = contexts.orderBy(F.desc("n"), "word").limit(4 * width * width).toArrow()
        shared = np.zeros((width, max(1, width // 4), len(CONTEXTS)))
        paths = cls(width, mean, np.zeros((width, len(CONTEXTS))), shared, {})
        if few.num_rows:
            points, words = paths.points(few), few.column("word").to_pylist()
            paths.classes = centres_of(points, width)
            which = nearest(points, paths.classes)
            single = width - shared.shape[1]
            for c in range(width):
                members = np.flatnonzero(which == c)
                paths.own |= {words[w]: c * width + i for i, w in enumerate(members[:single])}
                if len(members) > single:
                    shared[c] = centres_of(points[members[single:]], shared.shape[1])
        return paths

    def points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Mean contexts, drawn towards those of all words where a word is rare."""
        n = rows.column("n").to_numpy()[:, None]
        return (np.stack([rows.column(c).to_numpy() for c in CONTEXTS], axis=1) - n * self.mean) / (n + 8)

    def leaves(self, rows: pa.RecordBatch) -> np.ndarray:
        points = self.points(rows)
        which = nearest(points, self.classes)
        leaf = np.empty(len(which), np.int32)
        for c in np.unique(which):
            members = np.flatnonzero(which == c)
            leaf[members] = (c + 1) * self.width - self.shared.shape[1] + nearest(points[members], self.shared[c])
        own = [self.own.get(w, -1) for w in rows.column("word").to_pylist()]
        return np.where(np.array(own) >= 0, own, leaf).astype(np.int32)


@dataclass
class Vocabulary:
    """A table (word, leaf, n) of all words; the number of occurrences of each leaf; leaves to a class."""

    words: DataFrame
    totals: np.ndarray
    width: int


def vocabulary(blocks: DataFrame) -> Vocabulary:
    contexts = word_contexts(blocks)
    paths = Paths.learn(contexts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(paths.leaves(batch)), batch.column("n")], names=["word", "leaf", "n"])

    schema = StructType([StructField("word", StringType()), StructField("leaf", IntegerType()), StructField("n", LongType())])
    words = stored(contexts.mapInArrow(place, schema), "word-paths")
    rows = words.groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(paths.width**2, np.int64)
    totals[rows.column("leaf").to_numpy()] = rows.column("n").to_numpy()
    return Vocabulary(words, totals, paths.width)


def with_paths(blocks: DataFrame, known: Vocabulary) -> DataFrame:
    """The blocks' rows with leaves for words, and the summed log-shares of each text's words within their leaves.

    A word that the vocabulary lacks counts as one occurrence in its rarest leaf.
    """
    totals = known.totals
    rarest = int(np.argmin(np.where(totals > 0, totals, np.iinfo(np.int64).max)))

    def put(block: pa.Table, words: pa.Table) -> pa.Table:
        size = len(words)
        leaf, share = np.full(size, rarest, np.int32), np.zeros(size)
        place = words.column("place").to_numpy()
        at = place >> 32
        leaf[at] = place & 0xFFFFFFFF
        share[at] = np.log(words.column("n").fill_null(1).to_numpy() / np.maximum(totals[leaf[at]], 1))
        *kept, ids = from_bytes(block.column("rows")[0].as_py())
        flat = ids.flatten().to_numpy()
        sums = np.r_[0.0, np.cumsum(share[flat])][ids.offsets.to_numpy()]
        rows = to_bytes([*kept, pa.ListArray.from_arrays(ids.offsets, pa.array(leaf[flat])), pa.array(np.diff(sums))])
        return pa.table({"rows": pa.array([rows], pa.binary())})

    words = blocks.select(F.col("block").alias("of"), F.posexplode("words").alias("at", "word"))
    # Both numbers in one make less to shuffle.
    place = F.shiftleft(F.col("at").cast("long"), 32) + F.coalesce("leaf", F.lit(rarest))
    words = words.join(known.words, "word", "left").select("of", place.alias("place"), "n")
    both = blocks.select("block", "rows").groupBy("block").cogroup(words.groupBy("of"))
    return stored(both.applyInArrow(put, StructType([StructField("rows", BinaryType())])), "text-paths")


class WindowNetwork:
    """Predicts a leaf from the leaves around it: one table of inputs for each place, a hidden layer, a softmax over
    the classes and one over the leaves of the class."""

    def __init__(self, width: int, weights: np.ndarray | None = None):
        self.edge = width * width
        shapes = [(len(AROUND), self.edge + 1, HIDDEN), (HIDDEN,), (width + 1, HIDDEN, width), (width + 1, width)]
        sizes = [int(np.prod(s)) for s in shapes]
        if weights is None:
            weights = np.random.default_rng(7).normal(0, 0.1, sum(sizes))
        self.width, self.weights = width, np.array(weights, np.float32)
        # Views, so that a step changes ``weights`` in place.  The last of ``out`` and ``prior`` tells classes apart.
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.inputs, self.bias, self.out, self.prior = (p.reshape(s) for p, s in zip(parts, shapes))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        # Taking whole rows is several times faster than indexing with an array.
        hidden = self.inputs[0].take(around[0], axis=0)
        hidden += self.bias
        for table, leaves in zip(self.inputs[1:], around[1:]):
            hidden += table.take(leaves, axis=0)
        return np.tanh(hidden, out=hidden)

    def by_class(self, around: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """Positions in the order of their classes: (order, hidden layer, class, leaf within it, where each class stands)."""
        of = target // self.width
        order = np.argsort(of, kind="stable")
        of = of[order]
        starts = np.flatnonzero(np.diff(of, prepend=self.width))
        places = [(int(of[a]), slice(a, b)) for a, b in zip(starts, [*starts[1:], len(of)])]
        return order, self.hidden(around[:, order]), of, target[order] - of * self.width, places

    def scores(self, hidden: np.ndarray, of: np.ndarray, places: list[tuple[int, slice]]) -> tuple[np.ndarray, np.ndarray]:
        """The score of each class, and of each leaf of the right class; one column for each position."""
        classes = self.out[-1].T @ hidden.T
        classes += self.prior[-1][:, None]
        leaves = np.empty_like(classes)
        for c, rows in places:
            np.matmul(self.out[c].T, hidden[rows].T, out=leaves[:, rows])
            leaves[:, rows] += self.prior[c][:, None]
        for scores in (classes, leaves):
            scores -= scores.max(axis=0)
        return classes, leaves

    def log_probability(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """That of each target leaf."""
        order, hidden, of, leaf, places = self.by_class(around, target)
        logs, at = np.zeros(len(target)), np.arange(len(target))
        for scores, right in zip(self.scores(hidden, of, places), (of, leaf)):
            logs[order] += scores[right, at] - np.log(np.exp(scores).sum(axis=0))
        return logs

    def step(self, around: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the mean log-loss."""
        order, hidden, of, leaf, places = self.by_class(around, target)
        classes, leaves = self.scores(hidden, of, places)
        for error, right in ((classes, of), (leaves, leaf)):
            np.exp(error, out=error)
            error /= error.sum(axis=0)
            error[right, np.arange(len(target))] -= 1
            error *= rate / len(target)
        back = classes.T @ self.out[-1].T
        for c, rows in places:
            back[rows] += leaves[:, rows].T @ self.out[c].T
            self.out[c] -= (leaves[:, rows] @ hidden[rows]).T
            self.prior[c] -= leaves[:, rows].sum(axis=1)
        self.out[-1] -= (classes @ hidden).T
        self.prior[-1] -= classes.sum(axis=1)
        back *= 1 - hidden * hidden
        self.bias -= back.sum(axis=0)
        for table, beside in zip(self.inputs, around[:, order]):
            which, sums = sums_by(beside, back)
            table[which] -= sums


def train(coded: DataFrame, width: int, rounds: int = ROUNDS) -> np.ndarray:
    """Train on every document: each task trains a copy of the model on its share, and the copies are averaged."""
    weights = WindowNetwork(width).weights
    schema = StructType([StructField("at", IntegerType()), StructField("n", LongType()), StructField("weights", ArrayType(FloatType()))])

    def mean(pieces: pa.Table) -> pa.Table:
        n = pieces.column("n").to_numpy()
        values = np.average([w.values.to_numpy() for w in pieces.column("weights")], axis=0, weights=n)
        return pa.table([pieces.column("at")[:1], pa.array([n.sum()]), pa.array([values.astype(np.float32)], pa.list_(pa.float32()))], names=schema.names)

    for number in range(rounds):

        def fit(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights, number: int = number) -> Iterator[pa.RecordBatch]:
            model, seen = WindowNetwork(width, start), 0
            for batch in batches:
                for rows in batch.column(0):
                    docs = from_bytes(rows.as_py())[-2]
                    around, target = windows(docs.take(pa.array(np.arange(number, len(docs), rounds))), model.edge)
                    for at in range(0, len(target), BATCH):
                        model.step(around[:, at : at + BATCH], target[at : at + BATCH], RATE / (number + 1))
                    seen += len(target)
            if seen:
                pieces = [model.weights[a : a + PIECE] for a in range(0, len(start), PIECE)]
                columns = [pa.array(range(len(pieces)), pa.int32()), pa.array([seen] * len(pieces)), pa.array(pieces, pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        found = coded.mapInArrow(fit, schema).groupBy("at").applyInArrow(mean, schema).toArrow().sort_by("at")
        if found.num_rows:
            weights = np.concatenate([w.values.to_numpy() for w in found.column("weights")])
    return weights


FIELDS = StructType([StructField("n_words", LongType()), StructField("log_likelihood", DoubleType()), StructField("per_word", DoubleType())])


def scored(coded: DataFrame, kept: StructType, width: int, weights: np.ndarray, into: str) -> DataFrame:
    """The rows of the blocks, with the columns ``kept`` and the scores as a struct ``into``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WindowNetwork(width, weights)
        for batch in batches:
            for rows in batch.column(0):
                *columns, docs, shares = from_bytes(rows.as_py())
                around, target = windows(docs, model.edge)
                logs = [model.log_probability(around[:, at : at + SLICE], target[at : at + SLICE]) for at in range(0, len(target), SLICE)]
                n = pc.list_value_length(docs).to_numpy().astype(np.int64)
                sums = np.diff(np.r_[0.0, np.cumsum(np.concatenate([[], *logs]))][np.r_[0, np.cumsum(n)]]) + shares.to_numpy()
                sums[n == 0] = 0
                found = [pa.array(n), pa.array(sums), pa.array(sums / np.maximum(n, 1), mask=n == 0)]
                yield pa.RecordBatch.from_arrays([*columns, pa.StructArray.from_arrays(found, FIELDS.names)], names=[*kept.names, into])

    return coded.mapInArrow(score, StructType([*kept, StructField(into, FIELDS)]))


def with_likelihood(docs: DataFrame, into: str, keep: list[str] | None = None) -> DataFrame:
    """Train on the whole corpus and score each whole text; the result is a struct column ``into``.

    It holds the number of words, the summed log-probability of the words, each
    given its neighbours, and the mean for one word.  Null and wordless texts
    have no words, a sum of zero and no mean.  Repeated rows count as often as
    they occur and score alike, up to rounding; other columns are untouched; an empty table
    gives an empty table.
    """
    keep = docs.columns if keep is None else keep
    blocks = text_blocks(docs, keep)
    known = vocabulary(blocks)
    coded = with_paths(blocks, known)
    return scored(coded, docs.select(*keep).schema, known.width, train(coded, known.width), into)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-likelihood of each document under a model of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return unpack(with_likelihood(docs, "score", keep=["doc_id"]), "score", "doc_id")
