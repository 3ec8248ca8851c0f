"""A stream's rows processed key by key in the order of arrival, with a state per key.

The states are a table in the query's checkpoint.  Each micro-batch lays them out by
key together with its new rows and scans every partition once, so a key costs about
as much as its rows, however many keys there are, and no task holds all rows of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from streamfold.streaming.history import History

# Keys in one Arrow batch of states.
KEYS_AT_ONCE = 10_000
Process = Callable[[tuple | None, Iterator[tuple]], tuple[tuple, list[tuple]]]


@dataclass(frozen=True)
class KeyedStream:
    """The rows of a stream and what to do with those of each key; ``start_batch_sink`` runs it.

    ``process`` gets a key's state (None at first) and its new rows in the order of
    their ``offset``, as tuples of the columns other than ``key`` and ``offset``.  It
    reads them all and returns the new state and the rows to emit, which follow
    ``state`` and ``result``.  A row at or below the last offset of its key is a copy
    and is left out, and so are rows without a key.
    """

    rows: DataFrame
    key: str
    process: Process
    state: StructType
    result: StructType

    def _table(self) -> StructType:
        emitted = StructField("emitted", ArrayType(self.result))
        return StructType([self.rows.schema[self.key], StructField("offset", LongType()), *self._states(), emitted])

    def _states(self) -> list[StructField]:
        return [StructField(f"state_{i}", f.dataType) for i, f in enumerate(self.state)]

    def advance(self, batch: DataFrame, before: DataFrame) -> DataFrame:
        """The table of states after a micro-batch; ``emitted`` is null for keys without new rows."""
        states, table, process = self._states(), self._table(), self.process
        values = [f for f in self.rows.schema if f.name not in (self.key, "offset")]
        key, nulls = F.col(self.key), lambda fields, name: [F.lit(None).cast(f.dataType).alias(f"{name}_{i}") for i, f in enumerate(fields)]
        old = before.select(key, F.lit(False).alias("new"), "offset", *(f.name for f in states), *nulls(values, "value"))
        named = [F.col(f.name).alias(f"value_{i}") for i, f in enumerate(values)]
        new = batch.where(key.isNotNull()).select(key, F.lit(True).alias("new"), "offset", *nulls(states, "state"), *named)
        first_value = 3 + len(states)

        def one(name, rows: Iterator[tuple]) -> tuple:
            head = next(rows)
            last, state = (-1, None) if head[1] else (head[2], head[3:first_value])

            def unseen() -> Iterator[tuple]:
                nonlocal last
                for row in chain([head], rows) if head[1] else rows:
                    if row[2] > last:
                        last = row[2]
                        yield row[first_value:]

            fresh, emitted = unseen(), None
            if (row := next(fresh, None)) is not None:
                state, emitted = process(state, chain([row], fresh))
            return name, last, *(state or [None] * len(states)), emitted

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_schema

            schema = to_arrow_schema(table)
            rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
            done = (one(name, group) for name, group in groupby(rows, itemgetter(0)))
            while part := list(islice(done, KEYS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

        laid = old.unionByName(new).repartition(self.key).sortWithinPartitions(self.key, "new", "offset")
        return laid.mapInArrow(scan, table)

    def emitting(self, checkpoint: str, emit: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """What a micro-batch has to do so that ``emit`` gets the key and the emitted rows."""
        made: set[str] = set()

        def run(batch: DataFrame, batch_id: int) -> None:
            history = History(batch.sparkSession, f"{checkpoint}/keys", batch_id, made, {"states": self._table()})
            now = history.keep("states", self.advance(batch, history.kept("states")))
            emit(now.where("emitted IS NOT NULL").select(self.key, F.inline("emitted")), batch_id)

        return run
