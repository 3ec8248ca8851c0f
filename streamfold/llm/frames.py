"""Helpers shared by the text operators: vectorised passes and stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from streamfold.session import new_run_dir

# One step of a vectorised pass holds about this many bytes of text.
STEP_BYTES = 4_000_000


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet, whatever its columns are called."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def steps(batch: pa.RecordBatch, text: int, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` text bytes; one longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, n in enumerate(sizes):
        if held and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < len(sizes):
        yield batch.slice(start)


def annotate(
    docs: DataFrame,
    measure: Callable[[list], list[tuple]],
    fields: StructType,
    into: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add a struct column ``into``, computed from each text, in one pass without a shuffle.

    ``measure`` takes a list of texts (nulls included) and returns one tuple per
    text, in the order of ``fields``.  ``keep`` names the columns that are
    returned beside it (default: all).
    """
    keep = docs.columns if keep is None else keep
    used = docs.select(*dict.fromkeys([*keep, text]))
    at, kept = used.columns.index(text), [used.columns.index(c) for c in keep]
    schema = StructType([*(used.schema[i] for i in kept), StructField(into, fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(fields)
        for batch in batches:
            for part in steps(batch, at):
                rows = measure(part.column(at).to_pylist())
                columns = list(zip(*rows)) if rows else [[] for _ in types]
                new = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], fields=list(types))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), new], names=[*keep, into])

    return used.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks and nothing upstream is computed twice.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unpack(df: DataFrame, struct: str, *first: str) -> DataFrame:
    """The columns ``first`` and then the fields of ``struct``."""
    return df.select(*first, F.col(f"`{struct}`.*"))
