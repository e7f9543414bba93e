"""Run a function of Arrow batches over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_rows(df: DataFrame, columns: list[str], schema: str, work: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Map the named columns to ``schema``, batch by batch, without a shuffle.

    ``work`` gets a batch and returns one sequence per output column.
    """
    names = StructType.fromDDL(schema).fieldNames()

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = work(batch)
                yield pa.RecordBatch.from_arrays([_array(made[name]) for name in names], names)
                del batch, made
                pa.default_memory_pool().release_unused()

    return df.select(*columns).mapInArrow(mapped, schema)


def keep_rows(df: DataFrame, column: str, keep: Callable[[pa.Array], object]) -> DataFrame:
    """Keep the rows for which ``keep`` of one column's values is true; all columns stay.

    Only this column is sent to Python, and only a flag comes back.
    """
    def kept(values: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return _array(keep(values)).cast(pa.bool_())

    return df.where(F.arrow_udf(kept, "boolean")(F.col(column)))


def change_text(df: DataFrame, column: str, change: Callable[[str | None], str | None]) -> DataFrame:
    """Replace the values of one text column; only this column is sent to Python."""
    def changed(values: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.array([change(value) for value in strings(values)], values.type)

    return df.withColumn(column, F.arrow_udf(changed, "string")(F.col(column)))


def strings(column: pa.Array) -> Iterator[str | None]:
    """The values of a text column, a few hundred at a time in memory."""
    for first in range(0, len(column), 256):
        yield from column.slice(first, 256).to_pylist()


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
