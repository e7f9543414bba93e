"""Streaming reads of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly ``<name>.parquet`` (file sources need a pattern)."""
    return f"{base_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as a stream with its batch schema."""
    schema = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(base_dir, name))


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (batch-style trigger)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
