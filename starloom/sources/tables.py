"""Reading the warehouse's source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Parquet keeps filters and projections pushed into the scan, so callers
    select only the columns they need and Catalyst prunes the rest.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder; None if it was never written.

    Any other failure is raised: an unreadable log must not look like an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
