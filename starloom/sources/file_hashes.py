"""Checking files by their bytes before they are landed.

Spark reads each file as one binary value, so a file can hold at most 2 GB and must
fit in an executor's memory.  Spark passes over empty files, so these have no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.serve import publish
from starloom.session import cut_lineage


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name, size and content of every file.

    A file in a subfolder ``file_name=<name>``, as partitioned writers make them, has
    that name; any other has its own.
    """
    files = spark.read.format("binaryFile").load(folder)
    name = F.col("file_name").cast("string") if "file_name" in files.columns else F.substring_index("path", "/", -1)
    return files.select(name.alias("file_name"), F.col("length").alias("byte_count"), "content")


def hash_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name, size and SHA-256 of every file; the hash depends on the bytes alone."""
    return read_files(spark, folder).select("file_name", "byte_count", F.sha2("content", 256).alias("sha256_hex"))


def check_arrivals(arrived: DataFrame, declared: DataFrame) -> DataFrame:
    """Compare hashed files with the hashes that their sender declared.

    ``declared`` has at most one ``declared_sha256`` for a ``file_name``.  A file is
    tampered if the hashes differ, unverified without a declared one, and replayed
    if a file whose name sorts before it has the same bytes.
    """
    first = arrived.groupBy("sha256_hex").agg(F.min("file_name").alias("first_name"))
    wanted = F.lower("declared_sha256")
    return arrived.join(first, "sha256_hex").join(declared.select("file_name", "declared_sha256"), "file_name", "left").select(
        "file_name", "byte_count", "sha256_hex",
        F.coalesce(wanted != F.col("sha256_hex"), F.lit(False)).alias("tampered"),
        (F.col("first_name") < F.col("file_name")).alias("replayed"),
        wanted.isNull().alias("unverified"))


def land_checked_files(spark: SparkSession, folder: str, declared: DataFrame, log: str, raw: str) -> DataFrame:
    """Log every file of a drop folder and land those that are in order.

    Name, size and hash of all files are appended to the arrival log ``log``.  Files
    that are neither tampered nor replayed are written to the new folder ``raw``,
    byte for byte.  Returns the checks of all files.
    """
    arrived = cut_lineage(hash_files(spark, folder))
    arrived.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(log)
    checked = cut_lineage(check_arrivals(arrived, declared))
    publish(read_files(spark, folder).join(checked.where(~F.col("tampered") & ~F.col("replayed")), "file_name", "left_semi"), raw)
    return checked
