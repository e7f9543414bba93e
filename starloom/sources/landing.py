"""Landing delivered extract files unchanged into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_FILE = "landed_file"


def land_raw(rows: DataFrame, raw_root: str) -> None:
    """Write rows unchanged, partitioned by batch and delivered file.

    Dynamic partition overwrite replaces exactly the (batch, file)
    partitions being landed, so landing a file again replaces its earlier
    landing and counts never double, while other files stay.  The source
    file name also stays on every row as an ordinary column.

    The writer sorts what a task holds.  Rebalancing gives each task rows of few
    files, and no more of a large file than fits one task well.
    """
    (rows.withColumn(LANDED_FILE, F.col("source_file"))
     .hint("rebalance", "batch_no", LANDED_FILE)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_no", LANDED_FILE)
     .parquet(raw_root))


def read_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read a landed table back, batch number restored to an integer."""
    df = spark.read.option("basePath", raw_root).parquet(raw_root)
    return df.withColumn("batch_no", F.col("batch_no").cast("int")).drop(LANDED_FILE)


def landing_report(raw: DataFrame, table: str) -> DataFrame:
    """Rows landed per file with their record-id range."""
    records = raw.select("source_file", "record_id", "batch_no").repartition("source_file", "record_id") \
        .groupBy("source_file", "record_id").agg(F.min("batch_no").alias("batch_no"), F.count(F.lit(1)).alias("rows"))
    return records.groupBy("source_file").agg(
        F.min("batch_no").alias("batch_no"),
        F.sum("rows").alias("rows_landed"),
        F.count("record_id").alias("distinct_records"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    ).select(F.lit(table).alias("source_table"), "source_file", "batch_no", "rows_landed",
             "distinct_records", "first_record_id", "last_record_id")
