"""Continuous run audit and failure alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import audit
from starloom.operators.publish import PublishedTable

ALERT_THRESHOLD = 5


class RunPartialsWriter:
    """``foreachBatch`` writer keeping mergeable per-run partials current.

    Partials are mins and maxes, so merging a repeated or late event changes
    nothing it should not; the audit rows are derived from the partials and
    the failure log whenever they are read.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = audit.run_partials(spark.createDataFrame([], _EVENT_SCHEMA)).schema
        self.table = PublishedTable(spark, root, schema)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if epoch_id in self.table.published_batches():
            return
        partial = audit.run_partials(audit.unique_events(batch))
        merged = audit.merge_partials(self.table.current().unionByName(partial))
        changes = partial.select("execution_guid", F.lit("UPDATE").alias("action_type"))
        self.table.publish(self.table.prepare(
            [epoch_id], merged, changes.withColumn("batch_no", F.lit(epoch_id))))


_EVENT_SCHEMA = ("event_id bigint, execution_guid string, event_type string, "
                 "event_ts timestamp_ntz, received_at timestamp_ntz, packagename string, "
                 "package_id int, sproc_name string, table_name string, machinename string, "
                 "userid string, insert_count int, update_count int")


def hourly_failures(failures: DataFrame) -> DataFrame:
    """Running failure counts per server and tumbling hour (a streaming aggregate)."""
    return failures.groupBy("server_name", F.window("failed_at", "1 hour").alias("w")) \
        .agg(F.count(F.lit(1)).alias("failures")) \
        .select("server_name", F.col("w.start").alias("window_start"), "failures")


class AlertWriter:
    """``foreachBatch`` writer for updated window counts.

    Counts arrive in update mode as running totals, so the larger count of a
    window wins.  Windows that reach the threshold in this micro-batch are
    appended to the alert log at once.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: int = ALERT_THRESHOLD):
        self.threshold = threshold
        self.alert_log = f"{root.rstrip('/')}/alerts"
        schema = "server_name string, window_start timestamp_ntz, failures bigint"
        self.table = PublishedTable(spark, f"{root.rstrip('/')}/windows",
                                    spark.createDataFrame([], schema).schema)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if epoch_id in self.table.published_batches():
            return
        current = self.table.current()
        key = ["server_name", "window_start"]
        merged = current.unionByName(batch).groupBy(*key).agg(F.max("failures").alias("failures"))
        before = current.select(*key, F.col("failures").alias("_before"))
        crossed = batch.join(before, key, "left").where(
            (F.col("failures") >= self.threshold)
            & (F.coalesce(F.col("_before"), F.lit(0)) < self.threshold))
        crossed.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch") \
            .parquet(self.alert_log)
        changes = batch.select(*key, F.lit("UPDATE").alias("action_type"))
        self.table.publish(self.table.prepare(
            [epoch_id], merged, changes.withColumn("batch_no", F.lit(epoch_id))))

    def result(self) -> DataFrame:
        return self.table.current().withColumn("alert", F.col("failures") >= self.threshold)
