"""All-or-nothing publishing of table snapshots without a transactional store.

A load step writes the table's next snapshot into a fresh attempt folder
with Spark's own writer, then appends rows to the table's publish log, one
per batch the snapshot includes.  Readers resolve the table through the
log, so a snapshot is visible only once its log rows exist: a step that
stops after writing but before logging leaves an invisible folder and is
simply redone.  The log also records which batches are published, so a
restart skips them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.tables import read_if_written

LOG_COLUMNS = ("batch_no int, snapshot string, insert_count bigint, update_count bigint")


@dataclass
class Prepared:
    """A written but not yet published snapshot covering some batches."""

    batches: list[int]
    snapshot: str
    changes: str
    counts: dict[int, tuple[int | None, int | None]] = field(default_factory=dict)


class PublishedTable:
    """A table published batch by batch through an append-only log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.log_path = f"{self.root}/_publish_log"

    def log(self) -> DataFrame | None:
        return read_if_written(self.spark, self.log_path)

    def published_batches(self) -> set[int]:
        log = self.log()
        if log is None:
            return set()
        return {r[0] for r in log.select("batch_no").distinct().collect()}

    def last(self):
        log = self.log()
        if log is None:
            return None
        return log.orderBy(F.col("published_at").desc(), F.col("batch_no").desc()).first()

    def current(self) -> DataFrame:
        """The latest published snapshot (an empty table before the first batch)."""
        last = self.last()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(last["snapshot"])

    def prepare(self, batches: list[int], table: DataFrame, changes: DataFrame) -> Prepared:
        """Write the next snapshot and its change feed; publish nothing yet."""
        attempt = f"{self.root}/batch={max(batches)}/attempt={uuid.uuid4().hex}"
        table.write.parquet(f"{attempt}/table")
        changes.write.parquet(f"{attempt}/changes")
        per_batch = self.spark.read.parquet(f"{attempt}/changes").groupBy("batch_no").agg(
            F.count_if(F.col("action_type") == "INSERT").alias("i"),
            F.count_if(F.col("action_type") == "UPDATE").alias("u")).collect()
        counts = {r["batch_no"]: (r["i"] or None, r["u"] or None) for r in per_batch}
        return Prepared(sorted(batches), f"{attempt}/table", f"{attempt}/changes",
                        {b: counts.get(b, (None, None)) for b in batches})

    def read_prepared(self, prepared: Prepared) -> DataFrame:
        return self.spark.read.parquet(prepared.snapshot)

    def publish(self, prepared: Prepared) -> None:
        """Make a prepared snapshot current for all its batches (the commit point)."""
        rows = [(b, prepared.snapshot, *prepared.counts[b]) for b in prepared.batches]
        entry = self.spark.createDataFrame(rows, LOG_COLUMNS) \
            .withColumn("published_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def counts(self) -> DataFrame:
        """Insert and update counts of every published batch."""
        log = self.log()
        if log is None:
            return self.spark.createDataFrame([], LOG_COLUMNS).drop("snapshot")
        return log.select("batch_no", "insert_count", "update_count")

    def changes(self) -> DataFrame | None:
        """The change feeds of all published snapshots; None before the first."""
        log = self.log()
        if log is None:
            return None
        snapshots = [r[0] for r in log.select("snapshot").distinct().collect()]
        return self.spark.read.parquet(*[f"{s.removesuffix('/table')}/changes" for s in snapshots])
