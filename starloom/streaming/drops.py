"""Checking file arrivals as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.manifest import check_drops
from starloom.sources.tables import read_if_written


class DropCheckWriter:
    """``foreachBatch`` writer judging each drop against all earlier drops.

    Seen content hashes persist in an append-only folder partitioned by
    epoch, so replay detection survives restarts; a re-executed epoch
    rewrites only its own partitions and reads hashes of earlier epochs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.seen_path = f"{root.rstrip('/')}/seen_hashes"
        self.checked_path = f"{root.rstrip('/')}/checked"

    def _seen_before(self, epoch_id: int) -> DataFrame | None:
        seen = read_if_written(self.spark, self.seen_path)
        return None if seen is None else seen.where(F.col("epoch") < epoch_id).select("sha256_hex")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        checked = check_drops(batch, self._seen_before(epoch_id))
        for df, path in ((checked, self.checked_path),
                         (batch.select("sha256_hex").distinct(), self.seen_path)):
            df.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.checked_path).drop("epoch")
