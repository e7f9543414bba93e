"""Streaming upsert: keep the greatest row per key as rows arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dedupe import latest_per_key
from starloom.operators.publish import PublishedTable


class LatestPerKeyWriter:
    """``foreachBatch`` writer merging micro-batches into a keyed table.

    The staged row of a key is the one with the greatest ``order`` values
    seen so far, so arrival order, repeats and replays cannot change the
    result, and an older row never overwrites a newer one.  Each epoch is
    published once through the table's log.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str],
                 order: Sequence[str], columns: Sequence[str], schema):
        self.key, self.order, self.columns = list(key), list(order), list(columns)
        self.table = PublishedTable(spark, root, schema)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if epoch_id in self.table.published_batches():
            return
        current = self.table.current()
        merged = latest_per_key(current.unionByName(batch.select(*self.columns)), self.key, self.order, self.columns)
        # Which rows change shows in their keys and order values alone.
        incoming = latest_per_key(batch, self.key, self.order, [*self.key, *self.order])
        cur = current.select(*self.key, F.struct(*self.order).alias("_cur"))
        changes = incoming.join(cur, self.key, "left").where(
            F.col("_cur").isNull() | (F.struct(*self.order) > F.col("_cur"))).select(
            *self.key, F.when(F.col("_cur").isNull(), F.lit("INSERT"))
            .otherwise(F.lit("UPDATE")).alias("action_type"))
        self.table.publish(self.table.prepare(
            [epoch_id], merged, changes.withColumn("batch_no", F.lit(epoch_id))))
