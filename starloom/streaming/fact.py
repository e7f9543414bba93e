"""Continuous fact load: land streamed lines, apply their batches in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.fact import fact_history
from starloom.operators.scd import LoadResult
from starloom.plans.runner import AccountDimensionLoader, JournalFactLoader
from starloom.session import cut_lineage, store_rows
from starloom.sources.tables import read_if_written


class LandedFactLoader(JournalFactLoader):
    """Journal fact from landed lines, which may belong to batches already passed.

    ``fresh`` holds the landed lines that no earlier run applied.  Those at or
    before the last published batch are late: their journal lines are replayed
    over all landed batches, so they end as if every row had come in time.
    Published fact keys stay, and late new lines are numbered after them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str,
                 dimension: AccountDimensionLoader, lines: DataFrame, fresh: DataFrame):
        super().__init__(spark, base_dir, root, dimension, lines=lines)
        self.fresh = fresh
        self.delivered = {r[0] for r in fresh.select("batch_no").distinct().collect()}

    def pending(self, until: int | None = None) -> list[int]:
        done = self.published() - self.delivered
        return [k for k in sorted(self.batch_times())
                if k not in done and (until is None or k <= until)]

    def _merge_lines(self, batches: list[int], fact: DataFrame) -> LoadResult:
        last = max(self.published(), default=None)
        if last is None or min(batches) > last:
            return super()._merge_lines(batches, fact)
        key, tracked = list(self.spec.natural_key), list(self.spec.tracked)
        chosen = F.col("batch_no").isin(*batches)
        late = cut_lineage(self.fresh.where(chosen & (F.col("batch_no") <= last))
                           .groupBy(*key).agg(F.max("batch_no").alias("batch_no")))
        passed = store_rows(self.batches.where(F.col("batch_no") <= last).join(late, key, "left_semi"))
        replayed = fact_history(passed, self.spec).table.drop(self.spec.surrogate_key)
        known = cut_lineage(fact.select(*key, self.spec.surrogate_key).join(replayed, key))
        base = fact.join(late, key, "left_anti").unionByName(known)
        new = passed.join(fact, key, "left_anti")
        rows = self.batches.where(chosen & (F.col("batch_no") > last)).unionByName(new)
        merged = fact_history(rows, self.spec, base=base)
        mended = known.select(*key, *tracked).subtract(fact.select(*key, *tracked))
        updates = late.join(mended, key, "left_semi").withColumn("action_type", F.lit("UPDATE"))
        return LoadResult(merged.table, merged.changes.unionByName(updates))


class JournalFactStream:
    """``foreachBatch`` writer for the journal fact.

    Every micro-batch is first landed (one folder per epoch, overwritten if
    the epoch re-runs).  ``finish`` then applies the landed lines in order of
    their batches and notes the last epoch it applied.  Rows of a batch may
    arrive in any micro-batch, also after the batch was published: a later
    ``finish`` merges them into the fact.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.applied = f"{self.root}/applied"
        self.dimension = AccountDimensionLoader(spark, base_dir, f"{self.root}/tables")

    def landed(self) -> DataFrame | None:
        return read_if_written(self.spark, self.landing)

    def applied_through(self) -> int:
        """The last epoch whose lines are in the fact, -1 before the first."""
        applied = read_if_written(self.spark, self.applied)
        return -1 if applied is None else applied.agg(F.max("epoch")).first()[0]

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch") \
            .parquet(self.landing)

    def finish(self) -> DataFrame | None:
        landed = self.landed()
        if landed is None:
            return None
        done, last = self.applied_through(), landed.agg(F.max("epoch")).first()[0]
        loader = LandedFactLoader(self.spark, self.base_dir, f"{self.root}/tables", self.dimension,
                                  lines=landed.drop("epoch"), fresh=landed.where(F.col("epoch") > done))
        fact = loader.run()
        if last is not None and last > done:
            # Noted only after publishing: a run stopped in between merges the same lines again.
            self.spark.createDataFrame([(last,)], "epoch long").write.mode("append").parquet(self.applied)
        return fact
