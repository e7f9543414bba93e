"""When each journal line was first pending, posted and reversed.

An accumulating snapshot: one row per line, updated in place as batches arrive.  A
time once set never moves, so re-sent and late-changed lines keep their history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.checks import CheckFailed, duplicate_keys
from starloom.operators.dedupe import latest_per_key
from starloom.operators.publish import PublishedTable
from starloom.plans.runner import BatchLoader
from starloom.session import work_folder
from starloom.sources.tables import read_table

KEY = ["journal_id", "line_no"]
CARRIED = ["company_code", "amount", "status"]
#: Each milestone and the status that reaches it.
MILESTONES = {"pending_at": "PENDING", "posted_at": "POSTED", "reversed_at": "REVERSED"}
BASE_BATCH = -1


def line_states(lines: DataFrame) -> DataFrame:
    """One state per line and batch; of several rows the largest ``record_id`` wins."""
    return latest_per_key(lines, [*KEY, "batch_no"], ["record_id"], ["batch_no", *KEY, *CARRIED, "modified_at"], dealt_by=KEY)


def accumulate(snapshot: DataFrame, states: DataFrame) -> DataFrame:
    """Add the states of later batches to a snapshot, in one pass over both.

    The snapshot takes part as an earlier state of its lines, so its times are the
    first ones and its status is what the next state is compared with.
    """
    reached = [F.when(F.col("status") == status, F.col("modified_at")).alias(at) for at, status in MILESTONES.items()]
    rows = states.select("batch_no", *KEY, *CARRIED, *reached, F.lit(0).alias("status_changes")).unionByName(
        snapshot.select(F.lit(BASE_BATCH).alias("batch_no"), *KEY, *CARRIED, *MILESTONES, "status_changes"))
    before = F.lag("status").over(Window.partitionBy(*KEY).orderBy("batch_no"))
    changed = F.when(before.isNotNull() & (before != F.col("status")), 1).otherwise(0)
    lines = rows.withColumn("status_changes", F.col("status_changes") + changed).groupBy(*KEY).agg(
        F.max(F.struct("batch_no", *CARRIED)).alias("last"),
        *[F.min(F.when(F.col(at).isNotNull(), F.struct("batch_no", at))).alias(at) for at in MILESTONES],
        F.sum("status_changes").cast("int").alias("status_changes"))
    return lines.select(*KEY, *[f"last.{c}" for c in CARRIED], *[f"{at}.{at}" for at in MILESTONES], "status_changes").withColumn(
        "days_to_reversal", F.date_diff(F.col("reversed_at").cast("date"), F.col("posted_at").cast("date")))


class JournalLifecycleLoader(BatchLoader):
    """Publishes the snapshot batch by batch; a rerun continues after the last one."""

    package = "pkg_load_fact_gl_entry_lifecycle"
    sproc = "load_journal_lifecycle"
    target = "fact_gl_entry_lifecycle"

    def __init__(self, spark: SparkSession, lines: DataFrame, root: str):
        super().__init__(spark, root)
        self._set_batches(lines, line_states(lines))
        self.empty = spark.createDataFrame([], ", ".join(
            ["journal_id bigint", "line_no int", "company_code string", "amount decimal(18,2)", "status string",
             *[f"{at} timestamp_ntz" for at in MILESTONES], "status_changes int", "days_to_reversal int"]))
        self.table = PublishedTable(spark, f"{self.root}/{self.target}", self.empty.schema)

    def _merge(self, batches: list[int]):
        current = self.table.current()
        states = self.batches.where(F.col("batch_no").isin(*batches))
        known = current.select(*KEY, F.lit(BASE_BATCH).alias("batch_no"))
        first = F.lag("batch_no").over(Window.partitionBy(*KEY).orderBy("batch_no")).isNull()
        changes = states.select(*KEY, "batch_no").unionByName(known).withColumn(
            "action_type", F.when(first, F.lit("INSERT")).otherwise(F.lit("UPDATE"))).where(F.col("batch_no") != BASE_BATCH)
        return accumulate(current, states), changes

    def _check(self, table: DataFrame) -> None:
        if not duplicate_keys(table, KEY).isEmpty():
            raise CheckFailed("a journal line has two lifecycle rows")


def load_journal_lifecycle_fact(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the lifecycle of every journal line; ``root`` keeps the fact between runs."""
    return JournalLifecycleLoader(spark, read_table(spark, base_dir, "journal_lines"), root or work_folder(spark, "lifecycle")).run()
