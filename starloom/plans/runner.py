"""Batch-by-batch loaders that publish every batch all or nothing.

These run the same merges as the one-pass loads, but one extract batch at a
time on top of the last published snapshot, as a scheduled warehouse load
does.  Each batch: ensure the unknown member, merge, write a new snapshot,
check it (unique keys, one current version, valid foreign keys), publish it
through the table's log, and record start, counts and end events -- or a
failure record, leaving the published table untouched.  Batches already in
the log are skipped, so a restarted run continues where the last published
batch left off and never applies a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators import scd
from starloom.operators.checks import CheckFailed, duplicate_keys, more_than_one_current, orphans
from starloom.operators.dedupe import count_nulls, latest_per_key
from starloom.operators.fact import fact_history
from starloom.operators.lookup import lookup_key
from starloom.operators.publish import Prepared, PublishedTable
from starloom.operators.runlog import RunLog
from starloom.plans import checks, ledger
from starloom.session import cut_lineage, store_rows
from starloom.sources.tables import read_table


class BatchLoader:
    """Common driver loop: pending batches, run log, prepare, check, publish."""

    package = "loader"
    sproc = "loader"
    target = "table"

    def __init__(self, spark: SparkSession, root: str, log_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_root = log_root or f"{self.root}/_logs"
        self._times = None
        self._done = None

    # subclasses provide: self.table (PublishedTable), self.batches, _merge(k)

    def _set_batches(self, source: DataFrame, batches: DataFrame) -> None:
        """Keep the prepared rows in a shared folder, so each step reads them
        without recomputing."""
        self.source = source
        self.batches = store_rows(batches)

    def _follow_batches(self, source: DataFrame, batches: DataFrame) -> None:
        """Prepare rows only as they are merged.  For large tables whose merge reads
        them once: rows that are already dealt by key aren't sent again."""
        self.source, self.batches = source, batches

    def batch_times(self) -> dict[int, object]:
        """Number and extract time of every delivered batch, also of one whose
        rows are all rejected: one small row per batch to the driver."""
        if self._times is None:
            rows = self.source.groupBy("batch_no").agg(F.max("extracted_at").alias("t")).collect()
            self._times = {r["batch_no"]: r["t"] for r in rows}
        return self._times

    def published(self) -> set[int]:
        if self._done is None:
            self._done = self.table.published_batches()
        return self._done

    def pending(self, until: int | None = None) -> list[int]:
        done = self.published()
        return [k for k in sorted(self.batch_times())
                if k not in done and (until is None or k <= until)]

    def prepare_batches(self, batches: list[int]) -> Prepared:
        """Merge the batches onto the published table, write and check the result."""
        table, changes = self._merge(batches)
        prepared = self.table.prepare(batches, table, changes)
        self._check(self.table.read_prepared(prepared))
        return prepared

    def prepare_batch(self, k: int) -> Prepared:
        return self.prepare_batches([k])

    def run(self, until: int | None = None) -> DataFrame:
        """Apply every pending batch (up to ``until``) in order.

        The merge of several batches runs in one pass and their snapshot
        becomes visible at once.  If that fails, the batches are tried again
        in halves: those before the broken batch are published, the broken
        one is logged as a failure and raised.  Later batches build on it, so
        they stay pending and their runs have no end event.
        """
        pending = self.pending(until)
        if pending:
            log = RunLog(self.spark, self.log_root, self.package, self.sproc, self.target)
            self._apply(log, log.started(pending))
        return self.table.current()

    def _apply(self, log: RunLog, runs: dict) -> None:
        batches, prepared = sorted(runs), None
        try:
            prepared = self.prepare_batches(batches)
            self.table.publish(prepared)
        except Exception as exc:
            if prepared is not None or len(batches) == 1:
                log.failed(runs, exc)
                raise
        if prepared is None:
            half = len(batches) // 2
            for part in (batches[:half], batches[half:]):
                self._apply(log, {b: runs[b] for b in part})
            return
        self.published().update(batches)
        log.finished(runs, prepared.counts)


class AccountDimensionLoader(BatchLoader):
    """Hybrid account dimension, one batch at a time.

    Missing attributes load as ``unknown``.  With ``strict`` a batch that
    holds a missing or over-long required value stops before anything is written.
    """

    package = "pkg_load_dim_gl_account"
    sproc = "dbo.usp_load_dim_gl_account"
    target = ledger.DIMENSION_TARGET
    spec = ledger.ACCOUNT_SPEC

    def __init__(self, spark: SparkSession, base_dir: str, root: str,
                 log_root: str | None = None, strict: bool = False):
        super().__init__(spark, root, log_root)
        self.strict = strict
        extracts = read_table(spark, base_dir, "account_extracts")
        self._set_batches(extracts, ledger.prepare_account_batches(extracts))
        schema = scd.dimension_history(self.batches.limit(0), self.spec).table.schema
        self.table = PublishedTable(spark, f"{self.root}/{self.target}", schema)

    def _merge(self, batches: list[int]):
        if self.strict:
            checks.guard_account_columns(self.source.where(F.col("batch_no").isin(*batches)))
        dim = scd.ensure_unknown_member(self.table.current(), self.spec)
        rows = self.batches.where(F.col("batch_no").isin(*batches))
        res = scd.dimension_history(rows, self.spec, base=dim)
        return res.table, res.changes

    def _check(self, table: DataFrame) -> None:
        if not duplicate_keys(table, [self.spec.surrogate_key]).isEmpty():
            raise CheckFailed("duplicate account keys")
        if not more_than_one_current(table, self.spec.natural_key).isEmpty():
            raise CheckFailed("more than one current version of an account")


class FlatAccountDimensionLoader(AccountDimensionLoader):
    """Type 1 account dimension: with no Type 2 columns no version ever ends."""

    package = "pkg_load_dim_gl_account_t1"
    sproc = "dbo.usp_load_dim_gl_account_flat"
    target = "dim_gl_account_flat"
    spec = ledger.ACCOUNT_FLAT_SPEC


class JournalFactLoader(BatchLoader):
    """Journal fact, one batch at a time, after the same dimension batch."""

    package = "pkg_load_fact_gl_entry"
    sproc = "dbo.usp_load_fact_gl_entry"
    target = ledger.FACT_TARGET
    spec = ledger.JOURNAL_SPEC

    def __init__(self, spark: SparkSession, base_dir: str, root: str,
                 dimension: AccountDimensionLoader, log_root: str | None = None,
                 lines: DataFrame | None = None):
        super().__init__(spark, root, log_root)
        lines = read_table(spark, base_dir, "journal_lines") if lines is None else lines
        self._follow_batches(lines, ledger.prepare_journal_batches(lines))
        self.dimension = dimension
        schema = ledger.journal_fact_schema(spark)
        self.table = PublishedTable(spark, f"{self.root}/{self.target}", schema)

    def run(self, until: int | None = None) -> DataFrame:
        pending = self.pending(until)
        if pending:
            self.dimension.run(until=max(pending))
        return super().run(until)

    def _merge(self, batches: list[int]):
        self.dimension.run(until=max(batches))
        dim = cut_lineage(self.dimension.table.current())
        res = self._merge_lines(batches, self.table.current().drop("account_key"))
        resolved = lookup_key(res.table, dim, "account_key", ["gl_string"], ["gl_string"],
                              "account_key", at=F.col("posting_date").cast("timestamp_ntz"))
        return resolved.select(*ledger.JOURNAL_FACT_COLUMNS), res.changes

    def _merge_lines(self, batches: list[int], fact: DataFrame) -> scd.LoadResult:
        rows = self.batches.where(F.col("batch_no").isin(*batches))
        return fact_history(rows, self.spec, base=fact)

    def _check(self, table: DataFrame) -> None:
        if not duplicate_keys(table, list(self.spec.natural_key)).isEmpty():
            raise CheckFailed("duplicate journal line keys")
        dim = self.dimension.table.current()
        bad = orphans(table.where(F.col("account_key") != -1), dim, ["account_key"],
                      ["account_key"])
        if not bad.isEmpty():
            raise CheckFailed("fact rows point at missing account versions")


class StagingLoader(BatchLoader):
    """Staging merge on a key: matched keys overwritten, new keys inserted.

    Rows without a whole key are rejected; ``rejected`` counts them per batch.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, key: list[str],
                 columns: list[str], root: str, name: str, package: str, sproc: str,
                 log_root: str | None = None):
        super().__init__(spark, root, log_root)
        self.key = key
        self.columns = columns
        self.package, self.sproc, self.target = package, sproc, name
        keyed = rows
        for c in key:
            keyed = keyed.where(F.col(c).isNotNull())
        self._follow_batches(rows, latest_per_key(keyed, [*key, "batch_no"], ["record_id"], columns, dealt_by=key))
        self.table = PublishedTable(spark, f"{self.root}/{name}",
                                    self.batches.select(*columns).schema)

    def prepare_batches(self, batches: list[int]) -> Prepared:
        prepared = super().prepare_batches(batches)
        delivered = self.source.where(F.col("batch_no").isin(*batches))
        count_nulls(delivered, self.key).write.parquet(f"{prepared.snapshot}_rejected")
        return prepared

    def rejected(self) -> DataFrame:
        """``null_keys``, the rejected rows of each published batch that had any."""
        log = self.table.log()
        snapshots = [] if log is None else log.select("snapshot").distinct().collect()
        if not snapshots:
            return count_nulls(self.source.limit(0), self.key)
        return self.spark.read.parquet(*[f"{r['snapshot']}_rejected" for r in snapshots])

    def _merge(self, batches: list[int]):
        rows = self.batches.where(F.col("batch_no").isin(*batches)).select(*self.columns)
        first = F.col("batch_no") == F.min("batch_no").over(Window.partitionBy(*self.key))
        known, arrived = rows, rows.select(*self.key, "batch_no", first.alias("_first"))
        if self.published():
            known = self.table.current().unionByName(rows)
            staged = self.table.current().select(*self.key, F.lit(True).alias("_staged"))
            arrived = arrived.join(staged, self.key, "left").withColumn("_first", F.col("_first") & F.col("_staged").isNull())
        merged = latest_per_key(known, self.key, ["batch_no", "record_id"], self.columns)
        changes = arrived.select("batch_no", *self.key, F.when(F.col("_first"), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("action_type"))
        return merged, changes

    def _check(self, table: DataFrame) -> None:
        if not duplicate_keys(table, self.key).isEmpty():
            raise CheckFailed(f"duplicate keys in {self.target}")
