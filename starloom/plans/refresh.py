"""Whole refresh of the ledger, from delivered files to the serving mart.

Files and rows that fail their checks are set aside before anything is loaded.  The
dimension and the fact are loaded once, with the batches between which each of
their rows held, so the ledger after any batch is a filter on them.  So are the
balances, which are summed once from the fact; the mart is built from them and
checked batch by batch.  One row in the commit log makes a batch visible in all
three tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import scd
from starloom.operators.checks import CheckFailed
from starloom.operators.dedupe import distinct_records, latest_per_key
from starloom.operators.fact import fact_versions
from starloom.operators.lookup import versioned_left_join
from starloom.operators.reconcile import compare_hashes, row_hashes
from starloom.operators.runlog import RunLog
from starloom.operators.serve import exact_sum, publish
from starloom.plans import ledger, prep
from starloom.plans.reports import balance_mart
from starloom.session import store_rows, work_folder
from starloom.sources.manifest import check_drops
from starloom.sources.tables import read_if_written, read_table
from starloom.spec import EFFECTIVE_END, EFFECTIVE_START, UNKNOWN_TEXT

COMMIT_COLUMNS = ("batch_no int, files_held bigint, rows_held bigint, rows_quarantined bigint, lines_inserted bigint, "
                  "lines_updated bigint, dimension_versions bigint, fact_lines bigint, fact_net_amount decimal(38,2)")
MEASURES = ("net_amount", "debit_amount", "credit_amount", "line_count")


CLEAN = "held IS NULL AND reject_reason IS NULL"


def judge_files(rows: DataFrame, drops: DataFrame) -> DataFrame:
    """Add ``held``: why a row's file stays out, null if one of its drops is in order."""
    passed = ~F.col("tampered") & ~F.col("replayed")
    files = check_drops(drops).groupBy(F.col("file_name").alias("source_file")).agg(
        F.when(F.bool_or(passed), "passed").when(F.bool_or("tampered"), "tampered").otherwise("replayed").alias("verdict"))
    verdict = F.coalesce("verdict", F.lit("not listed"))
    return rows.join(F.broadcast(files), "source_file", "left").withColumn("held", F.when(verdict != "passed", verdict)).drop("verdict")


def as_of_batch(rows: DataFrame, batch_no: int) -> DataFrame:
    """The rows that held after a batch."""
    return rows.where((F.col("batch_no") <= batch_no) & (F.col("until_batch").isNull() | (F.col("until_batch") > batch_no)))


def balance_history(accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Balances per class, with the batches between which they counted.

    A line counts under an account version from the batch that brought both.  If the
    version ends after the posting date, it counts there for good, else until the batch
    that ended the version.  A line is ``unknown`` while it counts under no version:
    it is added there for its whole life, and taken off where it counts elsewhere.
    """
    posted = F.col("posting_date").cast("timestamp_ntz")
    since = F.greatest("batch_no", "_d_batch_no")
    until = F.least("until_batch", F.when(posted >= F.col(f"_d_{EFFECTIVE_END}"), F.col("_d_until_batch")))
    counts = (F.col(f"_d_{EFFECTIVE_START}") <= posted) & (posted < scd.open_end()) & (until.isNull() | (since < until))
    found = versioned_left_join(fact, accounts, ["gl_string"], ["gl_string"], counts, [*ledger.ACCOUNT_TYPE2, "batch_no", "until_batch"])
    lines = found.where(F.col("_d_batch_no").isNotNull()).select(
        "posting_date", "company_code", "currency", "amount", *[F.col(f"_d_{c}").alias(c) for c in ledger.ACCOUNT_TYPE2],
        since.alias("batch_no"), until.alias("until_batch"))
    span = ("batch_no", "until_batch")
    unknown = {c: F.lit(UNKNOWN_TEXT) for c in ledger.ACCOUNT_TYPE2}
    known = store_rows(balance_mart(lines, *span))
    less = known.withColumns(unknown | {c: (-F.col(c)).cast(known.schema[c].dataType) for c in MEASURES})
    return known.unionByName(less).unionByName(balance_mart(fact.withColumns(unknown), *span))


class LedgerRefresh:
    """The tables of one refresh, in new folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def land(self, table: str, rows: DataFrame, drops: DataFrame, check) -> tuple[DataFrame, DataFrame]:
        """Write the judged rows of a table; returns them with ``held`` and ``reject_reason``, and those set aside.

        Only rows that are set aside are freed of repeats here, as the loads resolve their own.
        """
        judged = publish(check(judge_files(rows, drops)), f"{self.root}/judged/{table}")
        aside = publish(distinct_records(judged.where(f"NOT ({CLEAN})")), f"{self.root}/set_aside/{table}")
        held = aside.where(F.col("held").isNotNull())
        publish(held.groupBy("source_file", "batch_no", "held").agg(F.count(F.lit(1)).alias("rows")), f"{self.root}/held_files/{table}")
        publish(aside.where(F.col("held").isNull()), f"{self.root}/quarantine/{table}")
        return judged, aside

    def load_accounts(self, clean: DataFrame) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
        """The dimension's versions with the batches that began and ended them, and each batch's inserts and updates."""
        prepared = ledger.prepare_account_batches(clean)
        loaded = scd.dimension_history(prepared, ledger.ACCOUNT_SPEC)
        steps = loaded.changes.groupBy("account_key").agg(
            F.max(F.when(F.col("action_type") == "INSERT", F.col("batch_no"))).alias("batch_no"),
            F.max(F.when(F.col("step") == scd.TYPE2_EXPIRE, F.col("batch_no"))).alias("until_batch"))
        counts = loaded.changes.groupBy("batch_no").agg(
            F.count_if(F.col("action_type") == "INSERT"), F.count_if(F.col("action_type") == "UPDATE"))
        return publish(loaded.table.join(steps, "account_key"), f"{self.root}/{ledger.DIMENSION_TARGET}"), {r[0]: tuple(r[1:]) for r in counts.collect()}

    def load_lines(self, clean: DataFrame) -> DataFrame:
        """The fact's row versions, reconciled with the staged lines."""
        fact = publish(fact_versions(ledger.prepare_journal_batches(clean), ledger.JOURNAL_SPEC), f"{self.root}/{ledger.FACT_TARGET}")
        key, values = list(ledger.JOURNAL_SPEC.natural_key), list(ledger.JOURNAL_SPEC.tracked)
        staged = latest_per_key(row_hashes(clean, [*key, "batch_no", "record_id"], values), key, ["batch_no", "record_id"], [*key, "_h"], dealt_by=key)
        result = compare_hashes(staged, row_hashes(fact.where(F.col("until_batch").isNull()), key, values), key).first()
        if not result["matched"]:
            raise CheckFailed(f"fact differs from the staged lines: {result.asDict()}")
        return fact

    def publish_mart(self, batch_no: int, balances: DataFrame) -> tuple:
        """Write the mart as of a batch; returns its lines and net amount."""
        keys = [c for c in balances.columns if c not in (*MEASURES, "batch_no", "until_batch")]
        sums = [exact_sum(F.col(c)).alias(c) for c in MEASURES[:-1]]
        mart = as_of_batch(balances, batch_no).groupBy(*keys).agg(*sums, F.sum("line_count").alias("line_count"))
        mart = publish(mart.where(F.col("line_count") != 0), f"{self.root}/gl_balance_mart/batch={batch_no}")
        # A line that counted twice would leave another class with less than none, so only counts above zero are added up.
        lines = F.sum(F.greatest("line_count", F.lit(0)))
        return tuple(mart.agg(F.coalesce(lines, F.lit(0)), exact_sum(F.col("net_amount"))).first())

    def committed(self) -> DataFrame:
        """One row per batch that is visible."""
        log = read_if_written(self.spark, f"{self.root}/_commits")
        return self.spark.createDataFrame([], COMMIT_COLUMNS) if log is None else log

    def run(self, extracts: DataFrame, journal: DataFrame, drops: DataFrame) -> DataFrame:
        """Refresh everything and commit batch by batch."""
        accounts_in, accounts_aside = self.land("account_extracts", extracts, drops, prep.check_account_rows)
        lines_in, lines_aside = self.land("journal_lines", journal, drops, prep.check_journal_rows)
        aside = [t.select("batch_no", "source_file", "held") for t in (accounts_aside, lines_aside)]
        is_held = F.col("held").isNotNull()
        intake = {r[0]: r[1:] for r in aside[0].unionByName(aside[1]).groupBy("batch_no").agg(
            F.count_distinct(F.when(is_held, F.col("source_file"))), F.count_if(is_held), F.count_if(~is_held)).collect()}

        batches = sorted(r[0] for r in accounts_in.select("batch_no").union(lines_in.select("batch_no")).distinct().collect())
        log = lambda target: RunLog(self.spark, f"{self.root}/_logs", f"pkg_refresh_{target}", "refresh_verified_ledger", target)
        logs = {target: log(target) for target in (ledger.DIMENSION_TARGET, ledger.FACT_TARGET)}
        runs = {target: own.started(batches) for target, own in logs.items()}
        counts = {target: {} for target in logs}
        try:
            accounts, account_changes = self.load_accounts(accounts_in.where(CLEAN))
            fact = self.load_lines(lines_in.where(CLEAN))
            balances = publish(balance_history(accounts, fact), f"{self.root}/balance_history")
            first = F.col("action_type") == "INSERT"
            changes = {r[0]: r[1:] for r in fact.groupBy("batch_no").agg(F.count_if(first), F.count_if(~first)).collect()}
            dimension_versions, lines = 1, 0
            for batch_no in batches:
                added, overwritten = account_changes.get(batch_no, (0, 0))
                dimension_versions += added
                inserted, updated = changes.get(batch_no, (0, 0))
                lines += inserted
                found, net = self.publish_mart(batch_no, balances)
                if found != lines:
                    raise CheckFailed(f"the mart of batch {batch_no} has {found} lines, the fact {lines}")
                row = (batch_no, *intake.get(batch_no, (0, 0, 0)), inserted, updated, dimension_versions, lines, net)
                self.spark.createDataFrame([row], COMMIT_COLUMNS).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
                counts[ledger.DIMENSION_TARGET][batch_no] = (added or None, overwritten or None)
                counts[ledger.FACT_TARGET][batch_no] = (inserted or None, updated or None)
        except Exception as error:
            for target, own in logs.items():
                own.failed({b: run for b, run in runs[target].items() if b not in counts[target]}, error)
            raise
        finally:
            for target, own in logs.items():
                own.finished({b: runs[target][b] for b in counts[target]}, counts[target])
        return self.committed()


def refresh_verified_ledger(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh dimension, fact and mart from files and rows that pass their checks.

    ``root`` is a new folder for all tables (default: a fresh work folder).
    """
    tables = [read_table(spark, base_dir, name) for name in ("account_extracts", "journal_lines", "file_drops")]
    return LedgerRefresh(spark, root or work_folder(spark, "ledger-refresh")).run(*tables)
