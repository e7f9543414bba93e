"""Integrity and reconciliation jobs of the ledger warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import fill_missing
from starloom.operators import checks
from starloom.operators.dedupe import count_nulls, distinct_records
from starloom.operators.fact import merged_values
from starloom.operators.reconcile import reconcile
from starloom.plans import ledger
from starloom.sources.tables import read_table

# Declared maximum lengths (characters) of the account extract columns.
ACCOUNT_COLUMN_LENGTHS = {"gl_string": 50, "account_name": 255, "normal_side": 1,
                          "owner_email": 255, "account_type": 50, "rollup_group": 100}

ACCOUNT_COMPARED = ["gl_string", *ledger.ACCOUNT_TYPE1, *ledger.ACCOUNT_TYPE2]
JOURNAL_COMPARED = ["journal_id", "line_no", *ledger.JOURNAL_TRACKED]


def check_account_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs and over-long values in the required account columns."""
    return account_column_report(read_table(spark, base_dir, "account_extracts"))


def account_column_report(extracts: DataFrame) -> DataFrame:
    return checks.column_report(distinct_records(extracts), ACCOUNT_COLUMN_LENGTHS)


def guard_account_columns(extracts: DataFrame) -> None:
    """Stop a dimension load before writing when any column check fails."""
    checks.assert_no_violations(account_column_report(extracts),
                                ["null_count", "over_length_count"], "account columns")


def check_journal_batch_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journal-line keys one batch delivers as two or more different rows."""
    lines = read_table(spark, base_dir, "journal_lines")
    return checks.conflicting_keys(lines, ["batch_no", "journal_id", "line_no"]).select(
        "batch_no", "journal_id", "line_no", "distinct_rows", "record_ids")


def check_account_batch_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account keys one batch delivers as different rows, and NULL keys per batch."""
    rows = read_table(spark, base_dir, "account_extracts")
    keyed = rows.where(F.col("gl_string").isNotNull())
    conflicts = checks.conflicting_keys(keyed, ["batch_no", "gl_string"]).select(
        "batch_no", "gl_string", "distinct_rows", "record_ids",
        F.lit(None).cast("bigint").alias("null_keys"))
    nulls = (count_nulls(rows, ["gl_string"])
             .select("batch_no", F.lit(None).cast("string").alias("gl_string"),
                     F.lit(None).cast("bigint").alias("distinct_rows"),
                     F.lit(None).cast("array<bigint>").alias("record_ids"), "null_keys"))
    return conflicts.unionByName(nulls)


def check_one_current_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account strings with more than one current version (unknown member included)."""
    dim = ledger.load_account_dimension(spark, base_dir)
    return checks.more_than_one_current(dim, ["gl_string"]).select(
        "gl_string", F.col("current_versions").cast("bigint"))


def check_journal_account_fk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journal lines posted to an account string that the dimension never held."""
    lines = read_table(spark, base_dir, "journal_lines")
    dim = ledger.load_account_dimension(spark, base_dir).where(F.col("account_key") != -1)
    found = checks.orphans(lines, dim, ["gl_string"], ["gl_string"]).select(
        "record_id", "batch_no", "journal_id", "line_no", "gl_string")
    # Repeats are resolved last, so that lines in order are neither sent nor sorted.
    return distinct_records(found, most_rows=lines.count())


def check_error_log_audit_fk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged failures whose execution id matches no audited run."""
    failures = read_table(spark, base_dir, "load_failures")
    runs = read_table(spark, base_dir, "run_events").select("execution_guid")
    return checks.orphans(failures, runs, ["execution_guid"], ["execution_guid"]).select(
        "failure_id", "execution_guid", "failed_at", "packagename")


def check_version_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account versions that leave gaps or overlaps, or break the open/current rule."""
    dim = ledger.load_account_dimension(spark, base_dir).where(F.col("account_key") != -1)
    return checks.version_interval_problems(dim, ["gl_string"]).select(
        "gl_string", "effective_start_datetime", "problem")


def check_type1_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose versions disagree on their Type 1 attributes."""
    dim = ledger.load_account_dimension(spark, base_dir)
    return checks.attribute_variants(dim, ["gl_string"], ledger.ACCOUNT_TYPE1).select(
        "gl_string", F.col("versions").cast("bigint"), F.col("type1_variants").cast("bigint"))


def check_dimension_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows added per batch against the inserts the load reported."""
    extracts = read_table(spark, base_dir, "account_extracts")
    res = ledger.account_dimension_load(spark, base_dir)
    batch_times = extracts.groupBy("batch_no").agg(F.max("extracted_at").alias("load_datetime"))
    created = (res.table.where(F.col("account_key") != -1)
               .groupBy("load_datetime").agg(F.count(F.lit(1)).alias("_added")))
    per_batch = batch_times.join(created, "load_datetime", "left") \
        .select("batch_no", F.coalesce("_added", F.lit(0)).alias("_added"))
    counts = ledger.action_counts(res.changes, extracts.select("batch_no").distinct(),
                                  ledger.DIMENSION_TARGET)
    w = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    grown = per_batch.select("batch_no", F.sum("_added").over(w).cast("bigint").alias("rows_after"))
    prev = Window.orderBy("batch_no")
    out = grown.join(counts, "batch_no", "left").select(
        "batch_no", "rows_after",
        (F.col("rows_after") - F.coalesce(F.lag("rows_after").over(prev), F.lit(0)))
        .cast("bigint").alias("growth"),
        F.coalesce(F.col("insert_count"), F.lit(0)).cast("bigint").alias("inserts"))
    return out.withColumn("ok", F.col("growth") == F.col("inserts"))


def reconcile_dimension_to_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged accounts against current dimension rows, by counts and fingerprints."""
    staged = ledger.stage_account_extracts(spark, base_dir)
    left = staged.select("gl_string", *[fill_missing(F.col(c)).alias(c)
                                        for c in (*ledger.ACCOUNT_TYPE1, *ledger.ACCOUNT_TYPE2)])
    dim = ledger.load_account_dimension(spark, base_dir)
    right = dim.where((F.col("account_key") != -1) & F.col("is_current"))
    return reconcile(left, right, ["gl_string"], ACCOUNT_COMPARED)


def reconcile_stage_to_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged journal lines against the journal fact, by counts and fingerprints."""
    staged = ledger.stage_journal_lines(spark, base_dir)
    fact = merged_values(ledger.journal_batches(spark, base_dir), ledger.JOURNAL_SPEC)
    return reconcile(staged, fact, ["journal_id", "line_no"], JOURNAL_COMPARED)


def guard_stage_to_fact(staged: DataFrame, fact: DataFrame) -> None:
    """Fail the load when the fact does not reconcile with staging."""
    row = reconcile(staged, fact, ["journal_id", "line_no"], JOURNAL_COMPARED).first()
    if not row["matched"]:
        raise checks.CheckFailed(f"stage and fact differ: {row.asDict()}")
