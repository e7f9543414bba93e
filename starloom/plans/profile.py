"""Approximate and statistical profiles of the journal lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.timefn import month_start
from starloom.operators.dedupe import distinct_records
from starloom.operators.outliers import unusual_rows
from starloom.plans import ledger
from starloom.sources.tables import read_table

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01
LATE_DAYS = 60


def approx_distinct_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct accounts and journals per company and month."""
    lines = read_table(spark, base_dir, "journal_lines")
    return lines.groupBy("company_code", month_start(F.col("posting_date")).alias("posting_month")) \
        .agg(F.approx_count_distinct("gl_string", DISTINCT_RSD).cast("double").alias("est_accounts"),
             F.approx_count_distinct("journal_id", DISTINCT_RSD).cast("double")
             .alias("est_journals"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of absolute line amounts per source system."""
    lines = distinct_records(read_table(spark, base_dir, "journal_lines")
                             .select("record_id", "source_system", "amount"))
    a = F.abs(F.col("amount")).cast("double")
    q = F.percentile_approx(a, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lines.where(F.col("amount").isNotNull()).groupBy("source_system").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "source_system", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_heavy_accounts(spark: SparkSession, base_dir: str,
                          min_share: float = HEAVY_SHARE) -> DataFrame:
    """Accounts holding at least 1% of a batch's lines.

    Shares come from exact counts: a grouped count pre-aggregates on the map
    side, so it costs no more than a sketch here and has no error.
    """
    lines = distinct_records(read_table(spark, base_dir, "journal_lines")
                             .select("record_id", "batch_no", "gl_string"))
    keyed = lines.where(F.col("gl_string").isNotNull())
    per = keyed.groupBy("batch_no", "gl_string").agg(F.count(F.lit(1)).alias("n"))
    totals = keyed.groupBy("batch_no").agg(F.count(F.lit(1)).alias("total"))
    return per.join(totals, "batch_no").select(
        "batch_no", "gl_string", (F.col("n") / F.col("total")).alias("est_share")) \
        .where(F.col("est_share") >= min_share)


def unusual_posting_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every fact line for unusual postings against its account's own history.

    A line is flagged for an amount far from the account's median, for a user or
    company that hardly ever posts there, or for weekend or late (over 60 days)
    posting where that is rare.  ``reason`` names the strongest signal.
    """
    lines = ledger.posted_journal_lines(spark, base_dir, [
        "journal_id", "line_no", "gl_string", "company_code", "entered_by", "amount", "posting_date",
        "load_datetime"])
    lines = lines.withColumn("weekend", F.dayofweek("posting_date").isin(1, 7)).withColumn(
        "late", F.datediff(F.col("load_datetime").cast("date"), "posting_date") > LATE_DAYS)
    scored = unusual_rows(lines, "gl_string", "amount", ["company_code", "entered_by", "weekend", "late"])
    return scored.drop("load_datetime").withColumn("flagged", F.col("score") >= 1)
