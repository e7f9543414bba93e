"""Repairs of a loaded fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.lookup import versioned_left_join
from starloom.operators.serve import publish
from starloom.plans import ledger
from starloom.session import cut_lineage, store_rows, work_folder
from starloom.spec import EFFECTIVE_START, UNKNOWN_KEY


def resolve_late_accounts(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find an account for the fact lines that have the unknown one.

    A line posted before its account reached the dimension gets the account's
    earliest version.  Returns all lines with ``late_key`` and ``version_start``,
    which are null where nothing is to repair.
    """
    first = accounts.where(F.col("account_key") != UNKNOWN_KEY).groupBy("gl_string").agg(
        F.min(F.struct(EFFECTIVE_START, "account_key")).alias("first")).select(
        "gl_string", F.col("first.account_key").alias("late_key"), F.col(f"first.{EFFECTIVE_START}").alias("version_start"))
    found = versioned_left_join(fact, cut_lineage(first), ["gl_string"], ["gl_string"], F.col("account_key") == UNKNOWN_KEY,
                                ["late_key", "version_start"])
    return found.select(*fact.columns, F.col("_d_late_key").alias("late_key"), F.col("_d_version_start").alias("version_start"))


def repair_fact(fact: DataFrame, accounts: DataFrame, path: str) -> DataFrame:
    """Publish the repaired fact at ``path`` and return the lines that were repaired."""
    found = resolve_late_accounts(fact, accounts)
    publish(found.withColumn("account_key", F.coalesce("late_key", "account_key")).select(*fact.columns), path)
    return found.where(F.col("late_key").isNotNull()).select(
        "journal_id", "line_no", "gl_string", "posting_date", F.col("late_key").alias("account_key"), "version_start")


def repair_late_account_keys(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Move journal lines from the unknown account to one that arrived after them.

    The repaired fact is written to ``path`` (default: a fresh folder).
    """
    accounts = ledger.materialized_account_dimension(spark, base_dir)
    fact = store_rows(ledger.journal_fact_load(spark, base_dir, accounts).table)
    return repair_fact(fact, accounts, path or work_folder(spark, "repaired-fact"))
