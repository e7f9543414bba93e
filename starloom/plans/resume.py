"""Resumable loads and the whole-ledger load entry point."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import checks, ledger
from starloom.plans.runner import (AccountDimensionLoader, FlatAccountDimensionLoader,
                                   JournalFactLoader, StagingLoader)
from starloom.session import work_folder
from starloom.sources.tables import read_table

logger = logging.getLogger(__name__)


def resume_dimension_load(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Continue the account dimension load kept under ``root`` to the last batch.

    Published batches are skipped; a batch written but never published is
    invisible and is redone.
    """
    return AccountDimensionLoader(spark, base_dir, root).run()


def resume_fact_load(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Continue the journal fact load (and its dimension) kept under ``root``."""
    dimension = AccountDimensionLoader(spark, base_dir, root)
    return JournalFactLoader(spark, base_dir, root, dimension).run()


# Packages by the table they load, in dependency order, with their prerequisites.
DEPENDS_ON = {
    "gl_account": (),
    "gl_line": (),
    "dim_gl_account": ("gl_account",),
    "dim_gl_account_flat": ("gl_account",),
    "fact_gl_entry": ("gl_line", "dim_gl_account"),
}


def ledger_loaders(spark: SparkSession, base_dir: str, root: str, strict: bool = False) -> dict:
    """The loader of every ledger table, sharing one state folder."""
    accounts = read_table(spark, base_dir, "account_extracts")
    lines = read_table(spark, base_dir, "journal_lines")
    dimension = AccountDimensionLoader(spark, base_dir, root, strict=strict)
    return {
        "gl_account": StagingLoader(spark, accounts, ["gl_string"], ledger.ACCOUNT_STAGE_COLUMNS,
                                    root, "gl_account", "pkg_merge_stg_gl_account",
                                    "gl.usp_merge_gl_account"),
        "gl_line": StagingLoader(spark, lines, ["journal_id", "line_no"],
                                 ledger.JOURNAL_STAGE_COLUMNS, root, "gl_line",
                                 "pkg_merge_stg_gl_line", "gl.usp_merge_gl_line"),
        "dim_gl_account": dimension,
        "dim_gl_account_flat": FlatAccountDimensionLoader(spark, base_dir, root, strict=strict),
        "fact_gl_entry": JournalFactLoader(spark, base_dir, root, dimension),
    }


def run_active_loads(spark: SparkSession, base_dir: str, root: str | None = None,
                     strict: bool = False) -> DataFrame:
    """Run every active ledger package on its pending batches, in dependency order.

    Each package publishes its batches under ``root`` (default: a fresh work
    folder) and writes run events.  A package that breaks on a batch is logged
    and keeps its earlier batches; packages that depend on it stop before that
    batch, all others go on.  A complete fact must reconcile with staging.
    ``strict`` stops account batches that fail the column check.  Returns the
    published counts per package and batch (zero counts NULL).
    """
    config = read_table(spark, base_dir, "etl_config").where(
        F.col("is_active") & F.col("table_name").isin(*DEPENDS_ON))
    packages = {r["table_name"]: r["package_name"]
                for r in config.select("table_name", "package_name").collect()}
    loaders = ledger_loaders(spark, base_dir, root or work_folder(spark, "ledger"), strict)
    stopped: dict[str, int] = {}
    for table, needs in DEPENDS_ON.items():
        if table not in packages:
            continue
        limits = [stopped[n] - 1 for n in needs if n in stopped]
        try:
            loaders[table].run(until=min(limits, default=None))
        except Exception as exc:
            logger.warning("%s stopped: %s", packages[table], exc)
        left = loaders[table].pending()
        if left:
            stopped[table] = left[0]
    staged, fact = loaders["gl_line"], loaders["fact_gl_entry"]
    if {"gl_line", "fact_gl_entry"} <= packages.keys() - stopped.keys():
        checks.guard_stage_to_fact(staged.table.current(), fact.table.current())
    counts = [loaders[t].table.counts().select(
        F.lit(package).alias("package_name"), "batch_no",
        F.when(F.col("insert_count") > 0, F.col("insert_count")).alias("insert_count"),
        F.when(F.col("update_count") > 0, F.col("update_count")).alias("update_count"))
        for t, package in packages.items()]
    none = spark.createDataFrame([], "package_name string, batch_no int, insert_count bigint, update_count bigint")
    return reduce(DataFrame.unionByName, counts, none)
