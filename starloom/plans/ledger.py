"""Loads of the general-ledger warehouse: staging, account dimension, journal fact.

Sources are monthly extract batches: ``account_extracts`` (chart of accounts)
and ``journal_lines``.  Batches load in ``batch_no`` order; a batch's load
time is its ``extracted_at``.  Within a batch exact re-deliveries count once
and, when one key arrives as several different rows, the larger
``record_id`` wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import scd
from starloom.operators.dedupe import latest_per_key
from starloom.operators.fact import fact_changes, fact_history, first_arrival_keys
from starloom.operators.lookup import lookup_key
from starloom.session import cut_lineage
from starloom.sources.tables import read_table
from starloom.spec import DimensionSpec, FactSpec, UNKNOWN_TEXT

ACCOUNT_TYPE1 = ("account_name", "normal_side", "owner_email")
ACCOUNT_TYPE2 = ("account_type", "rollup_group")

# Hybrid account dimension: names and owners overwrite, classification keeps history.
ACCOUNT_SPEC = DimensionSpec(surrogate_key="account_key", natural_key=("gl_string",),
                             type1=ACCOUNT_TYPE1, type2=ACCOUNT_TYPE2)
# Flat account dimension: every attribute overwrites, no history.
ACCOUNT_FLAT_SPEC = DimensionSpec(surrogate_key="account_key", natural_key=("gl_string",),
                                  type1=ACCOUNT_TYPE1 + ACCOUNT_TYPE2)

JOURNAL_TRACKED = ("company_code", "gl_string", "posting_date", "amount", "currency",
                   "description", "status", "source_system", "entered_by")
# Journal-line fact keyed by (journal_id, line_no).
JOURNAL_SPEC = FactSpec(surrogate_key="fact_key", natural_key=("journal_id", "line_no"),
                        tracked=JOURNAL_TRACKED)

ACCOUNT_STAGE_COLUMNS = ["record_id", "batch_no", "gl_string", "company_code", "account_name",
                         "account_type", "rollup_group", "normal_side", "owner_email",
                         "budget_text"]
JOURNAL_STAGE_COLUMNS = ["record_id", "batch_no", "journal_id", "line_no", "company_code",
                         "gl_string", "posting_date", "modified_at", "amount", "currency",
                         "description", "status", "source_system", "entered_by"]

JOURNAL_FACT_COLUMNS = ["fact_key", "journal_id", "line_no", "account_key", *JOURNAL_TRACKED,
                        "load_datetime", "last_updated_datetime"]

DIMENSION_TARGET = "dim_gl_account"
FACT_TARGET = "fact_gl_entry"


# --------------------------------------------------------------------------
# Staging


def stage_latest(rows: DataFrame, key: list[str], columns: list[str], dealt_by: Sequence[str] = ()) -> DataFrame:
    """Apply every batch to an empty staging table in one aggregation.

    Each batch overwrites matched keys unconditionally, so the staged row of
    a key is the winning row (largest ``record_id``) of the last batch that
    carried it: the greatest (batch_no, record_id).
    """
    return latest_per_key(rows, key, ["batch_no", "record_id"], columns, dealt_by)


def stage_account_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging table of accounts: latest row per ``gl_string``; NULL keys rejected."""
    rows = read_table(spark, base_dir, "account_extracts").where(F.col("gl_string").isNotNull())
    return stage_latest(rows, ["gl_string"], ACCOUNT_STAGE_COLUMNS)


def stage_journal_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging table of journal lines: latest row per (journal_id, line_no)."""
    rows = read_table(spark, base_dir, "journal_lines")
    return stage_latest(rows, ["journal_id", "line_no"], JOURNAL_STAGE_COLUMNS, JOURNAL_SPEC.natural_key)


# --------------------------------------------------------------------------
# Prepared batches


def prepare_account_batches(extracts: DataFrame) -> DataFrame:
    """One row per (batch_no, gl_string): NULL keys dropped, repeats resolved,
    NULL attributes read as ``unknown``; ``load_ts`` is the batch's extract time."""
    rows = extracts.where(F.col("gl_string").isNotNull())
    winners = latest_per_key(rows, ["batch_no", "gl_string"], ["record_id"],
                             ["batch_no", "gl_string", "extracted_at",
                              *ACCOUNT_TYPE1, *ACCOUNT_TYPE2])
    return winners.select(
        "batch_no", F.col("extracted_at").alias(scd.LOAD_TS), "gl_string",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN_TEXT)).alias(c)
          for c in (*ACCOUNT_TYPE1, *ACCOUNT_TYPE2)])


def account_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_account_batches(read_table(spark, base_dir, "account_extracts"))


def prepare_journal_batches(lines: DataFrame) -> DataFrame:
    """One row per (batch_no, journal_id, line_no), the larger record_id winning.

    The rows of a journal line stay in one task, in order of their batches, as the merges need them.
    """
    winners = latest_per_key(lines, ["journal_id", "line_no", "batch_no"], ["record_id"],
                             ["batch_no", "journal_id", "line_no", "extracted_at",
                              *JOURNAL_TRACKED], dealt_by=JOURNAL_SPEC.natural_key)
    return winners.withColumnRenamed("extracted_at", scd.LOAD_TS)


def journal_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_journal_batches(read_table(spark, base_dir, "journal_lines"))


# --------------------------------------------------------------------------
# Account dimension


def account_dimension_load(spark: SparkSession, base_dir: str,
                           through_batch: int | None = None) -> scd.LoadResult:
    """The hybrid account dimension after all batches (or through one batch),
    unknown member included, with its change feed."""
    batches = account_batches(spark, base_dir)
    if through_batch is not None:
        batches = batches.where(F.col("batch_no") <= F.lit(through_batch))
    res = scd.dimension_history(batches, ACCOUNT_SPEC)
    table = res.table.unionByName(
        scd.unknown_member(spark, ACCOUNT_SPEC, batches.schema).select(*ACCOUNT_SPEC.columns))
    return scd.LoadResult(table, res.changes)


def load_account_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hybrid Type 1 / Type 2 account dimension over every extract batch."""
    return account_dimension_load(spark, base_dir).table


def load_account_dimension_type1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat account dimension: one row per account, attributes overwritten."""
    batches = account_batches(spark, base_dir)
    res = scd.type1_history(batches, ACCOUNT_FLAT_SPEC)
    return res.table.unionByName(
        scd.unknown_member(spark, ACCOUNT_FLAT_SPEC, batches.schema)
        .select(*ACCOUNT_FLAT_SPEC.columns))


def account_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per insert or update each batch of the account load performs."""
    return account_dimension_load(spark, base_dir).changes.select(
        "batch_no", "gl_string", "account_key", "action_type", "step")


def unknown_account_member(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unknown member of the account dimension, added only when missing."""
    dim = account_dimension_load(spark, base_dir).table
    return scd.ensure_unknown_member(dim, ACCOUNT_SPEC).where(F.col("account_key") == -1)


def materialized_account_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account dimension, checkpointed: many lookups read it."""
    return cut_lineage(load_account_dimension(spark, base_dir))


# --------------------------------------------------------------------------
# Single-batch steps of the dimension load


def _batch_inputs(spark: SparkSession, base_dir: str, batch_k: int | None):
    batches = account_batches(spark, base_dir)
    if batch_k is None:
        batch_k = batches.agg(F.max("batch_no")).first()[0]
    before = batches.where(F.col("batch_no") < F.lit(batch_k))
    dim = cut_lineage(scd.dimension_history(before, ACCOUNT_SPEC).table)
    batch = batches.where(F.col("batch_no") == F.lit(batch_k))
    load_ts = batch.agg(F.max(scd.LOAD_TS)).first()[0]
    start_key = scd._max_key(dim, ACCOUNT_SPEC)
    return dim, batch.drop("batch_no", scd.LOAD_TS), F.lit(load_ts).cast("timestamp_ntz"), start_key


def new_account_members(spark: SparkSession, base_dir: str,
                        batch_k: int | None = None) -> DataFrame:
    """First current versions of the accounts batch ``k`` introduces
    (default: the latest batch)."""
    dim, batch, ts, start = _batch_inputs(spark, base_dir, batch_k)
    return scd.new_members(dim, batch, ACCOUNT_SPEC, ts, start_key=start)


def account_type1_overwrite(spark: SparkSession, base_dir: str,
                            batch_k: int | None = None) -> DataFrame:
    """Versions whose Type 1 attributes batch ``k`` overwrites."""
    dim, batch, ts, _ = _batch_inputs(spark, base_dir, batch_k)
    return scd.type1_overwrite(dim, batch, ACCOUNT_SPEC, ts)


def account_type2_changes(spark: SparkSession, base_dir: str,
                          batch_k: int | None = None) -> DataFrame:
    """Current versions whose Type 2 attributes differ in batch ``k``."""
    dim, batch, _, _ = _batch_inputs(spark, base_dir, batch_k)
    return scd.type2_changes(dim, batch, ACCOUNT_SPEC, old_key="old_account_key")


def expire_account_versions(spark: SparkSession, base_dir: str,
                            batch_k: int | None = None) -> DataFrame:
    """Versions ended by batch ``k``'s Type 2 changes, after expiry."""
    dim, batch, ts, start = _batch_inputs(spark, base_dir, batch_k)
    return scd.expire_versions(dim, batch, ACCOUNT_SPEC, ts)


def new_account_versions(spark: SparkSession, base_dir: str,
                         batch_k: int | None = None) -> DataFrame:
    """New current versions inserted by batch ``k``'s Type 2 changes."""
    dim, batch, ts, start = _batch_inputs(spark, base_dir, batch_k)
    return scd.new_versions(dim, batch, ACCOUNT_SPEC, ts, start_key=start)


# --------------------------------------------------------------------------
# Journal fact


def journal_fact_load(spark: SparkSession, base_dir: str,
                      dimension: DataFrame | None = None) -> scd.LoadResult:
    """The journal fact after every batch, with resolved account keys.

    ``account_key`` is the account version valid at midnight of the posting
    date; NULL or unknown account strings get -1.
    """
    res = fact_history(journal_batches(spark, base_dir), JOURNAL_SPEC)
    dim = dimension if dimension is not None else materialized_account_dimension(spark, base_dir)
    with_key = lookup_key(res.table, dim, "account_key", ["gl_string"], ["gl_string"],
                          "account_key", at=F.col("posting_date").cast("timestamp_ntz"))
    return scd.LoadResult(with_key.select(*JOURNAL_FACT_COLUMNS), res.changes)


def journal_fact_schema(spark: SparkSession):
    """Schema of the journal fact table."""
    lines = spark.createDataFrame([], "batch_no int, journal_id bigint, line_no int, "
                                      "extracted_at timestamp_ntz, company_code string, "
                                      "gl_string string, posting_date date, "
                                      "amount decimal(18,2), currency string, "
                                      "description string, status string, "
                                      "source_system string, entered_by string, "
                                      "record_id bigint")
    table = fact_history(prepare_journal_batches(lines), JOURNAL_SPEC).table
    return table.withColumn("account_key", F.lit(None).cast("bigint")) \
        .select(*JOURNAL_FACT_COLUMNS).schema


def load_journal_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journal-line fact over every batch: inserts, in-place updates, account keys."""
    return journal_fact_load(spark, base_dir).table


def posted_journal_lines(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Current values of every fact line, for reports that need no surrogate key.

    The merges leave a line with the values of its latest staged row, so one
    aggregation over the named columns finds them.  ``load_datetime`` is the
    load time of the line's first batch.
    """
    carried = [c for c in columns if c not in (*JOURNAL_SPEC.natural_key, "load_datetime")]
    found = [F.max(F.struct("batch_no", "record_id", *carried)).alias("_row")]
    if "load_datetime" in columns:
        found.append(F.min(F.struct("batch_no", -F.col("record_id"), "extracted_at")).alias("_first"))
    lines = read_table(spark, base_dir, "journal_lines").repartition(*JOURNAL_SPEC.natural_key) \
        .groupBy(*JOURNAL_SPEC.natural_key).agg(*found)
    values = {c: F.col(f"_row.{c}") for c in carried} | {"load_datetime": F.col("_first.extracted_at")}
    return lines.select(*[values.get(c, F.col(c)).alias(c) for c in columns])


def journal_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per journal line a batch inserts or changes."""
    feed = fact_changes(journal_batches(spark, base_dir), JOURNAL_SPEC)
    return feed.select("batch_no", "journal_id", "line_no", "action_type")


def assign_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense fact keys growing with each line's batch of first arrival."""
    lines = read_table(spark, base_dir, "journal_lines").select("batch_no", "journal_id", "line_no")
    return first_arrival_keys(lines, JOURNAL_SPEC).select(
        "journal_id", "line_no", "first_batch", "fact_key")


def load_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert and update counts per target and batch; a zero count is NULL."""
    dim_feed = account_dimension_load(spark, base_dir).changes
    fact_feed = fact_changes(journal_batches(spark, base_dir), JOURNAL_SPEC)
    dim_batches = read_table(spark, base_dir, "account_extracts").select("batch_no").distinct()
    fact_batches = read_table(spark, base_dir, "journal_lines").select("batch_no").distinct()
    return action_counts(dim_feed, dim_batches, DIMENSION_TARGET).unionByName(
        action_counts(fact_feed, fact_batches, FACT_TARGET))


def action_counts(feed: DataFrame, batches: DataFrame, target: str) -> DataFrame:
    """Pivot a change feed to insert and update counts per batch.

    Every batch of the source gets a row; an action that never occurs is
    NULL rather than 0, as the run audit records it.
    """
    counts = feed.groupBy("batch_no").agg(
        F.count_if(F.col("action_type") == "INSERT").alias("i"),
        F.count_if(F.col("action_type") == "UPDATE").alias("u"))
    return batches.join(counts, "batch_no", "left").select(
        F.lit(target).alias("target"), "batch_no",
        F.when(F.col("i") > 0, F.col("i")).cast("bigint").alias("insert_count"),
        F.when(F.col("u") > 0, F.col("u")).cast("bigint").alias("update_count"))


# --------------------------------------------------------------------------
# Key lookups


DEFAULT_AS_OF = "2026-01-01 00:00:00"


def _journal_gl_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "journal_lines").select("gl_string").distinct()


def account_key_as_of(spark: SparkSession, base_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """Account key valid at time ``at`` for each distinct journal account string."""
    dim = materialized_account_dimension(spark, base_dir)
    out = lookup_key(_journal_gl_strings(spark, base_dir), dim, "account_key", ["gl_string"],
                     ["gl_string"], "account_key", at=F.to_timestamp_ntz(F.lit(at)),
                     start_col="version_start")
    return out.select("gl_string", "account_key", "version_start")


def current_account_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current account key for each distinct journal account string."""
    dim = materialized_account_dimension(spark, base_dir)
    out = lookup_key(_journal_gl_strings(spark, base_dir), dim, "account_key", ["gl_string"],
                     ["gl_string"], "account_key", start_col="version_start")
    return out.select("gl_string", "account_key", "version_start")


def account_dimension_as_of(spark: SparkSession, base_dir: str,
                            at: str = DEFAULT_AS_OF) -> DataFrame:
    """The chart of accounts as it stood at ``at`` (Type 1 values as they are now)."""
    dim = load_account_dimension(spark, base_dir)
    t = F.to_timestamp_ntz(F.lit(at))
    return dim.where((F.col("account_key") != -1) & (F.col("effective_start_datetime") <= t)
                     & (t < F.col("effective_end_datetime"))).select(
        "gl_string", "account_key", *ACCOUNT_TYPE1, *ACCOUNT_TYPE2)
