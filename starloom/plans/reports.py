"""Serving marts and ledger reports over the loaded journal fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.timefn import month_start
from starloom.operators.lookup import versioned_left_join
from starloom.operators.serve import day_calendar, exact_sum, month_calendar, publish
from starloom.plans import ledger
from starloom.session import cut_lineage, work_folder
from starloom.sources.tables import read_table
from starloom.spec import EFFECTIVE_END, EFFECTIVE_START, IS_CURRENT, UNKNOWN_KEY, UNKNOWN_TEXT

SUSPENSE_ACCOUNT = "0000-1999-000"
KEY_ITEM_AMOUNT = 1_000_000
DEFAULT_REVIEW_DATE = "2026-12-31"
DORMANT_DAYS = 180
FX_LOOKBACK_DAYS = 7


def classify(lines: DataFrame, dim: DataFrame, at=None, prefix: str = "") -> DataFrame:
    """Add the account type and rollup group of each line's account.

    ``at`` picks the version valid at that time; without it the current version
    counts.  Lines without such a version are ``unknown``.
    """
    versions = dim.where(F.col("account_key") != UNKNOWN_KEY)
    valid = F.col(f"_d_{IS_CURRENT}") if at is None else (
        (F.col(f"_d_{EFFECTIVE_START}") <= at) & (at < F.col(f"_d_{EFFECTIVE_END}")))
    joined = versioned_left_join(lines, versions, ["gl_string"], ["gl_string"], valid, ledger.ACCOUNT_TYPE2)
    return joined.select(*lines.columns, *[F.coalesce(f"_d_{c}", F.lit(UNKNOWN_TEXT)).alias(prefix + c)
                                           for c in ledger.ACCOUNT_TYPE2])


def _mart_lines(spark: SparkSession, base_dir: str, dim: DataFrame) -> DataFrame:
    lines = ledger.posted_journal_lines(
        spark, base_dir, ["company_code", "gl_string", "posting_date", "amount", "currency"])
    return classify(lines, dim, F.col("posting_date").cast("timestamp_ntz"))


def clean_currency(col: str = "currency"):
    return F.upper(F.trim(F.col(col)))


def balance_mart(lines: DataFrame, *also: str) -> DataFrame:
    """Net, debit and credit of classified lines per month, company, class and currency.

    ``also`` names further columns to group by.
    """
    amount = F.col("amount")
    return lines.groupBy(
        month_start(F.col("posting_date")).alias("posting_month"), "company_code",
        "account_type", "rollup_group", clean_currency().alias("currency"), *also,
    ).agg(exact_sum(amount).alias("net_amount"),
          exact_sum(F.when(amount > 0, amount)).alias("debit_amount"),
          exact_sum(F.when(amount < 0, amount)).alias("credit_amount"),
          F.count(F.lit(1)).alias("line_count"))


def gl_balance_mart(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Net, debit and credit per posting month, company, classification and currency.

    The mart is published to ``path`` (default: a fresh folder) and read from there.
    """
    lines = _mart_lines(spark, base_dir, ledger.materialized_account_dimension(spark, base_dir))
    return publish(balance_mart(lines), path or work_folder(spark, "gl-balance-mart"))


def account_reclassification_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly amounts under the classification valid at posting against today's.

    Each line counts once under either reading, so what leaves one class
    arrives in another and the differences of a month sum to zero.
    """
    dim = ledger.materialized_account_dimension(spark, base_dir)
    lines = classify(_mart_lines(spark, base_dir, dim), dim, prefix="current_")
    reading = lambda prefix, posted, current: F.struct(
        *[F.col(prefix + c).alias(c) for c in ledger.ACCOUNT_TYPE2],
        posted.alias("posted"), current.alias("current"))
    amount, nothing = F.col("amount"), F.lit(None).cast("decimal(18,2)")
    both = lines.select(
        month_start(F.col("posting_date")).alias("posting_month"), "company_code",
        clean_currency().alias("currency"),
        F.inline(F.array(reading("", amount, nothing), reading("current_", nothing, amount))))
    sums = both.groupBy("posting_month", "company_code", "currency", *ledger.ACCOUNT_TYPE2).agg(
        exact_sum(F.col("posted")).alias("posted_amount"),
        exact_sum(F.col("current")).alias("current_amount"))
    return sums.withColumn("reclassified_amount", (F.col("current_amount") - F.col("posted_amount")).cast("decimal(38,2)"))


def trial_balance_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period movement and closing balance of every account, every month."""
    fact = ledger.posted_journal_lines(spark, base_dir, ["gl_string", "posting_date", "amount"])
    # One row per account and month: small, and read twice below, so it is
    # materialized once instead of recomputing the fact.
    monthly = cut_lineage(
        fact.groupBy("gl_string", month_start(F.col("posting_date")).alias("month"))
        .agg(exact_sum(F.col("amount")).alias("period_net")))
    last_month = monthly.agg(F.max("month")).first()[0]
    spans = monthly.groupBy("gl_string").agg(F.min("month").alias("first_month"))
    calendar = spans.select(F.col("gl_string").alias("_g"), F.explode(month_calendar(
        F.col("first_month"), F.lit(last_month))).alias("_m"))
    sums = monthly.select(F.col("gl_string").alias("_sg"), F.col("month").alias("_sm"),
                          "period_net")
    filled = calendar.join(sums, on=[F.col("_g").eqNullSafe(F.col("_sg")),
                                     F.col("_m") == F.col("_sm")], how="left") \
        .select(F.col("_g").alias("gl_string"), F.col("_m").alias("month"),
                F.coalesce(F.col("period_net"), F.lit(0)).cast("decimal(38,2)").alias("period_net"))
    w = Window.partitionBy("gl_string").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("gl_string", F.last_day("month").alias("month_end"), "period_net",
                         F.sum("period_net").over(w).cast("decimal(38,2)").alias("closing_balance"))


def suspense_balance_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly postings and running balance of the group suspense account per company."""
    fact = ledger.posted_journal_lines(spark, base_dir, ["gl_string", "company_code", "posting_date", "amount"])
    monthly = (fact.where(F.col("gl_string") == SUSPENSE_ACCOUNT)
               .groupBy("company_code", month_start(F.col("posting_date")).alias("posting_month"))
               .agg(F.count(F.lit(1)).alias("line_count"),
                    exact_sum(F.col("amount")).alias("net_amount")))
    w = Window.partitionBy("company_code").orderBy("posting_month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("closing_balance",
                              F.sum("net_amount").over(w).cast("decimal(38,2)"))


def top_accounts_by_activity(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The five most active accounts per company and posting month."""
    fact = ledger.posted_journal_lines(spark, base_dir, ["gl_string", "company_code", "posting_date", "amount"])
    activity = (fact.where(F.col("gl_string").isNotNull() & F.col("amount").isNotNull())
                .groupBy("company_code", month_start(F.col("posting_date")).alias("posting_month"),
                         "gl_string")
                .agg(exact_sum(F.abs(F.col("amount"))).alias("activity")))
    w = Window.partitionBy("company_code", "posting_month").orderBy(
        F.col("activity").desc(), F.col("gl_string").asc())
    ranked = activity.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "company_code", "posting_month", "rank", "gl_string", "activity")


def dormant_accounts(spark: SparkSession, base_dir: str,
                     review_date: str = DEFAULT_REVIEW_DATE) -> DataFrame:
    """Current accounts without postings in the 180 days up to the review date."""
    fact = ledger.posted_journal_lines(spark, base_dir, ["gl_string", "posting_date"])
    dim = ledger.load_account_dimension(spark, base_dir)
    t = F.to_date(F.lit(review_date))
    posted = (fact.where(F.col("posting_date") <= t).groupBy("gl_string")
              .agg(F.max("posting_date").alias("last_posting_date")))
    current = dim.where(F.col("is_current") & (F.col("account_key") != -1))
    out = current.join(posted, "gl_string", "left")
    recent = F.col("last_posting_date") > F.date_sub(t, DORMANT_DAYS)
    return out.where(~F.coalesce(recent, F.lit(False))).select(
        "gl_string", "account_key", "account_name", "last_posting_date",
        F.datediff(t, F.col("last_posting_date")).alias("days_idle"))


def unbalanced_journals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journals whose lines do not sum to zero or lack an amount."""
    fact = ledger.posted_journal_lines(spark, base_dir, ["journal_id", "amount"])
    per = fact.groupBy("journal_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum(F.col("amount")).alias("net_amount"),
        F.count_if(F.col("amount").isNull()).alias("null_amount_lines"))
    return per.where((F.col("net_amount") != 0) | (F.col("null_amount_lines") > 0))


def late_posting_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines first arriving after their posting period closed, per company and batch."""
    lines = read_table(spark, base_dir, "journal_lines")
    first = lines.groupBy("journal_id", "line_no").agg(F.min(F.struct(
        F.col("batch_no"), (-F.col("record_id")).alias("_neg_id"), F.col("company_code"),
        F.col("posting_date"), F.col("extracted_at"), F.col("amount"))).alias("f")).select("f.*")
    closed_before = F.add_months(F.trunc(F.col("extracted_at").cast("date"), "month"), -1)
    late = F.col("posting_date") < closed_before
    days_late = F.datediff(F.col("extracted_at").cast("date"), F.col("posting_date"))
    return first.groupBy("company_code", "batch_no").agg(
        F.count(F.lit(1)).alias("first_arrivals"),
        F.count_if(late).alias("late_lines"),
        exact_sum(F.when(late, F.abs(F.col("amount")))).alias("late_abs_amount"),
        F.max(F.when(late, days_late)).cast("int").alias("max_days_late"))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files that repeat rows or carry conflicting rows for one key."""
    def per_file(table: str, key_cols: list[str]) -> DataFrame:
        rows = read_table(spark, base_dir, table)
        totals = rows.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("record_id").alias("_ids"))
        keyed = rows
        for k in key_cols:
            keyed = keyed.where(F.col(k).isNotNull())
        per_key = keyed.select("source_file", *key_cols, "record_id").distinct() \
            .groupBy("source_file", *key_cols).count()
        conflicts = per_key.where(F.col("count") > 1).groupBy("source_file") \
            .agg(F.count(F.lit(1)).alias("conflicting_keys"))
        return totals.join(conflicts, "source_file", "left").select(
            F.lit(table).alias("source_table"), "source_file", "rows",
            (F.col("rows") - F.col("_ids")).alias("repeated_rows"),
            F.coalesce("conflicting_keys", F.lit(0)).cast("bigint").alias("conflicting_keys"))

    both = per_file("journal_lines", ["journal_id", "line_no"]).unionByName(
        per_file("account_extracts", ["gl_string"]))
    return both.where((F.col("repeated_rows") > 0) | (F.col("conflicting_keys") > 0))


def account_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reclassification of an account: old and new Type 2 values."""
    dim = ledger.load_account_dimension(spark, base_dir).where(F.col("account_key") != -1)
    w = Window.partitionBy("gl_string").orderBy("effective_start_datetime")
    prev = dim.select("gl_string", "effective_start_datetime", "account_type", "rollup_group",
                      F.lag("account_type").over(w).alias("old_account_type"),
                      F.lag("rollup_group").over(w).alias("old_rollup_group"),
                      F.lag("effective_start_datetime").over(w).alias("_prev"))
    return prev.where(F.col("_prev").isNotNull()).select(
        "gl_string", F.col("effective_start_datetime").alias("changed_at"),
        "old_account_type", F.col("account_type").alias("new_account_type"),
        "old_rollup_group", F.col("rollup_group").alias("new_rollup_group"))


# --------------------------------------------------------------------------
# FX conversion


def usable_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable FX rates: one per quote and day, the largest response winning."""
    from starloom.plans.ingest import ingest_fx_rates
    rates = ingest_fx_rates(spark, base_dir).where(
        F.col("as_of").isNotNull() & F.col("rate").isNotNull())
    return rates.groupBy("quote", "as_of").agg(
        F.max(F.struct("response_id", "rate")).alias("_r")).select(
        "quote", "as_of", F.col("_r.rate").alias("rate"))


def daily_rate_table(rates: DataFrame, lookback_days: int = FX_LOOKBACK_DAYS) -> DataFrame:
    """For each quote and day, the latest usable rate at most ``lookback_days`` old.

    Each rate is spread over the days it can serve and the newest one wins;
    the table has one row per quote and calendar day, bounded by the number
    of quotes times the days covered, whatever the number of fact lines.
    """
    spread = rates.select("quote", "as_of", "rate", F.explode(day_calendar(
        F.col("as_of"), F.date_add(F.col("as_of"), lookback_days))).alias("day"))
    return spread.groupBy("quote", "day").agg(F.max(F.struct("as_of", "rate")).alias("_r")) \
        .select("quote", "day", F.col("_r.as_of").alias("rate_date"),
                F.col("_r.rate").alias("usd_rate"))


def fx_converted_journal_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact line converted to US dollars at the rate valid on its posting date."""
    fact = ledger.posted_journal_lines(
        spark, base_dir, ["journal_id", "line_no", "posting_date", "amount", "currency"]) \
        .withColumn("_ccy", clean_currency())
    table = cut_lineage(daily_rate_table(usable_rates(spark, base_dir)))
    joined = versioned_left_join(fact, table, ["_ccy", "posting_date"], ["quote", "day"], None,
                                 ["rate_date", "usd_rate"])
    usd = F.col("_ccy") == "USD"
    rate_date = F.when(usd, F.col("posting_date")).otherwise(F.col("_d_rate_date"))
    rate = F.when(usd, F.lit(1.0)).otherwise(F.col("_d_usd_rate"))
    return joined.select(
        "journal_id", "line_no", "posting_date", F.col("_ccy").alias("currency"), "amount",
        rate_date.alias("rate_date"), rate.alias("usd_rate"),
        F.try_divide(F.col("amount").cast("double"), rate).alias("amount_usd"))


def fx_rate_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a quote has no usable rate, with days since its last one."""
    rates = usable_rates(spark, base_dir).select("quote", "as_of").distinct()
    span = read_table(spark, base_dir, "journal_lines").agg(
        F.min("posting_date").alias("lo"), F.max("posting_date").alias("hi")).first()
    quotes = rates.select("quote").distinct()
    calendar = quotes.select("quote", F.explode(day_calendar(F.lit(span["lo"]),
                                                             F.lit(span["hi"]))).alias("day"))
    # Rates before the calendar still count as "the latest earlier rate".
    events = calendar.select("quote", "day", F.lit(False).alias("_has")).unionByName(
        rates.select("quote", F.col("as_of").alias("day"), F.lit(True).alias("_has")))
    marked = events.groupBy("quote", "day").agg(F.max("_has").alias("_has"))
    w = Window.partitionBy("quote").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("_has"), F.col("day")), ignorenulls=True).over(w)
    out = marked.withColumn("_last", last).where(~F.col("_has"))
    in_range = (F.col("day") >= F.lit(span["lo"])) & (F.col("day") <= F.lit(span["hi"]))
    return out.where(in_range).select("quote", "day",
                                      F.datediff("day", "_last").alias("days_since_last"))


# --------------------------------------------------------------------------
# Exports and samples


def limited_journal_export(spark: SparkSession, base_dir: str, company_code: str = "1000",
                           date_from: str = "2025-01-01", date_to: str = "2025-12-31",
                           max_rows: int = 10000, requester: str = "auditor",
                           log_path: str | None = None) -> DataFrame:
    """Filtered, ordered and limited export of fact lines with requester attribution.

    Parameters are bound as literal values, never spliced into SQL text.  Every
    export is recorded in the log at ``log_path`` (default: a fresh folder).
    """
    fact = ledger.posted_journal_lines(spark, base_dir, [
        "journal_id", "line_no", "company_code", "posting_date", "gl_string", "amount", "currency",
        "description", "status"])
    picked = fact.where((F.col("company_code") == F.lit(company_code))
                        & (F.col("posting_date") >= F.to_date(F.lit(date_from)))
                        & (F.col("posting_date") <= F.to_date(F.lit(date_to))))
    order = [F.col("posting_date"), F.col("journal_id"), F.col("line_no")]
    top = picked.orderBy(*order).limit(max_rows)
    w = Window.orderBy(*order)
    export = cut_lineage(top.select(
        F.row_number().over(w).alias("export_rank"), "journal_id", "line_no", "posting_date",
        "gl_string", "amount", "currency", "description", "status",
        F.lit(requester).alias("requester")))
    log_export(spark, export, log_path or work_folder(spark, "export-log"), requester,
               {"company_code": company_code, "date_from": date_from, "date_to": date_to,
                "max_rows": max_rows})
    return export


def log_export(spark: SparkSession, export: DataFrame, log_path: str, requester: str,
               filters: dict) -> int:
    """Append requester, filters and row count of an export to the export log."""
    rows = export.count()
    entry = spark.createDataFrame(
        [(requester, str(sorted(filters.items())), rows)],
        "requester string, filters string, row_count bigint"
    ).withColumn("exported_at", F.current_timestamp())
    entry.write.mode("append").parquet(log_path)
    return rows


def audit_sample_journal_lines(spark: SparkSession, base_dir: str, seed: int = 42,
                               rate: float = 0.01, path: str | None = None) -> DataFrame:
    """Auditors' sample: every key item plus a seeded 1% draw per company and month.

    Each line's draw is a hash of (seed, journal_id, line_no) mapped to
    [0, 1), so the sample is independent of partitioning and reproducible,
    and different seeds give independent samples.  The sample is published to
    ``path`` (default: a fresh folder) with its seed in ``sample_seed``.
    """
    fact = ledger.posted_journal_lines(
        spark, base_dir, ["journal_id", "line_no", "company_code", "posting_date", "gl_string", "amount"])
    key_item = F.abs(F.col("amount")) >= F.lit(KEY_ITEM_AMOUNT)
    u = (F.xxhash64(F.lit(seed), F.col("journal_id"), F.col("line_no"))
         .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63)))
    selection = F.when(F.coalesce(key_item, F.lit(False)), F.lit("key_item")) \
        .when(u < F.lit(rate), F.lit("random"))
    sample = fact.select("journal_id", "line_no", "company_code",
                         month_start(F.col("posting_date")).alias("posting_month"), "gl_string",
                       "amount", selection.alias("selection")) \
        .where(F.col("selection").isNotNull())
    return publish(sample.withColumn("sample_seed", F.lit(seed)),
                   path or work_folder(spark, "audit-sample")).drop("sample_seed")
