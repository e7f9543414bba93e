"""The fact of daily FX rates, merged from API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.keys import assign_dense_keys
from starloom.operators.publish import PublishedTable
from starloom.operators.runlog import RunLog
from starloom.operators.scd import BATCH, LoadResult
from starloom.plans.ingest import fx_rates
from starloom.session import cut_lineage, work_folder
from starloom.sources.tables import read_table
from starloom.spec import LAST_UPDATED, LOAD_DATETIME

FX_TARGET = "fact_fx_rate"
KEY = ["quote", "rate_date"]
FX_SCHEMA = T.StructType([
    T.StructField("fact_key", T.LongType()),
    T.StructField("quote", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("revisions", T.IntegerType()),
    T.StructField(LOAD_DATETIME, T.TimestampNTZType()),
    T.StructField(LAST_UPDATED, T.TimestampNTZType()),
])


def merge_rates(rates: DataFrame, fact: DataFrame, run: int) -> LoadResult:
    """Apply parsed responses to the fact, in order of ``response_id``.

    A rate that differs from the one before it overwrites it and counts as a
    revision.  The stored row of a quote and date comes before all new responses, so
    one ordered pass over both finds every insert and revision.  New rows get
    keys after the largest one issued.  The change feed has a row for each response;
    ``action_type`` is null where the rate was known already.
    """
    stored = fact.select(*KEY, "rate", F.col(LOAD_DATETIME).alias("at"), "fact_key", "revisions", LAST_UPDATED)
    events = rates.select("response_id", "quote", F.col("as_of").alias("rate_date"), "rate", F.col("requested_at").alias("at")) \
        .unionByName(stored, allowMissingColumns=True)
    before = F.lag("rate").over(Window.partitionBy(*KEY).orderBy("response_id"))
    action = F.when(F.col("response_id").isNull(), None).when(before.isNull(), "INSERT").when(before != F.col("rate"), "UPDATE")
    applied = cut_lineage(events.withColumn("action_type", action))

    order = lambda value: F.struct("response_id", value)
    rows = applied.groupBy(*KEY).agg(
        F.max("fact_key").alias("fact_key"),
        F.max(order("rate"))["rate"].alias("rate"),
        (F.coalesce(F.max("revisions"), F.lit(0)) + F.count_if(F.col("action_type") == "UPDATE")).cast("int").alias("revisions"),
        F.min(order("at"))["at"].alias(LOAD_DATETIME),
        F.coalesce(F.max(F.when(F.col("action_type") == "UPDATE", order("at")))["at"], F.max(LAST_UPDATED), F.min(order("at"))["at"]).alias(LAST_UPDATED))
    issued = fact.agg(F.max("fact_key")).first()[0] or 0
    new = assign_dense_keys(rows.where(F.col("fact_key").isNull()).drop("fact_key").withColumn(BATCH, F.lit(run)), "fact_key", [BATCH], KEY, start=issued)
    columns = FX_SCHEMA.fieldNames()
    return LoadResult(rows.where(F.col("fact_key").isNotNull()).select(*columns).unionByName(new.select(*columns)),
                      applied.where(F.col("response_id").isNotNull()).select(F.lit(run).alias(BATCH), "response_id", *KEY, "action_type"))


def apply_responses(responses: DataFrame, root: str) -> DataFrame:
    """Bring the rate fact under ``root`` up to date and return it.

    Responses that an earlier run applied are left out, whatever their order of
    arrival.  Responses without a date or rate have nothing to apply.
    """
    spark = responses.sparkSession
    table = PublishedTable(spark, f"{root.rstrip('/')}/{FX_TARGET}", FX_SCHEMA)
    rates = fx_rates(responses).where(F.col("as_of").isNotNull() & F.col("rate").isNotNull())
    applied = table.changes()
    if applied is not None:
        rates = rates.join(applied, "response_id", "left_anti")
    rates = cut_lineage(rates)
    if rates.isEmpty():
        return table.current()
    run = max(table.published_batches(), default=0) + 1
    log = RunLog(spark, f"{root.rstrip('/')}/_logs", "pkg_load_fact_fx_rate", "load_fx_rate_fact", FX_TARGET)
    runs = log.started([run])
    try:
        merged = merge_rates(rates, table.current(), run)
        prepared = table.prepare([run], merged.table, merged.changes)
        table.publish(prepared)
    except Exception as error:
        log.failed(runs, error)
        raise
    log.finished(runs, prepared.counts)
    return table.current()


def load_fx_rate_fact(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Daily FX rates with their revisions, one row per quote and date.

    ``root`` keeps the fact between runs (default: a fresh work folder).
    """
    return apply_responses(read_table(spark, base_dir, "api_responses"), root or work_folder(spark, "fx-fact"))
