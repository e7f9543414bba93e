"""Load-operations jobs: run audit, error log and their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.timefn import month_start
from starloom.operators import audit
from starloom.operators.serve import day_calendar
from starloom.sources.tables import read_table

SPIKE_MIN_FAILURES = 3
SPIKE_FACTOR = 3
SPIKE_DAYS = 7


def run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row per load execution from emitted events and logged failures."""
    return audit.run_audit(read_table(spark, base_dir, "run_events"),
                           read_table(spark, base_dir, "load_failures"))


def load_error_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One formatted error record per caught load failure."""
    return audit.error_log(read_table(spark, base_dir, "load_failures"))


def daily_audit_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing scheduled runs per package and machine, and error spikes per machine."""
    events = audit.unique_events(read_table(spark, base_dir, "run_events"))
    failures = read_table(spark, base_dir, "load_failures")
    config = read_table(spark, base_dir, "etl_config").where(F.col("is_active"))

    span = events.select(F.col("event_ts").cast("date").alias("d")).unionByName(
        failures.select(F.col("failed_at").cast("date").alias("d"))) \
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    calendar = F.explode(day_calendar(F.lit(span["lo"]), F.lit(span["hi"]))).alias("day")

    runs = events.groupBy("execution_guid").agg(
        F.min(F.struct("event_ts", "sproc_name", "machinename")).alias("_f")).select(
        F.col("_f.event_ts").cast("date").alias("day"), F.col("_f.sproc_name").alias("sproc_name"),
        F.col("_f.machinename").alias("machinename"))
    packaged = runs.join(config.select("package_name", "sproc_name"), "sproc_name", "inner")
    slots = packaged.select("package_name", "machinename").distinct()
    ran = packaged.select("day", "package_name", "machinename").distinct()
    expected = slots.select("package_name", "machinename", calendar)
    missing = expected.join(ran, ["day", "package_name", "machinename"], "left_anti").select(
        "day", F.lit("missing_run").alias("kind"), "machinename", "package_name",
        F.lit(0).cast("bigint").alias("value"))

    per_day = failures.groupBy(F.col("failed_at").cast("date").alias("day"),
                               F.col("server_name").alias("machinename")).count()
    servers = failures.select(F.col("server_name").alias("machinename")).distinct()
    grid = servers.select("machinename", calendar).join(per_day, ["day", "machinename"], "left") \
        .withColumn("count", F.coalesce("count", F.lit(0)))
    w = Window.partitionBy("machinename").orderBy("day").rowsBetween(-SPIKE_DAYS, -1)
    trailing = F.coalesce(F.sum("count").over(w), F.lit(0)) / F.lit(SPIKE_DAYS)
    spikes = grid.withColumn("_mean", trailing).where(
        (F.col("count") >= SPIKE_MIN_FAILURES) & (F.col("count") > SPIKE_FACTOR * F.col("_mean")))
    spikes = spikes.select("day", F.lit("error_spike").alias("kind"), "machinename",
                           F.lit(None).cast("string").alias("package_name"),
                           F.col("count").cast("bigint").alias("value"))
    return missing.unionByName(spikes)


def package_run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly outcomes and nearest-rank duration percentiles per loader."""
    runs = run_audit(spark, base_dir)
    dur = "duration_seconds"
    return runs.groupBy("sproc_name", month_start(F.col("start_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "INCOMPLETE").alias("incomplete"),
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {dur})").cast("int")
        .alias("median_seconds"),
        F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {dur})").cast("int")
        .alias("p95_seconds"))


def run_duration_anomalies(spark: SparkSession, base_dir: str, history: int = 30,
                           min_history: int = 5, threshold: float = 3.5) -> DataFrame:
    """Runs whose duration or counts depart from their loader's past runs.

    The model per loader is the mean and standard deviation of the previous
    ``history`` finished runs (a trailing window ordered by start time);
    a run is flagged when any measure lies more than ``threshold`` standard
    deviations away, given at least ``min_history`` earlier runs.
    """
    runs = run_audit(spark, base_dir)
    w = Window.partitionBy("sproc_name").orderBy("start_time", "execution_guid") \
        .rowsBetween(-history, -1)
    out = runs
    zs = []
    for m in ("duration_seconds", "insert_count", "update_count"):
        mean = F.avg(m).over(w)
        sd = F.stddev_samp(m).over(w)
        n = F.count(m).over(w)
        z = F.when((n >= min_history) & (sd > 0), (F.col(m) - mean) / sd)
        out = out.withColumn(f"expected_{m}", mean).withColumn(f"z_{m}", z)
        zs.append(F.coalesce(F.abs(F.col(f"z_{m}")) > threshold, F.lit(False)))
    flag = zs[0] | zs[1] | zs[2]
    return out.select("execution_guid", "sproc_name", "start_time", "status",
                      "duration_seconds", "expected_duration_seconds", "z_duration_seconds",
                      "insert_count", "z_insert_count", "update_count", "z_update_count",
                      flag.alias("is_anomaly"))
