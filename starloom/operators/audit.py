"""Run audit and error log built from appended events, set-based.

Loaders append events (``start``, ``counts``, ``end``) and failures instead
of editing one audit row in place.  The audit table is a pure function of
those append-only inputs, so delivery twice or late changes nothing once
the events are deduplicated by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.timefn import seconds_crossed

ERROR_ID = 100000
MESSAGE_LIMIT = 1000

AUDIT_COLUMNS = ["execution_guid", "packagename", "package_id", "machinename", "sproc_name",
                 "userid", "start_time", "insert_count", "update_count", "delete_count",
                 "error_count", "end_time", "duration_seconds", "status", "created_datetime",
                 "modified_datetime"]


def event_identity(events: DataFrame) -> list[str]:
    """The columns that identify an event: everything but its arrival time."""
    return [c for c in events.columns if c != "received_at"]


def unique_events(events: DataFrame) -> DataFrame:
    """Each event once.  A redelivery repeats the event (id and content) with
    a later arrival time; rows that share an id but differ in content are
    different events and are all kept."""
    return events.groupBy(*event_identity(events)).agg(
        F.min("received_at").alias("received_at")).select(*events.columns)


def run_partials(events: DataFrame) -> DataFrame:
    """Mergeable per-run aggregates of deduplicated events.

    Every field is a min or max (of a struct where a value rides along), so
    partial results of different event sets merge with the same functions;
    the streaming audit relies on that.
    """
    et = F.col("event_type")
    ctx = F.struct(F.col("event_ts"), F.col("event_id"), F.col("packagename"),
                   F.col("package_id"), F.col("machinename"), F.col("sproc_name"), F.col("userid"))
    counts = F.struct(F.col("event_ts"), F.col("event_id"), F.col("insert_count"),
                      F.col("update_count"))
    return events.groupBy("execution_guid").agg(
        F.min(ctx).alias("first_event"),
        F.min(F.when(et == "start", F.col("event_ts"))).alias("start_event_ts"),
        F.max(F.when(et == "counts", counts)).alias("last_counts"),
        F.max(F.when(et == "end", F.col("event_ts"))).alias("end_event_ts"),
        F.min("event_ts").alias("created_datetime"),
        F.max("event_ts").alias("modified_datetime"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine several partial rows of one run into one."""
    return partials.groupBy("execution_guid").agg(
        F.min("first_event").alias("first_event"),
        F.min("start_event_ts").alias("start_event_ts"),
        F.max("last_counts").alias("last_counts"),
        F.max("end_event_ts").alias("end_event_ts"),
        F.min("created_datetime").alias("created_datetime"),
        F.max("modified_datetime").alias("modified_datetime"))


def finish_audit(partials: DataFrame, failures: DataFrame) -> DataFrame:
    """Audit rows from per-run partials and the failure log."""
    errors = failures.where(F.col("execution_guid").isNotNull()).groupBy("execution_guid") \
        .agg(F.count(F.lit(1)).alias("_errors"))
    p = partials.join(errors, "execution_guid", "left")
    start = F.coalesce(F.col("start_event_ts"), F.col("created_datetime"))
    end = F.col("end_event_ts")
    error_count = F.coalesce(F.col("_errors"), F.lit(0)).cast("int")
    status = (F.when(error_count > 0, F.lit("FAILED"))
              .when(end.isNotNull(), F.lit("SUCCEEDED")).otherwise(F.lit("INCOMPLETE")))
    return p.select(
        "execution_guid",
        F.col("first_event.packagename").alias("packagename"),
        F.col("first_event.package_id").alias("package_id"),
        F.col("first_event.machinename").alias("machinename"),
        F.col("first_event.sproc_name").alias("sproc_name"),
        F.col("first_event.userid").alias("userid"),
        start.alias("start_time"),
        F.col("last_counts.insert_count").cast("int").alias("insert_count"),
        F.col("last_counts.update_count").cast("int").alias("update_count"),
        F.lit(None).cast("int").alias("delete_count"),
        error_count.alias("error_count"),
        end.alias("end_time"),
        seconds_crossed(start, end).alias("duration_seconds"),
        status.alias("status"),
        "created_datetime", "modified_datetime")


def run_audit(events: DataFrame, failures: DataFrame) -> DataFrame:
    """One audit row per execution from its events and logged failures."""
    return finish_audit(run_partials(unique_events(events)), failures)


def error_message(number: Column, severity: Column, state: Column, line: Column,
                  procedure: Column, message: Column, limit: int = MESSAGE_LIMIT) -> Column:
    """The formatted failure text, cut to ``limit`` characters."""
    def num(c: Column) -> Column:
        return F.coalesce(c, F.lit(-1)).cast("string")

    text = F.concat(F.lit("Error: "), num(number), F.lit(" Severity: "), num(severity),
                    F.lit(" State: "), num(state), F.lit(" Line: "), num(line),
                    F.lit(" Procedure: "), F.coalesce(procedure, F.lit("")),
                    F.lit(" MSG: "), F.coalesce(message, F.lit("")))
    return F.substring(text, 1, limit)


def error_log(failures: DataFrame) -> DataFrame:
    """One formatted error-log record per caught failure."""
    return failures.select(
        "failure_id", F.lit(ERROR_ID).alias("error_id"), "execution_guid",
        seconds_crossed(F.col("started_at"), F.col("failed_at")).alias("seconds_ran"),
        "db_name", "object_name", "application_name", "packagename", "user_name",
        error_message(F.col("error_number"), F.col("error_severity"), F.col("error_state"),
                      F.col("error_line"), F.coalesce(F.col("error_procedure"), F.col("object_name")),
                      F.col("error_message")).alias("error_message"),
        "server_name", "spid", F.col("failed_at").alias("logged_datetime"))


def append_error_log(records: DataFrame, log_path: str, existing: DataFrame | None) -> DataFrame:
    """Append records not yet logged; the log is never rewritten."""
    new = records if existing is None else \
        records.join(existing.select("failure_id"), "failure_id", "left_anti")
    new.write.mode("append").parquet(log_path)
    return new
