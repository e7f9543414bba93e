"""Streaming jobs of the ledger warehouse, run to the end of their input.

Each job starts a Structured Streaming query over a source table with an
``availableNow`` trigger, so it processes everything present and stops;
run with a continuous trigger in production.  Checkpoints and tables live
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import audit
from starloom.plans import ledger
from starloom.session import work_folder
from starloom.sources.tables import read_table
from starloom.streaming.audit import AlertWriter, RunPartialsWriter, hourly_failures
from starloom.streaming.drops import DropCheckWriter
from starloom.streaming.fact import JournalFactStream
from starloom.streaming.sources import run_to_end, stream_table
from starloom.streaming.upsert import LatestPerKeyWriter


def stream_journal_staging(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Journal lines upserted into staging as they stream in, in any order."""
    root = root or work_folder(spark, "stream-staging")
    source = stream_table(spark, base_dir, "journal_lines")
    cols = ledger.JOURNAL_STAGE_COLUMNS
    writer = LatestPerKeyWriter(spark, f"{root}/stg_gl_line", ["journal_id", "line_no"],
                                ["batch_no", "record_id"], cols, source.select(*cols).schema)
    run_to_end(source.writeStream.foreachBatch(writer), f"{root}/_checkpoint")
    return writer.table.current()


def stream_journal_fact_load(spark: SparkSession, base_dir: str,
                             root: str | None = None) -> DataFrame:
    """Journal fact merged batch by batch as streamed lines complete each batch."""
    root = root or work_folder(spark, "stream-fact")
    writer = JournalFactStream(spark, base_dir, root)
    source = stream_table(spark, base_dir, "journal_lines")
    run_to_end(source.writeStream.foreachBatch(writer), f"{root}/_checkpoint")
    return writer.finish()


def stream_run_audit(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run audit kept current from streamed loader events (late and repeated ones too)."""
    root = root or work_folder(spark, "stream-audit")
    source = stream_table(spark, base_dir, "run_events")
    writer = RunPartialsWriter(spark, f"{root}/run_partials")
    run_to_end(source.writeStream.foreachBatch(writer), f"{root}/_checkpoint")
    return audit.finish_audit(writer.table.current(), read_table(spark, base_dir, "load_failures"))


def stream_error_spike_alerts(spark: SparkSession, base_dir: str,
                              root: str | None = None) -> DataFrame:
    """Failures per server and hour as they stream in; alert at five or more."""
    root = root or work_folder(spark, "stream-alerts")
    counts = hourly_failures(stream_table(spark, base_dir, "load_failures"))
    writer = AlertWriter(spark, root)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(writer),
               f"{root}/_checkpoint")
    return writer.result().select("server_name", "window_start", "failures", "alert")


def stream_file_drop_checks(spark: SparkSession, base_dir: str,
                            root: str | None = None) -> DataFrame:
    """File drops checked for tampering and replays as their arrivals stream in."""
    root = root or work_folder(spark, "stream-drops")
    writer = DropCheckWriter(spark, root)
    source = stream_table(spark, base_dir, "file_drops")
    run_to_end(source.writeStream.foreachBatch(writer), f"{root}/_checkpoint")
    return writer.result()
