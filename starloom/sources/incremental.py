"""Incremental extraction beyond a (timestamp, id) high-water mark.

The mark is a pair compared lexicographically, so rows sharing the mark's
timestamp are neither lost nor read twice.  The condition is written with
plain comparisons on literal values, which the Parquet (or JDBC) source
pushes down into the scan.  The next mark is stored only after the
extracted rows are published: a run stopped earlier re-reads the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dedupe import distinct_records
from starloom.sources.tables import read_if_written


def beyond_mark(ts_col: str, id_col: str, mark_ts, mark_id) -> Column:
    """``(ts, id) > (mark_ts, mark_id)``; everything when the mark is NULL."""
    if mark_ts is None:
        return F.lit(True)
    ts = F.lit(mark_ts).cast("timestamp_ntz")
    if mark_id is None:
        return F.col(ts_col) > ts
    return (F.col(ts_col) > ts) | ((F.col(ts_col) == ts) & (F.col(id_col) > F.lit(mark_id)))


def config_mark(config: DataFrame, table_name: str):
    """The active mark of ``table_name`` in the load configuration (one row)."""
    row = (config.where((F.col("table_name") == table_name) & F.col("is_active"))
           .orderBy(F.col("etl_config_id").desc())
           .select("source_record_date", "source_record_id").first())
    if row is None:
        return None, None
    return row["source_record_date"], row["source_record_id"]


def extract_beyond(rows: DataFrame, mark_ts, mark_id, ts_col: str = "modified_at",
                   id_col: str = "record_id") -> DataFrame:
    """Rows beyond the mark, each landing id once."""
    return distinct_records(rows.where(beyond_mark(ts_col, id_col, mark_ts, mark_id)), id_col)


def next_mark(extracted: DataFrame, old_ts, old_id, ts_col: str = "modified_at",
              id_col: str = "record_id"):
    """Greatest (ts, id) extracted, or the old mark when nothing was."""
    row = extracted.agg(F.max(F.struct(ts_col, id_col)).alias("m")).first()["m"]
    if row is None:
        return old_ts, old_id
    return row[ts_col], row[id_col]


class MarkStore:
    """Append-only history of high-water marks in a shared folder.

    The latest entry per table wins.  Entries are appended only after the
    extract they describe has been published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self, table_name: str):
        marks = read_if_written(self.spark, self.path)
        if marks is None:
            return None
        row = (marks.where(F.col("table_name") == table_name)
               .orderBy(F.col("stored_seq").desc()).first())
        if row is None:
            return None
        return row["mark_ts"], row["mark_id"]

    def store(self, table_name: str, mark_ts, mark_id, seq: int) -> None:
        entry = self.spark.createDataFrame(
            [(table_name, mark_ts, mark_id, seq)],
            "table_name string, mark_ts timestamp_ntz, mark_id bigint, stored_seq bigint")
        entry.write.mode("append").parquet(self.path)


def run_incremental_extract(spark: SparkSession, rows: DataFrame, config: DataFrame,
                            table_name: str, out_path: str, store: MarkStore) -> DataFrame:
    """Extract beyond the current mark, publish, then advance the mark.

    The mark comes from the store when it holds one, else from the load
    configuration.  Returns the published rows.
    """
    current = store.latest(table_name)
    mark_ts, mark_id = current if current is not None else config_mark(config, table_name)
    extracted = extract_beyond(rows, mark_ts, mark_id)
    extracted.write.mode("overwrite").parquet(out_path)
    published = spark.read.parquet(out_path)
    new_ts, new_id = next_mark(published, mark_ts, mark_id)
    store.store(table_name, new_ts, new_id, _seq_of(store) + 1)
    return published


def _seq_of(store: MarkStore) -> int:
    marks = read_if_written(store.spark, store.path)
    return 0 if marks is None else marks.agg(F.max("stored_seq")).first()[0] or 0
