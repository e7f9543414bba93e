"""Rows that earlier cuts, collisions and loose patterns would lose or admit."""

import datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions.text import GL_STRING_PATTERN
from starloom.operators.access import role_closure
from starloom.operators.publish import PublishedTable, Prepared
from starloom.plans import ledger, streams
from starloom.session import cut_lineage, work_folder


def test_roles_nest_at_any_depth(spark):
    names = [("db", k, f"role{k}", "R") for k in range(71)]
    principals = spark.createDataFrame(names, "db_name string, principal_id int, name string, type string")
    members = spark.createDataFrame([("db", k + 1, k) for k in range(70)], "db_name string, role_principal_id int, member_principal_id int")
    assert role_closure(members, principals, cut_lineage).count() == 70 * 71 // 2


@pytest.mark.parametrize("batch", [3, 5])
def test_expired_versions_are_those_that_changed(spark, sf001, batch):
    changed = {r[0] for r in ledger.account_type2_changes(spark, sf001, batch).select("old_account_key").collect()}
    expired = ledger.expire_account_versions(spark, sf001, batch).collect()
    assert {r.account_key for r in expired} == changed and len(expired) == len(changed)
    assert not any(r.is_current for r in expired)


def test_patterns_reject_a_final_line_feed(spark):
    rows = spark.createDataFrame([("1000-1999-000",), ("1000-1999-000\n",)], "gl string")
    assert rows.where(F.col("gl").rlike(GL_STRING_PATTERN)).count() == 1


def test_last_snapshot_is_the_last_published(spark):
    root = work_folder(spark, "publish-order")
    table = PublishedTable(spark, root, None)
    for batch in (2, 1):
        table.publish(Prepared([batch], f"snapshot-{batch}", "", {batch: (None, None)}))
    assert table.last()["snapshot"] == "snapshot-1" and isinstance(table.last()["published_at"], datetime.datetime)


def test_audit_keeps_events_that_arrive_out_of_order(spark, sf0001, tmp_path):
    """Event files are read newest first; every run must survive."""
    events = spark.read.parquet(f"{sf0001}/run_events.parquet")
    spark.read.parquet(f"{sf0001}/load_failures.parquet").write.parquet(f"{tmp_path}/load_failures.parquet")
    middle = events.agg(F.percentile_approx(F.col("received_at").cast("timestamp").cast("double"), 0.5)).first()[0]
    late = F.col("received_at").cast("timestamp").cast("double") > middle
    for part in (late, ~late):
        events.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/run_events.parquet")
    whole = streams.stream_run_audit(spark, sf0001)
    assert streams.stream_run_audit(spark, str(tmp_path)).count() == whole.count()


def test_streamed_fact_takes_rows_of_published_batches(spark, sf0001, tmp_path):
    """Half of batch 2 and all of batch 3 stream in after batch 4 was published."""
    base, root = str(tmp_path), work_folder(spark, "late-lines")
    lines = spark.read.parquet(f"{sf0001}/journal_lines.parquet").where("batch_no <= 5")
    spark.read.parquet(f"{sf0001}/account_extracts.parquet").where("batch_no <= 5").write.parquet(f"{base}/account_extracts.parquet")
    late = "batch_no = 5 or batch_no = 3 or (batch_no = 2 and record_id % 2 = 0)"
    lines.where(f"not ({late})").write.parquet(f"{base}/journal_lines.parquet")
    first = {(r.journal_id, r.line_no): r.fact_key for r in streams.stream_journal_fact_load(spark, base, root).collect()}
    lines.where(late).write.mode("append").parquet(f"{base}/journal_lines.parquet")
    for _ in range(2):
        got = streams.stream_journal_fact_load(spark, base, root)
        want = ledger.load_journal_fact(spark, base)
        assert sorted(map(str, got.drop("fact_key").collect())) == sorted(map(str, want.drop("fact_key").collect()))
    keys = {(r.journal_id, r.line_no): r.fact_key for r in got.collect()}
    assert len(first) < len(keys) == len(set(keys.values())) and first.items() <= keys.items()
