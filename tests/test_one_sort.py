"""Jobs over journal lines deal the lines to tasks before they sort or group them.

A task that sorts its whole part of the source first needs memory in step with that part.
"""

import pytest
from pyspark.sql import functions as F

from starloom.operators import dedupe
from starloom.plans import checks
from tests.test_plans import plan_text


def steps_before_shuffle(df):
    """For each scan of journal lines, the steps before the first shuffle of its rows."""
    lines = plan_text(df, "simple").splitlines()
    for at, line in enumerate(lines):
        if "FileScan" in line and "record_id#" in line and "account_name#" not in line:
            above = lines[:at][::-1]
            shuffled = next(n for n, step in enumerate(above) if "Exchange" in step)
            yield " ".join(above[:shuffled])


def test_tasks_get_no_more_rows_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 100)
    rows = spark.range(5000).select("id", F.lit(1).alias("batch_no"))
    kept = dedupe.latest_per_key(rows, ["id"], ["batch_no"], dealt_by=["id"])
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200


def test_lines_with_a_known_account_are_not_sent_to_find_repeats(spark, sf0001):
    """Only lines that fail the check are dealt by their record."""
    lines = plan_text(checks.check_journal_account_fk(spark, sf0001), "simple").splitlines()
    dealt = next(at for at, line in enumerate(lines) if "hashpartitioning(record_id" in line)
    assert any("LeftSemi" in line for line in lines[dealt:])
