from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators import scd
from starloom.plans import ledger


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_dimension_history_continues_from_a_published_base(spark, data_dir, source):
    base_dir = f"{data_dir}/{source}"
    batches = ledger.account_batches(spark, base_dir).cache()
    spec = ledger.ACCOUNT_SPEC
    full = scd.dimension_history(batches, spec)
    feed_cols = ["batch_no", "gl_string", "account_key", "action_type", "step"]
    for split in (1, 7, 20):
        first = scd.dimension_history(batches.where(F.col("batch_no") <= split), spec)
        base = scd.ensure_unknown_member(
            spark.createDataFrame(first.table.collect(), first.table.schema), spec)
        rest = scd.dimension_history(batches.where(F.col("batch_no") > split), spec, base=base)
        assert _rows(rest.table.where("account_key <> -1"), spec.columns) == \
            _rows(full.table, spec.columns)
        assert rest.table.where("account_key = -1").count() == 1
        got = Counter(tuple(r) for r in first.changes.select(*feed_cols).collect()) + \
            Counter(tuple(r) for r in rest.changes.select(*feed_cols).collect())
        assert got == Counter(tuple(r) for r in full.changes.select(*feed_cols).collect())


def test_member_with_only_ended_versions_is_not_revived(spark):
    spec = ledger.ACCOUNT_SPEC
    schema = ("account_key bigint, gl_string string, account_name string, normal_side string, "
              "owner_email string, account_type string, rollup_group string, "
              "effective_start_datetime timestamp_ntz, effective_end_datetime timestamp_ntz, "
              "is_current boolean, last_updated_datetime timestamp_ntz, "
              "load_datetime timestamp_ntz")
    from datetime import datetime
    t0, t1, t2 = datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1)
    base = spark.createDataFrame(
        [(1, "A", "n", "D", "e", "ASSET", "g", t0, t1, False, t1, t0)], schema)
    batch = spark.createDataFrame(
        [(5, t2, "A", "n2", "D", "e", "EXPENSE", "g")],
        "batch_no int, load_ts timestamp_ntz, gl_string string, account_name string, "
        "normal_side string, owner_email string, account_type string, rollup_group string")
    res = scd.dimension_history(batch, spec, base=base)
    rows = res.table.collect()
    assert len(rows) == 1
    assert rows[0]["account_name"] == "n2" and rows[0]["account_type"] == "ASSET"
    assert rows[0]["is_current"] is False and rows[0]["last_updated_datetime"] == t2
    steps = [r["step"] for r in res.changes.collect()]
    assert steps == ["type1"]
