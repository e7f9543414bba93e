from collections import Counter

import pytest

from starloom.plans import ledger
from tests.replay import replay_dimension

COMPARED = ["gl_string", "account_name", "normal_side", "owner_email", "account_type",
            "rollup_group", "effective_start_datetime", "effective_end_datetime", "is_current",
            "last_updated_datetime", "load_datetime"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source_dir(request, data_dir):
    import os
    return os.path.join(data_dir, request.param)


def _rows(spark, base, table):
    return [r.asDict() for r in spark.read.parquet(f"{base}/{table}.parquet").collect()]


def test_dimension_matches_sequential_replay(spark, source_dir):
    rows = _rows(spark, source_dir, "account_extracts")
    versions, feed = replay_dimension(rows, ledger.ACCOUNT_TYPE1, ledger.ACCOUNT_TYPE2)
    res = ledger.account_dimension_load(spark, source_dir)
    got = [r.asDict() for r in res.table.collect()]
    got_known = [r for r in got if r["account_key"] != -1]
    assert sorted(tuple(r[c] for c in COMPARED) for r in got_known) == \
        sorted(tuple(v[c] for c in COMPARED) for v in versions)
    unknown = [r for r in got if r["account_key"] == -1]
    assert len(unknown) == 1 and unknown[0]["gl_string"] == "unknown"

    keys = [r["account_key"] for r in got_known]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    # keys grow with batch, new members before new versions within a batch
    start_kind = {}
    for v in versions:
        start_kind[(v["gl_string"], v["effective_start_datetime"])] = (v["_batch"], v["_kind"])
    order = sorted(got_known, key=lambda r: r["account_key"])
    ranks = [start_kind[(r["gl_string"], r["effective_start_datetime"])] for r in order]
    assert ranks == sorted(ranks)

    got_feed = Counter((r["batch_no"], r["gl_string"], r["action_type"], r["step"])
                       for r in res.changes.collect())
    want_feed = Counter((b, g, a, s) for b, g, _, a, s in feed)
    assert got_feed == want_feed


def test_type1_dimension_one_row_per_account(spark, sf001):
    dim = ledger.load_account_dimension_type1(spark, sf001)
    rows = dim.collect()
    names = [r["gl_string"] for r in rows]
    assert len(names) == len(set(names))
    assert sum(1 for r in rows if r["account_key"] == -1) == 1
