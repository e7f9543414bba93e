from collections import Counter

from pyspark.sql import functions as F

from starloom.operators import scd
from starloom.plans import ledger
from tests.replay import replay_fact


def test_fact_matches_sequential_replay(spark, sf001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf001}/journal_lines.parquet").collect()]
    fact, feed = replay_fact(rows, ["journal_id", "line_no"], ledger.JOURNAL_TRACKED)
    res = ledger.journal_fact_load(spark, sf001)
    got = {(r["journal_id"], r["line_no"]): r.asDict() for r in res.table.collect()}
    assert set(got) == set(fact)
    for k, want in fact.items():
        g = got[k]
        for c in (*ledger.JOURNAL_TRACKED, "load_datetime", "last_updated_datetime"):
            assert g[c] == want[c], (k, c)
    keys = sorted(g["fact_key"] for g in got.values())
    assert keys == list(range(1, len(keys) + 1))
    by_key = sorted(got, key=lambda k: got[k]["fact_key"])
    batches = [fact[k]["first_batch"] for k in by_key]
    assert batches == sorted(batches)
    got_feed = Counter(tuple(r) for r in res.changes.select(
        "batch_no", "journal_id", "line_no", "action_type").collect())
    assert got_feed == Counter(feed)


def test_batchwise_dimension_merge_equals_history(spark, sf001):
    batches = ledger.account_batches(spark, sf001).cache()
    spec = ledger.ACCOUNT_SPEC
    full = scd.dimension_history(batches, spec)
    numbers = [r[0] for r in batches.select("batch_no").distinct().orderBy("batch_no").collect()]
    dim = scd.ensure_unknown_member(spark.createDataFrame([], full.table.schema), spec)
    feed = []
    for b in numbers:
        rows = batches.where(F.col("batch_no") == b)
        ts = rows.agg(F.max(scd.LOAD_TS)).first()[0]
        res = scd.apply_dimension_batch(dim, rows.drop("batch_no", scd.LOAD_TS), spec,
                                        F.lit(ts).cast("timestamp_ntz"), batch_no=b)
        dim = spark.createDataFrame(res.table.collect(), res.table.schema)
        feed += [tuple(r) for r in res.changes.select(
            "batch_no", "gl_string", "account_key", "action_type", "step").collect()]
    got = sorted(tuple(r) for r in dim.where("account_key <> -1").select(*spec.columns).collect())
    want = sorted(tuple(r) for r in full.table.select(*spec.columns).collect())
    assert got == want
    want_feed = Counter(tuple(r) for r in full.changes.select(
        "batch_no", "gl_string", "account_key", "action_type", "step").collect())
    assert Counter(feed) == want_feed
