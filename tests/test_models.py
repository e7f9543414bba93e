"""Jobs without reference SQL, checked against brute force or their error bounds."""

import hashlib
import hmac
import math

import pandas as pd
from pyspark.sql import functions as F

from starloom.plans import ledger, operations, prep, profile, reports


def test_run_anomalies_match_trailing_statistics(spark, sf001):
    got = operations.run_duration_anomalies(spark, sf001).toPandas()
    runs = operations.run_audit(spark, sf001).toPandas().sort_values(
        ["sproc_name", "start_time", "execution_guid"])
    want = {}
    for _, g in runs.groupby("sproc_name"):
        d = g["duration_seconds"].astype("float")
        mean = d.shift(1).rolling(30, min_periods=1).mean()
        for guid, m in zip(g["execution_guid"], mean):
            want[guid] = m
    for _, r in got.iterrows():
        w = want[r["execution_guid"]]
        e = r["expected_duration_seconds"]
        assert (pd.isna(w) and pd.isna(e)) or abs(w - e) < 1e-6


def test_approx_distinct_within_bounds(spark, sf001):
    est = profile.approx_distinct_accounts(spark, sf001).toPandas()
    lines = spark.read.parquet(f"{sf001}/journal_lines.parquet")
    exact = lines.groupBy("company_code", F.trunc("posting_date", "month").alias("posting_month")) \
        .agg(F.count_distinct("gl_string").alias("a"), F.count_distinct("journal_id").alias("j")) \
        .toPandas()
    m = est.merge(exact, on=["company_code", "posting_month"])
    assert len(m) == len(exact) == len(est)
    for e, x in ((m["est_accounts"], m["a"]), (m["est_journals"], m["j"])):
        rel = (e - x).abs() / x.clip(lower=1)
        assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.10


def test_approx_quantiles_within_rank_error(spark, sf001):
    est = profile.approx_amount_quantiles(spark, sf001).toPandas().set_index("source_system")
    lines = spark.read.parquet(f"{sf001}/journal_lines.parquet").dropDuplicates(["record_id"]) \
        .where("amount IS NOT NULL").select("source_system", "amount").toPandas()
    for sys_name, g in lines.groupby("source_system"):
        vals = sorted(abs(float(a)) for a in g["amount"])
        n = len(vals)
        assert est.loc[sys_name, "lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals[max(math.ceil((q - 0.01) * n), 1) - 1]
            hi = vals[min(math.ceil((q + 0.01) * n), n) - 1]
            assert lo <= est.loc[sys_name, col] <= hi


def test_heavy_accounts_include_suspense_everywhere(spark, sf001):
    heavy = profile.approx_heavy_accounts(spark, sf001)
    batches = spark.read.parquet(f"{sf001}/journal_lines.parquet").select("batch_no").distinct()
    suspense = heavy.where(F.col("gl_string") == "0000-1999-000").select("batch_no").distinct()
    assert suspense.count() == batches.count()
    assert heavy.where("est_share < 0.01").count() == 0


def test_audit_sample_is_reproducible_and_complete(spark, sf001):
    a = reports.audit_sample_journal_lines(spark, sf001, seed=7)
    b = reports.audit_sample_journal_lines(spark, sf001, seed=7)
    c = reports.audit_sample_journal_lines(spark, sf001, seed=8)
    keys = lambda df: {(r[0], r[1]) for r in df.where("selection = 'random'")
                       .select("journal_id", "line_no").collect()}
    assert keys(a) == keys(b) and keys(a) != keys(c)
    fact = ledger.load_journal_fact(spark, sf001)
    big = fact.where(F.abs("amount") >= 1000000).count()
    assert a.where("selection = 'key_item'").count() == big
    others = fact.where(~(F.abs("amount") >= 1000000) | F.col("amount").isNull()).count()
    share = a.where("selection = 'random'").count() / others
    assert 0.005 < share < 0.015


def test_owner_tokens_are_keyed_and_joinable(spark, sf001):
    secret = "made-up-secret-for-the-test"
    out = prep.mask_account_owners(spark, sf001, secret=secret)
    assert "owner_email" not in out.columns
    src = spark.read.parquet(f"{sf001}/account_extracts.parquet").dropDuplicates(["record_id"])
    joined = src.join(out.select("record_id", "owner_token", "owner_domain"), "record_id")
    for r in joined.where("owner_email IS NOT NULL").limit(50).collect():
        norm = r["owner_email"].strip(" ").lower()
        want = hmac.new(secret.encode(), norm.encode(), hashlib.sha256).hexdigest() if norm else None
        assert r["owner_token"] == want
        if "@" in norm:
            assert r["owner_domain"] == norm.rsplit("@", 1)[1]
    other = prep.mask_account_owners(spark, sf001, secret=secret + "x")
    t1 = {r[0] for r in out.select("owner_token").where("owner_token IS NOT NULL").collect()}
    t2 = {r[0] for r in other.select("owner_token").where("owner_token IS NOT NULL").collect()}
    assert not (t1 & t2)
