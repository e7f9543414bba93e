"""A difference on one side of the comparison shows in its batch alone."""

from datetime import datetime

from pyspark.sql import functions as F

from starloom.plans import ledger
from starloom.plans.replay_check import STATE, compare_states, differing_versions, one_pass_states, replayed_states


def test_a_change_on_one_side_unmatches_its_batch(spark, tmp_path):
    row = lambda record, batch, gl, name, kind: (record, batch, datetime(2025, batch, 1), gl, name, "D", None, kind, "G")
    extracts = spark.createDataFrame([
        row(1, 1, "a", "x", "asset"), row(2, 1, "b", "x", "asset"), row(3, 2, "a", "y", "income"), row(4, 4, "a", "z", "income"), row(5, 4, "b", None, None), row(6, 3, None, "x", "y"),
    ], "record_id bigint, batch_no int, extracted_at timestamp_ntz, gl_string string, account_name string, normal_side string, owner_email string, account_type string, rollup_group string")
    prepared, batches = ledger.prepare_account_batches(extracts), [1, 2, 3, 4]
    replayed, one_pass = replayed_states(prepared, batches, str(tmp_path / "states")).cache(), one_pass_states(prepared, batches).cache()
    report = lambda left, right: {r[0]: tuple(r)[1:] for r in compare_states(left, right, differing_versions(left, right)).collect()}
    assert report(replayed, one_pass) == {1: (3, 3, 0, True), 2: (4, 4, 0, True), 3: (4, 4, 0, True), 4: (5, 5, 0, True)}

    here = (F.col(STATE) == 2) & (F.col("gl_string") == "b")
    changed = replayed.withColumn("owner_email", F.when(here, "other").otherwise(F.col("owner_email")))
    assert report(changed, one_pass)[2] == (4, 4, 1, False) and report(changed, one_pass)[3][-1]
    assert report(replayed, one_pass.where(~here))[2] == (4, 3, 1, False)
    assert {r.side for r in differing_versions(changed, one_pass).collect()} == {"replayed", "one_pass"}
