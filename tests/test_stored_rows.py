"""Large tables are built once, and digests don't travel with their rows."""

from pyspark.sql import functions as F

from starloom.operators.keys import assign_dense_keys
from starloom.operators.outliers import unusual_rows
from starloom.operators.reconcile import row_hashes
from starloom.plans.prep import _quarantined


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_key_hashes_are_made_after_the_rows_are_dealt(spark):
    rows = spark.range(50).select(F.lit(1).alias("batch_no"), F.col("id").alias("line"))
    keyed = assign_dense_keys(rows, "key", ["batch_no"], ["line"])
    assert sorted(r.key for r in keyed.collect()) == list(range(1, 51))
    dealt = optimized(keyed).split("RepartitionByExpression", 1)[1]
    assert "_key_hash" not in dealt.split("Aggregate", 1)[0]


def test_checked_rows_are_built_once(spark, tmp_path):
    rows = spark.range(20).groupBy((F.col("id") % 4).alias("line")).count().withColumn(
        "reject_reason", F.when(F.col("line") == 1, "made-up reason"))
    checked = _quarantined(rows, str(tmp_path / "rejected"))
    assert "Aggregate" not in optimized(checked) and checked.count() == 4
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 1


def test_scored_rows_are_built_once(spark):
    rows = spark.range(40).groupBy((F.col("id") % 8).alias("line")).agg(
        F.count("*").alias("amount"), F.lit("a").alias("account"), F.lit("u").alias("user"))
    scored = unusual_rows(rows, "account", "amount", ["user"])
    assert "Range" not in optimized(scored) and scored.count() == 8


def test_rows_are_compared_by_short_digests(spark):
    hashed = row_hashes(spark.range(3), ["id"], ["id"]).collect()
    assert {len(r._h) for r in hashed} == {16} and all(isinstance(r._h, (bytes, bytearray)) for r in hashed)
