"""Samples are bounded, repeatable and blind to copies."""

from pyspark.sql import functions as F

from starloom.llm.sampling import draw


def test_copies_neither_fill_nor_flood_a_sample(spark):
    rows = spark.range(20000).select(
        (F.col("id") % 2).alias("label"),
        F.when(F.col("id") % 3 == 0, F.lit("copy")).otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    got = draw(rows, "label", "text", 100)
    assert {r["label"]: (r["n"], r["d"]) for r in got.groupBy("label").agg(
        F.count("*").alias("n"), F.count_distinct("text").alias("d")).collect()} == {0: (100, 100), 1: (100, 100)}
    assert got.exceptAll(draw(rows.repartition(7), "label", "text", 100)).isEmpty()


def test_few_rows_and_nulls(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (None, "b"), (0, "")], "label int, text string")
    assert {(r["label"], r["text"]) for r in draw(rows, "label", "text", 5).collect()} == {(1, "a"), (0, "")}
    assert draw(rows.limit(0), "label", "text", 5).collect() == []
