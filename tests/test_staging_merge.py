"""The first staging merge sends each delivered row once."""

from starloom.plans.runner import StagingLoader
from tests.test_plans import plan_text


def test_first_merge_has_one_shuffle(spark, tmp_path):
    spark.sql("""SELECT * FROM VALUES (1, 1, 1, 'a'), (2, 1, 1, 'b'), (3, 2, 1, 'c'), (4, 2, 2, 'd') AS t(record_id, batch_no, line, text)""") \
        .selectExpr("*", "timestamp_ntz'2025-01-01' AS extracted_at").write.parquet(str(tmp_path / "rows"))
    loader = StagingLoader(spark, spark.read.parquet(str(tmp_path / "rows")), ["line"], ["record_id", "batch_no", "line", "text"],
                           str(tmp_path / "tables"), "staged", "package", "procedure")
    merged, changes = loader._merge([1, 2])
    assert plan_text(merged, "simple").count("Exchange") == 1
    assert sorted(r.text for r in merged.collect()) == ["c", "d"]
    assert sorted(map(tuple, changes.collect())) == [(1, 1, "INSERT"), (2, 1, "UPDATE"), (2, 2, "INSERT")]
