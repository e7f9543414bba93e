import tempfile

from pyspark.sql import functions as F

from starloom.operators import audit
from starloom.plans import ledger
from starloom.sources import landing


def _tmp():
    return tempfile.mkdtemp(prefix="starloom-test-ingest-")


def test_error_log_is_append_only(spark, sf001):
    failures = spark.read.parquet(f"{sf001}/load_failures.parquet")
    records = audit.error_log(failures)
    path = f"{_tmp()}/error_log"
    audit.append_error_log(records, path, None)
    audit.append_error_log(records, path, spark.read.parquet(path))
    assert spark.read.parquet(path).count() == failures.count()


def test_staging_rejects_null_keys(spark, odd_dir):
    staged = ledger.stage_account_extracts(spark, odd_dir)
    assert staged.where(F.col("gl_string").isNull()).count() == 0
    keys = [r[0] for r in staged.select("gl_string").collect()]
    assert len(keys) == len(set(keys))
