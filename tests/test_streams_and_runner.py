import os
import tempfile

from pyspark.sql import functions as F

from starloom.plans import ledger, operations, resume, streams
from starloom.plans.runner import AccountDimensionLoader


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _root():
    return tempfile.mkdtemp(prefix="starloom-test-run-")


def test_stream_staging_equals_batch_staging(spark, sf001):
    got = streams.stream_journal_staging(spark, sf001, root=_root())
    want = ledger.stage_journal_lines(spark, sf001)
    assert _rows(got) == _rows(want)


def test_stream_staging_out_of_order_micro_batches(spark, sf0001):
    # Feed the batches newest first, one file per batch, to exercise arrival order.
    src = _root()
    lines = spark.read.parquet(f"{sf0001}/journal_lines.parquet")
    numbers = sorted(r[0] for r in lines.select("batch_no").distinct().collect())
    for b in reversed(numbers):
        lines.where(F.col("batch_no") == b).coalesce(1).write.parquet(f"{src}/part_{b:03d}")
    from starloom.streaming.upsert import LatestPerKeyWriter
    from starloom.streaming.sources import run_to_end
    root = _root()
    cols = ledger.JOURNAL_STAGE_COLUMNS
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    writer = LatestPerKeyWriter(spark, f"{root}/t", ["journal_id", "line_no"],
                                ["batch_no", "record_id"], cols, lines.select(*cols).schema)
    run_to_end(stream.writeStream.foreachBatch(writer), f"{root}/ckpt")
    assert len(writer.table.published_batches()) > 1
    assert _rows(writer.table.current()) == _rows(ledger.stage_journal_lines(spark, sf0001))


def test_stream_run_audit_equals_batch(spark, sf001):
    got = streams.stream_run_audit(spark, sf001, root=_root())
    assert _rows(got) == _rows(operations.run_audit(spark, sf001))


def test_stream_alerts_count_every_failure(spark, sf001):
    got = streams.stream_error_spike_alerts(spark, sf001, root=_root())
    failures = spark.read.parquet(f"{sf001}/load_failures.parquet")
    assert got.agg(F.sum("failures")).first()[0] == failures.count()


def test_batchwise_loader_resumes_and_matches(spark, sf0001):
    root = _root()
    loader = AccountDimensionLoader(spark, sf0001, root)
    batches = sorted(loader.batch_times())
    loader.run(until=batches[2])
    loader.prepare_batch(batches[3])  # written, never published
    assert loader.table.published_batches() == set(batches[:3])
    final = resume.resume_dimension_load(spark, sf0001, root)
    want = ledger.load_account_dimension(spark, sf0001)
    assert _rows(final) == _rows(want)
    again = AccountDimensionLoader(spark, sf0001, root).run()
    assert _rows(again) == _rows(want)
    events = spark.read.parquet(os.path.join(root, "_logs", "run_events"))
    assert events.where("event_type = 'start'").select("batch_no").distinct().count() == len(batches)


def test_broken_batch_stops_its_dependents_until_it_loads(spark, sf0001):
    base, root = _root(), _root()
    spark.read.parquet(f"{sf0001}/etl_config.parquet").write.parquet(f"{base}/etl_config.parquet")
    spark.read.parquet(f"{sf0001}/journal_lines.parquet").where("batch_no <= 4") \
        .write.parquet(f"{base}/journal_lines.parquet")
    required = ["account_name", "normal_side", "owner_email", "account_type", "rollup_group"]
    accounts = spark.read.parquet(f"{sf0001}/account_extracts.parquet").where("batch_no <= 4").fillna("D", required)
    # Batch 3 gets a row without a key, which fails the strict column check.
    keyless = accounts.where("batch_no = 3").limit(1).withColumn("gl_string", F.lit(None).cast("string")) \
        .withColumn("record_id", F.lit(-1).cast(accounts.schema["record_id"].dataType))
    accounts.unionByName(keyless).write.parquet(f"{base}/account_extracts.parquet")

    resume.run_active_loads(spark, base, root, strict=True)
    loaders = resume.ledger_loaders(spark, base, root)
    assert {t: sorted(loader.published()) for t, loader in loaders.items()} == {
        "gl_account": [1, 2, 3, 4], "gl_line": [1, 2, 3, 4], "dim_gl_account": [1, 2],
        "dim_gl_account_flat": [1, 2], "fact_gl_entry": [1, 2]}
    assert _rows(loaders["gl_account"].rejected()) == [(3, 1)]
    assert spark.read.parquet(f"{root}/_logs/load_failures").count() == 2

    resume.run_active_loads(spark, base, root)
    for table, load in (("gl_account", ledger.stage_account_extracts),
                        ("dim_gl_account", ledger.load_account_dimension),
                        ("dim_gl_account_flat", ledger.load_account_dimension_type1),
                        ("fact_gl_entry", ledger.load_journal_fact)):
        assert _rows(loaders[table].table.current()) == _rows(load(spark, base)), table
