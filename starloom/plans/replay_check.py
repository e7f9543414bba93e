"""Two independent loads of the account dimension, compared after every batch."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import scd
from starloom.operators.serve import publish
from starloom.plans import ledger
from starloom.session import cut_lineage, work_folder
from starloom.sources.tables import read_table
from starloom.spec import EFFECTIVE_START

SPEC = ledger.ACCOUNT_SPEC
STATE = "state_batch"
COMPARED = [c for c in SPEC.columns if c != SPEC.surrogate_key]


def replayed_states(prepared: DataFrame, batches: list[int], folder: str) -> DataFrame:
    """The dimension after each batch, every batch merged into what the one before left.

    Each state is written to the new ``folder`` and read from there by the next merge.
    """
    spark = prepared.sparkSession
    times = {r[0]: r[1] for r in prepared.groupBy(scd.BATCH).agg(F.max(scd.LOAD_TS)).collect()}
    dim = scd.unknown_member(spark, SPEC, prepared.schema).select(*SPEC.columns)
    for batch_no in batches:
        if batch_no in times:
            batch = prepared.where(F.col(scd.BATCH) == batch_no).drop(scd.BATCH, scd.LOAD_TS)
            dim = scd.apply_dimension_batch(dim, batch, SPEC, F.lit(times[batch_no]).cast("timestamp_ntz"), batch_no).table
        dim = publish(dim.repartition(*SPEC.natural_key), f"{folder}/{STATE}={batch_no}")
    return spark.read.parquet(folder).select(STATE, *COMPARED)


def one_pass_states(prepared: DataFrame, batches: list[int]) -> DataFrame:
    """The dimension after each batch, each loaded in one pass over all batches up to it.

    The loads run side by side: a row takes part in the load of its own batch and
    of every later one, and the state's batch is part of the natural key.
    """
    states = F.array(*map(F.lit, batches))
    rows = prepared.withColumn(STATE, F.explode(F.filter(states, lambda state: state >= F.col(scd.BATCH))))
    loaded = scd.dimension_history(rows, replace(SPEC, natural_key=(STATE, *SPEC.natural_key))).table
    unknown = scd.unknown_member(prepared.sparkSession, SPEC, prepared.schema).withColumn(STATE, F.explode(states))
    return loaded.select(STATE, *COMPARED).unionByName(unknown.select(STATE, *COMPARED))


def differing_versions(replayed: DataFrame, one_pass: DataFrame) -> DataFrame:
    """Every version that only one side has in this form, with its batch and ``side``."""
    both = replayed.withColumn("_n", F.lit(1)).unionByName(one_pass.withColumn("_n", F.lit(-1)))
    surplus = both.groupBy(STATE, *COMPARED).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    return surplus.select(STATE, F.when(F.col("_n") > 0, "replayed").otherwise("one_pass").alias("side"),
                          F.abs("_n").alias("versions"), *COMPARED)


def compare_states(replayed: DataFrame, one_pass: DataFrame, differences: DataFrame) -> DataFrame:
    """One row per batch: the versions of both sides and how many differ.

    Versions of one account and start are a pair, which counts once.
    """
    count = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("versions"))), F.lit(0))
    pairs = differences.groupBy(STATE, *SPEC.natural_key, EFFECTIVE_START).agg(
        F.greatest(count("replayed"), count("one_pass")).alias("differing"))
    differing = pairs.groupBy(STATE).agg(F.sum("differing").alias("differing"))
    sizes = replayed.select(STATE, F.lit(1).alias("r"), F.lit(0).alias("o")).unionByName(
        one_pass.select(STATE, F.lit(0).alias("r"), F.lit(1).alias("o"))).groupBy(STATE).agg(F.sum("r").alias("r"), F.sum("o").alias("o"))
    return sizes.join(differing, STATE, "left").select(
        F.col(STATE).alias("batch_no"), F.col("r").alias("replayed_versions"), F.col("o").alias("one_pass_versions"),
        F.coalesce("differing", F.lit(0)).alias("differing_versions"), F.col("differing").isNull().alias("matched"))


def account_dimension_replay_check(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Check that merging batch by batch and loading in one pass give the same accounts.

    The differing versions are written to ``path`` (default: a fresh folder).
    """
    extracts = read_table(spark, base_dir, "account_extracts")
    batches = sorted(r[0] for r in extracts.select("batch_no").distinct().collect())
    if not batches:
        return spark.createDataFrame([], "batch_no int, replayed_versions bigint, one_pass_versions bigint, differing_versions bigint, matched boolean")
    prepared = cut_lineage(ledger.prepare_account_batches(extracts))
    replayed = replayed_states(prepared, batches, work_folder(spark, "replayed-accounts"))
    one_pass = cut_lineage(one_pass_states(prepared, batches))
    differences = publish(differing_versions(replayed, one_pass), path or work_folder(spark, "replay-differences"))
    return compare_states(replayed, one_pass, differences)
