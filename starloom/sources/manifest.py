"""File arrival manifests: tamper and replay checks before landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tampered(drops: DataFrame):
    """A declared hash or size that disagrees with what arrived."""
    bad_hash = F.col("declared_sha256").isNotNull() & \
        (F.lower(F.col("declared_sha256")) != F.lower(F.col("sha256_hex")))
    bad_size = F.col("declared_bytes").isNotNull() & (F.col("declared_bytes") != F.col("byte_count"))
    return bad_hash | bad_size


def check_drops(drops: DataFrame, seen_before: DataFrame | None = None) -> DataFrame:
    """Flag each drop as tampered, replayed (content seen in an earlier drop)
    or unverified (no declared hash).

    The first arrival of each content hash is found by an aggregation, which
    pre-aggregates on the map side, so a file re-sent very often cannot
    overload one task.  ``seen_before`` optionally lists hashes already
    recorded by earlier runs; drops with those hashes are replays too.
    """
    h = F.lower(F.col("sha256_hex"))
    keyed = drops.withColumn("_h", h)
    firsts = keyed.groupBy("_h").agg(F.min(F.struct("arrived_at", "drop_id")).alias("_first"))
    out = keyed.join(firsts, "_h", "left")
    replay = F.struct("arrived_at", "drop_id") != F.col("_first")
    if seen_before is not None:
        seen = seen_before.select(F.lower(F.col("sha256_hex")).alias("_h")).distinct() \
            .withColumn("_seen", F.lit(True))
        out = out.join(seen, "_h", "left")
        replay = replay | F.coalesce(F.col("_seen"), F.lit(False))
    return out.select("drop_id", "partner", "file_name", "arrived_at", "byte_count", "sha256_hex",
                      tampered(drops).alias("tampered"), replay.alias("replayed"),
                      F.col("declared_sha256").isNull().alias("unverified"))


def held_files(checked: DataFrame) -> DataFrame:
    """Names of delivered files to keep out of landing.

    Replays bring nothing new, so a file is judged by its latest other drop: it
    is held if that one was tampered with, or if it only ever came as a replay.
    """
    drop = F.when(~F.col("replayed"), F.struct("arrived_at", "drop_id", "tampered"))
    latest = checked.groupBy("file_name").agg(F.max(drop).alias("_drop"))
    return latest.where(F.coalesce(F.col("_drop.tampered"), F.lit(True))).select("file_name")
