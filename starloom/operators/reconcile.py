"""Reconciling two tables by row counts and content fingerprints.

Each row is reduced to an escaped SHA-256 over the compared columns; a
table's fingerprint is the exact sum of every row hash's first 15 hex
digits.  Sums commute, so the fingerprint needs no ordering and is computed
with one partial aggregation per side.  Keys present on one side only and
keys whose row hashes differ come from one full outer join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.hashing import change_digest, hash_prefix_value


def row_hashes(df: DataFrame, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The key and the first 128 bits of each row's hash; digests can't be compressed."""
    return df.select(*key, F.substring(change_digest(cols, df.schema), 1, 16).alias("_h"))


def reconcile(left: DataFrame, right: DataFrame, key: Sequence[str],
              cols: Sequence[str]) -> DataFrame:
    """One row comparing ``left`` with ``right``; ``matched`` when equal.

    Both sides are keyed tables (``key`` unique on each side), so every row
    of the full outer join stands for at most one row of each side and one
    aggregation over it yields counts, fingerprints and key differences.
    """
    return compare_hashes(row_hashes(left, key, cols), row_hashes(right, key, cols), key)


def compare_hashes(lh: DataFrame, rh: DataFrame, key: Sequence[str]) -> DataFrame:
    """``reconcile`` for tables that ``row_hashes`` has already reduced."""
    lj = lh.select(*[F.col(k).alias(f"l_{k}") for k in key], F.col("_h").alias("_lh"))
    rj = rh.select(*[F.col(k).alias(f"r_{k}") for k in key], F.col("_h").alias("_rh"))
    cond = [F.col(f"l_{k}").eqNullSafe(F.col(f"r_{k}")) for k in key]
    joined = lj.join(rj, on=cond, how="full_outer")
    l_present = F.col("_lh").isNotNull()
    r_present = F.col("_rh").isNotNull()

    def fingerprint(h: str):
        return F.coalesce(F.sum(hash_prefix_value(F.hex(h))), F.lit(0)).cast("decimal(38,0)")

    summary = joined.agg(
        F.count_if(l_present).alias("left_rows"),
        F.count_if(r_present).alias("right_rows"),
        fingerprint("_lh").alias("left_hash"),
        fingerprint("_rh").alias("right_hash"),
        F.count_if(l_present & ~r_present).alias("keys_only_left"),
        F.count_if(r_present & ~l_present).alias("keys_only_right"),
        F.count_if(l_present & r_present & (F.col("_lh") != F.col("_rh"))).alias("keys_differing"))
    return summary.select(
        "left_rows", "right_rows", "left_hash", "right_hash", "keys_only_left",
        "keys_only_right", "keys_differing",
        ((F.col("keys_only_left") == 0) & (F.col("keys_only_right") == 0)
         & (F.col("keys_differing") == 0) & (F.col("left_hash") == F.col("right_hash"))
         & (F.col("left_rows") == F.col("right_rows"))).alias("matched"))
