"""Serving-layer building blocks: dimension attributes on facts, calendars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import versioned_left_join


def attach_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                     cols: Sequence[str], dim_rows: int | None = None) -> DataFrame:
    """Left-join dimension attributes by surrogate key (size-checked broadcast)."""
    joined = versioned_left_join(facts, dim, [fact_key], [dim_key], None, cols,
                                 dim_rows=dim_rows)
    out = joined
    for c in cols:
        out = out.withColumn(f"dim_{c}", F.col(f"_d_{c}"))
    return out.drop(*[c for c in out.columns if c.startswith("_d_")])


def month_calendar(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` through ``last`` (dates)."""
    return F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))


def day_calendar(first: Column, last: Column) -> Column:
    """Array of days from ``first`` through ``last`` (dates)."""
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))


def exact_sum(col: Column) -> Column:
    """Sum of non-NULL amounts as ``decimal(38,2)``; 0 over nothing."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(38,2)")


def measure_by_version_attribute(facts: DataFrame, dim: DataFrame, surrogate_key: str,
                                 fact_keys: Sequence[str], dim_keys: Sequence[str], at: Column,
                                 attribute: str, measure: Column, out_count: str = "facts",
                                 out_sum: str = "total") -> DataFrame:
    """Count and sum a measure per attribute of the dimension version valid at ``at``.

    Each fact row is resolved to the version valid at its own time (misses
    go to the unknown member), the attribute is attached by surrogate key,
    and the sum is exact (``decimal(38,2)``).
    """
    from starloom.operators.lookup import lookup_key

    keyed = lookup_key(facts, dim, surrogate_key, fact_keys, dim_keys, "_dim_key", at=at)
    with_attr = attach_dimension(keyed, dim, "_dim_key", surrogate_key, [attribute])
    return with_attr.groupBy(F.col(f"dim_{attribute}").alias(attribute)).agg(
        F.count(F.lit(1)).alias(out_count), exact_sum(measure).alias(out_sum))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a folder that doesn't exist yet and return it as read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
