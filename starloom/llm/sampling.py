"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def draw(rows: DataFrame, label: str, value: str, count: int) -> DataFrame:
    """Draw at most ``count`` different values of each label.

    Returns both columns and ``at``, a hash of the value; the smallest hashes are
    drawn, so the choice is the same on every run.  The estimated number of
    values tells how small a hash must be.  That leaves about twice the wanted
    number for ranking, however many rows, copies or tasks there are.  The sizes
    sent to all tasks have one row per label, fewer than the sample itself.
    """
    hashed = rows.where(F.col(label).isNotNull() & F.col(value).isNotNull()).select(
        label, value, F.xxhash64(value).alias("at"))
    sizes = hashed.groupBy(label).agg(F.approx_count_distinct("at").alias("many"))
    small = (F.col("at") / 2.0 ** 64 + 0.5) * F.col("many") < 2 * count + 50
    once = hashed.join(F.broadcast(sizes), label).where(small).groupBy(label, "at").agg(F.min(value).alias(value))
    order = Window.partitionBy(label).orderBy("at")
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def one_part(text: str, max_chars: int) -> Column:
    """One of the equal parts of ``max_chars`` characters at most, picked by the text's hash."""
    parts = F.greatest(F.ceil(F.length(text) / max_chars), F.lit(1))
    width = F.ceil(F.length(text) / parts).cast("int")
    return F.substr(text, (F.pmod(F.xxhash64(text), parts) * width + 1).cast("int"), width)


def training_sample(labelled: DataFrame, label: str, rows: int, max_chars: int) -> list[tuple[str, object]]:
    """Collect at most ``rows`` different (text, label) pairs of each label.

    Texts over ``max_chars`` characters and null texts or labels are not used.
    """
    usable = labelled.select(F.col(label).alias("label"), "text").where(F.length("text") <= max_chars)
    return [(r.text, r.label) for r in sorted(draw(usable, "label", "text", rows).collect(), key=lambda r: (r.label, r.at))]
