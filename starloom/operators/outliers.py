"""Rows that stand out from their own group, such as odd postings to an account.

Each group is its own norm.  An amount is odd when it lies far from the group's
median, measured in median absolute deviations, which outliers can't inflate.  A
value of another feature (a user, a company) is odd when far fewer rows share it
than is typical in the group.  Every signal is scaled so that 1 marks an unusual
row, and one signal is enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.lookup import versioned_left_join
from starloom.session import cut_lineage, store_rows

# Deviations from the median, and times rarer than typical, that make a row unusual.
AMOUNT_LIMIT = 6.0
RARITY_LIMIT = 100.0
# Rows a group needs before its amounts say what is normal.
LEAST_HISTORY = 20
# Added to the spread of logarithms, so that equal amounts tolerate small changes.
SPREAD_FLOOR = 0.1
PERCENTS = [k / 100 for k in range(1, 100)]
# Stand-in for missing values in join keys.
NO_VALUE = "\u0000"


def amount_norms(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``median`` and ``spread`` of a value per group, in one aggregation.

    The percentiles stand for the distribution: the median of their distances
    from the middle one is the median absolute deviation.
    """
    found = rows.groupBy(group).agg(F.percentile_approx(value, PERCENTS, 10000).alias("_p"),
                                    F.count(value).alias("history"))
    middle = len(PERCENTS) // 2
    distances = F.array_sort(F.transform("_p", lambda x: F.abs(x - F.col("_p")[middle])))
    return found.select(group, "history", F.col("_p")[middle].alias("median"),
                        (1.4826 * distances[middle] + SPREAD_FLOOR).alias("spread"))


def value_rarity(rows: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """How rare each feature's value is in its group, per combination of values.

    Typical is the number of rows that share the value of an average row.
    Missing values are neither rare nor part of what is typical.
    """
    cells = rows.groupBy(group, *features).agg(F.count(F.lit(1)).alias("_n"))
    for f in features:
        cells = cells.withColumn(f"_n{f}", F.sum("_n").over(Window.partitionBy(group, f)))
    whole = Window.partitionBy(group)
    rarity = []
    for f in features:
        known = F.when(F.col(f) != NO_VALUE, F.col("_n"))
        typical = F.sum(known * F.col(f"_n{f}")).over(whole) / F.sum(known).over(whole)
        odd = F.log(typical / F.col(f"_n{f}")) / F.log(F.lit(RARITY_LIMIT))
        rarity.append(F.when(F.col(f) != NO_VALUE, F.greatest(odd, F.lit(0.0))).alias(f"odd{f}"))
    return cells.select(group, *features, *rarity)


def _attach(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Join statistics back by a size-checked join that spreads hot keys."""
    own = [c for c in stats.columns if c not in keys]
    joined = versioned_left_join(rows, cut_lineage(stats), keys, keys, None, own)
    return joined.select(*rows.columns, *[F.col(f"_d_{c}").alias(c) for c in own])


def unusual_rows(rows: DataFrame, group: str, amount: str, features: Sequence[str]) -> DataFrame:
    """Score every row of ``rows`` against its group; no row is dropped.

    Adds ``amount_score``, one ``<feature>_score`` each, ``score`` (the largest of
    them) and ``reason`` (the column it came from, null below 1).  A missing
    amount or value scores 0; missing groups form a group of their own.
    """
    keys = {f"_{c}": F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE)) for c in (group, *features)}
    # Both statistics and the result read these rows.
    keyed = store_rows(rows.withColumns(keys | {"_size": F.log1p(F.abs(F.col(amount).cast("double")))}))
    own, values = f"_{group}", [f"_{f}" for f in features]
    scored = _attach(keyed, amount_norms(keyed, own, "_size"), [own])
    scored = _attach(scored, value_rarity(keyed, own, values), [own, *values])
    distance = F.abs(F.col("_size") - F.col("median")) / F.col("spread") / AMOUNT_LIMIT
    signals = {amount: F.when(F.col("history") >= LEAST_HISTORY, distance)}
    signals |= {f: F.col(f"odd_{f}") for f in features}
    scored = scored.select(*rows.columns, *[F.round(F.coalesce(s, F.lit(0.0)), 3).alias(f"{name}_score")
                                            for name, s in signals.items()])
    scored = scored.withColumn("score", F.greatest(*[F.col(f"{name}_score") for name in signals]))
    reasons = [F.when(F.col(f"{name}_score") == F.col("score"), F.lit(name)) for name in signals]
    return scored.withColumn("reason", F.when(F.col("score") >= 1, F.coalesce(*reasons)))
