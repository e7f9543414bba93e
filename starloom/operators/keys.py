"""Dense surrogate keys that do not depend on partitioning.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` changes with the partitioning.  Instead
rows are ordered by (group columns, natural-key hash): the hash's first hex
digits split every group into balanced buckets, rows are numbered within
each (group, bucket) by a window, and each cell is shifted by the running
count of all earlier cells.  The running count is computed over groups, then
over the buckets of each group, never over table rows.

Because bucket order agrees with hash order, the result equals
``row_number() OVER (ORDER BY group..., sha256(key text))`` -- a plain SQL
statement -- and is identical on every run over the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.hashing import natural_key_hash
from starloom.session import store_rows

DEFAULT_BUCKET_DIGITS = 3

_HASH = "_key_hash"
_BUCKET = "_key_bucket"
_POS = "_key_pos"
_CNT = "_key_cnt"
_OFF = "_key_off"


def assign_dense_keys(df: DataFrame, key_col: str, group_order: Sequence[str],
                      natural_key: Sequence[str], start: Column | int = 0,
                      bucket_digits: int = DEFAULT_BUCKET_DIGITS,
                      materialize: bool = True, counted: Column | None = None) -> DataFrame:
    """Add ``key_col`` = start + position in (group_order, natural-key hash).

    ``group_order`` columns decide which rows get smaller keys (for example
    the batch of first arrival); ``natural_key`` must be unique within a
    group.  ``start`` may be a literal or a column holding one value (the
    largest key already issued).  ``bucket_digits`` hex digits give
    16**digits buckets per group.  If rows of a group share a natural key,
    ``counted`` must hold for one of them; they then get the same key.

    The rows are read twice (numbering and cell counts), so by default they
    are stored first: the upstream plan runs once, and the join with the
    offsets is a left join so that no filter is inferred into the scan.  The
    hash is made after the rows are dealt to their buckets, as it is longer
    than many rows and can't be compressed.
    """
    key_hash = natural_key_hash(list(natural_key))
    rows = df.withColumn(_BUCKET, F.substring(key_hash, 1, bucket_digits))
    if materialize:
        rows = store_rows(rows)
    cell = [*group_order, _BUCKET]
    order = [_HASH, *natural_key]
    place, size = (F.row_number(), F.count(F.lit(1))) if counted is None else (F.dense_rank(), F.count_if(counted))
    numbered = rows.repartition(*cell).withColumn(_HASH, key_hash).withColumn(
        _POS, place.over(Window.partitionBy(*cell).orderBy(*order)))
    counts = rows.groupBy(*cell).agg(size.alias(_CNT))
    before = lambda w, count: F.coalesce(
        F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = counts.groupBy(*group_order).agg(F.sum(_CNT).alias(_CNT)).select(
        *group_order, before(Window.orderBy(*group_order), _CNT).alias(_OFF))
    inside = before(Window.partitionBy(*group_order).orderBy(_BUCKET), _CNT)
    offsets = counts.withColumn(_POS, inside).join(groups, list(group_order)).select(
        *cell, (F.col(_OFF) + F.col(_POS)).alias(_OFF))
    start_col = F.lit(start) if isinstance(start, int) else start
    out = numbered.join(offsets, on=cell, how="left")
    return out.withColumn(key_col, (start_col + F.col(_OFF) + F.col(_POS)).cast("bigint")) \
        .drop(_HASH, _BUCKET, _POS, _OFF)
