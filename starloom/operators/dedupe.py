"""Resolving repeated and conflicting source rows.

Sources deliver exact repeats (at-least-once transfers) and, rarely, several
different rows for one key in one batch.  The rule everywhere is: a key keeps
the row with the greatest ordering value (for example the larger landing
id).  The winner is found with ``max(struct(order, row))``, an aggregate
that Spark pre-aggregates on the map side, so a key holding a large share of
the rows costs one partial row per task instead of a hot reducer.  The price
is that every task sorts its whole input first.  Where no key has many rows,
``dealt_by`` sends the rows to their key's task before the only sort, in parts
of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "_row"

#: A task that sorts dealt rows gets about this many, so its memory doesn't grow with the table.
TASK_ROWS = 500_000


def deal(df: DataFrame, keys: Sequence[str], most_rows: int | None = None) -> DataFrame:
    """Send rows to their key's task, with more tasks for larger tables.

    The rows are counted for this, unless it is known how many there are at most.
    """
    rows = df.count() if most_rows is None else most_rows
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, 1 + rows // TASK_ROWS)
    return df.repartition(tasks, *keys)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None, dealt_by: Sequence[str] = (),
                   most_rows: int | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    ``order`` columns are compared left to right.  Rows that tie on every
    order column must be copies of each other (for example repeats of one
    landing id), so whichever is taken is the same row.

    ``dealt_by`` names the key columns by which rows are dealt to tasks before
    they are compared.  Later steps that group by these columns then need no
    further shuffle.  Leave it out if one key may hold a large share of the rows.
    ``most_rows`` spares a count of ``df`` where that would be costly.
    """
    columns = list(columns or df.columns)
    carried = [c for c in columns if c not in key]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in carried])
    rows = deal(df, dealt_by, most_rows) if dealt_by else df
    out = rows.groupBy(*key).agg(F.max(packed).alias(_ROW))
    return out.select(*key, *[F.col(f"{_ROW}.{c}").alias(c) for c in carried]) \
        .select(*columns)


def distinct_records(df: DataFrame, record_id: str = "record_id", most_rows: int | None = None) -> DataFrame:
    """One row per landing id, for sources whose repeats share their id."""
    return latest_per_key(df, [record_id], [record_id], dealt_by=[record_id], most_rows=most_rows)


def count_nulls(df: DataFrame, key: Sequence[str], per: str = "batch_no") -> DataFrame:
    """Rows with a NULL in ``key``, counted for each value of ``per`` that has any."""
    whole = F.lit(True)
    for c in key:
        whole = whole & F.col(c).isNotNull()
    return df.where(~whole).groupBy(per).agg(F.count(F.lit(1)).alias("null_keys"))
