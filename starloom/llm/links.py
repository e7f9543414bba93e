"""Links between rows that share a bucket, and the groups that links form.

Buckets may be of any size.  A large one is split into parts, and each pair of
parts is compared in a task of its own, so no task holds more than two parts.
Only the links that join separate groups are passed on, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import cut_lineage

PART_ROWS = 8192
_PAIR = ["bucket", "low", "high"]


class Groups:
    """Which members of a bucket are already connected."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, one: int, others: np.ndarray) -> np.ndarray:
        """Connect one member with others; returns those that a new link needs."""
        labels, first = np.unique(self.label[others], return_index=True)
        new = labels != self.label[one]
        if new.any():
            self.label[np.isin(self.label, labels[new])] = self.label[one]
        return others[first[new]]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split batches that are sorted by part pair into one table per pair."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in _PAIR], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(keys[a]) if b > a else last
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def many_rows(side: DataFrame) -> DataFrame:
    """One side of a join that grows with the data: dealt evenly, and never broadcast.

    Spark judges by estimates and by packed sizes what it may broadcast, and then
    holds the unpacked rows in the memory of the driver.
    """
    return side.hint("rebalance").hint("merge")


def map_buckets(rows: DataFrame, schema: str, work: Callable[[pa.Table, bool], pa.RecordBatch], part_rows: int = PART_ROWS) -> DataFrame:
    """Compare the rows of each ``bucket`` with one another.

    ``rows`` has the columns ``bucket``, ``id`` and any others.  ``work`` gets
    the rows of two parts, marked by ``second``, and whether both are the same
    part; it compares across parts, or within the one.  Rows that are alone in
    their bucket are left out.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    sizes = sizes.select("bucket", F.ceil(F.col("size") / part_rows).alias("parts"))
    placed = rows.join(many_rows(sizes), "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    paired = paired.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other"), "second": F.col("part") > F.col("other")})

    def mapped(batches):
        for table in _groups(batches):
            if table.num_rows > 1:
                yield work(table, table.column("low")[0] == table.column("high")[0])

    paired = paired.drop("parts", "part", "other")
    return paired.repartition(*_PAIR).sortWithinPartitions(*_PAIR).mapInArrow(mapped, schema)


def link_within_buckets(rows: DataFrame, near: Callable[[np.ndarray, np.ndarray], np.ndarray], part_rows: int = PART_ROWS) -> DataFrame:
    """Link ids that share a bucket and that ``near`` finds close.

    ``near`` compares two arrays of ids, each with each.  Returns ``src`` and
    ``dst``: enough links to connect whatever is connected.
    """
    def work(table: pa.Table, _: bool) -> pa.RecordBatch:
        ids = np.unique(table.column("id").to_numpy())
        groups, src, dst = Groups(len(ids)), [], []
        for first in range(0, len(ids), 256):
            close = near(ids[first:first + 256], ids)
            for row in np.flatnonzero(close.sum(1) > 1).tolist():
                new = groups.join(first + row, np.flatnonzero(close[row]))
                src += [ids[first + row]] * len(new)
                dst += ids[new].tolist()
        return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return map_buckets(rows, "src long, dst long", work, part_rows)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Takes ``src`` and ``dst``; returns ``node`` and ``component``.  Nodes without
    links to others are not listed.  Every round first ties each node's larger
    neighbours to its smallest one, then its smaller neighbours, until only
    stars are left.  The number of rounds grows with the logarithm of the size.
    """
    pair = lambda a, b: (F.col(a).alias("node"), F.col(b).alias("near"))
    edges = links.where("src != dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
    edges, before = cut_lineage(edges.distinct()), None
    while True:
        both = edges.union(edges.select(*pair("near", "node")))
        lowest = many_rows(both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low")))
        large = both.join(lowest, "node").where("near > node").select(*pair("near", "low")).distinct()
        lowest = many_rows(large.groupBy("node").agg(F.min("near").alias("low")))
        tied = large.join(lowest, "node").where("near != low").select(*pair("near", "low"))
        edges = cut_lineage(tied.union(lowest.select(*pair("node", "low"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("near").alias("component"))
        before = state
