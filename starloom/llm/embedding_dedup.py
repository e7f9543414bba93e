"""Near-duplicate embeddings by an exact join over cells.

Unit vectors with cosine c lie at distance sqrt(2 - 2c).  Every vector belongs to
the cell of its nearest pivot.  The plane halfway between two pivots separates
their cells, so a vector that is farther from it than the limit has no close
vector behind it.  Vectors visit the other cells that this rule leaves, and of two
cells one visits the other.  So each pair within the limit meets exactly once.

A cell's own vectors are held in parts of bounded size, and its visitors stream
past them.  Evenly spread vectors visit half of the cells, and the number of
cells stays the same until their parts are full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import map_rows
from starloom.llm.links import connected_components, many_rows
from starloom.session import cut_lineage

MIN_COSINE = 0.9
#: Fewest cells, unless there are fewer vectors.
CELLS = 32
#: Most numbers in the vectors of a part, and in one matrix of cosines.
PART_NUMBERS = 1 << 22
#: Rounding may not keep a pair apart.
SLACK = 1e-9


def usable_vector(vector: str = "embedding"):
    """Whether a vector is not null, holds finite numbers only and isn't zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.col(vector).isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _vectors(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosines(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one * other).sum(1) / np.sqrt((one * one).sum(1) * (other * other).sum(1))


class Cells:
    """Which parts of which cells a vector has to meet."""

    def __init__(self, pivots: np.ndarray, min_cosine: float):
        self.pivots = _units(pivots)
        apart = np.linalg.norm(self.pivots[:, None] - self.pivots, axis=2)
        self.reach = np.sqrt(2 - 2 * min_cosine) * apart + SLACK
        self.split(np.ones(len(pivots), np.int64))

    def split(self, parts: np.ndarray) -> None:
        """Set the number of parts of each cell."""
        self.parts, self.first = parts, np.cumsum(parts) - parts
        self.cell = np.repeat(np.arange(len(parts)), parts)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cosines of vectors with all pivots, and their own cells."""
        cosines = _units(vectors) @ self.pivots.T
        return cosines, cosines.argmax(1)

    def meetings(self, ids: np.ndarray, vectors: np.ndarray) -> pa.ListArray:
        """For each vector the part that it belongs to, then those that it visits."""
        cosines, own = self.nearest(vectors)
        near = cosines[np.arange(len(own)), own][:, None] - cosines <= self.reach[own]
        home, every = (self.first[own] + ids % self.parts[own])[:, None], np.arange(len(self.cell))
        visits = near[:, self.cell] & (home != every) & (((home + every) % 2 == 1) == (home > every))
        rows, parts = np.nonzero(visits)
        ends = np.append(0, np.cumsum(1 + visits.sum(1)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.insert(parts, np.searchsorted(rows, np.arange(len(own))), home[:, 0]), pa.int64()))


class Part:
    """Vectors that are held while others stream past them."""

    def __init__(self, batches: list[pa.RecordBatch], min_cosine: float):
        table = pa.Table.from_batches(batches)
        self.ids, self.copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        self.vectors, self.min_cosine = _vectors(table.column("embedding")), min_cosine
        self.units = _units(self.vectors).astype(np.float32)
        self.found, self.label = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))
        #: More than single precision can be wrong by.
        self.doubt = np.float32((self.units.shape[1] + 8) * 2.0 ** -23)

    def _linked(self, units: np.ndarray, vectors: np.ndarray, first: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The vectors with links, and a flag for each of them and each held vector."""
        near = units @ self.units.T
        if first is not None:
            near[np.tri(*near.shape, first, dtype=bool)] = -2
        low, high = np.float32(self.min_cosine) - self.doubt, np.float32(self.min_cosine) + self.doubt
        rows = np.flatnonzero(near.max(1) >= low)
        near = near[rows]
        linked = near >= high
        ones, others = np.nonzero((near >= low) & ~linked)
        for at in range(0, len(ones), 1 << 15):
            a, b = ones[at:at + (1 << 15)], others[at:at + (1 << 15)]
            linked[a, b] = _cosines(vectors[rows[a]], self.vectors[b]) >= self.min_cosine
        return rows, linked

    def meet(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, own: bool = False) -> pa.RecordBatch:
        """Links and link counts of vectors with those held; ``own``: they are the same ones."""
        units, step = _units(vectors).astype(np.float32), max(1, PART_NUMBERS // len(self.ids))
        found, src, dst = np.zeros(len(ids), np.int64), [], []
        for first in range(0, len(ids), step):
            last = first + step
            rows, linked = self._linked(units[first:last], vectors[first:last], first if own else None)
            rows = rows + first
            found[rows] += linked @ self.copies
            self.found += copies[rows] @ linked
            for row, flags in zip(rows.tolist(), linked):
                members = np.flatnonzero(flags)
                if len(members):
                    new = self._join(np.append(row, members) if own else members)
                    src += [ids[row]] * len(new)
                    dst += self.ids[new].tolist()
        return _report(ids, found, src, dst)

    def _join(self, members: np.ndarray) -> np.ndarray:
        """Connect held vectors; returns one of each group that they were in."""
        labels = self.label[members]
        if (labels == labels[0]).all():
            return members[:1]
        kinds, first = np.unique(labels, return_index=True)
        self.label[np.isin(self.label, kinds)] = kinds[0]
        return members[first]


def _report(ids: np.ndarray, found: np.ndarray, src: list, dst: list) -> pa.RecordBatch:
    """Links as ``src`` and ``dst``; counts as ``src`` and ``found``."""
    counted = np.flatnonzero(found)
    return pa.RecordBatch.from_arrays([
        pa.array([*src, *ids[counted].tolist()], pa.int64()), pa.array([*dst, *[None] * len(counted)], pa.int64()),
        pa.array([*[0] * len(src), *found[counted].tolist()], pa.int64())], ["src", "dst", "found"])


def _compare(min_cosine: float):
    """Compare the vectors of each part with one another and with its visitors.

    Rows come sorted by part, those that belong to it first.
    """
    def compared(batches):
        held, waiting, last = None, [], None
        for batch in batches:
            parts, visits = batch.column("part").to_numpy(), batch.column("visits").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(parts) != 0) | (np.diff(visits.astype(int)) != 0)) + 1).tolist(), len(parts)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if waiting and (visits[a] or parts[a] != last):
                    held, waiting = Part(waiting, min_cosine), []
                    yield held.meet(held.ids, held.copies, held.vectors, own=True)
                if parts[a] != last:
                    if held is not None:
                        yield _report(held.ids, held.found, [], [])
                    held, last = None, parts[a]
                rows = batch.slice(a, b - a)
                if not visits[a]:
                    waiting.append(rows)
                elif held is not None:
                    yield held.meet(rows.column("id").to_numpy(), rows.column("copies").to_numpy(), _vectors(rows.column("embedding")))
        if waiting:
            held = Part(waiting, min_cosine)
            yield held.meet(held.ids, held.copies, held.vectors, own=True)
        if held is not None:
            yield _report(held.ids, held.found, [], [])

    return compared


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Group vectors by links of at least ``min_cosine``.

    Returns for each row ``vec_id``, ``n_links`` (other rows linked directly)
    and ``component_id`` (the smallest ``vec_id`` reachable, its own included).

    Vectors that are null, zero, or hold null or non-finite numbers have no
    links.  Equal vectors are compared once and counted as often as they occur.
    Vectors of different lengths are not linked.
    """
    rows = embeddings.select("vec_id", F.when(usable_vector(), F.col("embedding")).alias("embedding"))
    classes = rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.count("*").alias("copies"))
    classes = cut_lineage(classes.withColumn("id", F.monotonically_increasing_id()))
    sizes = classes.groupBy(F.size("embedding").alias("size")).count().collect()
    found = None
    for size, count in sizes:
        made = _links_of_size(classes.where(F.size("embedding") == size), size, count, min_cosine)
        found = made if found is None else found.union(made)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = cut_lineage(found)
    counts = found.where("dst IS NULL").groupBy(F.col("src").alias("id")).agg(F.sum("found").alias("found"))
    labels = connected_components(found.where("dst IS NOT NULL").select("src", "dst"))
    known = classes.join(many_rows(counts), "id", "left").join(many_rows(labels), classes["id"] == labels["node"], "left").select(
        "embedding", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("group"))
    joined = cut_lineage(rows.join(many_rows(known), "embedding", "left").select("vec_id", "n_links", "group"))
    smallest = joined.where("group IS NOT NULL").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    return joined.join(many_rows(smallest), "group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id"))


def _links_of_size(classes: DataFrame, size: int, count: int, min_cosine: float) -> DataFrame:
    """Send every vector to its part and to those that it visits, and compare.

    The pivots are a few vectors drawn by hash.  They decide how much is compared,
    not what is found.
    """
    number = max(CELLS, -(-count * size // PART_NUMBERS))
    pivots = classes.orderBy(F.xxhash64("embedding")).limit(number).select("embedding").toArrow()
    cells = Cells(_vectors(pivots.column("embedding")), min_cosine)
    homes = map_rows(classes, ["embedding"], "cell long", lambda batch: {"cell": pa.array(cells.nearest(_vectors(batch.column("embedding")))[1])})
    most = max(1, min(PART_NUMBERS // size, max(1024, 2 * count // number)))
    members = {r["cell"]: r["count"] for r in homes.groupBy("cell").count().collect()}
    cells.split(np.array([max(1, -(-members.get(cell, 0) // most)) for cell in range(len(cells.pivots))]))

    def place(batch):
        ids = batch.column("id").to_numpy()
        return {"id": batch.column("id"), "copies": batch.column("copies"), "embedding": batch.column("embedding"), "parts": cells.meetings(ids, _vectors(batch.column("embedding")))}

    kind = classes.schema["embedding"].dataType.simpleString()
    placed = map_rows(classes, ["id", "copies", "embedding"], f"id long, copies long, embedding {kind}, parts array<long>", place)
    placed = placed.select("id", "copies", "embedding", F.posexplode("parts").alias("place", "part"))
    placed = placed.select("id", "copies", "embedding", "part", (F.col("place") > 0).alias("visits"))
    return placed.repartition("part").sortWithinPartitions("part", "visits").mapInArrow(_compare(min_cosine), "src long, dst long, found long")
