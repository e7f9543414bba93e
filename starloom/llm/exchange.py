"""Blocks of documents that ask questions about the whole corpus.

Documents are dealt to blocks of a few megabytes.  A block sends packed arrays
of hashes to buckets, by hash range.  A bucket sees the hashes of all blocks and
answers each one.  Blocks then combine the answers with their texts.  A hash
travels once per block, however often it occurs, so no key makes a bucket large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
REPLY = "block long, bucket long, keys binary, extra binary"


def pack(keys: np.ndarray) -> bytes:
    """Ascending hashes as differences, byte by byte, which compresses well."""
    return np.ascontiguousarray(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    """Undo ``pack``."""
    parts = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(parts.T).view(np.uint64).ravel(), dtype=np.uint64)


def _batch(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) if rows else [(), (), (), ()]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "bucket", "keys", "extra"])


def split(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The range of ascending keys that belongs to each bucket."""
    edges = [(k << 64) // buckets for k in range(1, buckets)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
    return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)


@dataclass
class Blocks:
    """Documents by block, and how many buckets their hashes go to."""

    documents: DataFrame
    buckets: int

    @classmethod
    def of(cls, documents: DataFrame, parts: int = 1) -> Blocks:
        """Deal documents to blocks of BLOCK_BYTES / ``parts``."""
        total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + parts * total // BLOCK_BYTES))
        return cls(documents.select(block.alias("block"), "doc_id", "text"), 1 + parts * total // (4 * BLOCK_BYTES))

    def ask(self, work: Callable[[pa.Table, pa.Table], list[tuple]], replies: DataFrame | None = None) -> DataFrame:
        """Questions of each block: rows of (block, bucket, keys, extra)."""
        return self.tell(lambda table, told: _batch(work(table, told)), REPLY, replies)

    def tell(self, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str, replies: DataFrame | None) -> DataFrame:
        """Map each block, in order of ``doc_id``, together with its replies."""
        ordered = lambda table: table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        if replies is None:
            return self.documents.groupBy("block").applyInArrow(lambda table: work(ordered(table), _batch([])), schema)

        def joined(table: pa.Table, told: pa.Table) -> pa.Table:
            return work(ordered(table), told)

        return self.documents.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(joined, schema)


def answer(questions: DataFrame, work: Callable[[pa.Table], list[tuple]]) -> DataFrame:
    """Answer all questions that meet in a bucket."""
    return questions.groupBy("bucket").applyInArrow(lambda table: _batch(work(table)), REPLY)


def keys_of(table: pa.Table) -> np.ndarray:
    """All keys of some replies, ascending."""
    return np.sort(np.concatenate([*(unpack(k) for k in table.column("keys").to_pylist()), np.zeros(0, np.uint64)]))


def contains(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among ascending keys."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def shared_keys(table: pa.Table) -> list[tuple]:
    """Tell each block which of its keys another block has too."""
    asked = [unpack(k) for k in table.column("keys").to_pylist()]
    every = np.sort(np.concatenate(asked))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    return [(block, bucket, pack(own[contains(twice, own)]), None) for block, bucket, own in zip(table.column("block").to_pylist(), table.column("bucket").to_pylist(), asked)]
