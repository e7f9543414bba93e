"""Removal of long word sequences that an earlier document already has.

The texts form a De Bruijn graph: each window of k words is an edge from the
node of its first k-1 words to that of its last.  Only edges that may occur in
several documents matter, so blocks first ask which names of edges are shared.

Blocks then join the nodes at these edges with those of all other blocks.  A node
branches if the words before and after it differ between two places; the begin and
end of a text count as words of their own.  Between two branching nodes the edges
form a path, and every document with one of its edges has them all.  So a path is
compacted to one row: a digest of its words and where it starts first.  A second
join compares each copy with the words at that source, by the digest.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.exchange import Blocks, answer, contains, keys_of, pack, shared_keys, split, unpack
from starloom.llm.textbytes import byte_class, find_words, gather_ranges, hash_windows, hash_words, mix, row_slices, sliding_minimum, text_buffer

EDGE, ANCHOR = 13, 5
LAST = np.iinfo(np.int64).max
NOT_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")
#: Stand for the word before a text's first one and after its last one.
BEGIN, END = np.uint64(1), np.uint64(2)
PLACES = np.dtype([("source", np.int64), ("place", np.uint32), ("check", np.uint64)])


class Words:
    """The words of a block's texts."""

    def __init__(self, table: pa.Table):
        self.data, self.offsets = text_buffer(table.column("text"))
        self.ids = table.column("doc_id").fill_null(LAST).to_numpy()
        starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, last in row_slices(self.offsets):
            a, b = find_words(self.data[self.offsets[first]:self.offsets[last]], self.offsets[first:last + 1] - self.offsets[first], NOT_SPACE)
            starts.append(a + self.offsets[first])
            ends.append(b + self.offsets[first])
        self.starts, self.ends = np.concatenate(starts), np.concatenate(ends)
        self.rows = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.counts = np.bincount(self.rows, minlength=len(self.offsets) - 1)

    def digests(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """128 bits that tell apart the word sequences [begin, end), in two columns."""
        used = np.zeros(len(self.starts) + 1, np.int64)
        np.add.at(used, begins, 1)
        np.add.at(used, ends, -1)
        used = np.flatnonzero(np.cumsum(used)[:-1] > 0)
        sizes = self.ends[used] - self.starts[used] + 1
        edges = np.append(0, np.cumsum(sizes))
        spaced = np.append(self.data, np.uint8(32))[gather_ranges(self.starts[used], sizes)]
        spaced[edges[1:] - 1] = 32
        text = memoryview(spaced)
        first, last = edges[np.searchsorted(used, begins)].tolist(), edges[np.searchsorted(used, ends - 1) + 1].tolist()
        return np.frombuffer(b"".join([blake2b(text[a:b], digest_size=16).digest() for a, b in zip(first, last)]), np.uint64).reshape(-1, 2)


class WordGraph(Words):
    """The edges and nodes that a block's words form."""

    def __init__(self, table: pa.Table, edge: int):
        super().__init__(table)
        self.edge = edge
        hashes = [np.zeros(0, np.uint64)]
        for first, last in row_slices(self.offsets):
            own = slice(*np.searchsorted(self.starts, self.offsets[[first, last]]))
            begin = self.offsets[first]
            hashes.append(hash_words(self.data[begin:self.offsets[last]], self.starts[own] - begin, self.ends[own] - begin))
        self.words = np.concatenate(hashes)
        self.at, self.names = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        if len(self.words) >= edge:
            self.at = np.flatnonzero(self.rows[edge - 1:] == self.rows[:len(self.rows) - edge + 1])
            anchor = min(ANCHOR, edge)
            self.names = mix(sliding_minimum(hash_windows(self.words, anchor), edge - anchor + 1))[self.at]

    def shared_edges(self, told: pa.Table) -> np.ndarray:
        """Places of the edges whose name another document has too."""
        if not len(self.at):
            return self.at
        owner = self.rows[self.at]
        names, first = np.unique(self.names, return_index=True)
        last = len(self.names) - 1 - np.unique(self.names[::-1], return_index=True)[1]
        here = names[owner[first] != owner[last]]
        return self.at[contains(here, self.names) | contains(keys_of(told), self.names)]

    def nodes(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each node, and one of the words before and after it."""
        after = places + self.edge - 1
        around = np.concatenate([self.words, [END]])
        before = np.where((places > 0) & (self.rows[places - 1] == self.rows[places]), self.words[places - 1], BEGIN)
        inside = (after < len(self.words)) & (np.append(self.rows, -1)[after] == self.rows[places])
        return hash_windows(self.words, self.edge - 1)[places], mix(mix(before) + np.where(inside, around[after], END)) | np.uint64(1)


def as_runs(places: np.ndarray) -> np.ndarray:
    """The start and length of each run of consecutive places, alternating."""
    starts = np.flatnonzero(np.append(True, np.diff(places) != 1))
    return np.stack([places[starts], np.diff(np.append(starts, len(places)))], 1).ravel()


def note(block: int, data: np.ndarray) -> tuple:
    """A message that a block sends to itself, for its next step."""
    return block, -1 - block, None, data.tobytes()


def read_notes(table: pa.Table, kind: np.dtype | type) -> tuple[pa.Table, np.ndarray]:
    """Separate the other replies to a block from its own notes."""
    own = np.array(table.column("bucket").to_pylist(), np.int64) < 0
    notes = table.filter(pa.array(own, pa.bool_())).column("extra").to_pylist()
    return table.filter(pa.array(~own, pa.bool_())), np.frombuffer(b"".join(notes), kind)


def branching_nodes(table: pa.Table) -> list[tuple]:
    """Tell each block which of its nodes have different neighbours somewhere."""
    asked = [unpack(k) for k in table.column("keys").to_pylist()]
    nodes = np.concatenate(asked)
    around = np.concatenate([np.frombuffer(x, np.uint64) for x in table.column("extra").to_pylist()])
    order = np.argsort(nodes, kind="stable")
    nodes, around = nodes[order], around[order]
    differs = (nodes[1:] == nodes[:-1]) & (around[1:] != around[:-1])
    branching = np.unique(np.concatenate([nodes[1:][differs], nodes[around == 0]]))
    return [(block, bucket, pack(own[contains(branching, own)]), None) for block, bucket, own in zip(table.column("block").to_pylist(), table.column("bucket").to_pylist(), asked)]


def earlier_sources(table: pa.Table) -> list[tuple]:
    """Tell each block which of its paths start in an earlier document, and where."""
    asked = [unpack(k) for k in table.column("keys").to_pylist()]
    keys, found = np.concatenate(asked), np.concatenate([np.frombuffer(x, PLACES) for x in table.column("extra").to_pylist()])
    order = np.lexsort((found["place"], found["source"], found["check"], keys))
    new = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(found["check"][order]) != 0))
    source = np.empty_like(found)
    source[order] = found[order][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    replies, at = [], 0
    for block, bucket, own in zip(table.column("block").to_pylist(), table.column("bucket").to_pylist(), asked):
        mine = slice(at, at + len(own))
        earlier = source["source"][mine] < found["source"][mine]
        replies.append((block, bucket, pack(own[earlier]), source[mine][earlier].tobytes()))
        at += len(own)
    return replies


def passing_notes(work):
    """Answer questions with ``work`` and return notes to their block."""
    def answered(table: pa.Table) -> list[tuple]:
        if table.column("bucket")[0].as_py() < 0:
            return [tuple(row.values()) for row in table.select(["block", "bucket", "keys", "extra"]).to_pylist()]
        return work(table)

    return answered


def repeated_spans(documents: DataFrame, edge: int = EDGE) -> DataFrame:
    """Find the words that belong to a sequence which an earlier document has.

    A sequence is ``edge`` consecutive words; words are separated by ASCII white
    space and compared as they are.  Earlier means a smaller ``doc_id``; a null
    id comes last.  Sequences are judged on the input, not on what is left.

    Returns for each row ``doc_id``, ``n_words``, ``spans`` (alternating start
    and end word positions to remove, end exclusive), ``kept``, the other words
    joined by one space, and ``sources``, the earliest copy of each removed path:
    the words [start, end) are also at word ``source_start`` of document
    ``source_id``.  Null texts have no words.  Rows that repeat a ``doc_id`` don't
    count as earlier than each other.
    """
    if edge < 2:
        raise ValueError("edge must be 2 words at least")
    blocks = Blocks.of(documents)
    buckets = blocks.buckets
    path = np.dtype([("first", np.uint32), ("last", np.uint32), ("key", np.uint64), ("source", np.int64), ("place", np.uint32)])

    def ask_names(table, _):
        names, block = np.unique(WordGraph(table, edge).names), table.column("block")[0].as_py()
        return [(block, bucket, pack(names[own]), None) for bucket, own in split(names, buckets)]

    def ask_nodes(table, told):
        if not table.num_rows:
            return []
        graph, block = WordGraph(table, edge), table.column("block")[0].as_py()
        edges = graph.shared_edges(told)
        if not len(edges):
            return []
        hashes, around = graph.nodes(np.union1d(edges, edges + 1))
        order = np.argsort(hashes, kind="stable")
        hashes, around = hashes[order], around[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        same = np.minimum.reduceat(around, first) == np.maximum.reduceat(around, first)
        nodes, around = hashes[first], np.where(same, around[first], np.uint64(0))
        return [(block, bucket, pack(nodes[own]), around[own].tobytes()) for bucket, own in split(nodes, buckets)] + [note(block, as_runs(edges))]

    def ask_paths(table, told):
        told, runs = read_notes(told, np.int64)
        if not len(runs):
            return []
        graph, block, edges = WordGraph(table, edge), table.column("block")[0].as_py(), gather_ranges(runs[::2], runs[1::2])
        new = np.append(True, np.diff(edges) != 1) | contains(keys_of(told), graph.nodes(edges)[0])
        first = np.flatnonzero(new)
        paths = np.zeros(len(first), path)
        paths["first"], paths["last"] = edges[first], edges[np.append(first[1:], len(edges)) - 1] + edge
        digests = graph.digests(paths["first"], paths["last"])
        rows = graph.rows[paths["first"]]
        places = paths["first"] - (np.cumsum(graph.counts) - graph.counts)[rows]
        order = np.lexsort((places, graph.ids[rows], digests[:, 1], digests[:, 0]))
        paths, digests, places, ids = paths[order], digests[order], places[order], graph.ids[rows][order]
        new = np.append(True, np.any(digests[1:] != digests[:-1], 1))
        source = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        paths["key"], paths["source"], paths["place"] = digests[:, 0], ids[source], places[source]
        keys, found = digests[new, 0], np.zeros(int(new.sum()), PLACES)
        found["source"], found["place"], found["check"] = ids[new], places[new], digests[new, 1]
        return [(block, bucket, pack(keys[own]), found[own].tobytes()) for bucket, own in split(keys, buckets)] + [note(block, paths)]

    def remove(table, told):
        text = Words(table)
        told, paths = read_notes(told, path)
        paths, keys = paths.copy(), np.concatenate([*(unpack(k) for k in told.column("keys").to_pylist()), np.zeros(0, np.uint64)])
        if len(keys):
            order = np.argsort(keys)
            sources = np.frombuffer(b"".join(told.column("extra").to_pylist()), PLACES)[order]
            other = np.flatnonzero(contains(keys[order], paths["key"]))
            at = np.searchsorted(keys[order], paths["key"][other])
            paths["source"][other], paths["place"][other] = sources["source"][at], sources["place"][at]
        rows = text.rows[paths["first"]]
        later = paths["source"] < text.ids[rows]
        paths, rows = paths[later], rows[later]
        order = np.argsort(paths["first"])
        paths, rows = paths[order], rows[order]
        cover = np.zeros(len(text.starts) + 1, np.int64)
        np.add.at(cover, paths["first"], 1)
        np.add.at(cover, paths["last"], -1)
        gone = np.cumsum(cover)[:-1] > 0
        cuts = np.searchsorted(rows, np.arange(table.num_rows + 1))
        spans, kept, data, begin = [], [], text.data.tobytes(), 0
        for count in text.counts.tolist():
            end = begin + count
            spans.append(np.flatnonzero(np.diff(gone[begin:end].astype(np.int8), prepend=0, append=0)))
            stay = begin + np.flatnonzero(~gone[begin:end])
            kept.append(b" ".join([data[a:b] for a, b in zip(text.starts[stay].tolist(), text.ends[stay].tolist())]))
            begin = end
        before = (np.cumsum(text.counts) - text.counts)[rows]
        sources = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (paths["first"] - before, paths["last"] - before, paths["source"], paths["place"].astype(np.int64))],
                                             ["start", "end", "source_id", "source_start"])
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(text.counts, pa.int64()), "spans": pa.array(spans, pa.list_(pa.int64())),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string()), "sources": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), sources)})

    shared_names = answer(blocks.ask(ask_names), shared_keys)
    branching = answer(blocks.ask(ask_nodes, shared_names), passing_notes(branching_nodes))
    sources = answer(blocks.ask(ask_paths, branching), passing_notes(earlier_sources))
    schema = "doc_id long, n_words long, spans array<long>, kept string, sources array<struct<start: long, end: long, source_id: long, source_start: long>>"
    return blocks.tell(remove, schema, sources)
