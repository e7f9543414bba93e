"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split into pre-tokens.  A minimal perfect hash over the vocabulary
resolves every pre-token that is itself a token.  The others are merged pair
by pair: a heap holds the candidate merges of a doubly linked list of bytes.
Each distinct pre-token of a slice is resolved once.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.arrow import map_rows
from starloom.llm.characters import SPACE, character_classes, code_points
from starloom.llm.textbytes import gather_ranges, hash_words, mix, row_slices, text_buffer

SLICE_BYTES = 1 << 19
CACHED_WORDS = 200_000
#: Endings that stay with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PerfectHash:
    """A minimal perfect hash from n 64-bit keys to the slots 0..n-1.

    Keys fall into small buckets.  Each bucket, largest first, gets the first
    seed that sends all of its keys to free slots.
    """

    def __init__(self, keys: np.ndarray):
        self.size, self.buckets = max(1, len(keys)), max(1, len(keys) // 3)
        self.seeds = np.zeros(self.buckets, np.uint64)
        free = np.ones(self.size, bool)
        owner = (keys % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=self.buckets)
        firsts = np.cumsum(counts) - counts
        for bucket in np.argsort(-counts, kind="stable"):
            own = keys[order[firsts[bucket]:firsts[bucket] + counts[bucket]]]
            seed, tries = 0, 16
            while len(own):
                seeds = np.arange(seed, seed + tries, dtype=np.uint64)
                slots = self._slots(own[None, :], seeds[:, None])
                good = free[slots].all(1)
                if len(own) > 1:
                    ordered = np.sort(slots, 1)
                    good &= (ordered[:, 1:] != ordered[:, :-1]).all(1)
                if good.any():
                    at = int(good.argmax())
                    self.seeds[bucket] = seeds[at]
                    free[slots[at]] = False
                    break
                seed, tries = seed + tries, min(4 * tries, 1 << 17)

    def _slots(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys + (seeds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return self._slots(keys, self.seeds[(keys % np.uint64(self.buckets)).astype(np.int64)])


def split_pretokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pre-tokens start; every byte belongs to one.

    A pre-token is a run of letters, of numbers or of other characters with at
    most one leading space, a contraction such as ``'s``, or white space.  The
    last character of white space before a word stands alone or joins the word.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    codes, places = code_points(data)
    first = np.zeros(len(codes) + 1, bool)
    first[np.searchsorted(places, offsets[offsets < len(data)])] = True
    first[-1] = True
    kinds = character_classes()[codes]
    run = first.copy()
    run[1:-1] |= kinds[1:] != kinds[:-1]
    starts = run[:-1].copy()
    space = kinds == SPACE
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])
    starts[before_word] = True
    starts[before_word[codes[before_word] == 32] + 1] = False
    marks = np.flatnonzero((codes == 39) & starts & run[:-1])
    text_end = np.flatnonzero(first)
    for ending in CONTRACTIONS:
        size = len(ending)
        own = marks[text_end[np.searchsorted(text_end, marks, "right")] > marks + size]
        for j, letter in enumerate(ending):
            own = own[codes[own + 1 + j] == ord(letter)]
        starts[own + 1] = False
        after = own + 1 + size
        starts[after[after < len(codes)]] = True
    return places[starts]


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge a word's bytes, always the leftmost pair of the lowest rank."""
    size = len(word)
    ends, before, alive = list(range(1, size + 1)), list(range(-1, size - 1)), [True] * size
    heap = []
    for at in range(size - 1):
        rank = ranks.get(word[at:at + 2])
        if rank is not None:
            heap.append((rank, at, at + 2))
    heapq.heapify(heap)
    while heap:
        rank, at, end = heapq.heappop(heap)
        middle = ends[at]
        if not alive[at] or middle >= end or ends[middle] != end:
            continue
        alive[middle], ends[at] = False, end
        if end < size:
            before[end] = at
            rank = ranks.get(word[at:ends[end]])
            if rank is not None:
                heapq.heappush(heap, (rank, at, ends[end]))
        left = before[at]
        if left >= 0:
            rank = ranks.get(word[left:end])
            if rank is not None:
                heapq.heappush(heap, (rank, left, end))
    out, at = [], 0
    while at < size:
        out.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return out


class ByteBpe:
    """A vocabulary of byte strings with their ranks, which are the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        ids = np.flatnonzero(self.lengths)
        keys = hash_words(self.bytes, self.starts[ids], self.starts[ids] + self.lengths[ids])
        self.hash = PerfectHash(keys)
        self.ids = np.zeros(self.hash.size, np.int64)
        self.ids[self.hash.slots(keys)] = ids
        self.tokens = pa.array(tokens, pa.large_binary())
        self.cache: dict[bytes, list[int]] = {}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Token ids of each text; null is empty."""
        data, offsets = text_buffer(column)
        parts, counts = [], []
        for first, last in row_slices(offsets, SLICE_BYTES):
            own = data[offsets[first]:offsets[last]]
            rows = offsets[first:last + 1] - offsets[first]
            starts = split_pretokens(own, rows)
            borders = pa.py_buffer(np.append(starts, len(own)).astype(np.int64))
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, borders, pa.py_buffer(np.ascontiguousarray(own))]).dictionary_encode()
            spelled, edges = text_buffer(words.dictionary)
            flat = self.ids[self.hash.slots(hash_words(spelled, edges[:-1], edges[1:]))]
            missing = np.flatnonzero(~pc.equal(self.tokens.take(pa.array(flat)), words.dictionary).to_numpy(zero_copy_only=False))
            merged = self._merge_all(words.dictionary.take(pa.array(missing)).to_pylist())
            which, sizes, at = words.indices.to_numpy(), np.ones(len(flat), np.int64), np.arange(len(flat))
            sizes[missing] = [len(x) for x in merged]
            at[missing] = len(flat) + np.cumsum(sizes[missing]) - sizes[missing]
            flat = np.concatenate([flat, np.fromiter(chain.from_iterable(merged), np.int64)])
            lengths = sizes[which]
            parts.append(flat[gather_ranges(at[which], lengths)].astype(np.int32))
            total = np.append(0, np.cumsum(lengths))
            counts.append(np.diff(total[np.searchsorted(starts, rows)]))
        ends = np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)]))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate([*parts, np.zeros(0, np.int32)])))

    def _merge_all(self, words: list[bytes]) -> list[list[int]]:
        cache, out = self.cache, []
        for word in words:
            ids = cache.get(word)
            if ids is None:
                ids = array("i", merge_bytes(word, self.ranks))
                if len(word) < 64:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    cache[word] = ids
            out.append(ids)
        return out

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for; null is empty."""
        offsets = np.append(0, np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)))
        ids = column.flatten().to_numpy(zero_copy_only=False)
        parts, ends = [], [np.zeros(1, np.int64)]
        for first, last in row_slices(offsets, SLICE_BYTES // 4):
            own = ids[offsets[first]:offsets[last]]
            lengths = self.lengths[own]
            parts.append(self.bytes[gather_ranges(self.starts[own], lengths)])
            total = np.append(0, np.cumsum(lengths))
            ends.append(ends[-1][-1] + total[offsets[first + 1:last + 1] - offsets[first]])
        data = np.concatenate([*parts, np.zeros(0, np.uint8)])
        return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(np.concatenate(ends).astype(np.int32)), pa.py_buffer(data)])


def _broadcast(df: DataFrame, path: str):
    return df.sparkSession.sparkContext.broadcast(ByteBpe.from_file(path))


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each text to ``token_ids``, without special tokens.

    Returns ``doc_id`` and ``token_ids`` for every row.  Null and empty texts
    give no tokens.  The rank file is read once by the driver and broadcast;
    its size is that of the vocabulary and doesn't grow with the corpus.
    """
    sent = _broadcast(documents, ranks_path)
    return map_rows(documents, ["doc_id", "text"], "doc_id long, token_ids array<int>", lambda batch: {
        "doc_id": batch.column("doc_id"), "token_ids": sent.value.encode(batch.column("text"))})


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each text and decode its tokens again, in one pass.

    Returns ``doc_id``, ``token_ids`` and ``decoded`` for every row, repeated
    ones too; see ``encode_documents``.
    """
    sent = _broadcast(documents, ranks_path)

    def both(batch: pa.RecordBatch) -> dict:
        ids = sent.value.encode(batch.column("text"))
        return {"doc_id": batch.column("doc_id"), "token_ids": ids, "decoded": sent.value.decode(ids)}

    return map_rows(documents, ["doc_id", "text"], "doc_id long, token_ids array<int>, decoded binary", both)


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``token_ids`` by the ``decoded`` bytes; other columns stay, but for one of that name."""
    sent = _broadcast(encoded, ranks_path)
    others = [c for c in encoded.columns if c not in ("token_ids", "decoded")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name in others)
    return map_rows(encoded, encoded.columns, f"{schema}, decoded binary", lambda batch: {
        **{c: batch.column(c) for c in others}, "decoded": sent.value.decode(batch.column("token_ids"))})
