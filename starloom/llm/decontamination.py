"""Benchmark decontamination with suffix arrays over the training text.

The documents of an Arrow batch form a shard.  Its suffix array lists the word
positions at which a benchmark window could start, sorted by the words that
follow.  Every suffix of every benchmark text is looked up in it by binary
search, which gives all verbatim matches with their locations.  Adjacent
matches join to the longest ones.

Only suffixes that begin with enough consecutive benchmark words are listed:
no other suffix can match a whole window.  The benchmark is sent to the
executors in blocks of bounded size, one at a time; a second block is another pass.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import keep_rows, map_rows
from starloom.llm.textbytes import byte_class, find_words, gather_ranges, hash_words, row_slices, text_buffer
from starloom.session import cut_lineage

WINDOW = 10
BLOCK_BYTES = 8 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD_BYTES = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def _lower_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each lower-cased word, and its row."""
    data = LOWER[data]
    starts, ends = find_words(data, offsets, WORD_BYTES)
    return hash_words(data, starts, ends), np.searchsorted(offsets, starts, "right") - 1


class TestSuffixes:
    """The distinct windows at the starts of all suffixes of the benchmark texts."""

    __test__ = False

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        words, rows = [], []
        for row, (_, text) in enumerate(items):
            data = np.frombuffer((text or "").encode(), np.uint8)
            own, _ = _lower_words(data, np.array([0, len(data)]))
            words.append(own)
            rows.append(row)
        self.vocabulary = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.vocabulary >> np.uint64(44)] = True
        found: dict[tuple, set] = defaultdict(set)
        for row, own in zip(rows, words):
            ids = np.searchsorted(self.vocabulary, own) + 1
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                found[tuple(ids[at:at + size].tolist())].add(items[row][0])
        windows = sorted(found)
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.items = [sorted(x for x in found[w] if x is not None) for w in windows]
        low = np.zeros((len(windows), window), ">u4")
        high = np.full((len(windows), window), 0xFFFFFFFF, ">u4")
        self.need = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        for k, w in enumerate(windows):
            low[k, :len(w)] = high[k, :len(w)] = w
            self.need[w[0]] = min(self.need[w[0]], len(w))
        self.low, self.high = self._keys(low), self._keys(high)

    def _keys(self, ids: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(ids).view(f"S{4 * self.window}").ravel()

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the benchmark vocabulary, 0 if it has none."""
        ids = np.zeros(len(hashes), np.int64)
        if len(self.vocabulary):
            likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
            ids[likely] = np.where(self.vocabulary[at] == hashes[likely], at + 1, 0)
        return ids

    def search(self, data: np.ndarray, offsets: np.ndarray) -> dict:
        """Word counts of each text, and every match: text, word position, window."""
        counts, keys, texts, places = [], [], [], []
        for first, last in row_slices(offsets):
            own = offsets[first:last + 1] - offsets[first]
            hashes, rows = _lower_words(data[offsets[first]:offsets[last]], own)
            sizes = np.bincount(rows, minlength=last - first)
            counts.append(sizes)
            if not len(hashes) or not len(self.low):
                continue
            ids, ends = self.word_ids(hashes), np.cumsum(sizes)
            index = np.arange(len(ids))
            stop = np.where(ids == 0, index, len(ids))
            run = np.minimum(np.minimum.accumulate(stop[::-1])[::-1], ends[rows]) - index
            starts = np.flatnonzero((run >= self.need[ids]) & (ids > 0))
            ahead = np.arange(self.window)
            within = ahead < run[starts][:, None]
            around = ids[np.minimum(starts[:, None] + ahead, len(ids) - 1)]
            keys.append(self._keys(np.where(within, around, 0).astype(">u4")))
            texts.append(rows[starts] + first)
            places.append(starts - (ends - sizes)[rows[starts]])
        words = np.concatenate([*counts, np.zeros(0, np.int64)])
        if not keys:
            return {"n_words": words, "text": np.zeros(0, np.int64), "place": np.zeros(0, np.int64), "window": np.zeros(0, np.int64)}
        keys, texts, places = map(np.concatenate, (keys, texts, places))
        suffixes = np.argsort(keys, kind="stable")
        ordered = keys[suffixes]
        left = np.searchsorted(ordered, self.low, "left")
        many = np.searchsorted(ordered, self.high, "right") - left
        hits = suffixes[gather_ranges(left, many)]
        return {"n_words": words, "text": texts[hits], "place": places[hits], "window": np.repeat(np.arange(len(many)), many)}

    def matches(self, column: pa.Array, spans: pa.Array | None = None, items: pa.Array | None = None) -> dict:
        """Per text: word count, longest matches as [start, end) word pairs, item ids."""
        found = self.search(*text_buffer(column))
        order = np.lexsort((found["place"], found["text"]))
        texts, begins = found["text"][order], found["place"][order]
        ends = begins + self.lengths[found["window"][order]]
        all_spans: list[list[int]] = [list(x) for x in spans.to_pylist()] if spans is not None else [[] for _ in range(len(column))]
        all_items = [set(x) for x in items.to_pylist()] if items is not None else [set() for _ in range(len(column))]
        for text, begin, end in zip(texts.tolist(), begins.tolist(), ends.tolist()):
            all_spans[text] += [begin, end]
        pairs = np.unique(np.stack([found["text"], found["window"]], 1), axis=0) if len(texts) else np.zeros((0, 2), np.int64)
        for text, window in pairs.tolist():
            all_items[text].update(self.items[window])
        merged = [_merged(x) for x in all_spans]
        hit = [sum(x[1::2]) - sum(x[::2]) for x in merged]
        return {"n_words": found["n_words"], "n_hit": hit, "spans": merged, "item_ids": [sorted(x) for x in all_items]}


def _merged(flat: list[int]) -> list[int]:
    """Join overlapping and adjacent [start, end) pairs."""
    out: list[int] = []
    for begin, end in sorted(zip(flat[::2], flat[1::2])):
        if out and begin <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [begin, end]
    return out


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Split the benchmark into blocks of about BLOCK_BYTES, which are not read yet."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return [rows.where(block == k) for k in range(count)]


def _send(block: DataFrame, window: int) -> Broadcast:
    """Read and index one block and send it to the executors; the driver keeps no index."""
    return block.sparkSession.sparkContext.broadcast(TestSuffixes([tuple(r) for r in block.collect()], window))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find benchmark text inside documents.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside matches), ``spans`` (the longest verbatim matches as alternating
    start and end word positions, end exclusive) and ``item_ids`` (the matched items, sorted as strings).

    A match is ``window`` consecutive lower-cased words of an item, or all
    words of a shorter item.  Null or wordless texts match nothing.  Rows with
    a repeated ``doc_id`` each keep their own result.
    """
    result = None
    schema = "doc_id long, n_words long, n_hit long, spans array<long>, item_ids array<string>"
    blocks = _blocks(benchmark)
    state = documents.select("doc_id", "text")
    for k, block in enumerate(blocks):
        sent, later = _send(block, window), k > 0

        def search(batch, sent=sent, later=later):
            column = batch.column("text")
            made = sent.value.matches(column, *(batch.column(c) for c in ("spans", "item_ids") if later))
            return {
                "doc_id": batch.column("doc_id"), "text": column,
                "n_words": pa.array(made["n_words"], pa.int64()), "n_hit": pa.array(made["n_hit"], pa.int64()),
                "spans": pa.array(made["spans"], pa.list_(pa.int64())), "item_ids": pa.array(made["item_ids"], pa.list_(pa.string())),
            }

        last = k == len(blocks) - 1
        result = map_rows(state, state.columns, schema if last else f"{schema}, text string", search)
        if not last:
            state = cut_lineage(result)
            sent.destroy()
    return result


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop the documents that hold benchmark text; the rest keep all columns.

    See ``benchmark_matches`` for what counts as a match.
    """
    blocks = _blocks(benchmark)
    for k, block in enumerate(blocks):
        sent = _send(block, window)

        def clean(column, sent=sent):
            found = sent.value.search(*text_buffer(column))
            keep = np.ones(len(column), bool)
            keep[found["text"]] = False
            return keep

        documents = keep_rows(documents, "text", clean)
        if k < len(blocks) - 1:
            documents = cut_lineage(documents)
            sent.destroy()
    return documents
