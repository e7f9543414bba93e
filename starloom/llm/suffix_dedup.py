"""Removal of byte strings that occur more than once, by suffix sorting.

A string's smallest inner 32-gram names it, and equal strings have equal names.
Names that occur once in the corpus can't belong to repeated strings.  The text
around the others goes to buckets by name, so all copies of a string meet there.

A passage in many documents would bring the text around all of them together.
Strings of such crowded names are compared by a 64-bit and a 32-bit hash of all
their bytes instead.  These go to buckets by hash, where only equal strings meet,
once per block.

A bucket sorts its suffixes blockwise, one first byte at a time.  Suffixes that
agree on a first stretch are told apart by the ranks of a difference cover: a
sparse set of positions such that any two suffixes reach ranked positions after
the same short distance.  Long ties so cost one comparison, and memory holds the
ranks of one bucket only.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.exchange import Blocks, answer, contains, keys_of, pack, shared_keys, split, unpack
from starloom.llm.textbytes import gather_ranges, hash_windows, mix, row_slices, sliding_minimum, text_buffer

LENGTH, NAME = 200, 32
PERIOD = 32
#: Names of more runs than this are crowded.
CROWD = 1000
#: Positions modulo PERIOD whose differences give every number below PERIOD.
COVER = np.array([1, 2, 3, 4, 8, 12, 20])


def cover_distances() -> np.ndarray:
    """For two positions modulo PERIOD, how far ahead both are in the cover."""
    ahead = (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD
    inside = np.isin(ahead, COVER)
    return (inside[:, None, :] & inside[None, :, :]).argmax(2)


DISTANCES = cover_distances()


def cover_ranks(words: np.ndarray, size: int, length: int) -> np.ndarray:
    """Ranks of the ``length`` bytes at the cover's positions among ``size``.

    ``words`` has the 8 bytes at each position.  Positions one or more periods
    ahead are in the cover too, so ranks of longer strings come from two shorter.
    """
    sample = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
    keys = [words[sample + k] for k in range(0, PERIOD, 8)]
    order = np.lexsort(keys[::-1])
    new = np.any([np.diff(k[order], prepend=k[order[:1]]) != 0 for k in keys], 0)
    ranks, done = np.zeros(size + length, np.int64), PERIOD
    ranks[sample[order]] = np.cumsum(new) + 1
    while done < length:
        step = min(done, length - done)
        ranks[sample] = np.unique(ranks[sample] << 32 | ranks[sample + step], return_inverse=True)[1] + 1
        done += step
    return ranks


def repeated_windows(text: np.ndarray, at: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the ``length`` bytes at each position are also those at another one."""
    words, size = np.append(text, np.zeros(length + PERIOD, np.uint8)).astype(np.uint64), 1
    while size < 8:
        words, size = (words[:-size] << np.uint64(8 * size)) | words[size:], 2 * size
    ranked = (length - PERIOD + 1) // PERIOD * PERIOD
    ranks = cover_ranks(words, len(text), ranked)
    found = np.zeros(len(at), bool)
    first = text[at]
    for byte in np.unique(first).tolist():
        block = np.flatnonzero(first == byte)
        own = at[block]
        keys = [words[own + k] for k in range(0, PERIOD, 8)]
        order = np.lexsort(keys[::-1])
        new = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], 0))
        members, group = order, np.cumsum(new) - 1
        while len(members):
            many = np.bincount(group)[group] > 1
            members, group = members[many], group[many]
            if not len(members):
                break
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            pivot = np.repeat(members[starts], np.diff(np.append(starts, len(members))))
            order = _compare(own[members], own[pivot], ranks, words, ranked, length)
            same = order == 0
            copies = np.add.reduceat(same.astype(np.int64), starts)
            found[block[members[same & np.repeat(copies > 1, np.diff(np.append(starts, len(members))))]]] = True
            members, group = members[~same], 2 * group[~same] + (order[~same] > 0)
            ordered = np.argsort(group, kind="stable")
            members, group = members[ordered], np.unique(group[ordered], return_inverse=True)[1]
    return found


def _compare(one: np.ndarray, other: np.ndarray, ranks: np.ndarray, words: np.ndarray, ranked: int, length: int) -> np.ndarray:
    """Order of suffixes that share their first PERIOD bytes: -1, 0 or 1."""
    ahead = DISTANCES[one % PERIOD, other % PERIOD]
    order = np.sign(ranks[one + ahead] - ranks[other + ahead])
    for k in [*range(ranked, length - 8, 8), length - 8]:
        a, b = words[one + k], words[other + k]
        order = np.where(order == 0, (a > b).astype(order.dtype) - (a < b), order)
    return order


class ByteText:
    """The bytes of a block's texts and the name of each string of ``length`` bytes.

    A run holds neighbouring strings that are named by the same 32-gram at the
    same place, so equal strings are never in one run.
    """

    def __init__(self, table: pa.Table, length: int):
        self.data, self.offsets = text_buffer(table.column("text"))
        at, names, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, last in row_slices(self.offsets):
            own = self.offsets[first:last + 1] - self.offsets[first]
            whole = np.maximum(np.diff(own) - length + 1, 0)
            if whole.any():
                grams = hash_windows(self.data[self.offsets[first]:self.offsets[last]].astype(np.uint64) + np.uint64(1), NAME)
                rows = np.repeat(np.arange(len(whole)), whole)
                place = np.arange(len(rows)) - np.repeat(np.cumsum(whole) - whole, whole) + own[rows]
                at.append(place + self.offsets[first])
                names.append(mix(sliding_minimum(grams, length - NAME + 1))[place])
                low = np.uint64((1 << len(grams).bit_length()) - 1)
                marked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
                places.append((sliding_minimum(marked, length - NAME + 1)[place] & low).astype(np.int64) + self.offsets[first])
        self.at, self.names, places = map(np.concatenate, (at, names, places))
        new = (self.names[1:] != self.names[:-1]) | (np.diff(self.at) != 1) | (np.diff(places) != 0)
        self.runs = np.flatnonzero(np.append(True, new)) if len(self.at) else np.zeros(0, np.int64)


    def string_hashes(self, runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, 64-bit and 32-bit hashes of all strings of the given runs."""
        sizes = np.diff(np.append(self.runs, len(self.at)))[runs]
        places = self.at[gather_ranges(self.runs[runs], sizes)]
        edges = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(edges, self.at[self.runs[runs]], 1)
        np.add.at(edges, self.at[self.runs[runs]] + sizes + length - 1, -1)
        inside = np.cumsum(edges)[:-1] > 0
        own, at = self.data[inside].astype(np.uint64) + np.uint64(1), (np.cumsum(inside) - 1)[places]
        return places, hash_windows(own, length)[at], (hash_windows(mix(own), length)[at] >> np.uint64(32)).astype(np.uint32)


def crowded_names(table: pa.Table, crowd: int) -> list[tuple]:
    """The replies of ``shared_keys``, with the names of more than ``crowd`` runs as extra."""
    asked = [unpack(k) for k in table.column("keys").to_pylist()]
    names, at = np.unique(np.concatenate(asked), return_inverse=True)
    runs = np.concatenate([np.frombuffer(x, np.uint16) for x in table.column("extra").to_pylist()])
    crowded = names[np.bincount(at, runs) > crowd]
    return [(*reply[:3], pack(own[contains(crowded, own)])) for reply, own in zip(shared_keys(table), asked)]


def as_spans(places: np.ndarray) -> np.ndarray:
    """Join ascending places to alternating starts and ends, end exclusive."""
    breaks = np.flatnonzero(np.diff(places) != 1)
    return np.stack([places[np.append(0, breaks + 1)], places[np.append(breaks, -1)] + 1], 1).ravel() if len(places) else places


def ask_hashes(text: ByteText, runs: np.ndarray, length: int, block: int, buckets: int) -> list[tuple]:
    """Ask which strings of the runs other blocks have; those repeated here are known."""
    places, hashes, checks = text.string_hashes(runs, length)
    order = np.lexsort((checks, hashes))
    places, hashes, checks = places[order], hashes[order], checks[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1]))
    known = as_spans(np.sort(places[~(new & np.append(new[1:], True))]))
    places, hashes, checks = places[new].astype(np.uint32), hashes[new], checks[new]
    questions = []
    for bucket, own in split(hashes, buckets):
        questions.append((block, -1 - bucket, pack(hashes[own]), pickle.dumps((checks[own], places[own], known))))
        known = known[:0]
    return questions


def match_hashes(table: pa.Table) -> list[tuple]:
    """Answer ``ask_hashes`` with the spans of string starts that are repeated."""
    asked = [pickle.loads(x) for x in table.column("extra").to_pylist()]
    hashes = np.concatenate([unpack(k) for k in table.column("keys").to_pylist()])
    checks = np.concatenate([own for own, _, _ in asked])
    order = np.lexsort((checks, hashes))
    same = (np.diff(hashes[order]) == 0) & (np.diff(checks[order]) == 0)
    found = np.zeros(len(hashes), bool)
    found[order] = np.append(False, same) | np.append(same, False)
    replies, first = [], 0
    for block, bucket, (_, places, known) in zip(table.column("block").to_pylist(), table.column("bucket").to_pylist(), asked):
        hit = np.sort(places[found[first:first + len(places)]]).astype(np.int64)
        replies.append((block, bucket, None, np.append(known, as_spans(hit)).astype(np.int64).tobytes()))
        first += len(places)
    return replies


def repeated_strings(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Find the bytes inside strings of ``length`` bytes that start elsewhere too.

    Texts are UTF-8 bytes; null is empty.  A string lies within one text and may
    repeat in the same text, with overlap.  All its copies are found, the first
    one too, and strings are judged on the input, not on what is left.

    Returns for each row ``doc_id``, ``n_bytes``, ``spans`` (alternating start
    and end byte positions to remove, end exclusive) and ``kept``, the other
    bytes.  ``crowd`` bounds how much text one name brings together, and doesn't
    change the result.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be {2 * PERIOD} at least")
    blocks = Blocks.of(documents, 3)
    buckets = blocks.buckets = 4 * blocks.buckets

    def ask_names(table, _):
        text, block = ByteText(table, length), table.column("block")[0].as_py()
        names, counts = np.unique(text.names[text.runs], return_counts=True)
        counts = np.minimum(counts, 65535).astype(np.uint16)
        return [(block, bucket, pack(names[own]), counts[own].tobytes()) for bucket, own in split(names, buckets)]

    def ask_strings(table, told):
        text, block = ByteText(table, length), table.column("block")[0].as_py()
        names, counts = np.unique(text.names[text.runs], return_counts=True)
        chosen = np.flatnonzero(contains(names[counts > 1], text.names[text.runs]) | contains(keys_of(told), text.names[text.runs]))
        crowded = np.sort(np.concatenate([*(unpack(x) for x in told.column("extra").to_pylist() if x), np.zeros(0, np.uint64)]))
        hashed = contains(crowded, text.names[text.runs[chosen]])
        questions = ask_hashes(text, chosen[hashed], length, block, 1 + buckets // 4) if hashed.any() else []
        chosen = chosen[~hashed]
        chosen = chosen[np.argsort(text.names[text.runs[chosen]], kind="stable")]
        sizes = np.diff(np.append(text.runs, len(text.at)))[chosen].tolist()
        begins, data = text.at[text.runs[chosen]].tolist(), text.data.tobytes()
        for bucket, own in split(text.names[text.runs[chosen]], buckets):
            places: dict[bytes, list[int]] = {}
            for begin, size in zip(begins[own], sizes[own]):
                places.setdefault(data[begin:begin + size + length - 1], []).append(begin)
            questions.append((block, bucket, None, pickle.dumps((list(places), list(places.values())))))
        return questions

    def find_copies(table):
        return match_hashes(table) if table.column("bucket")[0].as_py() < 0 else sort_suffixes(table)

    def sort_suffixes(table):
        asked = [pickle.loads(x) for x in table.column("extra").to_pylist()]
        strings = [s for own, _ in asked for s in own]
        sizes = np.array([len(s) for s in strings])
        ends = np.cumsum(sizes)
        counts = sizes - length + 1
        firsts = np.cumsum(counts) - counts
        at = np.arange(int(counts.sum())) + np.repeat(ends - sizes - firsts, counts)
        found = repeated_windows(np.frombuffer(b"".join(strings), np.uint8), at, length)
        replies, k = [], 0
        for block, bucket, (own, places) in zip(table.column("block").to_pylist(), table.column("bucket").to_pylist(), asked):
            spans = []
            for begins in places:
                hit = found[firsts[k]:firsts[k] + counts[k]] | (len(begins) > 1)
                change = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
                spans += [change + begin for begin in begins if len(change)]
                k += 1
            replies.append((block, bucket, None, np.concatenate([*spans, np.zeros(0, np.int64)]).astype(np.int64).tobytes()))
        return replies

    def remove(table, told):
        data, offsets = text_buffer(table.column("text"))
        found = np.concatenate([*(np.frombuffer(x, np.int64) for x in told.column("extra").to_pylist()), np.zeros(0, np.int64)])
        cover = np.zeros(len(data) + 1, np.int32)
        np.add.at(cover, found[::2], 1)
        np.add.at(cover, found[1::2] + length - 1, -1)
        gone = np.cumsum(cover)[:-1] > 0
        spans, kept = [], []
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            spans.append(np.flatnonzero(np.diff(gone[begin:end].astype(np.int8), prepend=0, append=0)))
            kept.append(data[begin:end][~gone[begin:end]].tobytes())
        return pa.table({"doc_id": table.column("doc_id"), "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.int64())), "kept": pa.array(kept, pa.binary())})

    shared_names = answer(blocks.ask(ask_names), lambda table: crowded_names(table, crowd))
    found = answer(blocks.ask(ask_strings, shared_names), find_copies)
    return blocks.tell(remove, "doc_id long, n_bytes long, spans array<long>, kept binary", found)
