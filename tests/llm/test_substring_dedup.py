"""Removed words against a brute-force search over small texts."""

import random
import re

import numpy as np

from starloom.llm.exchange import pack, unpack
from starloom.llm.substring_dedup import repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    words = [WORD.findall(text or "") for _, text in rows]
    order = [float("inf") if doc is None else doc for doc, _ in rows]
    first = {}
    for own, doc in zip(words, order):
        for i in range(len(own) - size + 1):
            key = tuple(own[i:i + size])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for (doc, _), own, at in zip(rows, words, order):
        gone = {i + j for i in range(len(own) - size + 1) if first[tuple(own[i:i + size])] < at for j in range(size)}
        out.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "B", "c", "é", "d,", "e", "f", " g"])
    text = lambda n: "".join(word() + rng.choice([" ", "\n", "  "]) for _ in range(n))
    passages = [text(n) for n in (12, 13, 14, 60)]
    rows = [(k * 2, "".join(rng.choice([text(rng.randint(0, 30)), rng.choice(passages)]) for _ in range(5))) for k in range(80)]
    return rows + [(300 + k, rows[5][1]) for k in range(5)] + [(5, None), (6, ""), (4, rows[2][1]), (None, rows[9][1]), (None, rows[9][1]), (900, " \t")]


def check_sources(rows, found):
    texts = {}
    for doc, text in rows:
        texts.setdefault(doc, set()).add(tuple(WORD.findall(text or "")))
    for row in found:
        for start, end, source, at in row.sources:
            copies = {own[start:end] for own in texts[row.doc_id]}
            assert copies & {own[at:at + end - start] for own in texts[source]}
            assert row.doc_id is None or source < row.doc_id


def test_removed_words_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    for block_bytes in (4 << 20, 1000):
        monkeypatch.setattr("starloom.llm.exchange.BLOCK_BYTES", block_bytes)
        got = repeated_spans(table).collect()
        made = [(r.doc_id, r.n_words, sum(r.spans[1::2]) - sum(r.spans[::2]), r.kept) for r in got]
        assert sorted(made, key=str) == brute_force(rows, 13)
        check_sources(rows, got)
    assert repeated_spans(table.limit(0)).count() == 0


def test_paths_end_where_texts_part(spark):
    shared, tail = [f"w{k}" for k in range(40)], [f"t{k}" for k in range(20)]
    other = [f"u{k}" for k in range(20)]
    rows = [(1, " ".join(shared + tail)), (2, " ".join(shared + tail)), (3, " ".join(shared + other)), (4, "  ".join(shared))]
    found = {r.doc_id: r for r in repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].spans == [] and found[2].spans == [0, 60] and found[3].spans == found[4].spans == [0, 40]
    assert [tuple(x) for x in found[3].sources] == [(0, 40, 1, 0)]
    assert [tuple(x) for x in found[2].sources] == [(0, 40, 1, 0), (28, 60, 1, 28)]


def thue_morse(swap):
    """A long regular word, made up to provoke equal hashes."""
    return "".join("ab"[(bin(k).count("1") + swap) % 2] for k in range(2048))


def test_regular_words_are_told_apart(spark):
    start = " ".join(f"w{k}" for k in range(12))
    rows = [(1, f"{start} {thue_morse(0)}"), (2, f"{start} {thue_morse(1)}")]
    assert all(r.spans == [] for r in repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect())


def test_packed_hashes_return():
    keys = np.sort(np.random.default_rng(0).integers(0, 2**63, 99).astype(np.uint64) * np.uint64(2))
    assert (unpack(pack(keys)) == keys).all() and len(unpack(pack(keys[:0]))) == 0
