"""Removed bytes against a brute-force search over small texts."""

import random
from collections import Counter

import numpy as np

from starloom.llm.suffix_dedup import COVER, PERIOD, repeated_strings, repeated_windows


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), own in zip(rows, texts):
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - length + 1):
            if count[own[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int(np.diff(gone.astype(int), prepend=0).clip(0).sum())
        out.append((doc, len(own), int(gone.sum()), spans, np.frombuffer(own, np.uint8)[~gone].tobytes()))
    return sorted(out, key=str)


def test_cover_reaches_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_suffix_order_finds_all_repeats():
    rng = np.random.default_rng(5)
    for alphabet in (1, 2, 5):
        text = rng.integers(97, 97 + alphabet, 3000).astype(np.uint8)
        text[2000:2300] = text[100:400]
        at = np.arange(len(text) - 99)
        whole = text.tobytes()
        count = Counter(whole[i:i + 100] for i in at)
        assert repeated_windows(text, at, 100).tolist() == [count[whole[i:i + 100]] > 1 for i in at]


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(n) for n in (90, 100, 101, 400)] + ["x" * 150, "ab" * 130]
    rows = [(k, "".join(rng.choice([text(rng.randint(0, 200)), rng.choice(passages)]) for _ in range(4))) for k in range(70)]
    rows += [(3, rows[3][1]), (None, rows[8][1]), (80, None), (81, ""), (82, "y" * 5000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    for block_bytes, crowd in ((4 << 20, 1000), (4000, 1000), (4 << 20, 5), (4000, 5), (4000, 0)):
        monkeypatch.setattr("starloom.llm.exchange.BLOCK_BYTES", block_bytes)
        got = repeated_strings(table, 100, crowd).collect()
        made = [(r.doc_id, r.n_bytes, sum(r.spans[1::2]) - sum(r.spans[::2]), len(r.spans) // 2, bytes(r.kept)) for r in got]
        assert sorted(made, key=str) == brute_force(rows, 100)
    assert repeated_strings(table.limit(0)).count() == 0


def test_frequent_passage_makes_no_large_group(spark, monkeypatch):
    """The text around 1,500 copies of a passage must not be sorted in one group."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(300)
    rows = [(k, text(150) + passage + text(150)) for k in range(1500)]

    def bounded(text, at, length, sort=repeated_windows):
        assert len(text) < 100_000
        return sort(text, at, length)

    monkeypatch.setattr("starloom.llm.suffix_dedup.repeated_windows", bounded)
    monkeypatch.setattr("starloom.llm.exchange.BLOCK_BYTES", 400_000)
    got = repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    made = [(r.doc_id, r.n_bytes, sum(r.spans[1::2]) - sum(r.spans[::2]), len(r.spans) // 2, bytes(r.kept)) for r in got]
    assert sorted(made, key=str) == brute_force(rows, 200)
