"""Fingerprints, covering masks and groups against brute force."""

import itertools
import random
import re

import numpy as np
import xxhash

from starloom.llm.links import connected_components
from starloom.llm.simhash import covering_masks, fingerprint, keep_one_of_each_group, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    label = {n: n for n in nodes}
    for a, b in linked:
        old, new = sorted((label[a], label[b]), reverse=True)
        label = {n: new if k == old else k for n, k in label.items()}
    return label


def test_masks_cover_every_choice_of_positions():
    masks = covering_masks(2)
    for pair in itertools.combinations(range(64), 2):
        assert any(all(not mask >> bit & 1 for bit in pair) for mask in masks)
    rng = random.Random(1)
    masks = covering_masks(4)
    assert len(masks) == 31
    for _ in range(20_000):
        different = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not mask & different for mask in masks)


def made_up_texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgXYZé") for _ in range(rng.randint(1, 5)))
    texts = [None, "", "  \t", "One two", "one  TWO\n", "a b c", "no break here now ok"]
    for _ in range(30):
        base = [word() for _ in range(rng.choice([5, 200, 900]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(k * 3, t, "x") for k, t in enumerate(texts)] + [(3, texts[20], "repeated id")]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    assert [fingerprint(t) for _, t, _ in rows] == prints
    close = [(a, b) for a, b in itertools.combinations(sorted(set(prints)), 2) if (a ^ b).bit_count() <= 4]
    assert close
    label = components(set(prints), close)
    smallest = {}
    for (doc, _, _), own in zip(rows, prints):
        smallest[label[own]] = min(doc, smallest.get(label[own], doc))
    got = near_duplicates(table).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == sorted((doc, own, smallest[label[own]]) for (doc, _, _), own in zip(rows, prints))
    kept = keep_one_of_each_group(table)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == set(smallest.values())
    assert near_duplicates(table.limit(0)).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    one, other = "alpha beta gamma delta epsilon", "one two three four five six"
    rows = [(1, one, "a"), (1, one, "b"), (2, one, "c"), (0, other, "d"), (2, other, "e"), (1, "lone words here", "f"),
            (None, "without id", "g"), (None, "without id", "h"), (None, one, "i")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, other), (0, "without id"), (1, one), (1, "lone words here")]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    chain = [(k, k + 1) for k in range(100)]
    star = [(500, k) for k in range(501, 560)]
    loose = [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(90)]
    links = chain + star + loose + [(7, 7), (900, 900)]
    rng.shuffle(links)
    want = components({n for pair in links for n in pair}, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert all(got.get(node, node) == label for node, label in want.items())
    assert np.all([v < k for k, v in got.items()])


def test_joins_that_grow_with_the_documents_are_not_broadcast(spark):
    table = spark.createDataFrame([(k, f"{k % 3} some words of a made-up text") for k in range(9)], "doc_id long, text string")
    for made in (near_duplicates(table), keep_one_of_each_group(table)):
        plan = made._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
