"""Links, counts and groups against all cosines."""

import itertools

import numpy as np
import pytest

from starloom.llm import embedding_dedup
from starloom.llm.embedding_dedup import Cells, link_embeddings
from tests.llm.test_simhash import components


@pytest.mark.parametrize("part_rows", [8192, 20])
def test_links_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(embedding_dedup, "PART_NUMBERS", part_rows * 20)
    monkeypatch.setattr(embedding_dedup, "CELLS", 32 if part_rows > 20 else 3)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 20))
    vectors = [(centres[k % 12] * rng.uniform(0.1, 9) + rng.normal(size=20) * rng.choice([0.1, 0.3, 0.45])).astype(np.float32).tolist() for k in range(150)]
    vectors += [vectors[3]] * 4 + [[2 * x for x in vectors[3]]]
    odd = [None, [0.0] * 20, [float("nan")] + [1.0] * 19, [None] + [1.0] * 19, [float("inf")] * 20, [], [1.0, 2.0], [1.0, 2.1]]
    rows = [(k + 5, v, "x") for k, v in enumerate(vectors + odd)] + [(7, vectors[90], "repeated id")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    usable = lambda v: bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v)
    pairs = []
    for (i, (_, a, _)), (j, (_, b, _)) in itertools.combinations(enumerate(rows), 2):
        if usable(a) and usable(b) and len(a) == len(b):
            a, b = np.array(a, float), np.array(b, float)
            if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.9:
                pairs.append((i, j))
    counts = np.bincount(np.array(pairs).ravel(), minlength=len(rows)).tolist()
    label = components(range(len(rows)), pairs)
    smallest = {k: min(rows[i][0] for i in label if label[i] == k) for k in set(label.values())}
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in link_embeddings(table).collect())
    assert got == sorted((r[0], counts[i], smallest[label[i]]) for i, r in enumerate(rows))


def test_nothing_to_link(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in link_embeddings(table).collect()] == [(1, 0, 1)]
    assert link_embeddings(table.limit(0)).count() == 0


def test_close_vectors_meet_once_and_rows_sent_grow_with_the_input():
    rng = np.random.default_rng(5)
    sent = []
    for count in (500, 2000):
        vectors = rng.normal(size=(count, 16))
        vectors[::2] = vectors[1::2] + rng.normal(size=(count // 2, 16)) * 0.3
        cells = Cells(vectors[:32], 0.9)
        cells.split(np.arange(32) % 2 + 1)
        met = cells.meetings(np.arange(count), vectors).to_pylist()
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for a, b in np.argwhere(np.triu(units @ units.T >= 0.9, 1)).tolist():
            assert (met[a][0] == met[b][0]) + (met[a][0] in met[b][1:]) + (met[b][0] in met[a][1:]) == 1
        sent.append(sum(map(len, met)) / count)
    assert sent[1] < 1.2 * sent[0]
