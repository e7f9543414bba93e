"""Language labels on held-out and mixed text; Viterbi against brute force."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.language_id import LanguageModel, identify_languages, keep_identified, train_language_model

# Made-up vocabularies; each language has its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "tz"], "cc": ["да", "не", "го", "ст"]}


def text(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return LanguageModel([(text(rng, k, 60), k) for k in SYLLABLES for _ in range(40)])


def test_held_out_and_mixed_texts(model):
    rng = random.Random(2)
    cases = [(k, text(rng, k, 12)) for k in SYLLABLES for _ in range(50)]
    got = model.label(pa.array([t for _, t in cases]))
    assert got["language"] == [k for k, _ in cases]
    mixed = text(rng, "aa", 30) + " " + text(rng, "bb", 10)
    found = model.label(pa.array([mixed]))
    assert found["language"] == ["aa"]
    assert [s[2] for s in found["spans"][0]] == ["aa", "bb"]
    assert abs(found["spans"][0][1][0] - mixed.index(" " + mixed.split()[30])) < 12


def test_path_is_the_best_of_all(model):
    rng = np.random.default_rng(3)
    counts = np.array([5, 0, 1, 6, 3])
    scores = rng.normal(0, 9, (counts.sum(), 3)).astype(np.float32)
    path, first = model.best_path(scores, counts), 0
    for count in counts:
        own = scores[first:first + count]
        value = lambda p: sum(own[i, k] for i, k in enumerate(p)) - 8 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(map(value, itertools.product(range(3), repeat=int(count))))
        assert value(path[first:first + count].tolist()) == pytest.approx(best, abs=1e-3)
        first += count


def test_odd_rows(spark, model):
    rng = random.Random(4)
    rows = [(1, None, "aa"), (2, "", "aa"), (3, "123 !?", None), (4, text(rng, "bb", 3), "aa"), (4, text(rng, "bb", 3), "aa"),
            (None, text(rng, "cc", 20_000), None), (5, "漢字", None), (6, "漢字 " + text(rng, "aa", 3), None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, language string")
    got = {(r.doc_id, r.language, round(r.score, 3)) for r in identify_languages(documents, model).collect()}
    assert {(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "bb", 1.0), (None, "cc", 1.0)} <= got
    kept = keep_identified(documents, model)
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["4", "4", "6", "None"]
    learned = train_language_model(documents, "language")
    assert learned.languages == ["aa"]
    nothing = train_language_model(documents.limit(0), "language")
    assert {r.language for r in identify_languages(documents, nothing).collect()} == {"und"}


def test_a_language_of_long_texts_is_learned(spark):
    rng = random.Random(5)
    rows = [(text(rng, "aa", 40), "aa") for _ in range(20)] + [(text(rng, "cc", 6_000), "cc") for _ in range(20)]
    learned = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert learned.languages == ["aa", "cc"]
    assert learned.label(pa.array([text(rng, "cc", 9), text(rng, "aa", 9)]))["language"] == ["cc", "aa"]
