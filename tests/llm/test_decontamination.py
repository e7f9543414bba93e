"""Benchmark matches against a brute-force search over small texts."""

import random
import re
import weakref

from starloom.llm.decontamination import TestSuffixes, benchmark_matches, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return WORD.findall(lower)


def brute_force(docs, items, window):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, other in items:
            own = words_of(other)
            size = min(window, len(own))
            for k in range(len(own) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == own[k:k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def made_up_tables():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["the", "Cat", "sat", "on", "É", "mat42", "a-b", "zoo,"]) for _ in range(n))
    items = [(k, text(rng.choice([3, 10, 14, 25]))) for k in range(30)] + [(30, None), (31, ""), (3, "sat on sat"), (32, "...")]
    docs = [(k, text(rng.choice([0, 5, 40, 300]))) for k in range(60)]
    docs += [(100 + k, f"{text(20)} {items[k][1]}; {text(9)}") for k in range(20)]
    docs += [(7, "repeated id"), (200, None), (201, ""), (202, "!!! \n"), (None, items[2][1]), (203, text(40_000))]
    return docs, items


def test_matches_equal_brute_force(spark):
    docs, items = made_up_tables()
    documents = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    small = [d for d in docs if d[0] != 203]
    got = benchmark_matches(documents, benchmark, window=10).collect()
    rows = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got if r.doc_id != 203), key=str)
    assert rows == brute_force(small, items, 10)
    kept = remove_contaminated(documents, benchmark, window=10)
    assert kept.columns == documents.columns
    clean = sorted(str(r.doc_id) for r in got if not r.n_hit)
    assert sorted(str(r.doc_id) for r in kept.collect()) == clean


def test_blocks_of_the_benchmark_add_up(spark, monkeypatch):
    docs, items = made_up_tables()
    documents = spark.createDataFrame(docs[:80], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(str, benchmark_matches(documents, benchmark).collect()))
    monkeypatch.setattr("starloom.llm.decontamination.BLOCK_BYTES", 700)
    assert sorted(map(str, benchmark_matches(documents, benchmark).collect())) == whole


def test_one_block_of_the_benchmark_is_held_at_a_time(spark, monkeypatch):
    docs, items = made_up_tables()
    documents = spark.createDataFrame(docs[:80], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = {r.doc_id for r in benchmark_matches(documents, benchmark).collect() if not r.n_hit}
    made = []

    def alone(block, *args, build=TestSuffixes.__init__):
        assert not any(own() for own in made)
        made.append(weakref.ref(block))
        build(block, *args)

    monkeypatch.setattr("starloom.llm.decontamination.BLOCK_BYTES", 700)
    monkeypatch.setattr(TestSuffixes, "__init__", alone)
    assert {r.doc_id for r in remove_contaminated(documents, benchmark).collect()} == clean
    assert benchmark_matches(documents, benchmark).count() == 80 and len(made) > 3


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(documents, benchmark).first().n_hit == 0
    assert benchmark_matches(documents.limit(0), benchmark).count() == 0
