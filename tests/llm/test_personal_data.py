"""Patterns against plain regular expressions; spans that the field adds."""

import random
import re
import tracemalloc

from starloom.llm.personal_data import (LEAST_SCORE, Candidates, SpanField, atom_cuts, find_personal_data, luhn, pattern_spans,
                                         redact_documents, train_span_field)

# All addresses and numbers here are made up for the test.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PLAIN_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
PLAIN_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PLAIN_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [(m.start(), "email", m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), "ip", m.end()) for m in PLAIN_IP.finditer(text) if max(map(int, m.group().split("."))) <= 255]
    found += [(m.start(), "card", m.end()) for m in PLAIN_CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), "phone", m.end()) for m in PLAIN_PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], ("email", "ip", "card", "phone").index(s[1])))


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    pieces = ["@", "a.b", "x@y.zz", "@@", ".", "..", "-", " ", "+", "+1 (555) 010-9999", "10.0.0.7", "256", "1.2.3", "4111 1111 1111 1111", "0", "99", "(", ")", "é", "\n", "+49", "0000255"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))
        assert pattern_spans(text) == plain_spans(text), repr(text)


def made_up_text(rng):
    some = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    return " word ".join(rng.choice(["other", f"v{some(1)}.{some(1)}", f"in {some(4)}", f"{some(12)}ab{some(9)}", f"user{some(2)}@mail.example.com",
                                f"+1 ({some(3)}) {some(3)}-{some(4)}", "10.1.2." + some(2), "4111111111111111"]) for _ in range(40))


def test_added_spans_and_odd_rows(spark):
    rng = random.Random(2)
    training = spark.createDataFrame([(made_up_text(rng),) for _ in range(60)], "text string")
    field = train_span_field(training)
    clean = "In 2024 version 3.0 had 12 parts and 1,250.50 units; see 7-8."
    rows = [(1, None, "a"), (2, "", "a"), (3, clean, "a"), (3, clean, "a"), (None, "mail bob.1@mail.example.com now", "a"), (4, "x" * 200_000 + " 10.0.0.1", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.by_pattern) for s in r.spans] for r in find_personal_data(documents, field).collect()}
    assert got == {1: [], 2: [], 3: [], None: [("email", 5, 27, True)], 4: [("ip", 200_001, 200_009, True)]}
    texts = [r.text for r in redact_documents(documents, field).collect()]
    assert len(texts) == 6 and "mail <EMAIL> now" in texts and texts.count(clean) == 2
    both = "call +1 (555) 010-9999 4111111111111111 today"
    assert pattern_spans(both) == []
    assert [(both[s:e], kind, sure) for s, kind, e, sure in field.find(both)] == [
        ("+1 (555) 010-9999", "phone", False), ("4111111111111111", "card", False)]
    assert SpanField([]).find("10.0.0.1 and 5") == [(0, "ip", 8, True)]


def best_total(field, text):
    """The highest score over all ways to choose disjoint candidates of a short text."""
    cuts = atom_cuts(text, 0, len(text))
    own = Candidates(text, cuts, 0, len(cuts) - 1)
    tops = (own.features @ field.weights - LEAST_SCORE).max(1).tolist() if own.places else []
    spans = [(a, b, top) for (a, b), top in zip(own.places, tops) if top > 0]

    def best(begin):
        return max([0.0, *(top + best(b) for a, b, top in spans if a >= begin)])

    return best(0), {(cuts[a], cuts[b]): top for a, b, top in spans}


def test_boundaries_equal_an_exhaustive_search(monkeypatch):
    rng = random.Random(3)
    field = SpanField([made_up_text(rng) for _ in range(40)])
    pieces = ["10.0.0.7", "+1", "(555)", "010-9999", "4111111111111111", "12", "a1@b.example", "7,5", "@"]
    for size in (1024, 3):
        monkeypatch.setattr("starloom.llm.personal_data.SCORED_ATOMS", size)
        for _ in range(60):
            text = " ".join(rng.choice(pieces) for _ in range(3))
            total, scores = best_total(field, text)
            chosen = sorted(field.spans(text))
            assert all(a[2] <= b[0] for a, b in zip(chosen, chosen[1:]))
            assert abs(sum(scores[start, end] for start, _, end in chosen) - total) < 1e-9


def test_long_number_tables_take_little_memory():
    rng = random.Random(4)
    field = SpanField([made_up_text(rng) for _ in range(20)])
    numbers = " ".join(str(rng.randint(0, 99_999)) for _ in range(5000))
    tracemalloc.start()
    field.spans(numbers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6


def test_long_texts_train_the_field(spark):
    rng = random.Random(5)
    long = [("".join(made_up_text(rng) + " word " for _ in range(20)),) for _ in range(20)]
    assert min(len(text) for text, in long) > 10_000
    field = train_span_field(spark.createDataFrame(long, "text string"))
    assert ("phone", False) in {(kind, sure) for _, kind, _, sure in field.find("call +1 (555) 010-9999 4111111111111111 today")}
