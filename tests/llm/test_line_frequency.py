import re

import pytest

from starloom.llm.line_frequency import Limits, judge_documents, keep_good_documents

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, source string, text string"


def _counts(text):
    """What the operator should measure, by plain Python."""
    text = text or ""
    words = WORD.findall(text)
    lines = text.split("\n")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    again = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(inside)


# Texts made up to hit the borders of words, lines and windows.
TEXTS = [
    None, "", "\n", " \n \n", "a", "a\na\na \n\na", "x\n\ny\n\nx\r\nx", "\x0ba\x0cb\rc\td", "é é\n<é>|#$", "a b c d e f g h", "a b c d e f g h a b c d e f g h",
    "a " * 40, "a a b " * 9 + "c", "one two three four five six seven eight nine\n" * 3, "\n\nend", "é" * 5000 + "\n" + "ab " * 3000,
]


def test_counts_equal_a_plain_count(spark):
    rows = [(i, "host", text) for i, text in enumerate(TEXTS)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, _, text in rows:
        r = found[i]
        if text is None or len(text) < 5000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(text), text
        assert len(r.frequent) == len((text or "").split("\n"))
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert found[len(TEXTS) - 1].n_repeat_words == 3000


def _pages(host, count, own=30):
    """Pages of made-up text, each with the same two lines around its own words."""
    return [f"{host} menu {i % 7}\n" + " ".join(host * i + "w" * k for k in range(own)) + "\nAll  Rights reserved" for i in range(count)]


def test_lines_of_many_documents_go_and_empty_ones_are_rejected(spark):
    footer_only = "\n".join(["all rights RESERVED"] * 4) + "\n" + "left over " * 4 + "\n" + "menu of words " * 2
    rows = [(i, "a", text) for i, text in enumerate(_pages("a", 30))] + [(100, "a", footer_only), (200, "b", footer_only), (300, None, footer_only)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA), limits=Limits(repeat_percent=100, kept_share=0.6)).collect()}
    assert all(r.frequent == [True, False, True] and r.kept for i, r in found.items() if i < 100)
    assert found[100].frequent == [True] * 4 + [False] * 2 and not found[100].kept and not found[100].base_failed
    assert found[200].kept and found[300].kept


def test_copies_of_a_page_are_no_boilerplate(spark):
    page = _pages("a", 1)[0]
    rows = [(i, "a", page) for i in range(50)]
    assert all(r.kept and not any(r.frequent) for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect())


def test_kept_documents_lose_their_boilerplate(spark):
    rows = [(i, "a", text, 7, "x") for i, text in enumerate(_pages("a", 20))] * 2 + [(None, "a", None, None, None)]
    given = spark.createDataFrame(rows, SCHEMA + ", row int, frequent string")
    kept = keep_good_documents(given)
    assert kept.columns == given.columns
    assert sorted(r.text for r in kept.collect()) == sorted(2 * [text.split("\n")[1] for text in _pages("a", 20)])


@pytest.mark.parametrize("work", [judge_documents, keep_good_documents])
def test_no_documents(spark, work):
    assert work(spark.createDataFrame([], SCHEMA)).count() == 0
