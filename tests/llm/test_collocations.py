import random
import re
from collections import Counter

from starloom.llm import collocations
from starloom.llm.collocations import find_collocations

SCHEMA = "doc_id long, lang string, text string"


def _plain(rows, least, top, percent):
    """The same phrases from plain counts of all sequences."""
    counts, total = {}, Counter()
    for _, lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, scored = total[lang], []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            if any(100 * b >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in often.items() if len(q) > len(p)):
                continue
            score, cut = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def _found(df, *limits):
    rows = find_collocations(df, *limits).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    return sorted(map(tuple, rows))


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(3)
    vocabulary = ["New", "york", "the", "of", "é", "Éa", "city", "\U0001f600", "a-b", "x"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ".", "! "]) for _ in range(rng.randrange(60))) for _ in range(120)]
    rows = [(i, rng.choice(["en", "fr", None]), text) for i, text in enumerate(texts)]
    rows += [(1, "en", texts[0])] * 12 + [(None, "en", None), (5, None, ""), (6, "de", " , "), (7, "en", "new york " * 2000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for limits in [(5, 2000, 100), (12, 10, 60)]:
        assert _found(df, *limits) == _plain(rows, *limits)


def test_no_documents(spark):
    assert _found(spark.createDataFrame([], SCHEMA)) == []


def test_frequent_phrases_are_spelled_once(spark, monkeypatch):
    """However many tasks meet a phrase, its words are sent from one text only."""
    sent = []
    spell = collocations._spelled

    def spelled(texts, phrases):
        sent.append((collocations._marked(texts, phrases).count(), phrases.count(), phrases.select("gram").distinct().count()))
        return spell(texts, phrases)

    monkeypatch.setattr(collocations, "_spelled", spelled)
    rows = [(i, "en", f"new york city {i}") for i in range(200)] + [(0, "en", "new york city 0")] * 50
    found = _found(spark.createDataFrame(rows, SCHEMA).repartition(10), 100)
    assert [row[2:4] for row in found] == [("new york city", 250)]
    texts, phrases, different = sent[0]
    assert phrases == different == 7 and texts <= phrases
