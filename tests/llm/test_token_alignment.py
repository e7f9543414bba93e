import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm.token_alignment import align_tokenizers

SCHEMA = "doc_id long, text string, links string, block int"
# Made-up texts with odd spacing, scripts, special tokens and repeats.
TEXTS = [
    None, "", " ", "hello world", "hello  world\n\n", "<|endoftext|> a <s>", "naïve café 東京 \U0001f600\U0001f680", "a▁b", "\x00\x01 tab\tend ",
    "Tokenization of uncommonly-long words, 12345678 times.", "aaaa" * 700 + " " * 90 + "=" * 333, "hello world", "x" * 30 + "é" * 3000, "the the the hello",
    "long gap" + " " * 1_000_000 + "end", "\n" * 20_000, "a" + "\t" * 10_001 + " b",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _letters():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


def _plain(rows, files):
    """Groups and links by walking the tokens of each text one by one."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters, docs = _letters(), []
    for doc_id, text in rows:
        want = (" " + (text or "")).encode()
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)] if text else []
        if any(b"".join(s for _, s in side) != want for side in (left, right)):
            left = right = []
        groups, j, at_a, at_b = [], 0, 0, 0
        own_a, own_b = [], []
        for i, spelled in left:
            own_a.append(i)
            at_a += len(spelled)
            while at_b < at_a:
                own_b.append(right[j][0])
                at_b, j = at_b + len(right[j][1]), j + 1
            if at_a == at_b:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
        docs.append((doc_id, len(left), len(right), groups, Counter((x, y) for p, q in groups for x in p for y in q)))
    found = Counter(link for *_, links in docs for link in links)
    most = {}
    for (x, _), n in found.items():
        most[x] = max(n, most.get(x, 0))
    listed = lambda ids: ",".join(map(str, ids))
    digest = lambda groups: hashlib.sha256(";".join(f"{listed(p)}|{listed(q)}" for p, q in groups).encode()).hexdigest() if groups else ""
    return sorted((doc_id, n_a, n_b, len(groups), sum(links.values()), sum(n for link, n in links.items() if found[link] == most[link[0]]),
                   sum(n * found[link] for link, n in links.items()), digest(groups)) for doc_id, n_a, n_b, groups, links in docs), found


def test_alignment_equals_a_walk_over_the_tokens(spark, files):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3])]
    documents = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA).repartition(4)
    found, counts = align_tokenizers(documents, *files)
    want, links = _plain(rows, files)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.select(*columns).collect())) == want
    assert {(r.id_a, r.id_b): r.found for r in counts.collect()} == links


def test_no_documents(spark, files):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *files)[0].count() == 0
