"""Encoding against the tiktoken library, and exact round trips."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import ByteBpe, PerfectHash, decode_tokens, encode_documents, round_trip
from starloom.llm.textbytes import mix

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe(path):
    return ByteBpe.from_file(path)


def made_up_texts():
    rng = random.Random(9)
    pieces = ["'s", "'re", "'ll", "'", "''", "it", "we", "É", "ñandú", " ", "  ", "\n", "\t", "\r\n", " ", "　", "42", "٣", "½", "!", "...", "-",
              "日本語", "🙂", "é", "the", "Xyzzyqth", "<|endoftext|>", "\x1c", "​", " ", "\x85", "'d", "x's's", "a" * 40]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    return [*texts, "", None, " ", "'", "'s", "can't'", "a" * 5000, "the cat " * 3000]


def test_ids_equal_tiktoken(bpe):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = made_up_texts()
    ids = bpe.encode(pa.array(texts))
    for text, got in zip(texts, ids.to_pylist()):
        assert got == own.encode_ordinary(text or ""), repr(text)
    assert bpe.decode(ids).to_pylist() == [(t or "").encode() for t in texts]


def test_words_with_equal_polynomial_hashes_stay_apart(bpe):
    """Made-up words after the Thue-Morse sequence, on which sums of powers agree."""
    words = ["".join("ab"[(k.bit_count() + flip) % 2] for k in range(2048)) for flip in (0, 1)]
    assert [x.decode() for x in bpe.decode(bpe.encode(pa.array(words))).to_pylist()] == words


def test_perfect_hash_fills_every_slot():
    for size in (0, 1, 2, 1000):
        keys = mix(np.arange(1, size + 1, dtype=np.uint64))
        assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


def test_documents_round_trip(spark, path):
    rows = [(k, t, "extra") for k, t in enumerate(made_up_texts()[-300:])] + [(None, "no id", None), (1, "repeated id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = encode_documents(documents, path)
    back = decode_tokens(encoded, path).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in back) == sorted((str(k), (t or "").encode()) for k, t, _ in rows)
    assert encode_documents(documents.limit(0), path).count() == 0
    once = round_trip(documents, path)
    assert sorted(map(str, once.select("doc_id", "token_ids").collect())) == sorted(map(str, encoded.select("doc_id", "token_ids").collect()))
    assert sorted(bytes(r.decoded) for r in once.collect()) == sorted((t or "").encode() for _, t, _ in rows)
    renamed = encoded.withColumn("decoded", F.lit("a column of that name"))
    assert sorted(bytes(r.decoded) for r in decode_tokens(renamed, path).collect()) == sorted(bytes(r.decoded) for r in back)
