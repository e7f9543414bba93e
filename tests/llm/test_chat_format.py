"""Chats read back exactly, with the right text under the loss mask."""

import hashlib
import random
from itertools import groupby

from starloom.llm.chat_format import chat_digests, format_chats


def test_round_trip(spark):
    rng = random.Random(8)
    # Made-up turns with control strings and escapes inside.
    pieces = ["ok", "<|end|>", "<|next|>", "&lt;", "&amp;", "&", "<", "|>", "\n", "é🙂", "$1", "\\", "</s>[INST] ok [/INST]", " "]
    text = lambda: rng.choice([None, "", "".join(rng.choice(pieces) for _ in range(rng.randint(1, 6)))])
    rows = [(conv, turn, rng.choice(["user", "assistant", "a|>b", None]), text(), "x") for conv in [*range(60), None] for turn in rng.sample(range(20), rng.randint(1, 8))]
    rows += [(3, None, "user", "no number", "x"), *[(5, 1, "assistant", "same", "x")] * 3, (99, 0, "assistant", "long " * 50_000, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    got = {r.conv_id: r for r in chat_digests(table).collect()}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=key)
        trained = "".join(r[3] or "" for r in own if r[2] == "assistant")
        made = got.pop(conv)
        assert made.n_turns == len(own)
        assert made.turns_sha256 == digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own))
        assert (made.loss_chars, made.loss_sha256) == (len(trained), digest(trained))
    assert not got


def test_adjacent_turns_share_a_block_without_python(spark):
    rows = [(1, 2, "user", "b"), (1, 1, "user", "a"), (1, 3, "assistant", "c<"), (1, 4, "user", "d")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = format_chats(table)
    text = "".join(s.text for s in made.first().segments)
    assert text == "<|user|>a<|next|>b<|end|><|assistant|>c&lt;<|end|><|user|>d<|end|>"
    assert len([1 for _ in groupby(text.split("<|end|>")[:-1])]) == 3
    assert "Python" not in made._jdf.queryExecution().toString() and format_chats(table.limit(0)).count() == 0
