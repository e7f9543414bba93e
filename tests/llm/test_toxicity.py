"""Gradients against finite differences, and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.toxicity import RecurrentNetwork, ToxicityModel, score_toxicity, train_toxicity_model


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = RecurrentNetwork(3, hidden=2)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, labels = rng.normal(size=(5, 4, 3)), np.array([0.0, 1, 1, 0])

    def loss():
        p = 1 / (1 + np.exp(-network.forward(x)))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, gradient in network.gradients(x, labels).items():
        weight = network.weights[name]
        for at in np.ndindex(weight.shape):
            kept, step = weight[at], 1e-5
            weight[at] = kept + step
            high = loss()
            weight[at] = kept - step
            low = loss()
            weight[at] = kept
            assert gradient[at] == pytest.approx((high - low) / (2 * step), abs=1e-6), name


# Made-up words; "grub" and "zonk-" stand for insults.
def text(rng, toxic, words):
    own = ["".join(rng.choice(["la", "mo", "ti", "ke", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    for _ in range(toxic):
        own[rng.randrange(words)] = rng.choice(["grub", "zonk" + rng.choice(["mo", "ti", "ke"])])
    return " ".join(own)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    sample = [(text(rng, k % 2, rng.choice([8, 40, 300])), k % 2) for k in range(600)]
    labelled = spark.createDataFrame([*sample, (None, 1), ("x", None)], "text string, toxic int")
    model = train_toxicity_model(labelled)
    cases = [(text(rng, k % 2, rng.choice([8, 40, 300, 3000])), k % 2) for k in range(300)]
    scores = model.score(pa.array([t for t, _ in cases]))
    assert np.mean((scores >= 0.7) == [bool(y) for _, y in cases]) > 0.97
    rows = [(1, None, 9), (2, "", 9), (2, "grub grub", 9), (None, "...", 9)]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert max(got, key=lambda r: r.score).doc_id == 2
    assert ToxicityModel([]).score(pa.array(["grub"]))[0] < 0.1
