"""Toxicity scores from a small recurrent network.

Each word has a word input and character inputs: the log-odds of the word and
of its character 5-grams to occur in a toxic text, learned from labelled texts.
A bidirectional gated recurrent network reads windows of words, an attention
layer pools its states, and a logistic unit scores the window.  All overlapping
windows of a text are scored; the highest score is the text's.  The network is
written and trained in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrow import map_rows
from starloom.llm.sampling import training_sample
from starloom.llm.textbytes import byte_class, find_words, hash_windows, hash_words, row_slices, text_buffer

SAMPLE_ROWS, SAMPLE_CHARS = 1500, 20_000
WINDOW, STRIDE, HIDDEN, GRAM = 32, 16, 8, 5
#: Log-likelihood ratio from which a feature's share of toxic texts isn't chance.
LEAST_RATIO = 25.0
BATCH, STEPS, RATE = 256, 150, 0.03

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD_BYTES = byte_class(b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


class Evidence:
    """Log-odds of hashed features, kept for those that tell the labels apart."""

    def __init__(self, toxic: list[np.ndarray], clean: list[np.ndarray]):
        join = lambda sets: np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        (bad, bad_texts), (good, good_texts) = join(toxic), join(clean)
        keys = np.union1d(bad, good)
        counts = np.zeros((2, len(keys)))
        counts[0, np.searchsorted(keys, good)], counts[1, np.searchsorted(keys, bad)] = good_texts, bad_texts
        shares = (counts + 1) / np.array([[len(clean) + 2], [len(toxic) + 2]])
        odds = np.log(shares[1] / shares[0])
        expected = counts.sum(0) * np.array([[len(clean)], [len(toxic)]]) / max(1, len(clean) + len(toxic))
        ratio = 2 * (counts * np.log(np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9))).sum(0)
        telling = (ratio >= LEAST_RATIO) & (np.abs(odds) > 1)
        self.keys, self.odds = keys[telling], odds[telling].astype(np.float32)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def of(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), np.float32)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        if len(self.keys) and len(likely):
            at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
            out[likely] = np.where(self.keys[at] == hashes[likely], self.odds[at], 0)
        return out


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's row and hash, and the hashes of its 5-grams with their words.

    The first byte of a word is marked, so a gram at its start is another one.
    """
    data = LOWER[data]
    starts, ends = find_words(data, offsets, WORD_BYTES)
    codes = data.astype(np.uint64) + np.uint64(1)
    codes[starts] += np.uint64(256)
    grams = hash_windows(codes, GRAM)
    lengths = np.maximum(ends - starts - GRAM + 1, 0)
    owner = np.repeat(np.arange(len(starts)), lengths)
    first = np.cumsum(lengths) - lengths
    at = np.arange(len(owner)) + (starts - first)[owner] if len(owner) else owner
    return np.searchsorted(offsets, starts, "right") - 1, hash_words(data, starts, ends), grams[at], owner


class RecurrentNetwork:
    """Bidirectional gated recurrent units with attention pooling."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.hidden = hidden
        self.weights = {"attend": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
        for side in ("ahead", "back"):
            self.weights |= {f"{side}_in": draw(inputs, 3 * hidden), f"{side}_state": draw(hidden, 3 * hidden), f"{side}_bias": np.zeros(3 * hidden, np.float32)}

    def _read(self, x: np.ndarray, side: str, trace: list | None) -> np.ndarray:
        """States after each step of x [step, window, input]."""
        n, w = self.hidden, self.weights
        fed = x @ w[f"{side}_in"] + w[f"{side}_bias"]
        h, states = np.zeros((x.shape[1], n), x.dtype), np.empty((*x.shape[:2], n), x.dtype)
        for step in range(len(x)) if side == "ahead" else range(len(x) - 1, -1, -1):
            own = h @ w[f"{side}_state"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (fed[step, :, :2 * n] + own[:, :2 * n]))
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(fed[step, :, 2 * n:] + reset * own[:, 2 * n:])
            if trace is not None:
                trace.append((step, h, keep, reset, new, own[:, 2 * n:]))
            h = new + keep * (h - new)
            states[step] = h
        return states

    def forward(self, x: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """The logit of each window."""
        w = self.weights
        states = np.concatenate([self._read(x, s, None if traces is None else traces.setdefault(s, [])) for s in ("ahead", "back")], 2)
        attention = np.exp(np.clip(states @ w["attend"], -30, 30))
        attention /= attention.sum(0)
        pooled = (attention[:, :, None] * states).sum(0)
        if traces is not None:
            traces |= {"states": states, "attention": attention, "pooled": pooled}
        return pooled @ w["out"] + w["bias"]

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by back-propagation through time."""
        traces: dict = {}
        w, n = self.weights, self.hidden
        error = (1 / (1 + np.exp(-self.forward(x, traces))) - labels).astype(x.dtype) / len(labels)
        states, attention, pooled = traces["states"], traces["attention"], traces["pooled"]
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        into = error[:, None] * w["out"]
        weight = attention * ((states - pooled) * into).sum(2)
        grads["attend"] = np.einsum("tb,tbh->h", weight, states)
        d_states = attention[:, :, None] * into + weight[:, :, None] * w["attend"]
        for k, side in enumerate(("ahead", "back")):
            u, later = w[f"{side}_state"], np.zeros((x.shape[1], n), x.dtype)
            d_in, d_u, d_b = (np.zeros_like(w[f"{side}_{name}"]) for name in ("in", "state", "bias"))
            for step, h, keep, reset, new, own in reversed(traces[side]):
                d = d_states[step, :, k * n:(k + 1) * n] + later
                d_new = d * (1 - keep) * (1 - new * new)
                d_keep, d_reset = d * (h - new) * keep * (1 - keep), d_new * own * reset * (1 - reset)
                fed = np.concatenate([d_keep, d_reset, d_new], 1)
                through = np.concatenate([d_keep, d_reset, d_new * reset], 1)
                later = d * keep + through @ u.T
                d_in, d_u, d_b = d_in + x[step].T @ fed, d_u + h.T @ through, d_b + fed.sum(0)
            grads |= {f"{side}_in": d_in, f"{side}_state": d_u, f"{side}_bias": d_b}
        return grads

    def train(self, x: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> None:
        """Adam over random batches; x is [window, step, input]."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(1, steps + 1):
            chosen = rng.integers(0, len(x), BATCH)
            for k, g in self.gradients(x[chosen].transpose(1, 0, 2), labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - RATE * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-6)).astype(np.float32)


class ToxicityModel:
    """Evidence tables and the network that reads them."""

    def __init__(self, sample: list[tuple[str, int]]):
        sides: dict[int, tuple[list, list]] = {0: ([], []), 1: ([], [])}
        for text, label in sample:
            data, offsets = text_buffer(pa.array([text]))
            _, words, grams, _ = word_features(data, offsets)
            sides[int(label)][0].append(np.unique(words))
            sides[int(label)][1].append(np.unique(grams))
        self.words = Evidence(sides[1][0], sides[0][0])
        self.grams = Evidence(sides[1][1], sides[0][1])
        self.network = RecurrentNetwork(4)
        if sides[0][0] and sides[1][0]:
            self._train(sample)
        else:
            self.network.weights["out"][:] = 0
            self.network.weights["bias"][:] = -4

    def _train(self, sample: list[tuple[str, int]]) -> None:
        """Learn from the most telling window and a random one of each text.

        In a toxic text only the most telling window is known to be toxic.
        """
        rng, chosen, labels = np.random.default_rng(2), [], []
        for text, label in sample:
            _, inputs, _, windows = self.inputs(*text_buffer(pa.array([text])))
            own = inputs[windows]
            chosen.append(own[own[:, :, :2].sum((1, 2)).argmax()])
            labels.append(float(label))
            if not label:
                chosen.append(own[rng.integers(len(own))])
                labels.append(0.0)
        self.network.train(np.stack(chosen), np.array(labels, np.float32))

    def inputs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Words of each text, each word's inputs, each window's text and words.

        Windows start every STRIDE words.  A text has one at least; places
        beyond its end hold the last row, which is all zero.
        """
        rows, words, grams, owner = word_features(data, offsets)
        counts = np.bincount(rows, minlength=len(offsets) - 1)
        found = self.grams.of(grams)
        inputs = np.zeros((len(words) + 1, 4), np.float32)
        inputs[:-1, 0] = self.words.of(words)
        np.maximum.at(inputs[:, 1], owner[found > 0], found[found > 0])
        np.minimum.at(inputs[:, 2], owner[found < 0], found[found < 0])
        inputs[:-1, 3] = 1
        many = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
        text = np.repeat(np.arange(len(counts)), many)
        step = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * STRIDE
        within = step[:, None] + np.arange(WINDOW)
        first = np.cumsum(counts) - counts
        return counts, inputs, text, np.where(within < counts[text][:, None], first[text][:, None] + within, len(words))

    def score(self, column: pa.Array) -> np.ndarray:
        """The highest window score of each text."""
        data, offsets = text_buffer(column)
        scores = np.zeros(len(column))
        for first, last in row_slices(offsets):
            own = offsets[first:last + 1]
            _, inputs, text, windows = self.inputs(data[own[0]:own[-1]], own - own[0])
            for at in range(0, len(text), 4096):
                logits = self.network.forward(inputs[windows[at:at + 4096].T])
                np.maximum.at(scores, first + text[at:at + 4096], 1 / (1 + np.exp(-logits.astype(float))))
        return scores


def train_toxicity_model(labelled: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learn from ``text`` and a 0/1 label, at most SAMPLE_ROWS texts of each."""
    return ToxicityModel(training_sample(labelled, label, SAMPLE_ROWS, SAMPLE_CHARS))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each text from 0 to 1; higher is likelier toxic.

    Returns ``doc_id`` and ``score`` for every row.  Null and wordless texts
    get the score of an empty window.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return map_rows(documents, ["doc_id", "text"], "doc_id long, score double", lambda batch: {
        "doc_id": batch.column("doc_id"), "score": sent.value.score(batch.column("text"))})
