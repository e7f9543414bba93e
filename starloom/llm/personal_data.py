"""Personal data in text: patterns, and a semi-Markov random field on top.

Patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  The random field looks at the stretches of text that hold a digit or
an ``@``.  It scores whole spans by features such as digit count or checksum,
and dynamic programming picks boundaries and kinds together.  It learns from
the patterns' finds and adds spans that have the same traits but another form.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import change_text, map_rows, strings
from starloom.llm.sampling import draw, one_part

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS, SAMPLE_CHARS, SAMPLE_STRETCHES = 400, 10_000, 600
#: Longest span, in atoms (a run of letters and digits, or one other character) and in characters.
MAX_ATOMS = 16
MAX_CHARS = 100
#: Atoms whose candidates are scored at once.
SCORED_ATOMS = 1024
#: Log-odds against plain text that an added span needs.
LEAST_SCORE = 3.0
PASSES, RATE = 12, 0.2

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number starts a match only at its first digit: later ones reach no further.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
TRIGGER = re.compile(r"[0-9@]")
CHUNK = re.compile(r"\S+")
ATOM = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")


def luhn(digits: str) -> bool:
    """Whether the digits pass the check of card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the pattern matches, left to right without overlap."""
    found, taken, at = [], 0, text.find("@")
    while at >= 0:
        start, match = at, None
        while start > taken and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            found.append((start, "email", match.end()))
        taken = match.end() if match else at + 1
        at = text.find("@", taken)
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match.group().split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            found.append((match.start(), "ip", match.end()))
    for match in CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), "card", match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(DIGITS.findall(match.group())) <= 15:
            found.append((match.start(), "phone", match.end()))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def stretches(text: str) -> list[tuple[int, int]]:
    """Runs of neighbouring words that hold a digit or an ``@``."""
    out: list[tuple[int, int]] = []
    for chunk in CHUNK.finditer(text):
        if TRIGGER.search(chunk.group()):
            if out and chunk.start() == out[-1][1] + 1 and text[out[-1][1]] == " ":
                out[-1] = (out[-1][0], chunk.end())
            else:
                out.append(chunk.span())
    return out


def span_features(span: str, before: str, after: str) -> list[float]:
    """What a candidate span looks like as a whole."""
    digits = "".join(DIGITS.findall(span))
    letters = sum(c.isalpha() for c in span)
    name, at, domain = span.partition("@")
    parts = span.split(".")
    return [
        1.0, bool(at and name and "." in domain[1:-1] and "@" not in domain), bool(at) and " " in span,
        len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts),
        not letters and not at, letters > 0 and len(digits) > 0, len(digits) < 7, 7 <= len(digits) < 9, 9 <= len(digits) < 12,
        12 <= len(digits) < 20, len(digits) > 19, 12 <= len(digits) < 20 and not letters and luhn(digits),
        span[0] == "+", "(" in span and ")" in span, span[-1] in " .,;:-(@" or span[0] in " .,;:-)@",
        before.isalnum() or before in "+@(" and before != "", after.isalnum() or after == "@", len(span) > 40,
    ]


class Candidates:
    """The candidate spans that start at atoms [first, last), with their features.

    ``cuts`` holds the places between the atoms of a stretch.
    """

    def __init__(self, text: str, cuts: array, first: int, last: int):
        self.cuts, self.places, features = cuts, [], []
        for a in range(first, last):
            for b in range(a + 1, min(a + MAX_ATOMS, len(cuts) - 1) + 1):
                if cuts[b] - cuts[a] > MAX_CHARS:
                    break
                span = text[cuts[a]:cuts[b]]
                if len(span) > 5 and ("@" in span or len(DIGITS.findall(span)) > 3):
                    self.places.append((a, b))
                    features.append(span_features(span, text[max(0, cuts[a] - 1):cuts[a]], text[cuts[b]:cuts[b] + 1]))
        self.features = np.array(features, float)


def atom_cuts(text: str, start: int, end: int) -> array:
    """The places between the atoms of text[start:end], both ends included."""
    cuts = array("q", [start])
    cuts.extend(m.end() for m in ATOM.finditer(text, start, end))
    return cuts


class SpanField:
    """A semi-Markov conditional random field over candidate spans.

    Plain atoms score 0; a span scores its features times its kind's weights.
    """

    def __init__(self, texts: list[str]):
        self.weights: np.ndarray | None = None
        cases = []
        for text in texts:
            spans = {(start, end): KINDS.index(kind) for start, kind, end in reversed(pattern_spans(text))}
            for start, end in stretches(text):
                cuts = atom_cuts(text, start, end)
                own = Candidates(text, cuts, 0, len(cuts) - 1)
                truth = [(k, spans[self_cut]) for k, (a, b) in enumerate(own.places) if (self_cut := (own.cuts[a], own.cuts[b])) in spans]
                if own.places:
                    cases.append((own, truth))
            if len(cases) >= SAMPLE_STRETCHES:
                break
        if cases:
            self._train(cases)

    def _train(self, cases: list) -> None:
        """Raise the likelihood of the known spans, one stretch after another."""
        self.weights = np.zeros((cases[0][0].features.shape[1], len(KINDS)))
        for turn in range(PASSES):
            for own, truth in cases:
                scores = own.features @ self.weights
                wanted = -self._chances(own, scores)
                for k, kind in truth:
                    wanted[k, kind] += 1
                self.weights += RATE / (1 + turn) * (own.features.T @ wanted) - 1e-5 * self.weights

    @staticmethod
    def _chances(own: Candidates, scores: np.ndarray) -> np.ndarray:
        """The probability of each span and kind: the forward-backward algorithm."""
        size, span = len(own.cuts), np.logaddexp.reduce(scores, 1)
        ahead, back = np.zeros(size), np.zeros(size)
        ending: list[list[int]] = [[] for _ in range(size)]
        starting: list[list[int]] = [[] for _ in range(size)]
        for k, (a, b) in enumerate(own.places):
            ending[b].append(k)
            starting[a].append(k)
        for b in range(1, size):
            ahead[b] = np.logaddexp.reduce([ahead[b - 1], *(ahead[own.places[k][0]] + span[k] for k in ending[b])])
        for a in range(size - 2, -1, -1):
            back[a] = np.logaddexp.reduce([back[a + 1], *(back[own.places[k][1]] + span[k] for k in starting[a])])
        begins, ends = np.array(own.places).T
        return np.exp(scores + (ahead[begins] + back[ends] - ahead[-1])[:, None])

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        """The best spans of a text: boundaries and kinds chosen together."""
        return [span for start, end in stretches(text) for span in self._best(text, atom_cuts(text, start, end))] if self.weights is not None else []

    def _best(self, text: str, cuts: array) -> list[tuple[int, str, int]]:
        """The best spans of one stretch: the Viterbi algorithm.

        Candidates exist for a few atoms at a time.  For each cut only the best
        score and the length and kind of the span that ends there are kept.
        """
        size = len(cuts)
        best, lengths, kinds = array("d", bytes(8 * size)), bytearray(size), bytearray(size)
        for first in range(0, size - 1, SCORED_ATOMS):
            last = min(first + SCORED_ATOMS, size - 1)
            own, at = Candidates(text, cuts, first, last), first
            if own.places:
                scores = own.features @ self.weights - LEAST_SCORE
                for (a, b), kind, top in zip(own.places, scores.argmax(1).tolist(), scores.max(1).tolist()):
                    self._carry(best, lengths, at, a)
                    at = a
                    if best[a] + top > best[b]:
                        best[b], lengths[b], kinds[b] = best[a] + top, b - a, kind
            self._carry(best, lengths, at, last)
        found, b = [], size - 1
        while b > 0:
            if lengths[b]:
                found.append((cuts[b - lengths[b]], KINDS[kinds[b]], cuts[b]))
            b -= lengths[b] or 1
        return found

    @staticmethod
    def _carry(best: array, lengths: bytearray, first: int, last: int) -> None:
        """Leave atoms plain where no span that ends at them is better."""
        for b in range(first + 1, last + 1):
            if best[b] <= best[b - 1]:
                best[b], lengths[b] = best[b - 1], 0

    def find(self, text: str) -> list[tuple[int, str, int, bool]]:
        """Pattern spans, marked true, and those that the field adds beside them."""
        if not TRIGGER.search(text):
            return []
        base = pattern_spans(text)
        found = [(*span, True) for span in base]
        begins, ends, last = [a for a, _, _ in base], [], 0
        for _, _, end in base:
            last = max(last, end)
            ends.append(last)
        for start, kind, end in self.spans(text):
            before = bisect_left(begins, end)
            if not before or ends[before - 1] <= start:
                found.append((start, kind, end, False))
        return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def train_span_field(documents: DataFrame) -> SpanField:
    """Learn span weights from at most SAMPLE_ROWS texts that hold a candidate.

    Of a text over SAMPLE_CHARS characters one part is used, which its hash picks.
    """
    likely = documents.select(F.lit(0).alias("label"), one_part("text", SAMPLE_CHARS).alias("text")).where(F.col("text").rlike("[0-9@]"))
    rows = draw(likely, "label", "text", SAMPLE_ROWS).collect()
    return SpanField([r.text for r in sorted(rows, key=lambda r: r["at"])])


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])


def find_personal_data(documents: DataFrame, field: SpanField) -> DataFrame:
    """List the personal data of each text.

    Returns for each row ``doc_id`` and ``spans`` (kind, start, end exclusive in
    characters, and whether a pattern found it), by start and kind.  Null texts
    have none.  Repeated rows each keep their own result.
    """
    sent = documents.sparkSession.sparkContext.broadcast(field)

    def find(batch):
        spans = [[(kind, start, end, sure) for start, kind, end, sure in sent.value.find(text or "")] for text in strings(batch.column("text"))]
        return {"doc_id": batch.column("doc_id"), "spans": pa.array(spans, pa.list_(SPAN))}

    return map_rows(documents, ["doc_id", "text"], "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>", find)


def redact(text: str | None, field: SpanField) -> str | None:
    """Replace each span by its kind in angle brackets; overlapping ones by the first's."""
    if text is None:
        return None
    out, at = [], 0
    for start, kind, end, _ in field.find(text):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_documents(documents: DataFrame, field: SpanField) -> DataFrame:
    """Redact personal data in ``text``; other columns and all rows stay."""
    sent = documents.sparkSession.sparkContext.broadcast(field)
    return change_text(documents, "text", lambda text: redact(text, sent.value))
