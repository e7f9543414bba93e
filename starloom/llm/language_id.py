"""Language identification of mixed-language text.

The script of a word narrows the languages it may belong to.  A model of
character trigrams scores the word for each of them.  The Viterbi algorithm
then finds the best sequence of languages over all words of a text, where each
change of language costs a penalty, so single odd words don't break a span.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrow import keep_rows, map_rows
from starloom.llm.characters import LETTER, character_classes, code_points
from starloom.llm.sampling import one_part, training_sample
from starloom.llm.textbytes import mix, row_slices, text_buffer

UNDETERMINED = "und"
SAMPLE_ROWS, SAMPLE_CHARS = 500, 20_000
TRIGRAM_BITS = 16
SWITCH_PENALTY = 8.0
#: No single word counts more than this against a language.
WORD_LIMIT = 6.0
GROUP_BYTES = 4 << 20
#: First code points of the script ranges; each ends where the next begins.
SCRIPT_STARTS = {
    "common": 0, "latin": 0x41, "greek": 0x370, "cyrillic": 0x400, "armenian": 0x530, "hebrew": 0x590, "arabic": 0x600,
    "indic": 0x900, "thai": 0xE00, "lao": 0xE80, "tibetan": 0xF00, "georgian": 0x10A0, "hangul jamo": 0x1100,
    "ethiopic": 0x1200, "khmer": 0x1780, "latin additional": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000,
    "kana": 0x3040, "han": 0x3400, "yi": 0xA000, "hangul": 0xAC00, "private": 0xE000, "han compatibility": 0xF900,
    "forms": 0xFB00, "other planes": 0x10000,
}
#: Ranges that continue an earlier script.
SAME_SCRIPT = {"latin additional": "latin", "greek extended": "greek", "hangul jamo": "hangul", "han compatibility": "han"}


@lru_cache(1)
def _lower() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x3000):
        low = chr(code).lower()
        table[code] = ord(low) if len(low) == 1 else code
    return table


def scripts_of(codes: np.ndarray) -> np.ndarray:
    """The number of the script range that each code point lies in."""
    names = list(SCRIPT_STARTS)
    same = np.array([names.index(SAME_SCRIPT.get(name, name)) for name in names])
    return same[np.searchsorted(np.array(list(SCRIPT_STARTS.values())), codes, "right") - 1]


class Words:
    """The words (runs of letters) of a buffer of texts with their trigrams."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        codes, places = code_points(data)
        first = np.searchsorted(places, offsets)
        letter = np.zeros(len(codes) + 2, bool)
        letter[1:-1] = character_classes()[codes] == LETTER
        begins, ends = letter[1:-1] & ~letter[:-2], letter[1:-1] & ~letter[2:]
        inner = first[(first > 0) & (first < len(codes))]
        begins[inner], ends[inner - 1] = letter[1:-1][inner], letter[1:-1][inner - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.rows = np.searchsorted(first, self.starts, "right") - 1
        self.text_starts = first[:-1]
        self.scripts = scripts_of(codes[self.starts])
        self.lengths = self.ends - self.starts
        low = _lower()[codes].astype(np.uint64)
        at = np.flatnonzero(letter[1:-1])
        before = np.where(begins[at], 0, low[np.maximum(at - 1, 0)])
        after = np.where(ends[at], 0, low[np.minimum(at + 1, len(low) - 1)]) if len(low) else before
        grams = mix((before << np.uint64(42)) | (low[at] << np.uint64(21)) | after)
        self.trigrams = (grams >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64)
        self.first_trigram = np.cumsum(self.lengths) - self.lengths


class LanguageModel:
    """Trigram scores by language, and the scripts each language is written in."""

    def __init__(self, sample: list[tuple[str, str]], switch_penalty: float = SWITCH_PENALTY):
        self.languages = sorted({language for _, language in sample})
        self.switch_penalty = switch_penalty
        many = max(1, len(self.languages))
        counts = np.zeros((many, 1 << TRIGRAM_BITS))
        scripts = np.zeros((len(SCRIPT_STARTS), many))
        for k, language in enumerate(self.languages):
            texts = pa.array([text for text, own in sample if own == language])
            data, offsets = text_buffer(texts)
            words = Words(data, offsets)
            counts[k] = np.bincount(words.trigrams, minlength=1 << TRIGRAM_BITS)
            scripts[:, k] = np.bincount(words.scripts, minlength=len(SCRIPT_STARTS))
        shares = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)
        self.scores = np.log(shares / shares.mean(0)).astype(np.float32)
        self.written = scripts > 0.001 * scripts.sum(0)

    def word_scores(self, words: Words) -> np.ndarray:
        """A score of each word for each language, 0 for the best one."""
        scores = np.zeros((len(words.starts), len(self.scores)), np.float32)
        if not len(scores):
            return scores
        for k, table in enumerate(self.scores):
            scores[:, k] = np.add.reduceat(table[words.trigrams], words.first_trigram)
        allowed = self.written[words.scripts]
        scores = np.where(allowed | ~allowed.any(1, keepdims=True), scores, -np.inf)
        scores -= scores.max(1, keepdims=True)
        scores[~allowed.any(1)] = 0
        return np.maximum(scores, -WORD_LIMIT)

    def best_path(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The Viterbi path of each text; the texts advance together, word by word."""
        order = np.argsort(-counts, kind="stable")
        firsts = (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(int(counts.max()) if len(counts) else 0), "left")
        stayed = np.zeros(scores.shape, bool)
        leader = np.zeros(len(scores), np.int8 if scores.shape[1] < 128 else np.int32)
        path = np.zeros(len(scores), leader.dtype)
        total = np.zeros((len(counts), scores.shape[1]), np.float32)
        for step, alive in enumerate(active):
            at, own = firsts[:alive] + step, total[:alive]
            best = own.max(1, keepdims=True)
            leader[at] = own.argmax(1)
            own -= best
            stayed[at] = own >= -self.switch_penalty
            np.maximum(own, -self.switch_penalty, out=own)
            own += scores[at]
        state = total.argmax(1)
        for step in range(len(active) - 1, -1, -1):
            alive = active[step]
            at = firsts[:alive] + step
            path[at] = state[:alive]
            state[:alive] = np.where(stayed[at, state[:alive]], state[:alive], leader[at])
        return path

    def label(self, column: pa.Array) -> dict:
        """Per text: main language, its share of the letters, the spans, and
        whether any word is in a script that a learned language uses."""
        data, offsets = text_buffer(column)
        languages, shares, spans, readable = [], [], [], []
        for first, last in row_slices(offsets, GROUP_BYTES):
            parts, scores = [], []
            for a, b in row_slices(offsets[first:last + 1]):
                own = offsets[first + a:first + b + 1]
                parts.append(Words(data[own[0]:own[-1]], own - own[0]))
                scores.append(self.word_scores(parts[-1]))
                del parts[-1].trigrams
            counts = np.concatenate([np.bincount(w.rows, minlength=len(w.text_starts)) for w in parts])
            rows = np.repeat(np.arange(last - first), counts)
            used = self.written.any(1)[np.concatenate([w.scripts for w in parts])]
            readable.append(np.bincount(rows[used], minlength=last - first) > 0)
            lengths = np.concatenate([w.lengths for w in parts])
            path = self.best_path(np.concatenate(scores), counts)
            many = len(self.scores)
            letters = np.bincount(rows * many + path, lengths, (last - first) * many).reshape(-1, many)
            total, main = letters.sum(1), letters.argmax(1)
            known = (total > 0) & (len(self.languages) > 0)
            names = np.array([*self.languages, UNDETERMINED], object)
            languages += names[np.where(known, main, len(self.languages))].tolist()
            shares.append(np.where(known, letters.max(1) / np.maximum(total, 1), 0))
            begins = np.concatenate([w.starts - w.text_starts[w.rows] for w in parts])
            spans += self._spans(rows, path, begins, begins + lengths, last - first)
        return {"language": languages, "score": np.concatenate([*shares, np.zeros(0)]), "spans": spans,
                "readable": np.concatenate([*readable, np.zeros(0, bool)])}

    def _spans(self, rows, path, begins, ends, count) -> list[list[tuple]]:
        spans: list[list[tuple]] = [[] for _ in range(count)]
        if self.languages and len(rows):
            first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (path[1:] != path[:-1])))
            last = np.append(first[1:], len(rows)) - 1
            for row, k, begin, end in zip(rows[first].tolist(), path[first].tolist(), begins[first].tolist(), ends[last].tolist()):
                spans[row].append((begin, end, self.languages[k]))
        return spans


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("language", pa.string())])


def train_language_model(labelled: DataFrame, label: str = "lang") -> LanguageModel:
    """Learn from ``text`` and ``label``, at most SAMPLE_ROWS texts of a language.

    Of a text over SAMPLE_CHARS characters one part is used, which its hash picks.
    """
    taken = labelled.select(label, one_part("text", SAMPLE_CHARS).alias("text"))
    return LanguageModel(training_sample(taken, label, SAMPLE_ROWS, SAMPLE_CHARS))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Label each text with its languages.

    Returns for each row ``doc_id``, ``language`` (that of most letters),
    ``score`` (its share of the letters) and ``spans`` (start, end and language
    in characters).  A text that is null or has no letter is ``und`` with score
    0 and no spans.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def label(batch):
        made = sent.value.label(batch.column("text"))
        return made | {"doc_id": batch.column("doc_id"), "spans": pa.array(made["spans"], pa.list_(SPAN))}

    schema = "doc_id long, language string, score double, spans array<struct<start: long, end: long, language: string>>"
    return map_rows(documents, ["doc_id", "text"], schema, label)


def keep_identified(documents: DataFrame, model: LanguageModel, languages: list[str] | None = None) -> DataFrame:
    """Keep the documents written in one of ``languages`` (default: any learned one).

    A text whose words are all in scripts that no learned language uses is in none.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    wanted = set(model.languages if languages is None else languages)

    def keep(column):
        made = sent.value.label(column)
        return [bool(known) and x in wanted for x, known in zip(made["language"], made["readable"])]

    return keep_rows(documents, "text", keep)
