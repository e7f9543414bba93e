"""Phrases whose words occur together more often than apart.

Phrases are counted by a 64-bit hash, first words and pairs, then triples, then
longer ones.  A phrase can only be frequent if all phrases inside it are, so longer
ones are counted only where the shorter ones may be frequent.  Which of these may be
is told by a bit map of a fixed size, whatever the size of the corpus.  It may let
rare ones pass, never the reverse.

With its count, each phrase keeps a mark of one text that holds it.  The frequent ones
are then spelled out from these texts alone, so each is sent as text once, however
many tasks have met it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.textbytes import byte_class, find_words, gather_ranges, hash_words, mix, row_slices, text_buffer
from starloom.session import store_rows, work_folder

LONGEST = 5
MAP_BITS = 25
#: Sizes of the phrases that are counted together.  Each step knows the frequent phrases of the one before.
STEPS = [range(0, 3), range(3, 4), range(4, LONGEST + 1)]
BREAKS = byte_class(b".,;:!?\n\x0b\x0c\r")
WORD_BYTES = ~(BREAKS | byte_class(b" \t"))


def _lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


class Words:
    """The words of some texts, and which of them adjoin within a piece.

    ``seeds`` has a number for each text's language.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        self.data = _lower(data)
        self.starts, self.ends = find_words(data, bounds, WORD_BYTES)
        self.rows = np.searchsorted(bounds, self.starts, "right") - 1
        pieces = np.append(0, np.cumsum(BREAKS[data]))[self.starts]
        self.seeds = seeds[self.rows]
        self.adjoins = (self.rows[1:] == self.rows[:-1]) & (pieces[1:] == pieces[:-1])

    def phrases(self, longest: int, cells: np.ndarray | None = None, tested: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
        """By size, a hash of the phrase at each word and whether it may be frequent.

        A phrase may be frequent if both phrases one word shorter may, and if the
        map says so; the map is asked for sizes up to ``tested``.  The phrase without
        words is found at each word of its language.
        """
        words = mix(hash_words(self.data, self.starts, self.ends) + self.seeds)
        grams, may = words, np.ones(len(words), bool)
        found = [(self.seeds, may)]
        for size in range(1, longest + 1):
            if size > 1:
                grams, may = mix(grams[:-1] * np.uint64(3) + words[size - 1:]), may[:-1] & may[1:]
            if size == 2:
                may &= self.adjoins
            if size <= tested:
                may = may & _set(cells, grams)
            found.append((grams, may))
        return found

    def spelled(self) -> pa.Array:
        lengths = self.ends - self.starts
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        data = np.ascontiguousarray(self.data[gather_ranges(self.starts, lengths)])
        return pa.Array.from_buffers(pa.string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Rows with about a megabyte of text, and their words."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        coded = batch.column("lang").dictionary_encode()
        names, places = text_buffer(coded.dictionary)
        seeds = np.array([xxhash.xxh64_intdigest(names[a:b].tobytes()) for a, b in zip(places, places[1:])], np.uint64)
        seeds = seeds[coded.indices.to_numpy()]
        for first, last in row_slices(offsets):
            words = Words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], seeds[first:last])
            if len(words.starts):
                yield batch.slice(first, last - first), words


def _set(cells: np.ndarray, grams: np.ndarray) -> np.ndarray:
    places = (grams >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (cells[places >> 5] >> (places & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def _counted(texts: DataFrame, least: int, cells: np.ndarray, sizes: range) -> DataFrame:
    """The phrases of some sizes that occur ``least`` times or more, each with the mark of a text that holds it."""
    sent = texts.sparkSession.sparkContext.broadcast(cells)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _slices(batches):
            levels = words.phrases(sizes[-1], sent.value, sizes[0] - 1)[sizes[0]:]
            places = np.concatenate([np.flatnonzero(may) for _, may in levels])
            grams, first, times = np.unique(np.concatenate([grams[may] for grams, may in levels]), return_index=True, return_counts=True)
            marks = rows.column("mark").take(pa.array(words.rows[places[first]]))
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(times), marks], ["gram", "times", "mark"])

    counts = texts.mapInArrow(counted, "gram long, times long, mark int").groupBy("gram").agg(
        F.sum("times").alias("times"), F.max("mark").alias("mark"))
    return store_rows(counts.where(F.col("times") >= least))


def _mapped(phrases: DataFrame, cells: np.ndarray) -> np.ndarray:
    """The bit map with some more phrases."""
    place = F.shiftrightunsigned("gram", 64 - MAP_BITS)
    made = phrases.select(place.alias("place")).groupBy(F.shiftright("place", 5).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 31 AS int)))").alias("bits")).toArrow()
    cells = cells.copy()
    cells[made.column("cell").to_numpy()] |= made.column("bits").to_numpy().astype(np.uint32)
    return cells


def _marked(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The different texts that may have the mark of a phrase, a few percent of a large corpus."""
    marks = phrases.select(F.shiftleft(F.col("mark").cast("long"), 32).alias("gram"))
    sent = texts.sparkSession.sparkContext.broadcast(_mapped(marks, np.zeros(1 << (MAP_BITS - 5), np.uint32)))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("mark").to_numpy().astype(np.int64) << 32
            yield batch.filter(pa.array(_set(sent.value, marks.view(np.uint64))))

    return texts.mapInArrow(marked, texts.schema).distinct()


def _spelled(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The language and words of each phrase, from the text whose mark it has."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _slices(batches):
            wanted = np.unique(rows.column("grams").flatten().to_numpy().view(np.uint64))
            levels = words.phrases(LONGEST)
            places = [np.flatnonzero(may) for _, may in levels]
            sizes = np.repeat(np.arange(LONGEST + 1), [len(p) for p in places])
            places = np.concatenate(places)
            grams, first = np.unique(np.concatenate([grams[may] for grams, may in levels]), return_index=True)
            asked = np.isin(grams, wanted, assume_unique=True)
            grams, places, sizes = grams[asked], places[first[asked]], sizes[first[asked]]
            phrases = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), words.spelled().take(pa.array(gather_ranges(places, sizes))))
            langs = rows.column("lang").take(pa.array(words.rows[places]))
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), langs, phrases], ["gram", "lang", "words"])

    wanted = phrases.groupBy("mark").agg(F.collect_list("gram").alias("grams"))
    # Different texts with equal marks may spell a phrase again.
    return _marked(texts, phrases).join(wanted, "mark").mapInArrow(spelled, "gram long, lang string, words array<string>").distinct()


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """How often each phrase of up to five words occurs, by ``lang``.

    Returns ``lang``, ``words`` and ``times`` for all phrases with ``least``
    occurrences or more.  The row without words counts all words of the language.
    """
    texts = texts.select("lang", "text", F.hash("text").alias("mark"))
    cells, found = np.zeros(1 << (MAP_BITS - 5), np.uint32), []
    for sizes in STEPS:
        if found:
            cells = _mapped(found[-1], cells)
        found.append(_counted(texts, least, cells, sizes))
    phrases = reduce(DataFrame.unionAll, found)
    return _spelled(texts, phrases).join(phrases, "gram").select("lang", "words", "times")


def _cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest score over all cuts of a phrase in two."""
    size = F.size("words")
    parts = phrases.where(size > 1).select("lang", "words", "times", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.slice("words", F.lit(1), F.col("cut")).alias("first"), F.slice("words", F.col("cut") + 1, size).alias("rest"))
    known = lambda part, name: phrases.select("lang", F.col("words").alias(part), F.col("times").alias(name))
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    scored = parts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"]).join(totals, "lang").select(
        "lang", "words", "times", "n", "cut", "l", "r", (whole("times") * whole("n") * 1000).alias("above"), (whole("l") * whole("r")).alias("below"))
    score = F.expr("above div below").alias("score")
    return scored.groupBy("lang", "words", "times", "n").agg(F.min(F.struct(score, "cut", "l", "r")).alias("cut"))


def _swallowed(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases inside a longer one that is found as often, or nearly so."""
    size = F.size("words")
    places = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda many: F.transform(
        F.sequence(F.lit(1), size - many + 1), lambda at: F.slice("words", at, many))))
    inner = phrases.where(size > 2).select("lang", F.explode(places).alias("words"), "times")
    longer = inner.groupBy("lang", "words").agg(F.max("times").alias("longer"))
    return phrases.join(longer, ["lang", "words"]).where(100 * F.col("longer") >= percent * F.col("times")).select("lang", "words")


def find_collocations(documents: DataFrame, least: int = 100, top: int = 2000, percent: int = 100) -> DataFrame:
    """The phrases of two to five words that hold together best, by ``lang``.

    A phrase found ``a`` times is cut in two after each of its words.  With parts
    found ``l`` and ``r`` times among ``n`` words, the cut scores 1000 a n / (l r),
    rounded down; the lowest score counts.  Phrases inside a longer one that has
    at least ``percent`` of their occurrences are left out.

    Returns the ``top`` phrases of each language by ``rank``.  Null texts have no
    words, null languages are named ``und``, and repeated rows count each time.
    Other columns are not read.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    folder = work_folder(documents.sparkSession, "phrases")
    count_phrases(texts, least).write.parquet(folder)
    counted = documents.sparkSession.read.parquet(folder)
    phrases = counted.where(F.size("words") > 0)
    totals = counted.where(F.size("words") == 0).select("lang", F.col("times").alias("n"))
    scored = _cuts(phrases, totals).join(_swallowed(phrases, percent), ["lang", "words"], "left_anti").select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("times").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
