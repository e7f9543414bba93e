"""Quality rules that look at how often lines recur on a host.

Headers, menus and licence notes are lines that many documents of one host
share.  Each line is hashed, Spark counts the different documents of the host
that hold it, and lines above the limit are removed.  Documents of which too
little is left are rejected.  So are documents that fail two plain rules: too few
words, or too many words inside repeated passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.textbytes import byte_class, find_words, gather_ranges, row_slices, text_buffer
from starloom.session import work_folder

WORD_BYTES = ~byte_class(b" \t\n\x0b\x0c\r")
SYMBOLS = byte_class(b"#*$%&|<>")
#: Repeated passages are found by windows of eight words, in three doublings.
DOUBLINGS = 3
SALTS = 16
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """When a line counts as boilerplate and when a document is rejected.

    A line is removed if more than ``line_documents`` different documents of its
    host hold it, and more than ``line_share`` of the host's documents.  A
    document is depleted if less than ``kept_share`` of its words are left.
    """

    line_documents: int = 10
    line_share: float = 0.005
    kept_share: float = 0.5
    min_words: int = 20
    repeat_percent: int = 30


def _names(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number adjacent byte strings so that equal strings, and only those, share a number."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    strings = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def _repeated_words(words: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Per row, how many words lie in an eight-word window that the row has twice.

    Windows get exact numbers: those of two halves make that of the whole.
    """
    window, size = words, 1
    for _ in range(DOUBLINGS):
        if len(window) <= size:
            return np.zeros(count, np.int64)
        pairs = window[:-size] * (int(window.max()) + 1) + window[size:]
        window, size = np.unique(pairs, return_inverse=True)[1], 2 * size
    inside = np.flatnonzero(rows[:len(window)] == rows[size - 1:])
    keys = rows[inside] * (int(window.max()) + 1) + window[inside]
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    starts = inside[times[which] > 1]
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
    return np.bincount(rows[np.cumsum(edges[:-1]) > 0], minlength=count)


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    total = np.append(0, np.cumsum(flags))
    return np.diff(total[offsets])


def measure_texts(column: pa.Array) -> dict[str, pa.Array]:
    """Word, symbol and repetition counts of each text, and the words of each line."""
    data, offsets = text_buffer(column)
    found = {name: [np.zeros(0, np.int64)] for name in (*MEASURES, "lines", "line_words")}
    for first, last in row_slices(offsets):
        own, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        count = last - first
        starts, ends = find_words(own, bounds, WORD_BYTES)
        rows = np.searchsorted(bounds, starts, "right") - 1
        spelled = own[gather_ranges(starts, ends - starts)]
        found["n_words"].append(np.bincount(rows, minlength=count))
        found["word_chars"].append(_per_row(WORD_BYTES[own] & ((own & 0xC0) != 0x80), bounds))
        found["n_symbols"].append(_per_row(SYMBOLS[own], bounds))
        found["n_repeat_words"].append(_repeated_words(_names(spelled, ends - starts), rows, count))

        breaks = np.flatnonzero(own == 10)
        line_ends = np.sort(np.concatenate([breaks, bounds[1:]]), kind="stable")
        line_rows = np.repeat(np.arange(count), 1 + _per_row(own == 10, bounds))
        line_starts = np.append(0, line_ends[:-1] + 1)
        line_starts[np.flatnonzero(np.diff(line_rows, prepend=-1))] = bounds[:-1]
        words = _per_row(np.bincount(starts, minlength=len(own)), np.append(line_starts, len(own)))
        full = np.flatnonzero(words)
        sizes = (line_ends - line_starts)[full]
        names = _names(own[gather_ranges(line_starts[full], sizes)], sizes)
        keys = line_rows[full] * (len(names) + 1) + names
        again = np.ones(len(full), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        found["n_dup_lines"].append(np.bincount(line_rows[full][again], minlength=count))
        found["lines"].append(np.bincount(line_rows, minlength=count))
        found["line_words"].append(words)
    whole = {name: np.concatenate(parts).astype(np.int64) for name, parts in found.items()}
    ends = pa.array(np.append(0, np.cumsum(whole.pop("lines"))), pa.int32())
    words = pa.ListArray.from_arrays(ends, pa.array(whole.pop("line_words"), pa.int32()))
    return {name: pa.array(values) for name, values in whole.items()} | {"line_words": words}


def _normalised(line: Column) -> Column:
    """Case, digits and white space don't tell lines apart."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\p{Nd}+", "0"), r"\s+", " "))


def _measured(documents: DataFrame, host: str) -> DataFrame:
    """One narrow row per document: its counts, and hash and words of each line."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64("doc_id", host, "text").alias("row"),
        F.xxhash64("text").alias("content"), text.alias("text"),
        F.transform(F.split(text, "\n"), lambda line: F.xxhash64(_normalised(line))).alias("line_hashes"))
    carried = ["doc_id", "host", "row", "content", "line_hashes"]
    names = [*carried, *MEASURES, "line_words"]
    kinds = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, host string, row long, content long, line_hashes array<long>, " \
        + ", ".join(f"{m} long" for m in MEASURES) + ", line_words array<int>"

    def measured(batches):
        for batch in batches:
            if batch.num_rows:
                made = measure_texts(batch.column("text"))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *(made[c] for c in names[len(carried):])], names)

    return rows.mapInArrow(measured, kinds)


def frequent_lines(lines: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The lines of each ``host`` that more of its documents hold than the limits allow.

    ``lines`` has a row per document with ``host``, ``content`` (a hash of its
    text) and ``line_hashes``.  Equal texts count as one document, so that the
    copies of a page don't turn it into boilerplate.
    """
    texts = lines.groupBy("host", "content").agg(F.first(F.array_distinct("line_hashes")).alias("line_hashes"))
    sizes = texts.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    counts = texts.select("host", F.explode("line_hashes").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("found"))
    many = counts.where(F.col("found") > limits.line_documents).join(sizes, "host")
    return many.where(F.col("found") > limits.line_share * F.col("documents")).select("host", "line", "found")


def judge_documents(documents: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Measure every document, find its boilerplate lines and judge the rest.

    Returns one row per input row: ``doc_id``, ``row`` (a hash of id, host and
    text), the counts named in MEASURES, ``base_failed``, ``frequent`` (one flag
    per line, true for lines to remove), ``n_kept_words`` and ``kept``.  Null
    texts have no words and fail; null hosts are one host; equal rows get equal
    verdicts.  Other columns are not read.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "line-counts")
    _measured(documents, host).write.parquet(folder)
    measured = spark.read.parquet(folder)
    places = measured.dropDuplicates(["row"]).select(
        "row", "host", F.posexplode(F.arrays_zip("line_hashes", "line_words")).alias("place", "at")).select(
        "row", "host", "place", F.when(F.col("at.line_words") > 0, F.col("at.line_hashes")).alias("line"),
        F.pmod("row", F.lit(SALTS)).alias("salt"))
    spread = frequent_lines(measured, limits).select(
        "host", "line", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1))).alias("salt"), F.lit(True).alias("many"))
    flags = places.join(spread, ["host", "line", "salt"], "left").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("many", F.lit(False)).alias("many")))).alias("places"))
    left = F.aggregate(F.zip_with("frequent", "line_words", lambda gone, words: F.when(gone, 0).otherwise(words)),
                       F.lit(0).cast("long"), lambda total, words: total + words)
    words = F.col("n_words")
    failed = (words < limits.min_words) | (100 * F.col("n_repeat_words") > limits.repeat_percent * words)
    return measured.join(flags.select("row", F.col("places.many").alias("frequent")), "row").select(
        "doc_id", "row", *MEASURES, failed.alias("base_failed"), "frequent", left.alias("n_kept_words")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_kept_words") >= limits.kept_share * words))


def keep_good_documents(documents: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Drop rejected documents and remove the boilerplate lines of the others.

    All columns stay; only ``text`` changes.
    """
    verdicts = judge_documents(documents, host, limits).where("kept").dropDuplicates(["row"]).select(
        F.col("row").alias("_row"), F.col("frequent").alias("_frequent"))
    lines = F.filter(F.split("text", "\n"), lambda line, at: ~F.get("_frequent", at))
    return documents.withColumn("_row", F.xxhash64("doc_id", host, "text")).join(verdicts, "_row").withColumn(
        "text", F.array_join(lines, "\n")).select(*documents.columns)
