"""Jobs that apply the corpus operators to the tables of a folder.

Each job reads whole tables and condenses the operator's output (spans, texts,
token ids) to counts and digests, one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import round_trip
from starloom.llm.collocations import find_collocations
from starloom.llm.decontamination import benchmark_matches
from starloom.llm.embedding_dedup import link_embeddings
from starloom.llm.language_id import identify_languages, train_language_model
from starloom.llm.line_frequency import MEASURES, judge_documents
from starloom.llm.personal_data import KINDS, find_personal_data, train_span_field
from starloom.llm.sampling import draw
from starloom.llm.simhash import near_duplicates
from starloom.llm.substring_dedup import repeated_spans
from starloom.llm.suffix_dedup import repeated_strings
from starloom.llm.token_alignment import align_tokenizers
from starloom.llm.toxicity import SAMPLE_ROWS, score_toxicity, train_toxicity_model
from starloom.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    found = benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "spans")


def bpe_round_trip(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded bytes.

    ``ranks_path`` defaults to the multilingual vocabulary in TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = round_trip(read_table(spark, sf_dir, "documents"), path)
    return found.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _fold(parts: int):
    """A document's fold for held-out tests: a checksum of its id, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main language of each document; fold 2 of 4 is held out of training."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_language_model(documents.where(_fold(4) != 2))
    return identify_languages(documents, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "spans")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    documents = read_table(spark, sf_dir, "documents")
    found = find_personal_data(documents, train_span_field(documents))
    sure = F.filter("spans", lambda s: s.by_pattern)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.size(F.filter(sure, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score of each document; fold 1 of 3 is held out of training.

    The labels to learn from are drawn first (a bounded number, by a hash of
    the id), so only their documents are joined.
    """
    documents = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where((_fold(3) != 1) & F.col("toxic").isNotNull())
    drawn = draw(labels, "toxic", "doc_id", SAMPLE_ROWS).select("doc_id", "toxic")
    model = train_toxicity_model(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    return score_toxicity(documents, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's number of close vectors, its group, and whether it is kept."""
    found = link_embeddings(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_word_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without word sequences of earlier ones."""
    found = repeated_spans(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", _covered("spans").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere."""
    found = repeated_strings(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", _covered("spans").alias("n_removed"), (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and repetition counts of each document and whether the quality rules keep it."""
    judged = judge_documents(read_table(spark, sf_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "n_kept_words")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of each language, with their scores and counts."""
    found = find_collocations(read_table(spark, sf_dir, "documents"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def tokenizer_alignment(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document.

    ``folder`` holds the tokenizer files and defaults to TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    found, _ = align_tokenizers(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _covered(spans: str):
    """The total length of alternating starts and ends.

    Each step subtracts the total so far, which flips its sign twice per span.
    """
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, at: at - total)
