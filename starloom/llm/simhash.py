"""SimHash near-duplicates by covering locality-sensitive hashing.

A text's fingerprint has the majority bits of its shingles' hashes.  Texts are
linked when their fingerprints differ in at most ``radius`` bits.

The tables that find such pairs use structured bit masks.  Every bit position
gets a random vector of ``radius + 1`` bits, and table v keeps the positions
whose vector has an odd product with v.  For any ``radius`` positions some v is
orthogonal to all of their vectors, so two fingerprints that differ only there
agree in that table: no pair within the radius is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import map_rows, strings
from starloom.llm.links import connected_components, link_within_buckets, many_rows
from starloom.session import cut_lineage

SHINGLE, RADIUS, SEED = 4, 4, 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    count, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for first in range(0, count, 1 << 16):
        last = min(first + (1 << 16), count)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[first:last].tolist(), ends[first + size - 1:last + size - 1].tolist())]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one avoids any ``radius`` given positions."""
    vectors = np.random.default_rng(64).permutation(np.arange(64) % ((1 << radius + 1) - 1) + 1).tolist()
    return [sum(1 << bit for bit, own in enumerate(vectors) if (own & v).bit_count() % 2) for v in range(1, 1 << radius + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed 64-bit number) of each row."""
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return map_rows(hashed, hashed.columns, "doc_id long, text_hash long, fingerprint long", lambda batch: {
        "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
        "fingerprint": pa.array([_signed(fingerprint(t, shingle)) for t in strings(batch.column("text"))], pa.int64())})


def _grouped(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """The fingerprints of all rows with the ``group`` that each is linked to."""
    prints = cut_lineage(fingerprints(documents, shingle))
    distinct = prints.select("fingerprint").distinct()
    masks = [F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("kept")) for k, mask in enumerate(covering_masks(radius))]
    tables = distinct.select(F.col("fingerprint").alias("id"), F.explode(F.array(*masks)).alias("at")).select(
        "id", F.xxhash64("at.k", "at.kept").alias("bucket"))
    links = link_within_buckets(tables, lambda ones, others: np.bitwise_count((ones[:, None] ^ others).view(np.uint64)) <= radius)
    labels = connected_components(links)
    return prints.join(many_rows(labels), prints["fingerprint"] == labels["node"], "left").select(
        "doc_id", "text_hash", "fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Group texts whose fingerprints are linked within ``radius`` bits.

    Returns for each row ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest ``doc_id`` reachable over links, its own included.  Texts without
    words have fingerprint 0 and are linked like any other.  Equal fingerprints
    are compared once, whatever the number of their texts.
    """
    grouped = _grouped(documents, shingle, radius)
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(many_rows(smallest), "group").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Keep one row of each group, with the smallest ``doc_id``; all columns stay.

    Where rows repeat this ``doc_id``, their texts decide; of rows with equal ids
    and texts any one stays.
    """
    rows = _grouped(documents, shingle, radius).groupBy("group", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "copies"))
    kept = cut_lineage(rows.groupBy("group").agg(first.alias("row")).select("row.*"))

    def chosen(own: DataFrame) -> DataFrame:
        same = documents["doc_id"].eqNullSafe(own["doc_id"]) & (F.xxhash64(documents["text"]) == own["text_hash"])
        return documents.join(many_rows(own), same, "left_semi")

    single, repeated = kept.where("copies = 1"), kept.where("copies > 1")
    if repeated.isEmpty():
        return chosen(single)
    return chosen(single).union(chosen(repeated).dropDuplicates(["doc_id", "text"]))
