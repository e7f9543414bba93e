"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte,
the text falls into groups, and all tokens of a group are linked across the two.
Links are counted over all documents, and each document learns how usual its own
links are.

Texts are encoded once, to Arrow lists.  Flattened lists with parent indices,
running byte counts and a hash join on (document, end) find the groups of a whole
batch.  Each block of documents counts its links first; Spark adds the counts up
and sends each block those of its own links.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.textbytes import gather_ranges, row_slices, text_buffer
from starloom.session import work_folder

SLICE_BYTES = 1 << 20
#: Links made at a time; a group of thousands of tokens has millions.
CHUNK_LINKS = 1 << 21
#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length is cut out first: the pattern's look-ahead would exhaust the stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
ALIGNED = ("doc_id {}, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<{}>, times array<int>")


def _bytes_by_letter() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes.

    Printable characters of Latin-1 stand for themselves; the other bytes follow
    in order from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Spelling:
    """The bytes of each token id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens], np.int64)

    def spells(self, ids: list[int], text: bytes) -> bool:
        """Whether the ids stand for these bytes."""
        return b"".join(map(self.tokens.__getitem__, ids)) == text


class TokenizerPair:
    """A byte-level vocabulary (A) and a sentence-piece model (B), with their spellings.

    It travels as the contents of its two files.
    """

    def __init__(self, vocabulary: str, model: bytes):
        self.files = (vocabulary, model)
        described = json.loads(vocabulary)
        special = {t["content"] for t in described["added_tokens"]}
        letters = _bytes_by_letter()
        ranks = {bytes(letters[c] for c in token): at for token, at in described["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, at in ranks.items():
            tokens[at] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        bytes_of = lambda k, piece: bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
        self.written = pa.array([f"{k}{mark}" for k in range(max(len(tokens), len(pieces))) for mark in ",|;"])
        self.spelled_a, self.spelled_b = Spelling(tokens), Spelling([bytes_of(k, p) for k, p in enumerate(pieces)])

    def __reduce__(self):
        return TokenizerPair, self.files

    def encode_a(self, text: str) -> list[int]:
        """Ids of A.  The last character of white space belongs to what follows it."""
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.a.encode_ordinary(text[done:run.start()]) + self.a._encode_single_piece(text[run.start():end])
            done = end
        return ids + self.a.encode_ordinary(text[done:])

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of both tokenizers; texts that either doesn't spell as they are get none."""
        rows = []
        for text in texts:
            spaced = " " + (text or "")
            pair = (self.encode_a(spaced), self.b.encode(text)) if text else ([], [])
            data = spaced.encode()
            whole = self.spelled_a.spells(pair[0], data) and self.spelled_b.spells(pair[1], data)
            rows.append(tuple(np.array(ids if whole else [], np.int32) for ids in pair))
        return tuple(pa.ListArray.from_arrays(np.append(0, np.cumsum([len(ids) for ids in side])).astype(np.int32), np.concatenate(side))
                     for side in zip(*rows))


def _token_ends(ids: pa.ListArray, spelled: Spelling) -> pa.Table:
    """Each token with its document and the byte in it at which it ends."""
    flat, parents = pc.list_flatten(ids), pc.list_parent_indices(ids)
    total = np.append(0, pc.cumulative_sum(pa.array(spelled.lengths).take(flat)).to_numpy())
    before = total[ids.offsets.to_numpy() - ids.offsets[0].as_py()][parents.to_numpy()]
    return pa.table({"doc": parents, "end": total[1:] - before, "id": flat})


def _keys(tokens: pa.Table, size: int) -> np.ndarray:
    """Document and end of each token in one number."""
    return tokens["doc"].to_numpy() * size + tokens["end"].to_numpy()


def _count_links(doc: np.ndarray, links: np.ndarray, times: np.ndarray) -> pa.Table:
    rows = pa.table({"doc": doc, "link": links, "times": times})
    return rows.group_by(["doc", "link"], use_threads=False).aggregate([("times", "sum")]).rename_columns(["doc", "link", "times"])


def align(a: pa.ListArray, b: pa.ListArray, pair: TokenizerPair) -> tuple[pa.Table, dict[str, np.ndarray | list[str]]]:
    """Link the tokens of some documents.

    Returns the links of each document (``doc``, ``link``, ``times``, where a link
    is the id of A times the size of vocabulary B plus the id of B), and figures
    per document.
    """
    count, pieces = len(a), len(pair.spelled_b.lengths)
    left, right = _token_ends(a, pair.spelled_a), _token_ends(b, pair.spelled_b)
    size = 1 + max([0, *(pc.max(t["end"]).as_py() or 0 for t in (left, right))])
    keys = [pa.table({"key": _keys(tokens, size)}) for tokens in (left, right)]
    cuts = np.sort(keys[0].join(keys[1], "key", join_type="inner", use_threads=False)["key"].to_numpy())
    # A token's group is the number of shared ends before its own.
    group_a, group_b = (np.searchsorted(cuts, side["key"].to_numpy()) for side in keys)
    ids_a, ids_b = left["id"].to_numpy().astype(np.int64), right["id"].to_numpy().astype(np.int64)
    many_a, many_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
    first_b = np.cumsum(many_b) - many_b

    docs_a, reach = left["doc"].to_numpy().astype(np.int64), many_b[group_a]
    total, parts = np.append(0, np.cumsum(reach)), []
    for first, last in row_slices(total, CHUNK_LINKS):
        own = slice(first, last)
        links = np.repeat(ids_a[own] * pieces, reach[own]) + ids_b[gather_ranges(first_b[group_a[own]], reach[own])]
        parts.append(_count_links(np.repeat(docs_a[own], reach[own]), links, np.ones(len(links), np.int64)))
    linked = pa.concat_tables(parts) if parts else _count_links(docs_a, docs_a, docs_a)
    if len(parts) > 1:
        linked = _count_links(linked["doc"], linked["link"], linked["times"])
    of_group = cuts // size
    return linked.sort_by([("doc", "ascending"), ("link", "ascending")]), {
        "n_a": np.bincount(docs_a, minlength=count), "n_b": np.bincount(right["doc"].to_numpy(), minlength=count),
        "n_groups": np.bincount(of_group, minlength=count),
        "n_links": np.bincount(of_group, many_a * many_b, minlength=count).astype(np.int64),
        "groups_sha256": _digests(pair.written, ids_a, ids_b, group_a, group_b, many_a, many_b, np.bincount(of_group, many_a + many_b, minlength=count))}


def _digests(written, ids_a, ids_b, group_a, group_b, many_a, many_b, sizes) -> list[str]:
    """A digest of each document's groups, written like ``1,2|3;4|5,6``; '' without tokens."""
    before_a, before_b = np.cumsum(many_a) - many_a, np.cumsum(many_b) - many_b
    place_a = np.arange(len(ids_a)) + before_b[group_a]
    place_b = np.arange(len(ids_b)) + (before_a + many_a)[group_b]
    ids, marks = np.zeros(len(ids_a) + len(ids_b), np.int64), np.zeros(len(ids_a) + len(ids_b), np.int64)
    ids[place_a], ids[place_b] = ids_a, ids_b
    ends = np.cumsum(many_a + many_b)
    marks[ends - many_b - 1], marks[ends - 1] = 1, 2
    data, offsets = text_buffer(written.take(pa.array(3 * ids + marks)))
    borders = offsets[np.append(0, np.cumsum(sizes)).astype(np.int64)]
    return [hashlib.sha256(data[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(borders, borders[1:])]


def _aligned(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Encode and align every text, in blocks of about a megabyte."""
    sent = documents.sparkSession.sparkContext.broadcast(pair)
    link = "int" if len(pair.spelled_a.lengths) * len(pair.spelled_b.lengths) < 1 << 31 else "long"

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            _, offsets = text_buffer(batch.column("text"))
            for first, last in row_slices(offsets, SLICE_BYTES):
                own = batch.slice(first, last - first)
                links, figures = align(*sent.value.encode(own.column("text").to_pylist()), sent.value)
                ends = np.append(0, np.cumsum(np.bincount(links["doc"].to_numpy(), minlength=len(own)))).astype(np.int32)
                kinds = {"link": pa.int32() if link == "int" else pa.int64(), "times": pa.int32()}
                lists = [pa.ListArray.from_arrays(pa.array(ends), links[c].combine_chunks().cast(kind)) for c, kind in kinds.items()]
                names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array(np.full(len(own), block)), *(pa.array(figures[c]) for c in names), *lists],
                    ["doc_id", "block", *names, "links", "times"])
                block += 1

    return documents.select("doc_id", "text").mapInArrow(aligned, ALIGNED.format(documents.schema["doc_id"].dataType.simpleString(), link))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each block a link occurs."""
    for batch in batches:
        links = batch.column("links")
        rows = pa.table({"block": batch.column("block").take(pc.list_parent_indices(links)), "link": pc.list_flatten(links)})
        yield from rows.group_by(["block", "link"], use_threads=False).aggregate([([], "count_all")]).rename_columns(
            ["block", "link", "found"]).to_batches()


def _weigh(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up, per document, the corpus-wide counts of its links."""
    counts = counts.sort_by("link")
    links, times = (pc.list_flatten(rows[c]).to_numpy().astype(np.int64) for c in ("links", "times"))
    at = np.searchsorted(counts["link"].to_numpy(), links)
    ends = np.append(0, np.cumsum(pc.list_value_length(rows["links"]).to_numpy()))
    sums = {}
    for name, weights in [("n_best", counts["best"].to_numpy(zero_copy_only=False)), ("count_sum", counts["found"].to_numpy())]:
        total = np.append(0, np.cumsum(weights[at] * times)) if len(links) else np.zeros(1, np.int64)
        sums[name] = np.diff(total[ends])
    return pa.table({c: rows[c] for c in rows.column_names if c not in ("block", "links", "times")} | sums)


def align_tokenizers(documents: DataFrame, vocabulary_path: str, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers over all documents.

    A is a byte-level vocabulary in JSON form, which encodes a space and the text;
    B a sentence-piece model, which adds that space itself.  Special tokens inside
    a text are plain text.

    Returns two tables.  The first has a row per document: its numbers of tokens,
    groups and links, a digest of the groups, ``n_best`` (links that are the most
    usual one of their token of A) and ``count_sum`` (over its links, how many
    documents have the same link).  Null and empty texts, and texts that either
    tokenizer changes, have no tokens.  Repeated rows count each time.  Other
    columns are not read.

    The second table has a row per linked pair of ids: ``id_a``, ``id_b``,
    ``found`` (documents that link them) and ``best``.
    """
    spark = documents.sparkSession
    with open(vocabulary_path, encoding="utf-8") as vocabulary, open(model_path, "rb") as model:
        pair = TokenizerPair(vocabulary.read(), model.read())
    folder = work_folder(spark, "aligned")
    _aligned(documents, pair).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)
    asked = aligned.select("block", "links").mapInArrow(_count_documents, f"block long, link {aligned.schema['links'].dataType.elementType.simpleString()}, found long")

    pieces = len(pair.spelled_b.lengths)
    id_a = F.expr(f"link div {pieces}").cast("int")
    totals = asked.groupBy("link").agg(F.sum("found").alias("found")).withColumn("id_a", id_a)
    most = totals.groupBy("id_a").agg(F.max("found").alias("most"))
    counts_folder = work_folder(spark, "link-counts")
    totals.join(most, "id_a").select("id_a", (F.col("link") % pieces).cast("int").alias("id_b"), "link", "found", (F.col("found") == F.col("most")).alias("best")) \
        .write.parquet(counts_folder)
    counts = spark.read.parquet(counts_folder)
    replies = asked.select("block", "link").join(counts.select("link", "found", "best"), "link")
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name not in ("block", "links", "times")]
    weighed = aligned.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_weigh, ", ".join([*kept, "n_best long", "count_sum long"]))
    return weighed, counts.drop("link")
