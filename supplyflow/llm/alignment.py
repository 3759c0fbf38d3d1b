"""Alignment of the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from supplyflow.llm.tokens import WordEncoder, tokenizer_json
from supplyflow.llm.words import chunks
from supplyflow.sources.tables import storage_root, table_path

PIECE_BPE = "piece_bpe_32k.model"

#: What a piece has for a space. A text with this character doesn't come back from its pieces.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

#: Links of one group that are listed one by one; in larger groups each distinct pair is counted.
LISTED_LINKS = 1 << 12

#: Ids that each of the two encoders keeps for words it has seen.
CACHED_IDS = 1_500_000

#: Bytes of text whose links are counted together before they are shuffled.
BLOCK_BYTES = 1 << 21

GROUPS = "doc_id long, groups array<struct<a: array<int>, b: array<int>>>"

#: Documents with their distinct pairs, as numbers into the block's list of pairs, and that list in a row of its own.
LINKED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs binary, times binary, keys array<long>, docs array<long>"
)
MEASURES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def piece_model(folder: str | None = None, name: str = PIECE_BPE) -> bytes:
    """The piece tokenizer's model, read on the driver; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class PieceEncoder(WordEncoder):
    """Encodes texts that start with a space, which the model puts before each text itself.

    No piece has a space, tab or line end behind another character, so texts
    are cut there. The model must not change texts otherwise.
    """

    inside = np.ones(256, dtype=bool)
    inside[[0x20, 0x09, 0x0A]] = False

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        is_byte = [self.pieces.is_byte(k) for k in range(len(names))]
        self.bytes_of = np.array([1 if b else len(x.replace(SPACE_MARK, " ").encode()) for x, b in zip(names, is_byte)])
        self._forget()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # Without a word in front, the model's own space could join the first one of the text.
        found = self.pieces.encode(["a" + x for x in texts], num_threads=1)
        return [np.array(x[1:], dtype=np.uint32) for x in found]


def shared_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each list lie before each byte offset where tokens of both end."""
    tokens_a, tokens_b = dict(zip(ends_a, count(1))), dict(zip(ends_b, count(1)))
    common = sorted(tokens_a.keys() & tokens_b.keys())
    return [tokens_a[x] for x in common], [tokens_b[x] for x in common]


@dataclass
class Alignment:
    """Token ids of several texts and the groups into which shared ends cut them.

    first_a and first_b say how many tokens lie before each text, groups how many
    groups; size_a and size_b have the tokens of each group.
    """

    ids_a: np.ndarray
    first_a: np.ndarray
    ids_b: np.ndarray
    first_b: np.ndarray
    groups: np.ndarray
    size_a: np.ndarray
    size_b: np.ndarray


class Aligner:
    """Encodes texts with a byte-level BPE tokenizer and a piece tokenizer and aligns their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = WordEncoder(definition, plain_names=True), PieceEncoder(model)
        self.a.cached_ids = self.b.cached_ids = CACHED_IDS

    def align(self, column: pa.Array) -> Alignment:
        text = pc.fill_null(column, "")
        spoilt = pc.or_(pc.equal(text, ""), pc.match_substring(text, SPACE_MARK))
        text = pc.if_else(spoilt, "", pc.binary_join_element_wise(" ", text, ""))
        ids_a, first_a = self.a.encode(text)
        ids_b, first_b = self.b.encode(text)
        ends_a, ends_b = np.cumsum(self.a.bytes_of[ids_a]), np.cumsum(self.b.bytes_of[ids_b])
        groups, cuts_a, cuts_b = [0], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        for k in range(len(text)):
            a, b = slice(first_a[k], first_a[k + 1]), slice(first_b[k], first_b[k + 1])
            tokens_a, tokens_b = shared_ends(ends_a[a].tolist(), ends_b[b].tolist())
            groups.append(len(tokens_a))
            cuts_a.append(np.array(tokens_a, dtype=np.int64) + first_a[k])
            cuts_b.append(np.array(tokens_b, dtype=np.int64) + first_b[k])
        sizes = np.diff(np.concatenate(cuts_a)), np.diff(np.concatenate(cuts_b))
        return Alignment(ids_a, first_a, ids_b, first_b, np.cumsum(groups), *sizes)


def links(found: Alignment, listed: int = LISTED_LINKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of ids (the first one times 2**32, plus the second) and number of all links.

    A pair can come several times for one text.
    """
    text = np.repeat(np.arange(len(found.groups) - 1), np.diff(found.groups))
    start_a, start_b = np.cumsum(found.size_a) - found.size_a, np.cumsum(found.size_b) - found.size_b
    n = found.size_a * found.size_b
    large = np.flatnonzero(n > listed)
    n[large] = 0
    group = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
    width = found.size_b[group]
    a = found.ids_a[start_a[group] + place // width].astype(np.int64)
    pairs = [a << 32 | found.ids_b[start_b[group] + place % width]]
    texts, times = [text[group]], [np.ones(len(group), dtype=np.int64)]
    for k in large:
        a, times_a = np.unique(found.ids_a[start_a[k] : start_a[k] + found.size_a[k]], return_counts=True)
        b, times_b = np.unique(found.ids_b[start_b[k] : start_b[k] + found.size_b[k]], return_counts=True)
        pairs.append((a.astype(np.int64)[:, None] << 32 | b).ravel())
        times.append((times_a[:, None] * times_b).ravel())
        texts.append(np.full(len(pairs[-1]), text[k]))
    return np.concatenate(texts), np.concatenate(pairs), np.concatenate(times)


def spelled_groups(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Groups as text, like 1,2|3;4|5,6, in one array of bytes, and where each text's groups start."""
    start_a, start_b = np.cumsum(found.size_a) - found.size_a, np.cumsum(found.size_b) - found.size_b
    at_a = np.arange(len(found.ids_a)) + np.repeat(start_b, found.size_a)
    at_b = np.arange(len(found.ids_b)) + np.repeat(start_a + found.size_a, found.size_b)
    ids = np.empty(len(at_a) + len(at_b), dtype=np.int64)
    ids[at_a], ids[at_b] = found.ids_a, found.ids_b
    after = np.full(len(ids), ord(","), dtype=np.uint8)
    ends = start_a + start_b + found.size_a
    after[ends - 1] = ord("|")
    after[ends + found.size_b - 1] = ord(";")
    length = np.ones(len(ids), dtype=np.int64)
    rest = ids // 10
    while rest.any():
        length += rest > 0
        rest //= 10
    stop = np.cumsum(length + 1)
    text = np.empty(int(stop[-1]) if len(stop) else 0, dtype=np.uint8)
    text[stop - 1] = after
    for k in range(int(length.max(initial=0))):
        long_enough = length > k
        text[stop[long_enough] - 2 - k] = 0x30 + ids[long_enough] // 10**k % 10
    first = found.first_a + found.first_b
    return text, np.concatenate([[0], stop])[first]


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with the bytes of equal weight side by side, which compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


_aligners: dict[int, Aligner] = {}


def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker, with the words it has learnt."""
    key = hash((definition, model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(definition, model)
    return _aligners[key]


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Tokens of two tokenizers in groups that cover the same bytes of each text.

    A byte-level BPE tokenizer (its JSON definition) and a piece tokenizer (its
    model) encode each text with a space in front. Wherever a token of each ends
    at the same byte, a group ends. Returns doc_id and groups, each with the ids
    a and b. Null and empty texts, and those that the piece tokenizer changes,
    have no groups. Rows are treated one by one; an empty table gives no rows;
    other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            found = _aligner(definition, model).align(rows.column("text"))
            lists = [
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]).astype(np.int32), ids.astype(np.int32))
                for ids, size in ((found.ids_a, found.size_a), (found.ids_b, found.size_b))
            ]
            groups = pa.ListArray.from_arrays(found.groups.astype(np.int32), pa.StructArray.from_arrays(lists, names=["a", "b"]))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), groups], names=["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, GROUPS)


def _linked_rows(block: int, rows: pa.RecordBatch, found: Alignment) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for the block with its distinct pairs and how many documents have them."""
    text, pair, times = links(found)
    keys, number = np.unique(pair, return_inverse=True)
    by_text = text * len(keys) + number
    order = np.argsort(by_text, kind="stable")
    first = np.flatnonzero(np.diff(by_text[order], prepend=-1))
    times = np.add.reduceat(times[order], first) if len(first) else times
    text, number = text[order][first], number[order][first]
    edges = np.searchsorted(text, np.arange(rows.num_rows + 1))
    spans = list(zip(edges, edges[1:]))
    n_links = np.concatenate([[0], np.cumsum(times)])
    spelled, starts = spelled_groups(found)
    n = rows.num_rows
    columns = {
        "block": np.full(n, block),
        "doc_id": rows.column("doc_id"),
        "n_a": np.diff(found.first_a),
        "n_b": np.diff(found.first_b),
        "n_groups": np.diff(found.groups),
        "n_links": np.diff(n_links[edges]),
        # The last group has no semicolon behind it.
        "groups_sha256": [hashlib.sha256(spelled[a : b - 1]).hexdigest() if a < b else "" for a, b in zip(starts, starts[1:])],
        "pairs": [packed(np.diff(number[a:b], prepend=0)) for a, b in spans],
        "times": [packed(times[a:b]) for a, b in spans],
        "keys": pa.nulls(n, pa.list_(pa.int64())),
        "docs": pa.nulls(n, pa.list_(pa.int64())),
    }
    yield pa.RecordBatch.from_pydict(columns)
    summary = {"block": [block], "keys": [keys], "docs": [np.bincount(number, minlength=len(keys))]}
    yield pa.RecordBatch.from_pydict({x: summary.get(x, pa.nulls(1, y.type)) for x, y in zip(columns, pa.table(columns).columns)})


def _add_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document's links that are the most frequent of their first id, and all links' counts."""
    answer = answers.column("answers").combine_chunks().flatten().to_numpy() if answers.num_rows else np.zeros(0, np.int64)
    best, total = [], []
    for pairs, times in zip(docs.column("pairs").to_pylist(), docs.column("times").to_pylist()):
        found, times = answer[np.cumsum(unpacked(pairs))], unpacked(times)
        best.append(int(times @ (found & 1)))
        total.append(int(times @ (found >> 1)))
    columns = {x: docs.column(x) for x in MEASURES} | {"n_best": pa.array(best, pa.int64()), "count_sum": pa.array(total, pa.int64())}
    return pa.table({x.split()[0]: columns[x.split()[0]] for x in COUNTED.split(", ")})


def count_links(docs: DataFrame, definition: str, model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How firmly the tokens of each document are linked, by how many documents have the same links.

    Tokens are aligned as in align_documents; all tokens a and b of one group
    are linked. The count of a pair of ids is the number of documents that have
    it linked. Each block of documents sends its distinct pairs once, so a pair
    that all documents have is counted from one row a block, and gets their
    counts back. The blocks' own pairs are kept in the shared storage meanwhile.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    count is the highest of their first id, ties included), count_sum (over all
    links) and groups_sha256 (of the groups written like 1,2|3;4|5,6). Texts
    without groups have zeros and an empty string. Repeated rows count as
    documents of their own; an empty table gives no rows; other columns are
    ignored.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, rows in enumerate(chunks(batches, "text", block_bytes), first):
            yield from _linked_rows(block, rows, _aligner(definition, model).align(rows.column("text")))

    folder = posixpath.join(storage_root(docs.sparkSession), "links", uuid.uuid4().hex)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.mapInArrow(link, LINKED).write.parquet(folder)
    linked = docs.sparkSession.read.schema(LINKED)

    keys = linked.parquet(folder).where("keys is not null").select("block", F.posexplode(F.arrays_zip("keys", "docs")).alias("place", "found"))
    keys = keys.select("block", "place", F.col("found.keys").alias("pair"), F.col("found.docs").alias("docs"))
    counts = keys.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    is_best = (F.col("count") == F.col("highest")).cast("long")
    counts = counts.join(highest, "a").select("pair", (2 * F.col("count") + is_best).alias("answer"))
    placed = F.sort_array(F.collect_list(F.struct("place", "answer")))
    answers = keys.join(counts, "pair").groupBy("block").agg(F.transform(placed, lambda x: x["answer"]).alias("answers"))
    rows = linked.parquet(folder).where("keys is null").select("block", *MEASURES, "pairs", "times")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_add_up, COUNTED)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment between the byte-level and the piece tokenizer."""
    return count_links(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_json(), piece_model())
