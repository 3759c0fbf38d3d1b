"""Finding benchmark passages in training documents through suffix arrays of the documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.llm.suffixes import first_at_least, suffix_array
from supplyflow.llm.words import ALPHANUMERIC, chunks, find_words
from supplyflow.sources.tables import table_path

MATCHES = (
    "doc_id long, text string, n_words long, spans array<struct<start: long, stop: long>>, items array<string>"
)

#: Bytes of benchmark text that every executor holds at once.
BLOCK_BYTES = 16 << 20

#: Bytes of documents behind one suffix array.
SHARD_BYTES = 4 << 20


class TestWindows:
    """The distinct windows of benchmark items, with the items that hold each."""

    def __init__(self, items: list[str], texts: pa.Array, width: int):
        words = find_words(texts, ALPHANUMERIC)
        size = np.minimum(words.counts, width)
        n = np.where(words.counts > 0, words.counts - size + 1, 0)
        owner = np.repeat(np.arange(len(items)), n)
        start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(words.first[:-1], n)
        self.length = size[owner]
        table = np.append(words.hash, np.zeros(width, np.uint64))[start[:, None] + np.arange(width)]
        table[np.arange(width) >= self.length[:, None]] = 0
        self.words, which = np.unique(np.column_stack([self.length.astype(np.uint64), table]), axis=0, return_inverse=True)
        self.length, self.words = self.words[:, 0].astype(np.int64), self.words[:, 1:]
        pairs = np.unique(np.column_stack([which.reshape(-1), owner]), axis=0)
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(self.words) + 1))
        self.owner = pairs[:, 1]
        self.items = np.array(items, dtype=object)

    def search(self, column: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Word counts of the texts, and for each text its hit spans (starts, stops) and items."""
        words = find_words(column, ALPHANUMERIC)
        texts = len(words.counts)
        width = self.words.shape[1]
        # A zero after each text keeps matches within it; equal words get equal symbols from 1 on.
        distinct, symbol = np.unique(words.hash, return_inverse=True)
        place = np.arange(len(symbol)) + words.owner
        symbols = np.zeros(len(symbol) + texts + width + 1, dtype=np.int64)
        symbols[place] = symbol + 1

        at = np.searchsorted(distinct, self.words)
        known = distinct[np.minimum(at, len(distinct) - 1)] == self.words if len(distinct) else np.zeros(at.shape, bool)
        padding = np.arange(width) >= self.length[:, None]
        possible = np.flatnonzero((known | padding).all(axis=1))
        nothing = np.zeros(0, np.int64)
        if not len(possible):
            return words.counts, [(nothing, nothing, nothing)] * texts

        order, _ = suffix_array(symbols[: len(symbol) + texts], int(len(distinct)).bit_length(), width)
        wanted = np.zeros((len(possible), width + 1), dtype=np.int64)
        bounds = []
        for filler in (-1, len(distinct) + 1):
            wanted[:, :width] = np.where(padding[possible], filler, at[possible] + 1)
            wanted[:, width] = filler
            bounds.append(first_at_least(symbols, order, wanted))
        n = bounds[1] - bounds[0]
        hits = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(bounds[0], n)]
        window = np.repeat(possible, n)

        cover = np.zeros(len(symbols) + 1, dtype=np.int64)
        np.add.at(cover, hits, 1)
        np.add.at(cover, hits + self.length[window], -1)
        inside = np.concatenate([[0], np.cumsum(cover) > 0, [0]]).astype(np.int8)
        edges = np.diff(inside)
        starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        text_start = words.first + np.arange(texts + 1)  # among symbols, with the zeros

        text = np.searchsorted(text_start, hits, side="right") - 1
        pairs = np.unique(np.column_stack([text, window]), axis=0)
        n = self.first[pairs[:, 1] + 1] - self.first[pairs[:, 1]]
        item = self.owner[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[pairs[:, 1]], n)]
        text = np.repeat(pairs[:, 0], n)
        span_edges, item_edges = np.searchsorted(starts, text_start), np.searchsorted(text, np.arange(texts + 1))
        return words.counts, [
            (starts[a:b] - text_start[k], stops[a:b] - text_start[k], np.unique(item[c:d]))
            if b > a
            else (nothing, nothing, nothing)
            for k, (a, b, c, d) in enumerate(zip(span_edges, span_edges[1:], item_edges, item_edges[1:]))
        ]


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words covered by spans that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _searcher(block, width: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, texts = block.value
        windows = TestWindows(items, pa.array(texts, pa.string()), width)
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        for rows in chunks(batches, "text", SHARD_BYTES):
            counts, found = windows.search(rows.column("text"))
            spans, items_found = [], []
            for k, (starts, stops, items_hit) in enumerate(found):
                new = list(zip(starts.tolist(), stops.tolist()))
                old = rows.column("spans")[k].as_py()
                spans.append(union([(x["start"], x["stop"]) for x in old] + new) if old else new)
                items_found.append(sorted({*rows.column("items")[k].as_py(), *windows.items[items_hit]}))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.nulls(rows.num_rows, pa.string()) if last else rows.column("text"),
                    pa.array(counts, pa.int64()),
                    pa.array([[{"start": a, "stop": b} for a, b in x] for x in spans], pa.list_(span)),
                    pa.array(items_found, pa.list_(pa.string())),
                ],
                names=["doc_id", "text", "n_words", "spans", "items"],
            )

    return search


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Where benchmark items occur word for word in each document.

    Words are runs of letters, digits and characters outside ASCII; A to Z
    count as a to z. A document matches an item in `window` consecutive words,
    or in all words of a shorter item. Each task sorts the suffixes of some
    megabytes of its documents at a time and looks up every benchmark window in
    them by binary search, which gives all places it occurs at. Documents are
    neither shuffled nor joined.

    The benchmark is read in blocks of at most block_bytes, and every executor
    holds one block at a time: a benchmark of any size is searched for in as
    many passes as it has blocks, with the matches so far kept in between.

    Null or wordless texts match nothing; items without words occur nowhere,
    and items without an id count as one item with an empty id. Repeated
    documents are judged one by one, repeated items count once. Empty tables
    are fine, other columns are ignored.

    Returns one row per document: doc_id, n_words, spans of matched words
    (start, stop; in order, apart) and items (ids as strings, sorted).
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string")
    ).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n_blocks = int(-(-total // (block_bytes // 2))) if total > block_bytes else 1
    found = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: long, stop: long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).collect()
        block = docs.sparkSession.sparkContext.broadcast(([x.item for x in rows], [x.text for x in rows]))
        last = k == n_blocks - 1
        found = found.mapInArrow(_searcher(block, window, last), MATCHES)
        if not last:
            found = found.checkpoint()
    return found.drop("text")


def hit_words() -> Column:
    """Matched words of a document, from its spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated if at least a twentieth of its words are matched."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether that makes it unfit for training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = benchmark_matches(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), "items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
