"""Log-probabilities of documents under a word model learnt from the corpus itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.llm.packed import Fields, deal, packed_schema, packed_table, run_ids, starts, unpack
from supplyflow.llm.words import chunks, find_words, ngram_hashes
from supplyflow.sources.tables import table_path

#: The token after the last word of each text, which also stands before the first.
END = np.uint64(0xE7D0E7D0E7D0E7D1)

#: A key travels in three parts. The last is 0 for all pairs of words, of which 48 bits are kept, and packs to nothing.
COUNTS: Fields = {"block": "i4", "high": "u4", "middle": "u2", "low": "u2", "n": "u4", "pair": "u1"}
FOUND: Fields = {"high": "u4", "middle": "u2", "low": "u2", "n": "u4"}


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END before the first text and after each, and where each text's END stands before it."""
    words = find_words(column)
    row = np.full(len(words.hash) + len(column) + 1, END, dtype=np.uint64)
    row[np.arange(len(words.hash)) + words.owner + 1] = words.hash
    return row, words.first + np.arange(len(column) + 1)


def pair_hashes(row: np.ndarray) -> np.ndarray:
    return ngram_hashes(row, 2) >> np.uint64(16) << np.uint64(16)


def split_keys(key: np.ndarray) -> dict[str, np.ndarray]:
    parts = {"high": key >> np.uint64(32), "middle": key >> np.uint64(16) & np.uint64(0xFFFF), "low": key & np.uint64(0xFFFF)}
    return {name: part.astype(FOUND[name]) for name, part in parts.items()}


def join_keys(rows: dict[str, np.ndarray]) -> np.ndarray:
    high, middle, low = (rows[x].astype(np.uint64) for x in ("high", "middle", "low"))
    return high << np.uint64(32) | middle << np.uint64(16) | low


def count(keys: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the weights of each."""
    key, weight = np.concatenate(keys), np.concatenate(weights)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(starts(key))
    return key[first], np.add.reduceat(weight[order], first, dtype=np.uint32) if len(first) else np.zeros(0, np.uint32)


def block_counts(table: pa.Table) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """How often each word and each pair of neighbours stands in the training texts of a block; 0 for others."""
    words, pairs = [], []
    for rows in chunks(table.to_batches(), "text"):
        row, at = tokens(rows.column("text"))
        training = np.repeat(~rows.column("held_out").to_numpy(zero_copy_only=False), np.diff(at))
        words.append(count([row[1:]], [training]))
        pairs.append(count([pair_hashes(row)], [training]))
    return tuple(count(*map(list, zip(*found))) for found in (words, pairs))


def look_up(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0)


class BackoffAutomaton:
    """Word pairs as weighted arcs between states, one state for each word just read.

    From state u, the arc of word v weighs log10((c(uv) + k p(v)) / (c(u) + k)).
    A word without an arc takes the failure arc to the state that remembers
    nothing, at log10(k / (c(u) + k)), and from there log10 p(v).
    """

    def __init__(self, words, pairs, total: int, distinct: int, prior: float):
        self.words, self.pairs, self.prior = words, pairs, prior
        self.mass = total + 0.1 * (distinct + 1)

    def score(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read tokens from left to right: model and base log-probabilities of all but the first, and their counts."""
        seen = look_up(*self.words, row)
        plain = (seen[1:] + 0.1) / self.mass
        state, arc = seen[:-1], look_up(*self.pairs, pair_hashes(row))
        failure = np.log10(self.prior / (state + self.prior)) + np.log10(plain)
        direct = np.log10((arc + self.prior * plain) / (state + self.prior))
        return np.where(arc > 0, direct, failure), np.log10(plain), seen[1:]


def score_documents(docs: DataFrame, held_out: Column, prior: float = 200.0) -> DataFrame:
    """The log10 probability of each text under a model of the texts that are not held out.

    White space separates words, A to Z count as a to z, and each text has one
    more token at its end. Counts come from all training texts and live nowhere
    as a whole: documents are dealt into blocks, each block asks for the counts
    of its own words and pairs, and builds the part of the automaton that its
    texts can reach. Memory for a block depends on its texts, not on the corpus.

    A null text counts as empty and has one token. A null held_out counts as
    true. Rows are scored one by one, so repeated rows and null ids are fine; an
    empty table gives no rows; other columns are ignored.

    Returns doc_id, held_out, n_tokens, n_known (seen in training), train_tokens,
    base_score (words alone) and score.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, partitions // 3)
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col("text").cast("string"),
    )

    def ask(block: pa.Table) -> pa.Table:
        number = block.column("block")[0].as_py()
        batches = []
        for pair, (keys, n) in enumerate(block_counts(block)):
            rows = {"block": np.full(len(keys), number), "n": n, "pair": np.full(len(keys), pair), **split_keys(keys)}
            batches += deal(COUNTS, rows, keys, partitions)
        return packed_table(COUNTS, batches)

    def answer(part: pa.Table) -> pa.Table:
        rows = unpack(COUNTS, part)
        rows = {"key": join_keys(rows), "block": rows["block"], "n": rows["n"], "pair": rows["pair"]}
        order = np.argsort(rows["key"])
        rows = {k: x[order] for k, x in rows.items()}
        new = starts(rows["key"])
        total = np.add.reduceat(rows["n"].astype(np.int64), np.flatnonzero(new))
        everywhere = total[run_ids(new)]
        words = (rows["pair"][new] == 0) & (total > 0)
        # A block knows its own counts, so only those that others add to are sent.
        more = everywhere != rows["n"]
        block, key, n = rows["block"][more], rows["key"][more], everywhere[more]
        order = np.argsort(block, kind="stable")
        edges = np.searchsorted(block[order], np.arange(blocks + 1))
        groups = [order[a:b] for a, b in zip(edges, edges[1:])]
        return pa.table(
            {
                "part": pa.array(range(blocks), pa.int32()),
                **{
                    name: pa.array([x[g].tobytes() for g in groups], pa.binary()) for name, x in split_keys(key).items()
                },
                "n": pa.array([n[g].astype(np.uint32).tobytes() for g in groups], pa.binary()),
                "total": pa.array([int(total[words].sum())] * blocks, pa.int64()),
                "distinct": pa.array([int(words.sum())] * blocks, pa.int64()),
            }
        )

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = unpack(FOUND, answers)
        shared = join_keys(found)
        order = np.argsort(shared)
        shared, n = shared[order], found["n"][order]
        del found, order
        total, distinct = (sum(answers.column(x).to_pylist()) for x in ("total", "distinct"))
        known = []
        for keys, own in block_counts(block) if block.num_rows else ():
            if len(shared):
                elsewhere = look_up(shared, n, keys)
                own = np.where(elsewhere > 0, elsewhere, own)
            known.append((keys, own))
        columns: dict[str, list] = {x: [] for x in ("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score")}
        for rows in chunks(block.to_batches(), "text"):
            row, at = tokens(rows.column("text"))
            model, base, seen = BackoffAutomaton(*known, total, distinct, prior).score(row)
            columns["doc_id"] += rows.column("doc_id").to_pylist()
            columns["held_out"] += rows.column("held_out").to_pylist()
            columns["n_tokens"] += np.diff(at).tolist()
            columns["n_known"] += np.add.reduceat(seen > 0, at[:-1], dtype=np.int64).tolist()
            columns["base_score"] += np.add.reduceat(base, at[:-1]).tolist()
            columns["score"] += np.add.reduceat(model, at[:-1]).tolist()
        kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        table = pa.table({name: pa.array(x, kind) for (name, x), kind in zip(columns.items(), kinds)})
        return table.append_column("train_tokens", pa.array([total] * table.num_rows, pa.int64()))

    asked = texts.groupBy("block").applyInArrow(ask, packed_schema(COUNTS))
    answered = asked.groupBy("part").applyInArrow(answer, f"{packed_schema(FOUND)}, total long, distinct long")
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, train_tokens long"
    )
    return texts.groupBy("block").cogroup(answered.groupBy("part")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    columns = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_documents(docs, held_out).select(columns)
