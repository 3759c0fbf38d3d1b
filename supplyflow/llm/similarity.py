"""Exact Jaccard join of documents on word n-grams, through groups of similar documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.llm.components import connected_components
from supplyflow.llm.shared_keys import shared_keys
from supplyflow.llm.words import chunks, find_words, mix, ngram_hashes, within_text
from supplyflow.sources.tables import table_path

#: N-grams of the documents that one task compares with each other or with as many others.
BLOCK_KEYS = 4_000_000

#: Documents whose n-grams are united into one row of a token-group matrix.
GROUP = 16


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text, ascending; all words as one if there are fewer than n."""
    words = find_words(column)
    grams, inside = ngram_hashes(words.hash, n), within_text(words, n)
    owner = words.owner[: len(grams)][inside]
    grams = grams[inside]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    once = np.ones(len(grams), dtype=bool)
    once[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[once], owner[once]
    edges = np.searchsorted(owner, np.arange(len(column) + 1))
    sets = [grams[a:b] for a, b in zip(edges, edges[1:])]
    for k in np.flatnonzero((words.counts > 0) & (words.counts < n)):
        own = words.hash[words.first[k] : words.first[k + 1]]
        sets[k] = ngram_hashes(own, len(own)) + np.uint64(len(own))
    return sets


def set_id(keys: np.ndarray) -> int:
    """A number that equal sets share."""
    parts = np.array([np.bitwise_xor.reduce(mix(keys)), keys.sum(dtype=np.uint64), len(keys)], dtype=np.uint64)
    return int(ngram_hashes(parts, 3).view(np.int64)[0])


def rare_keys(keys: np.ndarray, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Keys of which two sets must share one if percent of their union is common to both.

    A set has size keys, of which these are the shared ones. Any two sets that
    are similar enough share one of their rarest size - ceil(percent / 100 *
    size) + 1 keys, if all sets order keys alike. Keys without another owner
    come first in that order and never match, so they are only counted.
    """
    prefix = size - -(-percent * size // 100) + 1 - (size - len(keys))
    return keys[np.lexsort((keys, counts))[: max(0, prefix)]]


class GroupMatrix:
    """Sets in groups of similar ones, with the union of each group's keys.

    A set's overlap with a group's union bounds its overlap with every member,
    so only groups that reach the needed overlap are opened.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sets, self.sizes = sets, sizes
        lowest = np.array([mix(x).min() for x in sets])
        self.order = np.lexsort((sizes, lowest))
        self.group = np.empty(len(sets), dtype=np.int64)
        self.group[self.order] = np.arange(len(sets)) // GROUP
        n = np.array([len(x) for x in sets])
        keys, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
        pairs = np.lexsort((self.group[owner], keys))
        keys, group = keys[pairs], self.group[owner][pairs]
        once = np.ones(len(keys), dtype=bool)
        once[1:] = (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
        self.keys, self.groups = keys[once], group[once]

    def overlaps(self, keys: np.ndarray) -> np.ndarray:
        """How many of the keys each group's union has."""
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        n = high - low
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return np.bincount(self.groups[at], minlength=-(-len(self.sets) // GROUP))

    def linked(self, keys: np.ndarray, size: int, percent: int, skip: np.ndarray) -> list[int]:
        """Sets similar to this one, leaving out those marked in skip."""
        bound = self.overlaps(keys)
        found = []
        for group in np.flatnonzero(100 * bound >= percent * size):
            members = self.order[group * GROUP : (group + 1) * GROUP]
            members = members[~skip[members]]
            # The union has at least size keys, and at least as many as the other set.
            largest = np.maximum(self.sizes[members], size)
            for k in members[100 * np.minimum(bound[group], self.sizes[members]) >= percent * largest]:
                common = len(np.intersect1d(keys, self.sets[k], assume_unique=True))
                if 100 * common >= percent * (size + self.sizes[k] - common):
                    found.append(int(k))
        return found


def link_sets(owner: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest owner that it is connected to by links among these sets.

    The set with the largest share of common keys starts. Sets connected to it
    by the time of their turn need no search of their own, since a link between
    one of them and any other set is found from the other end. So few searches
    remain among thousands of near copies.
    """
    matrix = GroupMatrix(sets, sizes)
    root = np.arange(len(sets))
    queue = np.argsort(-np.array([len(x) for x in sets]) / sizes, kind="stable")
    for k in queue:
        if k != queue[0] and root[k] == root[queue[0]]:
            continue
        for other in matrix.linked(sets[k], int(sizes[k]), percent, root == root[k]):
            root[root == root[other]] = root[k]
    lowest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(lowest, root, owner)
    return lowest[root]


def similar_sets(shared: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of sets linked by similarity.

    Takes owner, size, keys and counts as `shared_keys` gives them. Sets that
    have a rare key in common, directly or through others, form a group, and
    all links lie within groups. A group goes to one task, or if it is large,
    every pair of its blocks does.
    """

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            columns = [rows.column(c).to_pylist() for c in ("owner", "size", "keys", "counts")]
            found = [
                rare_keys(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32), size, percent)
                for _, size, keys, counts in zip(*columns)
            ]
            owner = np.repeat(np.array(columns[0], dtype=np.int64), [len(x) for x in found])
            keys = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(keys)], names=["owner", "key"])

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by("owner")
        owner = block.column("owner").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in block.column("keys").to_pylist()]
        return pa.table({"a": owner, "b": link_sets(owner, sets, block.column("size").to_numpy(), percent)})

    keyed = shared.mapInArrow(rare, "owner long, key long")
    first = keyed.groupBy("key").agg(F.min("owner").alias("b"), F.max("owner").alias("last")).where("b < last")
    groups = connected_components(keyed.join(first, "key").select(F.col("owner").alias("a"), "b"))

    grouped = shared.select("owner", "size", "keys").join(groups, F.col("owner") == F.col("node")).drop("node")
    blocks = grouped.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_KEYS).alias("blocks"))
    own = F.pmod(F.xxhash64("owner"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array("own"))
    )
    paired = (
        grouped.join(blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("component", "low", "high", "owner", "size", "keys")
    )
    links = paired.groupBy("component", "low", "high").applyInArrow(link, "a long, b long")
    return connected_components(links)


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Groups of documents connected by near-duplicate links, none left out.

    A document's set holds its distinct runs of `words` words (white space
    separates words, A to Z count as a to z), or all words as one run if it has
    fewer. Two documents are linked if their sets have percent of their union in
    common. Equal sets count as one until the end, so copies cost nothing. Runs
    that only one set has are dropped by `shared_keys`; few documents keep
    enough others to have a link, and only those are compared.

    A null text or one without words has an empty set and no link. A row
    without a doc_id takes part, but never names a component. Repeated rows are
    linked like copies. An empty table gives no rows; other columns are ignored.

    Returns doc_id, n_shingles (size of the set) and component_id (the smallest
    doc_id that links lead to, possibly the document's own).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            sets = shingle_sets(rows.column("text"), words)
            ids = pa.array([set_id(x) if len(x) else None for x in sets], pa.int64())
            sizes = pa.array([len(x) for x in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sizes, ids], names=["doc_id", "n_shingles", "set"])

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
        seen: set[int] = set()
        for rows in chunks(batches, "text"):
            for keys in shingle_sets(rows.column("text"), words):
                if len(keys) and (owner := set_id(keys)) not in seen:
                    seen.add(owner)
                    yield owner, len(keys), keys

    linked = similar_sets(shared_keys(docs, distinct, percent / 100).checkpoint(), percent)

    members = docs.mapInArrow(measure, "doc_id long, n_shingles long, set long").checkpoint()
    sets = members.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
    sets = sets.join(linked, F.col("set") == F.col("node"), "left")
    sets = sets.select("set", "first", F.coalesce("component", "set").alias("component"))
    names = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    named = sets.join(names, "component").select("set", "component_id")
    return members.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: sets of 5-word runs with at least 80 % of their union in common."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
