"""Stretches of a text that repeat the same words over and over, found exactly and reduced to one period."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyflow.llm.suffixes import suffix_array
from supplyflow.llm.tokens import spread
from supplyflow.llm.words import Words, chunks, find_words, mix, ngram_hashes, powers, span_hashes, text_bytes, within_text

RUN = "start: long, length: long, period: long"
RESULT = f"doc_id long, n_words long, runs array<struct<{RUN}>>, collapsed string"

#: Positions up to this number are put into a larger set one by one; more are merged with it.
FEW = 32


def common_prefixes(symbols: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at first and second have in common, by binary search over hashes."""
    n = len(symbols)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(symbols.astype(np.uint64)) * powers(n)[0], out=sums[1:])
    room = n - np.maximum(first, second)
    common = np.zeros(len(first), dtype=np.int64)
    for k in reversed(range(n.bit_length())):
        longer = common + (1 << k)
        fits = np.flatnonzero(longer <= room)
        a, b, stop = first[fits], second[fits], longer[fits]
        same = span_hashes(sums, a, a + stop) == span_hashes(sums, b, b + stop)
        common[fits[same]] = stop[same]
    return common


def neighbours_at_merges(first: list[int], second: list[int], common: list[int], factor: int) -> list[tuple[int, int, int]]:
    """Positions that become neighbours as classes of suffixes with ever shorter common prefixes unite.

    The three lists give neighbours in the suffix array and what they have in
    common, longest first. Each class keeps its positions in text order, and the
    smaller of two is put into the larger. Returns position, distance to the
    next one and common symbols, where these are factor times the distance at least.
    """
    classes: dict[int, list[int]] = {}
    found = []
    for a, b, shared in zip(first, second, common):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        places = [bisect_left(large, x) for x in small]
        last = len(small) - 1
        for k, (x, place) in enumerate(zip(small, places)):
            # Two of the small set with none of the large one between them were neighbours before.
            if place and (not k or places[k - 1] < place) and (x - large[place - 1]) * factor <= shared:
                found.append((large[place - 1], x - large[place - 1], shared))
            if place < len(large) and (k == last or places[k + 1] > place) and (large[place] - x) * factor <= shared:
                found.append((x, large[place] - x, shared))
        if len(large) == 1:
            classes[large[0]] = large
        for x in small:
            classes[x] = large
        if len(small) <= FEW:
            for x, place in zip(reversed(small), reversed(places)):
                large.insert(place, x)
        else:
            large += small
            large.sort()
    return found


def repetitive_texts(words: Words, n: int) -> np.ndarray:
    """The texts in which some run of n words occurs twice."""
    inside = within_text(words, n)
    owner = words.owner[: len(inside)][inside]
    grams = ngram_hashes(words.hash, n)[inside] ^ mix(owner.astype(np.uint64))
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    return np.unique(owner[order[1:][same]])


def find_runs(words: Words, least_words: int, least_periods: int) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of every run, by text, start and period."""
    # A run of n words with period q has n - q words in common with itself, q words on.
    least_common = -(-least_words * (least_periods - 1) // least_periods)
    texts = repetitive_texts(words, least_common)
    if not len(texts):
        return (np.zeros(0, np.int64),) * 4
    count = words.counts[texts]
    # Every text gets symbols of its own and one more at its end, so nothing is common to two texts.
    edge = np.cumsum(count + 1) - 1
    text = np.repeat(np.arange(len(texts)), count + 1)
    is_word = np.ones(len(text), dtype=bool)
    is_word[edge] = False
    keys = np.zeros(len(text), dtype=np.uint64)
    keys[is_word] = words.hash[spread(words.first[texts], count)]
    symbols = np.unique(keys ^ mix(text.astype(np.uint64)), return_inverse=True)[1] + 1
    symbols[edge] = symbols.max() + 1 + np.arange(len(texts))

    order, _ = suffix_array(symbols, int(symbols.max()).bit_length(), len(symbols))
    first, second = order[:-1], order[1:]
    near = np.flatnonzero(symbols[first] == symbols[second])
    first, second = first[near], second[near]
    common = common_prefixes(symbols, first, second)
    edges = np.flatnonzero(common >= least_common)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    found = neighbours_at_merges(first[edges].tolist(), second[edges].tolist(), common[edges].tolist(), least_periods - 1)
    start, period, common = np.array(found, dtype=np.int64).reshape(-1, 3).T
    # A run is found at each of its words but once at its first, where the word before breaks the period.
    whole = (start == 0) | (symbols[start - 1] != symbols[start + period - 1])
    whole &= period + common >= least_words
    start, period, common = start[whole], period[whole], common[whole]
    order = np.lexsort((period, start))
    start, period, common = start[order], period[order], common[order]
    owner = text[start]
    return texts[owner], start - (edge - count)[owner], common + period, period


def collapse(column: pa.Array, words: Words, dropped: np.ndarray) -> pa.Array:
    """The texts' words that are not dropped, joined by single spaces."""
    data, offsets = text_bytes(column)
    data = np.append(data, np.uint8(0x20))
    kept = np.flatnonzero(~dropped)
    owner = words.owner[kept]
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[words.start[kept]] += 1
    edges[words.stop[kept]] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    gaps = words.stop[kept[:-1]][owner[:-1] == owner[1:]]
    data[gaps] = 0x20
    taken[gaps] = True
    before = np.concatenate([[0], np.cumsum(taken)])[offsets]
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(before), pa.py_buffer(data[taken]))


def collapse_repetitions(docs: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Documents with their periodic runs, and their text with one period of each run left.

    Words are what white space separates. A run is a stretch of words that
    repeats its first `period` words to its end (the last time perhaps in part),
    for no shorter period, and that no neighbouring word continues. Runs with
    least_words words and least_periods periods count. A word goes if some run
    holds it after that run's first period.

    In each text that holds a long enough string twice, suffixes are united into
    classes by the words they have in common, most first. Two places that become
    neighbours in a class, and are no farther apart than what they have in
    common, begin a run. All runs are found, and a text's task needs memory for
    that text only.

    Returns doc_id, n_words, runs (start, length and period in words, by start,
    then period) and collapsed, the remaining words with single spaces. A null
    text has no words and collapses to an empty text. Rows are judged one by
    one, so repeated rows and null ids are fine; an empty table gives no rows;
    other columns are ignored.
    """

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            column = rows.column("text")
            words = find_words(column, lower=False)
            text, start, length, period = find_runs(words, least_words, least_periods)
            change = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(change, words.first[text] + start + period, 1)
            np.add.at(change, words.first[text] + start + length, -1)
            collapsed = collapse(column, words, np.cumsum(change[:-1]) > 0)
            runs = pa.StructArray.from_arrays([start, length, period], names=["start", "length", "period"])
            before = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), words.counts, pa.ListArray.from_arrays(before, runs), collapsed.cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collapse_batches, RESULT)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The run with most periods of each document, and SHA-256 sums of all its runs and of its collapsed text."""
    ranked = F.transform(
        "runs", lambda x: F.struct(x["length"] / x["period"], -x["start"], -x["period"], x["length"].alias("length"))
    )
    found = collapsed.withColumn("most", F.array_max(ranked))
    start, period, length = -F.col("most.col2"), -F.col("most.col3"), F.col("most.length")
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(F.lit(1000) * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
