"""Near-duplicate passages inside documents that differ otherwise, found by compact windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyflow.llm.components import connected_components
from supplyflow.llm.compressed import compress_texts, decompressed
from supplyflow.llm.packed import Fields, deal, packed_schema, packed_table, run_ids, starts, unpack
from supplyflow.llm.shared_keys import KEY_BYTES, shared_keys
from supplyflow.llm.words import Words, chunks, find_words, mix, ngram_hashes, within_text
from supplyflow.sources.tables import table_path

HASHES = 8
#: Hash functions that must agree before two passages are compared. Windows with 80 % of their union in common
#: agree in at least 3 of 8 with a chance of 0.9988; those that are less alike are sorted out by comparing them.
ENOUGH = 3
#: Hash functions, numbered in a circle, whose signatures make one key. Windows with 80 % of their union in common
#: agree in one of these groups with a chance of 0.986, those with 30 % in common with one of 0.25.
GROUPS = [(k, (k + one) % HASHES, (k + 7) % HASHES) for one in (4, 5) for k in range(HASHES)]
#: Longer groups, in which few but alike passages meet: passages around one common phrase may share all of a short
#: one. Equal windows agree in the longest.
GROUPS += [(k, (k + 1) % HASHES, (k + 2) % HASHES, (k + 4) % HASHES) for k in range(HASHES)] + [tuple(range(HASHES))]
SHINGLE = 5
#: Half a key's hash is sent: passages that share it by chance are compared in vain.
KEYS: Fields = {"passage": "i8", "key": "u4"}
FIRSTS: Fields = {"a": "i8", "b": "i8", "crowded": "?"}
RARE: Fields = {**KEYS, "own_class": "i8"}
#: Pairs of passages listed together.
PAIRS = 1 << 21
LINKS = "a long, b long, node long, low long, high long"
KEY_MASK = np.uint64((1 << 8 * KEY_BYTES) - 1)


def window_minima(hashes: np.ndarray, span: int, start: np.ndarray) -> np.ndarray:
    """The smallest of the `span` hashes from each start on."""
    padded = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(hashes)] = hashes
    blocks = padded.reshape(-1, span)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[start], after[start + span - 1])


def ranked(grams: np.ndarray, k: int) -> np.ndarray:
    """Hashes of word runs under hash function k."""
    return mix(grams + np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64)))


def compact_windows(words: Words, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each hash function the text, first start, last start and signature of its compact windows.

    Under one hash function, a text's word runs form a Cartesian tree: the run
    with the smallest hash is the root and parts the text in two. A node whose
    subtree spans `length` words is the minimum of all windows of that length
    in a stretch of starts, its compact window. Windows of one stretch share
    their signature, so there are few signatures.
    """
    grams, inside = ngram_hashes(words.hash, SHINGLE), within_text(words, length)
    span = length - SHINGLE + 1
    start = np.flatnonzero(inside)
    if not len(start):
        return
    owner = words.owner[start]
    for k in range(HASHES):
        lowest = window_minima(ranked(grams, k), span, start)
        first = np.flatnonzero(starts(lowest, owner))
        last = np.append(first[1:], len(start)) - 1
        yield owner[first], start[first], start[last], lowest[first] & KEY_MASK


def group_keys(grams: np.ndarray, known: list[np.ndarray], span: int) -> tuple[np.ndarray, np.ndarray]:
    """Passages (by index) and their keys, one for each of the GROUPS and each change of its signatures.

    grams holds the word runs of all passages in a row. known tells for each window, bit by bit, which hash functions' signatures
    occur elsewhere; only these make keys.
    """
    number = np.repeat(np.arange(len(known)), [len(x) for x in known])
    # A passage has span - 1 more runs than windows.
    start, bits = np.arange(len(number)) + number * (span - 1), np.concatenate(known)
    signed = [window_minima(ranked(grams, k), span, start) for k in range(HASHES)]
    owners, keys = [], []
    for k, group in enumerate(GROUPS):
        key, mask = np.full(len(number), k, dtype=np.uint64), np.uint8(sum(1 << x for x in group))
        for x in group:
            key = mix(signed[x] + key)
        kept = np.flatnonzero((bits & mask == mask) & starts(key, number))
        owners.append(number[kept])
        keys.append(key[kept])
    owner, key = np.concatenate(owners), np.concatenate(keys)
    order = np.lexsort((key, owner))
    once = order[starts(owner[order], key[order])]
    return owner[once], key[once]


def rare_runs(grams: np.ndarray, counts: np.ndarray, span: int, percent: int) -> np.ndarray:
    """Marks the runs of which a passage must have one to hold a window that is alike one of these.

    counts tells how many passages have each run, 0 if no other has. Of the
    `span` runs in a window, alike ones share percent, so they share one of the
    rarest others and one more, if all passages order runs alike.
    """
    if len(grams) < span:
        return np.zeros(len(grams), dtype=bool)
    rank = np.empty(len(grams), dtype=np.int64)
    rank[np.lexsort((grams, counts))] = np.arange(len(grams))
    others = span + -percent * span // 100
    windows = np.lib.stride_tricks.sliding_window_view(rank, span)
    parts = [np.partition(windows[k : k + (1 << 14)], others, axis=1)[:, others] for k in range(0, len(windows), 1 << 14)]
    limits = np.pad(np.concatenate(parts), span - 1, constant_values=-1)
    return (counts > 0) & (rank <= np.lib.stride_tricks.sliding_window_view(limits, span).max(axis=1))


def key_groups(rows: dict[str, np.ndarray], *order: str) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by key and order, each once, and of every key its first row, number of rows and a hash of its passages."""
    by = np.lexsort([rows[x] for x in (*reversed(order), "key")])
    rows = {name: x[by] for name, x in rows.items()}
    once = starts(rows["key"], rows["passage"])
    rows = {name: x[once] for name, x in rows.items()}
    first = np.flatnonzero(starts(rows["key"]))
    size = np.diff(np.append(first, len(rows["key"])))
    holders = np.add.reduceat(mix(rows["passage"].view(np.uint64)), first) if len(first) else first.astype(np.uint64)
    return rows, first, size, holders


def pairs_once(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Each pair (a, b) once, crowded if any of its rows is."""
    order = np.lexsort((~rows["crowded"], rows["a"], rows["b"]))
    once = order[starts(rows["b"][order], rows["a"][order])]
    return {name: x[once] for name, x in rows.items()}


def first_partners(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Passages (a) and the first (b) of those that share a key with them, each pair once.

    crowded tells whether one of a pair's keys has more holders than these two.
    Near copies that each lack some keys make a different group of every key, but
    most of these have the same few passages first.
    """
    rows, first, size, _ = key_groups(rows, "passage")
    found = {"a": rows["passage"], "b": np.repeat(rows["passage"][first], size), "crowded": np.repeat(size > 2, size)}
    # A first passage is listed with itself if others may be partners of each other.
    kept = (found["a"] != found["b"]) | found["crowded"]
    return pairs_once({name: x[kept] for name, x in found.items()})


def pairs_across(own_class: np.ndarray, first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (by index) in one group but different classes; a group's rows are sorted by class."""
    group = np.repeat(np.arange(len(first)), size)
    new = np.flatnonzero(starts(group, own_class))
    after = np.append(new[1:], len(group))[run_ids(starts(group, own_class))]
    n = (first + size)[group] - after
    row = 0
    ends = np.cumsum(n)
    while row < len(n):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] - n[row] + PAIRS, side="right")))
        some = n[row:stop]
        place = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
        yield np.repeat(np.arange(row, stop), some), np.repeat(after[row:stop], some) + place
        row = stop


def alike_ranges(one: np.ndarray, other: np.ndarray, span: int, percent: int) -> list[tuple[int, int]]:
    """Stretches of words covered by windows of `span` word runs of which the other passage has percent."""
    common = np.concatenate([[0], np.cumsum(np.isin(one, other))])
    good = np.flatnonzero(100 * (common[span:] - common[:-span]) >= percent * span)
    length = span + SHINGLE - 1
    parts = np.split(good, np.flatnonzero(np.diff(good) > length) + 1)
    return [(int(x[0]), int(x[-1]) + length) for x in parts if len(x)]


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The ranges (low, high) of each node, those that touch joined into one."""
    before = Window.partitionBy("node").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.col("low") > F.max("high").over(before), F.lit(True)).cast("int").alias("first")
    ranges = ranges.distinct().select("*", first)
    up_to_here = Window.partitionBy("node").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("number", F.sum("first").over(up_to_here))
    return ranges.groupBy("node", "number").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("number")


def near_duplicate_passages(docs: DataFrame, length: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least `length` words that occur again, alike or nearly so.

    Signatures of compact windows that only one text has are dropped. Where at
    least ENOUGH hash functions still have a signature for the same windows,
    these join into a passage. Passages are partners if all hash functions of one
    of the GROUPS agree for one window of each. All partners in a group are
    compared with the first of them. Where this leaves the partners of one first
    passage in several classes, those of different classes are compared if they share one of the
    rarest word runs of a window, without which they can't be alike (`rare_runs`).
    So thousands of copies, or of passages around a common phrase, give thousands
    of comparisons, not all pairs, and no link between classes is lost. Two are linked if each has a window of `length`
    words of which the other has at least percent of the runs of five words.
    Links form classes. Only words inside windows that are alike in another passage
    are returned; stretches of them that don't touch are rows of their own.

    Null texts and texts under `length` words have no passage. Equal texts are
    worked on once; repeated rows count as copies. Null ids are returned as
    such. An empty table gives no rows; other columns are ignored.

    Returns doc_id, start and stop (words of the document) and passage_class.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where("text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("id"), F.col("text").cast("string")
    )

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
        seen: dict[int, int] = {}
        for rows in chunks(batches, "text"):
            found = [(owner, key) for owner, _, _, key in compact_windows(find_words(rows.column("text")), length)]
            if not found:
                continue
            owner, key = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(rows.num_rows + 1))
            for k, own in enumerate(rows.column("id").to_pylist()):
                # Two copies show that a text occurs again; a task sends no more of them.
                if edges[k + 1] > edges[k] and seen.get(own, 0) < 2:
                    seen[own] = seen.get(own, 0) + 1
                    keys = np.unique(key[order[edges[k] : edges[k + 1]]])
                    yield own, len(keys), keys

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in decompressed(batches):
            words = find_words(rows.column("text"))
            shared = [np.frombuffer(x, np.uint64) for x in rows.column("keys").to_pylist()]
            owner = np.repeat(np.arange(len(shared)), [len(x) for x in shared])
            known = np.unique(mix(np.concatenate(shared)) + mix(owner.astype(np.uint64)))
            hits, windows = np.zeros(len(words.hash) + 1, dtype=np.int64), []
            for text, first, last, key in compact_windows(words, length):
                again = np.isin(mix(key) + mix(text.astype(np.uint64)), known)
                np.add.at(hits, first[again], 1)
                np.add.at(hits, last[again] + 1, -1)
                windows.append((first, key, again))
            if not windows:
                continue
            good = np.flatnonzero(np.cumsum(hits) >= ENOUGH)
            if not len(good):
                continue
            text = np.searchsorted(words.first, good, side="right") - 1
            new = np.ones(len(good), dtype=bool)
            new[1:] = (good[1:] != good[:-1] + 1) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            start, last, text = good[first], good[np.append(first[1:], len(good)) - 1], text[first]
            runs = ngram_hashes(words.hash, SHINGLE)
            # The lower halves are enough to compare two passages; signatures need both.
            grams, upper = runs.astype(np.uint32), (runs >> np.uint64(32)).astype(np.uint32)
            elsewhere = np.zeros(len(good), dtype=np.uint8)
            for k, (begin, _, again) in enumerate(windows):
                elsewhere |= again[np.searchsorted(begin, good, side="right") - 1].astype(np.uint8) << np.uint8(k)
            edges = np.append(first, len(good))
            ids = rows.column("id").to_numpy()[text]
            begin = start - words.first[text]
            passage = mix(mix(ids.view(np.uint64)) + begin.astype(np.uint64)).view(np.int64)
            stop = last + length
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(passage),
                    pa.array(ids),
                    pa.array(begin),
                    pa.array(begin + stop - start),
                    pa.array([grams[a : b - SHINGLE + 1].tobytes() for a, b in zip(start, stop)], pa.binary()),
                    pa.array([upper[a : b - SHINGLE + 1].tobytes() for a, b in zip(start, stop)], pa.binary()),
                    pa.array([elsewhere[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                ],
                names=["passage", "id", "start", "stop", "grams", "upper", "known"],
            )

    def spread_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "grams"):
            lower, upper = (np.frombuffer(b"".join(rows.column(x).to_pylist()), np.uint32) for x in ("grams", "upper"))
            known = [np.frombuffer(x, np.uint8) for x in rows.column("known").to_pylist()]
            grams = lower | upper.astype(np.uint64) << np.uint64(32)
            owner, key = group_keys(grams, known, length - SHINGLE + 1)
            yield from deal(KEYS, {"passage": rows.column("passage").to_numpy()[owner], "key": key}, key, partitions)

    def to_first(part: pa.Table) -> pa.Table:
        # The keys of two passages lie in many parts, which all find the same pair.
        found = first_partners(unpack(KEYS, part))
        return packed_table(FIRSTS, deal(FIRSTS, found, found["a"].view(np.uint64), partitions))

    def merge_firsts(part: pa.Table) -> pa.Table:
        return pa.table(pairs_once(unpack(FIRSTS, part)))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
        for rows in batches:
            for passage, grams in zip(rows.column("passage").to_pylist(), rows.column("grams").to_pylist()):
                keys = np.unique(np.frombuffer(grams, np.uint32)).astype(np.uint64)
                yield passage, len(keys), keys

    def spread_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = []
            for grams, keys, counts in zip(*(rows.column(x).to_pylist() for x in ("grams", "keys", "counts"))):
                grams, keys = np.frombuffer(grams, np.uint32), np.frombuffer(keys, np.uint64).astype(np.uint32)
                at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                count = np.where(keys[at] == grams, np.frombuffer(counts, np.uint32)[at], 0)
                found.append(np.unique(grams[rare_runs(grams, count, length - SHINGLE + 1, percent)]))
            if found:
                n, key = [len(x) for x in found], np.concatenate(found)
                values = {x: np.repeat(rows.column(x).to_numpy(), n) for x in ("passage", "own_class")}
                yield from deal(RARE, {**values, "key": key}, key, partitions)

    def to_others(part: pa.Table) -> pa.Table:
        rows, first, size, holders = key_groups(unpack(RARE, part), "own_class", "passage")
        listed = np.unique(holders, return_index=True)[1]
        chosen = np.zeros(len(first), dtype=bool)
        chosen[listed] = True
        kept = np.repeat(chosen, size)
        passage, size = rows["passage"][kept], size[chosen]
        found = [np.zeros((0, 2), dtype=np.int64)]
        for one, other in pairs_across(rows["own_class"][kept], np.cumsum(size) - size, size):
            a, b = passage[one], passage[other]
            pairs = np.column_stack([np.minimum(a, b), np.maximum(a, b)])[np.lexsort((np.maximum(a, b), np.minimum(a, b)))]
            found.append(pairs[starts(pairs[:, 0], pairs[:, 1])])
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            alike = []
            columns = [rows.column(x).to_pylist() for x in ("a", "b", "grams", "other_grams")]
            for a, b, one, other in zip(*columns):
                one, other = np.frombuffer(one, np.uint32), np.frombuffer(other, np.uint32)
                here = alike_ranges(one, other, length - SHINGLE + 1, percent)
                there = here and alike_ranges(other, one, length - SHINGLE + 1, percent)
                if there:
                    alike += [(a, b, a, *x) for x in here] + [(a, b, b, *x) for x in there]
            columns = np.array(alike, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["a", "b", "node", "low", "high"])

    def link(pairs: DataFrame, found: DataFrame) -> DataFrame:
        place = F.struct("id", "start", "stop")
        sides = pairs.join(found.select(F.col("passage").alias("a"), "grams", place.alias("one")), "a")
        other = found.select(F.col("passage").alias("b"), F.col("grams").alias("other_grams"), place.alias("other"))
        # Neighbours in one text may overlap, which makes them alike without a second place.
        apart = "one.id != other.id or one.start >= other.stop or other.start >= one.stop"
        sides = sides.join(other, "b").where(apart)
        return sides.select("a", "b", "grams", "other_grams").mapInArrow(verify, LINKS).checkpoint()

    shared = shared_keys(texts.select("id", "text"), signatures, count_repeats=True).select("owner", "keys")
    members = compress_texts(texts.select("id", "text")).groupBy("id").agg(F.first(F.struct("text", "size")).alias("text"))
    found = members.join(shared, F.col("id") == F.col("owner")).select("id", "text.*", "keys")
    schema = "passage long, id long, start long, stop long, grams binary, upper binary, known binary"
    found = found.mapInArrow(find, schema).checkpoint()
    keyed = found.select("passage", "grams", "upper", "known").mapInArrow(spread_keys, packed_schema(KEYS))
    firsts = keyed.groupBy("part").applyInArrow(to_first, packed_schema(FIRSTS))
    firsts = firsts.groupBy("part").applyInArrow(merge_firsts, "a long, b long, crowded boolean").checkpoint()
    links = link(firsts.where("a != b").select("a", "b"), found)
    # Those that the first has not joined into one class may still be partners of each other.
    classes = connected_components(links.select("a", "b"))
    members = firsts.where("crowded").join(classes, F.col("a") == F.col("node"), "left")
    members = members.select("a", "b", F.coalesce("component", "a").alias("own_class"))
    apart = members.groupBy("b").agg(F.min("own_class").alias("lowest"), F.max("own_class").alias("highest"))
    several = members.join(apart.where("lowest < highest"), "b", "left_semi")
    several = several.select(F.col("a").alias("passage"), "own_class").distinct()
    several = found.select("passage", "id", "start", "stop", "grams").join(several, "passage").checkpoint()
    counted = shared_keys(several.select("passage", "grams"), runs).select(F.col("owner").alias("passage"), "keys", "counts")
    rare = several.join(counted, "passage").mapInArrow(spread_rare, packed_schema(RARE))
    others = rare.groupBy("part").applyInArrow(to_others, "a long, b long").distinct()
    across = link(others, several)
    links = links.union(across)
    components = connected_components(classes.select("node", "component").union(across.select("a", "b")).toDF("a", "b"))

    spans = merged_ranges(links.select("node", "low", "high"))
    classes = found.select("passage", "id", "start", "stop").join(components, F.col("passage") == F.col("node"), "left")
    classes = classes.select("passage", "id", "start", "stop", F.coalesce("component", "passage").alias("passage_class"))
    rows = docs.where("text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("id")
    )
    copied = rows.groupBy("id").agg(F.count("*").alias("copies"))
    classes = classes.join(copied, "id")
    # Passages of texts that occur again as a whole count in full.
    whole = classes.where("copies > 1").select("id", "start", "stop", "passage_class")
    parts = classes.where("copies = 1").join(spans, F.col("passage") == F.col("node"))
    parts = parts.select("id", F.col("start") + F.col("low"), F.col("start") + F.col("high"), "passage_class")
    classes = whole.union(parts)
    return rows.join(classes, "id").select("doc_id", "start", "stop", "passage_class")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur in several places of the corpus, for all documents."""
    return near_duplicate_passages(spark.read.parquet(table_path(data_dir, "documents")))
