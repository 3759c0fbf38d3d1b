"""Removal of byte strings that a corpus has seen before, exact to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyflow.llm.compressed import compress_texts, decompressed
from supplyflow.llm.packed import Fields, deal, packed_schema, packed_table, run_ids, starts, unpack
from supplyflow.llm.suffixes import suffix_array
from supplyflow.llm.tokens import spread
from supplyflow.llm.words import chunks, mix, prefix_hashes, span_hashes, text_bytes
from supplyflow.sources.tables import table_path

#: Bytes of the string that an anchor is chosen by.
ANCHOR = 32

#: Anchors packed together before they are dealt out.
BATCH_ANCHORS = 250_000

#: Window starts looked at together; the low bits of a choice hold the place.
PLACE_BITS = 22

#: A stretch: windows that start at start .. start + span of a document and share an anchor.
STRETCH: Fields = {"doc": "i8", "tie": "u4", "start": "u4", "span": "u1"}
#: Half an anchor's hash is sent: strings that share it by chance are compared in vain, but never taken for equal.
SEEN: Fields = {**STRETCH, "anchor": "u4", "content": "u8", "settled": "u1"}
FOUND: Fields = {**STRETCH, "anchor": "u4", "open": "u1"}
OPENED: Fields = {**STRETCH, "anchor": "u4"}

#: Bytes of stretches that are sorted as suffixes at once; all those of one anchor stay together.
SORTED_BYTES = 1 << 20

#: Stretches compared at once; all those of one anchor stay together.
COMPARED = 1 << 18


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """All windows of length bytes within texts, in stretches that share an anchor.

    A window's anchor is the string of ANCHOR bytes in it with the smallest
    hash. Equal windows have equal anchors at equal places, wherever they stand,
    so each repeated window can be found among the stretches of one anchor.
    """
    choices = length - ANCHOR + 1
    found = []
    for low in range(0, max(0, len(data) - length + 1), (1 << PLACE_BITS) - length):
        part = data[low : low + (1 << PLACE_BITS)]
        sums = prefix_hashes(part)
        place = np.arange(len(part) - ANCHOR + 1)
        hashes = span_hashes(sums, place, place + ANCHOR)
        ranked = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | place.astype(np.uint64)
        # The smallest of `choices` neighbours, from minima to both sides of block borders.
        blocks = np.full(-(-len(ranked) // choices) * choices, np.iinfo(np.uint64).max, dtype=np.uint64)
        blocks[: len(ranked)] = ranked
        blocks = blocks.reshape(-1, choices)
        after = np.minimum.accumulate(blocks, axis=1).ravel()
        before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        start = np.arange(min(len(part) - length + 1, (1 << PLACE_BITS) - length))
        anchor = np.minimum(before[start], after[start + choices - 1]) & np.uint64((1 << PLACE_BITS) - 1)
        text = np.searchsorted(offsets, start + low, side="right") - 1
        whole = start + low + length <= offsets[text + 1]
        start, anchor, text = start[whole], anchor[whole].astype(np.int64), text[whole]
        new = np.flatnonzero(starts(anchor, text))
        last = np.append(new[1:], len(start))[: len(new)] - 1
        first = start[new]
        found.append(
            {
                "text": text[new],
                "start": first + low - offsets[text[new]],
                "span": start[last] - first,
                "anchor": hashes[anchor[new]],
                "content": span_hashes(sums, first, start[last] + length),
            }
        )
    names = ("text", "start", "span", "anchor", "content")
    if not found:
        return {name: np.zeros(0, np.uint64 if name in ("anchor", "content") else np.int64) for name in names}
    return {name: np.concatenate([x[name] for x in found]) for name in names}


def settle(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches repeat an earlier one entirely, and the first of each content (by index)."""
    order = np.lexsort((rows["start"], rows["tie"], rows["doc"], rows["content"], rows["anchor"]))
    new = starts(rows["anchor"][order], rows["content"][order])
    first = order[np.flatnonzero(new)]
    origin = first[run_ids(new)]
    later = np.zeros(len(order), dtype=bool)
    later[order] = np.logical_or.reduce([rows[k][order] != rows[k][origin] for k in ("doc", "tie", "start")])
    return later, first


def common_prefixes(bwt: np.ndarray, length: int) -> np.ndarray:
    """Marks the sorted suffixes that share fewer than length symbols with their predecessor.

    Works on the Burrows-Wheeler transform alone: extending all intervals of
    equal prefixes by one symbol to the left gives the intervals of the next
    longer prefix. Prefix lengths are taken in ascending order up to length; a
    suffix is settled at the first one that parts it from its predecessor.
    """
    order = np.argsort(bwt.astype(np.int16), kind="stable").astype(np.int32)
    apart = starts(bwt[order])
    open_ = np.flatnonzero(~apart)
    own, previous = order[open_], order[open_ - 1]
    for _ in range(length - 1):
        interval = np.cumsum(apart, dtype=np.int32)
        joined = interval[own] == interval[previous]
        if joined.all():
            break
        apart[open_[~joined]] = True
        open_, own, previous = open_[joined], own[joined], previous[joined]
    return apart


def repeated_windows(rows: dict[str, np.ndarray], texts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Stretches of the given ones' windows that also start earlier; texts holds their bytes in a row."""
    size = rows["span"].astype(np.int64) + length
    symbols = np.zeros(len(texts) + len(size), dtype=np.int64)
    begin = np.cumsum(size + 1) - size - 1
    symbols[spread(begin, size)] = texts.astype(np.int64) + 1
    order, _ = suffix_array(symbols, 9, length)
    apart = common_prefixes(symbols[order - 1], length)
    group = run_ids(apart)
    owner = np.searchsorted(begin, order, side="right") - 1
    place = order - begin[owner]
    window = place <= rows["span"][owner]
    group, owner, place = group[window], owner[window], place[window]
    doc, tie, start = rows["doc"][owner], rows["tie"][owner], rows["start"][owner] + place
    by = np.lexsort((start, tie, doc, group))
    origin = by[np.flatnonzero(starts(group[by]))][run_ids(starts(group[by]))]
    later = by[(doc[by] != doc[origin]) | (tie[by] != tie[origin]) | (start[by] != start[origin])]
    later = later[np.lexsort((place[later], owner[later]))]
    new = np.ones(len(later), dtype=bool)
    new[1:] = (owner[later][1:] != owner[later][:-1]) | (place[later][1:] != place[later][:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(later))[: len(first)] - 1
    head = later[first]
    return {"doc": doc[head], "tie": tie[head], "start": start[head], "span": place[later[last]] - place[head]}


def by_anchor(anchor: np.ndarray, size: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Rows (by index) in groups of about limit size, those of one anchor in one group."""
    order = np.argsort(anchor, kind="stable")
    if not len(order):
        return
    first = np.flatnonzero(starts(anchor[order]))
    before = (np.cumsum(size[order]) - size[order])[first] // limit
    yield from np.split(order, first[np.flatnonzero(np.diff(before)) + 1])


def _tie(column: pa.Array) -> np.ndarray:
    """A number by which texts with the same doc_id are told apart."""
    data, offsets = text_bytes(column)
    return (span_hashes(prefix_hashes(data), offsets[:-1], offsets[1:]) >> np.uint64(32)).astype(np.uint32)


def covered(start: np.ndarray, span: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes under all windows of the stretches, as spans (starts, stops) that do not touch."""
    order = np.argsort(start, kind="stable")
    start = start[order].astype(np.int64)
    stop = np.maximum.accumulate(start + span[order] + length)
    new = np.ones(len(start), dtype=bool)
    new[1:] = start[1:] > stop[:-1]
    first = np.flatnonzero(new)
    return start[first], stop[np.append(first[1:], len(start))[: len(first)] - 1]


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Every document without the strings of length bytes that occur earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one. Overlapping occurrences count, strings never cross documents, and
    all of them are judged on the given texts, not on what is left.

    Windows of length bytes are grouped by a string chosen from their content
    (`stretches`), and only places whose string occurs again are looked at.
    Whole stretches that are equal are settled by their hashes. The remaining
    ones are sorted as suffixes, and prefix lengths derived from their
    Burrows-Wheeler transform tell which windows are equal (`common_prefixes`).
    Copies within a task's rows are settled before the shuffle, so a string that
    a third of all documents hold does not gather in one place.

    Null counts as an empty text. A null doc_id counts as the smallest. Repeated
    rows are one document and all get its result; different texts under one
    doc_id stay apart, in an order fixed by their content. An empty table gives
    no rows.

    Returns doc_id, n_bytes, spans (removed bytes as start and stop, in order,
    apart), kept (the remaining bytes) and others (the input's other columns).
    With whole_characters, kept is valid UTF-8: what is left of a character that
    a cut has split goes too.
    """
    homes = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    smallest = np.iinfo(np.int64).min
    others = [F.col(x) for x in docs.columns if x not in ("doc_id", "text")]
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(smallest)).alias("doc"),
        F.col("text").cast("string"),
        F.struct(*others or [F.lit(True)]).alias("others"),
    )

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict[str, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            rows = {k: np.concatenate([x[k] for x in waiting]) for k in waiting[0]}
            rows["settled"], _ = settle(rows)
            by = np.where(rows["settled"], mix(rows["doc"].view(np.uint64)) + rows["start"].astype(np.uint64), rows["anchor"])
            yield from deal(SEEN, rows, by, homes)

        for batch in chunks(batches, "text"):
            found = stretches(*text_bytes(batch.column("text")), length)
            text = found.pop("text")
            found["doc"] = batch.column("doc").to_numpy()[text]
            found["tie"] = _tie(batch.column("text"))[text]
            waiting.append(found)
            if sum(len(x["start"]) for x in waiting) >= BATCH_ANCHORS:
                yield from flush()
                waiting = []
        if waiting:
            yield from flush()

    def compare(part: pa.Table) -> pa.Table:
        rows = unpack(SEEN, part)
        done = rows["settled"] > 0
        known = {k: x[done] for k, x in rows.items()}
        rows = {k: x[~done] for k, x in rows.items()}
        known["open"] = np.zeros(len(known["doc"]), np.uint8)
        found = [known]
        for chosen in by_anchor(rows["anchor"], np.ones(len(rows["anchor"]), np.int64), COMPARED):
            some = {k: x[chosen] for k, x in rows.items()}
            later, first = settle(some)
            # First stretches of an anchor with several contents may still share windows.
            new = starts(some["anchor"][first])
            several = np.bincount(run_ids(new))[run_ids(new)] > 1
            some["open"] = np.zeros(len(later), dtype=np.uint8)
            some["open"][first[several]] = 1
            kept = later | (some["open"] > 0)
            found.append({k: x[kept] for k, x in some.items()})
        rows = {k: np.concatenate([x[k] for x in found]) for k in FOUND}
        # Only open stretches are dealt out by anchor again; zeros take no room.
        rows["anchor"][rows["open"] == 0] = 0
        return packed_table(FOUND, deal(FOUND, rows, rows["doc"].view(np.uint64), homes))

    def by_document(fields: Fields):
        def gather(part: pa.Table) -> pa.Table:
            rows = unpack(fields, part)
            order = np.lexsort((rows["start"], rows["tie"], rows["doc"]))
            rows = {k: x[order] for k, x in rows.items()}
            first = np.flatnonzero(starts(rows["doc"], rows["tie"]))
            edges = list(zip(first, np.append(first[1:], len(order))))
            columns = {"doc": rows["doc"][first], "tie": rows["tie"][first].astype(np.int64)}
            for name in (x for x in fields if x not in ("doc", "tie")):
                columns[name] = pa.array([rows[name][a:b].tobytes() for a, b in edges], pa.binary())
            return pa.table(columns)

        schema = ", ".join(["doc long", "tie long", *(f"{x} binary" for x in fields if x not in ("doc", "tie"))])
        return lambda table: table.groupBy("part").applyInArrow(gather, schema)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of open stretches, dealt out by anchor."""
        for batch in decompressed(batches):
            data, offsets = text_bytes(batch.column("text"))
            same = _tie(batch.column("text")) == batch.column("tie").to_numpy()
            found = []
            for k in np.flatnonzero(same):
                rows = {x: np.frombuffer(batch.column(x)[k].as_py(), FOUND[x]) for x in ("start", "span", "anchor", "open")}
                rows = {x: v[rows["open"] > 0] for x, v in rows.items()}
                rows["doc"] = np.full(len(rows["start"]), batch.column("doc")[k].as_py())
                rows["tie"] = np.full(len(rows["start"]), batch.column("tie")[k].as_py())
                rows["at"] = rows["start"] + offsets[k]
                found.append(rows)
            if not found:
                continue
            rows = {k: np.concatenate([x[k] for x in found]) for k in found[0]}
            part = (mix(rows["anchor"].astype(np.uint64)) % np.uint64(homes)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(homes + 1))
            full = np.flatnonzero(np.diff(edges))
            packed = {"part": pa.array(full, pa.int32())}
            groups = [order[edges[p] : edges[p + 1]] for p in full]
            for name, kind in OPENED.items():
                packed[name] = pa.array([rows[name][g].astype(kind).tobytes() for g in groups], pa.binary())
            size = rows["span"].astype(np.int64) + length
            texts = [pa.compress(data[spread(rows["at"][g].astype(np.int64), size[g])], "zstd", asbytes=True) for g in groups]
            packed["texts"] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_pydict(packed)

    def match(part: pa.Table) -> pa.Table:
        sizes = [int(np.frombuffer(x, np.uint8).sum(dtype=np.int64)) + length * len(x) for x in part.column("span").to_pylist()]
        packed = zip(part.column("texts").to_pylist(), sizes)
        texts = np.frombuffer(b"".join(pa.decompress(x, size, "zstd", asbytes=True) for x, size in packed), np.uint8)
        rows = unpack(OPENED, part)
        size = rows["span"].astype(np.int64) + length
        begin, found = np.cumsum(size) - size, [{k: np.zeros(0, kind) for k, kind in STRETCH.items()}]
        for chosen in by_anchor(rows["anchor"], size, SORTED_BYTES):
            some = {k: x[chosen] for k, x in rows.items()}
            found.append(repeated_windows(some, texts[spread(begin[chosen], size[chosen])], length))
        rows = {k: np.concatenate([x[k] for x in found]) for k in STRETCH}
        return packed_table(STRETCH, deal(STRETCH, rows, rows["doc"].view(np.uint64), homes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in decompressed(batches):
            data, offsets = text_bytes(batch.column("text"))
            tie = _tie(batch.column("text"))
            spans, kept = [], []
            for k in range(batch.num_rows):
                start, span = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint8)]
                for found in batch.column("found")[k].as_py() or ():
                    if found["tie"] == tie[k]:
                        whole = slice(None) if found["open"] is None else np.frombuffer(found["open"], np.uint8) == 0
                        start.append(np.frombuffer(found["start"], np.uint32)[whole])
                        span.append(np.frombuffer(found["span"], np.uint8)[whole])
                begins, ends = covered(np.concatenate(start), np.concatenate(span), length)
                spans.append([{"start": a, "stop": b} for a, b in zip(begins.tolist(), ends.tolist())])
                text, edges = data[offsets[k] : offsets[k + 1]], [0, *np.column_stack([begins, ends]).ravel().tolist(), None]
                pieces = [text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])]
                if whole_characters and len(pieces) > 1:
                    pieces = [x.decode(errors="ignore").encode() for x in pieces]
                kept.append(b"".join(pieces))
            ids = pa.array([None if x == smallest else x for x in batch.column("doc").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(offsets)), pa.array(spans, pair), pa.array(kept, pa.binary()), batch.column("others")],
                names=["doc_id", "n_bytes", "spans", "kept", "others"],
            )

    compared = docs.select("doc", "text").mapInArrow(look, packed_schema(SEEN)).groupBy("part").applyInArrow(compare, packed_schema(FOUND))
    first = by_document(FOUND)(compared)
    texts = compress_texts(docs)
    opened = texts.join(first, "doc").mapInArrow(cut_out, f"{packed_schema(OPENED)}, texts binary")
    second = by_document(STRETCH)(opened.groupBy("part").applyInArrow(match, packed_schema(STRETCH)))
    columns = ["tie", "start", "span"]
    both = first.select("doc", *columns, "open").union(second.select("doc", *columns, F.lit(None).cast("binary")))
    found = both.groupBy("doc").agg(F.collect_list(F.struct(*columns, "open")).alias("found"))
    schema = StructType.fromDDL("doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
    schema = StructType([*schema, docs.schema["others"]])
    return texts.join(found, "doc", "left").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier in the corpus."""
    found = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
