"""Which 64-bit keys do several owners hold? One exchange of packed arrays answers it for a whole corpus.

An owner (a document, say) holds keys (its word n-grams). Most keys of a corpus
have one owner only and say nothing about likeness. `shared_keys` deals all keys
out by value, drops those with one owner, and brings the rest back to the owners.
Keys travel packed by the thousand, not as rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplyflow.llm.words import mix

KeyReader = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, int, np.ndarray]]]

PACKED = "part int, owner binary, size binary, run binary, keys binary, counts binary"

#: Keys packed together before they are dealt out.
BATCH_KEYS = 500_000

#: Bytes of a key that are sent and compared.
KEY_BYTES = 5

#: A part is searched in so many shares of its keys, which bounds a task's memory.
SHARES = 4

#: Parts that keys are dealt into for each shuffle partition; a task holds one part at a time.
PARTS_PER_PARTITION = 1


def _deal(owner, size, key, count, by, parts: int) -> Iterator[pa.RecordBatch]:
    """Packed rows, one for each part that the values of `by` fall into; keys of an owner stay together."""
    part = (mix(by) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    owner, size, key, count, part = owner[order], size[order], key[order], count[order], part[order]
    new = np.ones(len(part), dtype=bool)
    new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    run = np.diff(np.append(first, len(part))).astype(np.int32)
    edges = np.searchsorted(part, np.arange(parts + 1))
    runs = np.searchsorted(first, edges)
    rows = [
        (
            p,
            owner[first[a:b]].tobytes(),
            size[first[a:b]].tobytes(),
            run[a:b].tobytes(),
            key[c:d].view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes(),
            count[c:d].tobytes(),
        )
        for p, (a, b, c, d) in enumerate(zip(runs, runs[1:], edges, edges[1:]))
        if d > c
    ]
    kinds = (pa.int32(), *(pa.binary(),) * 5)
    names = ["part", "owner", "size", "run", "keys", "counts"]
    for k in range(0, len(rows), 64):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[k : k + 64]), kinds)], names=names)


def _unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
    """owner, size, key and count of every key in the packed rows."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)

    run = joined("run", np.int32)
    narrow = joined("keys", np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(narrow), 8), dtype=np.uint8)
    keys[:, :KEY_BYTES] = narrow
    return (
        np.repeat(joined("owner", np.int64), run),
        np.repeat(joined("size", np.int32), run),
        keys.view(np.uint64).ravel(),
        joined("counts", np.uint32),
    )


def shared_keys(
    rows: DataFrame, keys_of: KeyReader, least_share: float = 0.0, count_repeats: bool = False
) -> DataFrame:
    """The keys that each owner has in common with any other owner.

    keys_of reads the rows of a task and yields owners with their size and
    keys; an owner may come up several times. Returns owner, size, keys (binary:
    unsigned 64-bit integers in ascending order) and counts (binary: for each
    key an unsigned 32-bit number that grows with the number of owners), for
    owners that share at least one key and least_share * size keys. With
    count_repeats, a key that one owner gives twice counts as shared. Keys come
    back with their lowest 40 bits: two sets of a thousand keys each then seem
    to share one that they don't with a chance of 1e-6.
    """
    homes = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = PARTS_PER_PARTITION * homes

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            n = [len(keys) for _, _, keys in waiting]
            owner = np.repeat(np.array([owner for owner, _, _ in waiting], dtype=np.int64), n)
            size = np.repeat(np.array([size for _, size, _ in waiting], dtype=np.int32), n)
            key = np.concatenate([keys for _, _, keys in waiting])
            sent = key & np.uint64((1 << 8 * KEY_BYTES) - 1)
            # All 64 bits choose the part, so keys that are compared agree in more bits than are sent.
            yield from _deal(owner, size, sent, np.ones(len(key), np.uint32), key, parts)

        held = 0
        for found in keys_of(batches):
            waiting.append(found)
            held += len(found[2])
            if held >= BATCH_KEYS:
                yield from flush()
                waiting, held = [], 0
        if held:
            yield from flush()

    def common(part: pa.Table) -> pa.Table:
        found = []
        for share in range(SHARES):
            own = []
            for k in range(part.num_rows):
                owner, size, key, _ = _unpack(part.slice(k, 1))
                chosen = key % np.uint64(SHARES) == share
                own.append((owner[chosen], size[chosen], key[chosen]))
            owner, size, key = (np.concatenate(x) for x in zip(*own))
            if not len(key):
                continue
            order = np.argsort(key)
            by_key, by_owner = key[order], owner[order]
            same = by_key[1:] == by_key[:-1]
            first = np.flatnonzero(np.concatenate([[True], ~same]))
            n = np.diff(np.append(first, len(key)))
            if count_repeats:
                several = n > 1
            else:
                several = np.add.reduceat(np.append(False, same & (by_owner[1:] != by_owner[:-1])), first) > 0
            kept = np.repeat(several, n)
            count = np.repeat(n, n)[kept].astype(np.uint32)
            order = order[kept]
            found.append((owner[order], size[order], key[order], count))
        owner, size, key, count = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(owner, kind="stable")
        found = list(_deal(owner[order], size[order], key[order], count[order], owner[order].view(np.uint64), homes))
        return pa.Table.from_batches(found, pa.schema(_SCHEMA))

    def gather(part: pa.Table) -> pa.Table:
        owner, size, key, count = _unpack(part)
        order = np.lexsort((key, owner))
        owner, size, key, count = owner[order], size[order], key[order], count[order]
        once = np.concatenate([[True], (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])])
        owner, size, key, count = owner[once], size[once], key[once], count[once]
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        stop = np.append(first[1:], len(owner))
        kept = stop - first >= least_share * size[first] - 1e-6
        first, stop = first[kept], stop[kept]
        return pa.table(
            {
                "owner": owner[first],
                "size": size[first].astype(np.int64),
                "keys": pa.array([key[a:b].tobytes() for a, b in zip(first, stop)], pa.binary()),
                "counts": pa.array([count[a:b].tobytes() for a, b in zip(first, stop)], pa.binary()),
            }
        )

    back = rows.mapInArrow(deal, PACKED).groupBy("part").applyInArrow(common, PACKED)
    return back.groupBy("part").applyInArrow(gather, "owner long, size long, keys binary, counts binary")


_SCHEMA = [("part", pa.int32()), *((name, pa.binary()) for name in ("owner", "size", "run", "keys", "counts"))]

