"""Words, word hashes and word n-grams of Arrow text columns, computed on whole columns at once.

A column's texts are handled as one run of UTF-8 bytes. A word's hash depends on
its bytes alone, so equal words have equal hashes in every task. Hashes have 64
bits: two different words or n-grams share one with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words that white space separates: all but space and 0x09 to 0x0D.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of letters and digits: ASCII ones and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("A") : ord("Z") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` gets the hash of any span of the bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, stop); equal spans have equal hashes wherever they lie."""
    value = (sums[stop] - sums[start]) * powers(len(sums))[1][start]
    return mix(value + (stop - start).astype(np.uint64) * _STEP)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; null counts as empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=width)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have at most limit bytes together, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """Words of several texts: byte spans, hashes, and the number of words before each text."""

    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(column: pa.Array, is_word: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """All words of the texts; A to Z count as a to z unless lower is false."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    starts = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    both = edges[inside[edges] & inside[edges + 1]]
    starts[both] = True
    stops[both] = True
    start, stop = np.flatnonzero(starts), np.flatnonzero(stops)
    sums = prefix_hashes(LOWER[data] if lower else data)
    return Words(start, stop, span_hashes(sums, start, stop), np.searchsorted(start, offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n neighbours, including runs that cross from one text to the next."""
    size = max(0, len(hashes) - n + 1)
    value = hashes[:size].copy()
    for k in range(1, n):
        value = value * _STEP + hashes[k : k + size]
    return mix(value)


def within_text(words: Words, n: int) -> np.ndarray:
    """For each run of n neighbouring words, whether one text holds all of it."""
    owner = words.owner
    size = max(0, len(owner) - n + 1)
    return owner[:size] == owner[n - 1 : n - 1 + size]
