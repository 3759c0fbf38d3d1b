"""Suffix arrays over integer sequences, sorted as deep as a search needs."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, bits: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first depth symbols at least.

    Symbols are from 0 to 2**bits - 1. The second array marks the suffixes that
    differ from their predecessor within the sorted depth. The first sort packs
    as many symbols as fit into 63 bits; each later one doubles the depth and
    takes only suffixes that are still tied.
    """
    n = len(symbols)
    packed = 63 // bits
    key = np.zeros(n, dtype=np.int64)
    for k in range(packed):
        key <<= bits
        key[: max(0, n - k)] |= symbols[k:]
    order = np.argsort(key)
    key = key[order]
    new = np.ones(n, dtype=bool)
    new[1:] = key[1:] != key[:-1]
    slots = np.arange(n)
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
    rank[n] = 0
    length = packed
    while length < depth:
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            break
        suffixes = order[slots]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + length, n)]
        by_key = np.argsort(key)
        order[slots] = suffixes = suffixes[by_key]
        key = key[by_key]
        new[slots[1:]] = key[1:] != key[:-1]
        rank[suffixes] = np.maximum.accumulate(np.where(new[slots], slots, 0)) + 1
        length *= 2
    return order, new


def first_at_least(symbols: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each row of wanted, how many sorted suffixes are smaller (a binary search of all rows at once).

    Symbols must end with as many zeros as a row is wide.
    """
    low = np.zeros(len(wanted), dtype=np.int64)
    high = np.full(len(wanted), len(order), dtype=np.int64)
    columns = np.arange(wanted.shape[1])
    rows = np.arange(len(wanted))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = symbols[order[np.minimum(middle, len(order) - 1)][:, None] + columns]
        at = (found != wanted).argmax(axis=1)
        smaller = found[rows, at] < wanted[rows, at]
        low = np.where(open_ & smaller, middle + 1, low)
        high = np.where(open_ & ~smaller, middle, high)
    return low
