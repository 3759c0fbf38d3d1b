"""Arrays of equal length that travel through a shuffle packed by the thousand, not as rows of their own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from supplyflow.llm.words import mix

Fields = dict[str, str]  # names and numpy types


def packed_schema(fields: Fields) -> str:
    return ", ".join(["part int", *(f"{name} binary" for name in fields)])


def deal(fields: Fields, values: dict[str, np.ndarray], by: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """One packed row for each of the parts that the hashes of `by` fall into."""
    part = (mix(by.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(edges))
    columns = [values[name].astype(kind, copy=False)[order] for name, kind in fields.items()]
    for some in (full[k : k + 64] for k in range(0, len(full), 64)):
        packed = [pa.array([x[edges[p] : edges[p + 1]].tobytes() for p in some], pa.binary()) for x in columns]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *packed], names=["part", *fields])


def unpack(fields: Fields, rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """The arrays of all packed rows, joined."""
    return {name: np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=kind) for name, kind in fields.items()}


def packed_table(fields: Fields, batches: Iterator[pa.RecordBatch]) -> pa.Table:
    schema = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in fields)])
    return pa.Table.from_batches(list(batches), schema)


def starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Marks the first of each run of rows that are equal in all keys."""
    new = np.ones(len(sorted_keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return new


def run_ids(new: np.ndarray) -> np.ndarray:
    return np.cumsum(new) - 1
