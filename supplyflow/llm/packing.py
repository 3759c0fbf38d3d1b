"""Packing tokenised documents into fixed-length training sequences with next to no padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.llm.tokens import WordEncoder, tokenizer_json
from supplyflow.llm.words import chunks
from supplyflow.sources.tables import table_path

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: Document ends that wait for a good fit in one task.
POOL = 20_000


def fill_window(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a window of this capacity best, the longest piece included.

    Subset sums are kept as the bits of one integer: bit s is set if some
    choice of the pieces so far has s tokens. The integers after each step let
    the best sum be traced back to its pieces.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    longest = lengths[0]
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in lengths:
        if sums >> room & 1:
            break
        if length > room:
            continue
        spare = int(counts[length]) - (length == longest)
        for _ in range(min(spare, room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
    left = sums.bit_length() - 1
    chosen = {longest: 1}
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


class Packer:
    """Pieces of documents on their way into sequences; holds at most POOL document ends."""

    def __init__(self, size: int, first_sequence: int):
        self.size = size
        self.sequence = first_sequence
        self.waiting: list[list[tuple]] = [[] for _ in range(size)]  # by length
        self.counts = np.zeros(size, dtype=np.int64)
        self.rows: list[tuple] = []

    def put(self, pieces: list[tuple]) -> None:
        """One sequence of these pieces: (doc_id, start, ids, doc_tokens)."""
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self.put([(doc_id, start, ids[start : start + self.size], len(ids))])
        if whole < len(ids):
            self.waiting[len(ids) - whole].append((doc_id, whole, ids[whole:].copy(), len(ids)))
            self.counts[len(ids) - whole] += 1

    def pack(self, keep: int = 0) -> None:
        """Fill windows exactly while some choice of the waiting pieces does, until keep pieces wait."""
        while self.counts.sum() > keep:
            chosen = fill_window(self.counts, self.size)
            if sum(length * n for length, n in chosen.items()) < self.size:
                return
            for _ in range(min(int(self.counts[length]) // n for length, n in chosen.items())):
                self.put([self.waiting[length].pop() for length, n in chosen.items() for _ in range(n)])
                for length, n in chosen.items():
                    self.counts[length] -= n

    def finish(self) -> None:
        """Pack what still waits: cut pieces to fill windows, and end with windows at powers of two."""
        self.pack()
        rest = [piece for length in range(self.size - 1, 0, -1) for piece in self.waiting[length]]
        left = sum(len(ids) for _, _, ids, _ in rest)
        room, pieces = 0, []
        for doc_id, start, ids, total in rest:
            while len(ids):
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                taken = ids[:room]
                pieces.append((doc_id, start, taken, total))
                start, ids = start + len(taken), ids[room:]
                room, left = room - len(taken), left - len(taken)
                if not room:
                    self.put(pieces)
                    pieces = []

    def take(self) -> pa.RecordBatch:
        kinds = (*(pa.int64(),) * 6, pa.binary())
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(docs: DataFrame, tokenizer: str, sequence_length: int = 1024, end_id: int = 0) -> DataFrame:
    """Token ids of all documents, cut into pieces and laid into sequences of sequence_length ids.

    Each text is encoded with the tokenizer (its JSON definition) and followed
    by end_id; null counts as empty, so it gives a piece of one id. Whole
    windows of a long document become sequences of their own. What is left at
    its end waits, and minimum bin slack puts such ends together: the longest
    one and the choice of others that fills the window closest to capacity.
    Only where no choice fills a window are ends cut. The last sequences of a
    task have lengths at powers of two, which need no padding.

    Every task packs the rows it reads, so nothing is shuffled and no key can
    gather rows in one place. Repeated rows are packed as often as they occur.
    An empty table gives no rows. Other columns are ignored.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens, sequence_id, offset in the sequence, and ids as
    unsigned 32-bit little-endian integers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        packer = Packer(sequence_length, TaskContext.get().partitionId() << 32)
        for rows in chunks(batches, "text"):
            ids, before = encoder.encode(rows.column("text"))
            for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                packer.add(doc_id, np.append(ids[before[k] : before[k + 1]], np.uint32(end_id)))
            if packer.counts.sum() > POOL:
                packer.pack(keep=POOL // 2)
            yield packer.take()
            if packer.counts.sum() > POOL:
                packer.finish()
                yield packer.take()
                packer = Packer(sequence_length, packer.sequence)
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker, with the words it has learnt."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 1024 tokens, with the CRC-32 of its ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, tokenizer_json()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
