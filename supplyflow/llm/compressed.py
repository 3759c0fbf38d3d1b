"""Texts that travel through shuffles compressed, which takes two thirds of the room that Spark's own compression leaves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from supplyflow.llm.words import CHUNK_BYTES, text_bytes


def compress_texts(docs: DataFrame) -> DataFrame:
    """The rows with `text` compressed and its length in bytes as `size`; null becomes an empty text."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            texts = [codec.compress(data[a:b], asbytes=True) for a, b in zip(offsets, offsets[1:])]
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))
            yield batch.append_column("size", pa.array(np.diff(offsets)))

    fields = [StructField("text", BinaryType()) if x.name == "text" else x for x in docs.schema]
    return docs.mapInArrow(compress, StructType([*fields, StructField("size", LongType())]))


def decompressed(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows with their texts as they were, in batches of at most limit bytes of text, or a single row."""
    codec = pa.Codec("zstd")
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ends, row = np.cumsum(sizes), 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] - sizes[row] + limit, side="right")))
            part = batch.slice(row, stop - row)
            packed = zip(part.column("text"), sizes[row:stop].tolist())
            texts = [codec.decompress(text.as_buffer(), size, asbytes=True) for text, size in packed]
            text = pa.array(texts, pa.binary()).cast(pa.string())
            yield part.set_column(part.schema.get_field_index("text"), "text", text)
            row = stop
    pa.default_memory_pool().release_unused()
