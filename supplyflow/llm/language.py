"""Language identification with a bit-sliced Bloom filter of byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from supplyflow.llm.words import LOWER, chunks, mix, text_bytes
from supplyflow.sources.tables import table_path

UNDETERMINED = "und"

#: Bytes in an n-gram.
GRAM = 5

#: Each byte as n-grams see it: ASCII letters in lower case, other ASCII as a space.
_SEEN = LOWER.copy()
_SEEN[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")


def byte_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as integers, and where each text's start; a text begins and ends with a space."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    padded = np.full(len(data) + 2 * len(size) + GRAM, ord(" "), dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(2 * np.arange(len(size)) + 1, size)] = _SEEN[data]
    grams = np.zeros(len(padded) - GRAM, dtype=np.uint64)
    for k in range(GRAM):
        grams = grams << np.uint64(8) | padded[k : k + len(grams)]
    return grams, offsets + 2 * np.arange(len(offsets))


@dataclass
class LanguageFilter:
    """Bloom filters of all languages in one table: bit b of a row belongs to language b.

    One look-up of an n-gram gives the languages that contain it.
    """

    languages: list[str]
    rows: np.ndarray
    wrong: np.ndarray  # by language, the share of absent n-grams that it seems to contain

    @staticmethod
    def places(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix(grams)
        return (mixed & np.uint64(size - 1)).astype(np.int64), (mixed >> np.uint64(40)).astype(np.int64) & (size - 1)

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], size: int) -> LanguageFilter:
        """From the n-grams of each language, the likeliest language first; size is a power of two up to 2**24."""
        planes = -(-max(1, len(grams)) // 64)
        rows = np.zeros((size, planes), dtype=np.uint64)
        wrong = []
        for k, own in enumerate(grams.values()):
            bit = np.uint64(1 << k % 64)
            for place in cls.places(own, size):
                rows[place, k // 64] |= bit
            wrong.append(float(((rows[:, k // 64] & bit) > 0).mean() ** 2))
        return cls(list(grams), rows, np.array(wrong))

    def shares(self, column: pa.Array) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language contains."""
        grams, start = byte_ngrams(column)
        first, second = self.places(grams, len(self.rows))
        total = np.maximum(np.diff(start), 1)
        shares = np.zeros((len(start) - 1, len(self.languages)))
        for plane in range(self.rows.shape[1]):
            masks = self.rows[first, plane] & self.rows[second, plane]
            for k in range(64 * plane, min(64 * plane + 64, len(self.languages))):
                hits = np.concatenate([[0], np.cumsum((masks >> np.uint64(k % 64)) & np.uint64(1))]).astype(np.int64)
                seen = (hits[start[1:]] - hits[start[:-1]]) / total
                shares[:, k] = (seen - self.wrong[k]) / (1 - self.wrong[k])
        return shares.clip(0, 1)


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    data, offsets = text_bytes(column)
    ascii_letter = np.concatenate([[0], np.cumsum((_SEEN[data] != ord(" ")) & (data < 128))])
    found = ascii_letter[offsets[1:]] > ascii_letter[offsets[:-1]]
    for k in np.flatnonzero(~found):
        found[k] = any(c.isalpha() for c in column[k].as_py() or "")
    return found


def learn_filter(
    docs: DataFrame, sample_per_language: int = 2000, grams_per_language: int = 20_000, filter_rows: int = 1 << 20
) -> LanguageFilter:
    """Learn languages from documents with a text and a non-null lang.

    The filter is fitted on about sample_per_language whole documents of each
    language, chosen by a hash of id and text, and holds the grams_per_language most
    frequent n-grams of each; so its size depends on the number of languages
    alone.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", "doc_id")
    sizes = {x.lang: x["count"] for x in known.groupBy("lang").count().collect()}
    order = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not order:
        return LanguageFilter.build({}, filter_rows)
    share = F.create_map(*[F.lit(v) for x in order for v in (x, min(1.0, sample_per_language / sizes[x]))])
    sample = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            grams, start = byte_ngrams(rows.column("text"))
            lang = np.array(rows.column("lang").to_pylist(), dtype=object)
            owner = np.repeat(np.arange(len(lang)), np.diff(start))
            grams = grams[: len(owner)]
            for name in set(lang):
                own, n = np.unique(grams[(lang == name)[owner]], return_counts=True)
                arrays = [pa.array([name] * len(own), pa.string()), pa.array(own.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(arrays, names=["lang", "gram", "n"])

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= grams_per_language)
    found = {x.lang: x.grams for x in top.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()}
    return LanguageFilter.build({x: np.array(found.get(x, []), np.int64).view(np.uint64) for x in order}, filter_rows)


def predict_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """The documents with lang_pred and score, from their texts alone.

    Each n-gram of a text is looked up in the filters of all languages at once.
    The language that contains most of them wins, after taking off the hits
    that a Bloom filter is expected to report wrongly; the more frequent
    language wins a tie. The score is the winner's share of the text's n-grams.
    A null text or one without a letter gets `und` and score 0, as does every
    text if the model has no language. Columns of the input named lang_pred or
    score are replaced; all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for rows in chunks(batches, "text"):
            shares = np.column_stack([model.shares(rows.column("text")), np.zeros(rows.num_rows)])
            best = np.full(rows.num_rows, len(names) - 1)
            if model.languages:
                best = np.where(has_letter(rows.column("text")), shares[:, :-1].argmax(axis=1), best)
            score = shares[np.arange(len(best)), best]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(names[best], pa.string()), pa.array(score)],
                names=[*rows.schema.names, "lang_pred", "score"],
            )

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones.

    held_out marks the other quarter, on which the accuracy can be measured.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_filter(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
