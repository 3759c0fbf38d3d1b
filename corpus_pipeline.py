"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, as Parquet, so a run can go on
from any of them.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.llm import decontamination, language, packing, repeats, similarity
from supplyflow.llm.tokens import tokenizer_json
from supplyflow.sources.tables import storage_root, table_path


def with_own_names(docs: DataFrame, *read: str) -> DataFrame:
    """The documents with each column that a stage doesn't read named by its place, so it clashes with no other."""
    return docs.toDF(*[name if name in read else f"input_{k}" for k, name in enumerate(docs.columns)])


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language; those without text or letters go.

    Languages are learnt from the documents with a `lang`. If none has one, all
    documents with a letter stay. Repeated rows and null ids are fine.
    """
    model = language.learn_filter(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = with_own_names(docs, "text")
    judged = language.predict_language(rows, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return judged.select(rows.columns).toDF(*docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a number made from doc_id and text, which is never null and equal for repeated rows only.

    Other columns are named by their place.
    """
    rows = with_own_names(docs, "doc_id", "text")
    return rows.withColumn("row_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id.

    Repeated rows are one document, of which one row stays. Rows without an id
    are judged by their text and stay only if no row of their group has one.
    """
    keyed = with_row_key(docs)
    groups = similarity.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    ids = keyed.select("row_key", "doc_id").distinct().join(groups, "row_key")
    smallest = F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = ids.groupBy("component_id").agg(smallest.alias("row_key")).select("row_key")
    kept = keyed.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi")
    return kept.drop("row_key").toDF(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long strings seen earlier; those that consist of nothing else go.

    Texts without repeats, null ones included, stay as they are. In others,
    characters that a cut has split are left out, and a column n_chars follows.
    """
    rows = with_own_names(docs, "doc_id", "text").withColumn("had_text", F.col("text").isNotNull())
    found = repeats.remove_repeats(rows, whole_characters=True).where("n_bytes = 0 or octet_length(kept) > 0")
    text = F.when(F.col("others.had_text"), F.col("kept").cast("string"))
    found = found.withColumn("text", text)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    others = [F.col("others").getField(x) if x.startswith("input_") else F.col(x) for x in rows.columns[:-1]]
    return found.select(*[columns.get(name, other).alias(name) for name, other in zip(docs.columns, others)])


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark; each row is judged by its own text."""
    keyed = with_row_key(docs)
    texts = keyed.select(F.col("row_key").alias("doc_id"), "text")
    found = decontamination.benchmark_matches(texts, spark.read.parquet(table_path(data_dir, "benchmark")))
    spoilt = found.where(decontamination.is_contaminated(decontamination.hit_words(), F.col("n_words")))
    spoilt = spoilt.select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(spoilt, "row_key", "left_anti").drop("row_key").toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining documents in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated strings", drop_repeats),
    ("benchmark passages", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored in a new folder of the shared storage."""
    folder = posixpath.join(storage_root(spark), "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
