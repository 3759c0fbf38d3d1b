"""Exact duplicates: a Bloom filter finds the rows that may have a copy, and no others are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.sources.tables import table_path

#: Bits of the filter that each of its hash functions chooses from: 8 MB.
FUNCTION_BITS = 1 << 26
FUNCTIONS = 2

#: A text with more than one in this many of all rows is common; fewer texts than this can be.
COMMON_SHARE = 10_000


def filter_bits() -> list[Column]:
    """The number of one bit for each hash function, from 1."""
    hashes = [F.xxhash64("text_sha256", F.lit(k)) for k in range(FUNCTIONS)]
    return [F.pmod(x, F.lit(FUNCTION_BITS)) + 1 + k * FUNCTION_BITS for k, x in enumerate(hashes)]


def repeated_bits(texts: DataFrame) -> DataFrame:
    """The filter: bits that more than one row chooses, as bitmaps of 4096 bytes by bucket.

    It has at most FUNCTIONS * FUNCTION_BITS bits, 16 MB, however large the table.
    """
    chosen = texts.select(F.explode(F.array(*filter_bits())).alias("bit")).groupBy("bit").count().where("count > 1")
    return chosen.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")
    )


def may_repeat(texts: DataFrame, bits: DataFrame) -> DataFrame:
    """The rows with a column may_repeat, which is false only where no other row has the text."""
    found = texts.withColumn("may_repeat", F.lit(True))
    for bit in filter_bits():
        found = found.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "bucket", "left")
        place = F.bitmap_bit_position(bit)
        byte = F.substring("bitmap", (F.floor(place / 8) + 1).cast("int"), F.lit(1))
        is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
        found = found.withColumn("may_repeat", F.col("may_repeat") & F.coalesce(is_set, F.lit(False)))
        found = found.drop("bucket", "bitmap")
    return found


def find_copies(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Which rows have the same text as others, and which one of them stays.

    Texts are equal if they are after A to Z became a to z; null counts as
    empty. The row with the largest doc_id stays; a null id is smaller than any
    other, and of rows with one id any single one stays.

    The first pass over the texts' SHA-256 sums builds a Bloom filter of those
    that may occur again. The second asks it about each row: rows that it clears
    go straight to the result, and only the rest are shuffled and grouped. A
    fuller filter clears fewer rows but never misses a copy. Sums are counted
    before they are shuffled, and texts that hold a large share of all rows are
    joined back by broadcast, so no task gets all rows of one text.

    Returns one row per input row: doc_id, keep_id (doc_id of the row that
    stays), group_size, kept, text_sha256 and document, which holds the columns
    named in carried. Other columns are ignored. An empty table gives no rows.
    """
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    # Row numbers stay the same only once they are stored.
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.sha2(text, 256).alias("text_sha256"),
        F.struct(*carried or [F.lit(None).alias("nothing")]).alias("document"),
    ).checkpoint()
    rows = may_repeat(texts, repeated_bits(texts))
    alone = rows.where(~F.col("may_repeat")).withColumns({"last": F.struct("doc_id", "row"), "group_size": F.lit(1)})

    shuffled = rows.where("may_repeat")
    groups = shuffled.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size")
    )
    is_common = F.col("group_size") * COMMON_SHARE > texts.count()
    common = F.broadcast(groups.where(is_common))
    others = shuffled.join(common.select("text_sha256"), "text_sha256", "left_anti")
    found = alone.unionByName(shuffled.join(common, "text_sha256"))
    found = found.unionByName(others.join(groups.where(~is_common), "text_sha256"))
    return found.select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        F.col("group_size").cast("long"),
        (F.col("last.row") == F.col("row")).alias("kept"),
        "text_sha256",
        "document",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each text, all columns unchanged; see find_copies."""
    return find_copies(docs, docs.columns).where("kept").select("document.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return find_copies(spark.read.parquet(table_path(data_dir, "documents"))).drop("document")
