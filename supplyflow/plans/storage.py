"""Writing and reading stored tables.

Stored tables are Parquet folders under a shared location. Writes replace
earlier contents with Spark's overwrite mode, so a rerun is idempotent.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_in(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), name)


def rebalanced(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Shuffle rows so each output partition is written by few, evenly sized tasks.

    The ``rebalance`` hint lets adaptive execution coalesce small partitions
    and split a skewed one (say, a day holding far more rows than the others),
    so a partitioned write yields neither a file per task per value nor one
    straggling task.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True) -> None:
    """Store ``df`` as Parquet at ``path``, replacing what was there.

    Rows are shuffled only for a partitioned table. Pass ``rebalance=False`` to
    avoid that where the partitions are few.
    """
    writer = (rebalanced(df, partition_by) if rebalance and partition_by else df).write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; with ``schema`` it reads even when no rows were stored."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored(df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored rows, read with ``df``'s schema."""
    write_table(df, path, partition_by, rebalance)
    return read_table(df.sparkSession, path, df.schema)


def write_days(df: DataFrame, path: str, day_column: str = "day") -> None:
    """Rewrite only the day partitions present in ``df``; other days stay as stored."""
    (
        rebalanced(df, [day_column])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .format("parquet")
        .save(path)
    )
