"""Jobs that exchange raw tables as CSV: export, and typed ingest with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from supplyflow.plans.storage import path_in, write_table
from supplyflow.sources.csv import CORRUPT_COLUMN, export_csv, parse_csv, read_csv
from supplyflow.sources.schemas import SCHEMAS
from supplyflow.sources.tables import RawTables, job_folder

EXPORTED = ["producers", "vehicles", "pickups", "batches"]


def export_raw_tables(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the four raw tables as headed CSV folders ``<folder>/<table>``."""
    t = RawTables(spark, data_dir)
    for name in EXPORTED:
        export_csv(t.read(name), path_in(folder, name))


def raw_csv_export(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Export the raw tables as CSV and return the pickups export read back typed."""
    folder = path_in(store or job_folder(spark, "raw_csv_export", data_dir), "csv")
    export_raw_tables(spark, data_dir, folder)
    return read_csv(spark, path_in(folder, "pickups"), SCHEMAS["pickups"])


def ingest_table(
    spark: SparkSession, csv_path: str, table: str, folder: str, raw_headers: bool = False, multi_line: bool = True
) -> None:
    """Parse one CSV table with its declared schema and store the parse once.

    The parsed rows are stored before anything is counted or filtered:
    Spark's CSV reader only reports a corrupt line when the whole row is
    materialised. ``<folder>/<table>`` holds the stored parse, partitioned by
    ``corrupt``: ``corrupt=false`` are the typed rows, ``corrupt=true`` the
    quarantine with the raw line.
    """
    parsed = parse_csv(spark, csv_path, SCHEMAS[table], table if raw_headers else None, multi_line)
    flagged = parsed.withColumn("corrupt", F.col(CORRUPT_COLUMN).isNotNull())
    write_table(flagged, path_in(folder, table), ["corrupt"], rebalance=False)


def ingested(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The stored parse of one table; readable even when the input had no lines."""
    schema = StructType(
        SCHEMAS[table].fields
        + [StructField(CORRUPT_COLUMN, StringType()), StructField("corrupt", BooleanType())]
    )
    return spark.read.schema(schema).parquet(path_in(folder, table))


def typed_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The well-formed rows of an ingested table, with the declared columns."""
    return ingested(spark, folder, table).where(~F.col("corrupt")).select(*SCHEMAS[table].fieldNames())


def quarantined_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The malformed lines of an ingested table, as they appeared in the file."""
    return ingested(spark, folder, table).where(F.col("corrupt")).select(CORRUPT_COLUMN)


class IngestedTables(RawTables):
    """The well-formed rows of tables ingested under ``folder``."""

    def read(self, name: str) -> DataFrame:
        return typed_rows(self.spark, self.folder, name)


def typed_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Export the raw tables as CSV, ingest them back with the declared schema,
    and report typed and quarantined rows per table."""
    root = store or job_folder(spark, "typed_ingest", data_dir)
    csv_folder = path_in(root, "csv")
    export_raw_tables(spark, data_dir, csv_folder)
    parsed = path_in(root, "ingested")
    parts = []
    for name in EXPORTED:
        ingest_table(spark, path_in(csv_folder, name), name, parsed)
        counts = ingested(spark, parsed, name).agg(
            F.count_if(~F.col("corrupt")).alias("typed_rows"),
            F.count_if(F.col("corrupt")).alias("quarantined_rows"),
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "typed_rows", "quarantined_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
