"""Jobs that check the raw tables against the data contract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from supplyflow.operators import contract
from supplyflow.plans.storage import path_in, read_table, write_table
from supplyflow.sources.tables import RawTables, job_folder

RAW_TABLES = ["producers", "vehicles", "pickups", "batches"]

# Moment the freshness check runs for the March 2026 collection month, and the
# time the producer register (which has no time column) was last loaded.
FRESHNESS_AS_OF = dt.datetime(2026, 4, 1, 6, 0, 0)
PRODUCERS_LOADED_AT = dt.datetime(2026, 3, 31, 4, 30, 0)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = RawTables(spark, data_dir)
    return {name: t.read(name) for name in [*RAW_TABLES, "municipalities"]}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing required value in the four raw tables."""
    return contract.check_not_null(_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary key values held by more than one row, per raw table."""
    return contract.check_unique(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose producer or truck reference resolves to no dimension row."""
    return contract.check_foreign_keys(_tables(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the numeric bounds: producer capacity, cost per km, volume, distance."""
    return contract.check_ranges(_tables(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed sets: tank sizes, batch statuses, listed towns."""
    return contract.check_accepted_values(_tables(spark, data_dir))


def check_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates not in the current national shape and pickup ids that are not UUID text."""
    return contract.check_formats(_tables(spark, data_dir))


def check_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups collected after the moment their record landed."""
    return contract.check_not_future(RawTables(spark, data_dir).pickups)


def check_volume_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups whose volume exceeds their truck's tank."""
    t = RawTables(spark, data_dir)
    return contract.check_volume_capacity(t.pickups, t.vehicles)


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings outside the 2.0 to 6.0 degree cold-chain range, before imputation."""
    return contract.temperature_excursions(RawTables(spark, data_dir).pickups)


def check_ph_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches with pH outside 6.6 to 6.8 that were not recorded as rejected."""
    return contract.check_ph_rejection(RawTables(spark, data_dir).batches)


def check_status_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches whose status and rejection reason contradict each other."""
    return contract.check_status_reason(RawTables(spark, data_dir).batches)


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = FRESHNESS_AS_OF,
    producers_loaded_at: dt.datetime = PRODUCERS_LOADED_AT,
) -> DataFrame:
    t = RawTables(spark, data_dir)
    return contract.check_freshness(t.pickups, t.batches, as_of, producers_loaded_at)


def validate_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Evaluate every rule of every raw table and store the split.

    Each table is annotated with the sorted names of the rules each row breaks
    and written once to ``<folder>/<table>``, partitioned by ``quarantined``:
    ``quarantined=false`` is the valid table, ``quarantined=true`` the quarantine
    with its rule names. Per-rule counts are then aggregated from the stored
    ``rules`` column alone, so every rule is evaluated once per row.
    """
    reports = []
    for table in RAW_TABLES:
        rules = contract.table_rules(tables, table)
        names = [name for name, _ in rules.rules]
        annotated = contract.annotate(rules, tables[table].columns)
        write_table(annotated.withColumn("quarantined", F.size("rules") > 0), path_in(folder, table), ["quarantined"], rebalance=False)
        split = stored_split(spark, folder, table, tables[table].schema)
        wide = split.agg(*contract.rule_count_columns(names))
        pairs = ", ".join(f"'{name}', r{i}" for i, name in enumerate(names))
        long = wide.selectExpr("checked", f"stack({len(names)}, {pairs}) as (rule, violations)")
        reports.append(
            long.select(F.lit(table).alias("table_name"), "rule", "checked", F.col("violations").cast("long"))
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def valid_rows(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    """The stored valid rows of one table, with its own columns only."""
    split = stored_split(spark, folder, table, schema)
    return split.where(~F.col("quarantined")).drop("rules", "quarantined")


def stored_split(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    """The annotated rows of one table as stored (``schema`` is the table's own)."""
    full = StructType(
        schema.fields
        + [StructField("rules", ArrayType(StringType())), StructField("quarantined", BooleanType())]
    )
    return read_table(spark, path_in(folder, table), full)


def contract_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Violations per table and rule, after storing valid and quarantined rows."""
    folder = store or job_folder(spark, "contract_report", data_dir)
    return validate_tables(spark, _tables(spark, data_dir), path_in(folder, "validated"))
