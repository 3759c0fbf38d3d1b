"""Jobs that synthesise raw tables or plant defects in the given ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.operators import synth
from supplyflow.plans.storage import path_in
from supplyflow.sources.csv import export_csv, read_csv
from supplyflow.sources.schemas import SCHEMAS
from supplyflow.sources.tables import RawTables, job_folder

SEED = 42
FAULT_RATE = 0.05
# Moment the synthetic collection month ends (pickups fall in the 30 days before).
SYNTH_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)
# Pickups per producer and per truck in a synthetic data set.
PICKUPS_PER_PRODUCER = 15
PICKUPS_PER_TRUCK = 600


def derive_batches(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Synthetic plant verdicts, one per truck-day of the given pickups."""
    return synth.derive_batches(RawTables(spark, data_dir).pickups, seed)


def inject_nulls(spark: SparkSession, data_dir: str, rate: float = FAULT_RATE, seed: int = SEED) -> DataFrame:
    """The pickups with a seeded share of temperatures nulled."""
    return synth.inject_nulls(RawTables(spark, data_dir).pickups, rate, seed)


def inject_outliers(spark: SparkSession, data_dir: str, rate: float = FAULT_RATE, seed: int = SEED) -> DataFrame:
    """The pickups with a seeded share of temperatures moved to implausible values."""
    return synth.inject_outliers(RawTables(spark, data_dir).pickups, rate, seed)


def inject_orphans(spark: SparkSession, data_dir: str, n: int = 2, seed: int = SEED) -> DataFrame:
    """The pickups with the smallest ids given producer ids that cannot exist."""
    t = RawTables(spark, data_dir)
    return synth.inject_orphans(t.pickups, t.producers, n, seed)


def synth_dataset(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    seed: int = SEED,
    as_of: dt.datetime = SYNTH_AS_OF,
) -> DataFrame:
    """Synthesise a raw data set as large as the given pickups table and save it
    as headed CSV folders; returns the row count of each saved table.

    Producers, trucks and pickups are generated from ``spark.range``, with towns
    taken from the given list of known ones; batches
    are derived from the pickups, one per truck-day.
    """
    folder = path_in(store or job_folder(spark, "synth_dataset", data_dir), "csv")
    raw = RawTables(spark, data_dir)
    n = raw.pickups.count()
    # The list of known towns is a fixed reference table.
    listed = raw.municipalities.where("municipality is not null").select("municipality").distinct()
    towns = [row["municipality"] for row in listed.orderBy("municipality").collect()] or [None]
    producers_n = max(1, n // PICKUPS_PER_PRODUCER)
    vehicles_n = max(1, n // PICKUPS_PER_TRUCK)
    pickups = synth.synth_pickups(spark, n, producers_n, vehicles_n, seed, as_of)
    tables = {
        "producers": synth.synth_producers(spark, producers_n, seed, towns),
        "vehicles": synth.synth_vehicles(spark, vehicles_n, seed),
        "pickups": pickups,
        "batches": synth.derive_batches(pickups, seed),
    }
    parts = []
    for name, df in tables.items():
        export_csv(df, path_in(folder, name))
        saved = read_csv(spark, path_in(folder, name), SCHEMAS[name] if name != "batches" else _batch_schema())
        parts.append(saved.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _batch_schema():
    from pyspark.sql.types import StructType

    fields = [f for f in SCHEMAS["batches"].fields if f.name != "loaded_at"]
    return StructType(fields)
