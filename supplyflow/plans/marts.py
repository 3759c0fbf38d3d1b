"""Jobs that build the silver and gold tables from a folder of raw tables.

Each job takes the SparkSession and the folder holding the raw Parquet tables
(``producers``, ``vehicles``, ``pickups``, ``batches``, ...) and returns a
DataFrame. Jobs whose output is a stored table write it under the shared
storage root and return it read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from supplyflow.operators import cleanse, marts, rollups
from supplyflow.plans.storage import path_in, stored, write_table
from supplyflow.sources.tables import RawTables, job_folder

log = logging.getLogger(__name__)


def _clean(t: RawTables) -> DataFrame:
    return cleanse.clean_pickups(t.pickups, t.producers)


def _daily(t: RawTables) -> DataFrame:
    return rollups.known_daily_totals(t.pickups, t.producers)


def supplier_kpis(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Supplier risk mart, stored as Parquet and returned ordered by risk."""
    t = RawTables(spark, data_dir)
    mart = marts.order_supplier_mart(marts.supplier_kpis(_daily(t), t.batches, t.producers))
    target = path_in(store or job_folder(spark, "supplier_kpis", data_dir), "supplier_kpis")
    return marts.order_supplier_mart(stored(mart, target, rebalance=False))


def fleet_kpis(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fleet efficiency mart, stored as Parquet and returned ordered by occupancy."""
    t = RawTables(spark, data_dir)
    mart = marts.order_fleet_mart(marts.fleet_kpis(_daily(t), t.vehicles))
    target = path_in(store or job_folder(spark, "fleet_kpis", data_dir), "fleet_kpis")
    return marts.order_fleet_mart(stored(mart, target, rebalance=False))


def supplier_kpis_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier risk mart keyed by producer id; farms sharing a name and town stay apart."""
    t = RawTables(spark, data_dir)
    return marts.supplier_kpis_by_producer(_daily(t), t.batches, t.producers)


def fleet_kpis_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet efficiency mart keyed by truck id, with the cost per km the attribute mart hides."""
    t = RawTables(spark, data_dir)
    return marts.fleet_kpis_by_vehicle(_daily(t), t.vehicles)


def daily_fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck and day: stops, kilometres, volume, tank occupancy and freight cost."""
    t = RawTables(spark, data_dir)
    return marts.daily_fleet_kpis(_daily(t), t.vehicles)


def clean_pickups(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Silver pickups, stored; the stored table is returned.

    Raw, kept and discarded row counts are logged and stored beside it as
    ``clean_pickups_counts``; Parquet keeps row counts in its footers, so
    counting the raw and stored tables reads no data pages.
    """
    t = RawTables(spark, data_dir)
    folder = store or job_folder(spark, "clean_pickups", data_dir)
    result = stored(_clean(t), path_in(folder, "clean_pickups"))
    raw, kept = t.pickups.count(), result.count()
    log.info("silver pickups: %d raw, %d kept, %d discarded", raw, kept, raw - kept)
    counts = spark.createDataFrame([(raw, kept, raw - kept)], "raw long, kept long, discarded long")
    write_table(counts, path_in(folder, "clean_pickups_counts"))
    return result


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pickups that cleansing discards: producer null or not in the register."""
    t = RawTables(spark, data_dir)
    return cleanse.find_orphans(t.pickups, t.producers)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer register with the declared default state filled in."""
    return cleanse.apply_defaults(RawTables(spark, data_dir).producers)


def dedupe_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed version of each pickup id."""
    return cleanse.dedupe_pickups(RawTables(spark, data_dir).pickups)


def normalize_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each producer's town conformed to the known list, tolerant of case, accents and spacing."""
    t = RawTables(spark, data_dir)
    return cleanse.normalize_municipality(t.producers, t.municipalities)


def daily_rollup(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Producer-truck-day rollup, stored partitioned by day and read back."""
    t = RawTables(spark, data_dir)
    target = path_in(store or job_folder(spark, "daily_rollup", data_dir), "daily_rollup")
    return stored(rollups.daily_rollup(_daily(t)), target, partition_by=["day"])


def vehicle_day_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route days: stops and distinct producers per truck and collection day."""
    return rollups.vehicle_day_routes(RawTables(spark, data_dir).pickups)


def pickups_without_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed pickups whose truck-day has no plant verdict (their milk counts as not at risk)."""
    t = RawTables(spark, data_dir)
    return rollups.pickups_without_batch(_clean(t), t.batches)


def duplicate_truck_day_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truck-days with more than one distinct batch, with their ids and statuses."""
    return rollups.duplicate_truck_day_batches(RawTables(spark, data_dir).batches)


def truck_day_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every truck-day seen in pickups or batches, with stop and batch counts and a state."""
    t = RawTables(spark, data_dir)
    return rollups.truck_day_reconciliation(t.pickups, t.batches)


def pickup_facts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Denormalised silver fact, stored partitioned by collection day and read back."""
    t = RawTables(spark, data_dir)
    facts = marts.pickup_facts(_clean(t), t.producers, t.vehicles, t.batches)
    target = path_in(store or job_folder(spark, "pickup_facts", data_dir), "pickup_facts")
    return stored(facts, target, partition_by=["day"], rebalance=False).drop("day")
