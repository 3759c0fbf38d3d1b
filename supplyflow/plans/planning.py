"""Jobs that plan ahead, and those that follow up on what has already been delivered or published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.functions.time import ntz_literal
from supplyflow.operators import cleanse, forecast, recall, restatements, rollups, statements, trips
from supplyflow.plans.storage import path_in, stored, write_table
from supplyflow.sources.tables import RawTables, job_folder

# Moment at which the figures were published and from which deliveries are forecast.
AS_OF = dt.datetime(2026, 3, 25)
# First day of the month that is closed.
CLOSED_MONTH = dt.date(2026, 3, 1)


def plan_tank_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each truck-day's stops grouped into as few tank loads as fit."""
    t = RawTables(spark, data_dir)
    return trips.plan_tank_trips(cleanse.dedupe_pickups(t.pickups), t.vehicles)


def contamination_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved loads with milk of producers whose milk was in a contaminated load up to two days before."""
    t = RawTables(spark, data_dir)
    return recall.contamination_recall(rollups.known_daily_totals(t.pickups, t.producers), t.batches)


def supply_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = AS_OF) -> DataFrame:
    """Milk expected from each producer in the seven days from ``cutoff``, and what was collected."""
    t = RawTables(spark, data_dir)
    edge = ntz_literal(cutoff)
    stops = cleanse.known_producers(t.pickups, t.producers)
    landed = stops.where((F.col("collected_at") < edge) & (F.col("loaded_at") < edge))
    return forecast.supply_forecast(stops, landed, cutoff)


def kpi_restatements(spark: SparkSession, data_dir: str, published_at: dt.datetime = AS_OF) -> DataFrame:
    """Producers whose published figures have changed since, because rows landed late."""
    t = RawTables(spark, data_dir)
    return restatements.kpi_restatements(t.pickups, t.batches, t.producers, published_at, published_at.date())


def monthly_close(spark: SparkSession, data_dir: str, month: dt.date = CLOSED_MONTH, store: str | None = None) -> DataFrame:
    """Month-end statement per producer, stored under its month, with the stops left out of it beside it."""
    t = RawTables(spark, data_dir)
    folder = path_in(store or job_folder(spark, "monthly_close", data_dir), month.strftime("%Y-%m"))
    stops = statements.stops_of_month(cleanse.dedupe_pickups(t.pickups), t.producers, month)
    write_table(stops.where("reason is not null"), path_in(folder, "quarantined"))
    statement = statements.monthly_close(stops.where("reason is null"), t.batches, t.fleet_snapshots)
    return stored(statement, path_in(folder, "statement"))
