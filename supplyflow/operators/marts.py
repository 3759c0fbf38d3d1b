"""Gold marts: supplier risk and fleet efficiency, and their keyed variants.

Both marts start from the producer-truck-day rollup, so every join after it
works on pre-aggregated rows. Ratios divide unrounded sums and are rounded
half away from zero once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum, percent, round_half_away, rounded_product, safe_ratio
from supplyflow.functions.time import to_day
from supplyflow.operators.rollups import batch_verdicts, is_rejected, truck_day_totals

SUPPLIER_KEYS = ("farm_name", "municipality")
FLEET_KEYS = ("plate", "capacity_l", "cost_per_km")
# Parts of a collection day, dealt by truck, that pickup facts are joined and written in.
DAY_SHARES = 8


def daily_with_verdicts(daily: DataFrame, batches: DataFrame) -> DataFrame:
    """Producer-truck-day volumes with the status and reason of that truck-day's batch.

    ``daily`` is the producer-truck-day rollup (see ``rollups.known_daily_totals``).
    Left join: a rollup row without a batch keeps null status; a truck-day with
    two batch rows counts that rollup row twice, as the mart defines.
    """
    daily = daily.select("producer_id", "vehicle_id", "day", "volume_l")
    verdicts = batch_verdicts(batches).select("vehicle_id", "day", "status", "rejection_reason")
    return daily.join(verdicts, ["vehicle_id", "day"], "left")


def _top_reason():
    """Most frequent non-null reason; a tie goes to the lowest code point."""
    return F.mode("rejection_reason", deterministic=True)


def supplier_measures(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    rejected = is_rejected()
    total = exact_sum("volume_l")
    at_risk = exact_sum(F.when(rejected, F.col("volume_l")).otherwise(F.lit(0.0)))
    agg = rows.groupBy(*keys).agg(
        F.count_distinct("day").alias("pickup_days"),
        total.alias("total"),
        at_risk.alias("at_risk"),
        F.count_if(rejected).alias("rejected_batches"),
        _top_reason().alias("top_rejection_reason"),
    )
    return agg.select(
        *keys,
        "pickup_days",
        round_half_away("total", 2).alias("total_volume_l"),
        round_half_away("at_risk", 2).alias("at_risk_volume_l"),
        percent("at_risk", "total", 2).alias("risk_pct"),
        "rejected_batches",
        "top_rejection_reason",
    )


def supplier_kpis(
    daily: DataFrame,
    batches: DataFrame,
    producers: DataFrame,
    keys: Sequence[str] = SUPPLIER_KEYS,
) -> DataFrame:
    """Supplier risk mart: per farm name and town (or ``keys``), active days,
    volume, volume in rejected truck loads, risk percentage, rejected rows and
    the most frequent rejection reason, ordered by risk descending."""
    rows = daily_with_verdicts(daily, batches)
    names = producers.select("producer_id", *[k for k in keys if k != "producer_id"])
    named = rows.join(names, "producer_id", "inner")
    return supplier_measures(named, list(keys))


def order_supplier_mart(mart: DataFrame, keys: Sequence[str] = SUPPLIER_KEYS) -> DataFrame:
    return mart.orderBy(F.desc_nulls_last("risk_pct"), *[F.asc_nulls_last(k) for k in keys])


def supplier_kpis_by_producer(daily: DataFrame, batches: DataFrame, producers: DataFrame) -> DataFrame:
    """Supplier risk mart keyed by producer id, so same-named farms stay apart."""
    rows = daily_with_verdicts(daily, batches)
    measures = supplier_measures(rows, ["producer_id"])
    names = producers.select("producer_id", "farm_name", "municipality")
    out = measures.join(names, "producer_id", "inner")
    return out.select(
        "producer_id",
        "farm_name",
        "municipality",
        "pickup_days",
        "total_volume_l",
        "at_risk_volume_l",
        "risk_pct",
        "rejected_batches",
        "top_rejection_reason",
    )


def _fleet_inputs(daily: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Truck-day totals on trucks in the register, with truck attributes."""
    per_day = truck_day_totals(daily)
    return per_day.join(
        vehicles.select("vehicle_id", "plate", "capacity_l", "cost_per_km"), "vehicle_id", "inner"
    )


def fleet_measures(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg = rows.groupBy(*keys).agg(
        F.sum("stops").cast("long").alias("stops"),
        F.count_distinct("day").alias("operating_days"),
        exact_sum("distance_km").alias("km"),
        exact_sum("volume_l").alias("volume"),
        F.sum("sensor_failures").cast("long").alias("sensor_alerts"),
    )
    freight = F.col("km") * F.col("cost_per_km")
    return agg.select(
        *keys,
        "stops",
        "operating_days",
        round_half_away("km", 1).alias("total_km"),
        rounded_product("km", "cost_per_km", 2).alias("freight_cost"),
        percent("volume", F.col("operating_days") * F.col("capacity_l"), 2).alias("occupancy_pct"),
        round_half_away(safe_ratio(freight, "volume"), 4).alias("cost_per_litre"),
        "sensor_alerts",
    )


def fleet_kpis(daily: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fleet efficiency mart per (plate, capacity, cost per km); cost is not shown."""
    measures = fleet_measures(_fleet_inputs(daily, vehicles), list(FLEET_KEYS))
    return measures.select(
        "plate",
        "capacity_l",
        "stops",
        "operating_days",
        "total_km",
        "freight_cost",
        "occupancy_pct",
        "cost_per_litre",
        "sensor_alerts",
    )


def order_fleet_mart(mart: DataFrame) -> DataFrame:
    return mart.orderBy(
        F.desc_nulls_last("occupancy_pct"),
        F.asc_nulls_last("plate"),
        F.asc_nulls_last("capacity_l"),
        F.asc_nulls_last("total_km"),
    )


def fleet_kpis_by_vehicle(daily: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fleet efficiency mart keyed by truck id, showing each truck's cost per km."""
    keys = ["vehicle_id", *FLEET_KEYS]
    measures = fleet_measures(_fleet_inputs(daily, vehicles), keys)
    return measures.select(
        "vehicle_id",
        "plate",
        "capacity_l",
        "cost_per_km",
        "stops",
        "operating_days",
        "total_km",
        "freight_cost",
        "occupancy_pct",
        "cost_per_litre",
        "sensor_alerts",
    )


def daily_fleet_kpis(daily: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per truck and day: stops, kilometres, volume, tank occupancy and freight cost."""
    rows = _fleet_inputs(daily, vehicles)
    return rows.select(
        "vehicle_id",
        "day",
        "stops",
        round_half_away("distance_km", 1).alias("total_km"),
        round_half_away("volume_l", 2).alias("volume_l"),
        percent("volume_l", "capacity_l", 2).alias("occupancy_pct"),
        rounded_product("distance_km", "cost_per_km", 2).alias("freight_cost"),
    )


def by_day_and_truck(rows: DataFrame, truck: Column) -> DataFrame:
    """The rows in partitions, numbered by ``share``, that each hold trucks of one or few days."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce(F.unix_date("day"), F.lit(0)) * DAY_SHARES + F.pmod(F.hash(truck), F.lit(DAY_SHARES))
    return rows.withColumn("share", F.pmod(number, F.lit(partitions))).repartitionById(partitions, "share")


def pickup_facts(
    clean: DataFrame, producers: DataFrame, vehicles: DataFrame, batches: DataFrame
) -> DataFrame:
    """Each cleansed pickup with its farm, its truck and the verdicts of its truck-day.

    One row per matching batch row, or one row with null verdict columns.
    Unknown trucks are kept with null attributes. Rows come out grouped by share
    of a collection day, so they can be written by day without another shuffle.
    """
    facts = clean.withColumn("day", to_day("collected_at"))
    facts = facts.join(producers.select("producer_id", "farm_name", "municipality"), "producer_id", "left")
    facts = facts.join(
        vehicles.select("vehicle_id", "plate", "capacity_l", "cost_per_km"), "vehicle_id", "left"
    )
    # Pickups without a truck match no verdict, so any share will do for them.
    facts = by_day_and_truck(facts, F.coalesce("vehicle_id", F.xxhash64("pickup_id")))
    verdicts = by_day_and_truck(batch_verdicts(batches), F.col("vehicle_id"))
    facts = facts.join(verdicts, ["vehicle_id", "day", "share"], "left")
    return facts.select(
        "pickup_id",
        "producer_id",
        "vehicle_id",
        "collected_at",
        "volume_l",
        "temperature_c",
        "sensor_failed",
        "distance_km",
        "farm_name",
        "municipality",
        "plate",
        "capacity_l",
        "cost_per_km",
        "batch_id",
        "status",
        "rejection_reason",
        "day",
    )
