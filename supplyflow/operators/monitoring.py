"""Operational reports: rejections traced to farms, rates, losses, cold chain.

Every report aggregates before it joins: pickups are reduced to truck-day or
producer-truck-day rows first, so joins with batches and dimensions run on
pre-aggregated data and a hot producer or truck is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum, percent, round_half_away, rounded_product, safe_ratio
from supplyflow.functions.time import hours_between, to_day
from supplyflow.operators.cleanse import known_producers
from supplyflow.operators.contract import temperature_excursion
from supplyflow.operators.rollups import is_rejected, truck_day_totals

# Reason the plant records when heat spoiled the load.
TEMPERATURE_REASON = "Temperatura"


def rejected_batches(batches: DataFrame) -> DataFrame:
    """Batch rows recorded exactly as rejected; repeated rows stay repeated."""
    return batches.where(is_rejected())


def trace_rejections(batches: DataFrame, daily: DataFrame) -> DataFrame:
    """Each rejected batch row with every producer whose milk was on that truck-day,
    that producer's volume and its share of the load, from unrounded
    producer-truck-day totals."""
    shares = daily.select("producer_id", "vehicle_id", "day", "volume_l")
    loads = truck_day_totals(daily).select("vehicle_id", "day", F.col("volume_l").alias("load_l"))
    shares = shares.join(loads, ["vehicle_id", "day"], "inner")
    rejected = rejected_batches(batches).select(
        "batch_id", "vehicle_id", F.col("received_on").alias("day"), "rejection_reason"
    )
    traced = rejected.join(shares, ["vehicle_id", "day"], "inner")
    return traced.select(
        "batch_id",
        "vehicle_id",
        F.col("day").alias("received_on"),
        "rejection_reason",
        "producer_id",
        round_half_away("volume_l", 2).alias("volume_l"),
        percent("volume_l", "load_l", 2).alias("share_pct"),
    )


def rejected_truck_days(batches: DataFrame) -> DataFrame:
    """Distinct (vehicle_id, day) with at least one batch row recorded as rejected."""
    return (
        rejected_batches(batches)
        .select("vehicle_id", F.col("received_on").alias("day"))
        .distinct()
        .withColumn("rejected", F.lit(True))
    )


def rejection_rate_by_producer(daily: DataFrame, batches: DataFrame, producers: DataFrame) -> DataFrame:
    """Share of each producer's pickup days on which a truck carrying its milk was rejected."""
    routes = daily.select("producer_id", "vehicle_id", "day")
    flagged = routes.join(rejected_truck_days(batches), ["vehicle_id", "day"], "left")
    producer_days = flagged.groupBy("producer_id", "day").agg(
        F.max(F.coalesce(F.col("rejected"), F.lit(False))).alias("rejected")
    )
    per_producer = producer_days.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("pickup_days"),
        F.count_if("rejected").alias("rejected_days"),
    )
    named = per_producer.join(producers.select("producer_id", "farm_name"), "producer_id", "left")
    return named.select(
        "producer_id",
        "farm_name",
        "pickup_days",
        "rejected_days",
        percent("rejected_days", "pickup_days", 2).alias("rejection_rate_pct"),
    )


def rejection_rate_by_vehicle(batches: DataFrame) -> DataFrame:
    """Per truck: distinct batches, rejected ones, temperature rejections and the rate."""
    distinct = batches.groupBy("vehicle_id", "batch_id").agg(
        F.max(is_rejected()).alias("rejected"),
        F.max(is_rejected() & F.col("rejection_reason").eqNullSafe(F.lit(TEMPERATURE_REASON))).alias("too_warm"),
    )
    per_truck = distinct.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if("rejected").alias("rejected"),
        F.count_if("too_warm").alias("temperature_rejections"),
    )
    return per_truck.select(
        "vehicle_id",
        "batches",
        "rejected",
        "temperature_rejections",
        percent("rejected", "batches", 2).alias("rejection_rate_pct"),
    )


def _rejected_load_totals(batches: DataFrame, daily: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rejected batch rows with their load's stops, unrounded volume and rounded freight."""
    loads = truck_day_totals(daily)
    costs = vehicles.select("vehicle_id", "cost_per_km")
    rejected = rejected_batches(batches).select(
        "batch_id", "vehicle_id", F.col("received_on").alias("day"), "rejection_reason"
    )
    joined = rejected.join(loads, ["vehicle_id", "day"], "left").join(costs, "vehicle_id", "left")
    return joined.select(
        "batch_id",
        "vehicle_id",
        F.col("day").alias("received_on"),
        "rejection_reason",
        F.coalesce(F.col("stops"), F.lit(0)).cast("long").alias("stops"),
        F.col("volume_l").alias("lost_volume"),
        rounded_product("distance_km", "cost_per_km", 2).alias("freight_cost"),
    )


def rejected_load_losses(batches: DataFrame, daily: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per rejected batch row: stops, discarded milk and freight spent collecting it."""
    totals = _rejected_load_totals(batches, daily, vehicles)
    return totals.select(
        "batch_id",
        "vehicle_id",
        "received_on",
        "rejection_reason",
        "stops",
        round_half_away("lost_volume", 2).alias("lost_volume_l"),
        "freight_cost",
    )


def rejection_reason_summary(batches: DataFrame, daily: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rejected loads and lost volume per reason exactly as stored (null is a group)."""
    totals = _rejected_load_totals(batches, daily, vehicles)
    agg = totals.groupBy("rejection_reason").agg(
        F.count(F.lit(1)).alias("rejected_batches"),
        exact_sum("lost_volume").alias("lost"),
    )
    return agg.select(
        "rejection_reason",
        "rejected_batches",
        F.coalesce(round_half_away("lost", 2), F.lit(0.0)).alias("lost_volume_l"),
    )


def cold_chain_summary(pickups: DataFrame) -> DataFrame:
    """Per truck: valid readings, missing readings, excursions, mean and peak temperature."""
    t = F.col("temperature_c")
    reading = t.isNotNull() & ~F.isnan(t)
    agg = pickups.groupBy("vehicle_id").agg(
        F.count_if(reading).alias("readings"),
        F.count_if(t.isNull()).alias("missing"),
        F.count_if(temperature_excursion()).alias("excursions"),
        exact_sum(F.when(reading, t)).alias("temp_sum"),
        F.max(F.when(reading, t)).alias("max_temp_c"),
    )
    return agg.select(
        "vehicle_id",
        "readings",
        "missing",
        "excursions",
        round_half_away(safe_ratio("temp_sum", "readings"), 2).alias("mean_temp_c"),
        "max_temp_c",
    )


def producer_idle_capacity(daily: DataFrame, producers: DataFrame) -> DataFrame:
    """How far each producer's delivered volume falls short of its declared capacity."""
    per_producer = (
        daily.groupBy("producer_id")
        .agg(F.count_distinct("day").alias("active_days"), exact_sum("volume_l").alias("total"))
    )
    joined = per_producer.join(producers.select("producer_id", "daily_capacity_l"), "producer_id", "left")
    cap = F.col("daily_capacity_l")
    usable = cap.isNotNull() & (cap > 0) & F.col("total").isNotNull()
    idle = (F.lit(1.0) - F.col("total") / (F.col("active_days") * cap)) * F.lit(100.0)
    return joined.select(
        "producer_id",
        "active_days",
        round_half_away("total", 2).alias("total_volume_l"),
        "daily_capacity_l",
        F.when(usable, round_half_away(idle, 2)).alias("idle_pct"),
    )


def volume_anomalies(pickups: DataFrame, producers: DataFrame, z: float = 3.0) -> DataFrame:
    """Pickups more than ``z`` sample standard deviations from their producer's mean volume.

    Statistics are a grouped aggregate joined back, not a window, so the hot
    producer's rows are combined in every task instead of landing in one. The
    register meets these statistics, not the pickups.
    """
    v = F.col("volume_l")
    rows = pickups.where(v.isNotNull() & ~F.isnan(v)).select("pickup_id", "producer_id", "collected_at", "volume_l")
    stats = rows.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("volume_l").alias("mean_volume_l"),
        F.stddev_samp("volume_l").alias("std_volume_l"),
    )
    stats = known_producers(stats.where((F.col("n") >= 2) & (F.col("std_volume_l") > 0)), producers)
    joined = rows.join(stats, "producer_id", "inner")
    deviation = F.col("volume_l") - F.col("mean_volume_l")
    return joined.where(F.abs(deviation) > F.lit(z) * F.col("std_volume_l")).select(
        "pickup_id",
        "producer_id",
        "collected_at",
        "volume_l",
        "mean_volume_l",
        "std_volume_l",
        (deviation / F.col("std_volume_l")).alias("z_score"),
    )


def late_pickups(pickups: DataFrame) -> DataFrame:
    """Pickups that landed on a later calendar day than they were collected."""
    return pickups.where(to_day("loaded_at") > to_day("collected_at")).select(
        "pickup_id",
        "vehicle_id",
        "collected_at",
        "loaded_at",
        hours_between("collected_at", "loaded_at").alias("delay_hours"),
    )


def anomaly_profile(pickups: DataFrame, batches: DataFrame) -> DataFrame:
    """One-row defect profile of the raw facts, from one scan of each table.

    Both tables are projected to the same flag columns and unioned, so a single
    global aggregate produces the row without joining two aggregates.
    """
    p = pickups.select(
        F.lit(1).alias("is_pickup"),
        F.col("temperature_c").isNull().alias("null_temperature"),
        F.lit(False).alias("rejected"),
        F.lit(False).alias("bad_ph"),
    )
    ph = F.col("ph")
    b = batches.select(
        F.lit(0).alias("is_pickup"),
        F.lit(False).alias("null_temperature"),
        is_rejected().alias("rejected"),
        (ph.isNotNull() & ((ph < F.lit(6.6)) | (ph > F.lit(6.8)))).alias("bad_ph"),
    )
    both = p.unionByName(b)
    return both.agg(
        F.count_if(F.col("is_pickup") == 1).alias("pickup_rows"),
        F.count_if("null_temperature").alias("null_temperatures"),
        F.count_if(F.col("is_pickup") == 0).alias("batch_rows"),
        F.count_if("rejected").alias("rejected_batches"),
        F.count_if("bad_ph").alias("out_of_range_ph"),
    )
