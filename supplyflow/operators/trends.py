"""Supply trends: weekly producer volumes, late verdicts, supply per conformed town, route efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum, percent, round_half_away, safe_ratio
from supplyflow.functions.time import hours_between, to_day
from supplyflow.operators.cleanse import normalize_municipality
from supplyflow.operators.marts import daily_with_verdicts
from supplyflow.operators.rollups import is_rejected


def producer_volume_trend(daily: DataFrame) -> DataFrame:
    """Per producer and calendar week (starting Monday): active days, volume,
    the previous week's volume and the change in percent.

    The previous week is the calendar week before, found by an equi-join on
    (producer, week - 7 days), so a week without pickups shows as a missing
    previous volume rather than comparing with an older week.
    """
    weekly = (
        daily.withColumn("week", F.to_date(F.date_trunc("week", F.col("day"))))
        .groupBy("producer_id", "week")
        .agg(F.count_distinct("day").alias("pickup_days"), exact_sum("volume_l").alias("volume"))
    )
    before = weekly.select(
        "producer_id", F.date_add("week", 7).alias("week"), F.col("volume").alias("previous")
    )
    joined = weekly.join(before, ["producer_id", "week"], "left")
    return joined.select(
        "producer_id",
        "week",
        "pickup_days",
        round_half_away("volume", 2).alias("volume_l"),
        round_half_away("previous", 2).alias("previous_volume_l"),
        percent(F.col("volume") - F.col("previous"), "previous", 2).alias("change_pct"),
    )


def late_batches(batches: DataFrame) -> DataFrame:
    """Plant verdicts that landed after their receiving day, with the delay in days."""
    landed = to_day("loaded_at")
    return batches.where(landed > F.col("received_on")).select(
        "batch_id",
        "vehicle_id",
        "received_on",
        "loaded_at",
        F.date_diff(landed, F.col("received_on")).cast("long").alias("delay_days"),
    )


def municipality_supply(
    daily: DataFrame, batches: DataFrame, producers: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Supply per conformed town of the milk basin: producers with pickups, active
    days, volume, volume in rejected loads and its share. Producers whose town
    matches no listed town form one group with null town, state and microregion."""
    towns = normalize_municipality(producers, municipalities).select(
        "producer_id", "canonical_municipality", "state", "microregion"
    )
    rows = daily_with_verdicts(daily, batches).join(towns, "producer_id", "inner")
    at_risk = exact_sum(F.when(is_rejected(), F.col("volume_l")).otherwise(F.lit(0.0)))
    agg = rows.groupBy("canonical_municipality", "state", "microregion").agg(
        F.count_distinct("producer_id").alias("producers"),
        F.count_distinct("day").alias("pickup_days"),
        exact_sum("volume_l").alias("total"),
        at_risk.alias("at_risk"),
    )
    return agg.select(
        F.col("canonical_municipality").alias("municipality"),
        "state",
        "microregion",
        "producers",
        "pickup_days",
        round_half_away("total", 2).alias("total_volume_l"),
        round_half_away("at_risk", 2).alias("at_risk_volume_l"),
        percent("at_risk", "total", 2).alias("risk_pct"),
    )


def route_efficiency(clean: DataFrame) -> DataFrame:
    """Per truck and collection day: stops, producers served, kilometres, volume,
    litres collected per kilometre, and the span from first to last stop.

    One grouped aggregate at the truck-day grain; a busy truck is combined in
    every task before the shuffle.
    """
    per_day = clean.groupBy("vehicle_id", to_day("collected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("producer_id").alias("producers"),
        exact_sum("distance_km").alias("km"),
        exact_sum("volume_l").alias("volume"),
        F.min("collected_at").alias("first_stop_at"),
        F.max("collected_at").alias("last_stop_at"),
    )
    return per_day.select(
        "vehicle_id",
        "day",
        "stops",
        "producers",
        round_half_away("km", 1).alias("total_km"),
        round_half_away("volume", 2).alias("volume_l"),
        round_half_away(safe_ratio("volume", "km"), 2).alias("litres_per_km"),
        "first_stop_at",
        "last_stop_at",
        hours_between("first_stop_at", "last_stop_at").alias("route_hours"),
    )
