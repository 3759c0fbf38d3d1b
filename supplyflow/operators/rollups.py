"""Daily rollups at the producer-truck-day and truck-day grains.

The marts never join raw pickups to batches: they first reduce pickups to one
row per producer, truck and day (a partial aggregation inside each task), so
the fact-to-fact join with batches runs on a table the size of the route plan,
not of the stop log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum, round_half_away
from supplyflow.functions.time import to_day
from supplyflow.operators.cleanse import impute_temperature, known_producers

# Status value that marks a rejected load; compared exactly, case and spaces matter.
REJECTED = "Rejeitado"
APPROVED = "Aprovado"


def is_rejected(status: str = "status"):
    return F.col(status).eqNullSafe(F.lit(REJECTED))


def daily_totals(clean: DataFrame) -> DataFrame:
    """Unrounded measures per (producer_id, vehicle_id, day) of cleansed pickups.

    ``volume_l`` and ``distance_km`` are exact sums rounded once to double, so
    the marts can re-add them exactly.
    """
    return clean.groupBy(
        "producer_id", "vehicle_id", to_day("collected_at").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("stops"),
        exact_sum("volume_l").alias("volume_l"),
        exact_sum("distance_km").alias("distance_km"),
        F.sum("sensor_failed").cast("long").alias("sensor_failures"),
    )


def known_daily_totals(pickups: DataFrame, producers: DataFrame) -> DataFrame:
    """Totals of the raw pickups whose producer is in the register.

    Equal to cleansing first, but the register is joined to one row per
    producer, truck and day, so a producer with a large share of all pickups
    brings only its truck-days to the join.
    """
    return known_producers(daily_totals(impute_temperature(pickups)), producers)


def daily_rollup(totals: DataFrame) -> DataFrame:
    """Per producer, truck and collection day: stops, volume, kilometres and sensor
    failures, rounded for publishing, from unrounded totals."""
    return totals.select(
        "producer_id",
        "vehicle_id",
        "day",
        "stops",
        round_half_away("volume_l", 2).alias("volume_l"),
        round_half_away("distance_km", 1).alias("distance_km"),
        "sensor_failures",
    )


def truck_day_totals(daily: DataFrame) -> DataFrame:
    """Re-aggregate producer-truck-day totals to one row per truck and day."""
    return daily.groupBy("vehicle_id", "day").agg(
        F.sum("stops").cast("long").alias("stops"),
        exact_sum("volume_l").alias("volume_l"),
        exact_sum("distance_km").alias("distance_km"),
        F.sum("sensor_failures").cast("long").alias("sensor_failures"),
    )


def vehicle_day_routes(pickups: DataFrame) -> DataFrame:
    """Route days: stops and distinct producers per truck and collection day, all raw rows."""
    return pickups.groupBy("vehicle_id", to_day("collected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("producer_id").alias("producers"),
    )


def batch_verdicts(batches: DataFrame) -> DataFrame:
    """Batch rows keyed for the truck-day join: the receiving day is the collection day."""
    return batches.select(
        "vehicle_id",
        F.col("received_on").alias("day"),
        "batch_id",
        "status",
        "rejection_reason",
    )


def pickups_without_batch(clean: DataFrame, batches: DataFrame) -> DataFrame:
    """Cleansed pickups whose truck-day has no batch row at all."""
    keys = batches.select("vehicle_id", F.col("received_on").alias("day"))
    return (
        clean.withColumn("day", to_day("collected_at"))
        .join(keys, ["vehicle_id", "day"], "left_anti")
        .select(*clean.columns)
    )


def duplicate_truck_day_batches(batches: DataFrame) -> DataFrame:
    """Truck-days with more than one distinct batch id, with the ids and statuses."""
    return (
        batches.groupBy("vehicle_id", "received_on")
        .agg(
            F.count_distinct("batch_id").alias("batch_count"),
            F.sort_array(F.collect_set("batch_id")).alias("batch_ids"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("batch_count") > 1)
    )


def truck_day_reconciliation(pickups: DataFrame, batches: DataFrame) -> DataFrame:
    """Every truck-day seen in pickups or batches, with stop and batch counts and a state."""
    stops = pickups.groupBy("vehicle_id", to_day("collected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stops")
    )
    # Collapse copies of a batch first; the truck-day counts are then plain counts.
    distinct_batches = batches.groupBy(
        "vehicle_id", F.col("received_on").alias("day"), "batch_id"
    ).agg(F.max(is_rejected()).alias("is_rejected"))
    verdicts = distinct_batches.groupBy("vehicle_id", "day").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if("is_rejected").alias("rejected"),
    )
    both = stops.join(verdicts, ["vehicle_id", "day"], "full_outer")
    stops_c = F.coalesce(F.col("stops"), F.lit(0)).cast("long")
    batches_c = F.coalesce(F.col("batches"), F.lit(0)).cast("long")
    return both.select(
        "vehicle_id",
        "day",
        stops_c.alias("stops"),
        batches_c.alias("batches"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        F.when(batches_c == 0, "no_batch")
        .when(stops_c == 0, "no_pickups")
        .when(batches_c > 1, "multiple_batches")
        .otherwise("ok")
        .alias("state"),
    )
