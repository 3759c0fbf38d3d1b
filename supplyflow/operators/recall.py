"""Milk recall: suspicion spreads from contaminated loads to farms, and from farms to later loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum, safe_ratio
from supplyflow.operators.monitoring import rejected_batches
from supplyflow.operators.rollups import APPROVED

# A farm stays suspect on the day of the contaminated load and this many days after it.
SUSPECT_DAYS = 2


def is_contamination(reason: str = "rejection_reason") -> Column:
    """Whether a rejection reason begins with 'Contaminação', its accents composed or not; a lab note may follow."""
    return F.col(reason).rlike(r"\AContamina(\x{E7}|c\x{327})(\x{E3}|a\x{303})o")


def suspect_days(daily: DataFrame, batches: DataFrame, days: int = SUSPECT_DAYS) -> DataFrame:
    """Producer and day for every day on which a producer is suspect."""
    loads = rejected_batches(batches).where(is_contamination())
    loads = loads.select("vehicle_id", F.col("received_on").alias("day")).distinct()
    sources = daily.join(loads, ["vehicle_id", "day"], "left_semi").select("producer_id", "day").distinct()
    later = F.explode(F.sequence("day", F.date_add("day", days))).alias("day")
    return sources.select("producer_id", later).distinct()


def contamination_recall(daily: DataFrame, batches: DataFrame, days: int = SUSPECT_DAYS) -> DataFrame:
    """Approved batches whose load holds milk of suspect producers, with how much of it.

    ``daily`` is the producer-truck-day rollup, so a farm with many pickups
    brings a row for each of its truck-days only.
    """
    suspects = suspect_days(daily, batches, days).withColumn("suspect", F.lit(True))
    shares = daily.join(suspects, ["producer_id", "day"], "left")
    loads = shares.groupBy("vehicle_id", "day").agg(
        F.count_if("suspect").alias("suspect_producers"),
        exact_sum(F.when(F.col("suspect"), F.col("volume_l"))).alias("suspect_volume_l"),
        exact_sum("volume_l").alias("load_l"),
    )
    approved = batches.where(F.col("status") == APPROVED).select(
        "batch_id", "vehicle_id", F.col("received_on").alias("day")
    ).distinct()
    return approved.join(loads.where("suspect_producers > 0"), ["vehicle_id", "day"]).select(
        "batch_id",
        "vehicle_id",
        F.col("day").alias("received_on"),
        "suspect_producers",
        "suspect_volume_l",
        (safe_ratio("suspect_volume_l", "load_l") * 100).alias("suspect_share_pct"),
    )
