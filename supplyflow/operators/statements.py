"""Month-end statement per producer: milk accepted and lost, and the freight spent on each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum, safe_ratio
from supplyflow.functions.time import ntz_literal, to_day
from supplyflow.operators.cleanse import known_producers
from supplyflow.operators.history import cost_in_force


def is_positive(c: str) -> Column:
    """Whether a value is there, a number, and above 0."""
    return F.coalesce((F.col(c) > 0) & ~F.isnan(c), F.lit(False))


def stops_of_month(latest: DataFrame, producers: DataFrame, month: dt.date) -> DataFrame:
    """The month's pickups of registered producers, each with the column that keeps it out of the statement, if any."""
    start = dt.datetime.combine(month.replace(day=1), dt.time())
    end = (start + dt.timedelta(days=31)).replace(day=1)
    stops = latest.where((F.col("collected_at") >= ntz_literal(start)) & (F.col("collected_at") < ntz_literal(end)))
    reason = F.when(~is_positive("volume_l"), "volume_l").when(F.col("collected_at") > F.col("loaded_at"), "collected_at")
    return known_producers(stops, producers).withColumn("reason", reason)


def monthly_close(stops: DataFrame, batches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Accepted and lost milk of each producer with its freight, from sound stops.

    A load is lost if any of its verdicts is a rejection, however it is spelled.
    Freight is priced at the truck's cost per km on that day. Stops are reduced
    to producer, truck and day first, so neither join meets single stops.
    """
    can_price = is_positive("distance_km")
    daily = stops.groupBy("producer_id", "vehicle_id", to_day("collected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_if(can_price).alias("measured_stops"),
        exact_sum("volume_l").alias("volume_l"),
        exact_sum(F.when(can_price, F.col("distance_km"))).alias("km"),
    )
    rejected = batches.where(F.col("status").rlike(r"(?i)\A\s*rejeitado\s*\z"))
    rejected = rejected.select("vehicle_id", F.col("received_on").alias("day"), F.lit(True).alias("lost")).distinct()
    daily = cost_in_force(daily, snapshots).join(rejected, ["vehicle_id", "day"], "left")

    has_cost, lost = is_positive("cost_in_force"), F.coalesce("lost", F.lit(False))
    freight = F.when(has_cost, F.col("km") * F.col("cost_in_force"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    statement = daily.groupBy("producer_id").agg(
        F.sum("stops").alias("stops"),
        F.sum(F.col("stops") - F.when(has_cost, F.col("measured_stops")).otherwise(0)).alias("unpriced_stops"),
        total(F.when(~lost, F.col("volume_l"))).alias("accepted_volume_l"),
        total(F.when(lost, F.col("volume_l"))).alias("lost_volume_l"),
        total(freight).alias("freight_cost"),
        total(F.when(lost, freight)).alias("lost_freight_cost"),
    )
    return statement.withColumn("cost_per_accepted_litre", safe_ratio("freight_cost", "accepted_volume_l"))
