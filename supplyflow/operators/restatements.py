"""Published supplier figures compared with what is known now about the same days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum
from supplyflow.functions.time import ntz_literal, to_day
from supplyflow.operators.cleanse import known_producers
from supplyflow.operators.marts import daily_with_verdicts, supplier_measures

# Measure of the supplier mart, and how a restatement names it.
RESTATED = {
    "total_volume_l": "volume_l",
    "at_risk_volume_l": "at_risk_l",
    "rejected_batches": "rejected",
}


def kpi_restatements(
    pickups: DataFrame, batches: DataFrame, producers: DataFrame, published_at: dt.datetime, before: dt.date
) -> DataFrame:
    """Producers whose figures for the days before ``before`` have changed since ``published_at``.

    Every row has two times: its day, and the moment it landed. The published
    figures come from what had landed by then, the current ones from all rows.
    Both are aggregated from one pass over the pickups. ``late_stops`` counts
    the pickups that landed since; it is 0 where only verdicts were late.
    """
    was_known = F.col("loaded_at") < ntz_literal(published_at)
    days = pickups.where(F.col("collected_at") < ntz_literal(dt.datetime.combine(before, dt.time())))
    daily = days.groupBy("producer_id", "vehicle_id", to_day("collected_at").alias("day")).agg(
        F.count_if(was_known).alias("known_stops"),
        F.count_if(~was_known).alias("late_stops"),
        exact_sum(F.when(was_known, F.col("volume_l"))).alias("known_volume_l"),
        exact_sum("volume_l").alias("volume_l"),
    )
    daily = known_producers(daily, producers)
    known = daily.where("known_stops > 0").drop("volume_l").withColumnRenamed("known_volume_l", "volume_l")

    def figures(rows: DataFrame, verdicts: DataFrame, version: str) -> DataFrame:
        measures = supplier_measures(daily_with_verdicts(rows, verdicts), ["producer_id"])
        return measures.select("producer_id", *[F.col(x).alias(f"{version}_{y}") for x, y in RESTATED.items()])

    published = figures(known, batches.where(was_known), "published")
    late = daily.groupBy("producer_id").agg(F.sum("late_stops").alias("late_stops"))
    both = figures(daily, batches, "current").join(published, "producer_id", "left").join(late, "producer_id")

    def pair(name: str) -> tuple[Column, Column]:
        return F.col(f"published_{name}"), F.col(f"current_{name}")

    changed = F.lit(False)
    for name in RESTATED.values():
        old, new = pair(name)
        changed = changed | ~old.eqNullSafe(new)
    return both.where(changed).select("producer_id", *[x for name in RESTATED.values() for x in pair(name)], "late_stops")
