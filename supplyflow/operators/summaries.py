"""Supplier risk over any period, from one stored summary per producer and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum, safe_ratio
from supplyflow.functions.time import to_day
from supplyflow.operators.cleanse import known_producers
from supplyflow.operators.marts import daily_with_verdicts
from supplyflow.operators.rollups import is_rejected

# Size of the volume sketches; ranks read from merged ones are off by well under 1 %.
SKETCH_SIZE = 800


def daily_summaries(pickups: DataFrame, batches: DataFrame, producers: DataFrame) -> DataFrame:
    """One row per producer and day, with measures that can be added up over days.

    These are the volume, the part of it in rejected loads, how often each
    rejection reason was given, and a sketch of the single volumes. As in the
    supplier mart, a truck-day's volume counts once for each of its verdicts.
    """
    volume, day = F.col("volume_l"), to_day("collected_at").alias("day")
    loads = pickups.groupBy("producer_id", "vehicle_id", day).agg(exact_sum("volume_l").alias("volume_l"))
    rows = daily_with_verdicts(known_producers(loads, producers), batches)
    at_risk = F.when(is_rejected(), volume).otherwise(F.lit(0.0))
    # Equal reasons are counted before they are listed, so the list is as long as there are reasons.
    by_reason = rows.groupBy("producer_id", "day", "rejection_reason").agg(
        exact_sum("volume_l").alias("volume_l"), exact_sum(at_risk).alias("at_risk_l"), F.count(F.lit(1)).alias("n")
    )
    given = F.when(F.col("rejection_reason").isNotNull(), F.struct(F.col("rejection_reason").alias("reason"), "n"))
    measures = by_reason.groupBy("producer_id", "day").agg(
        exact_sum("volume_l").alias("volume_l"), exact_sum("at_risk_l").alias("at_risk_l"), F.collect_list(given).alias("reasons")
    )
    counted = F.when(~F.isnan(volume), volume)
    sketches = pickups.groupBy("producer_id", day).agg(F.kll_sketch_agg_double(counted, F.lit(SKETCH_SIZE)).alias("volumes"))
    return measures.join(sketches, ["producer_id", "day"])


def top_reason(reasons: str) -> Column:
    """The reason given most often in a list of counts; a tie goes to the lowest code point."""
    names = F.array_sort(F.array_distinct(F.transform(reasons, lambda x: x["reason"])))

    def times(name: Column) -> Column:
        own = F.filter(reasons, lambda x: x["reason"] == name)
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, x: total + x["n"])

    # The place counts down, so that of equally frequent reasons the first is the greatest.
    ranked = F.transform(names, lambda name, k: F.struct(times(name).alias("n"), (-k).alias("place"), name.alias("reason")))
    return F.array_max(ranked)["reason"]


def rolling_supplier_risk(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Each producer's risk on each of its days, over that day and the ``days`` - 1 before it.

    Every summary is handed to the days whose period covers it; nothing but the
    summaries is read. A producer's summaries are brought together before they
    are handed on, so each crosses the network once and not once a day.
    """
    partitions = int(summaries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summaries = summaries.repartition(partitions, "producer_id")
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    covered = summaries.select("*", later).withColumn("day", F.date_add("day", F.col("later")))
    periods = covered.groupBy("producer_id", "day").agg(
        F.min("later").alias("nearest"),
        F.count(F.lit(1)).alias("pickup_days"),
        exact_sum("volume_l").alias("total_volume_l"),
        exact_sum("at_risk_l").alias("at_risk_volume_l"),
        F.flatten(F.collect_list("reasons")).alias("reasons"),
        F.kll_merge_agg_double("volumes", F.lit(SKETCH_SIZE)).alias("volumes"),
    )
    has_volumes = F.kll_sketch_get_n_double("volumes") > 0
    return periods.where("nearest = 0").select(
        "producer_id",
        "day",
        "pickup_days",
        "total_volume_l",
        "at_risk_volume_l",
        (safe_ratio("at_risk_volume_l", "total_volume_l") * 100).alias("risk_pct"),
        top_reason("reasons").alias("top_rejection_reason"),
        F.when(has_volumes, F.kll_sketch_get_quantile_double("volumes", F.lit(0.5))).alias("median_volume_l"),
    )
