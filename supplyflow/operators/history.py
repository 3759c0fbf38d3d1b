"""History of the fleet register from its weekly exports.

Snapshot dates are few (one per week), so the table of dates is tiny and is
broadcast; per-truck windows run over one row per truck and snapshot date,
a count bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum, round_half_away, rounded_sum_of_products
from supplyflow.functions.time import to_day

ATTRIBUTES = ("plate", "capacity_l", "cost_per_km")


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with exact repeats collapsed."""
    return snapshots.select("snapshot_on", "vehicle_id", *ATTRIBUTES).distinct()


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot date: its position and the previous and next dates.

    The window has no partition key on purpose: it runs over the distinct
    export dates, a handful per month.
    """
    dates = snapshots.select("snapshot_on").distinct()
    w = Window.orderBy("snapshot_on")
    return dates.select(
        "snapshot_on",
        F.row_number().over(w).alias("position"),
        F.lag("snapshot_on").over(w).alias("previous_on"),
        F.lead("snapshot_on").over(w).alias("next_on"),
    )


def audit_cost_changes(snapshots: DataFrame) -> DataFrame:
    """Changes of each truck's cost per km between consecutive exports.

    Each snapshot row is compared with the same truck in the preceding export
    by a full outer join on (truck, later date): present in both with a
    different cost (null-safe) is 'changed', only later 'added', only earlier
    'removed'.
    """
    rows = distinct_snapshots(snapshots).select("snapshot_on", "vehicle_id", "cost_per_km")
    calendar = F.broadcast(snapshot_calendar(snapshots))
    newer = rows.join(calendar, "snapshot_on").where(F.col("previous_on").isNotNull()).select(
        "vehicle_id", F.col("snapshot_on").alias("changed_on"), F.col("cost_per_km").alias("new_cost"),
        F.lit(True).alias("in_new"),
    )
    older = rows.join(calendar, "snapshot_on").where(F.col("next_on").isNotNull()).select(
        "vehicle_id", F.col("next_on").alias("changed_on"), F.col("cost_per_km").alias("old_cost"),
        F.lit(True).alias("in_old"),
    )
    both = newer.join(older, ["vehicle_id", "changed_on"], "full_outer")
    change = (
        F.when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.col("in_old").isNull(), F.lit("added"))
        .when(~F.col("old_cost").eqNullSafe(F.col("new_cost")), F.lit("changed"))
    )
    return both.select(
        "vehicle_id", "changed_on", "old_cost", "new_cost", change.alias("change_type")
    ).where(F.col("change_type").isNotNull())


def vehicle_history(snapshots: DataFrame) -> DataFrame:
    """Validity intervals of each truck's register attributes.

    A version is a maximal run of consecutive export dates with identical
    attributes (null-safe). ``valid_to`` is the export date after the run, or
    null when the run reaches the latest export.
    """
    rows = distinct_snapshots(snapshots)
    calendar = snapshot_calendar(snapshots)
    positioned = rows.join(F.broadcast(calendar.select("snapshot_on", "position")), "snapshot_on")
    w = Window.partitionBy("vehicle_id").orderBy("position")
    same_as_before = (
        (F.lag("position").over(w) == F.col("position") - 1)
        & F.lag("plate").over(w).eqNullSafe(F.col("plate"))
        & F.lag("capacity_l").over(w).eqNullSafe(F.col("capacity_l"))
        & F.lag("cost_per_km").over(w).eqNullSafe(F.col("cost_per_km"))
    )
    starts = positioned.withColumn("starts", F.when(F.coalesce(same_as_before, F.lit(False)), 0).otherwise(1))
    versioned = starts.withColumn("version", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = versioned.groupBy("vehicle_id", "version").agg(
        F.min("snapshot_on").alias("valid_from"),
        F.max("position").alias("last_position"),
        F.first("plate").alias("plate"),
        F.first("capacity_l").alias("capacity_l"),
        F.first("cost_per_km").alias("cost_per_km"),
    )
    ends = calendar.select(F.col("position").alias("last_position"), F.col("next_on").alias("valid_to"))
    out = runs.join(F.broadcast(ends), "last_position", "left")
    return out.select(
        "vehicle_id",
        "plate",
        "capacity_l",
        "cost_per_km",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def cost_in_force(truck_days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Adds ``cost_in_force`` to rows keyed by (vehicle_id, day): the truck's cost
    per km in its latest export dated on or before the day.

    An as-of join without a range join: the truck-days and the exports of each
    truck are unioned, ordered by date, and the last export cost seen so far is
    carried forward. Rows per truck are bounded by days and exports, and exports
    sort before truck-days of the same date.
    """
    exports = distinct_snapshots(snapshots).select(
        "vehicle_id",
        F.col("snapshot_on").alias("day"),
        F.lit(0).alias("is_day"),
        F.col("cost_per_km").alias("export_cost"),
        F.lit(True).alias("has_export"),
    )
    days = truck_days.select("vehicle_id", "day").distinct().select(
        "vehicle_id", "day", F.lit(1).alias("is_day"), F.lit(None).cast("double").alias("export_cost"),
        F.lit(None).cast("boolean").alias("has_export"),
    )
    w = Window.partitionBy("vehicle_id").orderBy("day", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    # The latest export row so far is found through a struct of (day, cost): null costs must carry too.
    latest = F.max(F.when(F.col("has_export"), F.struct(F.col("day").alias("d"), F.col("export_cost").alias("c")))).over(w)
    merged = exports.unionByName(days).withColumn("latest", latest)
    resolved = merged.where(F.col("is_day") == 1).select(
        "vehicle_id", "day", F.col("latest.c").alias("cost_in_force")
    )
    return truck_days.join(resolved, ["vehicle_id", "day"], "left")


def freight_cost_point_in_time(clean: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Freight per truck priced at the cost per km in force on each pickup's date."""
    per_day = clean.groupBy("vehicle_id", to_day("collected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stops"),
        exact_sum("distance_km").alias("km"),
    )
    priced = cost_in_force(per_day, snapshots)
    has_cost = F.col("cost_in_force").isNotNull()
    agg = priced.groupBy("vehicle_id").agg(
        F.sum("stops").cast("long").alias("stops"),
        F.sum(F.when(has_cost, F.col("stops")).otherwise(0)).cast("long").alias("priced_stops"),
        exact_sum("km").alias("km"),
        rounded_sum_of_products(F.when(has_cost, F.col("km")), "cost_in_force", 2).alias("freight_cost"),
    )
    return agg.select(
        "vehicle_id",
        "stops",
        "priced_stops",
        round_half_away("km", 1).alias("total_km"),
        "freight_cost",
    )
