"""Tank trips: a truck's stops of one day grouped into as few tank loads as possible."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from supplyflow.functions.time import to_day

# Litres a load may exceed the tank by, so that the rounding of sums does not matter.
SLACK_L = 0.001
# Placements tried to save a trip of one truck-day before the plan at hand is kept.
MOST_TRIED = 500
# Stops planned together; a busier truck-day is split into parts of about this size.
STOPS_TOGETHER = 4096


def fewest_trips(volumes: list[float], capacity: float) -> int:
    """A number of trips that no plan can go below."""
    over_half = sum(v > (capacity + SLACK_L) / 2 for v in volumes)
    return max(over_half, int(-(-sum(volumes) // (capacity + SLACK_L))))


def best_fit(volumes: list[float], capacity: float) -> list[int]:
    """Trip of each stop, from 0, for volumes in descending order: the fullest load that still has room."""
    loads: list[tuple[float, int]] = []  # room and trip, least room first
    trips = []
    for volume in volumes:
        k = bisect_left(loads, (volume, -1))
        room, trip = loads.pop(k) if k < len(loads) else (capacity + SLACK_L, len(loads))
        trips.append(trip)
        insort(loads, (room - volume, trip))
    return trips


def search(volumes: list[float], capacity: float, n_trips: int, most_tried: int) -> list[int] | None:
    """Trip of each stop with n_trips trips, for volumes in descending order; None if none was found in time."""
    rooms, trips, tried = [capacity + SLACK_L] * n_trips, [], 0

    def place(k: int) -> bool:
        nonlocal tried
        if k == len(volumes):
            return True
        seen = set()
        for trip in sorted(range(n_trips), key=rooms.__getitem__):
            room = rooms[trip]
            # Loads with the same room are alike, so one of them is enough.
            if room < volumes[k] or room in seen:
                continue
            seen.add(room)
            tried += 1
            if tried > most_tried:
                return False
            rooms[trip] -= volumes[k]
            trips.append(trip)
            if place(k + 1):
                return True
            rooms[trip] = room
            trips.pop()
        return False

    return trips if len(volumes) <= most_tried and place(0) else None


def pack_stops(volumes: list[float], capacity: float, most_tried: int = MOST_TRIED) -> list[int]:
    """Trip of each stop, from 1 without gaps, with few trips.

    Stops are placed largest first where they fit best. If that takes more
    trips than the lower bound, a search tries to save one.
    """
    order = sorted(range(len(volumes)), key=lambda k: -volumes[k])
    ordered = [volumes[k] for k in order]
    trips = best_fit(ordered, capacity)
    while max(trips) + 1 > fewest_trips(ordered, capacity):
        fewer = search(ordered, capacity, max(trips), most_tried)
        if fewer is None:
            break
        trips = fewer
    found = [0] * len(volumes)
    for k, trip in zip(order, trips):
        found[k] = trip + 1
    return found


@F.pandas_udf(ArrayType(IntegerType()))
def _trips(volumes: pd.Series, capacities: pd.Series) -> pd.Series:
    return pd.Series([pack_stops(v.tolist(), c) for v, c in zip(volumes, capacities)], dtype=object)


def plan_tank_trips(latest: DataFrame, vehicles: DataFrame, stops_together: int = STOPS_TOGETHER) -> DataFrame:
    """The tank trip that each stop of a truck-day belongs to, with as few trips as fit.

    ``latest`` has one row per pickup. A stop is never split. It has no trip if
    no tank can take it: without a positive volume within its truck's capacity,
    or on a truck that is unknown or has no capacity.

    A truck-day with more than ``stops_together`` stops is planned in parts; each
    part fills many tanks, so the last one of it hardly matters.
    """
    stops = latest.select("pickup_id", "vehicle_id", to_day("collected_at").alias("day"), "volume_l")
    stops = stops.join(vehicles.select("vehicle_id", "capacity_l"), "vehicle_id", "left")
    fits = F.coalesce((F.col("volume_l") > 0) & (F.col("volume_l") <= F.col("capacity_l")), F.lit(False))
    planned = stops.where(fits)
    counts = planned.groupBy("vehicle_id", "day").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > stops_together)
    planned = planned.join(counts, ["vehicle_id", "day"], "left")
    parts = F.coalesce(F.ceil(F.col("n") / stops_together), F.lit(1))
    loads = (
        planned.withColumns({"parts": parts, "part": F.pmod(F.xxhash64("pickup_id"), parts)})
        .groupBy("vehicle_id", "day", "parts", "part")
        .agg(F.collect_list(F.struct("pickup_id", "volume_l")).alias("stops"), F.first("capacity_l").alias("capacity_l"))
        .withColumn("trips", _trips(F.col("stops.volume_l"), F.col("capacity_l").cast("double")))
        .checkpoint()
    )
    # Trips are numbered on from one part of a truck-day to the next; only split truck-days take part.
    before = Window.partitionBy("vehicle_id", "day").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = loads.where("parts > 1").select(
        "vehicle_id", "day", "part", F.sum(F.array_max("trips")).over(before).alias("earlier")
    )
    loads = loads.join(numbered, ["vehicle_id", "day", "part"], "left")
    stop = F.explode(F.arrays_zip("stops", "trips")).alias("stop")
    trips = loads.select("vehicle_id", "day", "earlier", stop).select(
        "stop.stops.pickup_id",
        "vehicle_id",
        "day",
        "stop.stops.volume_l",
        (F.col("stop.trips") + F.coalesce("earlier", F.lit(0))).cast("long").alias("trip"),
    )
    return trips.unionByName(stops.where(~fits).drop("capacity_l").withColumn("trip", F.lit(None).cast("long")))
