"""Lasting changes in the volume that producers deliver."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from supplyflow.functions.numeric import is_finite

# Weeks that a level must last.
LEAST_WEEKS = 4
# Costs closer than this share of the series' own spread count as equal.
TOLERANCE = 1e-9


def cut_series(volumes: np.ndarray, least: int = LEAST_WEEKS) -> list[int]:
    """Where to cut a series so that its stretches are even within and few in number.

    The cost of a cut series is the squared distance of all values from their
    stretch's mean, and a penalty for each cut that grows with how much
    neighbouring values differ anyway. The cheapest way to cut the first j
    values is found for every j in turn, so the result is the best of all.
    """
    n = len(volumes)
    spread = np.ptp(volumes) if n else 0.0
    if n < 2 * least or not spread:
        return []
    values = (volumes - volumes.mean()) / spread  # so that the unit of volume doesn't matter
    penalty = 2 * np.log(n) * np.mean(np.diff(values) ** 2)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    cost, cuts, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -penalty
    for j in range(least, n + 1):
        i = np.arange(0, j - least + 1)
        within = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
        total = cost[i] + within + penalty
        near = np.flatnonzero(total <= total.min() + TOLERANCE)
        best = near[np.argmin(cuts[near])]
        cost[j], cuts[j], before[j] = total[best], cuts[best] + 1, best
    found = []
    while before[n]:
        n = before[n]
        found.append(int(n))
    return found[::-1]


@F.pandas_udf(ArrayType(IntegerType()))
def _cuts(series: pd.Series) -> pd.Series:
    return pd.Series([cut_series(np.asarray(x, dtype=float)) for x in series], dtype=object)


def volume_level_shifts(deliveries: DataFrame) -> DataFrame:
    """The first week of each new level of a producer, with the mean volume before and from then on.

    A producer has one value a week, so its series is bounded by the calendar.
    Copies of a week count once; weeks without a finite volume are left out and
    not filled in.
    """
    weeks = deliveries.where(F.col("volume_l").isNotNull() & is_finite("volume_l"))
    weeks = weeks.groupBy("producer_id", "week_start").agg(F.max("volume_l").alias("volume_l"))
    series = weeks.groupBy("producer_id").agg(F.sort_array(F.collect_list(F.struct("week_start", "volume_l"))).alias("weeks"))
    cuts = series.withColumn("cuts", _cuts(F.col("weeks.volume_l"))).where(F.size("cuts") > 0)
    edges = F.concat(F.array(F.lit(0)), "cuts", F.array(F.size("weeks")))
    shifts = cuts.withColumn("edges", edges).select("producer_id", "weeks", "edges", F.posexplode("cuts").alias("k", "cut"))

    def level(start, stop):
        part = F.slice(F.col("weeks.volume_l"), start + 1, stop - start)
        return F.aggregate(part, F.lit(0.0), lambda total, x: total + x) / (stop - start)

    return shifts.select(
        "producer_id",
        F.get("weeks", F.col("cut"))["week_start"].alias("shift_week"),
        level(F.get("edges", F.col("k")), F.col("cut")).alias("level_before_l"),
        level(F.col("cut"), F.get("edges", F.col("k") + 2)).alias("level_after_l"),
    )
