"""How far the values that land in a week depart from all that landed before."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values worked on together; a task holds this many times the number of weeks.
TOGETHER = 20_000


def landed_values(table: DataFrame, name: str, numbers: Sequence[str], texts: Sequence[str] = ()) -> DataFrame:
    """How often each value of the watched columns landed in each week (from Monday on).

    ``number`` or ``text`` has the value; both are null where it is missing, as NaN is too.
    """
    cells = [
        F.struct(
            F.lit(f"{name}.{c}").alias("column_name"),
            F.when(~F.isnan(c), F.col(c)).cast("double").alias("number"),
            F.lit(None).cast("string").alias("text"),
        )
        for c in numbers
    ] + [
        F.struct(F.lit(f"{name}.{c}").alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text"))
        for c in texts
    ]
    week = F.date_trunc("week", "loaded_at").cast("date").alias("week_start")
    rows = table.where("loaded_at is not null").select(week, F.explode(F.array(*cells)).alias("cell"))
    return rows.select("week_start", "cell.*").groupBy("column_name", "week_start", "number", "text").agg(F.count("*").alias("n"))


def largest_gaps(week: np.ndarray, value: np.ndarray, n: np.ndarray, before: np.ndarray, totals: np.ndarray, running: bool):
    """For each week the largest difference between its share of values <= x and that of all earlier weeks.

    ``week`` has numbers from 0, ``before`` the counts of smaller values in other
    tasks and ``totals`` those of all values. Unless ``running``, it is half the
    summed difference between the shares of single values instead.
    """
    _, place = np.unique(value, return_inverse=True)
    order = np.argsort(place, kind="stable")
    week, place, n = week[order], place[order], n[order]
    earlier = np.cumsum(totals) - totals
    gaps = np.zeros(len(totals))
    for first in range(0, place[-1] + 1, TOGETHER):
        a, b = np.searchsorted(place, [first, first + TOGETHER])
        counts = np.zeros((place[b - 1] - first + 1, len(totals)))
        np.add.at(counts, (place[a:b] - first, week[a:b]), n[a:b])
        if running:
            counts = before + np.cumsum(counts, axis=0)
            before = counts[-1]
        shares = counts / np.maximum(totals, 1)
        shares_before = (np.cumsum(counts, axis=1) - counts) / np.maximum(earlier, 1)
        apart = np.abs(shares - shares_before)
        gaps = np.maximum(gaps, apart.max(axis=0)) if running else gaps + apart.sum(axis=0) / 2
    return gaps


def landing_drift(values: DataFrame) -> DataFrame:
    """Missing values and drift of every watched column and week but a table's first.

    Drift lies between 0 (the week looks like everything before it) and 1. For
    numbers it is the largest difference between the two shares of values <= x
    (Kolmogorov-Smirnov), for text half the summed differences between the shares
    of each text (total variation). It is null if there is nothing to compare.

    The counted values are sorted into ranges. Each range is worked on by itself,
    from the number of smaller values in the ranges before it, so no task sees a
    whole column. Only one row per column and week comes to the driver.
    """
    spark = values.sparkSession
    values = values.checkpoint()
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    weekly = values.groupBy("column_name", "week_start").agg(
        F.sum("n").alias("rows"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("known")
    )
    weekly = weekly.orderBy("column_name", "week_start").toPandas()
    weeks = sorted(set(weekly["week_start"]))
    number_of = {week: k for k, week in enumerate(weeks)}
    totals, report = {}, []
    for name, own in weekly.groupby("column_name"):
        totals[name] = np.zeros(len(weeks))
        totals[name][[number_of[w] for w in own["week_start"]]] = own["known"]
        rows = known_rows = 0
        for week, n, k in zip(own["week_start"], own["rows"].tolist(), own["known"].tolist()):
            if rows:
                report.append((name, week, 100 * (n - k) / n, 100 * (rows - known_rows) / rows, k > 0 and known_rows > 0))
            rows, known_rows = rows + n, known_rows + k
    schema = "column_name string, week_start date, missing_pct double, missing_pct_before double, comparable boolean"
    report = spark.createDataFrame(report, schema)

    ranges = values.where(known).repartitionByRange("column_name", "number", "text")
    ranges = ranges.withColumn("part", F.spark_partition_id()).checkpoint()
    held = ranges.groupBy("column_name", "part", "week_start").agg(F.sum("n").alias("n"))
    all_weeks = F.explode(F.array(*[F.lit(w) for w in weeks]).cast("array<date>")).alias("week_start")
    places = held.select("column_name", "part").distinct().select("*", all_weeks)
    earlier = Window.partitionBy("column_name", "week_start").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    smaller = places.join(held, ["column_name", "part", "week_start"], "left")
    smaller = smaller.select(
        F.col("part").alias("place"),
        F.col("column_name").alias("name"),
        F.col("week_start").alias("week"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"),
    )

    def gaps(part: pd.DataFrame, smaller: pd.DataFrame) -> pd.DataFrame:
        found = []
        for name, own in part.groupby("column_name"):
            before = np.zeros(len(weeks))
            carried = smaller[smaller["name"] == name]
            before[carried["week"].map(number_of)] = carried["n"]
            running = bool(own["text"].isna().all())
            value = own["number"].to_numpy() if running else own["text"].to_numpy(dtype=object)
            week, n = own["week_start"].map(number_of).to_numpy(), own["n"].to_numpy()
            gap = largest_gaps(week, value, n, before, totals[name], running)
            found.append(pd.DataFrame({"column_name": name, "week_start": weeks, "gap": gap, "running": running}))
        return pd.concat(found)

    found = ranges.groupBy("part").cogroup(smaller.groupBy("place")).applyInPandas(
        gaps, "column_name string, week_start date, gap double, running boolean"
    )
    drift = F.when(F.bool_and("running"), F.max("gap")).otherwise(F.sum("gap")).alias("drift")
    found = found.groupBy("column_name", "week_start").agg(drift)
    return report.join(found, ["column_name", "week_start"], "left").select(
        "column_name", "week_start", "missing_pct", "missing_pct_before", F.when(F.col("comparable"), F.col("drift")).alias("drift")
    )
