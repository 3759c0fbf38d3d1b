"""Forecast of the milk that each producer will deliver in the coming days."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import exact_sum
from supplyflow.functions.time import ntz_literal, to_day

# Choices tried on the past: days in which a day's weight halves (0: never), days of an
# average producer mixed into each one's own, and the factor that the forecast is lowered by.
HALF_LIVES = (7, 14, 28, 0)
PRIOR_DAYS = (0, 1, 2, 4, 8)
FACTORS = (0.8, 0.9, 1.0)


@dataclass(frozen=True)
class Setting:
    half_life: int
    prior_days: int
    factor: float


SETTINGS = [Setting(*x) for x in product(HALF_LIVES, PRIOR_DAYS, FACTORS)]


def weekday_shares(daily: DataFrame) -> dict[int, float]:
    """Volume of each weekday (1 is Sunday) relative to an average day, from all producers' days together.

    A week is needed to tell; before that all days count alike.
    """
    per_day = daily.groupBy("day").agg(F.sum("volume_l").alias("volume_l"))
    rows = per_day.groupBy(F.dayofweek("day").alias("weekday")).agg(F.avg("volume_l").alias("volume_l")).collect()
    if len(rows) < 7 or min(r["volume_l"] for r in rows) <= 0:
        return dict.fromkeys(range(1, 8), 1.0)
    average = sum(r["volume_l"] for r in rows) / 7
    return {r["weekday"]: r["volume_l"] / average for r in rows}


class Levels:
    """Daily volume of each producer as seen at the end of a day, for every setting.

    A producer's volume is divided by the weight of the calendar's days, each
    worth its weekday's share, so days without a pickup lower the level.
    """

    def __init__(self, first: dt.date, end: dt.date, shares: dict[int, float], days: int):
        self.first, self.end, self.shares, self.days = first, end, shares, days

    def _weight(self, age: float, half_life: int) -> float:
        return 0.5 ** (age / half_life) if half_life else 1.0

    def _calendar(self, half_life: int) -> float:
        total = 0.0
        for age in range((self.end - self.first).days):
            day = self.end - dt.timedelta(days=age + 1)
            total += self._weight(age, half_life) * self.shares[day.isoweekday() % 7 + 1]
        return total

    def volumes(self) -> list[Column]:
        """Weighted volume of a producer's days before the end, one for each half-life."""
        age = F.date_diff(F.lit(self.end), F.col("day")) - 1
        past = F.when(age >= 0, F.col("volume_l"))
        weighted = {h: past * F.pow(F.lit(0.5), age / h) if h else past for h in HALF_LIVES}
        return [F.coalesce(F.sum(x), F.lit(0.0)).alias(f"past_{h}") for h, x in weighted.items()]

    def forecast(self, setting: Setting, average: Column) -> Column:
        """Volume of the coming days; ``average`` is the daily volume of an average producer."""
        total = F.col(f"past_{setting.half_life}") + setting.prior_days * average
        ahead = sum(self.shares[(self.end + dt.timedelta(days=k)).isoweekday() % 7 + 1] for k in range(self.days))
        level = total / (self._calendar(setting.half_life) + setting.prior_days)
        return F.greatest(setting.factor * ahead * level, F.lit(0.0))


def best_setting(daily: DataFrame, first: dt.date, end: dt.date, shares: dict[int, float], days: int) -> Setting:
    """The setting that would have forecast the latest known days best, over all producers.

    All settings are tried in one pass, which returns one number for each.
    """
    start = end - dt.timedelta(days=days)
    if start <= first:
        return Setting(0, 0, 1.0)
    levels = Levels(first, start, shares, days)
    actual = F.coalesce(F.sum(F.when(F.col("day") >= F.lit(start), F.col("volume_l"))), F.lit(0.0)).alias("actual")
    producers = daily.groupBy("producer_id").agg(*levels.volumes(), actual).where("past_0 > 0")
    averages = producers.agg(F.avg("past_0").alias("average")).collect()[0]["average"]
    if averages is None:
        return Setting(0, 0, 1.0)
    average = F.lit(averages / (start - first).days)
    errors = producers.agg(
        *[F.sum(F.abs(levels.forecast(s, average) - F.col("actual"))).alias(str(k)) for k, s in enumerate(SETTINGS)]
    )
    return SETTINGS[min(enumerate(errors.collect()[0]), key=lambda x: x[1])[0]]


def supply_forecast(clean: DataFrame, landed: DataFrame, cutoff: dt.datetime, days: int = 7) -> DataFrame:
    """Litres expected from each producer in the ``days`` from ``cutoff``, beside what was collected.

    ``landed`` has the pickups of registered producers that were known at the
    cutoff; the forecast rests on them alone. ``clean`` has all of them.

    A producer's level is its average daily volume, recent days weighing more,
    drawn towards that of an average producer, since a few stops tell little. How
    much of either is best is learnt from how well the latest known days would
    have been forecast.
    """
    volume = F.col("volume_l")
    known = landed.where(volume.isNotNull() & ~F.isnan(volume))
    daily = known.groupBy("producer_id", to_day("collected_at").alias("day")).agg(exact_sum("volume_l").alias("volume_l"))
    end = cutoff.date()
    first = daily.agg(F.min("day").alias("first")).collect()[0]["first"] or end - dt.timedelta(days=1)
    shares = weekday_shares(daily)
    setting = best_setting(daily, first, end, shares, days)
    levels = Levels(first, end, shares, days)
    producers = daily.groupBy("producer_id").agg(*levels.volumes())
    average = producers.agg(F.avg("past_0") / max(1, (end - first).days)).scalar()
    forecast = producers.select("producer_id", levels.forecast(setting, average).alias("forecast_l"))

    until = cutoff + dt.timedelta(days=days)
    ahead = (F.col("collected_at") >= ntz_literal(cutoff)) & (F.col("collected_at") < ntz_literal(until))
    actual = clean.where(ahead & volume.isNotNull() & ~F.isnan(volume))
    actual = actual.groupBy("producer_id").agg(exact_sum("volume_l").alias("actual_l"))
    return forecast.join(actual, "producer_id", "left").select(
        "producer_id", "forecast_l", F.coalesce("actual_l", F.lit(0.0)).alias("actual_l")
    )
