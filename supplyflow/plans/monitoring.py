"""Jobs for the operational reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyflow.operators import cleanse, drift, monitoring, rollups, trends, warmth
from supplyflow.sources.tables import RawTables


def _clean(t: RawTables) -> DataFrame:
    return cleanse.clean_pickups(t.pickups, t.producers)


def _daily(t: RawTables) -> DataFrame:
    return rollups.known_daily_totals(t.pickups, t.producers)


def trace_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected batch with the producers whose milk was on the load and their shares."""
    t = RawTables(spark, data_dir)
    return monitoring.trace_rejections(t.batches, _daily(t))


def rejection_rate_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each producer's pickup days on which a truck carrying its milk was rejected."""
    t = RawTables(spark, data_dir)
    return monitoring.rejection_rate_by_producer(_daily(t), t.batches, t.producers)


def rejection_rate_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck: batches, rejections, temperature rejections and the rejection rate."""
    return monitoring.rejection_rate_by_vehicle(RawTables(spark, data_dir).batches)


def rejected_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rejected batch: stops, discarded milk and freight spent collecting it."""
    t = RawTables(spark, data_dir)
    return monitoring.rejected_load_losses(t.batches, _daily(t), t.vehicles)


def rejection_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected loads and lost volume per stated reason."""
    t = RawTables(spark, data_dir)
    return monitoring.rejection_reason_summary(t.batches, _daily(t), t.vehicles)


def cold_chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck: readings, sensor gaps, excursions, mean and peak temperature."""
    return monitoring.cold_chain_summary(RawTables(spark, data_dir).pickups)


def producer_idle_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each producer's delivered volume falls short of its declared capacity."""
    t = RawTables(spark, data_dir)
    return monitoring.producer_idle_capacity(_daily(t), t.producers)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups more than three standard deviations from their producer's mean volume."""
    t = RawTables(spark, data_dir)
    return monitoring.volume_anomalies(t.pickups, t.producers)


def late_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups that landed on a later day than they were collected, with the delay."""
    return monitoring.late_pickups(RawTables(spark, data_dir).pickups)


def anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row defect profile of the raw facts."""
    t = RawTables(spark, data_dir)
    return monitoring.anomaly_profile(t.pickups, t.batches)


def producer_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume per producer and the change against the previous calendar week."""
    t = RawTables(spark, data_dir)
    return trends.producer_volume_trend(_daily(t))


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant verdicts that landed after their receiving day, with the delay in days."""
    return trends.late_batches(RawTables(spark, data_dir).batches)


def municipality_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producers, active days, volume and volume at risk per conformed town."""
    t = RawTables(spark, data_dir)
    return trends.municipality_supply(_daily(t), t.batches, t.producers, t.municipalities)


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck-day: stops, producers, kilometres, volume, litres per kilometre and route span."""
    return trends.route_efficiency(_clean(RawTables(spark, data_dir)))


def landing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's landed pickups and batches depart from everything before, per column."""
    t = RawTables(spark, data_dir)
    pickups = drift.landed_values(t.pickups, "pickups", ["volume_l", "temperature_c", "distance_km"])
    return drift.landing_drift(pickups.union(drift.landed_values(t.batches, "batches", ["ph"], ["status", "rejection_reason"])))


def warm_milk_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected milk temperature per producer and per truck, told apart from each other."""
    return warmth.warm_milk_sources(cleanse.dedupe_pickups(RawTables(spark, data_dir).pickups))
