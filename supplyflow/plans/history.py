"""Jobs over the fleet exports and the ordered per-truck readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyflow.operators import cleanse, history, levels, sequences
from supplyflow.sources.tables import RawTables


def audit_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each truck's cost per km between consecutive weekly exports."""
    return history.audit_cost_changes(RawTables(spark, data_dir).fleet_snapshots)


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each truck's register attributes from the weekly exports."""
    return history.vehicle_history(RawTables(spark, data_dir).fleet_snapshots)


def freight_cost_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight per truck priced at the cost per km in force on each pickup's date."""
    t = RawTables(spark, data_dir)
    return history.freight_cost_point_in_time(cleanse.clean_pickups(t.pickups, t.producers), t.fleet_snapshots)


def impute_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing temperatures filled from the truck's previous five readings."""
    return sequences.impute_moving_average(RawTables(spark, data_dir).pickups)


def refrigeration_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three consecutive warm readings per truck."""
    return sequences.refrigeration_failure_runs(RawTables(spark, data_dir).pickups)


def volume_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a producer's delivered volume moved to a lasting new level."""
    return levels.volume_level_shifts(RawTables(spark, data_dir).past_deliveries)
