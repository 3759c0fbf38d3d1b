"""Jobs that learn from plant verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supplyflow.operators import cleanse, models
from supplyflow.sources.tables import RawTables

# Truck-days received before this date train the risk model; later ones are scored.
RISK_TRAIN_BEFORE = dt.date(2026, 3, 24)
# Truck-days before this date teach which producers drive acid loads.
ACID_LEARN_BEFORE = dt.date(2026, 3, 21)


def rejection_risk_model(spark: SparkSession, data_dir: str, train_before: dt.date = RISK_TRAIN_BEFORE) -> DataFrame:
    """Rejection probability of each truck-day on or after ``train_before``, learned from earlier days."""
    t = RawTables(spark, data_dir)
    clean = cleanse.clean_pickups(t.pickups, t.producers)
    return models.rejection_risk_model(t.pickups, clean, t.vehicles, t.batches, train_before)


def acid_risk_producers(spark: SparkSession, data_dir: str, before: dt.date = ACID_LEARN_BEFORE) -> DataFrame:
    """Producers ranked by how often loads carrying their milk were rejected for acidity."""
    t = RawTables(spark, data_dir)
    return models.acid_risk_producers(cleanse.clean_pickups(t.pickups, t.producers), t.batches, before)
