"""Learning from plant verdicts: load rejection risk and producers behind acid loads.

Features are built with grouped aggregations at the truck-day and
producer grain, so their cost grows with the route plan, not with the stop
log. The risk model is a Spark ML logistic regression trained on earlier days
and applied to later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.numeric import is_finite
from supplyflow.functions.time import to_day
from supplyflow.operators.contract import temperature_excursion
from supplyflow.operators.rollups import is_rejected
from supplyflow.operators.sequences import WARM_ABOVE_C, rank_rows

ACID_PREFIX = "Acidez"
# Pseudo-count pulling a producer with few loads towards the overall acid rate.
ACID_PRIOR_LOADS = 5.0
# History features: a truck or producer with no training loads starts at this
# rejection share (about the plant's overall rate), weighted as this many loads.
PRIOR_REJECTION_RATE = 0.08
PRIOR_LOADS = 1.0


def truck_day_labels(batches: DataFrame) -> DataFrame:
    """One row per (vehicle_id, received_on) in batches: rejected if any row is."""
    return batches.groupBy("vehicle_id", "received_on").agg(F.max(is_rejected()).alias("rejected"))


def acid_truck_days(batches: DataFrame) -> DataFrame:
    """Truck-days with a batch row rejected for acidity (reason starting with 'Acidez')."""
    acid = is_rejected() & F.col("rejection_reason").startswith(ACID_PREFIX)
    return batches.where(acid).select("vehicle_id", F.col("received_on").alias("day")).distinct()


def producer_loads(clean: DataFrame) -> DataFrame:
    """Distinct (producer_id, vehicle_id, day): a producer's milk on a truck-day."""
    return clean.select("producer_id", "vehicle_id", to_day("collected_at").alias("day")).distinct()


def acid_risk_producers(clean: DataFrame, batches: DataFrame, before: dt.date) -> DataFrame:
    """Score producers by how often loads carrying their milk were rejected for acid.

    Only truck-days before ``before`` are used. The score is the producer's
    share of acid loads, smoothed towards the overall share with
    ``ACID_PRIOR_LOADS`` pseudo-loads, so one unlucky load does not rank a
    small producer first. Rank 1 is the riskiest; ties go to the lower id.
    """
    loads = producer_loads(clean).where(F.col("day") < F.lit(before))
    acid = acid_truck_days(batches).withColumn("acid", F.lit(1))
    labelled = loads.join(acid, ["vehicle_id", "day"], "left").withColumn("acid", F.coalesce("acid", F.lit(0)))
    # One row per producer, materialised once in the shared checkpoint folder:
    # the overall rate and the distributed ranking both read it again.
    per_producer = (
        labelled.groupBy("producer_id")
        .agg(F.count(F.lit(1)).alias("loads"), F.sum("acid").alias("acid_loads"))
        .checkpoint(eager=True)
    )
    overall = per_producer.select(F.sum("acid_loads") / F.sum("loads")).scalar()
    score = (F.col("acid_loads") + F.lit(ACID_PRIOR_LOADS) * overall) / (F.col("loads") + F.lit(ACID_PRIOR_LOADS))
    scored = per_producer.select("producer_id", score.alias("acid_risk"))
    return rank_rows(scored, [F.desc("acid_risk"), F.asc("producer_id")], "rank").select(
        "producer_id", "acid_risk", "rank"
    )


def _truck_day_features(pickups: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per truck-day: load size, distance and cold-chain readings of its pickups."""
    t = F.col("temperature_c")
    reading = t.isNotNull() & is_finite(t)
    per_day = pickups.groupBy("vehicle_id", to_day("collected_at").alias("received_on")).agg(
        F.count(F.lit(1)).cast("double").alias("stops"),
        F.sum("volume_l").alias("volume"),
        F.sum("distance_km").alias("distance"),
        F.avg(F.when(reading, t)).alias("mean_temp"),
        F.max(F.when(reading, t)).alias("max_temp"),
        F.count_if(reading & (t > F.lit(WARM_ABOVE_C))).cast("double").alias("warm_readings"),
        F.count_if(temperature_excursion()).cast("double").alias("excursions"),
        F.count_if(t.isNull()).cast("double").alias("missing_readings"),
        F.avg(F.hour("collected_at")).alias("mean_hour"),
    )
    tanks = vehicles.select("vehicle_id", F.col("capacity_l").cast("double").alias("capacity"))
    return per_day.join(tanks, "vehicle_id", "left").withColumn(
        "fill", F.when(F.col("capacity") > 0, F.col("volume") / F.col("capacity"))
    )


def _history_features(clean: DataFrame, labels: DataFrame, train_before: dt.date) -> DataFrame:
    """Per truck-day: how often the truck and the producers on it were rejected
    on training days, leaving the truck-day's own label out."""
    train = labels.where(F.col("received_on") < F.lit(train_before)).select(
        "vehicle_id", "received_on", F.col("rejected").cast("double").alias("y")
    )
    truck = train.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("truck_n"), F.sum("y").alias("truck_y"))
    loads = producer_loads(clean).withColumnRenamed("day", "received_on")
    producer = (
        loads.join(train, ["vehicle_id", "received_on"], "inner")
        .groupBy("producer_id")
        .agg(F.count(F.lit(1)).alias("prod_n"), F.sum("y").alias("prod_y"))
    )
    own = labels.select("vehicle_id", "received_on", F.col("rejected").cast("double").alias("own_y"))
    own = own.withColumn(
        "own_y", F.when(F.col("received_on") < F.lit(train_before), F.col("own_y")).otherwise(F.lit(0.0))
    ).withColumn("own_n", F.when(F.col("received_on") < F.lit(train_before), 1.0).otherwise(0.0))
    per_load = loads.join(producer, "producer_id", "left").join(own, ["vehicle_id", "received_on"], "left")
    n_excl = F.coalesce(F.col("prod_n"), F.lit(0.0)) - F.coalesce(F.col("own_n"), F.lit(0.0))
    y_excl = F.coalesce(F.col("prod_y"), F.lit(0.0)) - F.coalesce(F.col("own_y"), F.lit(0.0))
    per_load = per_load.withColumn("producer_rate", (y_excl + F.lit(PRIOR_REJECTION_RATE * PRIOR_LOADS)) / (n_excl + F.lit(PRIOR_LOADS)))
    producers = per_load.groupBy("vehicle_id", "received_on").agg(
        F.max("producer_rate").alias("max_producer_rate"),
        F.avg("producer_rate").alias("mean_producer_rate"),
        F.count(F.lit(1)).cast("double").alias("producers"),
    )
    with_truck = own.join(truck, "vehicle_id", "left")
    tn = F.coalesce(F.col("truck_n"), F.lit(0.0)) - F.col("own_n")
    ty = F.coalesce(F.col("truck_y"), F.lit(0.0)) - F.col("own_y")
    trucks = with_truck.select(
        "vehicle_id", "received_on", ((ty + F.lit(PRIOR_REJECTION_RATE * PRIOR_LOADS)) / (tn + F.lit(PRIOR_LOADS))).alias("truck_rate")
    )
    return trucks.join(producers, ["vehicle_id", "received_on"], "left")


FEATURES = [
    "stops", "volume", "distance", "mean_temp", "max_temp", "warm_readings", "excursions",
    "missing_readings", "mean_hour", "capacity", "fill", "truck_rate", "max_producer_rate",
    "mean_producer_rate", "producers",
]


def rejection_risk_model(
    pickups: DataFrame,
    clean: DataFrame,
    vehicles: DataFrame,
    batches: DataFrame,
    train_before: dt.date,
) -> DataFrame:
    """Train a logistic regression on truck-days received before ``train_before``
    and score the truck-days received on or after it.

    A scored truck-day's own pH, status and reason are never used: its
    features come from its pickups and from labels of training days.
    """
    labels = truck_day_labels(batches)
    rows = (
        labels.join(_truck_day_features(pickups, vehicles), ["vehicle_id", "received_on"], "left")
        .join(_history_features(clean, labels, train_before), ["vehicle_id", "received_on"], "left")
        .fillna(0.0, subset=FEATURES)
        .withColumn("label", F.col("rejected").cast("double"))
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    train = rows.where(F.col("received_on") < F.lit(train_before))
    scored = rows.where(F.col("received_on") >= F.lit(train_before))
    if train.isEmpty():
        # Nothing to learn from: every truck-day gets the same, uninformed score.
        probability = F.lit(0.5)
    else:
        fitted = Pipeline(stages=[assembler, scaler, model]).fit(train)
        probability = _probability(fitted.stages[1], fitted.stages[2])
    return scored.select(
        "vehicle_id",
        "received_on",
        F.col("rejected").cast("boolean").alias("rejected"),
        probability.alias("rejection_probability"),
    )


def _probability(scaler, model) -> Column:
    """The fitted model's probability of rejection as a column expression.

    Standardising and the logistic link are written out from the fitted means,
    deviations and coefficients (one number per feature), so scoring runs in
    generated code without shipping the model to the executors.
    """
    z = F.lit(float(model.intercept))
    for name, mean, std, weight in zip(FEATURES, scaler.mean, scaler.std, model.coefficients):
        if std > 0:
            z = z + F.lit(float(weight)) * (F.col(name) - F.lit(float(mean))) / F.lit(float(std))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
