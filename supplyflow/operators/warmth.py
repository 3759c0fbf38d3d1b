"""Whether warm milk comes from the farm or from the truck that carried it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def warm_milk_sources(pickups: DataFrame, shrinkage: float = 5.0, tolerance: float = 1e-5) -> DataFrame:
    """The temperature to expect of each producer's milk and in each truck, the other side set aside.

    A reading is explained by the mean of all, a number for its producer and one
    for its truck. The numbers minimise the squared errors plus ``shrinkage``
    times their own squares, which keeps those with few readings near the mean.

    Readings are first added up per producer and truck. Given the trucks'
    numbers, those of the producers follow at once; what is left is a system of
    equations for the trucks, solved by conjugate gradients. Each step joins the
    sums with one number per truck. No number is then off by more than
    ``tolerance`` degrees.

    Rows without a producer or a finite temperature are left out.
    """
    readings = pickups.where("producer_id is not null and vehicle_id is not null")
    readings = readings.where(F.abs("temperature_c") < float("inf"))
    sums = readings.groupBy("producer_id", "vehicle_id").agg(
        F.count("*").alias("n"), F.sum("temperature_c").alias("total")
    ).checkpoint()
    mean = F.lit(sums.agg(F.sum("total") / F.sum("n")).first()[0]).cast("double")

    excess = (F.col("total") - F.col("n") * mean).alias("excess")
    pairs = sums.select("producer_id", "vehicle_id", "n", excess)
    producers = pairs.groupBy("producer_id").agg(F.sum("n").alias("readings"), F.sum("excess").alias("producer_excess"))
    weight = F.col("readings") + shrinkage
    pairs = pairs.join(producers, "producer_id").withColumn("share", F.col("n") / weight).checkpoint()

    def carried(numbers: DataFrame) -> DataFrame:
        """For each producer the sum, over its readings, of the trucks' numbers."""
        return pairs.join(numbers, "vehicle_id").groupBy("producer_id").agg(F.sum(F.col("n") * F.col("number")).alias("carried"))

    # Each equation's numbers, in absolute terms, exceed its others by `margin`; so an error is at most remainder / margin.
    trucks = pairs.groupBy("vehicle_id").agg(
        F.sum("n").alias("readings"),
        (F.sum("n") + shrinkage).alias("scale"),
        (F.sum(F.col("share") * shrinkage) + shrinkage).alias("margin"),
        F.lit(0.0).alias("number"),
        F.sum(F.col("excess") - F.col("share") * F.col("producer_excess")).alias("remainder"),
    )
    trucks = trucks.withColumn("step", F.col("remainder") / F.col("scale"))
    while True:
        moved = pairs.join(carried(trucks.select("vehicle_id", F.col("step").alias("number"))), "producer_id")
        moved = moved.groupBy("vehicle_id").agg(F.sum(F.col("share") * F.col("carried")).alias("back"))
        trucks = trucks.join(moved, "vehicle_id").withColumn("change", F.col("scale") * F.col("step") - F.col("back"))
        trucks = trucks.drop("back").checkpoint()
        size, slope, mixed, square, error = trucks.agg(
            F.sum(F.col("remainder") ** 2 / F.col("scale")),
            F.sum(F.col("step") * F.col("change")),
            F.sum(F.col("remainder") * F.col("change") / F.col("scale")),
            F.sum(F.col("change") ** 2 / F.col("scale")),
            F.max(F.abs("remainder") / F.col("margin")),
        ).first()
        if error is None or error <= tolerance:
            break
        length = size / slope
        kept = max(size - 2 * length * mixed + length**2 * square, 0.0) / size
        trucks = trucks.withColumn("number", F.col("number") + length * F.col("step"))
        trucks = trucks.withColumn("remainder", F.col("remainder") - length * F.col("change")).drop("change")
        trucks = trucks.withColumn("step", F.col("remainder") / F.col("scale") + kept * F.col("step"))

    own = (F.col("producer_excess") - F.col("carried")) / weight
    farms = producers.join(carried(trucks.select("vehicle_id", "number")), "producer_id")
    farms = farms.select(F.lit("producer").alias("source"), F.col("producer_id").alias("source_id"), "readings", (mean + own).alias("expected_c"))
    vehicles = trucks.select(F.lit("vehicle"), "vehicle_id", "readings", mean + F.col("number"))
    return farms.union(vehicles)
