"""Synthetic raw tables and fault injection, as distributed Spark jobs.

Every random choice is a hash of a seed, a tag and the row's own key (see
``functions.random``), so a seed fixes the result whatever the partitioning,
and exact copies of a row are treated alike. Tables are built from
``spark.range`` with column expressions; nothing is generated on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.functions.numeric import round_half_away
from supplyflow.functions.random import uniform, uniform_between, uuid_text
from supplyflow.functions.time import ntz_literal, to_day
from supplyflow.operators.rollups import APPROVED, REJECTED

# Plant outcome rates: share of loads with acid milk, and of the other loads rejected for another reason.
ACID_RATE = 0.03
OTHER_REJECTION_RATE = 0.05
ACID_REASON = "Acidez"
# Rejection reasons other than acidity, equally likely.
OTHER_REASONS = ["Temperatura", "Contaminação", "Volume Insuficiente"]
# pH ranges, in two decimals: acid loads below or above the accepted band, and the band itself.
ACID_PH_RANGES = ((5.50, 6.59), (6.81, 7.50))
ACCEPTED_PH_RANGE = (6.60, 6.80)

# Words composing synthetic farm names ("<first> <second>").
FARM_FIRST_WORDS = ["Fazenda", "Sítio", "Granja", "Estância", "Chácara", "Rancho"]
FARM_SECOND_WORDS = [
    "Boa Vista", "Santa Luzia", "São José", "Bela Vista", "Água Limpa", "Três Barras",
    "Pedra Branca", "Ribeirão", "Santa Rita", "Olhos d'Água", "Capão Alto", "Vargem Grande",
]
TRUCK_CAPACITIES_L = [5000, 10000, 15000]
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _pick(values: list, u: Column) -> Column:
    """Element of ``values`` chosen by a uniform ``u`` in [0, 1)."""
    idx = (F.floor(u * F.lit(len(values))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _grid_uniform(seed: int, tag: str, lo: float, hi: float, places: int, *key) -> Column:
    """Uniform over the values of ``places`` decimals in [lo, hi], so rounding never leaves the range."""
    scale = 10**places
    steps = int(round((hi - lo) * scale)) + 1
    idx = F.floor(uniform(seed, tag, *key) * F.lit(steps))
    return F.round(F.lit(lo) + idx / F.lit(float(scale)), places)


# ---------------------------------------------------------------------------
# Derived verdicts and fault injection
# ---------------------------------------------------------------------------


def derive_batches(pickups: DataFrame, seed: int) -> DataFrame:
    """One synthetic plant verdict per truck and collection day of ``pickups``."""
    days = pickups.select("vehicle_id", to_day("collected_at").alias("received_on")).distinct()
    key = ("vehicle_id", "received_on")
    acid = uniform(seed, "acid", *key) < F.lit(ACID_RATE)
    low_side = uniform(seed, "acid_side", *key) < F.lit(0.5)
    acid_ph = F.when(low_side, _grid_uniform(seed, "ph_low", *ACID_PH_RANGES[0], 2, *key)).otherwise(
        _grid_uniform(seed, "ph_high", *ACID_PH_RANGES[1], 2, *key)
    )
    normal_ph = _grid_uniform(seed, "ph", *ACCEPTED_PH_RANGE, 2, *key)
    other = uniform(seed, "other", *key) < F.lit(OTHER_REJECTION_RATE)
    other_reason = _pick(OTHER_REASONS, uniform(seed, "reason", *key))
    return days.select(
        uuid_text(seed, "batch", *key).alias("batch_id"),
        "vehicle_id",
        "received_on",
        F.when(acid, acid_ph).otherwise(normal_ph).alias("ph"),
        F.when(acid | other, F.lit(REJECTED)).otherwise(F.lit(APPROVED)).alias("status"),
        F.when(acid, F.lit(ACID_REASON)).when(other, other_reason).alias("rejection_reason"),
    )


def inject_nulls(pickups: DataFrame, rate: float, seed: int) -> DataFrame:
    """Null out each temperature with probability ``rate``, decided by (pickup_id, loaded_at)."""
    chosen = uniform(seed, "null_temperature", "pickup_id", "loaded_at") < F.lit(rate)
    return pickups.withColumn("temperature_c", F.when(~chosen, F.col("temperature_c")))


# Outlier ranges in degrees C: cold [-5, 2) and warm (7, 12], in one decimal.
COLD_OUTLIERS_C = (-5.0, 1.9)
WARM_OUTLIERS_C = (7.1, 12.0)


def inject_outliers(pickups: DataFrame, rate: float, seed: int) -> DataFrame:
    """Move a seeded share of valid temperatures into implausible cold or warm ranges."""
    t = F.col("temperature_c")
    key = ("pickup_id", "loaded_at")
    valid = t.isNotNull() & ~F.isnan(t)
    chosen = valid & (uniform(seed, "outlier", *key) < F.lit(rate))
    cold = uniform(seed, "outlier_side", *key) < F.lit(0.5)
    value = F.when(cold, _grid_uniform(seed, "cold", *COLD_OUTLIERS_C, 1, *key)).otherwise(
        _grid_uniform(seed, "warm", *WARM_OUTLIERS_C, 1, *key)
    )
    return pickups.withColumn("temperature_c", F.when(chosen, value).otherwise(t))


def inject_orphans(pickups: DataFrame, producers: DataFrame, n: int, seed: int) -> DataFrame:
    """Give the ``n`` smallest pickup ids a producer id above every registered one.

    The chosen ids are a top-``n`` list (at most ``n`` rows), so they are
    broadcast; the largest registered id enters as a scalar subquery.
    """
    chosen = (
        pickups.select("pickup_id").where(F.col("pickup_id").isNotNull()).distinct()
        .orderBy("pickup_id").limit(n).withColumn("orphaned", F.lit(True))
    )
    largest = producers.select(F.max("producer_id")).scalar()
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("orphan"), F.col("pickup_id")), F.lit(99)) + F.lit(1)
    marked = pickups.join(F.broadcast(chosen), "pickup_id", "left")
    return marked.select(
        *[
            F.when(F.col("orphaned"), largest + offset).otherwise(F.col(c)).alias(c) if c == "producer_id" else F.col(c)
            for c in pickups.columns
        ]
    )


# ---------------------------------------------------------------------------
# Whole synthetic data sets
# ---------------------------------------------------------------------------


def synth_producers(spark: SparkSession, n: int, seed: int, towns: list[str]) -> DataFrame:
    """Producers 1..n: a composed farm name, one of the given towns, state MG, capacity 500-14,999 L."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "producer_id")
    key = ("producer_id",)
    name = F.concat_ws(
        " ",
        _pick(FARM_FIRST_WORDS, uniform(seed, "farm_first", *key)),
        _pick(FARM_SECOND_WORDS, uniform(seed, "farm_second", *key)),
    )
    return ids.select(
        "producer_id",
        name.alias("farm_name"),
        _pick(towns, uniform(seed, "town", *key)).cast("string").alias("municipality"),
        F.lit("MG").alias("state"),
        round_half_away(uniform_between(seed, "capacity", 500.0, 14999.0, *key), 2).alias("daily_capacity_l"),
    )


def truck_capacity(seed: int, vehicle_id: Column) -> Column:
    """Tank size of a synthetic truck; a pure function of seed and id, so pickups need no join."""
    return _pick(TRUCK_CAPACITIES_L, uniform(seed, "tank", vehicle_id)).cast("long")


def synth_vehicles(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Trucks 1..n: a plate shaped AAA0A00, a tank of 5,000, 10,000 or 15,000 L, cost 2.5-8.0 per km."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "vehicle_id")

    def letter(tag: str) -> Column:
        return F.substring(F.lit(LETTERS), (F.floor(uniform(seed, tag, "vehicle_id") * 26) + 1).cast("int"), 1)

    def digit(tag: str) -> Column:
        return F.floor(uniform(seed, tag, "vehicle_id") * 10).cast("int").cast("string")

    plate = F.concat(letter("l1"), letter("l2"), letter("l3"), digit("d1"), letter("l4"), digit("d2"), digit("d3"))
    return ids.select(
        "vehicle_id",
        plate.alias("plate"),
        truck_capacity(seed, F.col("vehicle_id")).alias("capacity_l"),
        round_half_away(uniform_between(seed, "cost", 2.5, 8.0, "vehicle_id"), 2).alias("cost_per_km"),
    )


# Defects planted in synthetic pickups, as in the cooperative's own test data.
NULL_TEMPERATURE_RATE = 0.05
OUTLIER_RATE = 0.05
ORPHANS = 2


def synth_pickups(
    spark: SparkSession, n: int, producers: int, vehicles: int, seed: int, as_of: dt.datetime
) -> DataFrame:
    """``n`` farm stops over the 30 days before ``as_of``, with planted defects:
    null temperatures, outliers, and two stops of producers that do not exist."""
    ids = spark.range(n).withColumnRenamed("id", "row")
    key = ("row",)
    vehicle = (F.floor(uniform(seed, "vehicle", *key) * vehicles) + 1).cast("long")
    producer = (F.floor(uniform(seed, "producer", *key) * producers) + 1).cast("long")
    orphan = producers + 1 + F.floor(uniform(seed, "orphan", *key) * 99).cast("long")
    base = ntz_literal(as_of - dt.timedelta(days=30))
    days = F.floor(uniform(seed, "day", *key) * 30).cast("int")
    hours = F.floor(uniform(seed, "hour", *key) * 24).cast("int")
    collected = base + F.make_dt_interval(days, hours)
    capacity = truck_capacity(seed, vehicle)
    volume = round_half_away(F.lit(100.0) + uniform(seed, "volume", *key) * (capacity * 0.95 - 100.0), 2)
    normal = _grid_uniform(seed, "temperature", 2.0, 6.0, 1, *key)
    rows = ids.select(
        uuid_text(seed, "pickup", *key).alias("pickup_id"),
        F.when(F.col("row") < ORPHANS, orphan).otherwise(producer).alias("producer_id"),
        vehicle.alias("vehicle_id"),
        collected.alias("collected_at"),
        volume.alias("volume_l"),
        normal.alias("temperature_c"),
        _grid_uniform(seed, "distance", 5.0, 250.0, 1, *key).alias("distance_km"),
        (collected + F.make_dt_interval(F.lit(0), F.lit(0), (uniform(seed, "landing", *key) * 55 + 5).cast("int")))
        .alias("loaded_at"),
    )
    rows = inject_outliers(rows, OUTLIER_RATE, seed)
    return inject_nulls(rows, NULL_TEMPERATURE_RATE, seed)
