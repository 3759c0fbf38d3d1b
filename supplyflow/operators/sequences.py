"""Ordered per-truck sequences: moving-average imputation and warm-reading runs.

A window over all of one truck's rows would put that truck in a single task,
however many rows it has. Instead rows are range-partitioned on the full sort
order (truck, time, id, landing, and a per-row tiebreak), so even one truck's
day or a pile of identical copies is cut into evenly sized buckets. Each job
windows within a bucket and carries what crosses a bucket boundary (the last
readings before it, a warm run touching its edge) through small per-bucket
tables, at most a handful of rows per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("collected_at", "pickup_id", "loaded_at")
# Temperature assumed when no earlier reading can be averaged.
FALLBACK_TEMPERATURE_C = 4.0
# A reading above this many degrees C counts as warm.
WARM_ABOVE_C = 6.0


def sorted_buckets(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Adds ``_bucket``: the index of the range of (vehicle_id, ORDER, ``_tie``)
    the row falls in, and ``_tie``, a per-row tiebreak.

    Range partitioning samples the keys and cuts them into ranges of similar
    size, ascending with the partition index. The tiebreak makes every key
    distinct, so a run of equal keys is also split; copies are
    interchangeable, and the tiebreak is derived from the scan position, so a
    retried task assigns the same values.

    The rows are kept in the checkpoint folder: each range partitioning samples
    its own boundaries, so branches of a job that evaluated it again would
    disagree about the buckets.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(n, "vehicle_id", *ORDER, "_tie")
    return ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint()


def impute_moving_average(pickups: DataFrame, window: int = 5) -> DataFrame:
    """Fill a missing temperature with the mean of the valid readings among the
    truck's ``window`` previous rows, or 4.0 if there are none.

    The previous rows inside a bucket come from a window over it; the first rows
    of a bucket take the rest from a carry-in, the last ``window`` readings of
    the truck in earlier buckets. The carry-in is built from one small row per
    truck and bucket (each contributing its last ``window`` readings).
    """
    t = F.col("temperature_c")
    reading = F.when(~F.isnan(t), t)
    rows = sorted_buckets(pickups.select("pickup_id", "vehicle_id", "collected_at", "loaded_at", "temperature_c"))
    bucket = Window.partitionBy("vehicle_id", "_bucket").orderBy(*ORDER, "_tie")
    whole_bucket = Window.partitionBy("vehicle_id", "_bucket")
    rows = (
        rows.withColumn("_pos", F.row_number().over(bucket))
        .withColumn("_n", F.count(F.lit(1)).over(whole_bucket))
        .withColumn("_reading", reading)
        # Earlier rows of the same day, oldest first; a struct keeps rows without a reading.
        .withColumn(
            "_before", F.collect_list(F.struct("_reading")).over(bucket.rowsBetween(-window, -1))
        )
    )
    tails = (
        rows.where(F.col("_pos") > F.col("_n") - window)
        .groupBy("vehicle_id", "_bucket")
        .agg(F.sort_array(F.collect_list(F.struct("_pos", "_reading"))).alias("_tail"))
        .select("vehicle_id", "_bucket", F.transform("_tail", lambda x: F.struct(x["_reading"].alias("_reading"))).alias("_tail"))
    )
    earlier_buckets = Window.partitionBy("vehicle_id").orderBy("_bucket").rowsBetween(-window, -1)
    carried = F.flatten(F.collect_list("_tail").over(earlier_buckets))
    carry = tails.select(
        "vehicle_id",
        "_bucket",
        F.slice(carried, F.greatest(F.size(carried) - window + 1, F.lit(1)), window).alias("_carry"),
    )
    joined = rows.join(carry, ["vehicle_id", "_bucket"], "left")
    history = F.concat(F.coalesce("_carry", F.array()), "_before")
    last = F.slice(history, F.greatest(F.size(history) - window + 1, F.lit(1)), window)
    values = F.filter(F.transform(last, lambda x: x["_reading"]), lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    mean = F.when(F.size(values) > 0, total / F.size(values))
    missing = t.isNull()
    return joined.select(
        "pickup_id",
        "vehicle_id",
        "collected_at",
        "loaded_at",
        F.when(missing, F.coalesce(mean, F.lit(FALLBACK_TEMPERATURE_C))).otherwise(t).alias("temperature_c"),
        missing.alias("imputed"),
    )


def refrigeration_failure_runs(pickups: DataFrame, min_readings: int = 3) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive warm readings (above 6.0 C) per truck.

    Rows without a valid reading are skipped and do not break a run. Runs are
    found inside each bucket: within it, the number of cooler readings seen so
    far is constant along a run of warm ones. A run that touches the start or
    end of its bucket may continue into the truck's neighbouring bucket, so
    only those boundary pieces, at most two per truck and bucket, are ordered
    per truck and chained together.
    """
    t = F.col("temperature_c")
    rows = sorted_buckets(
        pickups.where(t.isNotNull() & ~F.isnan(t)).select(
            "vehicle_id", "pickup_id", "collected_at", "loaded_at", "temperature_c"
        )
    )
    bucket = Window.partitionBy("vehicle_id", "_bucket").orderBy(*ORDER, "_tie")
    warm = F.col("temperature_c") > F.lit(WARM_ABOVE_C)
    numbered = (
        rows.withColumn("_pos", F.row_number().over(bucket))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("vehicle_id", "_bucket")))
        .withColumn("_cooler_before", F.sum(F.when(warm, 0).otherwise(1)).over(bucket))
    )
    pieces = (
        numbered.where(warm)
        .groupBy("vehicle_id", "_bucket", "_cooler_before")
        .agg(
            F.min("_pos").alias("first_pos"),
            F.max("_pos").alias("last_pos"),
            F.first("_n").alias("bucket_readings"),
            F.min("collected_at").alias("run_start"),
            F.max("collected_at").alias("run_end"),
            F.count(F.lit(1)).alias("readings"),
            F.max("temperature_c").alias("max_temp_c"),
        )
        .withColumn("at_start", F.col("first_pos") == 1)
        .withColumn("at_end", F.col("last_pos") == F.col("bucket_readings"))
    )
    inner = pieces.where(~F.col("at_start") & ~F.col("at_end"))

    buckets = rows.select("vehicle_id", "_bucket").distinct()
    buckets = buckets.withColumn(
        "prev_bucket", F.lag("_bucket").over(Window.partitionBy("vehicle_id").orderBy("_bucket"))
    )
    edges = pieces.where(F.col("at_start") | F.col("at_end")).join(buckets, ["vehicle_id", "_bucket"])
    order = Window.partitionBy("vehicle_id").orderBy("_bucket", "first_pos")
    continues = (
        F.col("at_start")
        & F.lag("at_end").over(order)
        & (F.lag("_bucket").over(order) == F.col("prev_bucket"))
    )
    chained = edges.withColumn("_new", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)).withColumn(
        "_chain", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    stitched = chained.groupBy("vehicle_id", "_chain").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("readings").alias("readings"),
        F.max("max_temp_c").alias("max_temp_c"),
    )
    columns = ["vehicle_id", "run_start", "run_end", "readings", "max_temp_c"]
    runs = inner.select(*columns).unionByName(stitched.select(*columns))
    return runs.where(F.col("readings") >= min_readings).select(
        "vehicle_id", "run_start", "run_end", F.col("readings").cast("long").alias("readings"), "max_temp_c"
    )


def rank_rows(df: DataFrame, order: Sequence, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1-based position of each row in ``order`` over the whole table.

    A window without a partition key would sort every row in one task. Here
    rows are range-partitioned on ``order``, numbered within each range, and
    shifted by the row counts of the ranges before it (one row per range). The
    ranges are kept in the checkpoint folder, so both steps see the same ones.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = local.groupBy("_range").agg(F.max("_pos").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_range", "_pos", "_offset")
    )
