"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app: str = "supplyflow",
    shuffle_partitions: int | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Session with adaptive execution, zone-free timestamps and Arrow transfer.

    Adaptive query execution re-plans joins from measured sizes (broadcasting a
    dimension only while it is below the threshold), coalesces small shuffle
    partitions and splits skewed ones, such as the partition of a hot producer.
    Splitting is allowed even where it costs an extra shuffle: a cleansing
    semi join feeds the daily rollup on the same keys, and without the extra
    shuffle a producer holding a large share of all pickups would stay in one
    task.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local runs); on a
        # cluster the launcher sets it.
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()
