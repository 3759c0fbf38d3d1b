"""Structured Streaming jobs over landed pickups and batch verdicts.

Every job reads Parquet files as they land, in landing order, processes each
micro-batch with ``foreachBatch`` and stops when everything available is done
(``availableNow``). Progress is kept in a checkpoint under the job's store, so
a stopped job resumes with the next unprocessed files.

Each micro-batch writes only partitions named after its batch id, or the
free slot of the days it touches, so if a micro-batch is replayed
after a failure it overwrites its own output instead of adding to it. No
watermark is used: a row landing twenty days late counts like any other, and
exact distinct counts stay exact because the marts are rebuilt in batch from
the stored rollup.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyflow.functions.numeric import round_half_away
from supplyflow.operators import cleanse, contract, marts, monitoring, rollups
from supplyflow.plans.refresh import pickup_table, write_days_and_increment
from supplyflow.plans.keyed import KeyedTable
from supplyflow.plans.storage import path_in, read_table, write_days
from supplyflow.sources.schemas import BATCHES, PICKUPS
from supplyflow.streaming.state import StreamedStore


def landed(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in a folder.

    ``source`` is a folder, or ``folder::pattern`` to take only the files whose
    names match the glob ``pattern`` (for example one table's file among many).
    """
    folder, _, pattern = source.partition("::")
    reader = spark.readStream.schema(schema).format("parquet")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def run_batches(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], name: str | None = None
) -> None:
    """Process everything available with ``handle(batch, batch_id)`` and stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _tag(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(int(batch_id)))


def _append_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows under ``batch=<id>``; a replay replaces them."""
    write_days_and_increment(_tag(df, batch_id), path, ["batch"])


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a sink written by ``_append_once``; empty if no batch wrote any."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch int").parquet(path).drop("batch")


CLEAN_SCHEMA = (
    "pickup_id string, producer_id bigint, vehicle_id bigint, collected_at timestamp_ntz, "
    "volume_l double, temperature_c double, sensor_failed int, distance_km double"
)
ALERT_SCHEMA = "pickup_id string, producer_id bigint, vehicle_id bigint, collected_at timestamp_ntz, temperature_c double"
QUARANTINE_SCHEMA = "pickup_id string, loaded_at timestamp_ntz, rules array<string>"


# ---------------------------------------------------------------------------
# Pickups only
# ---------------------------------------------------------------------------


def stream_clean_pickups(
    spark: SparkSession, pickups_source: str, producers: Callable[[], DataFrame], store: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Cleanse pickups as they land: known producers go to the silver sink with the
    imputed temperature, unknown or null producers to the discard sink."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        register = producers()
        _append_once(cleanse.clean_pickups(batch, register), path_in(store, "silver"), batch_id)
        _append_once(cleanse.find_orphans(batch, register), path_in(store, "discarded"), batch_id)
        batch.unpersist()

    run_batches(landed(spark, pickups_source, PICKUPS, files_per_trigger), path_in(store, "_checkpoint"), handle)
    return _read_sink(spark, path_in(store, "silver"), CLEAN_SCHEMA)


def stream_temperature_alerts(
    spark: SparkSession, pickups_source: str, store: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Alert on each raw reading outside the cold-chain range as its pickup lands."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_once(contract.temperature_excursions(batch), path_in(store, "alerts"), batch_id)

    run_batches(landed(spark, pickups_source, PICKUPS, files_per_trigger), path_in(store, "_checkpoint"), handle)
    return _read_sink(spark, path_in(store, "alerts"), ALERT_SCHEMA)


def stream_dedupe_pickups(
    spark: SparkSession, pickups_source: str, store: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert each micro-batch into the stored pickup table by id; late
    corrections replace earlier versions, and a replayed batch changes nothing."""
    table = pickup_table(spark, path_in(store, "pickups"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    run_batches(landed(spark, pickups_source, PICKUPS, files_per_trigger), path_in(store, "_checkpoint"), handle)
    return table.read()


# Pickup rules checked as rows stream in, with the semantics of the batch checks.
STREAM_RULES = [
    *[f"not_null:{c}" for c in contract.REQUIRED_COLUMNS["pickups"]],
    "fk:producer_id",
    "fk:vehicle_id",
    "range:volume_l",
    "range:distance_km",
    "format:pickup_id",
    "not_future",
    "volume_capacity",
]


def stream_contract_quarantine(
    spark: SparkSession,
    pickups_source: str,
    producers: Callable[[], DataFrame],
    vehicles: Callable[[], DataFrame],
    store: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate pickups as they land: clean rows to the silver sink, violators to
    the quarantine sink with the sorted names of the rules they break."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = {"pickups": batch.select(*PICKUPS.fieldNames()), "producers": producers(), "vehicles": vehicles()}
        rules = contract.table_rules(tables, "pickups")
        kept = contract.TableRules("pickups", rules.annotated, [r for r in rules.rules if r[0] in STREAM_RULES])
        annotated = contract.annotate(kept, PICKUPS.fieldNames()).persist()
        _append_once(annotated.where(F.size("rules") == 0).drop("rules"), path_in(store, "silver"), batch_id)
        _append_once(annotated.where(F.size("rules") > 0), path_in(store, "quarantine"), batch_id)
        annotated.unpersist()

    run_batches(landed(spark, pickups_source, PICKUPS, files_per_trigger), path_in(store, "_checkpoint"), handle)
    return _read_sink(spark, path_in(store, "quarantine"), QUARANTINE_SCHEMA)


def stream_pickups(
    spark: SparkSession, pickups_source: str, producers: Callable[[], DataFrame], store: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold landed pickups into the producer-truck-day rollup, stored by day."""
    s = StreamedStore(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s.add(batch_id, batch, None, producers())

    run_batches(landed(spark, pickups_source, PICKUPS, files_per_trigger), path_in(store, "_checkpoint"), handle)
    return rollups.daily_rollup(s.rollup())


def stream_fleet_kpis(
    spark: SparkSession,
    pickups_source: str,
    producers: Callable[[], DataFrame],
    vehicles: Callable[[], DataFrame],
    store: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold each micro-batch into the rollup and publish the fleet mart anew after it."""
    s = StreamedStore(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s.add(batch_id, batch, None, producers())
        s.refresh_fleet_mart(vehicles())

    run_batches(landed(spark, pickups_source, PICKUPS, files_per_trigger), path_in(store, "_checkpoint"), handle)
    mart = s.stored_mart("fleet_kpis")
    return s.refresh_fleet_mart(vehicles()) if mart is None else marts.order_fleet_mart(mart)


# ---------------------------------------------------------------------------
# Pickups and verdicts together
# ---------------------------------------------------------------------------


def landed_facts(
    spark: SparkSession, pickups_source: str, batches_source: str, files_per_trigger: int | None = None
) -> DataFrame:
    """One stream of both facts; ``kind`` says which table a row came from."""
    p = landed(spark, pickups_source, PICKUPS, files_per_trigger)
    b = landed(spark, batches_source, BATCHES, files_per_trigger)
    p = p.select(F.lit("pickup").alias("kind"), F.struct(*PICKUPS.fieldNames()).alias("pickup"))
    b = b.select(F.lit("batch").alias("kind"), F.struct(*BATCHES.fieldNames()).alias("verdict"))
    return p.unionByName(b, allowMissingColumns=True)


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    pickups = batch.where(F.col("kind") == "pickup").select("pickup.*")
    verdicts = batch.where(F.col("kind") == "batch").select("verdict.*")
    return pickups, verdicts


def stream_supplier_kpis(
    spark: SparkSession,
    pickups_source: str,
    batches_source: str,
    producers: Callable[[], DataFrame],
    store: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold pickups and verdicts into the store as they land, in any order, and
    publish the supplier mart anew after each micro-batch."""
    s = StreamedStore(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        pickups, verdicts = _split(batch)
        s.add(batch_id, pickups, verdicts, producers())
        s.refresh_supplier_mart(producers())
        batch.unpersist()

    stream = landed_facts(spark, pickups_source, batches_source, files_per_trigger)
    run_batches(stream, path_in(store, "_checkpoint"), handle)
    mart = s.stored_mart("supplier_kpis")
    return s.refresh_supplier_mart(producers()) if mart is None else marts.order_supplier_mart(mart)


# ---------------------------------------------------------------------------
# Stateful aggregation
# ---------------------------------------------------------------------------

COLD_CHAIN_STATE_SCHEMA = (
    StructType()
    .add("vehicle_id", "long")
    .add("readings", "long")
    .add("missing", "long")
    .add("excursions", "long")
    .add("temp_sum", "decimal(38,4)")
    .add("max_temp_c", "double")
    .add("batch", "long")
)


def stream_cold_chain_summary(
    spark: SparkSession, pickups_source: str, store: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Cold-chain health per truck, kept current as pickups land.

    A streaming aggregation keyed by truck keeps its running counts, exact
    temperature sum and peak in Spark's state store (one entry per truck, no
    watermark, so late rows still count). Each micro-batch emits the trucks it
    changed, which replace their rows in the stored summary. A replayed batch
    carries the same number, so it replaces only itself.
    """
    t = F.col("temperature_c")
    reading = t.isNotNull() & ~F.isnan(t)
    state = landed(spark, pickups_source, PICKUPS, files_per_trigger).groupBy("vehicle_id").agg(
        F.count_if(reading).alias("readings"),
        F.count_if(t.isNull()).alias("missing"),
        F.count_if(contract.temperature_excursion()).alias("excursions"),
        F.sum(F.when(reading, t).cast("decimal(38,4)")).alias("temp_sum"),
        F.max(F.when(reading, t)).alias("max_temp_c"),
    )
    table = KeyedTable(spark, path_in(store, "summary"), COLD_CHAIN_STATE_SCHEMA, "vehicle_id", "batch")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(_tag(batch, batch_id))

    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", path_in(store, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    mean = F.when(F.col("readings") > 0, F.col("temp_sum").cast("double") / F.col("readings"))
    return table.read().select(
        "vehicle_id",
        "readings",
        "missing",
        "excursions",
        round_half_away(mean, 2).alias("mean_temp_c"),
        "max_temp_c",
    )


TRACE_SCHEMA = (
    "batch_id string, vehicle_id bigint, received_on date, rejection_reason string, "
    "producer_id bigint, volume_l double, share_pct double"
)
TRACE_COLUMNS = [c.split()[0] for c in TRACE_SCHEMA.split(", ")]


def stream_rejection_alerts(
    spark: SparkSession,
    pickups_source: str,
    batches_source: str,
    producers: Callable[[], DataFrame],
    store: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Rejection alerts traced to producers. Each micro-batch recomputes the
    alerts of the days it touched, so a late pickup updates the shares of an
    alert already raised and a late verdict finds pickups already stored."""
    s = StreamedStore(spark, store)
    alerts = path_in(store, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        pickups, verdicts = _split(batch)
        s.add(batch_id, pickups, verdicts, producers())
        days = s.touched_days(batch_id)
        daily = s.rollup().join(days, "day", "left_semi")
        rejected = s.verdicts().join(days.withColumnRenamed("day", "received_on"), "received_on", "left_semi")
        traced = monitoring.trace_rejections(rejected, daily)
        write_days(traced.withColumnRenamed("received_on", "day"), alerts, "day")
        batch.unpersist()

    stream = landed_facts(spark, pickups_source, batches_source, files_per_trigger)
    run_batches(stream, path_in(store, "_checkpoint"), handle)
    if not _exists(spark, alerts):
        return spark.createDataFrame([], TRACE_SCHEMA)
    return read_table(spark, alerts).withColumnRenamed("day", "received_on").select(*TRACE_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with at least one file is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
