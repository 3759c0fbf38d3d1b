"""Batch runs that store their layers: full reload, contract-gated reload,
incremental refresh, day-by-day backfill and the pickup upsert.

Storage layout under a job folder::

    silver/clean_pickups, silver/batches       full reload
    silver/daily_totals                        producer-truck-day totals both marts read
    gold/supplier_kpis, gold/fleet_kpis        marts (Parquet, replaced per run)
    partials/day=D/increment=I                 producer-truck-day totals of one increment
    rollup/day=D                               consolidated producer-truck-day rollup
    verdicts/received_on=D/increment=I         batch rows of one increment
    ledger/increment=I                         increments committed so far

Every write replaces exactly the partitions it produces, so applying an
increment twice leaves the same files.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from supplyflow.functions.numeric import exact_sum
from supplyflow.functions.time import ntz_literal, to_day
from supplyflow.operators import cleanse, marts, register, rollups, summaries
from supplyflow.plans import contract as contract_jobs
from supplyflow.plans import exchange
from supplyflow.plans.keyed import KeyedTable
from supplyflow.plans.storage import path_in, read_table, rebalanced, stored, write_days, write_table
from supplyflow.sources.schemas import BATCHES, PICKUPS
from supplyflow.sources.tables import RawTables, job_folder

log = logging.getLogger(__name__)

# Landing moment that splits the March 2026 data into a stored state and one increment.
INCREMENT_CUTOFF = dt.datetime(2026, 3, 20, 0, 0, 0)


def _metrics(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    schema = StructType([StructField("metric", StringType(), False), StructField("rows", LongType(), False)])
    return spark.createDataFrame([(m, int(n)) for m, n in counts], schema)


def full_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Reload everything: silver pickups and batches, both marts, exported as Parquet.

    Row counts come from the raw and stored tables; Parquet keeps them in its
    footers, so counting reads no data pages.
    """
    return _reload(RawTables(spark, data_dir), store or job_folder(spark, "full_refresh", data_dir))


def refresh_from_csv(
    spark: SparkSession, files: dict[str, str], store: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Reload everything from the cooperative's own CSV exports.

    ``files`` gives the file or folder of each raw table (producers, vehicles,
    pickups, batches), with its original headers. Malformed lines stay in
    quarantine under ``ingested`` and take no part in the marts.
    """
    folder = store or job_folder(spark, "refresh_from_csv", *sorted(files.values()))
    ingested = path_in(folder, "ingested")
    for table in exchange.EXPORTED:
        exchange.ingest_table(spark, files[table], table, ingested, raw_headers=True, multi_line=multi_line)
    return _reload(exchange.IngestedTables(spark, ingested), folder)


def _reload(t: RawTables, folder: str) -> DataFrame:
    """Store the silver tables and both marts under ``folder``; returns the row counts."""
    silver_pickups = stored(cleanse.clean_pickups(t.pickups, t.producers), path_in(folder, "silver/clean_pickups"))
    silver_batches = stored(t.batches, path_in(folder, "silver/batches"))
    daily = stored(rollups.daily_totals(silver_pickups), path_in(folder, "silver/daily_totals"))
    supplier = marts.order_supplier_mart(marts.supplier_kpis(daily, silver_batches, t.producers))
    fleet = marts.order_fleet_mart(marts.fleet_kpis(daily, t.vehicles))
    supplier = stored(supplier, path_in(folder, "gold/supplier_kpis"), rebalance=False)
    fleet = stored(fleet, path_in(folder, "gold/fleet_kpis"), rebalance=False)

    raw, kept = t.pickups.count(), silver_pickups.count()
    counts = [
        ("raw_pickups", raw),
        ("clean_pickups", kept),
        ("discarded_pickups", raw - kept),
        ("supplier_kpis", supplier.count()),
        ("fleet_kpis", fleet.count()),
    ]
    for metric, n in counts:
        log.info("full refresh: %s = %d", metric, n)
    return _metrics(t.spark, counts)


def validated_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Contract-gated reload: validate all raw tables, quarantine violators, then
    build both marts from valid rows only. Returns valid and quarantined counts
    per table and the mart sizes."""
    folder = store or job_folder(spark, "validated_refresh", data_dir)
    checked = path_in(folder, "validated")
    tables = contract_jobs._tables(spark, data_dir)
    report = contract_jobs.validate_tables(spark, tables, checked)
    valid = {
        name: contract_jobs.valid_rows(spark, checked, name, tables[name].schema) for name in contract_jobs.RAW_TABLES
    }

    daily = rollups.known_daily_totals(valid["pickups"], valid["producers"])
    daily = stored(daily, path_in(folder, "silver/daily_totals"))
    supplier = marts.supplier_kpis(daily, valid["batches"], valid["producers"])
    fleet = marts.fleet_kpis(daily, valid["vehicles"])
    marts_stored = {
        "supplier_kpis": stored(marts.order_supplier_mart(supplier), path_in(folder, "gold/supplier_kpis"), rebalance=False),
        "fleet_kpis": stored(marts.order_fleet_mart(fleet), path_in(folder, "gold/fleet_kpis"), rebalance=False),
    }

    parts = []
    for name in contract_jobs.RAW_TABLES:
        split = contract_jobs.stored_split(spark, checked, name, tables[name].schema)
        parts.append(
            split.groupBy("quarantined")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.concat(F.lit(f"{name}:"), F.when(F.col("quarantined"), "quarantined").otherwise("valid")).alias(
                    "metric"
                ),
                "rows",
            )
        )
    for name, mart in marts_stored.items():
        parts.append(mart.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("metric"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Incremental store
# ---------------------------------------------------------------------------

ROLLUP_SCHEMA = StructType(
    [
        StructField("producer_id", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("day", DateType()),
        StructField("stops", LongType()),
        StructField("volume_l", DoubleType()),
        StructField("distance_km", DoubleType()),
        StructField("sensor_failures", LongType()),
    ]
)


def added_up(totals: DataFrame) -> DataFrame:
    """One row per producer, truck and day from the partial totals of several increments."""
    return totals.groupBy("producer_id", "vehicle_id", "day").agg(
        F.sum("stops").cast("long").alias("stops"),
        exact_sum("volume_l").alias("volume_l"),
        exact_sum("distance_km").alias("distance_km"),
        F.sum("sensor_failures").cast("long").alias("sensor_failures"),
    )


class IncrementalStore:
    """Producer-truck-day rollup and batch verdicts kept under one folder.

    Each increment stores its own partial totals per collection day and its own
    batch rows per receiving day; re-applying an increment overwrites the same
    partitions. The consolidated rollup is rewritten only for the days an
    increment touched, and the marts are rebuilt from it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, name: str) -> str:
        return path_in(self.folder, name)

    def _read(self, name: str, partition_types: dict[str, object]) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self._path(name))
        except AnalysisException:
            return None  # nothing stored yet
        for column, kind in partition_types.items():
            df = df.withColumn(column, F.col(column).cast(kind))
        return df

    def partials(self) -> DataFrame | None:
        return self._read("partials", {"day": "date", "increment": "string"})

    def rollup(self) -> DataFrame:
        """The consolidated rollup (empty before the first increment)."""
        df = self._read("rollup", {"day": "date"})
        if df is None:
            return self.spark.createDataFrame([], ROLLUP_SCHEMA)
        return df.select(*ROLLUP_SCHEMA.fieldNames())

    def verdicts(self) -> DataFrame:
        """All stored batch rows (empty before the first verdict lands)."""
        df = self._read("verdicts", {"received_on": "date", "increment": "string"})
        if df is None:
            return self.spark.createDataFrame([], BATCHES)
        return df.select(*[f.name for f in BATCHES.fields])

    def committed(self) -> list[str]:
        return sorted(self.committed_rows())

    def committed_rows(self) -> dict[str, int | None]:
        """How many landed rows each committed increment held, where it was told."""
        ledger = self._read("ledger", {"increment": "string"})
        if ledger is None:
            return {}
        return {r["increment"]: r["landed_rows"] for r in ledger.select("increment", "landed_rows").collect()}

    def apply(
        self,
        increment: str,
        pickups: DataFrame | None,
        batches: DataFrame | None,
        producers: DataFrame,
        landed_rows: int | None = None,
        consolidate: bool = True,
    ) -> None:
        """Store one increment of landed pickups and batch rows, then consolidate
        the collection days it touched and record it in the ledger.

        Pass ``consolidate=False`` to apply many increments in a row, and call
        ``consolidate_all`` after the last one."""
        if pickups is not None:
            partial = rollups.known_daily_totals(pickups, producers).withColumn(
                "increment", F.lit(increment)
            )
            write_days_and_increment(partial, self._path("partials"), ["day", "increment"])
            if consolidate:
                self._consolidate(increment)
        if batches is not None:
            verdicts = batches.select(*[f.name for f in BATCHES.fields]).withColumn("increment", F.lit(increment))
            write_days_and_increment(verdicts, self._path("verdicts"), ["received_on", "increment"])
        ledger = self.spark.range(1).select(
            F.lit(increment).alias("increment"),
            F.current_timestamp().alias("committed_at"),
            F.lit(landed_rows).cast("long").alias("landed_rows"),
        )
        write_days_and_increment(ledger, self._path("ledger"), ["increment"])

    def _consolidate(self, increment: str) -> None:
        """Rewrite the rollup for the collection days ``increment`` touched."""
        partials = self.partials()
        if partials is None:
            return
        touched = partials.where(F.col("increment") == increment).select("day").distinct()
        # Joining on the partition column lets dynamic partition pruning read only touched days.
        days = partials.join(touched, "day", "left_semi")
        write_days(added_up(days), self._path("rollup"), "day")

    def consolidate_all(self) -> None:
        """Rewrite the rollup for every collection day from the stored increments."""
        partials = self.partials()
        if partials is not None:
            write_days(added_up(partials), self._path("rollup"), "day")

    def touched_days(self, increment: str) -> DataFrame:
        """Collection and receiving days an increment wrote, as one ``day`` column."""
        days = []
        partials = self.partials()
        if partials is not None:
            days.append(partials.where(F.col("increment") == increment).select("day"))
        verdicts = self._read("verdicts", {"received_on": "date", "increment": "string"})
        if verdicts is not None:
            days.append(verdicts.where(F.col("increment") == increment).select(F.col("received_on").alias("day")))
        out = days[0]
        for d in days[1:]:
            out = out.unionByName(d)
        return out.distinct()

    def supplier_kpis(self, producers: DataFrame) -> DataFrame:
        return marts.supplier_kpis(self.rollup(), self.verdicts(), producers)

    def fleet_kpis(self, vehicles: DataFrame) -> DataFrame:
        return marts.fleet_kpis(self.rollup(), vehicles)

    def refresh_supplier_mart(self, producers: DataFrame) -> DataFrame:
        """Rewrite the supplier mart from the rollup and verdicts; returns it as stored."""
        mart = marts.order_supplier_mart(self.supplier_kpis(producers))
        return marts.order_supplier_mart(stored(mart, self._path("gold/supplier_kpis"), rebalance=False))

    def refresh_fleet_mart(self, vehicles: DataFrame) -> DataFrame:
        """Rewrite the fleet mart from the rollup; returns it as stored."""
        mart = marts.order_fleet_mart(self.fleet_kpis(vehicles))
        return marts.order_fleet_mart(stored(mart, self._path("gold/fleet_kpis"), rebalance=False))

    def stored_mart(self, name: str) -> DataFrame | None:
        """The mart as last refreshed, or None if it never was."""
        return self._read(f"gold/{name}", {})

    def refresh_marts(self, producers: DataFrame, vehicles: DataFrame) -> DataFrame:
        """Rewrite both marts from the rollup; returns the stored supplier mart."""
        self.refresh_fleet_mart(vehicles)
        return self.refresh_supplier_mart(producers)


def write_days_and_increment(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions (day, increment, bucket, ...) present in ``df``."""
    (
        rebalanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format("parquet")
        .save(path)
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = INCREMENT_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Store the state landed before ``cutoff``, apply everything landed from it
    as one increment (late rows included), and return the refreshed supplier mart.

    Every run builds its state in a new folder of the store, so rows of an
    earlier run, perhaps with another cutoff, never count again."""
    folder = path_in(store or job_folder(spark, "incremental_refresh", data_dir), f"run-{uuid.uuid4().hex}")
    t = RawTables(spark, data_dir)
    s = IncrementalStore(spark, folder)
    edge = ntz_literal(cutoff)
    before_p, before_b = t.pickups.where(F.col("loaded_at") < edge), t.batches.where(F.col("loaded_at") < edge)
    after_p, after_b = t.pickups.where(F.col("loaded_at") >= edge), t.batches.where(F.col("loaded_at") >= edge)
    s.apply("state", before_p, before_b, t.producers)
    s.apply("increment", after_p, after_b, t.producers)
    return s.refresh_marts(t.producers, t.vehicles)


def landing_dates(pickups: DataFrame, batches: DataFrame) -> dict[dt.date, int]:
    """Calendar dates of ``loaded_at`` over both facts, ascending, with the rows landed on each."""
    dates = pickups.select(to_day("loaded_at").alias("d")).union(batches.select(to_day("loaded_at").alias("d")))
    return {r["d"]: r["count"] for r in dates.groupBy("d").count().orderBy("d").collect()}


def by_landing_date(rows: DataFrame, dates: list[dt.date], path: str) -> DataFrame:
    """The rows landed on the given dates, stored at ``path`` by their landing date ``landed_on``."""
    rows = rows.withColumn("landed_on", to_day("loaded_at"))
    # Bounds on the column itself reach the Parquet scan; its date would not.
    start, stop = (dt.datetime.combine(x, dt.time()) for x in (dates[0], dates[-1] + dt.timedelta(days=1)))
    rows = rows.where((F.col("loaded_at") >= ntz_literal(start)) & (F.col("loaded_at") < ntz_literal(stop)))
    return stored(rows.where(F.col("landed_on").isin(dates)), path, partition_by=["landed_on"])


def backfill_by_day(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Apply landed rows one landing date at a time, oldest first, each committed
    before the next. Dates already in the ledger are skipped, so a stopped run
    resumes where it ended; a date that has gained rows since is applied again. ``stop_after`` stops after that many new increments.

    The rows still to apply are first stored by landing date, so that each
    increment reads its own rows only, and the rollup is consolidated once, after
    the last increment."""
    folder = store or job_folder(spark, "backfill_by_day", data_dir)
    t = RawTables(spark, data_dir)
    s = IncrementalStore(spark, folder)
    done = s.committed_rows()
    dates = landing_dates(t.pickups, t.batches)
    waiting = [day for day, landed_rows in dates.items() if done.get(day.isoformat(), -1) != landed_rows][:stop_after]
    if waiting:
        landed = path_in(folder, f"landed/run-{uuid.uuid4().hex}")
        pickups = by_landing_date(t.pickups, waiting, path_in(landed, "pickups"))
        batches = by_landing_date(t.batches, waiting, path_in(landed, "batches"))
    for day in waiting:
        on_day = F.col("landed_on").eqNullSafe(F.lit(day))
        own = pickups.where(on_day).drop("landed_on"), batches.where(on_day).drop("landed_on")
        s.apply(day.isoformat(), *own, t.producers, dates[day], consolidate=False)
    # Also after a run that was stopped between its last increment and this step.
    s.consolidate_all()
    return s.refresh_marts(t.producers, t.vehicles)


# ---------------------------------------------------------------------------
# Upsert of pickups by id
# ---------------------------------------------------------------------------


def pickup_table(spark: SparkSession, path: str) -> KeyedTable:
    """Latest landed version of each pickup, stored at ``path``."""
    return KeyedTable(spark, path, PICKUPS, "pickup_id", "loaded_at")


def upsert_pickups(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = INCREMENT_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Write the latest versions landed before ``cutoff``, merge the rest in by id,
    and return the stored table."""
    table = pickup_table(spark, path_in(store or job_folder(spark, "upsert_pickups", data_dir), "pickups"))
    pickups = RawTables(spark, data_dir).pickups
    edge = ntz_literal(cutoff)
    table.replace(pickups.where(F.col("loaded_at") < edge))
    table.merge(pickups.where(F.col("loaded_at") >= edge))
    return table.read()


# ---------------------------------------------------------------------------
# Producer register
# ---------------------------------------------------------------------------


def refresh_producer_register(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply the landed updates to the producer register and map each town to the known list.

    Stores the register, replacing the earlier one, and beside it as
    ``unmapped_towns`` the producers whose town is not near any known one.
    """
    t = RawTables(spark, data_dir)
    folder = store or job_folder(spark, "refresh_producer_register", data_dir)
    updated = register.apply_updates(t.producers, t.producer_updates)
    mapped = stored(register.map_towns(updated, t.municipalities), path_in(folder, "producers"))
    unmapped = mapped.where("municipality is not null and canonical_municipality is null")
    write_table(unmapped.select("producer_id", "municipality"), path_in(folder, "unmapped_towns"))
    return mapped


# ---------------------------------------------------------------------------
# Daily supplier summaries
# ---------------------------------------------------------------------------


def renew_summaries(t: RawTables, path: str, landed: Column, known: Column) -> None:
    """Write the summaries of the days that the ``landed`` rows belong to, from all ``known`` rows of these days."""
    touched = t.pickups.where(landed).select(to_day("collected_at").alias("day"))
    touched = touched.union(t.batches.where(landed).select("received_on")).distinct()
    pickups, batches = t.pickups.where(known), t.batches.where(known)
    pickups = pickups.withColumn("day", to_day("collected_at")).join(touched, "day", "left_semi").drop("day")
    batches = batches.join(touched.withColumnRenamed("day", "received_on"), "received_on", "left_semi")
    write_days(summaries.daily_summaries(pickups, batches, t.producers), path)


def rolling_supplier_risk(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = INCREMENT_CUTOFF, store: str | None = None
) -> DataFrame:
    """Each supplier's risk over the last seven days, day by day, from stored daily summaries.

    Summaries are stored for what had landed before ``cutoff``; rows landed
    since renew only the days they touch.
    """
    run = f"run-{uuid.uuid4().hex}"
    path = path_in(store or job_folder(spark, "rolling_supplier_risk", data_dir), path_in(run, "summaries"))
    t, edge = RawTables(spark, data_dir), ntz_literal(cutoff)
    before = F.col("loaded_at") < edge
    schema = summaries.daily_summaries(t.pickups, t.batches, t.producers).schema
    renew_summaries(t, path, before, before)
    renew_summaries(t, path, F.col("loaded_at") >= edge, F.lit(True))
    return summaries.rolling_supplier_risk(read_table(spark, path, schema))
