"""Streaming jobs pointed at a folder of raw tables.

Each job streams ``<data_dir>/pickups.parquet`` (and ``batches.parquet``)
as landed files, keeps its checkpoint and sinks in a stable folder under the
shared storage root, and returns the final stored result. Rerunning a job on
the same input resumes from its checkpoint and finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyflow.sources.tables import RawTables, job_folder
from supplyflow.streaming import jobs


def _sources(data_dir: str) -> tuple[str, str]:
    return f"{data_dir}::pickups.parquet", f"{data_dir}::batches.parquet"


def stream_pickups(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Producer-truck-day rollup maintained from pickups streamed as they land."""
    t = RawTables(spark, data_dir)
    pickups, _ = _sources(data_dir)
    store = store or job_folder(spark, "stream_pickups", data_dir)
    return jobs.stream_pickups(spark, pickups, lambda: t.producers, store)


def stream_clean_pickups(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Silver pickups produced as pickups land; discards go to their own sink."""
    t = RawTables(spark, data_dir)
    pickups, _ = _sources(data_dir)
    store = store or job_folder(spark, "stream_clean_pickups", data_dir)
    return jobs.stream_clean_pickups(spark, pickups, lambda: t.producers, store)


def stream_dedupe_pickups(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Latest version of each pickup id, upserted as pickups land."""
    pickups, _ = _sources(data_dir)
    return jobs.stream_dedupe_pickups(spark, pickups, store or job_folder(spark, "stream_dedupe_pickups", data_dir))


def stream_temperature_alerts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Cold-chain alerts emitted as pickups land, each raw reading once."""
    pickups, _ = _sources(data_dir)
    store = store or job_folder(spark, "stream_temperature_alerts", data_dir)
    return jobs.stream_temperature_alerts(spark, pickups, store)


def stream_contract_quarantine(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Pickups validated as they land: clean rows passed on, violators quarantined."""
    t = RawTables(spark, data_dir)
    pickups, _ = _sources(data_dir)
    store = store or job_folder(spark, "stream_contract_quarantine", data_dir)
    return jobs.stream_contract_quarantine(spark, pickups, lambda: t.producers, lambda: t.vehicles, store)


def stream_fleet_kpis(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fleet efficiency mart refreshed after every micro-batch of pickups."""
    t = RawTables(spark, data_dir)
    pickups, _ = _sources(data_dir)
    store = store or job_folder(spark, "stream_fleet_kpis", data_dir)
    return jobs.stream_fleet_kpis(spark, pickups, lambda: t.producers, lambda: t.vehicles, store)


def stream_supplier_kpis(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Supplier risk mart refreshed as pickups and verdicts land in any order."""
    t = RawTables(spark, data_dir)
    pickups, batches = _sources(data_dir)
    store = store or job_folder(spark, "stream_supplier_kpis", data_dir)
    return jobs.stream_supplier_kpis(spark, pickups, batches, lambda: t.producers, store)


def stream_rejection_alerts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rejection alerts traced to producers, updated as verdicts and late pickups land."""
    t = RawTables(spark, data_dir)
    pickups, batches = _sources(data_dir)
    store = store or job_folder(spark, "stream_rejection_alerts", data_dir)
    return jobs.stream_rejection_alerts(spark, pickups, batches, lambda: t.producers, store)


def stream_cold_chain_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per-truck cold-chain summary kept in streaming state as pickups land."""
    pickups, _ = _sources(data_dir)
    return jobs.stream_cold_chain_summary(
        spark, pickups, store or job_folder(spark, "stream_cold_chain_summary", data_dir)
    )
