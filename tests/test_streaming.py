"""Streams over files landing in several drops equal the batch result, survive a
restart without loss or double counting, and ignore a rerun with nothing new."""

import os

from compare import diff_rows, duck, rows_of_spark, rows_of_sql

from supplyflow.operators import contract_sql, marts_sql, monitoring_sql
from supplyflow.sources.tables import RawTables
from supplyflow.streaming import jobs
from supplyflow.streaming.streams_sql import STREAM_CONTRACT_QUARANTINE_SQL


def land(spark, data_dir, landing, name, lo, hi, files):
    """Copy rows of one table landed in [lo, hi) into ``landing`` as ``files`` files."""
    df = RawTables(spark, data_dir).read(name)
    part = df.where((df.loaded_at >= lo) & (df.loaded_at < hi)).repartitionByRange(files, "loaded_at")
    part.write.mode("append").parquet(landing)


def check(got, data_dir, sql):
    problems = diff_rows(rows_of_spark(got), rows_of_sql(duck(data_dir), sql))
    assert not problems, "\n".join(problems)


def test_rollup_and_mart_streams_survive_restart(spark, sf_small, scratch):
    t = RawTables(spark, sf_small)
    pickups_in = os.path.join(scratch, "landing_pickups")
    batches_in = os.path.join(scratch, "landing_batches")
    store_rollup, store_mart, store_alerts = (os.path.join(scratch, s) for s in ("rollup", "mart", "alerts"))

    def run_all():
        a = jobs.stream_pickups(spark, pickups_in, lambda: t.producers, store_rollup, files_per_trigger=2)
        b = jobs.stream_supplier_kpis(spark, pickups_in, batches_in, lambda: t.producers, store_mart, 2)
        c = jobs.stream_rejection_alerts(spark, pickups_in, batches_in, lambda: t.producers, store_alerts, 2)
        return a, b, c

    # First drop, then a stop; verdicts land before some of their pickups.
    land(spark, sf_small, pickups_in, "pickups", "2000-01-01", "2026-03-15", 4)
    land(spark, sf_small, batches_in, "batches", "2000-01-01", "2026-03-25", 3)
    run_all()
    # Second drop after the restart.
    land(spark, sf_small, pickups_in, "pickups", "2026-03-15", "2100-01-01", 4)
    land(spark, sf_small, batches_in, "batches", "2026-03-25", "2100-01-01", 3)
    rollup, mart, alerts = run_all()
    check(rollup, sf_small, marts_sql.DAILY_ROLLUP_SQL)
    check(mart, sf_small, marts_sql.SUPPLIER_KPIS_SQL)
    check(alerts, sf_small, monitoring_sql.TRACE_REJECTIONS_SQL)
    # A rerun with nothing new changes nothing.
    rollup_again, _, _ = run_all()
    check(rollup_again, sf_small, marts_sql.DAILY_ROLLUP_SQL)


def test_row_streams_emit_each_row_once(spark, sf_small, scratch):
    t = RawTables(spark, sf_small)
    landing = os.path.join(scratch, "landing_pickups")
    land(spark, sf_small, landing, "pickups", "2000-01-01", "2026-03-20", 3)

    def run_all():
        clean = jobs.stream_clean_pickups(spark, landing, lambda: t.producers, os.path.join(scratch, "c"), 1)
        alerts = jobs.stream_temperature_alerts(spark, landing, os.path.join(scratch, "t"), 1)
        latest = jobs.stream_dedupe_pickups(spark, landing, os.path.join(scratch, "d"), 1)
        quarantine = jobs.stream_contract_quarantine(
            spark, landing, lambda: t.producers, lambda: t.vehicles, os.path.join(scratch, "q"), 1
        )
        fleet = jobs.stream_fleet_kpis(spark, landing, lambda: t.producers, lambda: t.vehicles, os.path.join(scratch, "f"), 1)
        cold = jobs.stream_cold_chain_summary(spark, landing, os.path.join(scratch, "k"), 1)
        return clean, alerts, latest, quarantine, fleet, cold

    run_all()
    land(spark, sf_small, landing, "pickups", "2026-03-20", "2100-01-01", 3)
    clean, alerts, latest, quarantine, fleet, cold = run_all()
    check(clean, sf_small, marts_sql.CLEAN_PICKUPS_SQL)
    check(alerts, sf_small, contract_sql.TEMPERATURE_EXCURSIONS_SQL)
    check(latest, sf_small, monitoring_sql.DEDUPE_PICKUPS_SQL)
    check(quarantine, sf_small, STREAM_CONTRACT_QUARANTINE_SQL)
    check(fleet, sf_small, marts_sql.FLEET_KPIS_SQL)
    check(cold, sf_small, monitoring_sql.COLD_CHAIN_SUMMARY_SQL)
    discarded = spark.read.parquet(os.path.join(scratch, "c", "discarded")).count()
    orphans = duck(sf_small).execute(marts_sql.FIND_ORPHANS_SQL).fetchall()
    assert discarded == len(orphans)


def test_marts_are_published_after_each_micro_batch(spark, sf_small, scratch):
    t = RawTables(spark, sf_small)
    landing, batches = os.path.join(scratch, "pickups"), os.path.join(scratch, "batches")
    land(spark, sf_small, landing, "pickups", "2000-01-01", "2100-01-01", 3)
    land(spark, sf_small, batches, "batches", "2000-01-01", "2100-01-01", 3)
    for mart, column in (("supplier_kpis", "total_volume_l"), ("fleet_kpis", "stops")):
        store, published = os.path.join(scratch, mart), []

        def producers():
            """Called while a micro-batch is handled: notes what had been published before."""
            path = os.path.join(store, "gold", mart)
            published.append(spark.read.parquet(path).agg({column: "sum"}).first()[0] if os.path.exists(path) else 0)
            return t.producers

        if mart == "supplier_kpis":
            jobs.stream_supplier_kpis(spark, landing, batches, producers, store, 1)
        else:
            jobs.stream_fleet_kpis(spark, landing, producers, lambda: t.vehicles, store, 1)
        assert len(set(published)) >= 3 and published == sorted(published)
