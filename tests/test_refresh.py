"""Stored runs: reruns are idempotent, increments can be re-applied, and a
stopped backfill resumes to the same result."""

import datetime as dt
import os

from compare import diff_rows, duck, rows_of_spark, rows_of_sql
from pyspark.sql import functions as F

from supplyflow.operators import marts_sql, monitoring_sql
from supplyflow.plans import refresh
from supplyflow.sources.tables import RawTables


def stored(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_full_refresh_rerun_is_identical(spark, sf_small, scratch):
    first = refresh.full_refresh(spark, sf_small, store=scratch).collect()
    tables = ["silver/clean_pickups", "silver/batches", "gold/supplier_kpis", "gold/fleet_kpis"]
    before = {t: stored(spark, os.path.join(scratch, t)) for t in tables}
    second = refresh.full_refresh(spark, sf_small, store=scratch).collect()
    assert first == second
    assert {t: stored(spark, os.path.join(scratch, t)) for t in tables} == before
    counts = dict((r.metric, r.rows) for r in first)
    assert counts["raw_pickups"] == counts["clean_pickups"] + counts["discarded_pickups"]


def test_reapplying_an_increment_changes_nothing(spark, sf_small, scratch):
    t = RawTables(spark, sf_small)
    store = refresh.IncrementalStore(spark, scratch)
    late = t.pickups.where("loaded_at >= '2026-03-20'")
    early = t.pickups.where("loaded_at < '2026-03-20'")
    store.apply("a", early, t.batches.where("loaded_at < '2026-03-20'"), t.producers)
    store.apply("b", late, t.batches.where("loaded_at >= '2026-03-20'"), t.producers)
    once = sorted(tuple(r) for r in store.supplier_kpis(t.producers).collect())
    store.apply("b", late, t.batches.where("loaded_at >= '2026-03-20'"), t.producers)
    twice = sorted(tuple(r) for r in store.supplier_kpis(t.producers).collect())
    assert once == twice
    problems = diff_rows(rows_of_spark(store.supplier_kpis(t.producers)), rows_of_sql(duck(sf_small), marts_sql.SUPPLIER_KPIS_SQL))
    assert not problems


def test_backfill_resumes_after_a_stop(spark, sf_small, scratch):
    refresh.backfill_by_day(spark, sf_small, store=scratch, stop_after=7)
    store = refresh.IncrementalStore(spark, scratch)
    assert len(store.committed()) == 7
    result = refresh.backfill_by_day(spark, sf_small, store=scratch)
    problems = diff_rows(rows_of_spark(result), rows_of_sql(duck(sf_small), marts_sql.SUPPLIER_KPIS_SQL))
    assert not problems
    dates = refresh.landing_dates(RawTables(spark, sf_small).pickups, RawTables(spark, sf_small).batches)
    assert store.committed() == sorted(d.isoformat() for d in dates)


def test_backfill_reads_each_landed_row_once(spark, sf_small, scratch, monkeypatch):
    read = []
    apply = refresh.IncrementalStore.apply

    def noted(self, increment, pickups, batches, *args, **kwargs):
        read.append({r[0] for r in pickups.select(F.input_file_name()).distinct().collect()})
        apply(self, increment, pickups, batches, *args, **kwargs)

    monkeypatch.setattr(refresh.IncrementalStore, "apply", noted)
    refresh.backfill_by_day(spark, sf_small, store=scratch, stop_after=3)
    assert len(read) == 3
    assert not read[0] & read[1] and not read[1] & read[2] and not read[0] & read[2]


def test_another_cutoff_in_the_same_store(spark, sf_small, scratch):
    expected = rows_of_sql(duck(sf_small), marts_sql.SUPPLIER_KPIS_SQL)
    for day in (20, 25):
        result = refresh.incremental_refresh(spark, sf_small, dt.datetime(2026, 3, day), store=scratch)
        assert not diff_rows(rows_of_spark(result), expected)


def test_date_that_gains_rows_is_applied_again(spark, sf_small, scratch):
    """The first run sees tables in which some rows of the last dates have not landed yet."""
    t = RawTables(spark, sf_small)
    early = os.path.join(scratch, "early")
    for name in ("producers", "vehicles", "batches"):
        t.read(name).write.parquet(os.path.join(early, f"{name}.parquet"))
    t.pickups.where("loaded_at < '2026-03-30 08:00:00'").write.parquet(os.path.join(early, "pickups.parquet"))
    store = os.path.join(scratch, "store")
    refresh.backfill_by_day(spark, early, store=store)
    result = refresh.backfill_by_day(spark, sf_small, store=store)
    assert not diff_rows(rows_of_spark(result), rows_of_sql(duck(sf_small), marts_sql.SUPPLIER_KPIS_SQL))


def test_upsert_twice_is_idempotent(spark, sf_small, scratch):
    first = sorted(tuple(r) for r in refresh.upsert_pickups(spark, sf_small, store=scratch).collect())
    table = refresh.pickup_table(spark, os.path.join(scratch, "pickups"))
    table.merge(RawTables(spark, sf_small).pickups.where("loaded_at >= '2026-03-20'"))
    again = sorted(tuple(r) for r in table.read().collect())
    assert first == again
    problems = diff_rows(
        [tuple(_canon(v) for v in r) for r in again], rows_of_sql(duck(sf_small), monitoring_sql.DEDUPE_PICKUPS_SQL)
    )
    assert not problems


def _canon(v):
    from compare import canon

    return canon(v)


def test_validated_refresh_builds_marts_from_valid_rows(spark, sf_small, scratch):
    import duckdb

    from compare import diff_rows, rows_of_spark
    from supplyflow.operators.marts_sql import FLEET_KPIS_SQL, SUPPLIER_KPIS_SQL

    metrics = {r.metric: r.rows for r in refresh.validated_refresh(spark, sf_small, store=scratch).collect()}
    con = duckdb.connect()
    for table in ("producers", "vehicles", "pickups", "batches"):
        raw = con.execute(f"SELECT count(*) FROM '{os.path.join(sf_small, table + '.parquet')}'").fetchone()[0]
        assert metrics.get(f"{table}:valid", 0) + metrics.get(f"{table}:quarantined", 0) == raw
        valid = os.path.join(scratch, "validated", table, "quarantined=false", "*.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * EXCLUDE (rules) FROM read_parquet('{valid}')")
    for name, sql in (("supplier_kpis", SUPPLIER_KPIS_SQL), ("fleet_kpis", FLEET_KPIS_SQL)):
        stored = spark.read.parquet(os.path.join(scratch, "gold", name))
        want = [tuple(_canon(v) for v in r) for r in con.execute(sql).fetchall()]
        assert not diff_rows(rows_of_spark(stored), want)
        assert metrics[name] == len(want)
