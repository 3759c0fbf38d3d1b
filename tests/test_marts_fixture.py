"""The marts on a hand-computed case: shared trucks, same-named farms, unknown keys."""

import pytest
from builders import day, fixture_tables, ts, write_tables

from supplyflow.plans import history, marts, monitoring, refresh


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_supplier_mart_by_hand(spark, scratch):
    folder = fixture_tables(spark, scratch)
    got = rows(marts.supplier_kpis(spark, folder, store=scratch + "/out"))
    assert got == [
        ("Farm A", "Luz", 1, 3500.0, 3500.0, 100.0, 2, "Acidez"),
        ("Farm B", "Arcos", 2, 8000.0, 4500.0, 56.25, 1, "Acidez"),
        ("Farm E", "Luz", 1, 1000.0, 0.0, 0.0, 0, None),
        ("Farm D", "Formiga", 1, 0.0, 0.0, None, 0, None),
    ]


def test_fleet_mart_by_hand(spark, scratch):
    folder = fixture_tables(spark, scratch)
    got = rows(marts.fleet_kpis(spark, folder, store=scratch + "/out"))
    assert got == [
        ("AAA1A11", 5000, 3, 1, 60.0, 150.0, 120.0, 0.025, 1),
        ("BBB2B22", 10000, 3, 3, 100.0, 400.0, 20.0, 0.0667, 0),
        ("CCC3C33", 15000, 1, 1, 5.0, 15.0, 0.0, None, 0),
    ]


def test_second_batch_on_a_truck_day_counts_twice(spark, scratch):
    folder = fixture_tables(spark, scratch, second_batch=True)
    got = {r[0]: r for r in rows(marts.supplier_kpis(spark, folder, store=scratch + "/out"))}
    assert got["Farm A"][3] == 5000.0 and got["Farm A"][4] == 3500.0
    assert got["Farm B"][3] == 12500.0 and got["Farm B"][4] == 4500.0


def test_cleansing_counts(spark, scratch):
    folder = fixture_tables(spark, scratch)
    counts = dict(rows(refresh.full_refresh(spark, folder, store=scratch + "/run")))
    assert counts == {
        "raw_pickups": 9, "clean_pickups": 8, "discarded_pickups": 1, "supplier_kpis": 4, "fleet_kpis": 3,
    }
    clean = {r["pickup_id"]: r for r in marts.clean_pickups(spark, folder, store=scratch + "/c").collect()}
    assert "p6" not in clean
    assert [k for k, r in clean.items() if r["sensor_failed"] == 1] == ["p2"]
    assert clean["p2"]["temperature_c"] == 4.0


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_marts_do_not_depend_on_partitioning(spark, scratch, partitions):
    folder = fixture_tables(spark, scratch)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = rows(marts.supplier_kpis(spark, folder, store=scratch + "/out"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[0] == ("Farm A", "Luz", 1, 3500.0, 3500.0, 100.0, 2, "Acidez")


def test_freight_rounds_half_a_cent_up(spark, scratch):
    # 1.1 km x 2.05 = 2.255 exactly, but 2.2549999... as a product of doubles.
    landed = ts("2026-01-02 00:00:00")
    folder = write_tables(
        spark, scratch,
        producers=[(1, "Farm", "Luz", "MG", 100.0)], vehicles=[(1, "AAA1A11", 5000, 2.05)],
        pickups=[("p1", 1, 1, ts("2026-01-01 06:00:00"), 10.0, 4.0, 1.1, landed)],
        batches=[("b1", 1, day("2026-01-01"), 6.9, "Rejeitado", "Acidez", landed)],
        fleet_snapshots=[(day("2026-01-01"), 1, "AAA1A11", 5000, 2.05)],
    )
    priced = [
        marts.fleet_kpis(spark, folder, store=scratch + "/out"),
        marts.fleet_kpis_by_vehicle(spark, folder),
        marts.daily_fleet_kpis(spark, folder),
        monitoring.rejected_load_losses(spark, folder),
        history.freight_cost_point_in_time(spark, folder),
    ]
    assert [df.first().freight_cost for df in priced] == [2.26] * 5


def test_truck_missing_from_the_latest_export_keeps_its_last_cost(spark, scratch):
    landed = ts("2026-01-20 00:00:00")
    folder = write_tables(
        spark, scratch,
        producers=[(1, "Farm", "Luz", "MG", 100.0)],
        pickups=[("p1", 1, 1, ts("2026-01-15 06:00:00"), 10.0, 4.0, 10.0, landed)],
        fleet_snapshots=[(day("2026-01-01"), 1, "AAA1A11", 5000, 2.0), (day("2026-01-08"), 2, "BBB2B22", 5000, 3.0)],
    )
    assert rows(history.freight_cost_point_in_time(spark, folder)) == [(1, 1, 1, 10.0, 20.0)]
