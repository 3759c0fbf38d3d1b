"""Trips, recalls, restatements and forecasts on small tables made up for these tests, and on the data sets."""

import datetime as dt
import itertools
import os
import random

import pytest
from builders import day, ts, write_tables
from compare import assert_matches_sql

from supplyflow.operators import followup_sql, forecast, restatements, trips
from supplyflow.plans import planning
from supplyflow.sources.schemas import PICKUPS, VEHICLES

LANDED = ts("2026-03-03 00:00:00")


def fewest_by_trying_all(volumes, capacity):
    """The fewest trips, from all ways to group the stops."""
    best = [len(volumes)]

    def place(k, loads):
        if len(loads) >= best[0]:
            return
        if k == len(volumes):
            best[0] = len(loads)
            return
        for i in range(len(loads)):
            if loads[i] + volumes[k] <= capacity + 0.001:
                place(k + 1, [*loads[:i], loads[i] + volumes[k], *loads[i + 1 :]])
        place(k + 1, [*loads, volumes[k]])

    place(0, [])
    return best[0]


def test_few_trips_on_small_truck_days():
    draw, planned, fewest = random.Random(4), 0, 0
    for _ in range(300):
        capacity = draw.choice([5000, 10000])
        volumes = [round(draw.uniform(50, capacity * draw.choice([0.4, 0.7, 1])), 2) for _ in range(draw.randint(1, 8))]
        found = trips.pack_stops(volumes, capacity)
        assert sorted(set(found)) == list(range(1, max(found) + 1))
        for trip in set(found):
            assert sum(v for v, t in zip(volumes, found) if t == trip) <= capacity + 0.001
        planned += max(found)
        fewest += fewest_by_trying_all(volumes, capacity)
        assert trips.fewest_trips(volumes, capacity) <= fewest_by_trying_all(volumes, capacity) <= max(found)
    assert planned <= 1.01 * fewest


def test_search_saves_a_trip():
    # Placing the largest stop where it fits best takes three trips here.
    volumes = [5.0, 4.0, 3.0, 3.0, 3.0, 2.0]
    assert max(trips.best_fit(volumes, 10.0)) + 1 == 3
    assert max(trips.pack_stops(volumes, 10.0)) == 2


@pytest.mark.parametrize("together", [4096, 50])
def test_trips_of_a_busy_truck_day_are_numbered_without_gaps(spark, together):
    draw = random.Random(5)
    rows = [(f"p{k}", 1, 1, ts("2026-03-02 06:00:00"), draw.uniform(100, 1500), None, 1.0, LANDED) for k in range(600)]
    rows += [(f"q{k}", 1, 2, ts("2026-03-02 06:00:00"), v, None, 1.0, LANDED) for k, v in enumerate([10.0, None, float("nan"), -1.0, 0.0, 5001.0])]
    rows += [("r", 1, 3, ts("2026-03-02 06:00:00"), 1.0, None, 1.0, LANDED), ("s", 1, 9, ts("2026-03-02 06:00:00"), 1.0, None, 1.0, LANDED)]
    vehicles = spark.createDataFrame([(1, "A", 5000, 1.0), (2, "B", 5000, 1.0), (3, "C", None, 1.0)], VEHICLES)
    found = trips.plan_tank_trips(spark.createDataFrame(rows, PICKUPS), vehicles, together).collect()
    assert len(found) == len(rows)
    loads = {}
    for x in found:
        if x.vehicle_id == 1:
            loads[x.trip] = loads.get(x.trip, 0) + x.volume_l
    assert sorted(loads) == list(range(1, len(loads) + 1)) and max(loads.values()) <= 5000.001
    assert len(loads) <= 1.1 * sum(loads.values()) / 5000 + 1
    assert {x.pickup_id: x.trip for x in found if x.vehicle_id != 1} == {
        "q0": 1, **dict.fromkeys(["q1", "q2", "q3", "q4", "q5", "r", "s"])
    }


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["contamination_recall", "kpi_restatements", "monthly_close"])
def test_matches_reference_sql(spark, scratch, name, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    store = {"store": scratch} if name == "monthly_close" else {}
    assert_matches_sql(getattr(planning, name)(spark, folder, **store), folder, getattr(followup_sql, f"{name.upper()}_SQL"))


def test_suspicion_lasts_two_days_and_reads_any_accents(spark, scratch):
    stop = lambda k, farm, truck, on: (f"p{k}", farm, truck, ts(f"2026-03-{on:02} 06:00:00"), 100.0 * farm, None, 1.0, LANDED)
    pickups = [stop(1, 1, 1, 2), stop(2, 2, 1, 2), stop(3, 1, 2, 4), stop(4, 3, 2, 4), stop(5, 1, 2, 5), stop(6, 3, 3, 2), stop(7, 4, 3, 2)]
    # Farm 3 was in the second contaminated load, whose reason has decomposed accents and a note.
    reasons = {1: "Contaminação", 3: "Contaminação: lab note"}
    batches = [(f"b{k}", k, day("2026-03-02"), 6.7, "Rejeitado", x, LANDED) for k, x in reasons.items()]
    batches += [("ok", 2, day("2026-03-04"), 6.7, "Aprovado", None, LANDED)] * 2
    batches += [("later", 2, day("2026-03-05"), 6.7, "Aprovado", None, LANDED)]
    farms = [(k, "Farm", "Luz", "MG", 1.0) for k in (1, 2, 3, 4)]
    folder = write_tables(spark, scratch, producers=farms, pickups=pickups, batches=batches)
    assert [tuple(x) for x in planning.contamination_recall(spark, folder).collect()] == [
        ("ok", 2, dt.date(2026, 3, 4), 2, 400.0, 100.0)
    ]


def test_nothing_is_restated_if_nothing_landed_late(spark, sf_small):
    assert planning.kpi_restatements(spark, sf_small, dt.datetime(2030, 1, 1)).count() == 0


def test_a_late_verdict_restates_without_late_stops(spark):
    pickups = spark.createDataFrame([("p", 1, 1, ts("2026-03-02 06:00:00"), 10.0, None, 1.0, LANDED)], PICKUPS)
    batches = spark.createDataFrame(
        [("b", 1, day("2026-03-02"), "Rejeitado", "Acidez", ts("2026-03-09 00:00:00"))],
        "batch_id string, vehicle_id long, received_on date, status string, rejection_reason string, loaded_at timestamp_ntz",
    )
    producers = spark.createDataFrame([(1,)], "producer_id long")
    found = restatements.kpi_restatements(pickups, batches, producers, dt.datetime(2026, 3, 5), dt.date(2026, 3, 5))
    assert [tuple(x) for x in found.collect()] == [(1, 10.0, 10.0, 0.0, 10.0, 0, 1, 0)]


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_week(spark, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    found = {x.producer_id: x for x in planning.supply_forecast(spark, folder).collect()}
    last = spark.read.parquet(os.path.join(folder, "pickups.parquet")).where(
        "volume_l is not null and not isnan(volume_l) and loaded_at < '2026-03-25' and collected_at < '2026-03-25' "
        "and collected_at >= '2026-03-18'"
    )
    last = {x.producer_id: x.litres for x in last.groupBy("producer_id").agg({"volume_l": "sum"}).toDF("producer_id", "litres").collect()}
    # Producer 1 is a cooling hub that many farms share.
    farms = [x for k, x in found.items() if k != 1]
    assert all(x.forecast_l >= 0 for x in farms)
    error = sum(abs(x.forecast_l - x.actual_l) for x in farms)
    assert error <= 0.95 * sum(abs(last.get(x.producer_id, 0.0) - x.actual_l) for x in farms)


def test_forecast_rests_on_known_rows_only(spark, scratch):
    """Rows from after the cutoff change what was collected, not what was expected."""
    days = itertools.product(range(2, 23), (1, 2))
    known = [(f"{d}-{f}", f, 1, ts(f"2026-03-{d:02} 06:00:00"), 100.0 * f + d % 7, None, 1.0, ts(f"2026-03-{d:02} 07:00:00")) for d, f in days]
    late = [("late", 1, 1, ts("2026-03-20 06:00:00"), 9e5, None, 1.0, ts("2026-03-24 07:00:00"))]
    after = [("new", 3, 1, ts("2026-03-24 06:00:00"), 50.0, None, 1.0, ts("2026-03-24 07:00:00"))]
    results = []
    for k, rows in enumerate((known, known + late + after)):
        folder = write_tables(
            spark, os.path.join(scratch, str(k)), pickups=rows, producers=[(f, "Farm", "Luz", "MG", 1.0) for f in (1, 2, 3)]
        )
        found = planning.supply_forecast(spark, folder, dt.datetime(2026, 3, 23)).collect()
        results.append({x.producer_id: x.forecast_l for x in found})
    assert results[0] == results[1] and set(results[0]) == {1, 2}
    assert results[0][2] == pytest.approx(7 * 203, rel=0.25)


def test_busier_weekdays_weigh_more(spark):
    start = dt.date(2026, 3, 2)
    rows = [(start + dt.timedelta(days=k), 200.0 if k % 7 == 0 else 100.0) for k in range(21)]
    shares = forecast.weekday_shares(spark.createDataFrame(rows, "day date, volume_l double"))
    assert shares[2] == pytest.approx(1.75) and shares[3] == pytest.approx(0.875)


def test_closed_month_on_a_small_table(spark, scratch):
    def stop(k, volume, km, truck=1, on="2026-03-10", farm=1, landed="2026-04-02 00:00:00"):
        return (f"p{k}", farm, truck, ts(f"{on} 06:00:00"), volume, None, km, ts(landed))

    pickups = [stop(1, 100.0, 10.0), stop(2, 50.0, None), stop(3, 70.0, 5.0, truck=2), stop(4, 30.0, 5.0, on="2026-03-01")]
    pickups += [stop(5, 0.0, 1.0), stop(6, float("nan"), 1.0), stop(7, 1.0, 1.0, landed="2026-03-09 00:00:00")]
    pickups += [stop(8, 1.0, 1.0, on="2026-04-01"), stop(9, 1.0, 1.0, farm=2)]
    folder = write_tables(
        spark, os.path.join(scratch, "tables"), pickups=pickups * 2, producers=[(1, "Farm", "Luz", "MG", 1.0)],
        batches=[(f"b{k}", 2, day("2026-03-10"), 6.7, s, None, LANDED) for k, s in enumerate([" REJEITADO", "Rejeitado", "Aprovado"])],
        fleet_snapshots=[(day("2026-03-02"), 1, "A", 5000, 2.0), (day("2026-03-09"), 1, "A", 5000, 3.0), (day("2026-03-02"), 2, "B", 5000, 4.0)],
    )
    for _ in range(2):
        found = planning.monthly_close(spark, folder, store=scratch)
        assert [tuple(x) for x in found.collect()] == [(1, 4, 2, 180.0, 70.0, 50.0, 20.0, pytest.approx(50 / 180))]
    reasons = spark.read.parquet(os.path.join(scratch, "2026-03", "quarantined")).select("pickup_id", "reason").collect()
    assert dict(map(tuple, reasons)) == {"p5": "volume_l", "p6": "volume_l", "p7": "collected_at"}
