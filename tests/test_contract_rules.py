"""Each contract rule catches its violation, accepts its boundary and lets null pass."""

import math

from builders import MUNICIPALITIES, day, ts, write_tables

from supplyflow.plans import contract
from supplyflow.plans.contract import stored_split
from supplyflow.sources.schemas import PICKUPS

NAN = math.nan
T0 = ts("2026-03-02 06:00:00")
T1 = ts("2026-03-02 07:00:00")
GOOD_ID = "0f8fad5b-d9cb-469f-a165-70867728950e"


def tables(spark, folder):
    producers = [
        (1, "Farm", "Luz", None, 14999.99),  # boundary passes
        (2, "Farm", "luz", "MG", 15000.0),  # town case and capacity bound fail
        (3, None, None, "MG", None),  # nulls: only not-null rules
        (4, "Farm", "Arcos", "MG", NAN),  # NaN breaks the range
        (5, "Farm", "Arcos", "MG", 0.0),
    ]
    vehicles = [
        (1, "ABC1D23", 5000, 2.5),
        (2, "abc1d23", 7000, 0.0),
        (3, "ABC-1234", None, None),
        (4, "ABC1D23\n", 15000, -1.0),
    ]
    pickups = [
        (GOOD_ID, 1, 1, T0, 5000.0, 2.0, 10.0, T1),  # volume equal to the tank passes
        ("{" + GOOD_ID + "}", 1, 1, T1, 5000.01, 6.0, 0.0, T0),  # braces, over capacity, ahead of landing
        (GOOD_ID.upper(), 99, 9, T0, NAN, NAN, -1.0, T1),  # unknown keys; NaN volume is not over capacity
        ("short", None, 1, T0, None, 1.9, None, T1),
    ]
    batches = [
        ("b1", 1, day("2026-03-02"), 6.6, "Aprovado", None, T1),
        ("b2", 1, day("2026-03-03"), 6.59, "Aprovado", None, T1),  # bad pH, not rejected
        ("b3", 9, day("2026-03-03"), 6.81, " Rejeitado", "Acidez", T1),  # variant status counts as not rejected
        ("b4", 1, day("2026-03-04"), None, "Rejeitado", None, T1),  # rejected without reason
        ("b4", 1, day("2026-03-04"), None, "Rejeitado", None, T1),  # exact repeat
        ("b5", 1, day("2026-03-05"), 6.7, "Aprovado", "", T1),  # empty reason counts as present
    ]
    return write_tables(
        spark, folder, producers=producers, vehicles=vehicles, pickups=pickups, batches=batches,
        municipalities=MUNICIPALITIES,
    )


def test_ranges(spark, scratch):
    folder = tables(spark, scratch)
    got = sorted((r.rule, r.row_id) for r in contract.check_ranges(spark, folder).collect())
    assert got == sorted([
        ("producers.daily_capacity_l", "2"), ("producers.daily_capacity_l", "4"),
        ("producers.daily_capacity_l", "5"), ("vehicles.cost_per_km", "2"), ("vehicles.cost_per_km", "4"),
        ("pickups.volume_l", GOOD_ID.upper()), ("pickups.distance_km", "{" + GOOD_ID + "}"),
        ("pickups.distance_km", GOOD_ID.upper()),
    ])


def test_accepted_values_and_formats(spark, scratch):
    folder = tables(spark, scratch)
    accepted = sorted((r.rule, r.row_id, r.value) for r in contract.check_accepted_values(spark, folder).collect())
    assert accepted == [
        ("batches.status", "b3", " Rejeitado"), ("producers.municipality", "2", "luz"),
        ("vehicles.capacity_l", "2", "7000"),
    ]
    formats = sorted((r.rule, r.row_id) for r in contract.check_formats(spark, folder).collect())
    assert formats == [
        ("pickups.pickup_id", "short"), ("pickups.pickup_id", "{" + GOOD_ID + "}"),
        ("vehicles.plate", "2"), ("vehicles.plate", "3"), ("vehicles.plate", "4"),
    ]


def test_row_level_checks(spark, scratch):
    folder = tables(spark, scratch)
    assert [r.pickup_id for r in contract.check_not_future(spark, folder).collect()] == ["{" + GOOD_ID + "}"]
    ahead = contract.check_not_future(spark, folder).collect()[0].ahead_hours
    assert ahead == 1.0
    assert [r.pickup_id for r in contract.check_volume_capacity(spark, folder).collect()] == ["{" + GOOD_ID + "}"]
    excursions = sorted(r.pickup_id for r in contract.temperature_excursions(spark, folder).collect())
    assert excursions == sorted([GOOD_ID.upper(), "short"])
    assert sorted(r.batch_id for r in contract.check_ph_rejection(spark, folder).collect()) == ["b2", "b3"]
    status = sorted((r.batch_id, r.violation) for r in contract.check_status_reason(spark, folder).collect())
    assert status == [("b4", "rejected_without_reason"), ("b4", "rejected_without_reason"), ("b5", "approved_with_reason")]
    fks = sorted((r.relation, r.row_id) for r in contract.check_foreign_keys(spark, folder).collect())
    assert fks == [("batches.vehicle_id", "b3"), ("pickups.producer_id", GOOD_ID.upper()), ("pickups.vehicle_id", GOOD_ID.upper())]
    dups = [(r.table_name, r.key_value, r.occurrences) for r in contract.check_unique(spark, folder).collect()]
    assert dups == [("batches", "b4", 2)]


def test_report_splits_every_row(spark, scratch):
    folder = tables(spark, scratch)
    report = contract.contract_report(spark, folder, store=scratch + "/report").collect()
    by_rule = {(r.table_name, r.rule): (r.checked, r.violations) for r in report}
    assert by_rule[("batches", "unique:batch_id")] == (6, 2)
    assert by_rule[("pickups", "volume_capacity")] == (4, 1)
    assert by_rule[("producers", "not_null:farm_name")] == (5, 1)
    for (table, _), (checked, violations) in by_rule.items():
        assert violations <= checked
    split = stored_split(spark, scratch + "/report/validated", "pickups", PICKUPS)
    assert split.count() == 4
    assert [r.pickup_id for r in split.where("not quarantined").collect()] == [GOOD_ID]
