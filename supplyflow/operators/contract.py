"""Data-contract rules for the raw tables.

A rule is a predicate that is true on a row that breaks it. Null passes every
value rule and is left to the not-null rule, as with SQL ``CHECK``. NaN breaks
range rules: Spark orders NaN above every number, so each range rule tests it
explicitly.

Checks scan each table once: the rules a row breaks are gathered into an
array and exploded, rather than unioning one filtered scan per rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyflow.functions.text import PLATE_PATTERN, UUID_PATTERN, matches_whole
from supplyflow.functions.time import hours_between, ntz_literal, to_day
from supplyflow.operators.rollups import APPROVED, REJECTED

# Columns the contract requires in every row, per raw table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "producers": ["producer_id", "farm_name", "municipality", "daily_capacity_l"],
    "vehicles": ["vehicle_id", "plate", "capacity_l", "cost_per_km"],
    "pickups": ["pickup_id", "producer_id", "vehicle_id", "collected_at", "volume_l", "distance_km"],
    "batches": ["batch_id", "vehicle_id", "received_on", "ph", "status"],
}

# First column of each raw table, used as the row id in violation lists.
ROW_IDS = {"producers": "producer_id", "vehicles": "vehicle_id", "pickups": "pickup_id", "batches": "batch_id"}

# Tank sizes the fleet register allows, in litres.
TRUCK_CAPACITIES_L = [5000, 10000, 15000]
# Batch statuses the plant may record.
BATCH_STATUSES = [APPROVED, REJECTED]
# Open bounds on producer capacity in litres per day.
PRODUCER_CAPACITY_BOUNDS_L = (0.0, 15000.0)
# pH range of acceptable milk, bounds included.
PH_RANGE = (6.6, 6.8)
# Cold-chain transport range in degrees Celsius, bounds included.
COLD_CHAIN_RANGE_C = (2.0, 6.0)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outside_open(c: Column | str, lo: float | None, hi: float | None = None) -> Column:
    """Breaks ``lo < c < hi``; NaN breaks it, null passes."""
    c = _c(c)
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (c > F.lit(lo))
    if hi is not None:
        inside = inside & (c < F.lit(hi))
    return c.isNotNull() & (F.isnan(c) | ~inside)


def outside_closed(c: Column | str, lo: float, hi: float) -> Column:
    """Breaks ``lo <= c <= hi``; NaN breaks it, null passes."""
    c = _c(c)
    return c.isNotNull() & (F.isnan(c) | (c < F.lit(lo)) | (c > F.lit(hi)))


def not_in(c: Column | str, values: Sequence) -> Column:
    c = _c(c)
    return c.isNotNull() & ~c.isin(list(values))


def bad_format(c: Column | str, pattern: str) -> Column:
    c = _c(c)
    return c.isNotNull() & ~matches_whole(c, pattern)


def collected_after_landing() -> Column:
    return F.col("collected_at") > F.col("loaded_at")


def volume_over_capacity(volume: str = "volume_l", capacity: str = "capacity_l") -> Column:
    """Pumped volume strictly above the tank; NaN is not greater, null passes."""
    v = F.col(volume)
    return F.coalesce((v > F.col(capacity)) & ~F.isnan(v), F.lit(False))


def ph_not_rejected() -> Column:
    return outside_closed("ph", *PH_RANGE) & ~F.col("status").eqNullSafe(F.lit(REJECTED))


def status_reason_violation() -> Column:
    """Name of the broken status/reason rule, or null."""
    status, reason = F.col("status"), F.col("rejection_reason")
    return F.when(
        status.eqNullSafe(F.lit(REJECTED)) & reason.isNull(), F.lit("rejected_without_reason")
    ).when(status.eqNullSafe(F.lit(APPROVED)) & reason.isNotNull(), F.lit("approved_with_reason"))


def temperature_excursion() -> Column:
    return outside_closed("temperature_c", *COLD_CHAIN_RANGE_C)


# ---------------------------------------------------------------------------
# Single-purpose checks
# ---------------------------------------------------------------------------


def _explode(df: DataFrame, row_id: Column, items: list[tuple[str, Column, Column]], names: tuple[str, str, str]):
    """One output row per input row and broken rule: (name, row id, value)."""
    structs = [F.when(broken, F.struct(F.lit(name).alias("n"), value.alias("v"))) for name, broken, value in items]
    hits = F.explode(F.array_compact(F.array(*structs))).alias("hit")
    out = df.select(row_id.alias(names[1]), hits)
    return out.select(F.col("hit.n").alias(names[0]), names[1], F.col("hit.v").alias(names[2]))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Every missing required value: (table_name, row_id, column_name)."""
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        df = tables[table]
        items = [(table, F.col(c).isNull(), F.lit(c)) for c in columns]
        part = _explode(df, F.col(ROW_IDS[table]).cast("string"), items, ("table_name", "row_id", "column_name"))
        parts.append(part)
    return _union(parts)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, with their row counts (nulls ignored)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, key in ROW_IDS.items():
        dups = duplicate_keys(tables[table].select(key), key)
        parts.append(
            dups.select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.col("occurrences"),
            )
        )
    return _union(parts)


# Relations the contract declares: (relation name, fact, column, dimension, key).
FOREIGN_KEYS = [
    ("pickups.producer_id", "pickups", "producer_id", "producers", "producer_id"),
    ("pickups.vehicle_id", "pickups", "vehicle_id", "vehicles", "vehicle_id"),
    ("batches.vehicle_id", "batches", "vehicle_id", "vehicles", "vehicle_id"),
]


def unresolved(fact: DataFrame, column: str, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose non-null reference matches no dimension row."""
    keys = dim.select(F.col(key).alias(column))
    return fact.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for relation, fact, column, dim, key in FOREIGN_KEYS:
        bad = unresolved(tables[fact], column, tables[dim], key)
        parts.append(
            bad.select(
                F.lit(relation).alias("relation"),
                F.col(ROW_IDS[fact]).cast("string").alias("row_id"),
                F.col(column).cast("long").alias("missing_id"),
            )
        )
    return _union(parts)


def _range_rules(table: str) -> list[tuple[str, str, Column]]:
    lo, hi = PRODUCER_CAPACITY_BOUNDS_L
    rules = {
        "producers": [("daily_capacity_l", outside_open("daily_capacity_l", lo, hi))],
        "vehicles": [("cost_per_km", outside_open("cost_per_km", 0.0))],
        "pickups": [
            ("volume_l", outside_open("volume_l", 0.0)),
            ("distance_km", outside_open("distance_km", 0.0)),
        ],
    }
    return [(f"{table}.{c}", c, broken) for c, broken in rules.get(table, [])]


def check_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table in ("producers", "vehicles", "pickups"):
        items = [(name, broken, F.col(c).cast("double")) for name, c, broken in _range_rules(table)]
        df = tables[table]
        parts.append(_explode(df, F.col(ROW_IDS[table]).cast("string"), items, ("rule", "row_id", "value")))
    return _union(parts)


def with_known_town(producers: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Adds ``known_town``: whether the raw town is spelled exactly as a listed one.

    Spark broadcasts the list while it is small.
    """
    towns = municipalities.select("municipality").distinct().withColumn("known_town", F.lit(True))
    return producers.join(towns, "municipality", "left").withColumn(
        "known_town", F.coalesce(F.col("known_town"), F.lit(False))
    )


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    vehicles = tables["vehicles"]
    batches = tables["batches"]
    producers = with_known_town(tables["producers"], tables["municipalities"])
    parts = [
        _explode(
            vehicles,
            F.col("vehicle_id").cast("string"),
            [("vehicles.capacity_l", not_in("capacity_l", TRUCK_CAPACITIES_L), F.col("capacity_l").cast("string"))],
            ("rule", "row_id", "value"),
        ),
        _explode(
            batches,
            F.col("batch_id"),
            [("batches.status", not_in("status", BATCH_STATUSES), F.col("status"))],
            ("rule", "row_id", "value"),
        ),
        _explode(
            producers,
            F.col("producer_id").cast("string"),
            [
                (
                    "producers.municipality",
                    F.col("municipality").isNotNull() & ~F.col("known_town"),
                    F.col("municipality"),
                )
            ],
            ("rule", "row_id", "value"),
        ),
    ]
    return _union(parts)


def check_formats(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        _explode(
            tables["vehicles"],
            F.col("vehicle_id").cast("string"),
            [("vehicles.plate", bad_format("plate", PLATE_PATTERN), F.col("plate"))],
            ("rule", "row_id", "value"),
        ),
        _explode(
            tables["pickups"],
            F.col("pickup_id"),
            [("pickups.pickup_id", bad_format("pickup_id", UUID_PATTERN), F.col("pickup_id"))],
            ("rule", "row_id", "value"),
        ),
    ]
    return _union(parts)


def check_not_future(pickups: DataFrame) -> DataFrame:
    """Pickups collected after the moment their record landed."""
    return pickups.where(collected_after_landing()).select(
        "pickup_id",
        "vehicle_id",
        "collected_at",
        "loaded_at",
        hours_between("loaded_at", "collected_at").alias("ahead_hours"),
    )


def check_volume_capacity(pickups: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Pickups whose volume exceeds their truck's tank; unknown trucks are skipped."""
    joined = pickups.select("pickup_id", "vehicle_id", "volume_l").join(
        vehicles.select("vehicle_id", "capacity_l"), "vehicle_id", "inner"
    )
    return joined.where(volume_over_capacity()).select("pickup_id", "vehicle_id", "volume_l", "capacity_l")


def temperature_excursions(pickups: DataFrame) -> DataFrame:
    """Raw readings outside 2.0-6.0 degrees C (NaN included), before imputation."""
    return pickups.where(temperature_excursion()).select(
        "pickup_id", "producer_id", "vehicle_id", "collected_at", "temperature_c"
    )


def check_ph_rejection(batches: DataFrame) -> DataFrame:
    """Batches with pH outside 6.6-6.8 that were not recorded exactly as rejected."""
    return batches.where(ph_not_rejected()).select("batch_id", "vehicle_id", "received_on", "ph", "status")


def check_status_reason(batches: DataFrame) -> DataFrame:
    violation = status_reason_violation()
    return (
        batches.select("batch_id", "status", "rejection_reason", violation.alias("violation"))
        .where(F.col("violation").isNotNull())
    )


def check_freshness(
    pickups: DataFrame,
    batches: DataFrame,
    as_of: dt.datetime,
    producers_loaded_at: dt.datetime,
    max_register_age_hours: float = 24.0,
) -> DataFrame:
    """Freshness of the register (by its load time) and of both facts (same day as ``as_of``)."""
    as_of_c = ntz_literal(as_of)

    def latest(df: DataFrame, table: str) -> DataFrame:
        return df.agg(
            F.max(F.when(F.col("loaded_at") <= as_of_c, F.col("loaded_at"))).alias("latest_at")
        ).select(F.lit(table).alias("table_name"), "latest_at")

    # The register has no time column: its row carries the given load moment.
    register = pickups.sparkSession.range(1).select(
        F.lit("producers").alias("table_name"), ntz_literal(producers_loaded_at).alias("latest_at")
    )
    rows = _union([register, latest(pickups, "pickups"), latest(batches, "batches")])
    age = hours_between("latest_at", as_of_c)
    fresh = F.when(
        F.col("table_name") == "producers", age <= F.lit(max_register_age_hours)
    ).otherwise(to_day("latest_at") == to_day(as_of_c))
    return rows.select(
        "table_name",
        "latest_at",
        age.alias("age_hours"),
        F.coalesce(fresh, F.lit(False)).alias("fresh"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Whole-table validation
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class TableRules:
    """The rules of one table: annotated frame and (rule name, broken) pairs."""

    table: str
    annotated: DataFrame
    rules: list[tuple[str, Column]]


def _flag_join(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: whether ``column`` occurs in ``keys`` (one column, same name)."""
    marked = keys.distinct().withColumn(flag, F.lit(True))
    return df.join(marked, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def table_rules(tables: dict[str, DataFrame], table: str) -> TableRules:
    """Every contract rule of ``table``, with the lookups the rules need joined on.

    Lookups are reduced to one row per key before the join (distinct keys, the
    smallest tank per truck, duplicated ids), so no raw row is multiplied.
    """
    df = tables[table]
    key = ROW_IDS[table]
    rules: list[tuple[str, Column]] = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS[table]]

    dups = duplicate_keys(df.select(key), key).select(key)
    df = _flag_join(df, dups, key, "_dup")

    if table == "producers":
        df = with_known_town(df, tables["municipalities"])
        lo, hi = PRODUCER_CAPACITY_BOUNDS_L
        rules += [
            ("range:daily_capacity_l", outside_open("daily_capacity_l", lo, hi)),
            ("accepted:municipality", F.col("municipality").isNotNull() & ~F.col("known_town")),
        ]
    elif table == "vehicles":
        rules += [
            ("range:cost_per_km", outside_open("cost_per_km", 0.0)),
            ("accepted:capacity_l", not_in("capacity_l", TRUCK_CAPACITIES_L)),
            ("format:plate", bad_format("plate", PLATE_PATTERN)),
        ]
    elif table == "pickups":
        df = _flag_join(df, tables["producers"].select("producer_id"), "producer_id", "_fk_producer")
        tanks = tables["vehicles"].groupBy("vehicle_id").agg(F.min("capacity_l").alias("_tank_l"))
        df = df.join(tanks.withColumn("_fk_vehicle", F.lit(True)), "vehicle_id", "left")
        rules += [
            ("fk:producer_id", F.col("producer_id").isNotNull() & ~F.col("_fk_producer")),
            ("fk:vehicle_id", F.col("vehicle_id").isNotNull() & F.col("_fk_vehicle").isNull()),
            ("range:volume_l", outside_open("volume_l", 0.0)),
            ("range:distance_km", outside_open("distance_km", 0.0)),
            ("format:pickup_id", bad_format("pickup_id", UUID_PATTERN)),
            ("not_future", F.coalesce(collected_after_landing(), F.lit(False))),
            ("volume_capacity", volume_over_capacity("volume_l", "_tank_l")),
        ]
    elif table == "batches":
        df = _flag_join(df, tables["vehicles"].select("vehicle_id"), "vehicle_id", "_fk_vehicle")
        rules += [
            ("fk:vehicle_id", F.col("vehicle_id").isNotNull() & ~F.col("_fk_vehicle")),
            ("accepted:status", not_in("status", BATCH_STATUSES)),
            ("ph_rejection", ph_not_rejected()),
            ("status_reason", status_reason_violation().isNotNull()),
        ]
    rules.append((f"unique:{key}", F.col("_dup")))
    return TableRules(table, df, rules)


def annotate(rules: TableRules, columns: Sequence[str]) -> DataFrame:
    """The table's own columns plus ``rules``: sorted names of the rules each row breaks."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.rules]))
    return rules.annotated.select(*columns, F.array_sort(names).alias("rules"))


def rule_count_columns(rule_names: Sequence[str]) -> list[Column]:
    """Aggregates over an annotated table: ``checked`` rows and ``r<i>`` violations of rule i."""
    return [F.count(F.lit(1)).alias("checked")] + [
        F.count_if(F.array_contains("rules", F.lit(name))).alias(f"r{i}") for i, name in enumerate(rule_names)
    ]
