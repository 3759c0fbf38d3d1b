"""Reference SQL (DuckDB dialect) stating what each contract check returns.

Each statement reads the raw tables as views under their own names. NaN is
tested explicitly because DuckDB, like Spark, orders NaN above every number.
"""

from supplyflow.operators.contract import REQUIRED_COLUMNS, ROW_IDS


def _not_null() -> str:
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        rid = ROW_IDS[table]
        for c in columns:
            parts.append(
                f"SELECT '{table}' AS table_name, CAST({rid} AS VARCHAR) AS row_id, '{c}' AS column_name "
                f"FROM {table} WHERE {c} IS NULL"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null()

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in ROW_IDS.items()
)

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'pickups.producer_id' AS relation, pickup_id AS row_id, producer_id AS missing_id
FROM pickups WHERE producer_id IS NOT NULL AND producer_id NOT IN (SELECT producer_id FROM producers)
UNION ALL
SELECT 'pickups.vehicle_id', pickup_id, vehicle_id
FROM pickups WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
UNION ALL
SELECT 'batches.vehicle_id', batch_id, vehicle_id
FROM batches WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
"""

CHECK_RANGES_SQL = """
SELECT 'producers.daily_capacity_l' AS rule, CAST(producer_id AS VARCHAR) AS row_id, daily_capacity_l AS value
FROM producers WHERE daily_capacity_l IS NOT NULL
  AND (isnan(daily_capacity_l) OR NOT (daily_capacity_l > 0 AND daily_capacity_l < 15000))
UNION ALL
SELECT 'vehicles.cost_per_km', CAST(vehicle_id AS VARCHAR), cost_per_km
FROM vehicles WHERE cost_per_km IS NOT NULL AND (isnan(cost_per_km) OR NOT cost_per_km > 0)
UNION ALL
SELECT 'pickups.volume_l', pickup_id, volume_l
FROM pickups WHERE volume_l IS NOT NULL AND (isnan(volume_l) OR NOT volume_l > 0)
UNION ALL
SELECT 'pickups.distance_km', pickup_id, distance_km
FROM pickups WHERE distance_km IS NOT NULL AND (isnan(distance_km) OR NOT distance_km > 0)
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'vehicles.capacity_l' AS rule, CAST(vehicle_id AS VARCHAR) AS row_id, CAST(capacity_l AS VARCHAR) AS value
FROM vehicles WHERE capacity_l IS NOT NULL AND capacity_l NOT IN (5000, 10000, 15000)
UNION ALL
SELECT 'batches.status', batch_id, status
FROM batches WHERE status IS NOT NULL AND status NOT IN ('Aprovado', 'Rejeitado')
UNION ALL
SELECT 'producers.municipality', CAST(producer_id AS VARCHAR), municipality
FROM producers WHERE municipality IS NOT NULL
  AND municipality NOT IN (SELECT municipality FROM municipalities)
"""

CHECK_FORMATS_SQL = """
SELECT 'vehicles.plate' AS rule, CAST(vehicle_id AS VARCHAR) AS row_id, plate AS value
FROM vehicles WHERE plate IS NOT NULL AND NOT regexp_full_match(plate, '[A-Z]{3}[0-9][A-Z][0-9]{2}')
UNION ALL
SELECT 'pickups.pickup_id', pickup_id, pickup_id
FROM pickups WHERE pickup_id IS NOT NULL AND NOT regexp_full_match(
    pickup_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
"""

CHECK_NOT_FUTURE_SQL = """
SELECT pickup_id, vehicle_id, collected_at, loaded_at,
       (epoch_us(collected_at) - epoch_us(loaded_at)) / 3600000000.0 AS ahead_hours
FROM pickups WHERE collected_at > loaded_at
"""

CHECK_VOLUME_CAPACITY_SQL = """
SELECT p.pickup_id, p.vehicle_id, p.volume_l, v.capacity_l
FROM pickups p JOIN vehicles v ON v.vehicle_id = p.vehicle_id
WHERE p.volume_l > v.capacity_l AND NOT isnan(p.volume_l)
"""

TEMPERATURE_EXCURSIONS_SQL = """
SELECT pickup_id, producer_id, vehicle_id, collected_at, temperature_c
FROM pickups
WHERE temperature_c IS NOT NULL AND (isnan(temperature_c) OR temperature_c < 2.0 OR temperature_c > 6.0)
"""

CHECK_PH_REJECTION_SQL = """
SELECT batch_id, vehicle_id, received_on, ph, status
FROM batches
WHERE ph IS NOT NULL AND (isnan(ph) OR ph < 6.6 OR ph > 6.8)
  AND status IS DISTINCT FROM 'Rejeitado'
"""

CHECK_STATUS_REASON_SQL = """
SELECT batch_id, status, rejection_reason,
       CASE WHEN status = 'Rejeitado' THEN 'rejected_without_reason' ELSE 'approved_with_reason' END AS violation
FROM batches
WHERE (status = 'Rejeitado' AND rejection_reason IS NULL)
   OR (status = 'Aprovado' AND rejection_reason IS NOT NULL)
"""

CHECK_FRESHNESS_SQL = """
WITH t AS (
    SELECT 'producers' AS table_name, TIMESTAMP '2026-03-31 04:30:00' AS latest_at
    UNION ALL
    SELECT 'pickups', max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2026-04-01 06:00:00') FROM pickups
    UNION ALL
    SELECT 'batches', max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2026-04-01 06:00:00') FROM batches
)
SELECT table_name, latest_at,
       (epoch_us(TIMESTAMP '2026-04-01 06:00:00') - epoch_us(latest_at)) / 3600000000.0 AS age_hours,
       COALESCE(CASE WHEN table_name = 'producers'
                     THEN (epoch_us(TIMESTAMP '2026-04-01 06:00:00') - epoch_us(latest_at)) / 3600000000.0 <= 24
                     ELSE CAST(latest_at AS DATE) = DATE '2026-04-01' END, false) AS fresh
FROM t
"""


def _report() -> str:
    breaks: dict[str, list[tuple[str, str]]] = {t: [] for t in REQUIRED_COLUMNS}
    for table, columns in REQUIRED_COLUMNS.items():
        breaks[table] += [(f"not_null:{c}", f"{c} IS NULL") for c in columns]
    breaks["producers"] += [
        ("range:daily_capacity_l",
         "daily_capacity_l IS NOT NULL AND (isnan(daily_capacity_l) OR NOT (daily_capacity_l > 0 AND daily_capacity_l < 15000))"),
        ("accepted:municipality",
         "municipality IS NOT NULL AND municipality NOT IN (SELECT municipality FROM municipalities)"),
    ]
    breaks["vehicles"] += [
        ("range:cost_per_km", "cost_per_km IS NOT NULL AND (isnan(cost_per_km) OR NOT cost_per_km > 0)"),
        ("accepted:capacity_l", "capacity_l IS NOT NULL AND capacity_l NOT IN (5000, 10000, 15000)"),
        ("format:plate", "plate IS NOT NULL AND NOT regexp_full_match(plate, '[A-Z]{3}[0-9][A-Z][0-9]{2}')"),
    ]
    breaks["pickups"] += [
        ("fk:producer_id", "producer_id IS NOT NULL AND producer_id NOT IN (SELECT producer_id FROM producers)"),
        ("fk:vehicle_id", "vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)"),
        ("range:volume_l", "volume_l IS NOT NULL AND (isnan(volume_l) OR NOT volume_l > 0)"),
        ("range:distance_km", "distance_km IS NOT NULL AND (isnan(distance_km) OR NOT distance_km > 0)"),
        ("format:pickup_id",
         "pickup_id IS NOT NULL AND NOT regexp_full_match(pickup_id, "
         "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')"),
        ("not_future", "collected_at > loaded_at"),
        ("volume_capacity",
         "NOT isnan(volume_l) AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = x.vehicle_id "
         "AND x.volume_l > v.capacity_l)"),
    ]
    breaks["batches"] += [
        ("fk:vehicle_id", "vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)"),
        ("accepted:status", "status IS NOT NULL AND status NOT IN ('Aprovado', 'Rejeitado')"),
        ("ph_rejection",
         "ph IS NOT NULL AND (isnan(ph) OR ph < 6.6 OR ph > 6.8) AND status IS DISTINCT FROM 'Rejeitado'"),
        ("status_reason",
         "(status = 'Rejeitado' AND rejection_reason IS NULL) OR (status = 'Aprovado' AND rejection_reason IS NOT NULL)"),
    ]
    parts = []
    for table, rules in breaks.items():
        key = ROW_IDS[table]
        rules = rules + [
            (f"unique:{key}",
             f"{key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
        ]
        for name, cond in rules:
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS rule, count(*) AS checked, "
                f"count(*) FILTER (WHERE COALESCE({cond}, false)) AS violations FROM {table} x"
            )
    return "\nUNION ALL\n".join(parts)


CONTRACT_REPORT_SQL = _report()
