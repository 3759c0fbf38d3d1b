"""Reference SQL (DuckDB dialect) stating what the marts and rollups return.

Each statement reads the raw tables as views named ``producers``,
``vehicles``, ``pickups`` and ``batches``. Tests compare the Spark jobs with
them. Sums are taken as decimals, as the jobs do, so both sides are exact.
"""

_CLEAN = """
clean AS (
    SELECT p.*, CASE WHEN temperature_c IS NULL THEN 1 ELSE 0 END AS sensor_failed
    FROM pickups p
    WHERE p.producer_id IN (SELECT producer_id FROM producers)
)"""

CLEAN_PICKUPS_SQL = f"""
WITH {_CLEAN}
SELECT pickup_id, producer_id, vehicle_id, collected_at, volume_l,
       COALESCE(temperature_c, 4.0) AS temperature_c, sensor_failed::INTEGER AS sensor_failed, distance_km
FROM clean
"""

FIND_ORPHANS_SQL = """
SELECT * FROM pickups
WHERE producer_id IS NULL OR producer_id NOT IN (SELECT producer_id FROM producers)
"""

DAILY_ROLLUP_SQL = f"""
WITH {_CLEAN}
SELECT producer_id, vehicle_id, CAST(collected_at AS DATE) AS day, count(*) AS stops,
       round(sum(volume_l::DECIMAL(38,4))::DOUBLE, 2) AS volume_l,
       round(sum(distance_km::DECIMAL(38,4))::DOUBLE, 1) AS distance_km,
       sum(sensor_failed)::BIGINT AS sensor_failures
FROM clean GROUP BY ALL
"""

_SUPPLIER_ROWS = f"""
WITH {_CLEAN},
daily AS (
    SELECT producer_id, vehicle_id, CAST(collected_at AS DATE) AS day,
           sum(volume_l::DECIMAL(38,4)) AS volume
    FROM clean GROUP BY ALL
),
rows AS (
    SELECT d.*, b.status, b.rejection_reason, pr.farm_name, pr.municipality
    FROM daily d
    LEFT JOIN batches b ON b.vehicle_id = d.vehicle_id AND b.received_on = d.day
    JOIN producers pr ON pr.producer_id = d.producer_id
)"""


def _supplier_sql(keys: list[str], extra: str = "") -> str:
    key_list = ", ".join(keys)
    match = " AND ".join(f"r.{k} IS NOT DISTINCT FROM a.{k}" for k in keys)
    return f"""
{_SUPPLIER_ROWS},
reasons AS (
    SELECT {key_list}, rejection_reason,
           row_number() OVER (PARTITION BY {key_list} ORDER BY count(*) DESC, rejection_reason) AS rn
    FROM rows WHERE rejection_reason IS NOT NULL GROUP BY {key_list}, rejection_reason
),
agg AS (
    SELECT {key_list}, count(DISTINCT day) AS pickup_days,
           sum(volume)::DOUBLE AS total,
           sum(CASE WHEN status = 'Rejeitado' THEN volume ELSE 0 END)::DOUBLE AS at_risk,
           count(*) FILTER (WHERE status = 'Rejeitado') AS rejected_batches
    FROM rows GROUP BY ALL
)
SELECT {", ".join("a." + k for k in keys)}{extra}, a.pickup_days,
       round(total, 2) AS total_volume_l, round(at_risk, 2) AS at_risk_volume_l,
       round(at_risk / NULLIF(total, 0) * 100, 2) AS risk_pct,
       a.rejected_batches, r.rejection_reason AS top_rejection_reason
FROM agg a LEFT JOIN reasons r ON {match} AND r.rn = 1
"""


SUPPLIER_KPIS_SQL = _supplier_sql(["farm_name", "municipality"])

SUPPLIER_KPIS_BY_PRODUCER_SQL = f"""
SELECT s.producer_id, p.farm_name, p.municipality, s.pickup_days, s.total_volume_l,
       s.at_risk_volume_l, s.risk_pct, s.rejected_batches, s.top_rejection_reason
FROM ({_supplier_sql(["producer_id"])}) s JOIN producers p USING (producer_id)
"""

_FLEET_ROWS = f"""
WITH {_CLEAN},
td AS (
    SELECT vehicle_id, CAST(collected_at AS DATE) AS day, count(*) AS stops,
           sum(distance_km::DECIMAL(38,4)) AS km, sum(volume_l::DECIMAL(38,4)) AS vol,
           sum(sensor_failed) AS sensor
    FROM clean GROUP BY ALL
),
j AS (
    SELECT td.*, v.plate, v.capacity_l, v.cost_per_km FROM td JOIN vehicles v USING (vehicle_id)
)"""


def _fleet_sql(keys: list[str], select_keys: list[str]) -> str:
    return f"""
{_FLEET_ROWS},
agg AS (
    SELECT {", ".join(keys)}, sum(stops)::BIGINT AS stops, count(DISTINCT day) AS operating_days,
           sum(km)::DOUBLE AS km, sum(vol)::DOUBLE AS vol, sum(sensor)::BIGINT AS sensor_alerts
    FROM j GROUP BY ALL
)
SELECT {", ".join(select_keys)}, stops, operating_days, round(km, 1) AS total_km,
       round(km::DECIMAL(18,4) * cost_per_km::DECIMAL(18,4), 2)::DOUBLE AS freight_cost,
       round(vol / NULLIF(operating_days * capacity_l, 0) * 100, 2) AS occupancy_pct,
       round(km * cost_per_km / NULLIF(vol, 0), 4) AS cost_per_litre, sensor_alerts
FROM agg
"""


FLEET_KPIS_SQL = _fleet_sql(["plate", "capacity_l", "cost_per_km"], ["plate", "capacity_l"])

FLEET_KPIS_BY_VEHICLE_SQL = _fleet_sql(
    ["vehicle_id", "plate", "capacity_l", "cost_per_km"],
    ["vehicle_id", "plate", "capacity_l", "cost_per_km"],
)

DAILY_FLEET_KPIS_SQL = f"""
{_FLEET_ROWS}
SELECT vehicle_id, day, stops, round(km::DOUBLE, 1) AS total_km, round(vol::DOUBLE, 2) AS volume_l,
       round(vol::DOUBLE / NULLIF(capacity_l, 0) * 100, 2) AS occupancy_pct,
       round(km::DECIMAL(18,4) * cost_per_km::DECIMAL(18,4), 2)::DOUBLE AS freight_cost
FROM j
"""
