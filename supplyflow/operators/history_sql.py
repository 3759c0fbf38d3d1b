"""Reference SQL (DuckDB dialect) for fleet history and ordered per-truck readings.

These use plain per-truck windows, the simplest statement of the result.
"""

AUDIT_COST_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT snapshot_on, vehicle_id, plate, capacity_l, cost_per_km FROM fleet_snapshots),
d AS (SELECT snapshot_on, lag(snapshot_on) OVER (ORDER BY snapshot_on) AS prev_on
      FROM (SELECT DISTINCT snapshot_on FROM s)),
n AS (SELECT s.vehicle_id, d.snapshot_on AS changed_on, s.cost_per_km AS new_cost
      FROM s JOIN d USING (snapshot_on) WHERE d.prev_on IS NOT NULL),
o AS (SELECT s.vehicle_id, d.snapshot_on AS changed_on, s.cost_per_km AS old_cost
      FROM s JOIN d ON s.snapshot_on = d.prev_on),
j AS (SELECT COALESCE(n.vehicle_id, o.vehicle_id) AS vehicle_id, COALESCE(n.changed_on, o.changed_on) AS changed_on,
             o.old_cost, n.new_cost, n.vehicle_id IS NOT NULL AS in_new, o.vehicle_id IS NOT NULL AS in_old
      FROM n FULL OUTER JOIN o ON n.vehicle_id = o.vehicle_id AND n.changed_on = o.changed_on)
SELECT vehicle_id, changed_on, old_cost, new_cost,
       CASE WHEN NOT in_new THEN 'removed' WHEN NOT in_old THEN 'added' ELSE 'changed' END AS change_type
FROM j
WHERE NOT in_new OR NOT in_old OR old_cost IS DISTINCT FROM new_cost
"""

VEHICLE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT snapshot_on, vehicle_id, plate, capacity_l, cost_per_km FROM fleet_snapshots),
d AS (SELECT snapshot_on, row_number() OVER (ORDER BY snapshot_on) AS pos,
             lead(snapshot_on) OVER (ORDER BY snapshot_on) AS next_on
      FROM (SELECT DISTINCT snapshot_on FROM s)),
x AS (SELECT s.*, d.pos,
             lag(d.pos) OVER w AS prev_pos, lag(plate) OVER w AS prev_plate,
             lag(capacity_l) OVER w AS prev_cap, lag(cost_per_km) OVER w AS prev_cost
      FROM s JOIN d USING (snapshot_on)
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY d.pos)),
y AS (SELECT *, sum(CASE WHEN prev_pos = pos - 1 AND prev_plate IS NOT DISTINCT FROM plate
                          AND prev_cap IS NOT DISTINCT FROM capacity_l AND prev_cost IS NOT DISTINCT FROM cost_per_km
                         THEN 0 ELSE 1 END) OVER (PARTITION BY vehicle_id ORDER BY pos) AS version
      FROM x),
r AS (SELECT vehicle_id, version, min(snapshot_on) AS valid_from, max(pos) AS last_pos,
             any_value(plate) AS plate, any_value(capacity_l) AS capacity_l, any_value(cost_per_km) AS cost_per_km
      FROM y GROUP BY vehicle_id, version)
SELECT r.vehicle_id, r.plate, r.capacity_l, r.cost_per_km, r.valid_from, d.next_on AS valid_to,
       d.next_on IS NULL AS is_current
FROM r JOIN d ON d.pos = r.last_pos
"""

FREIGHT_COST_POINT_IN_TIME_SQL = """
WITH clean AS (SELECT * FROM pickups WHERE producer_id IN (SELECT producer_id FROM producers)),
s AS (SELECT DISTINCT snapshot_on, vehicle_id, cost_per_km FROM fleet_snapshots),
p AS (SELECT c.vehicle_id, c.distance_km, s.cost_per_km AS cost
      FROM clean c
      LEFT JOIN s ON s.vehicle_id = c.vehicle_id
       AND s.snapshot_on = (SELECT max(s2.snapshot_on) FROM s s2
                            WHERE s2.vehicle_id = c.vehicle_id AND s2.snapshot_on <= CAST(c.collected_at AS DATE)))
SELECT vehicle_id, count(*) AS stops, count(*) FILTER (WHERE cost IS NOT NULL) AS priced_stops,
       round(sum(distance_km::DECIMAL(38,4))::DOUBLE, 1) AS total_km,
       round(sum(CASE WHEN cost IS NOT NULL THEN distance_km::DECIMAL(18,4) * cost::DECIMAL(18,4) END), 2)::DOUBLE
           AS freight_cost
FROM p GROUP BY vehicle_id
"""

IMPUTE_MOVING_AVERAGE_SQL = """
SELECT pickup_id, vehicle_id, collected_at, loaded_at,
       CASE WHEN temperature_c IS NULL THEN COALESCE(
           sum(CASE WHEN NOT isnan(temperature_c) THEN temperature_c::DECIMAL(38,4) END) OVER w::DOUBLE
           / NULLIF(count(CASE WHEN NOT isnan(temperature_c) THEN 1 END) OVER w, 0), 4.0)
       ELSE temperature_c END AS temperature_c,
       temperature_c IS NULL AS imputed
FROM pickups
WINDOW w AS (PARTITION BY vehicle_id ORDER BY collected_at, pickup_id, loaded_at
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

REFRIGERATION_FAILURE_RUNS_SQL = """
WITH r AS (
    SELECT vehicle_id, collected_at, temperature_c,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY collected_at, pickup_id, loaded_at) AS seq
    FROM pickups WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)
),
w AS (
    SELECT *, seq - row_number() OVER (PARTITION BY vehicle_id ORDER BY seq) AS run
    FROM r WHERE temperature_c > 6.0
)
SELECT vehicle_id, min(collected_at) AS run_start, max(collected_at) AS run_end, count(*) AS readings,
       max(temperature_c) AS max_temp_c
FROM w GROUP BY vehicle_id, run HAVING count(*) >= 3
"""
