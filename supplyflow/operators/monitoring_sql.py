"""Reference SQL (DuckDB dialect) for the operational reports and silver views."""

_CLEAN = """
clean AS (
    SELECT p.*, CASE WHEN temperature_c IS NULL THEN 1 ELSE 0 END AS sensor_failed
    FROM pickups p WHERE p.producer_id IN (SELECT producer_id FROM producers)
),
daily AS (
    SELECT producer_id, vehicle_id, CAST(collected_at AS DATE) AS day, count(*) AS stops,
           sum(volume_l::DECIMAL(38,4)) AS vol, sum(distance_km::DECIMAL(38,4)) AS km
    FROM clean GROUP BY ALL
),
loads AS (
    SELECT vehicle_id, day, sum(stops) AS stops, sum(vol) AS vol, sum(km) AS km FROM daily GROUP BY ALL
)"""

TRACE_REJECTIONS_SQL = f"""
WITH {_CLEAN}
SELECT b.batch_id, b.vehicle_id, b.received_on, b.rejection_reason, d.producer_id,
       round(d.vol::DOUBLE, 2) AS volume_l,
       round(d.vol::DOUBLE / NULLIF(l.vol::DOUBLE, 0) * 100, 2) AS share_pct
FROM batches b
JOIN daily d ON d.vehicle_id = b.vehicle_id AND d.day = b.received_on
JOIN loads l ON l.vehicle_id = b.vehicle_id AND l.day = b.received_on
WHERE b.status = 'Rejeitado'
"""

REJECTION_RATE_BY_PRODUCER_SQL = f"""
WITH {_CLEAN},
rej AS (SELECT DISTINCT vehicle_id, received_on AS day FROM batches WHERE status = 'Rejeitado'),
pd AS (
    SELECT d.producer_id, d.day, bool_or(r.vehicle_id IS NOT NULL) AS rejected
    FROM daily d LEFT JOIN rej r ON r.vehicle_id = d.vehicle_id AND r.day = d.day
    GROUP BY ALL
),
agg AS (
    SELECT producer_id, count(*) AS pickup_days, count(*) FILTER (WHERE rejected) AS rejected_days
    FROM pd GROUP BY ALL
)
SELECT a.producer_id, p.farm_name, a.pickup_days, a.rejected_days,
       round(a.rejected_days / a.pickup_days * 100, 2) AS rejection_rate_pct
FROM agg a LEFT JOIN producers p USING (producer_id)
"""

REJECTION_RATE_BY_VEHICLE_SQL = """
WITH b AS (SELECT DISTINCT batch_id, vehicle_id, status, rejection_reason FROM batches)
SELECT vehicle_id, count(*) AS batches,
       count(*) FILTER (WHERE status = 'Rejeitado') AS rejected,
       count(*) FILTER (WHERE status = 'Rejeitado' AND rejection_reason = 'Temperatura') AS temperature_rejections,
       round(count(*) FILTER (WHERE status = 'Rejeitado') / count(*) * 100, 2) AS rejection_rate_pct
FROM b GROUP BY vehicle_id
"""

_LOSSES = f"""
WITH {_CLEAN},
losses AS (
    SELECT b.batch_id, b.vehicle_id, b.received_on, b.rejection_reason,
           COALESCE(l.stops, 0)::BIGINT AS stops, l.vol::DOUBLE AS lost, l.km::DECIMAL(18,4) * v.cost_per_km::DECIMAL(18,4) AS freight
    FROM batches b
    LEFT JOIN loads l ON l.vehicle_id = b.vehicle_id AND l.day = b.received_on
    LEFT JOIN vehicles v ON v.vehicle_id = b.vehicle_id
    WHERE b.status = 'Rejeitado'
)"""

REJECTED_LOAD_LOSSES_SQL = f"""
{_LOSSES}
SELECT batch_id, vehicle_id, received_on, rejection_reason, stops,
       round(lost, 2) AS lost_volume_l, round(freight, 2)::DOUBLE AS freight_cost
FROM losses
"""

REJECTION_REASON_SUMMARY_SQL = f"""
{_LOSSES}
SELECT rejection_reason, count(*) AS rejected_batches,
       COALESCE(round(sum(lost::DECIMAL(38,4))::DOUBLE, 2), 0.0) AS lost_volume_l
FROM losses GROUP BY rejection_reason
"""

COLD_CHAIN_SUMMARY_SQL = """
SELECT vehicle_id,
       count(*) FILTER (WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)) AS readings,
       count(*) FILTER (WHERE temperature_c IS NULL) AS missing,
       count(*) FILTER (WHERE isnan(temperature_c) OR temperature_c < 2.0 OR temperature_c > 6.0) AS excursions,
       round(sum(CASE WHEN NOT isnan(temperature_c) THEN temperature_c::DECIMAL(38,4) END)::DOUBLE
             / NULLIF(count(*) FILTER (WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)), 0), 2)
           AS mean_temp_c,
       max(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS max_temp_c
FROM pickups GROUP BY vehicle_id
"""

PRODUCER_IDLE_CAPACITY_SQL = f"""
WITH {_CLEAN},
agg AS (SELECT producer_id, count(DISTINCT day) AS active_days, sum(vol)::DOUBLE AS total FROM daily GROUP BY ALL)
SELECT a.producer_id, a.active_days, round(a.total, 2) AS total_volume_l, p.daily_capacity_l,
       CASE WHEN p.daily_capacity_l > 0 AND a.total IS NOT NULL
            THEN round((1 - a.total / (a.active_days * p.daily_capacity_l)) * 100, 2) END AS idle_pct
FROM agg a LEFT JOIN producers p USING (producer_id)
"""

VOLUME_ANOMALIES_SQL = f"""
WITH {_CLEAN},
v AS (SELECT pickup_id, producer_id, collected_at, volume_l FROM clean
      WHERE volume_l IS NOT NULL AND NOT isnan(volume_l)),
s AS (SELECT producer_id, count(*) AS n, avg(volume_l) AS mean_volume_l, stddev_samp(volume_l) AS std_volume_l
      FROM v GROUP BY producer_id)
SELECT v.pickup_id, v.producer_id, v.collected_at, v.volume_l, s.mean_volume_l, s.std_volume_l,
       (v.volume_l - s.mean_volume_l) / s.std_volume_l AS z_score
FROM v JOIN s USING (producer_id)
WHERE s.n >= 2 AND s.std_volume_l > 0 AND abs(v.volume_l - s.mean_volume_l) > 3 * s.std_volume_l
"""

LATE_PICKUPS_SQL = """
SELECT pickup_id, vehicle_id, collected_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(collected_at)) / 3600000000.0 AS delay_hours
FROM pickups WHERE CAST(loaded_at AS DATE) > CAST(collected_at AS DATE)
"""

ANOMALY_PROFILE_SQL = """
SELECT (SELECT count(*) FROM pickups) AS pickup_rows,
       (SELECT count(*) FROM pickups WHERE temperature_c IS NULL) AS null_temperatures,
       (SELECT count(*) FROM batches) AS batch_rows,
       (SELECT count(*) FROM batches WHERE status = 'Rejeitado') AS rejected_batches,
       (SELECT count(*) FROM batches WHERE ph < 6.6 OR ph > 6.8) AS out_of_range_ph
"""

VEHICLE_DAY_ROUTES_SQL = """
SELECT vehicle_id, CAST(collected_at AS DATE) AS day, count(*) AS stops, count(DISTINCT producer_id) AS producers
FROM pickups GROUP BY ALL
"""

PICKUPS_WITHOUT_BATCH_SQL = """
WITH clean AS (
    SELECT p.* FROM pickups p WHERE p.producer_id IN (SELECT producer_id FROM producers)
)
SELECT pickup_id, producer_id, vehicle_id, collected_at, volume_l, COALESCE(temperature_c, 4.0) AS temperature_c,
       CASE WHEN temperature_c IS NULL THEN 1 ELSE 0 END::INTEGER AS sensor_failed, distance_km
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM batches b WHERE b.vehicle_id = c.vehicle_id
                  AND b.received_on = CAST(c.collected_at AS DATE))
"""

DUPLICATE_TRUCK_DAY_BATCHES_SQL = """
SELECT vehicle_id, received_on, count(DISTINCT batch_id) AS batch_count,
       list_sort(list(DISTINCT batch_id)) AS batch_ids,
       list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses
FROM batches GROUP BY vehicle_id, received_on HAVING count(DISTINCT batch_id) > 1
"""

TRUCK_DAY_RECONCILIATION_SQL = """
WITH s AS (SELECT vehicle_id, CAST(collected_at AS DATE) AS day, count(*) AS stops FROM pickups GROUP BY ALL),
b AS (SELECT vehicle_id, received_on AS day, count(DISTINCT batch_id) AS batches,
             count(DISTINCT batch_id) FILTER (WHERE status = 'Rejeitado') AS rejected FROM batches GROUP BY ALL),
j AS (SELECT COALESCE(s.vehicle_id, b.vehicle_id) AS vehicle_id, COALESCE(s.day, b.day) AS day,
             COALESCE(s.stops, 0) AS stops, COALESCE(b.batches, 0) AS batches, COALESCE(b.rejected, 0) AS rejected
      FROM s FULL OUTER JOIN b ON s.vehicle_id = b.vehicle_id AND s.day = b.day)
SELECT vehicle_id, day, stops, batches, rejected,
       CASE WHEN batches = 0 THEN 'no_batch' WHEN stops = 0 THEN 'no_pickups'
            WHEN batches > 1 THEN 'multiple_batches' ELSE 'ok' END AS state
FROM j
"""

PICKUP_FACTS_SQL = """
WITH clean AS (
    SELECT p.* FROM pickups p WHERE p.producer_id IN (SELECT producer_id FROM producers)
)
SELECT c.pickup_id, c.producer_id, c.vehicle_id, c.collected_at, c.volume_l,
       COALESCE(c.temperature_c, 4.0) AS temperature_c,
       CASE WHEN c.temperature_c IS NULL THEN 1 ELSE 0 END::INTEGER AS sensor_failed, c.distance_km,
       p.farm_name, p.municipality, v.plate, v.capacity_l, v.cost_per_km, b.batch_id, b.status, b.rejection_reason
FROM clean c
LEFT JOIN producers p ON p.producer_id = c.producer_id
LEFT JOIN vehicles v ON v.vehicle_id = c.vehicle_id
LEFT JOIN batches b ON b.vehicle_id = c.vehicle_id AND b.received_on = CAST(c.collected_at AS DATE)
"""

APPLY_DEFAULTS_SQL = """
SELECT producer_id, farm_name, municipality, COALESCE(state, 'MG') AS state, daily_capacity_l FROM producers
"""

DEDUPE_PICKUPS_SQL = """
SELECT pickup_id, producer_id, vehicle_id, collected_at, volume_l, temperature_c, distance_km, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY pickup_id ORDER BY loaded_at DESC) AS rn FROM pickups)
WHERE rn = 1
"""
