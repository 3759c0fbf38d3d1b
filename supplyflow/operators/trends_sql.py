"""Reference SQL (DuckDB dialect) for the supply trend reports."""

PRODUCER_VOLUME_TREND_SQL = """
WITH clean AS (SELECT * FROM pickups WHERE producer_id IN (SELECT producer_id FROM producers)),
w AS (
    SELECT producer_id, CAST(date_trunc('week', CAST(collected_at AS DATE)) AS DATE) AS week,
           count(DISTINCT CAST(collected_at AS DATE)) AS pickup_days,
           sum(volume_l::DECIMAL(38,4))::DOUBLE AS volume
    FROM clean GROUP BY ALL
)
SELECT a.producer_id, a.week, a.pickup_days, round(a.volume, 2) AS volume_l,
       round(b.volume, 2) AS previous_volume_l,
       round((a.volume - b.volume) / NULLIF(b.volume, 0) * 100, 2) AS change_pct
FROM w a LEFT JOIN w b ON b.producer_id = a.producer_id AND b.week = a.week - INTERVAL 7 DAY
"""

LATE_BATCHES_SQL = """
SELECT batch_id, vehicle_id, received_on, loaded_at,
       date_diff('day', received_on, CAST(loaded_at AS DATE)) AS delay_days
FROM batches WHERE CAST(loaded_at AS DATE) > received_on
"""

ROUTE_EFFICIENCY_SQL = """
WITH clean AS (SELECT * FROM pickups WHERE producer_id IN (SELECT producer_id FROM producers)),
r AS (
    SELECT vehicle_id, CAST(collected_at AS DATE) AS day, count(*) AS stops,
           count(DISTINCT producer_id) AS producers,
           sum(distance_km::DECIMAL(38,4))::DOUBLE AS km, sum(volume_l::DECIMAL(38,4))::DOUBLE AS volume,
           min(collected_at) AS first_stop_at, max(collected_at) AS last_stop_at
    FROM clean GROUP BY ALL
)
SELECT vehicle_id, day, stops, producers, round(km, 1) AS total_km, round(volume, 2) AS volume_l,
       round(volume / NULLIF(km, 0), 2) AS litres_per_km, first_stop_at, last_stop_at,
       (epoch_us(last_stop_at) - epoch_us(first_stop_at)) / 3600000000.0 AS route_hours
FROM r
"""
