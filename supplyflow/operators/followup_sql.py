"""Reference SQL (DuckDB dialect) for the milk recall, the restated supplier figures and the month-end statement."""

CONTAMINATION_RECALL_SQL = """
WITH daily AS (
    SELECT producer_id, vehicle_id, CAST(collected_at AS DATE) AS day, sum(volume_l::DECIMAL(38,4)) AS volume
    FROM pickups WHERE producer_id IN (SELECT producer_id FROM producers) GROUP BY ALL
),
suspects AS (
    SELECT DISTINCT d.producer_id, d.day + k AS day
    FROM daily d
    JOIN batches b ON b.vehicle_id = d.vehicle_id AND b.received_on = d.day
    CROSS JOIN (VALUES (0), (1), (2)) AS later(k)
    WHERE b.status = 'Rejeitado' AND starts_with(nfc_normalize(b.rejection_reason), 'Contaminação')
),
loads AS (
    SELECT d.vehicle_id, d.day, count(s.producer_id) AS suspect_producers,
           sum(CASE WHEN s.producer_id IS NOT NULL THEN d.volume END)::DOUBLE AS suspect_volume_l,
           sum(d.volume)::DOUBLE AS load_l
    FROM daily d LEFT JOIN suspects s ON s.producer_id = d.producer_id AND s.day = d.day
    GROUP BY ALL
)
SELECT DISTINCT b.batch_id, b.vehicle_id, b.received_on, l.suspect_producers, l.suspect_volume_l,
       l.suspect_volume_l / NULLIF(l.load_l, 0) * 100 AS suspect_share_pct
FROM batches b JOIN loads l ON l.vehicle_id = b.vehicle_id AND l.day = b.received_on
WHERE b.status = 'Aprovado' AND l.suspect_producers > 0
"""


def _figures(landed: str) -> str:
    return f"""
    SELECT d.producer_id, round(sum(volume)::DOUBLE, 2) AS volume_l,
           round(sum(CASE WHEN status = 'Rejeitado' THEN volume ELSE 0 END)::DOUBLE, 2) AS at_risk_l,
           count(*) FILTER (WHERE status = 'Rejeitado') AS rejected
    FROM (
        SELECT producer_id, vehicle_id, CAST(collected_at AS DATE) AS day, sum(volume_l::DECIMAL(38,4)) AS volume
        FROM stops WHERE {landed} GROUP BY ALL
    ) d
    LEFT JOIN (SELECT * FROM batches WHERE {landed}) b ON b.vehicle_id = d.vehicle_id AND b.received_on = d.day
    GROUP BY d.producer_id
"""


KPI_RESTATEMENTS_SQL = f"""
WITH stops AS (
    SELECT * FROM pickups
    WHERE collected_at < '2026-03-25' AND producer_id IN (SELECT producer_id FROM producers)
),
published AS ({_figures("loaded_at < '2026-03-25'")}),
present AS ({_figures("true")}),
late AS (SELECT producer_id, count(*) FILTER (WHERE loaded_at >= '2026-03-25') AS late_stops FROM stops GROUP BY 1)
SELECT c.producer_id, p.volume_l AS published_volume_l, c.volume_l AS current_volume_l,
       p.at_risk_l AS published_at_risk_l, c.at_risk_l AS current_at_risk_l,
       p.rejected AS published_rejected, c.rejected AS current_rejected, late_stops
FROM present c LEFT JOIN published p USING (producer_id) JOIN late USING (producer_id)
WHERE p.volume_l IS DISTINCT FROM c.volume_l OR p.at_risk_l IS DISTINCT FROM c.at_risk_l
   OR p.rejected IS DISTINCT FROM c.rejected
"""

MONTHLY_CLOSE_SQL = """
WITH latest AS (SELECT * FROM pickups QUALIFY row_number() OVER (PARTITION BY pickup_id ORDER BY loaded_at DESC) = 1),
stops AS (
    SELECT *, CAST(collected_at AS DATE) AS day FROM latest
    WHERE producer_id IN (SELECT producer_id FROM producers)
      AND collected_at >= '2026-03-01' AND collected_at < '2026-04-01'
      AND volume_l > 0 AND NOT isnan(volume_l) AND collected_at <= loaded_at
),
rejected AS (
    SELECT DISTINCT vehicle_id, received_on FROM batches WHERE regexp_full_match(status, '\\s*rejeitado\\s*', 'i')
),
snapshots AS (SELECT DISTINCT vehicle_id, snapshot_on, cost_per_km FROM fleet_snapshots),
priced AS (
    SELECT s.producer_id, s.volume_l, r.vehicle_id IS NOT NULL AS lost,
           CASE WHEN s.distance_km > 0 AND NOT isnan(s.distance_km) AND f.cost_per_km > 0 AND NOT isnan(f.cost_per_km)
                THEN s.distance_km * f.cost_per_km END AS freight
    FROM stops s
    LEFT JOIN rejected r ON r.vehicle_id = s.vehicle_id AND r.received_on = s.day
    ASOF LEFT JOIN snapshots f ON f.vehicle_id = s.vehicle_id AND f.snapshot_on <= s.day
)
SELECT producer_id, count(*) AS stops, count(*) - count(freight) AS unpriced_stops,
       coalesce(sum(volume_l) FILTER (NOT lost), 0) AS accepted_volume_l,
       coalesce(sum(volume_l) FILTER (lost), 0) AS lost_volume_l,
       coalesce(sum(freight), 0) AS freight_cost,
       coalesce(sum(freight) FILTER (lost), 0) AS lost_freight_cost,
       coalesce(sum(freight), 0) / NULLIF(coalesce(sum(volume_l) FILTER (NOT lost), 0), 0) AS cost_per_accepted_litre
FROM priced GROUP BY producer_id
"""
