"""Reference SQL (DuckDB dialect): each stream's final result equals a batch query."""

from supplyflow.operators.contract_sql import TEMPERATURE_EXCURSIONS_SQL
from supplyflow.operators.marts_sql import CLEAN_PICKUPS_SQL, DAILY_ROLLUP_SQL, FLEET_KPIS_SQL, SUPPLIER_KPIS_SQL
from supplyflow.operators.monitoring_sql import COLD_CHAIN_SUMMARY_SQL, DEDUPE_PICKUPS_SQL, TRACE_REJECTIONS_SQL

STREAM_PICKUPS_SQL = DAILY_ROLLUP_SQL
STREAM_CLEAN_PICKUPS_SQL = CLEAN_PICKUPS_SQL
STREAM_DEDUPE_PICKUPS_SQL = DEDUPE_PICKUPS_SQL
STREAM_TEMPERATURE_ALERTS_SQL = TEMPERATURE_EXCURSIONS_SQL
STREAM_FLEET_KPIS_SQL = FLEET_KPIS_SQL
STREAM_SUPPLIER_KPIS_SQL = SUPPLIER_KPIS_SQL
STREAM_REJECTION_ALERTS_SQL = TRACE_REJECTIONS_SQL
STREAM_COLD_CHAIN_SUMMARY_SQL = COLD_CHAIN_SUMMARY_SQL

STREAM_CONTRACT_QUARANTINE_SQL = """
WITH r AS (
    SELECT pickup_id, loaded_at, list_sort(list_filter([
        CASE WHEN pickup_id IS NULL THEN 'not_null:pickup_id' END,
        CASE WHEN producer_id IS NULL THEN 'not_null:producer_id' END,
        CASE WHEN vehicle_id IS NULL THEN 'not_null:vehicle_id' END,
        CASE WHEN collected_at IS NULL THEN 'not_null:collected_at' END,
        CASE WHEN volume_l IS NULL THEN 'not_null:volume_l' END,
        CASE WHEN distance_km IS NULL THEN 'not_null:distance_km' END,
        CASE WHEN producer_id IS NOT NULL AND producer_id NOT IN (SELECT producer_id FROM producers)
             THEN 'fk:producer_id' END,
        CASE WHEN vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
             THEN 'fk:vehicle_id' END,
        CASE WHEN volume_l IS NOT NULL AND (isnan(volume_l) OR NOT volume_l > 0) THEN 'range:volume_l' END,
        CASE WHEN distance_km IS NOT NULL AND (isnan(distance_km) OR NOT distance_km > 0)
             THEN 'range:distance_km' END,
        CASE WHEN pickup_id IS NOT NULL AND NOT regexp_full_match(pickup_id,
             '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
             THEN 'format:pickup_id' END,
        CASE WHEN collected_at > loaded_at THEN 'not_future' END,
        CASE WHEN NOT isnan(volume_l) AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = p.vehicle_id
             AND p.volume_l > v.capacity_l) THEN 'volume_capacity' END
    ], lambda x: x IS NOT NULL)) AS rules
    FROM pickups p
)
SELECT pickup_id, loaded_at, rules FROM r WHERE len(rules) > 0
"""
