"""Reference SQL (DuckDB dialect) for the stored batch runs.

Incremental refresh and backfill must equal the supplier mart over all rows,
and the pickup upsert must equal the latest version of every pickup id.
"""

from supplyflow.operators.marts_sql import FLEET_KPIS_SQL, SUPPLIER_KPIS_SQL
from supplyflow.operators.monitoring_sql import DEDUPE_PICKUPS_SQL

FULL_REFRESH_COUNTS_SQL = f"""
WITH kept AS (SELECT count(*) AS n FROM pickups WHERE producer_id IN (SELECT producer_id FROM producers))
SELECT 'raw_pickups' AS metric, (SELECT count(*) FROM pickups) AS rows
UNION ALL SELECT 'clean_pickups', (SELECT n FROM kept)
UNION ALL SELECT 'discarded_pickups', (SELECT count(*) FROM pickups) - (SELECT n FROM kept)
UNION ALL SELECT 'supplier_kpis', (SELECT count(*) FROM ({SUPPLIER_KPIS_SQL}))
UNION ALL SELECT 'fleet_kpis', (SELECT count(*) FROM ({FLEET_KPIS_SQL}))
"""

INCREMENTAL_REFRESH_SQL = SUPPLIER_KPIS_SQL
BACKFILL_BY_DAY_SQL = SUPPLIER_KPIS_SQL
UPSERT_PICKUPS_SQL = DEDUPE_PICKUPS_SQL

RAW_CSV_EXPORT_SQL = """
SELECT pickup_id, producer_id, vehicle_id, collected_at, volume_l, temperature_c, distance_km, loaded_at
FROM pickups
"""

TYPED_INGEST_SQL = """
SELECT 'producers' AS table_name, count(*) AS typed_rows, 0::BIGINT AS quarantined_rows FROM producers
UNION ALL SELECT 'vehicles', count(*), 0 FROM vehicles
UNION ALL SELECT 'pickups', count(*), 0 FROM pickups
UNION ALL SELECT 'batches', count(*), 0 FROM batches
"""
