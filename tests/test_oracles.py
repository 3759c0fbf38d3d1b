"""Every query with reference SQL returns exactly what the SQL states.

Runs on the smallest data set and on the small copy with nulls, repeated rows
and repeated keys.
"""

import inspect
import os
import tempfile

import pytest
from compare import assert_matches_sql

from supplyflow.operators import contract_sql, drift_sql, history_sql, marts_sql, monitoring_sql, trends_sql
from supplyflow.plans import contract, exchange, history, marts, monitoring, refresh, refresh_sql
from supplyflow.streaming import queries as streams
from supplyflow.streaming import streams_sql

CASES = {
    "supplier_kpis": (marts.supplier_kpis, marts_sql.SUPPLIER_KPIS_SQL),
    "fleet_kpis": (marts.fleet_kpis, marts_sql.FLEET_KPIS_SQL),
    "supplier_kpis_by_producer": (marts.supplier_kpis_by_producer, marts_sql.SUPPLIER_KPIS_BY_PRODUCER_SQL),
    "fleet_kpis_by_vehicle": (marts.fleet_kpis_by_vehicle, marts_sql.FLEET_KPIS_BY_VEHICLE_SQL),
    "daily_fleet_kpis": (marts.daily_fleet_kpis, marts_sql.DAILY_FLEET_KPIS_SQL),
    "clean_pickups": (marts.clean_pickups, marts_sql.CLEAN_PICKUPS_SQL),
    "find_orphans": (marts.find_orphans, marts_sql.FIND_ORPHANS_SQL),
    "daily_rollup": (marts.daily_rollup, marts_sql.DAILY_ROLLUP_SQL),
    "vehicle_day_routes": (marts.vehicle_day_routes, monitoring_sql.VEHICLE_DAY_ROUTES_SQL),
    "pickups_without_batch": (marts.pickups_without_batch, monitoring_sql.PICKUPS_WITHOUT_BATCH_SQL),
    "duplicate_truck_day_batches": (marts.duplicate_truck_day_batches, monitoring_sql.DUPLICATE_TRUCK_DAY_BATCHES_SQL),
    "truck_day_reconciliation": (marts.truck_day_reconciliation, monitoring_sql.TRUCK_DAY_RECONCILIATION_SQL),
    "pickup_facts": (marts.pickup_facts, monitoring_sql.PICKUP_FACTS_SQL),
    "apply_defaults": (marts.apply_defaults, monitoring_sql.APPLY_DEFAULTS_SQL),
    "dedupe_pickups": (marts.dedupe_pickups, monitoring_sql.DEDUPE_PICKUPS_SQL),
    "check_not_null": (contract.check_not_null, contract_sql.CHECK_NOT_NULL_SQL),
    "check_unique": (contract.check_unique, contract_sql.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (contract.check_foreign_keys, contract_sql.CHECK_FOREIGN_KEYS_SQL),
    "check_ranges": (contract.check_ranges, contract_sql.CHECK_RANGES_SQL),
    "check_accepted_values": (contract.check_accepted_values, contract_sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_formats": (contract.check_formats, contract_sql.CHECK_FORMATS_SQL),
    "check_not_future": (contract.check_not_future, contract_sql.CHECK_NOT_FUTURE_SQL),
    "check_volume_capacity": (contract.check_volume_capacity, contract_sql.CHECK_VOLUME_CAPACITY_SQL),
    "temperature_excursions": (contract.temperature_excursions, contract_sql.TEMPERATURE_EXCURSIONS_SQL),
    "check_ph_rejection": (contract.check_ph_rejection, contract_sql.CHECK_PH_REJECTION_SQL),
    "check_status_reason": (contract.check_status_reason, contract_sql.CHECK_STATUS_REASON_SQL),
    "check_freshness": (contract.check_freshness, contract_sql.CHECK_FRESHNESS_SQL),
    "contract_report": (contract.contract_report, contract_sql.CONTRACT_REPORT_SQL),
    "trace_rejections": (monitoring.trace_rejections, monitoring_sql.TRACE_REJECTIONS_SQL),
    "rejection_rate_by_producer": (monitoring.rejection_rate_by_producer, monitoring_sql.REJECTION_RATE_BY_PRODUCER_SQL),
    "rejection_rate_by_vehicle": (monitoring.rejection_rate_by_vehicle, monitoring_sql.REJECTION_RATE_BY_VEHICLE_SQL),
    "rejected_load_losses": (monitoring.rejected_load_losses, monitoring_sql.REJECTED_LOAD_LOSSES_SQL),
    "rejection_reason_summary": (monitoring.rejection_reason_summary, monitoring_sql.REJECTION_REASON_SUMMARY_SQL),
    "cold_chain_summary": (monitoring.cold_chain_summary, monitoring_sql.COLD_CHAIN_SUMMARY_SQL),
    "producer_idle_capacity": (monitoring.producer_idle_capacity, monitoring_sql.PRODUCER_IDLE_CAPACITY_SQL),
    "volume_anomalies": (monitoring.volume_anomalies, monitoring_sql.VOLUME_ANOMALIES_SQL),
    "late_pickups": (monitoring.late_pickups, monitoring_sql.LATE_PICKUPS_SQL),
    "anomaly_profile": (monitoring.anomaly_profile, monitoring_sql.ANOMALY_PROFILE_SQL),
    "producer_volume_trend": (monitoring.producer_volume_trend, trends_sql.PRODUCER_VOLUME_TREND_SQL),
    "landing_drift": (monitoring.landing_drift, drift_sql.LANDING_DRIFT_SQL),
    "late_batches": (monitoring.late_batches, trends_sql.LATE_BATCHES_SQL),
    "route_efficiency": (monitoring.route_efficiency, trends_sql.ROUTE_EFFICIENCY_SQL),
    "audit_cost_changes": (history.audit_cost_changes, history_sql.AUDIT_COST_CHANGES_SQL),
    "vehicle_history": (history.vehicle_history, history_sql.VEHICLE_HISTORY_SQL),
    "freight_cost_point_in_time": (history.freight_cost_point_in_time, history_sql.FREIGHT_COST_POINT_IN_TIME_SQL),
    "impute_moving_average": (history.impute_moving_average, history_sql.IMPUTE_MOVING_AVERAGE_SQL),
    "refrigeration_failure_runs": (history.refrigeration_failure_runs, history_sql.REFRIGERATION_FAILURE_RUNS_SQL),
    "full_refresh": (refresh.full_refresh, refresh_sql.FULL_REFRESH_COUNTS_SQL),
    "incremental_refresh": (refresh.incremental_refresh, refresh_sql.INCREMENTAL_REFRESH_SQL),
    "upsert_pickups": (refresh.upsert_pickups, refresh_sql.UPSERT_PICKUPS_SQL),
    "raw_csv_export": (exchange.raw_csv_export, refresh_sql.RAW_CSV_EXPORT_SQL),
    "typed_ingest": (exchange.typed_ingest, refresh_sql.TYPED_INGEST_SQL),
    "stream_pickups": (streams.stream_pickups, streams_sql.STREAM_PICKUPS_SQL),
    "stream_clean_pickups": (streams.stream_clean_pickups, streams_sql.STREAM_CLEAN_PICKUPS_SQL),
    "stream_dedupe_pickups": (streams.stream_dedupe_pickups, streams_sql.STREAM_DEDUPE_PICKUPS_SQL),
    "stream_temperature_alerts": (streams.stream_temperature_alerts, streams_sql.STREAM_TEMPERATURE_ALERTS_SQL),
    "stream_contract_quarantine": (streams.stream_contract_quarantine, streams_sql.STREAM_CONTRACT_QUARANTINE_SQL),
    "stream_fleet_kpis": (streams.stream_fleet_kpis, streams_sql.STREAM_FLEET_KPIS_SQL),
    "stream_supplier_kpis": (streams.stream_supplier_kpis, streams_sql.STREAM_SUPPLIER_KPIS_SQL),
    "stream_rejection_alerts": (streams.stream_rejection_alerts, streams_sql.STREAM_REJECTION_ALERTS_SQL),
    "stream_cold_chain_summary": (streams.stream_cold_chain_summary, streams_sql.STREAM_COLD_CHAIN_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, data):
    from data_sets import data_root

    folder = os.path.join(data_root(), data)
    query, sql = CASES[name]
    kwargs = {"store": tempfile.mkdtemp(prefix="supplyflow-store-")} if "store" in inspect.signature(query).parameters else {}
    assert_matches_sql(query(spark, folder, **kwargs), folder, sql)


def test_backfill_equals_full_reload(spark, sf_small, scratch):
    result = refresh.backfill_by_day(spark, sf_small, store=scratch)
    assert_matches_sql(result, sf_small, refresh_sql.BACKFILL_BY_DAY_SQL)
