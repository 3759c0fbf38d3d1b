"""Declared schemas of the raw tables.

The raw CSV exports carry Portuguese headers; ``RAW_HEADERS`` maps each of
them to the English column names used throughout the library.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRODUCERS = StructType(
    [
        StructField("producer_id", LongType()),
        StructField("farm_name", StringType()),
        StructField("municipality", StringType()),
        StructField("state", StringType()),
        StructField("daily_capacity_l", DoubleType()),
    ]
)

VEHICLES = StructType(
    [
        StructField("vehicle_id", LongType()),
        StructField("plate", StringType()),
        StructField("capacity_l", LongType()),
        StructField("cost_per_km", DoubleType()),
    ]
)

PICKUPS = StructType(
    [
        StructField("pickup_id", StringType()),
        StructField("producer_id", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("collected_at", TimestampNTZType()),
        StructField("volume_l", DoubleType()),
        StructField("temperature_c", DoubleType()),
        StructField("distance_km", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

BATCHES = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("vehicle_id", LongType()),
        StructField("received_on", DateType()),
        StructField("ph", DoubleType()),
        StructField("status", StringType()),
        StructField("rejection_reason", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

FLEET_SNAPSHOTS = StructType(
    [
        StructField("snapshot_on", DateType()),
        StructField("vehicle_id", LongType()),
        StructField("plate", StringType()),
        StructField("capacity_l", LongType()),
        StructField("cost_per_km", DoubleType()),
    ]
)

MUNICIPALITIES = StructType(
    [
        StructField("municipality", StringType()),
        StructField("state", StringType()),
        StructField("microregion", StringType()),
    ]
)

PRODUCER_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        *PRODUCERS.fields,
        StructField("loaded_at", TimestampNTZType()),
    ]
)

PAST_DELIVERIES = StructType(
    [
        StructField("producer_id", LongType()),
        StructField("week_start", DateType()),
        StructField("volume_l", DoubleType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "producers": PRODUCERS,
    "vehicles": VEHICLES,
    "pickups": PICKUPS,
    "batches": BATCHES,
    "fleet_snapshots": FLEET_SNAPSHOTS,
    "municipalities": MUNICIPALITIES,
    "producer_updates": PRODUCER_UPDATES,
    "past_deliveries": PAST_DELIVERIES,
}

# Primary key of each raw table (its first column).
PRIMARY_KEYS: dict[str, str] = {
    "producers": "producer_id",
    "vehicles": "vehicle_id",
    "pickups": "pickup_id",
    "batches": "batch_id",
}

# Original CSV headers of the cooperative's exports, mapped to our column names.
RAW_HEADERS: dict[str, dict[str, str]] = {
    "producers": {
        "id_cooperado": "producer_id",
        "nome_fazenda": "farm_name",
        "municipio": "municipality",
        "estado": "state",
        "capacidade_litros_dia": "daily_capacity_l",
    },
    "vehicles": {
        "id_veiculo": "vehicle_id",
        "placa": "plate",
        "capacidade_carga_l": "capacity_l",
        "custo_fixo_km": "cost_per_km",
    },
    "pickups": {
        "id_coleta": "pickup_id",
        "id_cooperado": "producer_id",
        "id_veiculo": "vehicle_id",
        "data_hora_coleta": "collected_at",
        "volume_coletado_l": "volume_l",
        "temperatura_c": "temperature_c",
        "distancia_percorrida_km": "distance_km",
    },
    "batches": {
        "id_lote_recebimento": "batch_id",
        "id_veiculo": "vehicle_id",
        "data_recebimento": "received_on",
        "acidez_ph": "ph",
        "status_lote": "status",
        "motivo_rejeicao": "rejection_reason",
    },
}
