"""CSV export round-trips awkward values; typed ingest quarantines malformed lines."""

import math
import os

from builders import ts, write_tables
from pyspark.sql import functions as F

from supplyflow.plans import exchange, refresh
from supplyflow.sources import csv
from supplyflow.sources.csv import export_csv, read_csv
from supplyflow.sources.schemas import PICKUPS, SCHEMAS


def test_round_trip_keeps_every_value(spark, scratch):
    # Made-up rows with text that needs quoting, spaces, NaN and microseconds.
    rows = [
        ("  spaced, comma ", 1, 2, ts("2026-03-02 04:00:14.123456"), 10.5, math.nan, 1.0, ts("2026-03-02 05:00:00")),
        ('quote " and\nnewline', None, 3, ts("2026-03-02 04:00:00"), None, -0.5, None, ts("2026-03-02 05:00:00.000001")),
        ("", 5, 6, ts("2026-03-31 23:59:59.999999"), 0.0, None, 2.0, ts("2026-04-01 00:00:00")),
        ("{Contaminação}", 7, 8, ts("2026-03-02 00:00:00"), 1.25, 4.0, 3.5, ts("2026-03-02 00:00:00")),
    ]
    df = spark.createDataFrame(rows, PICKUPS)
    path = os.path.join(scratch, "pickups_csv")
    export_csv(df, path)
    back = read_csv(spark, path, PICKUPS)

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, df.collect()), key=repr)


def test_raw_export_reads_back_all_pickups(spark, sf_small, scratch):
    back = exchange.raw_csv_export(spark, sf_small, store=scratch)
    assert back.count() == spark.read.parquet(os.path.join(sf_small, "pickups.parquet")).count()
    for name in exchange.EXPORTED:
        first = open(next(
            os.path.join(scratch, "csv", name, f) for f in sorted(os.listdir(os.path.join(scratch, "csv", name)))
            if f.endswith(".csv")
        ), encoding="utf-8").readline().strip()
        assert first == ",".join(SCHEMAS[name].fieldNames())


def test_typed_ingest_quarantines_malformed_lines(spark, scratch):
    # Made-up export with one unparsable number, one short line and one long line.
    csv_dir = os.path.join(scratch, "raw", "vehicles")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "part.csv"), "w", encoding="utf-8") as f:
        f.write("id_veiculo,placa,capacidade_carga_l,custo_fixo_km\n")
        f.write("1,ABC1D23,5000,2.5\n2,DEF2G34,ten thousand,3.0\n3,GHI3J45\n4,JKL4M56,15000,4.0,extra\n5,,10000,\n")
    out = os.path.join(scratch, "ingested")
    exchange.ingest_table(spark, csv_dir, "vehicles", out, raw_headers=True)
    typed = sorted(tuple(r) for r in exchange.typed_rows(spark, out, "vehicles").collect())
    assert typed == [(1, "ABC1D23", 5000, 2.5), (5, None, 10000, None)]
    bad = sorted(r[0] for r in exchange.quarantined_lines(spark, out, "vehicles").collect())
    assert bad == ["2,DEF2G34,ten thousand,3.0", "3,GHI3J45", "4,JKL4M56,15000,4.0,extra"]


def test_typed_ingest_job_counts(spark, scratch):
    folder = write_tables(
        spark, os.path.join(scratch, "tables"),
        producers=[(1, "Farm", "Luz", None, 10.0)], vehicles=[(1, "ABC1D23", 5000, 2.5)],
        pickups=[("p", 1, 1, ts("2026-03-02 04:00:00"), 1.0, None, 1.0, ts("2026-03-02 05:00:00"))],
        batches=[],
    )
    got = {r.table_name: (r.typed_rows, r.quarantined_rows) for r in exchange.typed_ingest(spark, folder, store=scratch).collect()}
    assert got == {"producers": (1, 0), "vehicles": (1, 0), "pickups": (1, 0), "batches": (0, 0)}


def test_scan_with_inferred_types_and_original_headers(spark, scratch):
    # Made-up export in the cooperative's original header layout.
    folder = os.path.join(scratch, "producers")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write("id_cooperado,nome_fazenda,municipio,estado,capacidade_litros_dia\n")
        f.write("1,Fazenda Boa Vista,Luz,MG,1200.5\n2,\"Sítio d'Água\",Arcos,,800.0\n")
    from supplyflow.sources.csv import scan_csv

    df = scan_csv(spark, folder, "producers")
    assert df.columns == ["producer_id", "farm_name", "municipality", "state", "daily_capacity_l"]
    assert dict(df.dtypes)["producer_id"] == "int" and dict(df.dtypes)["daily_capacity_l"] == "double"
    assert sorted(tuple(r) for r in df.collect()) == [
        (1, "Fazenda Boa Vista", "Luz", "MG", 1200.5), (2, "Sítio d'Água", "Arcos", None, 800.0),
    ]


def test_default_state_fills_missing_column(spark):
    from supplyflow.operators.cleanse import apply_defaults

    df = spark.createDataFrame([(1, "Farm")], "producer_id long, farm_name string")
    assert [tuple(r) for r in apply_defaults(df).collect()] == [(1, "Farm", "MG")]


def test_marts_from_original_csv_files(spark, scratch):
    # Made-up exports in the cooperative's original layout; the last pickup line is malformed.
    texts = {
        "producers": "id_cooperado,nome_fazenda,municipio,estado,capacidade_litros_dia\n1,Farm A,Luz,MG,1000\n",
        "vehicles": "id_veiculo,placa,capacidade_carga_l,custo_fixo_km\n1,AAA1A11,5000,2.5\n",
        "pickups": "id_coleta,id_cooperado,id_veiculo,data_hora_coleta,volume_coletado_l,temperatura_c,distancia_percorrida_km\n"
        "p1,1,1,2026-01-01 06:00:00,1000,3.5,10\np2,9,1,2026-01-01 07:00:00.250000,500,,5\np3,1,1,yesterday,1,1,1\n",
        "batches": "id_lote_recebimento,id_veiculo,data_recebimento,acidez_ph,status_lote,motivo_rejeicao\n"
        "b1,1,2026-01-01,6.9,Rejeitado,Acidez\n",
    }
    files = {name: os.path.join(scratch, f"{name}.csv") for name in texts}
    for name, text in texts.items():
        with open(files[name], "w", encoding="utf-8") as f:
            f.write(text)
    out = os.path.join(scratch, "run")
    counts = dict(tuple(r) for r in refresh.refresh_from_csv(spark, files, store=out).collect())
    assert counts == {"raw_pickups": 2, "clean_pickups": 1, "discarded_pickups": 1, "supplier_kpis": 1, "fleet_kpis": 1}
    assert tuple(spark.read.parquet(out + "/gold/supplier_kpis").first()) == ("Farm A", "Luz", 1, 1000.0, 1000.0, 100.0, 1, "Acidez")
    assert spark.read.parquet(out + "/gold/fleet_kpis").first().freight_cost == 25.0
    assert [r[0] for r in exchange.quarantined_lines(spark, out + "/ingested", "pickups").collect()] == ["p3,1,1,yesterday,1,1,1"]


def test_exported_files_are_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 100)
    path = os.path.join(scratch, "numbers")
    csv.export_csv(spark.range(950).coalesce(1), path)
    sizes = spark.read.option("header", True).csv(path).groupBy(F.input_file_name()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) == 100
