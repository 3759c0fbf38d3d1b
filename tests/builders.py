"""Small raw tables built inside tests, written as a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

from supplyflow.sources.schemas import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each ``name=[rows]`` as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


MUNICIPALITIES = [("Luz", "MG", "Centro"), ("Arcos", "MG", "Oeste"), ("Moema", "MG", "Centro"), ("Formiga", "MG", "Oeste")]


def fixture_tables(spark, folder: str, second_batch: bool = False) -> str:
    """The hand-computed case: shared trucks, merged farm names, unknown keys, zero volume."""
    producers = [
        (1, "Farm A", "Luz", "MG", 5000.0),
        (2, "Farm B", "Arcos", "MG", 5000.0),
        (3, "Farm A", "Luz", "MG", 5000.0),
        (4, "Farm C", "Moema", "MG", 5000.0),
        (5, "Farm D", "Formiga", "MG", 5000.0),
        (6, "Farm E", "Luz", "MG", 5000.0),
    ]
    vehicles = [
        (1, "AAA1A11", 5000, 2.5),
        (2, "BBB2B22", 10000, 4.0),
        (3, "CCC3C33", 15000, 3.0),
        (4, "DDD4D44", 5000, 5.0),
    ]
    landed = ts("2026-01-05 00:00:00")
    pickups = [
        ("p1", 1, 1, ts("2026-01-01 06:00:00"), 1000.0, 3.5, 10.0, landed),
        ("p2", 1, 1, ts("2026-01-01 23:59:59"), 500.0, None, 20.0, landed),
        ("p3", 2, 1, ts("2026-01-01 08:00:00"), 4500.0, 8.0, 30.0, landed),
        ("p4", 3, 2, ts("2026-01-01 09:00:00"), 2000.0, 2.0, 40.0, landed),
        ("p5", 2, 2, ts("2026-01-02 00:00:00"), 3000.0, 6.0, 50.0, landed),
        ("p6", 99, 1, ts("2026-01-02 07:00:00"), 700.0, None, 15.0, landed),
        ("p7", 2, 77, ts("2026-01-02 10:00:00"), 500.0, 4.0, 25.0, landed),
        ("p8", 5, 3, ts("2026-01-03 10:00:00"), 0.0, 4.0, 5.0, landed),
        ("p9", 6, 2, ts("2026-01-03 11:00:00"), 1000.0, 5.0, 10.0, landed),
    ]
    batches = [
        ("b1", 1, day("2026-01-01"), 6.92, "Rejeitado", "Acidez", landed),
        ("b2", 2, day("2026-01-01"), 6.6, "Rejeitado", "Temperatura", landed),
        ("b3", 2, day("2026-01-02"), 6.8, "Aprovado", None, landed),
        ("b4", 1, day("2026-01-02"), 6.7, "Aprovado", None, landed),
        ("b5", 3, day("2026-01-03"), 6.7, "Aprovado", None, landed),
    ]
    if second_batch:
        batches.append(("b6", 1, day("2026-01-01"), 6.7, "Aprovado", None, landed))
    return write_tables(
        spark, folder, producers=producers, vehicles=vehicles, pickups=pickups, batches=batches,
        municipalities=MUNICIPALITIES,
    )
