"""Temperatures of farms and trucks against a dense least-squares solution, on readings made up for the test."""

import datetime as dt
import random

import numpy as np

from supplyflow.operators.warmth import warm_milk_sources

SCHEMA = "pickup_id string, producer_id long, vehicle_id long, collected_at timestamp_ntz, temperature_c double"
DAY = dt.datetime(2026, 3, 2)


def solved_at_once(rows, shrinkage=5.0):
    mean = np.mean([t for _, _, t in rows])
    keys = sorted({("producer", p) for p, _, _ in rows} | {("vehicle", v) for _, v, _ in rows})
    x = np.zeros((len(rows), len(keys)))
    for k, (p, v, _) in enumerate(rows):
        x[k, keys.index(("producer", p))] = x[k, keys.index(("vehicle", v))] = 1
    numbers = np.linalg.solve(x.T @ x + shrinkage * np.eye(len(keys)), x.T @ (np.array([t for *_, t in rows]) - mean))
    return {key: (int(n), mean + b) for key, n, b in zip(keys, x.sum(axis=0), numbers)}


def found(spark, rows):
    df = spark.createDataFrame([(str(k), p, v, DAY, t) for k, (p, v, t) in enumerate(rows)], SCHEMA)
    return {(x.source, x.source_id): (x.readings, x.expected_c) for x in warm_milk_sources(df).collect()}


def test_equals_dense_solution(spark):
    draw = random.Random(2)
    # Truck 3 is warm, and farm 0 holds a third of all readings.
    rows = [(0 if draw.random() < 0.33 else draw.randrange(40), draw.randrange(8)) for _ in range(900)]
    rows = [(p, v, 4 + 3 * (v == 3) + draw.gauss(0, 0.5)) for p, v in rows] + [(99, 77, 9.0)]
    odd = [(None, 1, 50.0), (1, 1, None), (2, 1, float("nan")), (3, 1, float("inf")), (4, 1, float("-inf"))]
    expected, got = solved_at_once(rows), found(spark, rows + odd)
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and abs(got[k][1] - t) < 1e-4 for k, (n, t) in expected.items())
    assert max((k for k in got if k[0] == "vehicle" and k[1] < 8), key=lambda k: got[k][1]) == ("vehicle", 3)


def test_no_readings(spark):
    assert found(spark, [(1, 1, None)]) == {}
