"""Register updates, misspelled towns and level shifts against brute force, on data made up for these tests and the data sets."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from supplyflow.operators import levels, register
from supplyflow.plans import history
from supplyflow.sources.tables import RawTables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_updates_one_night_at_a_time(spark, sf_small):
    t = RawTables(spark, sf_small)
    early, late = (t.producer_updates.where(f"loaded_at {x} '2026-03-15'") for x in ("<", ">="))
    at_once = register.apply_updates(t.producers, t.producer_updates)
    stepwise = register.apply_updates(register.apply_updates(t.producers, early), late)
    twice = register.apply_updates(at_once, t.producer_updates)
    once, *others = (sorted(x.collect(), key=str) for x in (at_once, stepwise, twice))
    assert once == others[0] == others[1]


def cheapest(values, least=4):
    """Cuts from trying all of them."""
    n = len(values)
    penalty = 2 * np.log(n) * np.mean(np.diff(values) ** 2)
    best = None
    for size in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), size):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= least:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * size
                if best is None or cost < best[0] - 1e-6:
                    best = cost, list(cuts)
    return best[1]


def test_cuts_are_the_cheapest():
    draw = np.random.default_rng(10)
    found = 0
    for _ in range(150):
        steps = np.repeat(draw.choice([100.0, 130.0, 200.0], 5), draw.integers(2, 6, 5))
        values = steps + draw.normal(0, draw.choice([1.0, 15.0]), len(steps))
        if len(values) >= 8:
            assert levels.cut_series(values) == cheapest(values) == levels.cut_series(values * 0.37)
            found += len(levels.cut_series(values))
    assert found > 50 and levels.cut_series(np.full(26, 0.1)) == [] and levels.cut_series(np.zeros(0)) == []


def test_planted_shift_is_found_once(spark):
    monday = dt.date(2025, 9, 1)
    weeks = [monday + dt.timedelta(weeks=k) for k in range(26)]
    rows = [(1, w, 100.0 + k % 3 if k < 12 else 60.0 + k % 3) for k, w in enumerate(weeks)]
    rows += [(2, w, 0.1) for w in weeks] + [(3, weeks[0], None), (3, weeks[1], float("nan")), (3, weeks[2], float("inf"))]
    found = levels.volume_level_shifts(spark.createDataFrame(rows * 2, "producer_id long, week_start date, volume_l double"))
    assert [tuple(x) for x in found.collect()] == [(1, weeks[12], pytest.approx(101.0), pytest.approx(61.0, abs=0.1))]


def test_level_shifts_of_all_producers(spark, odd_dir):
    series = {}
    for r in RawTables(spark, odd_dir).past_deliveries.collect():
        if r.volume_l is not None and np.isfinite(r.volume_l):
            series.setdefault(r.producer_id, {})[r.week_start] = r.volume_l
    expected = {}
    for producer, weeks in series.items():
        days, values = zip(*sorted(weeks.items()))
        edges = [0, *levels.cut_series(np.array(values)), len(values)]
        for a, b, c in zip(edges, edges[1:], edges[2:]):
            expected[producer, days[b]] = (pytest.approx(np.mean(values[a:b])), pytest.approx(np.mean(values[b:c])))
    found = {(r.producer_id, r.shift_week): (r.level_before_l, r.level_after_l) for r in history.volume_level_shifts(spark, odd_dir).collect()}
    assert found == expected and expected
