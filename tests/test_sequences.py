"""Ordered per-truck sequences against a brute-force walk over the rows."""

import math
import random

import duckdb
import pytest
from builders import ts, write_tables
from data_sets import data_root

from supplyflow.operators.history_sql import REFRIGERATION_FAILURE_RUNS_SQL
from supplyflow.plans import history


def random_pickups(seed: int, trucks: int = 3, rows: int = 400):
    rng = random.Random(seed)
    out = []
    for i in range(rows):
        truck = rng.randint(1, trucks)
        minute = rng.randint(0, 60 * 24 * 4)  # four days, so runs cross midnight
        collected = ts("2026-03-02 00:00:00") + __import__("datetime").timedelta(minutes=minute)
        r = rng.random()
        temp = None if r < 0.2 else (math.nan if r < 0.25 else round(rng.uniform(1.0, 9.0), 1))
        pid = f"id-{rng.randint(0, rows // 2):05d}"  # repeated ids with other times
        out.append((pid, 1, truck, collected, 100.0, temp, 1.0, collected))
    out += out[:20]  # exact copies
    return out


def ordered(rows):
    by_truck = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[0], r[7])):
        by_truck.setdefault(r[2], []).append(r)
    return by_truck


def test_moving_average_matches_brute_force(spark, scratch):
    rows = random_pickups(1)
    folder = write_tables(spark, scratch, pickups=rows)
    got = sorted(
        (r.pickup_id, r.vehicle_id, r.collected_at, r.loaded_at, "nan" if r.temperature_c != r.temperature_c else round(r.temperature_c, 9), r.imputed)
        for r in history.impute_moving_average(spark, folder).collect()
    )
    want = []
    for truck, seq in ordered(rows).items():
        for i, r in enumerate(seq):
            t = r[5]
            if t is None:
                prev = [p[5] for p in seq[max(0, i - 5):i] if p[5] is not None and not math.isnan(p[5])]
                value = sum(prev) / len(prev) if prev else 4.0
                want.append((r[0], truck, r[3], r[7], round(value, 9), True))
            else:
                want.append((r[0], truck, r[3], r[7], "nan" if math.isnan(t) else round(t, 9), False))
    assert got == sorted(want)


def test_warm_runs_match_brute_force(spark, scratch):
    rows = random_pickups(2, trucks=2, rows=300)
    folder = write_tables(spark, scratch, pickups=rows)
    got = sorted(tuple(r) for r in history.refrigeration_failure_runs(spark, folder).collect())
    want = []
    for truck, seq in ordered(rows).items():
        valid = [r for r in seq if r[5] is not None and not math.isnan(r[5])]
        run = []
        for r in valid + [None]:
            if r is not None and r[5] > 6.0:
                run.append(r)
                continue
            if len(run) >= 3:
                want.append((truck, run[0][3], run[-1][3], len(run), max(x[5] for x in run)))
            run = []
    assert got == sorted(want)
    assert want, "the generated rows should contain at least one run"


def test_distributed_rank_matches_a_sort(spark):
    from pyspark.sql import functions as F

    from supplyflow.operators.sequences import rank_rows

    rng = random.Random(3)
    rows = [(i, float(rng.randint(0, 50))) for i in range(500)]  # many ties on score
    df = spark.createDataFrame(rows, "id long, score double")
    got = sorted((r.id, r["rank"]) for r in rank_rows(df, [F.desc("score"), F.asc("id")], partitions=7).collect())
    want = sorted((row[0], i + 1) for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0]))))
    assert got == want


def test_warm_run_across_days(spark, scratch):
    base = "2026-03-0{}"

    def row(i, when, temp, truck=1):
        return (f"p{i:03d}", 1, truck, ts(when), 100.0, temp, 1.0, ts(when))

    rows = [
        row(1, base.format(2) + " 22:00:00", 3.0),
        row(2, base.format(2) + " 23:00:00", 7.0),  # starts a run at the end of day 2
        row(3, base.format(3) + " 05:00:00", 7.5),  # day 3 is warm all day
        row(4, base.format(3) + " 09:00:00", None),  # no reading: skipped, does not break the run
        row(5, base.format(3) + " 12:00:00", 8.0),
        row(6, base.format(5) + " 04:00:00", 6.5),  # next day with readings continues the run
        row(7, base.format(5) + " 06:00:00", 5.0),  # ends it
        row(8, base.format(5) + " 07:00:00", 6.1),
        row(9, base.format(5) + " 08:00:00", 6.2),
        row(10, base.format(5) + " 09:00:00", math.nan),  # skipped
        row(11, base.format(5) + " 10:00:00", 6.3),  # three warm readings inside one day
        row(12, base.format(5) + " 11:00:00", 2.0),
        row(13, base.format(2) + " 23:30:00", 9.0, truck=2),  # other truck: two readings only
        row(14, base.format(3) + " 00:30:00", 9.0, truck=2),
    ]
    folder = write_tables(spark, scratch, pickups=rows)
    got = sorted(tuple(r) for r in history.refrigeration_failure_runs(spark, folder).collect())
    assert got == [
        (1, ts("2026-03-02 23:00:00"), ts("2026-03-05 04:00:00"), 4, 8.0),
        (1, ts("2026-03-05 07:00:00"), ts("2026-03-05 10:00:00"), 3, 6.3),
    ]


def test_one_hot_truck_day_with_copies_is_split(spark, scratch):
    from supplyflow.operators.sequences import sorted_buckets

    rng = random.Random(5)
    day = "2026-03-04 "
    rows = []
    for i in range(200):
        when = ts(day + f"{4 + i // 60:02d}:{i % 60:02d}:00")
        temp = None if i % 7 == 0 else round(rng.uniform(1.0, 9.0), 1)
        rows.append((f"id-{i:04d}", 1, 9, when, 100.0, temp, 1.0, when))
    copy = ("id-9999", 1, 9, ts(day + "06:30:00"), 100.0, None, 1.0, ts(day + "06:30:00"))
    rows += [copy] * 150  # made-up repeated landing of one null reading
    folder = write_tables(spark, scratch, pickups=rows)
    pickups = spark.read.parquet(f"{folder}/pickups.parquet")
    assert sorted_buckets(pickups, 8).select("_bucket").distinct().count() > 1

    got = sorted(
        (r.pickup_id, round(r.temperature_c, 9), r.imputed)
        for r in history.impute_moving_average(spark, folder).collect()
    )
    want = []
    seq = ordered(rows)[9]
    for i, r in enumerate(seq):
        if r[5] is None:
            prev = [p[5] for p in seq[max(0, i - 5):i] if p[5] is not None]
            want.append((r[0], round(sum(prev) / len(prev) if prev else 4.0, 9), True))
        else:
            want.append((r[0], round(r[5], 9), False))
    assert got == sorted(want)


@pytest.mark.parametrize("partitions", [8, 64, 200])
def test_warm_runs_do_not_depend_on_partitions(spark, partitions):
    """All runs of a larger table are found, also where Spark may not reuse a shuffle."""
    folder = f"{data_root()}/sf0.1"
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.exchange.reuse")}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = history.refrigeration_failure_runs(spark, folder).count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    with duckdb.connect() as db:
        db.execute(f"create view pickups as from '{folder}/pickups.parquet'")
        assert found == len(db.execute(REFRIGERATION_FAILURE_RUNS_SQL).fetchall())
