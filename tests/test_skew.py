"""A producer holding most pickups brings only its truck-days to the join with a
register that is too large to broadcast."""

import datetime as dt
import os

from builders import write_tables
from pyspark.sql import functions as F

from supplyflow.operators import cleanse, marts, rollups
from supplyflow.sources.schemas import PICKUPS
from supplyflow.sources.tables import RawTables

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_hot_producer_is_rolled_up_before_the_join(spark, scratch):
    write_tables(spark, scratch, producers=[(i, "Farm", "Luz", "MG", 100.0) for i in range(1, 401)])
    base = dt.datetime(2026, 3, 2, 4, 0, 0)
    hot = spark.range(200_000).selectExpr(
        "concat('p', id) AS pickup_id",
        "CASE WHEN id % 10 < 8 THEN 1 ELSE id % 400 + 1 END AS producer_id",  # 80% on producer 1
        "id % 37 AS vehicle_id",
    )
    pickups = hot.selectExpr(
        "pickup_id", "producer_id", "vehicle_id",
        f"timestamp_ntz'{base}' AS collected_at",
        "100.0 AS volume_l", "4.0 AS temperature_c", "1.0 AS distance_km", f"timestamp_ntz'{base}' AS loaded_at",
    )
    pickups.select(*[c.name for c in PICKUPS.fields]).repartition(48).write.mode("overwrite").parquet(
        os.path.join(scratch, "pickups.parquet")
    )
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        t = RawTables(spark, scratch)
        df = rollups.daily_rollup(rollups.known_daily_totals(t.pickups, t.producers))
        rows = df.collect()
        plan = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert plan.index("Join LeftSemi") < plan.index("Aggregate")  # the aggregate lies below the join
    assert sum(r.stops for r in rows) == 200_000


def test_facts_are_grouped_by_day_for_writing(spark, sf_small):
    """Each share of a day lies in one partition, so writing by day gives few files without a shuffle of its own."""
    settings = {**SETTINGS, "spark.sql.shuffle.partitions": "211"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        t = RawTables(spark, sf_small)
        facts = marts.pickup_facts(cleanse.clean_pickups(t.pickups, t.producers), t.producers, t.vehicles, t.batches)
        places = facts.select("day", F.spark_partition_id().alias("place")).distinct().groupBy("day").count().collect()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert max(r["count"] for r in places) <= marts.DAY_SHARES
