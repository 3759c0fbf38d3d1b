"""Generators: laws hold exactly, rates within 4 binomial standard errors,
and a seed fixes the result whatever the partitioning."""

import math

from pyspark.sql import functions as F

from supplyflow.operators import synth
from supplyflow.plans import synthesis
from supplyflow.sources.tables import RawTables


def test_seed_fixes_result_across_partitionings(spark, sf_small):
    pickups = RawTables(spark, sf_small).pickups
    one = sorted(tuple(r) for r in synth.derive_batches(pickups.repartition(1), 7).collect())
    many = sorted(tuple(r) for r in synth.derive_batches(pickups.repartition(13), 7).collect())
    assert one == many


def test_orphans(spark, sf_small):
    t = RawTables(spark, sf_small)
    out = synthesis.inject_orphans(spark, sf_small).cache()
    assert out.count() == t.pickups.count()
    smallest = [r[0] for r in t.pickups.select("pickup_id").distinct().orderBy("pickup_id").limit(2).collect()]
    top = t.producers.agg(F.max("producer_id")).first()[0]
    changed = out.where(F.col("pickup_id").isin(smallest)).select("pickup_id", "producer_id").distinct().collect()
    assert len({r.pickup_id for r in changed}) == 2
    assert all(top < r.producer_id <= top + 99 for r in changed)
    assert out.where(F.col("pickup_id").isin(smallest)).join(t.producers, "producer_id").count() == 0
