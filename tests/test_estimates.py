"""Sketch-based aggregates and the sampled health check meet their error bounds."""

import bisect
import math

from compare import duck
from pyspark.sql import functions as F
from supplyflow.plans import learning


def test_risk_model_ranks_rejections(spark, sf_medium):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = learning.rejection_risk_model(spark, sf_medium).cache()
    labels = duck(sf_medium).execute(
        "SELECT count(*) FROM (SELECT DISTINCT vehicle_id, received_on FROM batches WHERE received_on >= DATE '2026-03-24')"
    ).fetchone()[0]
    assert scored.count() == labels
    assert scored.where((F.col("rejection_probability") < 0) | (F.col("rejection_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="rejection_probability", labelCol="y").evaluate(
        scored.withColumn("y", F.col("rejected").cast("double"))
    )
    assert auc >= 0.65


def test_acid_scores_find_culprits(spark, sf_medium):
    scores = learning.acid_risk_producers(spark, sf_medium).collect()
    n = len(scores)
    top = {r.producer_id for r in scores if r["rank"] <= max(1, int(0.01 * n))}
    assert sorted(r["rank"] for r in scores) == list(range(1, n + 1))
    con = duck(sf_medium)
    pairs = con.execute("""
        WITH acid AS (SELECT DISTINCT vehicle_id, received_on AS day FROM batches
                      WHERE status = 'Rejeitado' AND starts_with(rejection_reason, 'Acidez')),
        loads AS (SELECT DISTINCT producer_id, vehicle_id, CAST(collected_at AS DATE) AS day FROM pickups
                  WHERE producer_id IN (SELECT producer_id FROM producers))
        SELECT l.producer_id, a.vehicle_id IS NOT NULL FROM loads l LEFT JOIN acid a USING (vehicle_id, day)
        WHERE l.day >= DATE '2026-03-21'
    """).fetchall()
    top_share = [a for p, a in pairs if p in top]
    other_share = [a for p, a in pairs if p not in top]
    assert sum(top_share) / len(top_share) >= 3 * sum(other_share) / len(other_share)
