"""Rolling supplier risk against a brute force over all pickups and verdicts."""

import datetime as dt
import math
import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from supplyflow.operators import summaries
from supplyflow.plans import refresh
from supplyflow.sources.tables import RawTables


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_rolling_risk(spark, scratch, data):
    t = RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], data))
    known = {r.producer_id for r in t.producers.collect()}
    loads, volumes, verdicts = defaultdict(lambda: defaultdict(list)), defaultdict(list), defaultdict(list)
    for r in t.pickups.collect():
        if r.producer_id in known:
            day = r.collected_at.date()
            loads[r.producer_id, day][r.vehicle_id].append(r.volume_l)
            volumes[r.producer_id, day].append(r.volume_l)
    for r in t.batches.collect():
        verdicts[r.vehicle_id, r.received_on].append((r.status, r.rejection_reason))
    rows = {(r.producer_id, r.day): r for r in refresh.rolling_supplier_risk(spark, t.folder, store=scratch).collect()}
    assert set(rows) == set(loads)
    for (producer, day), r in rows.items():
        period = [(producer, day - dt.timedelta(days=k)) for k in range(7)]
        period = [x for x in period if x in loads]
        total, at_risk, reasons = [], [], Counter()
        for key in period:
            for truck, litres in loads[key].items():
                litres = [v for v in litres if v is not None]
                for status, reason in verdicts.get((truck, key[1]), [(None, None)]):
                    total += litres
                    at_risk += litres if status == "Rejeitado" else [0.0]
                    reasons[reason] += reason is not None
        top = min((x for x in reasons if x is not None), key=lambda x: (-reasons[x], x), default=None)
        assert (r.pickup_days, r.top_rejection_reason) == (len(period), top)
        assert r.total_volume_l == (pytest.approx(sum(total), nan_ok=True) if total else None)
        assert r.at_risk_volume_l == (pytest.approx(sum(at_risk), nan_ok=True) if at_risk else None)
        seen = sorted(v for key in period for v in volumes[key] if v is not None and not math.isnan(v))
        if not seen:
            assert r.median_volume_l is None
            continue
        # Equal values share ranks from first to last.
        first, last, middle = bisect_left(seen, r.median_volume_l) + 1, bisect_right(seen, r.median_volume_l), -(-len(seen) // 2)
        assert max(first - middle, middle - last, 0) <= max(1, 0.01 * len(seen))


def test_summaries_are_shuffled_before_they_are_handed_on(spark, scratch):
    t = RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    stored = summaries.daily_summaries(t.pickups, t.batches, t.producers).localCheckpoint()
    plan = summaries.rolling_supplier_risk(stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")  # the copies are made above the exchange
