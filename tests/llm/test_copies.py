"""Exact copies among small texts made up for these tests."""

import hashlib
import random

import pytest

from supplyflow.llm import copies

SCHEMA = "doc_id long, text string, row string, kept int"


def lower(text):
    return "".join(x.lower() if x.isascii() else x for x in text or "")


def test_copies_match_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", "a", "A", "É", "é", "x" * 5000, *("".join(draw.choices("abAB", k=4)) for _ in range(300))]
    rows = [(k, x, None, 1) for k, x in enumerate(texts)]
    by_text = {}
    for k, text, *_ in rows:
        by_text.setdefault(lower(text), []).append(k)
    found = copies.find_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).drop("document").collect()
    assert sorted(map(tuple, found)) == sorted(
        (k, max(own), len(own), k == max(own), hashlib.sha256(text.encode()).hexdigest())
        for text, own in by_text.items()
        for k in own
    )


@pytest.mark.parametrize("share", [1, 10_000])
def test_one_row_of_each_text_stays_whole(spark, monkeypatch, share):
    """Also where ids are missing or repeated, and whether or not texts count as common."""
    monkeypatch.setattr(copies, "COMMON_SHARE", share)
    rows = [(5, "same", "r", 1), (5, "Same", "s", 2), (None, "same", "t", 3), (None, "other", None, 4), (None, "other", None, 4)]
    kept = copies.drop_copies(spark.createDataFrame(rows * 3 + [(9, "alone", "u", 5)], SCHEMA))
    assert kept.columns == ["doc_id", "text", "row", "kept"]
    found = sorted(map(tuple, kept.collect()), key=str)
    assert found[1:] == [(9, "alone", "u", 5), (None, "other", None, 4)] and found[0] in rows[:2]


def test_rows_without_copies_are_cleared(spark):
    """A full filter clears nothing but loses no copy either."""
    texts = spark.range(20_000).selectExpr("sha2(cast(id div 2 * 2 + if(id < 100, 0, id % 2) as string), 256) as text_sha256")
    found = copies.may_repeat(texts, copies.repeated_bits(texts)).groupBy("may_repeat").count().collect()
    counts = {x.may_repeat: x["count"] for x in found}
    assert counts[True] == 100 and counts[False] == 19_900


def test_no_rows(spark):
    assert copies.find_copies(spark.createDataFrame([], SCHEMA)).count() == 0
