"""Periodic runs of words against brute force, on small texts made up for these tests."""

import random
import re

import pytest

from supplyflow.llm import periods


def brute_force(words, least_words, least_periods):
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            shorter = any(a <= start and start + length <= a + n and period % q == 0 for a, n, q in found)
            if length >= max(least_words, least_periods * period) and not shorter:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def made_up_texts():
    draw = random.Random(2)
    texts = [None, "", " \n ", "one", "ab " * 500, "a b " * 40 + "a", "é\tÉ\n" * 30, " ".join(draw.choices("ab", k=3000))]
    for _ in range(150):
        words = []
        while len(words) < draw.randint(10, 200):
            part = draw.choices("abc", k=draw.randint(1, 9))
            words += (part * draw.randint(1, 9))[: draw.randint(1, 60)]
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    return texts


@pytest.mark.parametrize("least_words,least_periods", [(24, 3), (4, 2), (7, 4)])
def test_runs_and_collapsed_texts(spark, least_words, least_periods):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    found = {x.doc_id: x for x in periods.collapse_repetitions(docs, least_words, least_periods).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words, least_words, least_periods)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in found[k].runs] == runs
        assert found[k].n_words == len(words)
        assert found[k].collapsed == " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_digests_prefer_the_exact_exponent(spark):
    rows = [(1, [(0, 24, 7), (30, 31, 9), (70, 31, 9)], "a"), (2, [], "")]
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    found = {x.doc_id: x for x in periods.run_digests(spark.createDataFrame(rows, schema)).collect()}
    assert tuple(found[1])[1:6] == (3, 30, 31, 9, 3444)
    assert tuple(found[2])[1:6] == (0, None, None, None, None)


def test_no_rows(spark):
    assert periods.collapse_repetitions(spark.createDataFrame([], "doc_id long, text string")).count() == 0
