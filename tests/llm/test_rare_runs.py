"""Which passages are compared, judged by brute force on random word runs made up for these tests."""

from collections import Counter
from itertools import combinations

import numpy as np

from supplyflow.llm.passages import alike_ranges, first_partners, pairs_across, rare_runs

SPAN = 46


def marked(passages: list[np.ndarray]) -> list[set[int]]:
    holders = Counter(x for own in passages for x in set(own.tolist()))
    counts = [np.array([holders[x] if holders[x] > 1 else 0 for x in own.tolist()]) for own in passages]
    return [set(own[rare_runs(own, count, SPAN, 80)].tolist()) for own, count in zip(passages, counts)]


def test_passages_around_a_common_phrase_have_nothing_to_compare():
    draw = np.random.default_rng(1)
    runs = lambda n: draw.integers(0, 1 << 32, n, dtype=np.uint32)
    phrase = runs(34)
    assert not any(marked([np.concatenate([runs(20), phrase, runs(20)]) for _ in range(200)]))


def test_alike_passages_share_a_rare_run():
    draw = np.random.default_rng(2)
    runs = lambda n: draw.integers(0, 1 << 32, n, dtype=np.uint32)
    phrase, passages = runs(30), []
    for _ in range(40):
        one = np.concatenate([runs(draw.integers(8, 40)), phrase, runs(draw.integers(8, 40))])
        other = one.copy()
        other[draw.choice(len(one), draw.integers(1, 9), replace=False)] = runs(1)
        passages += [one, np.concatenate([runs(draw.integers(0, 30)), other])]
    found = marked(passages)
    alike = [
        (a, b)
        for a, b in combinations(range(len(passages)), 2)
        if alike_ranges(passages[a], passages[b], SPAN, 80) and alike_ranges(passages[b], passages[a], SPAN, 80)
    ]
    assert len(alike) >= 30 and all(found[a] & found[b] for a, b in alike)


def test_pairs_across_classes(monkeypatch):
    classes = np.array([1, 1, 2, 3, 5, 5, 5, 1, 2])
    first, size = np.array([0, 4, 7]), np.array([4, 3, 2])
    expected = {(0, 2), (0, 3), (1, 2), (1, 3), (2, 3), (7, 8)}
    for limit in (1, 1 << 20):
        monkeypatch.setattr("supplyflow.llm.passages.PAIRS", limit)
        found = [pair for a, b in pairs_across(classes, first, size) for pair in zip(a.tolist(), b.tolist())]
        assert len(found) == len(expected) and set(found) == expected


def test_first_partners():
    keys = {1: [5, 6, 7], 2: [6, 7], 3: [5, 8], 4: [8], 9: [7]}
    rows = [(passage, key) for key, holders in keys.items() for passage in holders]
    passage, key = np.array(rows[::-1]).T
    found = first_partners({"passage": passage, "key": key.astype(np.uint32)})
    pairs = set(zip(found["a"].tolist(), found["b"].tolist(), found["crowded"].tolist()))
    assert len(found["a"]) == len(pairs)
    assert pairs == {(5, 5, True), (6, 5, True), (7, 5, True), (7, 6, False), (8, 5, False)}


def test_near_copies_that_lack_different_keys_have_few_first_partners():
    draw = np.random.default_rng(3)
    for n in (500, 2000):
        passage, key = np.nonzero(draw.random((n, 200)) < 0.8)
        found = first_partners({"passage": passage.astype(np.int64), "key": key.astype(np.uint32)})
        assert set(found["a"].tolist()) == set(range(n)) and len(found["a"]) < 8 * n
