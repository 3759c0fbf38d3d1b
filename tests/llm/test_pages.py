"""Text extraction from pages made up for these tests."""

import itertools
import random
import time

from supplyflow.llm import pages

LINE = "This is one sentence of a long article, and here is some more of it to read. " * 3


def test_cut_has_the_least_cost():
    draw = random.Random(11)
    for _ in range(200):
        n = draw.randint(1, 9)
        evidence = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 3)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5]

        def cost(labels):
            against = sum(abs(x) for x, label in zip(evidence, labels) if label != (x > 0))
            return against + sum(w for a, b, w in edges if labels[a] != labels[b])

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(pages.minimum_cut(evidence, edges)) - least) < 1e-6


def test_long_pages_take_seconds():
    page = "".join(f"<p>{LINE if k % 3 else 'Menu'}</p>" for k in range(30_000))
    start = time.process_time()
    assert pages.main_text(page).count(LINE.strip()) == 20_000
    assert time.process_time() - start < 20


def test_layouts():
    article = f"<h1>Head line</h1><p>{LINE}</p><p>{LINE}</p>"
    expected = "\n".join(["Head line", LINE.strip(), LINE.strip()])
    comments = "<p>I like this long article very much, thank you for it. It is the best that I have read.</p>" * 3
    for page in (
        f"<article class=post><div class='entry-header'><h1>Head line</h1></div><p>{LINE}</p><p>{LINE}</p></article>",
        f"<article>{article}</article><div class='discussion'>{comments}</div>",
        f"<article><h1>Head line</h1><img alt='a > b' src=x><p title=\"1 > 0\">{LINE}</p><p data-x='>'>{LINE}</p></article>",
        f"<article><h1>Head line</h1><p>{LINE}</p><section id=discussion><p>{LINE}</p></section></article>",
    ):
        assert pages.main_text(page) == expected


def test_broken_attributes():
    assert pages.main_text(f"<p title=\"open>{LINE}</p><p it's>{LINE}</p>").count("one sentence") == 6
    assert pages.main_text("<" * 5000 + "a=" * 5000) is not None


def test_pages_as_a_spark_job(spark):
    rows = [(1, "u", f"<p>{LINE}</p>", "x"), (2, None, None, "y"), (2, None, "", "y"), (None, "u", "<p>", None)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted((x.page_id or 0, x.text) for x in found.collect()) == [(0, ""), (1, LINE.strip()), (2, ""), (2, "")]
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
