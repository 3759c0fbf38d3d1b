"""Corpus operators against brute force on small texts made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from supplyflow.llm import (
    decontamination,
    language,
    packing,
    pages,
    passages,
    perplexity,
    quality,
    repeats,
    similarity,
    urls,
)
from supplyflow.llm.tokens import tokenizer_json
from supplyflow.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, size long, owner string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with copies, edited copies, a shared passage, and odd texts."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = text(150), text(60)
    edited = base.split()
    edited[40] = "Changed"
    texts = [text(draw.randint(5, 250)) for _ in range(25)]
    texts += [base, base, " ".join(edited), f"{text(40)} {passage} {text(30)}", f"{text(70)}\n{passage} {text(90)}"]
    return [*texts, None, "", " \n\t ", "one", "Two Words", "x" * 3000, "ab " * 400, "🎉 \x00 é", "a<|endoftext|> b <|endoftext|>", text(9000)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, x, "en" if k % 2 else None, None, 1, "z") for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    rows = packing.pack_documents(docs, tokenizer_json()).collect()
    for k, text in enumerate(texts):
        own = sorted((x for x in rows if x.doc_id == k), key=lambda x: x.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(x.ids for x in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert {x.doc_tokens for x in own} == {len(ids)}
    sequences: dict[int, list] = {}
    for x in rows:
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for pieces in sequences.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and ends[-1].bit_count() == 1


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in similarity.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in range(len(texts))}
    assert any(k != x for k, x in enumerate(root))


def test_repeats_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        expected[k] = bytes(x for at, x in enumerate(data) if at not in gone)
    assert {x.doc_id: bytes(x.kept) for x in repeats.remove_repeats(docs).collect()} == expected


def test_benchmark_matches(spark, docs, texts):
    items = [("a", texts[3]), ("b", "two words"), ("c", None), (None, "one"), ("a", texts[3])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 600):
        found = {x.doc_id: x for x in decontamination.benchmark_matches(docs, benchmark, 13, block_bytes).collect()}
        assert found[3].items == ["a"] and sum(x.stop - x.start for x in found[3].spans) == found[3].n_words
        assert found[texts.index("Two Words")].items == ["b"] and found[texts.index("one")].items == [""]
        assert found[texts.index(None)].n_words == 0 and found[0].spans == []


def test_scores_beat_single_words(docs, texts):
    held_out = F.col("doc_id") % 10 == 0
    rows = {x.doc_id: x for x in perplexity.score_documents(docs, held_out).collect()}
    tokens = {k: [*WORD.findall(lower(x)), None] for k, x in enumerate(texts)}
    counts = Counter(x for k, own in tokens.items() if k % 10 for x in own)
    total = sum(counts.values())
    for k, own in tokens.items():
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in own)
        assert rows[k].base_score == pytest.approx(base)
        assert (rows[k].n_tokens, rows[k].n_known) == (len(own), sum(counts[x] > 0 for x in own))
        assert rows[k].train_tokens == total and rows[k].score < 0
    assert sum(x.score for x in rows.values()) > sum(x.base_score for x in rows.values())


def test_quality_counts(docs, texts):
    rows = {x.doc_id: x for x in quality.judge_quality(docs).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(grams)
        repeated = {i + j for i, x in enumerate(grams) if count[x] > 1 for j in range(5)}
        assert (rows[k].n_words, rows[k].n_repeat_words) == (len(words), len(repeated))
        assert not (rows[k].kept and rows[k].base_failed)


def test_passages(docs, texts):
    rows = passages.near_duplicate_passages(docs).collect()
    by_class: dict[int, set] = {}
    for x in rows:
        by_class.setdefault(x.passage_class, set()).add(x.doc_id)
    assert any({25, 26, 27} <= x for x in by_class.values())
    assert any({28, 29} <= x for x in by_class.values())


def test_passages_with_one_changed_word(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    rows = []
    for k in range(150):
        passage = [word() for _ in range(50)]
        for copy in (2 * k, 2 * k + 1):
            rows.append((copy, " ".join([word() for _ in range(60)] + passage + [word() for _ in range(60)])))
            passage[25] = "changed"
    found = passages.near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {x.doc_id: x.passage_class for x in found}
    assert sum(2 * k in classes and classes[2 * k] == classes.get(2 * k + 1) for k in range(150)) >= 148
    # A window may leave the passage by 4 words and still have 80 % of its runs.
    assert {x.start for x in found} <= {*range(56, 65)} and {x.stop for x in found} <= {*range(106, 115)}


def test_two_matches_far_apart_are_two_passages(spark):
    draw = random.Random(8)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    one, two = text(60), text(60)
    rows = [(1, f"{text(30)} {one} {text(400)} {two} {text(30)}"), (2, f"{text(20)} {one} {text(300)} {two}")]
    found = passages.near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    places = {1: [(30, 90), (490, 550)], 2: [(20, 80), (380, 440)]}
    for doc_id, expected in places.items():
        got = sorted((x.start, x.stop) for x in found if x.doc_id == doc_id)
        assert len(got) == 2
        # A window may leave its match by a fifth of its runs.
        assert all(abs(a - b) <= 9 for x, y in zip(got, expected) for a, b in zip(x, y))


def test_passages_behind_an_unrelated_first_holder(spark):
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    phrases, rows = [text(10) for _ in range(12)], []
    for k in range(60):
        passage = " ".join(draw.sample(phrases, 5))
        rows += [(copy, f"{text(60)} {passage} {text(60)}") for copy in (2 * k, 2 * k + 1)]
    found = passages.near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {x.doc_id: x.passage_class for x in found}
    # Every phrase stands in many texts, but only two of them have the same five in a row.
    assert all(2 * k in classes and classes[2 * k] == classes.get(2 * k + 1) for k in range(60))


def test_near_copies_around_a_common_phrase(spark):
    draw = random.Random(6)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    phrase, rows = words(20), []
    for k in range(100):
        passage = words(20) + phrase + words(20)
        for copy in (2 * k, 2 * k + 1):
            rows.append((copy, " ".join(words(60) + passage + words(60))))
            passage[10] = "changed"
    found = passages.near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {x.doc_id: x.passage_class for x in found}
    # All texts share the phrase; only pairs share what surrounds it.
    assert sum(2 * k in classes and classes[2 * k] == classes.get(2 * k + 1) for k in range(100)) >= 95
    assert len(set(classes.values())) >= 95


def test_language_on_held_out_texts(spark):
    sentences = {"en": "the cat and the dog went there", "fr": "le chat et le chien sont une fois"}
    rows = [(k, " ".join(random.Random(k).choices(x.split(), k=12)), lang) for k in range(40) for lang, x in sentences.items()]
    docs = spark.createDataFrame([*rows, (99, None, "en"), (98, "12 !?", None)], "doc_id long, text string, lang string")
    model = language.learn_filter(docs.where("doc_id < 30"))
    judged = language.predict_language(docs.where("doc_id >= 30"), model).collect()
    assert all(x.lang_pred == (x.lang if x.doc_id < 90 else "und") and 0 <= x.score <= 1 for x in judged)


def test_page_text():
    page = (
        "<html><title>no</title><nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use cookies on this site.</div>"
        "<article><h1>Head &amp; line</h1><p>First  part,<br>with a break.<p>Second <b>part</b>.</article>"
        "<div id=comments><p>I like this long article very much, thank you.</p></div><footer>&copy; us</footer>"
    )
    assert pages.main_text(page) == "Head & line\nFirst part, with a break.\nSecond part."
    assert pages.main_text(None) == pages.main_text("") == ""


def test_page_text_in_wrappers_with_boilerplate_names():
    line = "This is the first sentence of a long article, and here is some more of it to read. " * 3
    article = f"<h1>Head line</h1><p>{line}</p><p>{line}</p>"
    rest = "<nav><a href=x>Menu</a></nav>", "<div id=comments><p>I like this long article very much.</p></div>"
    expected = "\n".join(["Head line", line.strip(), line.strip()])
    for page in (
        f"<body class='has-sidebar'>{rest[0]}<article>{article}</article>{rest[1]}</body>",
        f"<html class='no-sidebar'><body class='no-sidebar'>{rest[0]}<div class=post>{article}</div>{rest[1]}",
        f"<body><form id=aspnet>{rest[0]}<div class=post>{article}</div>{rest[1]}</form>",
        f"<body><form>{rest[0]}<main><div class='social-page'>{article}</div></main>{rest[1]}</form>",
    ):
        assert pages.main_text(page) == expected


def test_url_rules(spark):
    rows = [
        ("http://A.example.NET/en/1", "a.example.net", "example.net/en/", "allow"),
        ("http://a.example.net/de/1?x", "a.example.net", "net/", "block"),
        ("https://org/fr/", "org", "org/fr/", "allow"),
        ("https://b.org/en", "b.org", None, "allow"),
        ("no scheme", "", None, "allow"),
        (None, "", None, "allow"),
    ]
    table = spark.createDataFrame([(x[0], "extra") for x in rows], "url string, host string")
    found = {x.url: (x.host, x.rule, x.verdict) for x in urls.judge_urls(table, urls.SITE_RULES).collect()}
    assert found == {url: tuple(rest) for url, *rest in rows}


def test_mined_url_rules_reach_unlisted_urls(spark):
    listed = {"a.test/": "block", "b.test/ads/": "block", "c.test/": "allow"}
    paths = {"a.test": ["ads", "shop"], "b.test": ["ads", "news"], "c.test": ["news", "shop"], "d.test": ["ads", "news", "shop"]}
    rows = [(f"http://{host}/{x}/{k}",) for host, own in paths.items() for x in own for k in range(20)]
    found = urls.judge_urls(spark.createDataFrame(rows, "url string"), listed).where("rule is null").collect()
    # Both listed sites with /ads/ are blocked there; of b.test, nothing else is known.
    assert {(x.host, x.path.split("/")[1], x.verdict) for x in found} == {
        ("b.test", "news", "allow"),
        ("d.test", "ads", "block"),
        ("d.test", "news", "allow"),
        ("d.test", "shop", "allow"),
    }


def test_stages_with_repeated_rows_and_null_ids(spark, texts, scratch):
    copied, other, item = texts[25], texts[24], texts[23]
    rows = [(2, copied), (2, copied), (3, copied), (None, copied), (None, other), (None, other), (2, item), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch).collect()
    assert sorted((x.doc_id or 0, x.text) for x in kept) == sorted([(2, copied), (0, other), (2, item)])
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    benchmark.write.parquet(table_path(scratch, "benchmark"))
    clean = corpus_pipeline.drop_benchmark(spark, docs, scratch).collect()
    assert sorted((x.doc_id or 0, x.text) for x in clean) == sorted((k or 0, x) for k, x in rows if x != item)


def test_redundant_url_rules_displace_no_others(spark):
    listed = {"a.test/": "block", "b.test/": "block", "c.test/": "allow"}
    long = "/".join(x * 2 for x in "defghijklm")
    rows = [(f"http://{host}.test/{long}/{k}",) for host in "ab" for k in range(20)]
    rows += [(f"http://{host}.test/ads/{k}",) for host in "abz" for k in range(3)]
    rows += [(f"http://c.test/news/{k}",) for k in range(40)]
    found = urls.judge_urls(spark.createDataFrame(rows, "url string"), listed).where("rule is null").collect()
    assert [x.verdict for x in found] == ["block"] * 3


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, tokenizer_json()).count() == 0
    assert similarity.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert perplexity.score_documents(none, F.lit(False)).count() == 0
    assert passages.near_duplicate_passages(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert language.predict_language(none, language.learn_filter(none)).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "url string"), urls.SITE_RULES).count() == 0


def test_repeats_are_found_a_few_anchors_at_a_time(docs, monkeypatch):
    whole = {r.doc_id: r.spans for r in repeats.remove_repeats(docs).collect()}
    for name in ("SORTED_BYTES", "COMPARED"):
        monkeypatch.setattr(repeats, name, 1)
    assert {r.doc_id: r.spans for r in repeats.remove_repeats(docs).collect()} == whole


def test_anchors_stay_together_in_bounded_groups():
    anchor = np.array([7, 3, 7, 5, 3, 9, 5, 9, 1])
    groups = list(repeats.by_anchor(anchor, np.full(9, 100), 200))
    assert sorted(np.concatenate(groups)) == list(range(9))
    assert max(map(len, groups)) <= 3
    assert sum(len(set(anchor[x])) for x in groups) == len(set(anchor))


def test_copies_are_linked_when_neither_resembles_the_first_holder(spark):
    draw = random.Random(8)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    phrase, rows = words(38), []
    for k in range(60):
        passage = words(6) + phrase + words(6)
        for copy in (2 * k, 2 * k + 1):
            rows.append((copy, " ".join(words(60) + passage + words(60))))
            passage[3] = "changed"
    found = passages.near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {x.doc_id: x.passage_class for x in found}
    # The phrase alone is too short a part of a passage to link two of them.
    assert all(2 * k in classes and classes[2 * k] == classes.get(2 * k + 1) for k in range(60))
    assert len(set(classes.values())) == 60
