"""Stages of the corpus pipeline and a whole run, on documents made up for these tests."""

import os
import random

import corpus_pipeline
from supplyflow.sources.tables import table_path

# Columns of the user's own that are named like what the stages compute.
SCHEMA = "doc_id long, text string, lang string, n_chars long, score double, row_key string, kept int, lang_pred string"


def words(draw, n):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) for _ in range(n))


def row(k, text, lang=None):
    return (k, text, lang, len(text or ""), 0.5 * (k or 0), f"key {k}", k, f"own {k}")


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_documents_stay_where_no_language_is_known(spark, scratch):
    docs = documents(spark, [row(1, "some words"), row(2, "12 !?"), row(3, None), row(None, "é")])
    kept = corpus_pipeline.keep_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and {x.text for x in kept.collect()} == {"some words", "é"}


def test_stages_keep_columns_as_they_are(spark, scratch):
    draw = random.Random(6)
    rows = [row(k, words(draw, 60), "en") for k in range(6)]
    documents(spark, rows).select("doc_id", "text").limit(0).selectExpr("cast(doc_id as string) item_id", "text").write.parquet(
        table_path(scratch, "benchmark")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents(spark, rows), scratch)
        assert kept.schema.fieldNames() == documents(spark, rows).columns
        assert sorted(map(tuple, kept.collect())) == rows


def test_cuts_leave_whole_characters_and_other_texts_untouched(spark, scratch):
    draw = random.Random(7)
    line = words(draw, 40)
    # The shared bytes begin inside of one character and end inside of another; what is left of both looks like a third.
    first, second = f"\N{REPLACEMENT CHARACTER} a é{line}è b", f"\N{REPLACEMENT CHARACTER} c ũ{line}ô d"
    assert "é".encode()[1] == "ũ".encode()[1] and "è".encode()[0] == "ô".encode()[0]
    docs = documents(spark, [row(1, first), row(2, second), row(3, None), row(4, ""), row(5, line), row(None, "x \N{REPLACEMENT CHARACTER}")])
    kept = {x.doc_id: x for x in corpus_pipeline.drop_repeats(spark, docs, scratch).collect()}
    assert {k: x.text for k, x in kept.items()} == {
        1: first, 2: "\N{REPLACEMENT CHARACTER} c  d", 3: None, 4: "", None: "x \N{REPLACEMENT CHARACTER}"
    }
    assert kept[2].n_chars == len(kept[2].text) and kept[2].row_key == "key 2"


def test_whole_run(spark, scratch):
    draw = random.Random(8)
    item, copied = words(draw, 40), words(draw, 80)
    rows = [row(k, words(draw, 50), "en" if k % 2 else None) for k in range(20)]
    rows += [row(20, copied, "en"), row(21, copied, "en"), row(22, item, "en"), row(23, None), row(24, "!")]
    documents(spark, rows).write.parquet(table_path(scratch, "documents"))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(table_path(scratch, "benchmark"))
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {x.doc_id for x in packed} == {*range(21)}
    empty = os.path.join(scratch, "empty")
    documents(spark, []).write.parquet(table_path(empty, "documents"))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(table_path(empty, "benchmark"))
    assert corpus_pipeline.run(spark, empty).count() == 0
