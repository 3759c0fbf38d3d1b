"""Texts on their way through a shuffle; all of them are made up for these tests."""

import random

from pyspark.sql import functions as F

from supplyflow.llm.compressed import compress_texts, decompressed


def test_texts_take_less_room_and_come_back_whole(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(300, 900))) for _ in range(40)] + [None, "", "🎉 \x00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    packed = compress_texts(rows)
    taken, size = packed.agg(F.sum(F.length("text")), F.sum("size")).first()
    assert size == sum(len((x or "").encode()) for x in texts) and taken < 0.5 * size

    def read(batches):
        for batch in decompressed(batches, 5000):
            assert batch.num_rows == 1 or sum(batch.column("size").to_pylist()) <= 5000
            yield batch.select(["doc", "text"])

    found = {x.doc: x.text for x in packed.mapInArrow(read, "doc long, text string").collect()}
    assert found == {k: x or "" for k, x in enumerate(texts)}
