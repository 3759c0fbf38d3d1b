"""Alignment of two tokenizers against plain encoding, on small texts made up for these tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from supplyflow.llm import alignment
from supplyflow.llm.tokens import tokenizer_json

PARTS = ["a", "the", " the", "Ça", "é", " ", "  ", "\n", "\t", "\r", ";", "\x0b", "🎉", "　", "<s>", "<0x0A>", "12", "中文", "\x00", "́"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    odd = [None, "", " ", "\n", "x" * 3000, "a <|endoftext|> b", "with ▁ mark", "the same", "the same"]
    return odd + ["".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(400)]


@pytest.fixture(scope="module")
def groups(texts):
    """Each text's groups from whole encodings, merged token by token."""
    a = Tokenizer.from_str(tokenizer_json())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=alignment.piece_model())
    size_a = {number: len(token) for token, number in a.get_vocab().items()}
    size_b = lambda k: 1 if b.is_byte(k) else len(b.id_to_piece(k).replace("▁", " ").encode())
    expected = []
    for text in texts:
        own, part, at = [], ([], []), [0, 0]
        if text and "▁" not in text:
            left = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            while left[0] or left[1]:
                side = int(at[0] > at[1])
                token = left[side].pop(0)
                part[side].append(token)
                at[side] += size_b(token) if side else size_a[token]
                if at[0] == at[1]:
                    own.append(part)
                    part = ([], [])
        expected.append(own)
    return expected


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, block int").repartition(3)


def test_groups(docs, groups):
    found = alignment.align_documents(docs, tokenizer_json(), alignment.piece_model()).collect()
    assert {x.doc_id: [(g.a, g.b) for g in x.groups] for x in found} == dict(enumerate(groups))


@pytest.mark.parametrize("block_bytes", [1 << 22, 500])
def test_link_counts(docs, groups, block_bytes):
    links = [[(a, b) for x, y in own for a in x for b in y] for own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    found = {x.doc_id: x for x in alignment.count_links(docs, tokenizer_json(), alignment.piece_model(), block_bytes).collect()}
    for k, (own, pairs) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        sizes = sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs)
        best = sum(counts[x] == highest[x[0]] for x in pairs)
        digest = hashlib.sha256(written.encode()).hexdigest() if own else ""
        assert tuple(found[k]) == (k, *sizes, best, sum(counts[x] for x in pairs), digest)


def test_links_of_large_groups_are_counted_alike(texts):
    found = alignment.Aligner(tokenizer_json(), alignment.piece_model()).align(pa.array(texts))
    counts = []
    for listed in (0, 2, 1 << 12):
        counts.append(Counter())
        for text, pair, times in zip(*alignment.links(found, listed)):
            counts[-1][text, pair] += times
    assert counts[0] == counts[1] == counts[2]


def test_packed_numbers():
    numbers = np.array([0, 1, 255, 256, 1 << 31])
    assert alignment.unpacked(alignment.packed(numbers)).tolist() == numbers.tolist()
    assert len(alignment.unpacked(alignment.packed(numbers[:0]))) == 0


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.count_links(none, tokenizer_json(), alignment.piece_model()).count() == 0
