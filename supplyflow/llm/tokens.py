"""Token ids of Arrow text columns from a byte-level BPE tokenizer, encoding every distinct word once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from supplyflow.llm.words import NOT_SPACE, prefix_hashes, span_hashes, text_bytes

BYTE_BPE = "byte_bpe_50k.json"

#: Ids a worker keeps for words it has seen; beyond this it starts afresh.
CACHED_IDS = 6_000_000


def tokenizer_json(folder: str | None = None, name: str = BYTE_BPE) -> str:
    """The tokenizer's definition, read on the driver; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indexes of all items of the runs [start, start + count), one run after another."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - count), count)


class WordEncoder:
    """Encodes texts by cutting them before single spaces and line ends between words.

    A byte-level BPE tokenizer never forms a token across such a place, so the
    ids of a text are those of its pieces in a row. The name of a special token
    in a text gives that token, unless plain_names makes it ordinary text.
    """

    #: Bytes that a text is never cut before.
    inside = NOT_SPACE
    cached_ids = CACHED_IDS

    def __init__(self, definition: str, plain_names: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_names
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary spells each byte as one character.
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.bytes_of[number] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start; null counts as empty."""
        data, offsets = text_bytes(column)
        inside = self.inside[data]
        cut = np.zeros(len(data), dtype=bool)
        cut[1:-1] = inside[:-2] & ~inside[1:-1] & inside[2:]
        cut[offsets[1:-1][offsets[1:-1] < len(data)] - 1] = False  # a text's last byte
        heads = offsets[:-1][np.diff(offsets) > 0]
        cut[heads] = True
        start = np.flatnonzero(cut)
        stop = np.append(start[1:], len(data))[: len(start)]
        keys = span_hashes(prefix_hashes(data), start, stop)
        is_head = np.zeros(len(data), dtype=bool)
        is_head[heads] = True
        # A space at a text's end could form a token with that of the next word, so it isn't cached either.
        head = is_head[start] | ~inside[stop - 1]

        head_ids = self._ids([data[a:b].tobytes().decode() for a, b in zip(start[head], stop[head])])
        head_count = np.array([len(x) for x in head_ids], dtype=np.int64)
        if len(self.ids) > self.cached_ids:
            self._forget()
        distinct, first, which = np.unique(keys[~head], return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == distinct
        if not known.all():
            new = first[~known]
            a, b = start[~head][new], stop[~head][new]
            ids = self._ids([data[spread(a, b - a)].tobytes().decode()])[0]
            edges = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum(b - a), side="left") + 1
            begin = np.concatenate([[0], edges[:-1]])
            self.keys = np.insert(self.keys, at[~known], distinct[~known])
            self.start = np.insert(self.start, at[~known], begin + len(self.ids))
            self.count = np.insert(self.count, at[~known], edges - begin)
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.keys, distinct)

        source = np.concatenate([self.ids, *head_ids])
        begins, counts = np.empty(len(start), np.int64), np.empty(len(start), np.int64)
        begins[~head], counts[~head] = self.start[at][which], self.count[at][which]
        begins[head], counts[head] = len(self.ids) + np.cumsum(head_count) - head_count, head_count
        before = np.concatenate([[0], np.cumsum(counts)])
        return source[spread(begins, counts)], before[np.searchsorted(start, offsets)]
