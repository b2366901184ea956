"""Encode texts with a tokenizer of the tokenizers library, fast enough for whole corpora.

Byte-level vocabularies part a text before every single space, so each word always gets the
same ids. An encoder remembers the words it has seen, by their hash, and asks the library only
for new ones, many in one call. Texts where that rule does not hold (a space after other white
space) and other kinds of vocabulary go to the library whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from trainscope.llm.spans import Spans, text_bytes, words

FILE = "byte_bpe_50k.json"
# New words that go to the library in one call. What it returns takes some hundred bytes a token.
WORDS_IN_A_CALL = 1 << 13


def tokenizer_json(path: str | None = None) -> str:
    """The vocabulary file's content, which tasks receive from the driver. By default the
    50k byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as file:
        return file.read()


SPACE = np.arange(256) == 0x20
WHITE_SPACE = [c.encode() for c in map(chr, range(0x3001)) if c.isspace()]
# The last up to three bytes of a word as one number, to compare with white space characters.
_LAST_BYTES = np.array([int.from_bytes(c, "big") for c in WHITE_SPACE])
_LAST_SIZES = np.array([len(c) for c in WHITE_SPACE])


def _ends_in_white_space(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.zeros(len(ends), bool)
    may = np.zeros(256, bool)
    may[_LAST_BYTES & 0xFF] = True
    found = np.flatnonzero(may[data[ends - 1]])
    for size in (1, 2, 3):
        at = found[ends[found] - starts[found] >= size]
        code = sum(data[ends[at] - 1 - k].astype(np.int64) << 8 * k for k in range(size))
        out[at] |= np.isin(code, _LAST_BYTES[_LAST_SIZES == size])
    return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    done = np.cumsum(sizes)
    return np.repeat(starts - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)


class Encoder:
    """Ids of texts, without special tokens; their strings in a text are ordinary text."""

    def __init__(self, vocabulary: str, slots: int = 1 << 20, most_ids: int = 4_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.slots, self.most_ids = slots, most_ids
        kind = json.loads(vocabulary)
        before = kind.get("pre_tokenizer") or {}
        self.by_word = (
            before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space")
            and not kind.get("normalizer")
        )
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_word[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        # A word's hash picks its slot; a later word with the same slot takes it over.
        self.hashes = np.zeros(self.slots, np.uint64)
        self.begins = np.zeros(self.slots, np.int32)
        self.sizes = np.zeros(self.slots, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _lookup(self, spans: Spans, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of the given words, each with the space before it, lie in self.ids."""
        hashes = spans.hashes()[which]
        slot = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        begins, sizes = self.begins[slot], self.sizes[slot]
        new = np.flatnonzero((self.hashes[slot] != hashes) | (sizes == 0))
        if len(new):
            distinct, one, number = np.unique(hashes[new], return_index=True, return_inverse=True)
            word = which[new[one]]
            found = []
            for i in range(0, len(word), WORDS_IN_A_CALL):
                some = word[i : i + WORDS_IN_A_CALL]
                text = spans.data[_ranges(spans.starts[some] - 1, spans.ends[some] - spans.starts[some] + 1)]
                found += self._whole([text.tobytes().decode()])
            ids = np.concatenate(found)
            opens = np.flatnonzero(self.opens_word[ids])
            size = np.diff(opens, append=len(ids)).astype(np.int32)
            begin = (opens + len(self.ids)).astype(np.int32)
            self.ids = np.concatenate([self.ids, ids])
            begins[new], sizes[new] = begin[number], size[number]
            slot = slot[new[one]]
            self.hashes[slot], self.begins[slot], self.sizes[slot] = distinct, begin, size
            # Of several new words for one slot the last one written holds it, in all three.
        return begins, sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text begins (one more
        entry for the end). A null text has none."""
        _, bounds = text_bytes(column)
        if not self.by_word:
            parts = self._whole(column.fill_null("").to_pylist())
            first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
            return np.concatenate([np.zeros(0, np.uint32), *parts]), first
        if len(self.ids) > self.most_ids:
            self._forget()
        found = words(column, SPACE)
        counts, document = np.diff(found.first), found.document()
        last = np.zeros(len(document), bool)
        last[found.first[1:][counts > 0] - 1] = True
        odd = ~last & _ends_in_white_space(found.data, found.starts, found.ends)
        spaces = np.diff(bounds) - np.bincount(document, found.ends - found.starts, len(counts)).astype(np.int64)
        by_word = (spaces == counts - 1) & (np.bincount(document, odd, len(counts)) == 0)

        # Every text is one unit for its first word and one for each other word, or, where the
        # rule fails, a single unit for the whole text.
        head_ends = bounds[1:].copy()
        head_ends[by_word] = found.ends[found.first[:-1][by_word]]
        raw = found.data.tobytes()
        heads = [raw[a:b].decode() for a, b in zip(bounds[:-1].tolist(), head_ends.tolist())]
        own = self._whole(heads)
        is_rest = by_word[document]
        is_rest[found.first[:-1][counts > 0]] = False
        begins, sizes = self._lookup(found, np.flatnonzero(is_rest))
        rest = np.where(by_word, counts - 1, 0)
        firsts = np.cumsum(rest + 1) - rest - 1
        is_first = np.zeros(len(begins) + len(counts), bool)
        is_first[firsts] = True
        unit_begins, unit_sizes = np.empty((2, len(is_first)), np.int64)
        own_sizes = np.array([len(o) for o in own], np.int64)
        unit_begins[is_first] = len(self.ids) + np.cumsum(own_sizes) - own_sizes
        unit_sizes[is_first] = own_sizes
        unit_begins[~is_first], unit_sizes[~is_first] = begins, sizes
        ids = np.concatenate([self.ids, *own])[_ranges(unit_begins, unit_sizes)]
        done = np.concatenate([[0], np.cumsum(unit_sizes)]).astype(np.int64)
        return ids, np.append(done[firsts], done[-1])


@lru_cache(1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of this process, which later tasks find with its words still known."""
    return Encoder(vocabulary)


def with_end(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with `end_id` after every text."""
    return np.insert(ids, first[1:], end_id).astype(np.uint32), first + np.arange(len(first))
