"""Token ids of whole texts with a byte-level BPE tokenizer, encoding each distinct word once.

The tokenizer's split never joins characters across a lone space between two
visible characters.  So the ids of a text are those of its words, each with its
leading space, and a worker looks up words it has met before.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from codebook.llm.flat_text import SpanHasher

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Distinct words that one worker remembers; further ones are encoded each time.
KNOWN_WORDS = 1 << 20

#: First bytes and last bytes of characters that are visible for certain.  Characters of three or
#: more bytes and those that begin with C2 may be white space and never part words here.
_OPENS = np.zeros(256, bool)
_OPENS[0x21:0x7F] = _OPENS[0xC3:0xE0] = True
_CLOSES = np.zeros(256, bool)
_CLOSES[0x21:0x7F] = True
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = True


def word_breaks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where words begin (each text's start too), and which of them begin with a lone space."""
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    closes = _CLOSES[data[at - 1]] | _TWO_BYTES[data[np.maximum(at - 2, 0)]] & (data[at - 1] >= 0x80)
    lone = np.zeros(len(data), bool)
    lone[at[closes & _OPENS[data[at + 1]]]] = True
    begins = offsets[:-1][np.diff(offsets) > 0]
    lone[begins] = False
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    lone[ends] = False
    starts = lone.copy()
    starts[begins] = True
    at = np.flatnonzero(starts)
    return at, lone[at]


class WordEncoder:
    """Encodes runs of texts; ``tokenizer`` is the text of a tokenizer's JSON file."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.hashes = np.empty(0, np.uint64)
        self.first, self.count, self.pool = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)
        added = {i for i in self.tokenizer.get_added_tokens_decoder()}
        self.width = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.width[i] = len(token.encode()) if i in added else len(token)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, plain: np.ndarray):
        """Encodes words; gives all ids, and for each word where its ids begin and how many they are.

        Plain words begin and end at a word break, so many of them are encoded as one text.
        """
        size, counts = ends - starts, np.zeros(len(starts), np.int64)
        together, alone = np.flatnonzero(plain), np.flatnonzero(~plain)
        ids = []
        for k in range(0, len(together), 2000):
            block = together[k:k + 2000]
            stops = np.cumsum(size[block])
            text = data[np.repeat(starts[block] - stops + size[block], size[block]) + np.arange(stops[-1])]
            ids += self._encode([text.tobytes().decode()])
            counts[block] = np.diff(np.searchsorted(np.cumsum(self.width[ids[-1]]), stops) + 1, prepend=0)
        single = self._encode([data[starts[i]:ends[i]].tobytes().decode() for i in alone])
        counts[alone] = [len(x) for x in single]
        order, begins = np.concatenate([together, alone]), np.empty(len(starts), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate([np.empty(0, np.uint32), *ids, *single]), begins, counts

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a run of UTF-8 bytes, and where each text's ids begin (with the total at the end)."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, lone = word_breaks(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = SpanHasher(data)(starts, ends)
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(place, len(self.hashes) - 1)] == hashes
        fresh, where, word = np.unique(hashes[~known], return_index=True, return_inverse=True)
        at = np.flatnonzero(~known)[where]
        ids, begin, counts = self._new_words(data, starts[at], ends[at], lone[at] & np.append(lone[1:], False)[at])
        pool, begin = np.concatenate([self.pool, ids]), begin + len(self.pool)
        first, count = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        first[known], count[known] = self.first[place[known]], self.count[place[known]]
        first[~known], count[~known] = begin[word], counts[word]
        total = np.concatenate([[0], np.cumsum(count)])
        out = pool[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        if len(self.hashes) + len(fresh) <= KNOWN_WORDS:
            spot = np.searchsorted(self.hashes, fresh)
            self.hashes, self.pool = np.insert(self.hashes, spot, fresh), pool
            self.first, self.count = np.insert(self.first, spot, begin), np.insert(self.count, spot, counts)
        return out, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker process and tokenizer."""
    return WordEncoder(tokenizer)
