"""Arrow text columns as flat byte arrays: words, lines and span hashes without a Python loop per word.

A batch of texts is one run of UTF-8 bytes with an offset per text, which is
how Arrow stores it.  The helpers mark words or lines as (start, end) byte
positions and hash all of them at once from prefix sums of a polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a slice of its own and is never cut.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32
#: Bytes that separate words: space and the control characters from tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


class Spans(NamedTuple):
    """Words or lines of several texts: byte ranges, and where each text's spans begin (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each span belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of whole texts; a null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def runs(member: np.ndarray, offsets: np.ndarray) -> Spans:
    """Maximal runs of True within each text."""
    before, after = np.zeros(len(member), bool), np.zeros(len(member), bool)
    before[1:], after[:-1] = member[:-1], member[1:]
    if len(member):
        before[offsets[:-1][offsets[:-1] < len(member)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(member & ~before)
    return Spans(starts, np.flatnonzero(member & ~after) + 1, np.searchsorted(starts, offsets))


def words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Words separated by ASCII white space."""
    return runs(~BLANK[data], offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Lines separated by newlines; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    starts, ends = np.empty(len(breaks) + len(offsets) - 1, np.int64), np.empty(len(breaks) + len(offsets) - 1, np.int64)
    starts[first[:-1]], ends[first[1:] - 1] = offsets[:-1], offsets[1:]
    at = np.arange(len(breaks)) + np.searchsorted(offsets[1:], breaks, "right")
    ends[at], starts[at + 1] = breaks, breaks + 1
    return Spans(starts, ends, first)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(length: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < length:
        factors = np.ones((2, max(length, SLICE_BYTES + 1)), np.uint64)
        factors[0, 1:], factors[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.multiply.accumulate(factors, axis=1)
    return _powers


class SpanHasher:
    """Hashes any byte ranges of one run of bytes in constant time each."""

    def __init__(self, data: np.ndarray):
        self.powers = _powers_up_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[0, :len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.powers[1, starts] + (ends - starts).astype(np.uint64))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive hashes; shorter input gives an empty array."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + count]
    return mix(total)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every value that occurs at least twice."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def covered(starts: np.ndarray, length: int | np.ndarray, total: int) -> np.ndarray:
    """Marks the positions below ``total`` that lie in one of the ranges [start, start + length)."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, total), -1)
    return np.cumsum(change[:total]) > 0


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every window of ``width`` values."""
    size, out = 1, values
    while size * 2 <= width:
        out = pick(out[:len(out) - size], out[size:])
        size *= 2
    return pick(out[:len(out) - (width - size)], out[width - size:]) if width > size else out


def winnow(hashes: np.ndarray, first: np.ndarray, width: int, size: int = 1) -> np.ndarray:
    """Positions that hold the smallest hash of some window of ``width`` grams of one text (ties are all kept).

    ``hashes`` are those of grams of ``size`` units, ``first`` tells where each
    text's units begin, with the total at the end.  Any two texts that share
    ``width + size - 1`` units in a row share the hash of a chosen position there.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    least = sliding(hashes, width, np.minimum)
    ends = np.repeat(first[1:], np.diff(first))[:len(least)]
    least[np.arange(len(least)) + width + size - 1 > ends] = 0
    edge = np.zeros(width - 1, np.uint64)
    most = sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    return np.flatnonzero((most == hashes) & (hashes > 0))
