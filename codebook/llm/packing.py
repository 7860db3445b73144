"""Packs tokenised documents into as few training sequences as it can (vector best-fit).

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths).  All three follow from a piece's length, so the packing is
worked out on the histogram of lengths, which has at most as many rows as a
sequence has tokens, however large the corpus.  Lengths are placed from the
longest down; equal bins are handled together.  Pieces then find their place by
their number among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebook.llm.flat_text import slices
from codebook.llm.tables import map_batches, staged
from codebook.llm.tokens import word_encoder


class Capacity(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048

    def need(self, length: int) -> np.ndarray:
        """What one piece takes of each capacity."""
        return np.array([length, 1, length * length], np.int64)


def plan_bins(histogram: dict[int, int], capacity: Capacity = Capacity(), select: str = "norm",
              weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> dict[int, np.ndarray]:
    """Where the pieces of each length go: rows (first number, first sequence, copies per sequence, offset).

    Among the bins in which a piece fits under every capacity, ``norm`` takes
    the one with the smallest weighted norm of what is left after placing it,
    ``dot`` the one with the largest weighted dot product of need and residual.
    A piece that fits nowhere opens a bin; one too large for an empty bin is an error.
    """
    full = np.array(capacity, np.int64)
    scale = np.array(weights) / full.astype(float) ** 2
    room, bins, content = np.empty((0, 3), np.int64), np.empty(0, np.int64), []

    def add(left: np.ndarray, many: int, inside: tuple) -> None:
        nonlocal room, bins
        room, bins = np.vstack([room, left]), np.append(bins, many)
        content.append(inside)

    for length, count in sorted(histogram.items(), reverse=True):
        need = capacity.need(length)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds {capacity}")
        while count:
            fits = np.flatnonzero((room >= need).all(axis=1) & (bins > 0))
            if len(fits):
                left = room[fits]
                score = (scale * (left - need) ** 2).sum(axis=1) if select == "norm" else -(scale * left * need).sum(axis=1)
                at = fits[np.argmin(score)]
                free, many, inside = room[at], bins[at], content[at]
            else:
                at, free, many, inside = None, full, count, ()
            copies = min(int((free // need).min()), count)
            whole = min(int(many), count // copies)
            add(free - copies * need, whole, (*inside, (length, copies)))
            count -= copies * whole
            if at is not None:
                bins[at] -= whole
    sequence, placed, given = 0, {length: [] for length in histogram}, dict.fromkeys(histogram, 0)
    for many, inside in zip(bins.tolist(), content):
        offset = 0
        for length, copies in inside if many else ():
            placed[length].append((given[length], sequence, copies, offset))
            given[length] += copies * many
            offset += length * copies
        sequence += many
    return {length: np.array(rows, np.int64).reshape(-1, 4) for length, rows in placed.items()}


def token_pieces(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32, and a number within (part, length).

    A document is its ids and ``end_id``; null counts as empty.  Only longer
    ones are cut, into pieces of ``length`` tokens, of which the first may be shorter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = word_encoder(shared.value), TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for first, _, data, offsets in slices(batch.column("text")):
                ids, begins = encode(data, offsets)
                rows = []
                for row, (a, b) in enumerate(zip(begins[:-1], begins[1:]), first):
                    encoded = np.concatenate([ids[a:b], end])
                    edges = [0, *range((len(encoded) - 1) % length + 1, len(encoded) + 1, length)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((row, piece, a, b - a, zlib.crc32(encoded[a:b].astype("<u4")), seen[b - a]))
                        seen[b - a] += 1
                row, piece, start, size, crc, nth = map(np.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(size), pa.array(crc), pa.array(nth), pa.array(np.full(len(row), part, np.int32))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.transform(map_batches, cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, nth long, part int")


def pack(documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), select: str = "norm") -> DataFrame:
    """Every piece of every document with the sequence it belongs to and its offset there.

    ``tokenizer`` is the text of a byte-level BPE tokenizer's JSON file.  The
    pieces are written once, so that their numbers hold when executors are lost.
    An empty table gives an empty result; repeated rows are packed as often as they occur.
    """
    pieces = staged(token_pieces(documents, tokenizer, capacity.tokens), "packing-pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    plan = plan_bins({length: n for length, n in counts.groupBy("length").agg(F.sum("n")).collect()}, capacity, select)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skip"))
    shared = documents.sparkSession.sparkContext.broadcast(plan)
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            order = np.argsort(size, kind="stable")
            sequence, offset = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
            for rows in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(size) else ():
                length = int(size[rows[0]])
                table = shared.value[length]
                first, base, copies, start = table[np.searchsorted(table[:, 0], number[rows], "right") - 1].T
                sequence[rows] = base + (number[rows] - first) // copies
                offset[rows] = start + (number[rows] - first) % copies * length
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    numbered = pieces.join(offsets, ["part", "length"]).select(*kept, (F.col("nth") + F.col("skip")).alias("number"))
    schema = ", ".join(f"{c} {t}" for c, t in numbered.select(*kept).dtypes)
    return numbered.transform(map_batches, place, f"{schema}, sequence_id long, offset long")
