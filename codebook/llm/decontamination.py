"""Finds benchmark passages in training documents by winnowed word fingerprints.

Of every window of consecutive k-grams only the smallest hash is kept, on both
sides, which guarantees that each shared span of at least ``span`` words has a
fingerprint in common.  Fingerprints are joined and each hit is extended word by
word over the neighbourhood that came with it.  A bitmap of fixed size, set from
the benchmark's fingerprints, keeps hopeless document fingerprints out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codebook.llm.flat_text import ASCII_LOWER, SpanHasher, grams, mix, runs, slices, winnow
from codebook.llm.tables import in_bitmap, map_batches, slot_bitmap, staged, text_key

#: Bytes that belong to words after lower-casing: digits, a-z and everything beyond ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: log2 of the bitmap's size.
BITMAP_BITS = 24
GRAM = 5


def _marks(data: np.ndarray, offsets: np.ndarray, span: int, short: list[int], outside: int):
    """Fingerprints of texts: (words, text, first word within the text, words covered, hash, neighbourhood).

    The neighbourhood holds the hashes of the words around a fingerprint that a
    span of ``span`` words can reach; ``outside`` stands for words beyond the text.
    """
    lowered = ASCII_LOWER[data]
    words = runs(WORD[lowered], offsets)
    hashes, gram = SpanHasher(lowered)(words.starts, words.ends), min(GRAM, span)
    owner, reach = words.owner(), span - gram
    at = winnow(grams(hashes, gram), words.first, reach + 1, gram)
    around = at[:, None] + np.arange(-reach, gram + reach)
    inside = (around >= words.first[owner[at]][:, None]) & (around < words.first[owner[at] + 1][:, None])
    context = np.where(inside, hashes[np.where(inside, around, 0)], np.uint64(outside)) if len(at) else around.astype(np.uint64)
    found = [(at, np.full(len(at), gram), grams(hashes, gram)[at], context)]
    for size in short:
        starts = np.arange(max(0, len(hashes) - size + 1))
        starts = starts[starts + size <= words.first[owner[starts] + 1]]
        found.append((starts, np.full(len(starts), -size), mix(grams(hashes, size)[starts] + np.uint64(size)),
                      np.zeros((len(starts), around.shape[1]), np.uint64)))
    at, size, prints, context = (np.concatenate(parts) for parts in zip(*found))
    return words, owner[at] if len(at) else at, at, size, prints, context


def benchmark_prints(benchmark: DataFrame, span: int) -> DataFrame:
    """Fingerprints of the benchmark's items; an item shorter than ``span`` words is one fingerprint as a whole."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in slices(batch.column("text")):
                words, owner, at, size, prints, context = _marks(data, offsets, span, list(range(1, span)), 0)
                length = np.diff(words.first)[owner] if len(owner) else owner
                keep = np.where(size > 0, length >= span, length == -size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(owner[keep] + first)), pa.array(prints[keep].view(np.int64)),
                     pa.array(size[keep]), pa.array([row.tobytes() for row in context[keep]], pa.binary())],
                    ["item_id", "print", "size", "item_context"])

    rows = benchmark.select("item_id", "text")
    return rows.transform(map_batches, cut, f"item_id {rows.schema['item_id'].dataType.simpleString()}, print long, size long, "
                                "item_context binary").distinct()


def shared_spans(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> tuple[DataFrame, DataFrame]:
    """All spans of at least ``span`` words that a document shares with a benchmark item.

    Returns (counts, spans).  ``counts`` has doc_id, text_key and n_words for
    every document; ``spans`` has doc_id, text_key, item_id and the range of
    words [start, end).  Items with fewer than ``span`` words match as a whole,
    items without words never.  Null texts have no words.
    """
    prints = staged(benchmark_prints(benchmark, span), "benchmark-prints")
    short = sorted(-size for (size,) in prints.where("size < 0").select("size").distinct().collect())
    shared = documents.sparkSession.sparkContext.broadcast(slot_bitmap(prints.select("print"), BITMAP_BITS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                words, owner, at, size, found, context = _marks(data, offsets, span, short, 1)
                keep = np.flatnonzero(in_bitmap(shared.value, found))
                keep = keep[np.argsort(owner[keep], kind="stable")]
                marks = pa.StructArray.from_arrays(
                    [pa.array(found[keep].view(np.int64)), pa.array(size[keep]), pa.array(at[keep] - words.first[owner[keep]]),
                     pa.array([row.tobytes() for row in context[keep]], pa.binary())], ["print", "size", "at", "context"])
                bounds = np.searchsorted(owner[keep], np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, last - first) for c in ("doc_id", "text_key")),
                     pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(bounds), marks)],
                    ["doc_id", "text_key", "n_words", "marks"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, at = batch.column("size").to_numpy(), batch.column("at").to_numpy()
            ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(size), -1)
                            for c in ("context", "item_context"))
            same, gram = ours == theirs, min(GRAM, span)
            reach = span - gram
            left = np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            right = np.logical_and.accumulate(same[:, reach + gram:], axis=1).sum(axis=1)
            start, end = np.where(size > 0, at - left, at), np.where(size > 0, at + gram + right, at - size)
            keep = pa.array((size < 0) | (end - start >= span) & same[:, reach:reach + gram].all(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "text_key", "item_id")), pa.array(start), pa.array(end)],
                ["doc_id", "text_key", "item_id", "start", "end"]).filter(keep)

    rows = documents.select("doc_id", text_key().alias("text_key"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    marked = staged(rows.transform(map_batches, cut, f"doc_id {kind}, text_key long, n_words long, "
                                         "marks array<struct<print:long,size:long,at:long,context:binary>>"), "document-prints")
    hits = marked.select("doc_id", "text_key", F.inline("marks")).join(prints, ["print", "size"])
    item = prints.schema["item_id"].dataType.simpleString()
    spans = hits.select("doc_id", "text_key", "item_id", "size", "at", "context", "item_context").transform(
        map_batches,
        extend, f"doc_id {kind}, text_key long, item_id {item}, start long, end long")
    return marked.select("doc_id", "text_key", "n_words"), spans


def same_row(left: str, right: str) -> Column:
    """Joins results back to the documents they belong to; null ids match one another."""
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (
        F.col(f"{left}.text_key") == F.col(f"{right}.text_key"))


def contamination(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Per document: doc_id, text_key, n_words, n_hit (words inside shared spans) and items (ids as sorted strings)."""
    counts, spans = shared_spans(documents, benchmark, span)
    spans = staged(spans.distinct(), "shared-spans")
    words = (spans.select("doc_id", "text_key", "start", "end").distinct()
             .select("doc_id", "text_key", F.explode(F.sequence("start", F.col("end") - 1)).alias("word")).distinct()
             .groupBy("doc_id", "text_key").agg(F.count("*").alias("n_hit"), F.lit(None).cast("array<string>").alias("items")))
    items = (spans.select("doc_id", "text_key", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("doc_id", "text_key").agg(F.lit(0).cast("long").alias("n_hit"), F.sort_array(F.collect_list("item")).alias("items")))
    found = words.union(items).groupBy("doc_id", "text_key").agg(F.max("n_hit").alias("n_hit"), F.max("items").alias("items"))
    return counts.alias("a").join(found.alias("b"), same_row("a", "b"), "left").select(
        "a.doc_id", "a.text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """The documents, with all their columns, that share no span with the benchmark."""
    found = shared_spans(documents, benchmark, span)[1].select(F.struct("doc_id", "text_key").alias("found_row")).distinct()
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("found_row.doc_id")) & (text_key(F.col("row.text")) == F.col("found_row.text_key"))
    return rows.join(found, same, "left_anti").select("row.*")
