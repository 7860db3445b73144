"""Removes long byte strings that occur more than once in a corpus, with suffix arrays.

Suffixes are dealt to tasks by the smallest gram hash of their first ``length``
bytes, so equal strings meet, and neighbouring suffixes mostly travel together as
one stretch of text.  Grams that occur once in the corpus cannot begin a repeat
and are left out; of very frequent grams, equal stretches travel once.  A task
sorts its suffixes in two stages: it sorts only those smaller than their successor
directly, and induces the order of the rest by scanning the buckets of first bytes.
Suffixes too short to hold a repeat are not sorted.  Common prefixes of neighbours
in that order then show the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebook.llm.flat_text import SpanHasher, covered, mix, runs, slices, sliding
from codebook.llm.tables import in_bitmap, map_batches, slot_bitmap, staged, text_key

GRAM_BYTES = 24
#: Text whose grams are hashed at once; the hashes of so much fit a processor's cache.
PIECE_BYTES = 1 << 17
#: Text whose suffixes are sorted together, unless a single gram has more.
BLOCK_BYTES = 1 << 18
#: Of a gram with more occurrences, equal stretches of text are sorted once, not once each.
GRAM_ROWS = 20_000
#: log2 of the size of the bitmaps of repeated grams.
BITMAP_BITS = 26
#: Another order of the byte values, for a second hash that is independent of the first.
SCRAMBLED = np.random.default_rng(7).permutation(256).astype(np.uint8)


def suffix_array(data: np.ndarray, offsets: np.ndarray, depth: int, least: int = 1) -> np.ndarray:
    """Suffixes of ``least`` bytes or more of several non-empty strings in order of their first ``depth`` bytes at least.

    A suffix ends with its string; a prefix comes before what it begins.
    """
    following = np.append(data[1:], 0).astype(np.int16)
    following[offsets[1:] - 1] = -1
    change = np.where(following != data, np.arange(len(data)), len(data))
    rising = (data < following)[np.minimum.accumulate(change[::-1])[::-1]]
    direct = np.flatnonzero(rising)
    # The order of a suffix follows from the next one that is sorted directly, so shorter ones than that are not needed.
    shortest = offsets[1:] - least
    stop = np.minimum(np.append(direct, len(data))[np.searchsorted(direct, shortest)], offsets[1:] - 1)
    stop[shortest < offsets[:-1]] = -1
    direct = direct[direct <= np.repeat(stop, np.diff(offsets))[direct]]
    text, ends = data.tobytes(), np.repeat(offsets[1:], np.diff(offsets))
    heads = [text[a:b] for a, b in zip(direct.tolist(), np.minimum(direct + depth, ends[direct]).tolist())]
    direct = direct[sorted(range(len(heads)), key=heads.__getitem__)]
    edges = np.searchsorted(data[direct], np.arange(257))
    falls = ~rising
    induces = np.append(False, falls)  # whether the suffix before a position is induced from it
    induces[offsets[:-1]] = False
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(found: np.ndarray) -> None:
        found = found[np.argsort(data[found], kind="stable")]
        heads = data[found]
        starts = [0, *(np.flatnonzero(heads[1:] != heads[:-1]) + 1).tolist(), len(found)]
        for start, end in zip(starts[:-1], starts[1:]):
            if start < end:
                buckets[heads[start]].append(found[start:end])

    induce(stop[stop == offsets[1:] - 1])
    out = []
    for byte in range(256):
        if not buckets[byte] and edges[byte] == edges[byte + 1]:
            continue
        layer = np.concatenate([np.empty(0, np.int64), *buckets[byte]])
        whole = [layer]
        while len(layer := layer[induces[layer]] - 1) and len(layer := layer[data[layer] == byte]):
            whole.append(layer)
        bucket = np.concatenate([*whole, direct[edges[byte]:edges[byte + 1]]])
        before = bucket[induces[bucket]] - 1
        induce(before[data[before] > byte])
        out.append(bucket)
    order = np.concatenate([np.empty(0, np.int64), *out])
    return order[ends[order] - order >= least]


def repeated_ranges(strings: list[bytes], counts: list[int], length: int):
    """Byte ranges of distinct strings that lie in a repeated string of ``length`` bytes; ``counts`` tells how often each occurs."""
    data, offsets = np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])
    order = suffix_array(data, offsets, length, length)
    left, right = order[:-1], order[1:]
    size = 8 if length >= 8 else 1
    parts = np.ndarray(len(data) - size + 1, f"u{size}", data, strides=(1,))  # the bytes from every position on as one number
    for skip in [*range(0, length - size, size), length - size]:
        same = parts[left + skip] == parts[right + skip]
        left, right = left[same], right[same]
    found = np.zeros(len(data), bool)
    found[order] = np.repeat(np.array(counts) > 1, np.diff(offsets))[order]
    found[left] = found[right] = True
    return runs(covered(np.flatnonzero(found), length, len(data)), offsets), offsets


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of neighbouring windows of ``length`` bytes with one smallest gram: (gram hash, text, first, last window)."""
    gram = min(GRAM_BYTES, length)
    if len(data) < length:
        return np.empty(0, np.uint64), *([np.empty(0, np.int64)] * 3)
    hasher = SpanHasher(data)
    hashes = mix((hasher.sums[gram:] - hasher.sums[:-gram]) * hasher.powers[1, :len(data) - gram + 1])
    # Half a hash decides, then the position, so that one minimum finds both: the first of equal grams.
    ranked = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    place = sliding(ranked, length - gram + 1, np.minimum).astype(np.uint32)
    new = np.ones(len(place) + 1, bool)
    np.not_equal(place[1:], place[:-1], out=new[1:-1])
    new[offsets[:-1][offsets[:-1] < len(place)]] = True
    edges = np.flatnonzero(new)
    first = edges[:-1]
    owner = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(edges[1:] - 1, offsets[owner + 1] - length)
    inside = first <= last
    owner, first, last = owner[inside], first[inside], last[inside]
    return hashes[place[first]], owner, first, last


def repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, text_key, start, end: byte ranges that hold every string of ``length`` bytes which also starts elsewhere.

    Ranges may overlap.  Repeated rows count as separate documents.
    """
    rows = documents.select("doc_id", text_key().alias("text_key"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text"), PIECE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(_stretches(data, offsets, length)[0].view(np.int64))], ["gram"])

    counts = staged(rows.select("text").transform(map_batches, grams, "gram long").groupBy("gram").agg(F.count("*").alias("n"))
                    .where("n > 1"), "repeated-grams")
    often = counts.where(F.col("n") > GRAM_ROWS)
    context = documents.sparkSession.sparkContext
    again, hot = (context.broadcast(slot_bitmap(c.select("gram"), BITMAP_BITS)) for c in (counts, often))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch.column("text"), PIECE_BYTES):
                gram, owner, first, last = _stretches(data, offsets, length)
                keep = np.flatnonzero(in_bitmap(again.value, gram) & ~in_bitmap(hot.value, gram))
                text = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[keep].view(np.int64)), *(batch.column(c).take(pa.array(owner[keep] + row)) for c in keys),
                     pa.array(first[keep] - offsets[owner[keep]]),
                     pa.array([text[a:b + length] for a, b in zip(first[keep], last[keep])], pa.binary())],
                    ["gram", *keys, "start", "stretch"])

    def frequent_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of very frequent grams by two digests; the bytes come with the first of equal ones only."""
        for batch in batches:
            for row, _, data, offsets in slices(batch.column("text")):
                gram, owner, first, last = _stretches(data, offsets, length)
                keep = in_bitmap(hot.value, gram)
                gram, owner, first, last = gram[keep], owner[keep], first[keep], last[keep] + length
                digest, check = (h(first, last).view(np.int64) for h in (SpanHasher(data), SpanHasher(SCRAMBLED[data])))
                text, bytes_of = data.tobytes(), np.full(len(first), None, object)
                for i in np.unique(digest, return_index=True)[1]:
                    bytes_of[i] = text[first[i]:last[i]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(digest), pa.array(check), *(batch.column(c).take(pa.array(owner + row)) for c in keys),
                     pa.array(first - offsets[owner]), pa.array(bytes_of, pa.binary())], ["gram", *digests, *keys, "start", "stretch"])

    def sort(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
        """Repeated ranges of each row's stretch; a row stands for ``n`` equal stretches, or for one."""
        held: list[pa.RecordBatch] = []

        def solve(table: pa.Table) -> pa.RecordBatch:
            place: dict[bytes, int] = {}
            string = np.array([place.setdefault(s, len(place)) for s in table["stretch"].to_pylist()], np.int64)
            copies = np.bincount(string, table["n"].to_numpy() if "n" in table.column_names else None).astype(int)
            ranges, offsets = repeated_ranges(list(place), copies.tolist(), length)
            many = np.diff(ranges.first)[string]
            row = np.repeat(np.arange(len(string)), many)
            at = np.repeat(ranges.first[string] - np.cumsum(many) + many, many) + np.arange(many.sum())
            shift = table["start"].to_numpy()[row] - offsets[string[row]]
            return pa.RecordBatch.from_arrays(
                [*(table[c].take(pa.array(row)).combine_chunks() for c in keys), pa.array(ranges.starts[at] + shift),
                 pa.array(ranges.ends[at] + shift)], [*keys, "start", "end"])

        for batch in batches:
            grams = batch.column("gram").to_numpy()
            begins = np.concatenate([[0], np.flatnonzero(np.diff(grams)) + 1, [len(grams)]]) if len(grams) else np.zeros(1, int)
            size = np.concatenate([[0], np.cumsum(batch.column("stretch_bytes").to_numpy())])
            start = 0
            for edge in begins[:-1]:
                ready = sum(x.column("stretch_bytes").to_numpy().sum() for x in held) + size[edge] - size[start]
                fresh = edge > 0 or held and held[-1].column("gram")[-1].as_py() != grams[0]
                if fresh and ready >= BLOCK_BYTES:
                    yield solve(pa.Table.from_batches([*held, batch.slice(start, edge - start)]))
                    held, start = [], edge
            held.append(batch.slice(start))
        if held:
            yield solve(pa.Table.from_batches(held))

    def sorted_ranges(dealt: DataFrame, keys: list[str]) -> DataFrame:
        """Rows of one gram meet in one task, which sorts their stretches."""
        types = ", ".join(f"{c} {dealt.schema[c].dataType.simpleString()}" for c in keys)
        rows = dealt.withColumn("stretch_bytes", F.octet_length("stretch").cast("long")).repartition("gram").sortWithinPartitions("gram")
        return rows.transform(map_batches, lambda batches: sort(batches, keys), f"{types}, start long, end long")

    keys, digests = ["doc_id", "text_key"], ["digest", "check"]
    place = f"doc_id {kind}, text_key long, start long, stretch binary"
    found = sorted_ranges(rows.transform(map_batches, stretches, f"gram long, {place}"), keys)
    if often.isEmpty():
        return found
    marks = staged(rows.transform(map_batches, frequent_stretches, f"gram long, digest long, check long, {place}"), "frequent-stretches")
    distinct = marks.groupBy("gram", *digests).agg(F.max("stretch").alias("stretch"), F.count("*").alias("n")).withColumn("start", F.lit(0).cast("long"))
    ranges = staged(sorted_ranges(distinct, ["gram", *digests]), "frequent-ranges").withColumnsRenamed({"start": "first", "end": "last"})
    return found.union(marks.join(ranges, ["gram", *digests]).select(*keys, F.col("start") + F.col("first"), F.col("start") + F.col("last")))


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Per document: doc_id, ``kept`` (the remaining bytes), n_bytes, n_removed and n_spans (maximal removed runs).

    Every byte inside a string of ``length`` bytes that also starts anywhere else
    in the table goes, in all its places; strings are judged on the input.  A cut
    may split a character, so ``kept`` is binary.  Null texts count as empty.
    """
    found = (repeats(documents, length).distinct().groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    rows = documents.select("doc_id", text_key().alias("text_key"), "text").alias("a").join(
        found.alias("b"), F.expr("a.doc_id <=> b.doc_id and a.text_key = b.text_key"), "left").select("a.doc_id", "a.text", "b.ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                ranges = batch.column("ranges").slice(first, last - first)
                owner = np.repeat(np.arange(last - first), ranges.value_lengths().fill_null(0).to_numpy())
                start, end = (x.to_numpy() for x in ranges.flatten().flatten())
                gone = covered(start + offsets[owner], end - start, len(data))
                left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), last - first, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), kept.cast(pa.binary()), pa.array(np.diff(offsets)),
                     pa.array(np.diff(offsets) - np.diff(left)), pa.array(np.diff(runs(gone, offsets).first))],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.transform(map_batches, cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, kept binary, "
                                            "n_bytes long, n_removed long, n_spans long")
