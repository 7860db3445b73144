"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

Two fingerprints that differ in at most ``d`` bits also differ in at most t(i)
bits of some partition i, whenever the thresholds t(i) of m partitions add up to
d - m + 1.  Bits that tend to agree together are put into one partition, and a
dynamic programme deals out the thresholds so that the expected number of
candidate pairs is smallest.  Fingerprints that agree on a partition (but for
t(i) masked bits) are candidates and are compared in full.

A bucket with more than ``BUCKET_ROWS`` fingerprints is not compared as it
stands: its rows get longer keys from the bits still free, again by the
pigeonhole principle, until buckets are small.  With at most 9 bits free a
bucket cannot be larger, so this ends, and no candidate is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebook.llm.components import connected_components
from codebook.llm.flat_text import slices
from codebook.llm.tables import map_batches, staged

BITS = 64
#: Fingerprints compared with one another in one place.
BUCKET_ROWS = 512
#: Cost of one key row, in comparisons of two fingerprints.
KEY_COST = 50


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set when over half of the shingle hashes (XXH64, seed 42) have it.

    A-Z are lower-cased and words are parted by ASCII white space.  A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined, size = b" ".join(tokens), min(shingle_words, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = map(slice, starts[:len(tokens) - size + 1].tolist(), ends[size - 1:].tolist())
    votes, total = np.zeros(BITS, np.int64), len(tokens) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[span], 42) for span in spans), np.uint64, total)
    for part in np.array_split(hashes, total // 65536 + 1):
        votes += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer), a row per document; null texts count as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(data[a:b].tobytes(), shingle_words)
                      for _, _, data, offsets in slices(batch.column("text"))
                      for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    rows = documents.select("doc_id", "text")
    return rows.transform(map_batches, hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def agreement(fingerprints: DataFrame) -> tuple[np.ndarray, int]:
    """How likely two random fingerprints agree on bits i and j at once, and the number of fingerprints.

    The counts behind it cover every row; only 64 x 64 sums reach the driver.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())], ["cell", "n"])

    total = fingerprints.count()
    cells = fingerprints.select("fingerprint").transform(map_batches, tally, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    both = np.zeros(BITS * BITS)
    for cell, n in cells.collect():
        both[cell] = n / max(total, 1)
    both = both.reshape(BITS, BITS)
    one = np.diag(both)
    only = one[:, None] - both
    return both**2 + only**2 + only.T**2 + (1 - both - only - only.T)**2, total


def correlated_order(agree: np.ndarray) -> list[int]:
    """The bits in an order that puts each next to the free bit it agrees with most beyond chance."""
    alone = np.diag(agree)
    beyond = agree / np.outer(alone, alone)
    order, free = [0], set(range(1, len(alone)))
    while free:
        order.append(max(free, key=lambda b: (beyond[order[-1], b], -b)))
        free.remove(order[-1])
    return order


def plan_masks(agree: np.ndarray, total: int, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` bits agree on all bits of at least one mask.

    Tries 2 to distance + 3 partitions and, for each number, finds the cheapest
    thresholds by dynamic programming.  A threshold of -1 leaves a partition out.
    """
    alone, order = np.diag(agree), correlated_order(agree)

    def cost(bits: tuple[int, ...]) -> float:
        chance = alone[bits[0]] if bits else 1.0
        for last, bit in zip(bits, bits[1:]):
            chance *= agree[last, bit] / alone[last]
        return total * total / 2 * chance + total * KEY_COST

    best: tuple[float, list[tuple[int, ...]]] = (np.inf, [])
    for parts in range(2, distance + 4):
        reach = {0: (0.0, [])}  # sum of (threshold + 1) so far: cost, masks
        for part in (tuple(order[i] for i in block) for block in np.array_split(np.arange(BITS), parts)):
            found = dict(reach)
            for threshold in range(min(distance, 2) + 1):
                masks = [tuple(b for b in part if b not in out) for out in combinations(part, threshold)]
                price = sum(map(cost, masks))
                for used, (so_far, chosen) in reach.items():
                    key = used + threshold + 1
                    if key <= distance + 1 and so_far + price < found.get(key, (np.inf,))[0]:
                        found[key] = (so_far + price, chosen + masks)
            reach = found
        if distance + 1 in reach:
            best = min(best, reach[distance + 1], key=lambda x: x[0])
    return [sum(1 << b for b in mask) for mask in best[1]]


def _longer_masks(mask: int, order: list[int], distance: int) -> list[int]:
    """A mask with each of distance + 1 groups of its free bits added in turn."""
    free = [b for b in order if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in block) for block in np.array_split(free, distance + 1) if len(block)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position is linked to, directly or not."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verified(distance: int):
    """Links within each bucket of a sorted partition, each row linked to the first one of its group."""
    def compare(masks: np.ndarray, values: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        start = np.concatenate([[True], (masks[1:] != masks[:-1]) | (values[1:] != values[:-1])])
        bucket = np.cumsum(start)
        left, right, at, step = [], [], np.arange(len(prints)), 1
        while len(at := at[at + step < len(prints)]) and len(at := at[bucket[at] == bucket[at + step]]):
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
            left.append(near)
            right.append(near + step)
            step += 1
        a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (left, right))
        label = _forest(len(prints), a, b)
        linked = np.flatnonzero(label != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[linked].view(np.int64)), pa.array(prints[label[linked]].view(np.int64))], ["a", "b"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            rows = [np.concatenate(pair) for pair in zip(held, new)]
            if not len(rows[0]):
                continue
            whole = int(np.flatnonzero((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]))[0])
            held = [x[whole:] for x in rows]
            if whole:
                yield compare(rows[0][:whole], rows[1][:whole], rows[2][:whole].view(np.uint64))
        if len(held[0]):
            yield compare(held[0], held[1], np.ascontiguousarray(held[2]).view(np.uint64))

    return linked


def near_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Columns a and b: links that join all fingerprints within ``distance`` bits of one another, directly or not.

    ``fingerprints`` has one column of distinct 64-bit integers.  Within a bucket
    each fingerprint is linked once to the first of those it is connected with, so
    a large group of near copies gives a link per member and bucket, not per pair.
    """
    spark = fingerprints.sparkSession
    prints = fingerprints.toDF("fingerprint")
    agree, total = agreement(prints)
    order, masks = correlated_order(agree), plan_masks(agree, total, distance)
    longer = {0: masks}
    rows = prints.withColumn("mask", F.lit(0).cast("long"))
    found = []
    while masks:
        lookup = spark.createDataFrame(
            [(_signed(old), [_signed(m) for m in new]) for old, new in longer.items()], "mask long, masks array<long>")
        keyed = (rows.join(F.broadcast(lookup), "mask").select("fingerprint", F.explode("masks").alias("mask"))
                 .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))).select("mask", "value", "fingerprint"))
        sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("size"))
        keyed = staged(keyed.join(sizes.where("size > 1"), ["mask", "value"]), "simhash-keys")
        small = keyed.where(F.col("size") <= BUCKET_ROWS).select("mask", "value", "fingerprint")
        found.append(small.repartition("mask", "value").sortWithinPartitions("mask", "value")
                     .transform(map_batches, _verified(distance), "a long, b long"))
        rows = keyed.where(F.col("size") > BUCKET_ROWS).select("fingerprint", "mask")
        masks = [m for (m,) in rows.select("mask").distinct().collect()]
        longer = {m % (1 << BITS): _longer_masks(m % (1 << BITS), order, distance) for m in masks}
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id of all documents linked to it) for every document.

    Documents link when their fingerprints differ in at most ``distance`` bits.
    Exact copies share a fingerprint and enter the search once.  Documents
    without words have fingerprint 0 and link like any other.  A null id stays
    null and gets the component of its fingerprint, which is null if all ids in it are.
    """
    prints = staged(with_fingerprints(documents, shingle_words), "simhash-prints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    member = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    member = staged(member, "simhash-groups")
    ids = member.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(member.join(ids, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
