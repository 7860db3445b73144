"""Groups documents of equal text by naming blocks of text with integers, without trusting any hash.

Texts are cut into blocks of a fixed size.  All blocks are sorted, and equal
blocks get one integer name.  Then neighbouring names are joined in pairs, the
pairs are sorted and named in the same way, and so on until one name is left for
each document.  Two documents have the same last name exactly if they have the
same text.

The sort is range-partitioned by a hash of the block and by document, so a block
that a third of all documents hold spreads over many tasks.  A hash only orders
the rows: whether two blocks are equal is decided by comparing them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebook.llm.flat_text import ASCII_LOWER, slices
from codebook.llm.line_dedup import ascii_lower
from codebook.llm.tables import map_batches, staged

BLOCK_BYTES = 4096

#: A name holds the round it was given in, the task that gave it and a rank within that task.
ROUND_BITS, TASK_BITS = 58, 38

#: Groups with more than this share of all rows are joined by broadcast; there are fewer than its inverse.
HOT_SHARE = 1 / 1000


def _blocks(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                data = ASCII_LOWER[data]
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
                count = np.maximum(1, -(-np.diff(offsets) // size))
                row = np.repeat(np.arange(last - first), count)
                place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
                edges = np.append(offsets[row] + place * size, len(data)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first).take(pa.array(row)), pa.array(digests, pa.binary()).take(pa.array(row)),
                     pa.array(count[row]), pa.array(place),
                     pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(data)])],
                    ["doc_id", "digest", "parts", "place", "value"])

    return cut


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the different values of one sorted partition.

    Rows of one value may lie in several partitions.  That can only happen to
    values with the first or last hash of a partition, so these are reported once
    more in rows of their own, which have the value and no place.
    """
    task, rank = TaskContext.get().partitionId(), -1
    last_hash, last_value, first_hash = None, None, None
    first, latest = [], []
    names, kept = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes, values = batch.column("hash").to_numpy(), batch.column("value")
        kept = [c for c in batch.schema.names if c not in ("hash", "value")]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | ~pc.equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last_hash is None or hashes[0] != last_hash or values[0].as_py() != last_value
        names = rank + np.cumsum(new)
        if first_hash is None:
            first_hash = hashes[0]
        for i in np.flatnonzero(new & (hashes == first_hash)):
            first.append((names[i], values[int(i)].as_py()))
        if hashes[-1] != last_hash:
            latest = []
        for i in np.flatnonzero(new & (hashes == hashes[-1])):
            latest.append((names[i], values[int(i)].as_py()))
        rank, last_hash, last_value = int(names[-1]), hashes[-1], values[-1].as_py()
        nothing = pa.nulls(len(hashes), pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.full(len(hashes), task)),
                                          pa.array(names), nothing], [*kept, "task", "rank", "edge"])
        empty = batch.slice(0, 0)
    if last_hash is None:
        return
    edges = dict(first + latest)
    yield pa.RecordBatch.from_arrays(
        [*(pa.nulls(len(edges), empty.schema.field(c).type) for c in kept), pa.array([task] * len(edges), pa.int64()),
         pa.array([int(r) for r in edges], pa.int64()), pa.array(list(edges.values()), pa.binary())], [*kept, "task", "rank", "edge"])


def _named(rows: DataFrame, level: int) -> DataFrame:
    """Replaces the column ``value`` (bytes) by ``name``, an integer that equal values share and others don't."""
    kept = [c for c in rows.columns if c != "value"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("value").schema)
    spread = F.xxhash64("doc_id", "place")
    ranked = (rows.withColumn("hash", F.xxhash64("value")).repartitionByRange("hash", spread)
              .sortWithinPartitions("hash", "value").transform(map_batches, _rank, f"{schema}, task long, rank long, edge binary"))
    ranked = staged(ranked, "block-ranks")

    def name(task: str, rank: str):
        return F.lit(level << ROUND_BITS) + F.shiftleft(F.col(task), TASK_BITS) + F.col(rank)

    # At most a few values per task: those next to the ends of its range.
    edges = ranked.where("edge is not null")
    least = edges.groupBy("edge").agg(F.min(name("task", "rank")).alias("least"))
    moved = edges.join(least, "edge").select("task", "rank", "least").where(F.col("least") != name("task", "rank"))
    return (ranked.where("edge is null").join(F.broadcast(moved), ["task", "rank"], "left")
            .select(*kept, F.coalesce("least", name("task", "rank")).alias("name")))


def text_names(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, digest (SHA-256 of the text with A-Z in lower case), name and copies, the number of rows with that id and text."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text").transform(
        map_batches, _blocks(block_bytes), f"doc_id {kind}, digest binary, parts long, place long, value binary")
    named = _named(rows.withColumn("copies", F.lit(1).cast("long")), 0)
    done = [named.where("parts = 1")]
    longest = named.agg(F.max("parts")).first()[0] or 1
    for level in range(1, (longest - 1).bit_length() + 1):
        def side(odd: int, column: str):
            return F.when(F.col("place") % 2 == odd, F.col(column))

        pairs = (named.where("parts > 1").groupBy("doc_id", "digest", F.ceil(F.col("parts") / 2).alias("parts"), F.expr("place div 2").alias("place"))
                 .agg(F.concat_ws("+", F.max(side(0, "name")), F.max(side(1, "name"))).cast("binary").alias("value"),
                      F.sum(side(0, "copies")).alias("copies")))
        named = _named(pairs, level)
        done.append(named.where("parts = 1"))
    every = done[0]
    for more in done[1:]:
        every = every.union(more.select(every.columns))
    return every.groupBy("doc_id", "digest", "name").agg(F.sum("copies").alias("copies"))


def equal_texts(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size and kept.

    Texts are equal if they are identical once A-Z are in lower case; null counts
    as empty.  Of equal texts the one with the largest doc_id stays (a null id
    comes before every other), and of rows that repeat this id and text only one.
    An empty table gives no rows; other columns play no part.
    """
    names = staged(text_names(documents, block_bytes), "text-names")
    groups = staged(names.groupBy("name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")).where("group_size > 1"),
                    "text-groups")
    total = names.agg(F.sum("copies")).first()[0] or 0
    hot = F.broadcast(groups.where(F.col("group_size") > total * HOT_SHARE))
    common = names.join(hot, "name")
    others = names.join(hot, "name", "left_anti").join(groups, "name", "left")
    return common.unionByName(others).select(
        "doc_id", "digest", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", "copies").alias("group_size"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).select(
        "doc_id", "digest", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"))


def drop_equal_texts(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that ``equal_texts`` keeps, with all their columns as they were."""
    kept = equal_texts(documents, block_bytes).where("kept").select(F.struct("doc_id", "digest").alias("kept_row"))
    digest = F.unhex(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))
    rows = documents.select(F.struct("*").alias("row"), digest.alias("row_digest"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_row.doc_id")) & (F.col("row_digest") == F.col("kept_row.digest"))
    return rows.join(kept, same).dropDuplicates(["kept_row"]).select("row.*")
