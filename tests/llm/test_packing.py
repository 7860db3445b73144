import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from codebook.llm import jobs
from codebook.llm.packing import Capacity, pack, plan_bins


def check(documents, pieces, capacity=Capacity()):
    """Pieces rebuild every document, and sequences are gapless and within capacity."""
    tokenizer = Tokenizer.from_str(jobs.read_tokenizer())
    want = []
    for doc_id, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        edges = [0, *range((len(ids) - 1) % capacity.tokens + 1, len(ids) + 1, capacity.tokens)]
        want += [(doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4"))) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted((tuple(p)[:5] for p in pieces), key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1]
        assert ends[-1] <= capacity.tokens and len(places) <= capacity.documents
        assert sum(n * n for _, n in places) <= capacity.attention
    return len(sequences)


def test_whole_table_fills_its_sequences(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    pieces = jobs.packed_sequences(spark, f"{data_root}/sf0.01").collect()
    assert check(documents, pieces) == -(-sum(p.length for p in pieces) // 2048)


def test_odd_texts_under_every_capacity(odd_documents, no_documents):
    capacity = Capacity(64, 3, 3000)
    with pytest.raises(ValueError):
        pack(odd_documents, jobs.read_tokenizer(), capacity)
    capacity = Capacity(64, 3, 64 * 64)
    check(odd_documents.select("doc_id", "text").collect(), pack(odd_documents, jobs.read_tokenizer(), capacity, "dot").collect(), capacity)
    assert pack(no_documents, jobs.read_tokenizer()).count() == 0


@pytest.mark.parametrize("select", ["norm", "dot"])
def test_plans_hold_every_piece_once(select):
    draw = np.random.default_rng(4)
    histogram = {n: int(c) for n, c in zip(range(1, 101), draw.integers(0, 50, 100)) if c}
    capacity = Capacity(100, 4, 7000)
    histogram = {n: c for n, c in histogram.items() if n * n <= capacity.attention}
    plan, use = plan_bins(histogram, capacity, select), defaultdict(lambda: np.zeros(3, int))
    for length, table in plan.items():
        edges = [*table[:, 0], histogram[length]]
        for (first, base, copies, _), last in zip(table, edges[1:]):
            for number in range(first, last):
                use[base + (number - first) // copies] += capacity.need(length)
    assert sum(u[1] for u in use.values()) == sum(histogram.values())
    assert all((u <= capacity).all() for u in use.values())
