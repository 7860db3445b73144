import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from codebook.llm import jobs, substring_dedup
from codebook.llm.substring_dedup import remove_repeats, suffix_array


def expected(documents, length=200):
    """Removed bytes per document, from a count of every string of ``length`` bytes."""
    data = [(i, (t or "").encode()) for i, t in documents]
    counts = Counter(b[k:k + length] for _, b in data for k in range(len(b) - length + 1))
    out = []
    for doc_id, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if counts[b[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((doc_id, len(b), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def found(frame):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                   for r in frame.collect()), key=repr)


def test_suffixes_are_in_order():
    draw = random.Random(1)
    for alphabet in (b"ab", b"a", b"abc\x00\xff"):
        strings = [bytes(draw.choices(alphabet, k=draw.randrange(1, 60))) for _ in range(20)]
        data, offsets = np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])
        order = suffix_array(data, offsets, 100)
        ends = np.repeat(offsets[1:], np.diff(offsets))
        suffixes = [data[i:ends[i]].tobytes() for i in order]
        assert sorted(order) == list(range(len(data))) and suffixes == sorted(suffixes)


def test_short_suffixes_are_left_out():
    draw = random.Random(3)
    for alphabet in (b"ab", b"a", b"ba\x00\xff", bytes(range(97, 123))):
        strings = [bytes(draw.choices(alphabet, k=draw.randrange(1, 60))) for _ in range(20)]
        data, offsets = np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])
        ends = np.repeat(offsets[1:], np.diff(offsets))
        for least in (1, 2, 25, 60):
            order = suffix_array(data, offsets, 100, least)
            suffixes = [data[i:ends[i]].tobytes() for i in order]
            assert sorted(order) == [i for i in range(len(data)) if ends[i] - i >= least] and suffixes == sorted(suffixes)


def test_whole_table(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    got = sorted((tuple(r) for r in jobs.repeated_text_report(spark, f"{data_root}/sf0.001").collect()), key=repr)
    assert got == expected(rows) and any(r[2] for r in got)


@pytest.mark.parametrize("gram_rows", [20_000, 3])
def test_short_strings_ties_and_odd_texts(spark, odd_documents, no_documents, monkeypatch, gram_rows):
    monkeypatch.setattr(substring_dedup, "GRAM_ROWS", gram_rows)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 500)
    draw = random.Random(2)
    parts = ["".join(draw.choices("abcé ", k=50)) for _ in range(8)]
    made = spark.createDataFrame([(100 + i, "".join(draw.choices(parts, k=6))) for i in range(40)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").union(made)
    rows = documents.collect()
    for length in (7, 40, 200):
        assert found(remove_repeats(documents, length)) == expected(rows, length)
    assert remove_repeats(no_documents).count() == 0
