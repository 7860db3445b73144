import random

import numpy as np
import xxhash

from codebook.llm import jobs, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes) > 0)


def plain_components(prints, distance=3):
    """Smallest position linked to each fingerprint, by comparing all of them."""
    values, label = np.array(prints, np.uint64), list(range(len(prints)))
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= distance) for v in values]
    for start in range(len(prints)):
        if label[start] != start:
            continue
        todo = [start]
        while todo:
            for other in near[todo.pop()]:
                if label[other] > start:
                    label[other] = start
                    todo.append(other)
    return label


def test_fingerprints_and_groups_of_a_whole_table(spark, data_root):
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect())
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = plain_components(prints)
    got = sorted(tuple(r) for r in jobs.simhash_groups(spark, f"{data_root}/sf0.01").collect())
    assert got == [(i, f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, groups)]


def test_odd_texts(odd_documents, no_documents):
    got = simhash.near_duplicates(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert {r.doc_id: r.component_id for r in got}[3] == 0
    assert simhash.near_duplicates(no_documents).count() == 0


def test_full_buckets_get_longer_keys_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 16)
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1]
    prints = sorted({c ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(6))) & (1 << 64) - 1
                     for c in centres for _ in range(150)} | {draw.getrandbits(64) for _ in range(300)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    want = plain_components(prints)
    groups = {}
    for value, group in zip(signed, want):
        groups.setdefault(group, set()).add(found.get(value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_every_near_pair_agrees_on_a_mask():
    draw = random.Random(3)
    agree = np.full((64, 64), 0.25)
    np.fill_diagonal(agree, 0.5)
    for total in (1_000, 10**7, 10**12):
        masks = simhash.plan_masks(agree, total, 3)
        for _ in range(2000):
            flipped = sum(1 << b for b in draw.sample(range(64), 3))
            assert any(not mask & flipped for mask in masks)
