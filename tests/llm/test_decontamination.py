import hashlib
import re

import pytest

from codebook.llm import jobs
from codebook.llm.decontamination import contamination, without_contaminated

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(documents, items, span=10):
    """Hit words and items per document, comparing every window with every item."""
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - span + 1)) if w else ():
            windows.setdefault(tuple(w[i:i + span]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i:i + size])):
                    found |= ids
                    hit.update(range(i, i + size))
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_overlap_of_whole_tables(spark, data_root, tables):
    documents, items = (spark.read.parquet(f"{data_root}/{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    want = [(i, n, h, len(s), hashlib.sha256(",".join(s).encode()).hexdigest(), h > 0) for i, n, h, s in expected(
        documents.select("doc_id", "text").collect(), items.select("item_id", "text").collect())]
    got = [tuple(r) for r in jobs.benchmark_overlap(spark, f"{data_root}/{tables}").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[-1] for r in got)


def test_short_items_ties_and_odd_texts(spark, odd_documents, no_documents):
    passage = "one two three four five six seven eight nine ten eleven"  # made up for the test
    items = spark.createDataFrame(
        [(1, "Three!"), (2, "word word word"), (3, None), (4, ""), (5, "word " * 12), (6, passage), (6, passage), (7, "é à")],
        "item_id long, text string")
    extra = spark.createDataFrame(
        [(50, "start " + passage + " end"), (51, passage[:43]), (52, passage.replace(" ", "-") + passage), (53, passage[4:])],
        "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").union(extra)
    found = contamination(documents, items)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr)
    assert got == expected(documents.collect(), items.collect())
    clean = without_contaminated(documents, items)
    assert sorted((r.doc_id or -1 for r in clean.collect())) == sorted(i or -1 for i, _, hit, _ in got if not hit)
    assert contamination(no_documents, items).count() == 0
    assert not contamination(documents, items.limit(0)).where("n_hit > 0").count()
