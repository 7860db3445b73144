import re

import numpy as np

from codebook.llm import jobs, quality, trees


def plain_counts(text):
    """The counts of one text, worked out word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)} if len(words) < 4000 else None
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup,
            len(words) if again is None else len(again))


def test_counts_and_verdicts_of_a_whole_table(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()}
    got = {r.doc_id: r for r in jobs.quality_verdicts(spark, f"{data_root}/sf0.01").collect()}
    assert len(got) == len(documents)
    for doc_id, text in documents:
        row = got[doc_id]
        if row.n_words < 4000:
            assert tuple(row)[1:6] == plain_counts(text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)
    kept = [got[i].kept for i, good in labels.items() if good]
    dropped = [not got[i].kept for i, good in labels.items() if not good]
    assert np.mean(kept) > 0.9 and np.mean(dropped) > 0.8


def test_odd_texts(spark, odd_documents, no_documents):
    model = quality.fit_quality(odd_documents, spark.createDataFrame([], "doc_id long, quality int"))
    judged = quality.judge(odd_documents, model)
    assert judged.columns == [*odd_documents.columns, "quality"]
    for row in judged.collect():
        assert tuple(row.quality)[:5] == plain_counts(row.text)
        assert row.quality.kept != row.quality.base_failed
    assert quality.judge(no_documents, model).count() == 0


def test_constraints_and_accuracy_of_trees():
    draw = np.random.default_rng(2)
    rows = draw.random((4000, 4))
    labels = (rows[:, 0] + 0.5 * np.sin(6 * rows[:, 1]) + 0.2 * draw.standard_normal(4000) > 0.7).astype(int)
    free, bound = trees.fit(rows[:3000], labels[:3000]), trees.fit(rows[:3000], labels[:3000], {0: 1, 1: -1})
    assert np.mean((free.probabilities(rows[3000:]) > 0.5) == labels[3000:]) > 0.85
    for feature, sign in ((0, 1), (1, -1)):
        low, high = rows[3000:].copy(), rows[3000:].copy()
        low[:, feature], high[:, feature] = np.sort(draw.random((2, 1000)), axis=0)
        assert (sign * (bound.scores(high) - bound.scores(low)) >= -1e-12).all()
