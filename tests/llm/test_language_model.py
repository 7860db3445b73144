import math
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from codebook.llm import jobs, language_model, tables
from codebook.llm.language_model import Classes, backoff, good_turing, pair_chances, score

LOWER = {c: c + 32 for c in range(65, 91)}


def tokens(text):
    return [*re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


def base_scores(rows):
    """Add-one scores of (doc_id, text, training) rows, worked out token by token."""
    counts = Counter(t for _, text, train in rows if train for t in tokens(text))
    total, scale = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    return sorted(((i, len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                    round(sum(math.log10(counts[w] + 1) - scale for w in tokens(t)), 4)) for i, t, _ in rows), key=repr)


def test_whole_table_beats_single_words_on_held_out_texts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    got = jobs.text_likelihoods(spark, f"{data_root}/sf0.01").collect()
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got), key=repr) == base_scores(
        [(i, t, not held[i]) for i, t in rows])
    assert all(r.held_out == held[r.doc_id] for r in got)
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


def backoff_scores(rows):
    """Scores of (doc_id, text, training) rows, worked out token by token; every word seen in training counts by itself."""
    words = Counter(t for _, text, train in rows if train for t in tokens(text))
    total, distinct = sum(words.values()), len(words)
    single = {**{w: (words[w] + 1) / (total + distinct + 1) for w in words}, "<unseen>": 1 / (total + distinct + 1)}

    def chain(text):
        classes = [t if t in words else "<unseen>" for t in tokens(text)]
        return zip(["<start>", *classes], classes)

    pairs = Counter(pair for _, text, train in rows if train for pair in chain(text))
    discount = good_turing(np.array([sum(n == r for n in pairs.values()) for r in range(1, 7)]))
    kept = {pair: n * (discount[n] if n <= 5 else 1) for pair, n in pairs.items()}

    def chance(history, word):
        after = {w: n for (h, w), n in kept.items() if h == history}
        free = 1 - sum(single[w] for w in after)
        if free <= 1e-9:
            return after[word] / sum(after.values())
        size = sum(n for (h, _), n in pairs.items() if h == history) + 1
        return after[word] / size if word in after else (1 - sum(after.values()) / size) / free * single[word]

    known = {pair: chance(*pair) for _, text, _ in rows for pair in set(chain(text))}
    return sorted((str(i), len(tokens(text)), round(sum(math.log10(known[pair]) for pair in chain(text)), 4)) for i, text, _ in rows)


@pytest.mark.parametrize(("classes", "share"), [(0, 2.0 ** -20), (2, 2.0 ** -20), (20, 2.0 ** -20), (1000, 2.0 ** -20), (1000, 0.01), (1000, 2.0)])
def test_scores_equal_those_worked_out_token_by_token(odd_documents, monkeypatch, classes, share):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
    documents = odd_documents.selectExpr("doc_id", "text", "coalesce(doc_id % 3 > 0, false) as training")
    got = sorted((str(r.doc_id), r.n_tokens, round(r.score, 4)) for r in score(documents, classes).collect())
    for mine, theirs in zip(got, backoff_scores([tuple(r) for r in documents.collect()]), strict=True):
        assert mine[:2] == theirs[:2] and mine[2] == pytest.approx(theirs[2], abs=2e-4)


def test_pairs_with_rare_words_take_no_more_disk_than_their_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "new_work_dir", lambda _, name: str(tmp_path / name))
    monkeypatch.setattr(tables, "new_work_dir", lambda _, name: str(tmp_path / name))
    # Texts made up for the test, of words that are mostly rare.
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{w}" for w in draw.zipf(1.3, 1000) % 10 ** 6) for _ in range(400)]
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "doc_id % 7 > 0 as training")
    assert score(documents, 10).count() == len(texts)
    written = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert written < sum(map(len, texts))


def test_words_frequent_only_outside_training_have_a_class(spark):
    rows = spark.createDataFrame([("a b c", True), ("a d", True), ("new new new new", False)], "text string, training boolean")
    classes = language_model.word_classes(language_model.count_words(rows), 1)
    assert (classes.counts.tolist(), classes.tokens, classes.distinct) == ([0], 7, 5)


@pytest.mark.parametrize("classes", [3, 1000])
def test_odd_texts(odd_documents, no_documents, classes):
    documents = odd_documents.selectExpr("doc_id", "text", "doc_id % 3 > 0 as training")
    got = score(documents, classes).collect()
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got), key=repr) == base_scores(
        [(r.doc_id, r.text, r.training) for r in documents.collect()])
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert score(no_documents.selectExpr("doc_id", "text", "true as training")).count() == 0
    untrained = score(documents.selectExpr("doc_id", "text", "false as training")).collect()
    assert all(r.n_known == 0 and r.score == 0 for r in untrained)


def test_every_history_sums_to_one(spark):
    draw = np.random.default_rng(6)
    counts = draw.integers(1, 50, 12)
    classes = Classes(np.arange(12, dtype=np.uint64), counts, int(counts.sum()) + 30, 20)
    table = {(h, w): int(n) for h in range(13) for w in range(13) if (n := draw.integers(0, 9)) and (h != 4 or w < 2)}
    table |= {(5, w): 3 for w in range(13)}
    model = backoff(spark.createDataFrame([(*k, n) for k, n in table.items()], "history long, word long, n long"), classes)
    word = np.arange(13)
    assert classes.chances().sum() == pytest.approx(1)
    for history in range(14):
        n = np.array([table.get((history, w), 0) for w in word])
        assert pair_chances(np.full(13, history), word, n, model, classes.chances()).sum() == pytest.approx(1)


def test_discounts_lie_between_zero_and_one():
    assert good_turing(np.array([1000, 400, 220, 150, 110, 90]))[1] == pytest.approx((0.8 - 0.54) / 0.46)
    for counts in ([0] * 6, [5, 0, 0, 0, 0, 9], [1, 2, 3, 4, 5, 6]):
        assert ((good_turing(np.array(counts))[1:] > 0) & (good_turing(np.array(counts))[1:] < 1)).all()
    assert language_model.DISCOUNTED == 5
