import random
import re
import string
from collections import Counter

import pyarrow as pa

from codebook.llm import collocations, jobs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_collocations(rows, min_count, top=2000):
    """The same phrases by counting all runs of words in plain Python."""
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                found.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    often = {p: a for p, a in found.items() if len(p) > 2 and a >= min_count}
    inside = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= found[(p[0], *p[i:j])]}
    out = []
    for lang in total:
        scored = []
        for phrase, a in often.items():
            if phrase[0] == lang and phrase not in inside:
                cuts = [(1000 * a * total[lang] // (found[phrase[:k]] * found[(lang, *phrase[k:])]), k) for k in range(2, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase[1:]).encode(), found[phrase[:k]], found[(lang, *phrase[k:])]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_of_a_whole_table(spark, data_root):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    got = sorted(tuple(r) for r in jobs.frequent_collocations(spark, f"{data_root}/sf0.01").collect())
    assert got == plain_collocations(rows, 100)
    assert len(got) > 50


def test_small_counts_ties_and_odd_texts(spark, odd_documents, no_documents):
    draw = random.Random(6)
    words = ["New", "york", "city", "tab\there", "a", "É", "of,", "end.\n", "the", "  "]
    rows = [(draw.choice(["en", None, "und", "x"]), " ".join(draw.choice(words) for _ in range(draw.randint(0, 30)))) for _ in range(300)]
    rows += [(None, r.text) for r in odd_documents.collect()]
    documents = spark.createDataFrame([(*r, 1, "p") for r in rows], "lang string, text string, size int, phrase string").repartition(4)
    for top in (2000, 7):
        got = sorted(tuple(r) for r in collocations.collocations(documents, min_count=4, top=top).collect())
        assert got == plain_collocations(rows, 4, top)
    assert collocations.collocations(no_documents.withColumnRenamed("lines", "lang")).count() == 0


def test_phrases_that_collide_in_one_fingerprint_stay_apart(monkeypatch):
    rows = [("en", "one two three. one two four. five six seven")] * 3
    batch = pa.RecordBatch.from_pydict({"text": [t for _, t in rows], "lang": ["en"] * 3})
    monkeypatch.setattr(collocations, "mix", lambda values: values * collocations.np.uint64(0))  # the first is now the same for all
    every = collocations.np.full(8, 255, collocations.np.uint8)
    (counted,) = collocations._tally(range(2, 3), lambda: [every] * 3)(iter([batch]))
    found = Counter()
    for row in counted.to_pylist():
        found[row["check"]] += row["count"]
    assert sorted(found.values()) == [3, 3, 3, 3, 6]
