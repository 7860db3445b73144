import hashlib
from collections import defaultdict

from codebook.llm import jobs
from codebook.llm.line_dedup import drop_shared_lines

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, min_chars=20, min_documents=3):
    """Line dedup of (doc_id, text) rows, worked out in plain Python."""
    below = -1
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[line.translate(LOWER).strip(BLANKS)].add(below if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines, own = (text or "").split("\n"), below if doc_id is None else doc_id
        kept = []
        for line in lines:
            key = line.translate(LOWER).strip(BLANKS)
            if len(key) < min_chars or len(holders[key]) < min_documents or max(holders[key]) == own:
                kept.append(line)
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_shared_lines_stay_in_the_largest_id_only(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = drop_shared_lines(odd_documents)
    assert found.columns == ["doc_id", "text", "hash", "lines"]
    got = [(r.doc_id, r.lines.n_lines, r.lines.n_dropped, r.text or "") for r in found.collect()]
    assert sorted(got, key=repr) == expected(rows)
    assert sum(r[2] for r in got) == 4


def test_no_documents(no_documents):
    assert drop_shared_lines(no_documents).count() == 0


def test_report_covers_a_whole_table(spark, data_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in expected(rows)]
    got = [tuple(r) for r in jobs.line_dedup_report(spark, f"{data_root}/sf0.01").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(r[2] for r in got) > 0
