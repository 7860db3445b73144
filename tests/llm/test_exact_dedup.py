import hashlib
import random
import string

from codebook.llm import exact_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_groups(rows):
    """(doc_id, keep_id, group_size, kept, digest) of every row, by comparing whole texts."""
    texts = [(i, (t or "").translate(LOWER)) for i, t in rows]
    groups = {}
    for i, text in texts:
        groups.setdefault(text, []).append(i)
    out, taken = [], set()
    for i, text in texts:
        ids = [x for x in groups[text] if x is not None]
        keep = max(ids) if ids else None
        kept = i == keep and text not in taken
        if kept:
            taken.add(text)
        out.append((i, keep, len(groups[text]), kept, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def found_groups(documents, block_bytes):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex())
                   for r in exact_dedup.equal_texts(documents, block_bytes).collect()), key=repr)


def test_groups_equal_those_of_whole_texts(spark, odd_documents):
    draw = random.Random(8)
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    # Texts made up of few blocks, so that they share many of them in other places.
    rows += [(1000 + i, "".join(draw.choice(["abcd" * 250, "ABCD" * 250, "efgh" * 250, "é12" * 250, "x"]) for _ in range(draw.randint(0, 6)))) for i in range(600)]
    rows += [(5000 + i, "the same text everywhere") for i in range(300)]
    documents = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id long, text string, place int, name string").repartition(7)
    assert found_groups(documents, 1000) == plain_groups(rows)
    assert found_groups(documents, 4096) == plain_groups(rows)


def test_kept_documents_have_all_their_columns(spark, odd_documents, no_documents):
    kept = exact_dedup.drop_equal_texts(odd_documents)
    assert kept.columns == odd_documents.columns
    expected = [(i, d) for i, _, _, k, d in plain_groups([(r.doc_id, r.text) for r in odd_documents.collect()]) if k]
    got = [(r.doc_id, hashlib.sha256((r.text or "").translate(LOWER).encode()).hexdigest()) for r in kept.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert exact_dedup.equal_texts(no_documents).count() == 0


def test_values_with_one_hash_get_names_of_their_own():
    import pyarrow as pa

    class Task:
        @staticmethod
        def partitionId():
            return 3

    batches = [pa.RecordBatch.from_pydict({"place": [0, 1, 2], "hash": [7, 7, 7], "value": [b"a", b"a", b"b"]}),
               pa.RecordBatch.from_pydict({"place": [3, 4], "hash": [7, 9], "value": [b"b", b"c"]})]
    context, exact_dedup.TaskContext = exact_dedup.TaskContext, type("Context", (), {"get": staticmethod(lambda: Task)})
    try:
        rows = [r for b in exact_dedup._rank(iter(batches)) for r in b.to_pylist()]
    finally:
        exact_dedup.TaskContext = context
    assert [r["rank"] for r in rows if r["edge"] is None] == [0, 0, 1, 1, 2]
    assert {(r["rank"], r["edge"]) for r in rows if r["edge"]} == {(0, b"a"), (1, b"b"), (2, b"c")}
