import corpus_pipeline


def test_different_texts_stay_whatever_their_ids(spark):
    one, two, three, four = (" ".join(f"{word}{i}" for i in range(60)) for word in ("red", "green", "blue", "grey"))
    rows = [(None, one), (None, two), (None, two), (1, three), (2, three), (2, four), (None, four)]  # made up for the test
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(None, one), (None, two), (1, three), (2, four)], key=repr)
NAMES = ["id", "key", "first", "first_key", "text_key", "quality", "lines", "row", "others", "hash", "name", "found_row", "text key"]


def clashing(spark, rows):
    """Documents whose other columns have names that operators use themselves; each holds the name and the row's number."""
    data = [(*[f"{name} {i}" for name in NAMES[:6]], doc_id, *[f"{name} {i}" for name in NAMES[6:]], text) for i, (doc_id, text) in enumerate(rows)]
    columns = [*(f"`{n}` string" for n in NAMES[:6]), "doc_id long", *(f"`{n}` string" for n in NAMES[6:]), "text string"]
    return spark.createDataFrame(data, ", ".join(columns))


def test_stages_leave_other_columns_as_they_are(spark, data_root):
    words = "Each of these sentences says something else about the weather of week number".split()
    rows = [(i, " ".join(words[i % 7:] + [str(i * 7919 + k) for k in range(12)]) + ".\nA line that quite a few of the documents share.") for i in range(30)]
    rows += [(None, "One more text that has no id at all but says enough to be kept by every rule there is."), (3, None), (4, ""), (5, "x"),
             (90, " ".join(f"word{i}" for i in range(150_000)))]  # over a MiB
    docs = clashing(spark, rows)
    folder = f"{data_root}/sf0.01"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            kept = stage(spark, given, folder)
            assert kept.columns == docs.columns, name
            got = [r.asDict() for r in kept.collect()]
            assert bool(got) == (given is docs), name
            for row in got:
                numbers = {row[n].removeprefix(n + " ") for n in NAMES}
                assert len(numbers) == 1 and rows[int(numbers.pop())][0] == row["doc_id"], name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {i for i, _ in rows}


def test_the_whole_pipeline(spark, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").count()
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.01")
    assert 0 < packed.select("doc_id").distinct().count() < source
    fullest = packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0]
    assert fullest <= 2048
