import pytest


#: Texts made up for the tests: null, empty, blanks only, odd white space, repeats, and one long text.
ODD_TEXTS = [
    None, "", " \t\n ", "\n\n", "One two three", "é à ñ ß  Ω\n", "日本 語 テキスト", "a" * 5000,
    "word " * 3000, "tab\tseparated\rwords\x0bhere\x0c.", "same line in many documents here\nown text 1",
    "  SAME line in many documents here \nown text 2\n", "same line in many documents here\n\nown text 3",
    "same line in many documents here\nsame line in many documents here\nown text 4", "x\x1cy z\x00w <|endoftext|> 12 % 5",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with repeated rows, repeated ids, a null id and columns whose names operators also use."""
    rows = [(i, t, "en", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[12], (5, "another text for an id seen before", None, None), (None, "a text without an id", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lines string, hash long").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
