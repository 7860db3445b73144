"""DBF decoding, catalogs, counts, cleaning and typing on made-up dBase files."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from codebook.operators import dbf_tables
from codebook.plans.ingest import TMU_COLUMNS
from codebook.sources.dbf import decode_dbf
from tests.builders import dbf, listing

FIELDS = [("NAME", "C", 10, 0), ("NUM", "N", 6, 2), ("DAY", "D", 8, 0), ("FLAG", "L", 1, 0), ("MEMO", "M", 10, 0)]
# Made-up records: a deleted one, a cp1251 byte with no character (0x98), a line break and double spaces.
RECORDS = [
    [b"Ab\x98c", b"12.50", b"20240131", b"T", b"0000000001"],
    [b"gone", b"1", b"20240101", b"F", b""],
    [b"a\r\nb  c", b"******", b"20240230", b"x", b""],
    [b"Ab\x98c", b"12.50", b"20240131", b"T", b"0000000001"],
]


def staged(spark, files):
    return dbf_tables.staged_dbf(listing(spark, files))


def test_records_catalog_and_counts(spark):
    files = staged(spark, [("/s/DRG0425.dbf", dbf(FIELDS, RECORDS, deleted={1}))])
    values = {(r.record_index, r.field): r.value for r in dbf_tables.dbf_records(files).collect()}
    assert values[(0, "NAME")] == "Ab�c"
    assert values[(0, "NUM")] == "12.50" and values[(0, "MEMO")] is None
    assert values[(1, "NAME")] == "a\r\nb  c"
    assert max(k[0] for k in values) == 2
    catalog = [(r.position, r.name, r.type, r.length, r.decimals) for r in
               dbf_tables.dbf_field_catalog(files).orderBy("position").collect()]
    assert catalog == [(i, *f) for i, f in enumerate(FIELDS)]
    head = decode_dbf(files, mode="header").collect()[0]
    assert head.live_count == 3 and head.status is None


def test_cp866_and_broken_headers(spark):
    files = staged(spark, [
        ("/s/MKB0125.dbf", dbf([("NAME", "C", 4, 0)], [["Тест".encode("cp866")]], code_page=0x26)),
        ("/s/MKB0225.dbf", dbf(FIELDS, RECORDS)[:20]),
        ("/s/MKB0325.dbf", dbf(FIELDS, RECORDS)[:70]),
        ("/s/MKB0425.dbf", dbf(FIELDS, RECORDS, terminator=False)[:-5]),
    ])
    heads = {r.path: (r.status, r.fields is None, r.live_count) for r in decode_dbf(files, mode="header").collect()}
    assert heads["/s/MKB0125.dbf"] == (None, False, 1)
    assert heads["/s/MKB0225.dbf"] == ("parse error", True, -1)
    assert heads["/s/MKB0325.dbf"] == ("parse error", True, -1)
    assert heads["/s/MKB0425.dbf"][0] == "parse error"
    values = [r.value for r in dbf_tables.dbf_records(files.filter(F.col("path") == "/s/MKB0125.dbf")).collect()]
    assert values == ["Тест"]


def test_clean_text_examples(spark):
    df = spark.createDataFrame([("a\r\nb",), ("a \n b",), ("a  b",), ("a\tb",), ("\ta\n",), (None,),
                                ("x  y",), ("p\x1c\x1dq",)], "value string")
    got = [r.value for r in df.select(dbf_tables.clean_expr(F.col("value")).alias("value")).collect()]
    assert got == ["a b", "a b", "a b", "a\tb", "\ta ", None, "x y", "p q"]


def python_clean(value):
    value = re.sub(r"\r\n|\n|\r", " ", value)
    return re.sub(r"\s{2,}", " ", value)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t\r\n \x1cab", max_size=12), min_size=1, max_size=20))
def test_clean_text_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    once = df.select(dbf_tables.clean_expr(F.col("value")).alias("v"))
    got = [r.v for r in once.collect()]
    assert got == [python_clean(t) for t in texts]
    twice = [r.v for r in once.select(dbf_tables.clean_expr(F.col("v")).alias("v")).collect()]
    assert twice == got


def test_violations_and_compact_typing(spark):
    files = staged(spark, [("/s/DRG0425.dbf", dbf(FIELDS, RECORDS, deleted={1}))])
    got = {(r.field, r.violations, r.example) for r in
           dbf_tables.dbf_value_violations(dbf_tables.dbf_records(files)).collect()}
    assert got == {("NUM", 1, "******"), ("DAY", 1, "20240230"), ("FLAG", 1, "x")}
    tmu_fields = [("CODE_LPU", "C", 6, 0), ("VID_MP", "N", 2, 0), ("TARIF", "N", 10, 2)]
    tmu = staged(spark, [("/s/TMU0125.dbf", dbf(tmu_fields, [[b"500100", b"12", b"1234.5"], [b"5001  ", b"**", b""]]))])
    rows = sorted(dbf_tables.cast_by_dbf(tmu, TMU_COLUMNS).collect(), key=lambda r: r.record_index)
    assert (rows[0].code_lpu, rows[0].vid_mp, str(rows[0].tarif), rows[0].tarif_d, rows[0].bad_fields) == \
        ("500100", 12, "1234.50", None, [])
    assert (rows[1].code_lpu, rows[1].vid_mp, rows[1].tarif, rows[1].bad_fields) == ("5001", None, None, ["VID_MP"])


def test_duplicate_records(spark):
    files = staged(spark, [("/s/DRG0425.dbf", dbf(FIELDS, RECORDS, deleted={1}))])
    rows = [(r.record_index, r.first_index) for r in dbf_tables.duplicate_records_within_member(files).collect()]
    assert rows == [(2, 0)]
