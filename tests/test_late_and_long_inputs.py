import datetime
import os

import pyarrow as pa
from pyspark.sql import functions as F

from codebook.operators.dbf_tables import typed_dbf_value
from codebook.sources._csv_task import parse_batches
from codebook.sources._xsd_task import describe
from codebook.streaming.packages import LISTING_SCHEMA, land_stream


def test_old_files_in_a_folder_table_are_landed(spark, tmp_path):
    """Made-up package rows in a table stored as a folder; the second file is months older than the first."""
    folder = tmp_path / "packages.parquet"
    now = datetime.datetime(2025, 1, 1)
    spark.createDataFrame([("a.zip", now, 1, b"a")], LISTING_SCHEMA).coalesce(1).write.parquet(str(folder))
    land_stream(spark, str(folder), str(tmp_path / "landed"), str(tmp_path / "state"))
    before = set(folder.glob("part-*"))
    spark.createDataFrame([("b.zip", now, 1, b"b")], LISTING_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
    for part in set(folder.glob("part-*")) - before:
        os.utime(part, (1_600_000_000, 1_600_000_000))
    land_stream(spark, str(folder), str(tmp_path / "landed"), str(tmp_path / "state"))
    assert {r.path for r in spark.read.parquet(str(tmp_path / "landed")).collect()} == {"a.zip", "b.zip"}


def test_long_fields_and_blank_rows_of_csv_files():
    content = b"name\n" + b"x" * 200_000 + b"\n\nlast\n"
    batch = pa.RecordBatch.from_pydict({"path": ["made-up.csv"], "content": [content]})
    rows = [dict(v)["name"] for b in parse_batches([batch]) for v in b.column("values").to_pylist()]
    assert [len(r) for r in rows] == [200_000, 0, 4]


def test_numbers_with_more_decimals_than_declared(spark):
    rows = spark.createDataFrame([("12.5", ("N", 4, 0)), ("1.239", ("N", 10, 2)), ("12.0", ("N", 4, 0)), ("1.23", ("N", 10, 2))],
                                 "value string, meta struct<type:string,length:int,decimals:int>")
    typed, bad = typed_dbf_value(F.col("value"), F.col("meta"), "decimal(10,2)")
    got = [(str(r.typed), r.bad) for r in rows.select(typed.alias("typed"), bad.alias("bad")).collect()]
    assert got == [("None", True), ("None", True), ("12.00", False), ("1.23", False)]


def test_header_element_with_the_name_of_the_record():
    """An invented schema whose header holds an element named like the record."""
    xs = 'xmlns:xs="http://www.w3.org/2001/XMLSchema"'
    text = (f'<xs:schema {xs}><xs:element name="packet"><xs:complexType><xs:sequence><xs:element name="zap" type="xs:string"/>'
            '<xs:element name="zap" maxOccurs="unbounded"><xs:complexType><xs:sequence><xs:element name="CODE" type="xs:string"/>'
            '</xs:sequence></xs:complexType></xs:element></xs:sequence></xs:complexType></xs:element></xs:schema>')
    assert [leaf["column"] for leaf in describe(text)[2]] == ["code"]
