"""Records of large tables are moved between tasks no more often than a job needs, and typed by compiled code."""

import datetime
import re
import tempfile

from codebook.operators.delivery import Delivery
from codebook.plans import ingest
from codebook.session import stage
from codebook.sources.dbf import decode_dbf
from tests.builders import V016_DOC, V016_XSD, dbf, schemas, zip_bytes

TMU = [("CODE_LPU", "C", 6, 0), *((name, "N", 10, 2) for name in ("VID_MP", "USL_OK", "PROFIL", "TARIF", "TARIF_D"))]


def delivery(spark, **options):
    content = zip_bytes([("TMU0125.dbf", dbf(TMU, [[b"500100", b"1", b"2", b"3", b"10.00", b"4"]])), ("V0160125.xml", V016_DOC)])
    files = spark.createDataFrame([("/in/NSI01251.zip", datetime.datetime(2025, 1, 5), len(content), bytearray(content))],
                                  "path string, modification_time timestamp, length long, content binary")
    return Delivery(files, schemas(spark, [("v016.xsd", V016_XSD)]), **options)


def shuffles(df) -> int:
    return len(re.findall(r"Exchange (?:hash|range|RoundRobin)", df._jdf.queryExecution().executedPlan().toString()))


def test_a_staged_delivery_is_expanded_once(spark):
    d = delivery(spark, work_dir=tempfile.mkdtemp(prefix="codebook-moves-"))
    ingest.ingest_packages(d, tempfile.mkdtemp(prefix="codebook-moves-"))
    assert {"entries", "outcomes"} <= set(d.cache) and d.entries.count() == 2


def test_typing_of_many_columns_stays_compilable(spark, capsys):
    members = delivery(spark).members.filter("ext = 'dbf'")
    decoded = stage(decode_dbf(members, mode="wide", spread_first=False), tempfile.mkdtemp(prefix="codebook-moves-"))
    fields = decoded.filter("kind = 'file'").first()["fields"]
    types = ["string"] + ["decimal(10,2)"] * 5
    decoded.select(*(ingest._typed_field(i, fields, t).alias(f"c{i}") for i, t in enumerate(types))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets methods of 8000 bytes or more.
    assert sizes and max(sizes) < 8000
