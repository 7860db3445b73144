"""Views of packages and code tables that have no test elsewhere, on made-up packages."""

import pytest

from codebook import jobs
from codebook.operators import dbf_tables
from codebook.operators.xml_tables import xsd_column_catalog
from tests.builders import NO_RECORD_XSD, V016_DOC, V016_XSD, dbf, listing, schema_text, schemas, zip_bytes
from tests.test_tariffs import COLUMNS, row

V002_XSD = schema_text(packet={"zap_s": {"IDPR": 1, "PRNAME": 1, "DATEBEG": 1, "DATEEND": 1}})
V002 = "<packet>{}</packet>"
CODE = "<zap><IDPR>{}</IDPR><PRNAME>{}</PRNAME></zap>"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of input tables with two packages of one table, the first of which also holds members that don't convert."""
    folder = str(tmp_path_factory.mktemp("tables"))
    old = V002.format(CODE.format(5, "Old") + CODE.format(6, "Gone")).encode()
    new = V002.format(CODE.format(5, "New") + CODE.format(7, "Unused")).encode()
    drg = dbf([("CODE", "C", 4, 0)], [[b"A1"]])
    listing(spark, [
        ("/in/NSI01251.zip", zip_bytes([("V0020125.xml", old), ("v0020125.xml", old), ("Q0150125.xml", b"<packet/>"), ("N0130125.xml", b"<packet/>"),
                                        ("DRG0125.dbf", drg), ("LPU0125.dbf", b"short"), ("V016.xml", V016_DOC)])),
        ("/in/NSI02251.zip", zip_bytes([("V0020225.xml", new)]))]).write.parquet(f"{folder}/nsi_packages.parquet")
    schemas(spark, [("v002.xsd", V002_XSD), ("v016.xsd", V016_XSD), ("n013.xsd", NO_RECORD_XSD)]).write.parquet(f"{folder}/xsd_schemas.parquet")
    spark.createDataFrame([row("a", "0125", "1"), row("b", "0125", "1"), row("a", "0225", "1")], COLUMNS).write.parquet(f"{folder}/loaded_tariffs.parquet")
    return folder


def test_schemas_and_loadable_tables(spark, tables):
    got = {(r.path[-10:-4], r.entry_index): (r.table, r.schema) for r in jobs.attach_schemas(spark, tables).collect()}
    assert got == {("I01251", 0): ("v002", "v002.xsd"), ("I01251", 1): ("v002", "v002.xsd"), ("I01251", 2): ("q015", None),
                   ("I01251", 3): ("n013", "n013.xsd"), ("I02251", 0): ("v002", "v002.xsd")}
    assert {tuple(r) for r in jobs.loadable_tables(spark, tables).collect()} == {("v002", "xml"), ("drg", "dbf")}


def test_a_dry_run_writes_nothing(spark, tables, monkeypatch):
    monkeypatch.setattr(jobs, "_work_dir", None)
    got = {r.path: (r.accepted, r.members, r.converted, r.rejected) for r in jobs.validate_packages(spark, tables).collect()}
    assert got == {"/in/NSI01251.zip": (True, 7, 2, 4), "/in/NSI02251.zip": (True, 1, 1, 0)}


def test_member_history(spark, tables):
    got = sorted((r.table, r.delivery, r.entry_index, r.records_read, r.survivor) for r in jobs.member_history_by_table(spark, tables).collect())
    assert [g for g in got if g[0] == "v002"] == [("v002", 1, 0, 2, False), ("v002", 1, 1, 2, True), ("v002", 2, 0, 2, True)]


def test_profile_usage(spark, tables):
    got = {r.profil: (r.prname, r.rows, r.providers, r.loads) for r in jobs.profile_code_usage(spark, tables).collect()}
    assert got == {5: ("New", 3, 2, 2), 7: ("Unused", 0, 0, 0)}


def test_schema_columns(spark):
    xsd = V002_XSD.replace('name="IDPR" type="xs:string"', 'name="IDPR" type="xs:integer"')
    got = [tuple(r) for r in xsd_column_catalog(schemas(spark, [("v002.xsd", xsd), ("n013.xsd", NO_RECORD_XSD)])).orderBy("position").collect()]
    assert got == [("v002.xsd", 0, "idpr", "xs:integer", "int"), ("v002.xsd", 1, "prname", "xs:string", "string"),
                   ("v002.xsd", 2, "datebeg", "xs:string", "string"), ("v002.xsd", 3, "dateend", "xs:string", "string")]


def test_undecodable_bytes_are_counted(spark):
    fields = [("NAME", "C", 4, 0), ("N", "N", 4, 0)]
    made_up = dbf(fields, [[b"\x98", b"1"], [b"a\x98", b"\x98"], [b"ok", b"2"]])  # cp1251 has no character 0x98
    files = spark.createDataFrame([("/s/DRG0125.dbf", bytearray(made_up), "drg")], "path string, content binary, table string")
    assert [tuple(r) for r in dbf_tables.replacement_character_report(files).collect()] == [("/s/DRG0125.dbf", "NAME", "cp1251", 2)]


def test_manifest_is_written(spark, tables):
    root = []
    real = jobs._work_dir
    try:
        jobs._work_dir = lambda *args: root.append(real(*args)) or root[-1]
        manifest = jobs.build_manifest(spark, tables)
    finally:
        jobs._work_dir = real
    assert manifest.count() == 8
    folder = next(r for r in root if "manifest" in r)
    files = [r.value.splitlines() for r in spark.read.text(f"{folder}/manifest_csv", wholetext=True).collect()]
    assert sorted(map(len, files)) == [2, 8] and all(lines[0].startswith("path,entry_index,package_name") for lines in files)
