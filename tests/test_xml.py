"""XML records, flattening, root checks and the audit count on hand-written documents."""

from pyspark.sql import functions as F

from codebook.operators import xml_tables
from codebook.sources.xml_members import parse_xml
from tests.builders import NAMESPACED_DOC, NO_RECORD_XSD, V016_DOC, V016_XSD, listing, schemas


def staged(spark, docs):
    files = listing(spark, docs)
    xsd = schemas(spark, [("v016.xsd", V016_XSD), ("n013.xsd", NO_RECORD_XSD)])
    return xml_tables.staged_xml(files, xsd)


def test_worked_example_flattens_breadth_first(spark):
    xml = staged(spark, [("/s/v0160125.xml", V016_DOC)])
    got = {(r.record_index, r.column): r.value for r in xml_tables.flatten_records(xml).collect()}
    assert got == {
        (0, "iddt"): "007", (0, "dtname"): "Alpha", (0, "datebeg"): "01.01.2025", (0, "dateend"): "",
        (0, "dtrule-rule"): "a",
        (1, "iddt"): "8", (1, "dtname"): "Beta", (1, "datebeg"): "01.02.2025", (1, "dateend"): "",
        (1, "dtrule-rule"): "",
    }
    specs = xml_tables.schema_specs_of(xml).collect()
    assert specs[0].columns == ["iddt", "dtname", "datebeg", "dateend", "dtrule-rule"]


def test_missing_fields_report_first_row_and_step(spark):
    xml = staged(spark, [("/s/v0160125.xml", V016_DOC)])
    got = {(r.column, r.first_row, r.step) for r in xml_tables.missing_field_report(xml).collect()}
    assert got == {("dateend", 1, "dateend"), ("dtrule-rule", 1, "dtrule")}


def test_audit_count_is_exact_case(spark):
    xml = staged(spark, [("/s/v0160125.xml", V016_DOC)]).withColumn("schema", F.lit("v016.xsd"))
    counted = parse_xml(xml, mode="count").collect()
    assert [r.n_exact for r in counted] == [1]
    status = parse_xml(xml, mode="status").collect()[0]
    assert status.status is None and status.n_records == 2


def test_repeated_leaf_child_rows(spark):
    xml = staged(spark, [("/s/v0160125.xml", V016_DOC)])
    rows = xml_tables.child_table(xml, "v016.xsd", "dtrule-rule", "iddt").collect()
    assert sorted((r["record_index"], r["key"], r["index"], r["values"][0]) for r in rows) == [(0, "007", 0, "a"), (0, "007", 1, "b")]


def test_namespaces_cp1251_nbsp_and_cdata(spark):
    xml = staged(spark, [("/s/V0160125.XML", NAMESPACED_DOC)])
    records = xml_tables.xml_records(xml).collect()
    assert [(r.record_index, r.tag) for r in records] == [(0, "p:zap")]
    values = {r.column: r.value for r in xml_tables.flatten_records(xml).collect()}
    assert values["iddt"] == "1" and values["dtname"] == "Имя"
    counted = parse_xml(xml.withColumn("schema", F.lit("v016.xsd")), mode="count").collect()
    assert counted[0].n_exact == 0


def test_truncated_wrong_root_and_bad_schema(spark):
    docs = [("/s/v0160101.xml", V016_DOC[:-12]),
            ("/s/v0160201.xml", V016_DOC.replace(b"PACKET", b"book")),
            ("/s/n0130101.xml", b"<packet><zap><ID>1</ID></zap></packet>")]
    xml = staged(spark, docs)
    checks = {r.path: (r.accepted, r.reason) for r in xml_tables.check_xml_root(xml).collect()}
    assert checks == {"/s/v0160101.xml": (False, "parse error"), "/s/v0160201.xml": (False, "root mismatch"),
                      "/s/n0130101.xml": (False, "bad schema")}
    records = xml_tables.xml_records(xml).collect()
    assert {r.path for r in records} == {"/s/v0160201.xml"}
    assert xml_tables.flatten_records(xml).count() == 0


def test_no_schema_files_are_not_checked(spark):
    xml = staged(spark, [("/s/q0150101.xml", b"<packet/>")])
    assert xml_tables.check_xml_root(xml).count() == 0


def test_content_that_no_column_takes():
    from codebook.sources._loss_task import lost_pieces, outermost_records

    # A made-up record with attributes, a repeated field, a new field, text after a child, and a record within it.
    document = """<p:packet xmlns:p="urn:x" note="outside">text outside
      <zap id="7" xml:lang="ru" blank=" "><IDDT code="1">1</IDDT><iddt>2</iddt>
        <DtRule>own text<RULE>a</RULE>after<!-- no tag -->wards<rule>b</rule></DtRule>
        <NEW><deep>x</deep></NEW><zap><IDDT>inner</IDDT><more>y</more></zap>tail</zap>text outside</p:packet>""".encode()
    columns = {"iddt": ["iddt"], "dtrule-rule": ["dtrule", "rule"]}
    (record,) = outermost_records(document, "zap")
    assert lost_pieces(record, "zap", columns) == {
        ("attribute", "@id"): 1, ("attribute", "@lang"): 1, ("attribute", "iddt@code"): 1, ("known", "iddt"): 1, ("unknown", "dtrule"): 2,
        ("known", "dtrule-rule"): 1, ("unknown", "new-deep"): 1, ("unknown", "more"): 1, ("unknown", ""): 1}


def test_losses_per_member(spark):
    files = staged(spark, [("/s/V0160125.xml", V016_DOC)])
    got = {(r.kind, r.name): r.pieces for r in xml_tables.conversion_losses(files).collect()}
    assert got == {("known", "dtrule-rule"): 1, ("unknown", "extra"): 1}
