"""Package names, archives, members, survivors, manifests and rejects on made-up packages."""

import hashlib

from pyspark.sql import functions as F

from codebook.operators import audit
from codebook.operators.delivery import Delivery, parse_package_names
from codebook.sources.archive import expand_archives, explode_archives
from tests.builders import NO_RECORD_XSD, V016_DOC, V016_XSD, dbf, listing, schemas, zip_bytes

DRG = dbf([("CODE", "C", 4, 0)], [[b"A1"], [b"B2"]], deleted={1})


def delivery(spark):
    package = zip_bytes([
        ("2025/V0160125.xml", V016_DOC),
        ("old/v0160125.xml", V016_DOC.replace(b"PACKET", b"book")),
        ("docs/", b""),
        ("readme.txt", b"made up"),
        ("V016.xml", V016_DOC),
        ("U0125.dbf", DRG),
        ("DRG0125.DBF", DRG),
        ("bad0125.dbf", DRG),
        ("q0150125.xml", b"<packet/>"),
    ], corrupt={"bad0125.dbf"})
    files = listing(spark, [
        ("/in/a/NSI01251.zip", package),
        ("/in/b/nsi012501.ZIP", package),
        ("/in/c/NSI0125.zip", package),
        ("/in/d/NSI01252.zip", b"<html>made-up error page</html>"),
        ("/in/e/NSI01253.zip", b""),
    ])
    xsd = schemas(spark, [("v016.xsd", V016_XSD), ("n013.xsd", NO_RECORD_XSD)])
    return Delivery(files, xsd)


def test_package_names(spark):
    names = ["NSI01251.zip", "NSI1224012.zip", "NSI0125.zip", "NSI01251234.zip", "nsi01251.ZIP", "NSI_0125_1.zip"]
    df = parse_package_names(spark.createDataFrame([(f"/x/{n}",) for n in names], "path string"))
    got = {r.package_name: (r.valid, r.nsi_ot_per, r.nsi_number) for r in df.collect()}
    assert got == {"NSI01251.zip": (True, "0125", "1"), "NSI1224012.zip": (True, "1224", "012"),
                   "NSI0125.zip": (False, None, None), "NSI01251234.zip": (False, None, None),
                   "nsi01251.ZIP": (True, "0125", "1"), "NSI_0125_1.zip": (False, None, None)}


def test_archive_entries_and_routing(spark):
    d = delivery(spark)
    entries = explode_archives(d.files).filter(F.col("path") == "/in/a/NSI01251.zip").orderBy("entry_index").collect()
    assert [e.member_name for e in entries][:3] == ["2025/V0160125.xml", "old/v0160125.xml", "docs/"]
    bad = [e for e in entries if e.member_name == "bad0125.dbf"][0]
    assert bad.readable is False and bad.size is None
    assert entries[0].modified == "2025-01-02 03:04:06"
    assert {r.path for r in explode_archives(d.files).collect()} == {"/in/a/NSI01251.zip", "/in/b/nsi012501.ZIP",
                                                                      "/in/c/NSI0125.zip"}
    routed = {r.filename: (r.ext, r.basename, r.table) for r in
              d.routed.filter(F.col("path") == "/in/a/NSI01251.zip").collect()}
    assert routed["V016.xml"] == ("xml", "v016", None)
    assert routed["U0125.dbf"] == ("dbf", "u", None)
    assert routed["DRG0125.DBF"] == ("dbf", "drg", "drg")
    assert "readme.txt" not in routed


def test_survivors_manifest_and_rejects(spark):
    d = delivery(spark)
    survivors = {(r.path, r.table): r.entry_index for r in d.survivors.collect()}
    assert survivors[("/in/a/NSI01251.zip", "v016")] == 1
    manifest = audit.build_manifest(d).filter(F.col("path") == "/in/a/NSI01251.zip").collect()
    counts = {r.filename: r.records_read for r in manifest}
    assert counts == {"V0160125.xml": 1, "v0160125.xml": 1, "V016.xml": 1, "U0125.dbf": 1, "DRG0125.DBF": 1,
                      "q0150125.xml": -1}
    rejects = {(r.path, r.entry_index, r.stage, r.reason) for r in audit.collect_rejects(d).collect()}
    assert ("/in/c/NSI0125.zip", None, "package", "bad package name") in rejects
    assert ("/in/d/NSI01252.zip", None, "package", "bad archive") in rejects
    assert ("/in/e/NSI01253.zip", None, "package", "bad archive") in rejects
    a = {(e, reason) for p, e, s, reason in rejects if p == "/in/a/NSI01251.zip"}
    assert a == {(1, "root mismatch"), (4, "bad member name"), (5, "bad member name"), (7, "bad member"),
                 (8, "no schema")}
    unconverted = {r.entry_index: r.reason for r in audit.unconverted_members(d).collect()
                   if r.path == "/in/a/NSI01251.zip"}
    assert unconverted == {0: "superseded", 1: "root mismatch", 4: "bad member name", 5: "bad member name",
                           8: "no schema"}


def test_late_packages_against_brute_force(spark):
    import datetime
    import random

    from codebook.operators.packages import late_packages

    rng = random.Random(7)
    base = datetime.datetime(2025, 1, 1)
    rows = []
    for i in range(60):
        period = f"{rng.randint(1, 4):02d}25"
        # Made-up arrival times: a few days, with repeated instants to exercise ties.
        t = base + datetime.timedelta(days=rng.randint(0, 3), hours=rng.choice([0, 0, 5, 13]))
        rows.append((f"/in/{i}/NSI{period}{rng.randint(1, 3)}.zip", t))
    names = parse_package_names(spark.createDataFrame(rows, "path string, modification_time timestamp"))
    got = {r.path: r.overtaken_by for r in late_packages(names).collect()}

    def key(p):
        mmyy = p.split("NSI")[1][:4]
        return mmyy[2:] + mmyy[:2]

    want = {}
    for p, t in rows:
        n = sum(1 for q, u in rows if key(q) > key(p) and u < t)
        if n:
            want[p] = n
    assert got == want and want


def test_read_files_from_a_folder(spark):
    import os
    import tempfile

    from codebook.sources.files import read_files

    folder = tempfile.mkdtemp(prefix="codebook-files-")
    os.makedirs(os.path.join(folder, "sub"))
    package = zip_bytes([("V0160125.xml", V016_DOC)])
    for name in ("NSI01251.zip", os.path.join("sub", "NSI02251.zip")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(package)
    files = read_files(spark, folder)
    assert files.columns == ["path", "modification_time", "length", "content"]
    xsd = schemas(spark, [("v016.xsd", V016_XSD)])
    manifest = audit.build_manifest(Delivery(files, xsd)).collect()
    assert sorted((r.package_name, r.nsi_ot_per, r.records_read) for r in manifest) == [
        ("NSI01251.zip", "0125", 1), ("NSI02251.zip", "0225", 1)]


def test_size_and_digest_of_members_beyond_one_cell(spark):
    packages = listing(spark, [("/in/NSI01251.zip", zip_bytes([("a.xml", b"12345678"), ("b.xml", b"123")]))])
    rows = expand_archives(packages, max_member_bytes=4).orderBy("entry_index").collect()
    assert [(r.size, r.readable, r.content and bytes(r.content)) for r in rows] == [(8, True, None), (3, True, b"123")]
    assert rows[0].sha256 == hashlib.sha256(b"12345678").hexdigest()
