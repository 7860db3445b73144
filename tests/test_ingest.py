"""Package ingest: latest package per load key wins, reruns change nothing, order does not matter."""

import datetime
import decimal
import io
import tempfile
import zipfile

import pytest

from codebook.operators.delivery import Delivery
from codebook.plans.ingest import ingest_packages
from tests.builders import V016_DOC, V016_XSD, dbf, schemas, zip_bytes

TMU = [("CODE_LPU", "C", 6, 0), ("VID_MP", "N", 2, 0), ("TARIF", "N", 10, 2)]
LOAD = datetime.datetime(2025, 3, 1)


def files(spark, which):
    # Made-up packages: two deliveries of key (0125, 1), the second one later and with other tariffs.
    first = zip_bytes([("TMU0125.dbf", dbf(TMU, [[b"500100", b"1", b"10.00"], [b"500101", b"2", b"20.00"]])),
                       ("V0160125.xml", V016_DOC)])
    second = zip_bytes([("tmu0125.dbf", dbf(TMU, [[b"500100", b"1", b"11.00"]]))])
    rows = {"a": ("/in/a/NSI01251.zip", datetime.datetime(2025, 1, 5), first),
            "b": ("/in/b/NSI01251.zip", datetime.datetime(2025, 1, 9), second)}
    return spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, t, c in (rows[w] for w in which)],
                                 "path string, modification_time timestamp, length long, content binary")


def target(spark):
    row = ("400000", 1, 1, None, 5, "1.1", decimal.Decimal("1.00"), None, "24", "12", "1", "1224", "1", LOAD)
    stale = ("499999", 1, 1, None, 5, "1.1", decimal.Decimal("2.00"), None, "25", "01", "1", "0125", "1", LOAD)
    return spark.createDataFrame([row, stale], "code_lpu string, vid_mp int, usl_ok int, vozr string, profil int, "
                                               "code_usl string, tarif decimal(10,2), tarif_d decimal(10,2), "
                                               "ot_per_y string, ot_per_m string, ot_per_n string, nsi_ot_per string, "
                                               "nsi_number string, loaded_at timestamp")


def run(spark, root, which):
    xsd = schemas(spark, [("v016.xsd", V016_XSD)])
    return ingest_packages(Delivery(files(spark, which), xsd), root, target(spark), LOAD).collect()


def test_packages_of_one_load_key_have_files_of_their_own(spark):
    root = tempfile.mkdtemp(prefix="codebook-ingest-")
    run(spark, root, "ab")

    def texts(kind):
        rows = spark.read.text(f"{root}/{kind}", wholetext=True).collect()
        return sorted((r.file_key.split("/", 1)[1], r.value) for r in rows)

    names, csv = zip(*texts("csv"))
    assert names == ("csv/tmu.csv", "csv/tmu.csv", "csv/v016.csv")
    assert [text.count("CODE_LPU") for text in csv[:2]] == [1, 1] and sorted(len(text.splitlines()) for text in csv[:2]) == [2, 3]
    assert [text.count("columns") for _, text in texts("json")] == [1, 1]
    bundles = {r.path: zipfile.ZipFile(io.BytesIO(r.archive)) for r in spark.read.parquet(f"{root}/bundles").collect()}
    first = bundles["/in/a/NSI01251.zip"]
    assert first.namelist() == ["csv/tmu.csv", "csv/v016.csv", "json/tmu.json", "xsd/v016.xsd", "source/NSI01251.zip"]
    assert first.read("csv/tmu.csv").decode() in csv and first.read("xsd/v016.xsd").decode() == V016_XSD
    assert first.read("source/NSI01251.zip") == bytes(files(spark, "a").first().content)
    manifests = [text.splitlines() for _, text in texts("manifest_csv")]
    assert sorted(map(len, manifests)) == [2, 3] and all("sha256" in lines[0] for lines in manifests)
