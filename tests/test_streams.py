"""Notice streams fed in several micro-batches end equal to a batch computation over all rows."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from codebook.streaming import packages
from codebook.streaming.notices import first_notices, package_arrivals, size_mismatches, utc_day

SCHEMA = "event_id long, event_time timestamp, path string, size_bytes long, status string, note string"


def notices(spark):
    t = datetime.datetime(2025, 1, 1, 23, 30)
    # Made-up notices: repeats, a late notice arriving in a later file, and null sizes.
    rows = [(1, t, "/a.zip", 10, "received", None), (2, t + datetime.timedelta(hours=1), "/a.zip", 10, "retry", None),
            (3, t + datetime.timedelta(minutes=5), "/b.zip", None, "received", None),
            (4, t - datetime.timedelta(days=2), "/a.zip", 12, "received", "late"),
            (5, t + datetime.timedelta(minutes=10), "/b.zip", 7, "received", None),
            (6, t - datetime.timedelta(days=2), "/a.zip", 12, "received", "late again")]
    return spark.createDataFrame(rows, SCHEMA)


def split_source(spark, df):
    folder = tempfile.mkdtemp(prefix="codebook-notices-")
    for i, part in enumerate([[1, 2], [3], [4, 5, 6]]):
        df.filter(F.col("event_id").isin(part)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")
    return folder


def test_streams_match_batch(spark):
    df = notices(spark)
    src = split_source(spark, df)
    arrivals = package_arrivals(spark, f"{src}/*", tempfile.mkdtemp(), max_files_per_trigger=1)
    want = df.groupBy(utc_day(F.col("event_time")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("notices"), F.count_distinct("path").alias("packages"),
        F.sum("size_bytes").alias("bytes"))
    assert sorted(arrivals.collect()) == sorted(want.collect())
    first = {r.path: (r.event_id, r.status) for r in first_notices(spark, f"{src}/*", tempfile.mkdtemp(),
                                                                     max_files_per_trigger=1).collect()}
    assert first == {"/a.zip": (4, "received"), "/b.zip": (3, "received")}
    files = spark.createDataFrame([("/a.zip", 10), ("/b.zip", 8)], "path string, length long")
    mismatched = sorted(r.event_id for r in size_mismatches(spark, f"{src}/*", files, tempfile.mkdtemp(),
                                                            max_files_per_trigger=1).collect())
    assert mismatched == [4, 5, 6]


def listing(spark, *numbers):
    """Made-up package files."""
    return spark.createDataFrame([(f"/in/{i}.zip", datetime.datetime(2025, 1, 1), 1, bytearray(b"x")) for i in numbers], packages.LISTING_SCHEMA)


def test_packages_of_one_file_are_spread_when_they_land(spark):
    root = tempfile.mkdtemp(prefix="codebook-landing-")
    listing(spark, *range(40)).coalesce(1).write.parquet(f"{root}/in")
    packages.land_stream(spark, f"{root}/in", f"{root}/landing", f"{root}/checkpoint")
    assert len([f for f in os.listdir(f"{root}/landing/batch_id=0") if f.endswith(".parquet")]) > 4
    assert spark.read.parquet(f"{root}/landing").select("path").distinct().count() == 40


def test_waiting_batches_are_ingested_together(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(packages, "ingest_packages", lambda delivery, *_: taken.append(sorted(r.path for r in delivery.files.select("path").collect())))
    for batches, want in (([[1, 2], [3]], [["/in/1.zip", "/in/2.zip", "/in/3.zip"]]), ([[1], [2, 1]], [["/in/1.zip"], ["/in/1.zip", "/in/2.zip"]])):
        root = tempfile.mkdtemp(prefix="codebook-landed-")
        for number, batch in enumerate(batches):
            listing(spark, *batch).write.parquet(f"{root}/landing/batch_id={number}")
        assert [packages.ingest_landed(spark, f"{root}/landing", None, f"{root}/target") for _ in range(2)] == [2, 0]
        assert taken == want
        taken.clear()
