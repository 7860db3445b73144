"""Streams of package arrival notices (event_id, event_time, path, size_bytes, status, note).

Notices may arrive late and out of order and must still count, so there is no
watermark; state is kept per (day, status, path) or per path, which is
bounded by the number of package files.  Each micro-batch's updated state
rows are written to a partition named by the batch id, which makes a replayed
batch overwrite itself; the final view reads the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codebook.session import is_file

NOTICE_SCHEMA = ("event_id long, event_time timestamp, path string, size_bytes long, status string, note string")


def stream_location(reader, source: str):
    """A folder of Parquet files, or one Parquet file read from its folder through a name filter.

    Files are taken however old they are: a delivery may arrive long after newer ones.
    """
    reader = reader.option("maxFileAge", "36500d")
    if is_file(SparkSession.getActiveSession(), source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name), folder
    return reader, source


def read_notices(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Notices as a stream from a folder of Parquet files (or one Parquet file)."""
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader, location = stream_location(reader, source)
    return reader.parquet(location)


def utc_day(ts):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _run_upserts(stream: DataFrame, state_dir: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")

    query = (stream.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _latest(spark: SparkSession, state_dir: str, keys: list[str]) -> DataFrame:
    rows = spark.read.parquet(state_dir)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


def package_arrivals(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Notices per UTC day and status: rows, distinct package files and bytes, updated as late rows arrive."""
    notices = read_notices(spark, source, max_files_per_trigger)
    per_path = notices.groupBy(utc_day(F.col("event_time")).alias("day"), "status", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("bytes"))
    _run_upserts(per_path, f"{work_dir}/state", f"{work_dir}/checkpoint")
    latest = _latest(spark, f"{work_dir}/state", ["day", "status", "path"])
    return latest.groupBy("day", "status").agg(
        F.sum("n").cast("long").alias("notices"), F.count(F.lit(1)).alias("packages"),
        F.sum("bytes").cast("long").alias("bytes"))


def first_notices(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The earliest notice of each package file (event_time, then event_id), whatever the arrival order."""
    notices = read_notices(spark, source, max_files_per_trigger)
    first = notices.groupBy("path").agg(F.min(F.struct("event_time", "event_id", "status")).alias("first"))
    _run_upserts(first, f"{work_dir}/state", f"{work_dir}/checkpoint")
    latest = _latest(spark, f"{work_dir}/state", ["path"])
    return latest.select("path", F.col("first.event_id").alias("event_id"),
                         F.col("first.event_time").alias("event_time"), F.col("first.status").alias("status"))


def size_mismatches(spark: SparkSession, source: str, files: DataFrame, work_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Notices whose reported size differs from the length of the package file they name.

    A stream-static join on path: the file listing (path, length) is the
    static side; matches are appended to a Parquet sink exactly once.
    """
    notices = read_notices(spark, source, max_files_per_trigger).filter(F.col("size_bytes").isNotNull())
    listing = files.select("path", "length")
    joined = notices.join(listing, "path").filter(F.col("size_bytes") != F.col("length")).select(
        "event_id", "path", "size_bytes", "length")
    query = (joined.writeStream.format("parquet").option("path", f"{work_dir}/out")
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("event_id long, path string, size_bytes long, length long").parquet(f"{work_dir}/out")


# Reference SQL (DuckDB dialect) stating the final result of each notice stream.

ARRIVALS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, status, count(*) AS notices,
       count(DISTINCT path) AS packages, sum(size_bytes) AS bytes
FROM delivery_log GROUP BY 1, 2
"""

FIRST_NOTICES_SQL = """
SELECT path, arg_min(event_id, (event_time, event_id)) AS event_id, min(event_time) AS event_time,
       arg_min(status, (event_time, event_id)) AS status
FROM delivery_log GROUP BY path
"""

SIZE_MISMATCH_SQL = """
SELECT d.event_id, d.path, d.size_bytes, f.length
FROM delivery_log d JOIN nsi_packages f ON f.path = d.path
WHERE d.size_bytes IS NOT NULL AND d.size_bytes <> f.length
"""
