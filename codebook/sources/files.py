"""File listings: package files, staged members and exports as (path, time, length, bytes) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codebook.functions.names import file_name

LISTING_COLUMNS = ["path", "modification_time", "length", "content"]
# Schema of Spark's binaryFile source (a streaming read must name it).
BINARY_FILE_DDL = "path string, modificationTime timestamp, length long, content binary"


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read files by path with their binary content.

    ``location`` is either a folder (or glob) of files, read with Spark's
    ``binaryFile`` source recursively, or a Parquet table that already has the
    binaryFile layout (path, modification_time, length, content).
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location).select(*LISTING_COLUMNS)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    return files.withColumnRenamed("modificationTime", "modification_time").select(*LISTING_COLUMNS)


def scan_packages(files: DataFrame) -> DataFrame:
    """Every delivered package file with its name, time and size; nothing is filtered."""
    return files.select(
        "path",
        file_name(F.col("path")).alias("package_name"),
        "modification_time",
        "length",
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread rows over the cluster's shuffle width before CPU-heavy per-file decoding.

    One package or staging file holds many members; without this, one task
    would decode them all.  An explicit partition count keeps AQE from
    coalescing small-but-expensive rows back into one task.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
