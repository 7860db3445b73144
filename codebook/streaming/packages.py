"""Continuous package ingest: package files as a stream, each micro-batch ingested like a batch run.

Two stages, each restartable:

1. Landing: a file stream (checkpointed) writes every micro-batch's files to
   ``landing/batch_id=N``.  The file source's checkpoint records processed
   files, so a file is never taken twice; a replayed batch overwrites its own
   folder.
2. Ingest: the landed batches that wait are ingested together by the batch
   ingest, whose loads take effect in one step at its end; a marker per batch is
   written after that.  A stop at any point re-runs at most these unfinished
   batches.  Until then the tables are as they were, so no key ever has the rows
   of two packages or none.  Because the latest package per key wins by
   modification time, the final tables equal a batch ingest over all arrived files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from codebook.operators.delivery import Delivery
from codebook.plans.ingest import ingest_packages
from codebook.sources.files import BINARY_FILE_DDL, spread
from codebook.streaming.notices import stream_location

LISTING_SCHEMA = "path string, modification_time timestamp, length long, content binary"


def read_package_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Package files as a stream: a folder of package files (binaryFile) or of listing tables (parquet)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "binaryFile":
        # By default the source skips files a week older than the latest; late packages must not be lost.
        files = reader.option("maxFileAge", "36500d").format("binaryFile").schema(BINARY_FILE_DDL).option("recursiveFileLookup", "true").load(source)
        return files.withColumnRenamed("modificationTime", "modification_time").select(
            "path", "modification_time", "length", "content")
    reader, location = stream_location(reader.schema(LISTING_SCHEMA), source)
    return reader.parquet(location)


def land_stream(spark: SparkSession, source: str, landing: str, checkpoint: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, max_batches: int | None = None) -> None:
    """Land arriving package files batch by batch until the source is drained (or max_batches batches)."""
    landed = []

    def land(batch: DataFrame, batch_id: int) -> None:
        # Many packages may arrive in few files; spread out, they are later expanded by all tasks and not by one per file.
        spread(batch, "path").write.mode("overwrite").parquet(f"{landing}/batch_id={batch_id}")
        landed.append(batch_id)

    stream = read_package_stream(spark, source, fmt, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if max_batches is None:
        query.awaitTermination()
        return
    while query.isActive and len(landed) < max_batches:
        query.awaitTermination(1)
    query.stop()


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    try:
        return sorted(r[0] for r in spark.read.parquet(folder).select("batch_id").distinct().collect())
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []


def ingest_landed(spark: SparkSession, landing: str, xsd_schemas: DataFrame, target_root: str,
                  loaded_tariffs: DataFrame | None = None, max_batches: int | None = None) -> int:
    """Ingest landed batches not yet marked done; returns how many were ingested.

    An ingest has costs of its own whatever it brings, so batches that wait are taken together.  Only if a
    package path comes again in a later batch are they taken one by one, in batch order.
    """
    progress = f"{target_root}/_ingested_batches"
    done = set(_batch_ids(spark, progress))
    pending = [b for b in _batch_ids(spark, landing) if b not in done]
    if max_batches is not None:
        pending = pending[:max_batches]
    for batch_ids in _taken_together(spark, landing, pending):
        files = spark.read.parquet(*(f"{landing}/batch_id={b}" for b in batch_ids))
        ingest_packages(Delivery(files, xsd_schemas), target_root, loaded_tariffs)
        marks = spark.createDataFrame([(b, b) for b in batch_ids], "ingested int, batch_id int")
        marks.write.mode("append").partitionBy("batch_id").parquet(progress)
    return len(pending)


def _taken_together(spark: SparkSession, landing: str, pending: list[int]) -> list[list[int]]:
    if len(pending) > 1:
        paths = spark.read.parquet(*(f"{landing}/batch_id={b}" for b in pending)).select("path")
        if paths.groupBy("path").count().where("count > 1").isEmpty():
            return [pending]
    return [[b] for b in pending]


def ingest_stream(spark: SparkSession, source: str, xsd_schemas: DataFrame, target_root: str, checkpoint: str,
                  loaded_tariffs: DataFrame | None = None, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, max_batches: int | None = None) -> None:
    """Land and ingest arriving package files; ``max_batches`` stops early (as an interruption would)."""
    landing = f"{checkpoint}/landing"
    land_stream(spark, source, landing, f"{checkpoint}/stream", fmt, max_files_per_trigger, max_batches)
    ingest_landed(spark, landing, xsd_schemas, target_root, loaded_tariffs, max_batches)
