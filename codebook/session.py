"""Session-level helpers: shared work folders and shipping of task code."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SHIPPED = False


def ship_task_modules() -> None:
    """Pickle the Arrow task modules by value so executors need not install the package."""
    global _SHIPPED
    if _SHIPPED:
        return
    from pyspark import cloudpickle

    from codebook.sources import _archive_task, _audit_task, _csv_task, _dbf_task, _loss_task, _xml_task, _xsd_task
    from codebook.sinks import _bundle_task, _text_task

    for module in (_archive_task, _audit_task, _csv_task, _dbf_task, _loss_task, _xml_task, _xsd_task, _bundle_task, _text_task):
        cloudpickle.register_pickle_by_value(module)
    _SHIPPED = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in spark.checkpoint.dir.

    Jobs write intermediate tables and streaming checkpoints below it.  The
    setting is read from the session; it must be set by whoever owns the session.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors share")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/codebook-{name}-{uuid.uuid4().hex[:12]}"


def stage(df, path: str):
    """Write an intermediate table to the shared folder once and read it back.

    Later jobs then plan against a short Parquet scan instead of the whole
    lineage, nothing is computed twice, and a lost executor does not lose it.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path in any of Hadoop's file systems is one file (a pattern or a folder is not)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hpath) and files.getFileStatus(hpath).isFile()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging), through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
