"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codebook.session import new_work_dir, stage


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to the cluster's shared folder and read it back."""
    return stage(df, new_work_dir(df.sparkSession, name))


_served: set[str] = set()


def _serve_package(context: SparkContext) -> None:
    """Make this package importable in Python workers, once per application, wherever they run."""
    if context.applicationId in _served:
        return
    package = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(prefix="codebook-package-")) / "codebook.zip"
    with zipfile.ZipFile(archive, "w") as bundle:
        for source in sorted(package.rglob("*.py")):
            bundle.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _served.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` for functions of this package."""
    _serve_package(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)


def text_key(text: str | Column = "text") -> Column:
    """Tells rows apart that repeat an id with another text; null and empty texts are alike."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def slot_bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """Packed bitmap of the slots that the 64-bit integers in the only column fall into.

    It has 2**bits bits, however many rows there are, and may be broadcast.
    """
    slot = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    words = (hashes.select(F.shiftright(slot, 6).alias("word"), slot.alias("slot"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(max(1, 1 << (bits - 6)), "<i8")
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes fall into a slot of the bitmap that is set."""
    slot = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
