"""ZIP archives: one row per entry, with entry order, stored time and readability."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from codebook.functions.names import DBF_MEMBER_PATTERN, XML_MEMBER_PATTERN
from codebook.session import ship_task_modules
from codebook.sources import _archive_task

ENTRY_FIELDS = T.StructType([
    T.StructField("opened", T.BooleanType()),
    T.StructField("entry_index", T.IntegerType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("modified", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("survivor", T.BooleanType()),
    T.StructField("content", T.BinaryType()),
])

# Largest member kept in one binary cell (Spark's limit for a single value).
MAX_MEMBER_BYTES = (1 << 31) - 1


def expand_archives(packages: DataFrame, content_exts: tuple[str, ...] | None = ("xml", "dbf"),
                    max_member_bytes: int = MAX_MEMBER_BYTES) -> DataFrame:
    """Unpack archives: one row per central-directory entry, input columns carried along.

    A file that does not open as a ZIP (empty, truncated, not an archive)
    gives one row with ``opened`` false and null entry columns, so that bad
    archives and entries come out of a single pass.  ``readable`` is false
    when an entry fails to decompress or its CRC does not match (``size`` and
    ``sha256``, the lower-case hex digest of the uncompressed bytes, are then
    null).  ``survivor`` marks the entry that supplies its table in the archive
    (DBF before XML, then the last one).  ``content`` is kept only for readable, non-directory entries whose
    extension is in ``content_exts`` (None: all) and that fit in one binary cell.
    """
    ship_task_modules()
    exts = None if content_exts is None else frozenset(content_exts)
    task = functools.partial(_archive_task.explode, content_exts=exts, cap=max_member_bytes,
                             table_patterns={"xml": XML_MEMBER_PATTERN, "dbf": DBF_MEMBER_PATTERN})
    carried = [f for f in packages.schema.fields if f.name != "content"]
    schema = T.StructType(carried + ENTRY_FIELDS.fields)
    return packages.mapInArrow(task, schema)


def explode_archives(packages: DataFrame) -> DataFrame:
    """Entries of every file that opens as a ZIP, without their bytes."""
    listing = expand_archives(packages.select("path", "content"), content_exts=())
    return listing.filter("opened").select("path", "entry_index", "member_name", "is_dir", "modified",
                                           "size", "readable")
