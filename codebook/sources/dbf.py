"""DBF members: header catalogs and live records, decoded in Arrow tasks."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebook.session import ship_task_modules
from codebook.sources import _dbf_task
from codebook.sources.files import spread

DECODED_DDL = ("path string, entry_index int, kind string, status string, code_page int, "
               "fields array<struct<name:string, type:string, length:int, decimals:int>>, live_count long, "
               "complete boolean, record_index long, values array<string>, "
               "value_fields array<struct<name:string, type:string, length:int, decimals:int>>, "
               "value_positions array<int>, position int, field string, "
               "type string, length int, decimals int, value string")


def decode_dbf(members: DataFrame, mode: str = "long", only_fields: list[str] | None = None,
               spread_first: bool = True) -> DataFrame:
    """Decode DBF members (path, entry_index, content).

    Always one ``kind='file'`` row per member: status null when the header and
    records are whole, 'parse error' when the header is shorter than 32 bytes
    or its descriptors or records are cut off (``fields`` is null only for an
    unreadable header); ``live_count`` counts records flagged live up to 0x1A.
    Mode 'wide' adds one ``kind='record'`` row per live record, 'long' one
    ``kind='value'`` row per live record and field.  ``only_fields``
    (upper-case names) projects fields inside the decoder.
    """
    ship_task_modules()
    if "entry_index" not in members.columns:
        members = members.withColumn("entry_index", F.lit(None).cast("int"))
    task = functools.partial(_dbf_task.decode_batches, mode=mode,
                             only_fields=[f.upper() for f in only_fields] if only_fields else None)
    selected = members.select("path", "entry_index", "content")
    if spread_first:
        selected = spread(selected, "path", "entry_index")
    return selected.mapInArrow(task, DECODED_DDL)


def code_page_name(code_page):
    """Encoding named by the header's code page byte."""
    return (F.when(code_page == 0xC9, F.lit("cp1251"))
            .when(code_page == 0x26, F.lit("cp866")))
