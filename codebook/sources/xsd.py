"""XSD schemas as data: root, record tag, leaf columns and repeated groups per schema file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebook.session import ship_task_modules
from codebook.sources import _xsd_task

SPEC_DDL = ("file_name string, root string, record_tag string, "
            "leaves array<struct<position:int, column:string, steps:array<string>, xsd_type:string>>, "
            "groups array<struct<name:string, steps:array<string>, leaves:array<array<string>>>>")


def schema_specs(xsd_schemas: DataFrame) -> DataFrame:
    """One row per schema file with what the XML operators need to read its documents."""
    ship_task_modules()
    specs = xsd_schemas.select("file_name", "content").mapInArrow(_xsd_task.describe_batches, SPEC_DDL)
    return specs.withColumns({
        "steps": F.transform("leaves", lambda leaf: leaf["steps"]),
        "columns": F.transform("leaves", lambda leaf: leaf["column"]),
        "group_steps": F.transform("groups", lambda g: g["steps"]),
        "group_leaves": F.transform("groups", lambda g: g["leaves"]),
        "usable": F.col("record_tag").isNotNull() & (F.size("leaves") > 0),
    })
