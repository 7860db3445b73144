"""Keys of code tables that no schema declares, and the columns that refer to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_value(value: Column) -> Column:
    """A code as it compares: leading zeros of plain digits don't count, and '' is no value."""
    return F.nullif(F.when(value.rlike(r"\A[0-9]+\z"), F.regexp_replace(value, r"^0+(?=[0-9])", "")).otherwise(value), F.lit(""))


def code_table_references(rows: DataFrame, share: float = 0.9) -> DataFrame:
    """Columns whose distinct values are found in a key column of the same or another table, all but a few of them.

    ``rows`` are code tables as long rows (table, record_index, column, value).  A
    column is a key if every record of its table has a value there and none occurs
    twice.  ``share`` is the least share of a column's distinct values that the key
    must contain.  Columns meet on values, each of which a column has once, so a
    common code costs no more than the number of columns that hold it.
    """
    cells = rows.select("table", "column", "record_index", code_value(F.col("value")).alias("value"))
    values = cells.where("value is not null").groupBy("table", "column", "value").agg(F.count("*").alias("n"))
    columns = values.groupBy("table", "column").agg(F.count("*").alias("values"), F.sum("n").alias("filled"))
    records = cells.groupBy("table").agg(F.count_distinct("record_index").alias("records"))
    keys = columns.join(records, "table").where("values = filled and filled = records").select("table", "column")
    held = values.join(keys, ["table", "column"], "left_semi").select(F.col("table").alias("ref_table"), F.col("column").alias("ref_column"), "value")
    matched = (values.join(held, "value").where("table <> ref_table or column <> ref_column")
               .groupBy("table", "column", "ref_table", "ref_column").agg(F.count("*").alias("matched")))
    return matched.join(columns, ["table", "column"]).where(F.col("matched") >= F.col("values") * share).select(
        "table", "column", "ref_table", "ref_column", "values", "matched")
