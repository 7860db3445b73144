"""XML code tables: records, flattening, typing, child tables and hierarchy checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebook.functions.names import member_table, schema_file_for
from codebook.session import ship_task_modules
from codebook.sources import _loss_task
from codebook.sources.xml_members import parse_xml
from codebook.sources.xsd import schema_specs

# Spark type for each XSD type; anything else is read as a string.
XSD_SPARK_TYPES = {
    "xs:integer": "int",
    "xs:int": "int",
    "xs:long": "bigint",
    "xs:decimal": "decimal(18,2)",
    "xs:double": "double",
    "xs:date": "date",
    "xs:dateTime": "timestamp_ntz",
    "xs:boolean": "boolean",
    "xs:base64Binary": "binary",
}


def spark_type_of(xsd_type):
    expr = F.lit("string")
    for xsd, spark_type in reversed(list(XSD_SPARK_TYPES.items())):
        expr = F.when(xsd_type == xsd, F.lit(spark_type)).otherwise(expr)
    return expr


def xsd_column_catalog(xsd_schemas: DataFrame) -> DataFrame:
    """One row per leaf column of every schema with a record tag, in breadth-first position."""
    specs = schema_specs(xsd_schemas).filter(F.col("record_tag").isNotNull())
    leaves = specs.select("file_name", F.explode("leaves").alias("leaf"))
    return leaves.select("file_name", F.col("leaf.position").alias("position"), F.col("leaf.column").alias("column"),
                         F.col("leaf.xsd_type").alias("xsd_type"), spark_type_of(F.col("leaf.xsd_type")).alias("spark_type"))


def staged_xml(staged_files: DataFrame, xsd_schemas: DataFrame) -> DataFrame:
    """Loose XML files with file name, table, and the schema their name asks for (null when absent)."""
    filename = F.substring_index("path", "/", -1)
    files = staged_files.select("path", "content").withColumn("filename", filename).filter(
        F.lower(F.substring_index("filename", ".", -1)) == "xml")
    files = files.withColumns({"table": member_table(F.col("filename"), F.lit("xml")),
                               "schema_key": schema_file_for(F.col("filename")),
                               "entry_index": F.lit(None).cast("int")})
    specs = schema_specs(xsd_schemas).select(
        F.col("file_name").alias("schema"), "root", "record_tag", "steps", "columns", "group_steps",
        "group_leaves", "usable", "leaves", "groups")
    return files.join(specs, files["schema_key"] == specs["schema"], "left").drop("schema_key")


def parsed_records(xml_files: DataFrame) -> DataFrame:
    """Record rows of XML files whose schema has a record tag, with the schema's column and group names.

    Every row carries ``accepted`` (the file passed the root check).  The
    names come from the schema catalog, which is joined by schema name.
    """
    with_tag = xml_files.filter(F.col("record_tag").isNotNull())
    parsed = parse_xml(with_tag, mode="records").filter(F.col("kind") == "record")
    names = schema_specs_of(xml_files)
    return parsed.join(names, "schema")


def schema_specs_of(xml_files: DataFrame) -> DataFrame:
    """(schema, columns, group_names, group_leaves) of the schemas attached to ``xml_files``."""
    return xml_files.select("schema", "columns", F.transform("groups", lambda g: g["name"]).alias("group_names"),
                            "group_leaves").filter(F.col("schema").isNotNull()).dropDuplicates(["schema"])


def check_xml_root(xml_files: DataFrame) -> DataFrame:
    """Accept or reject each XML file that has a schema: 'bad schema', 'parse error', 'root mismatch'."""
    with_schema = xml_files.filter(F.col("schema").isNotNull())
    status = parse_xml(with_schema, mode="status").select("path", "status")
    return status.join(with_schema.select("path", "schema"), "path").select(
        "path", "schema", F.col("status").isNull().alias("accepted"), F.col("status").alias("reason"))


def xml_records(xml_files: DataFrame) -> DataFrame:
    """Every element whose local name equals the record tag, ignoring case and namespace, root included."""
    return parsed_records(xml_files).select("path", "record_index", "tag")


def flatten_records(xml_files: DataFrame) -> DataFrame:
    """One row per record of accepted files and schema column: the first-match value, stripped, '' when missing."""
    records = parsed_records(xml_files).filter("accepted")
    exploded = records.select("path", "entry_index", "record_index",
                              F.posexplode(F.arrays_zip("columns", "values")).alias("pos", "cv"))
    return exploded.select("path", "entry_index", "record_index", F.col("cv.columns").alias("column"),
                           F.col("cv.values").alias("value"))


def wide_records(xml_files: DataFrame, schema: str, names: list[str]) -> DataFrame:
    """Records of accepted files of one schema with the named columns as string columns."""
    records = parsed_records(xml_files.filter(F.col("schema") == schema)).filter("accepted")
    picks = {n: _pick("values", F.array_position("columns", n).cast("int")) for n in names}
    return records.select("path", "record_index", "groups", *[v.alias(k) for k, v in picks.items()])


def _pick(array: str, index):
    """Element at a 1-based position found with array_position; null when the name was not found (0)."""
    return F.when(index > 0, F.element_at(array, index))


def missing_field_report(xml_files: DataFrame) -> DataFrame:
    """Per accepted file and column: the first record lacking the column's path, and the missing step."""
    records = parsed_records(xml_files).filter("accepted")
    absent = records.select("path", "record_index",
                            F.posexplode(F.arrays_zip("columns", "absent")).alias("pos", "ca")) \
        .filter(F.col("ca.absent").isNotNull())
    return absent.groupBy("path", F.col("ca.columns").alias("column")).agg(
        F.min("record_index").alias("first_row"),
        F.min_by("ca.absent", "record_index").alias("step"))


def cast_value(value, xsd_type: str):
    """A flattened string typed by an XSD type; values that do not convert give null, '' gives null."""
    v = F.nullif(value, F.lit(""))
    spark_type = XSD_SPARK_TYPES.get(xsd_type, "string")
    if spark_type == "int":
        return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int"))
    if spark_type == "bigint":
        return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("bigint"))
    if spark_type == "binary":
        return F.try_to_binary(v, F.lit("base64"))
    if spark_type == "date":
        return F.try_to_date(v, "yyyy-MM-dd")
    if spark_type == "string":
        return v
    return v.try_cast(spark_type)


def cast_by_xsd(xml_files: DataFrame, schema: str, leaves: list[tuple[str, str]]) -> DataFrame:
    """Records of one schema typed by their declared XSD types: [(column, xsd_type), ...]."""
    wide = wide_records(xml_files, schema, [c for c, _ in leaves])
    return wide.select("path", "record_index", *[cast_value(F.col(f"`{c}`"), t).alias(c.replace("-", "_"))
                                                 for c, t in leaves])


def child_table(xml_files: DataFrame, schema: str, group: str, key_column: str) -> DataFrame:
    """Every occurrence of a repeated group of one schema as a child row of its record.

    Flattening keeps only the first occurrence; this keeps all of them: path,
    record_index, the record's ``key`` (its flattened value of key_column),
    ``index`` (0-based, document order) and ``values`` (the group's leaf texts,
    or the element's own text when the group is a repeated leaf).
    """
    records = parsed_records(xml_files.filter(F.col("schema") == schema)).filter("accepted")
    key = _pick("values", F.array_position("columns", key_column).cast("int"))
    occurrences = _pick("groups", F.array_position("group_names", group).cast("int"))
    exploded = records.select("path", "record_index", key.alias("key"),
                              F.posexplode(occurrences).alias("index", "occurrence"))
    return exploded.select("path", "record_index", "key", F.col("index").cast("int").alias("index"),
                           F.col("occurrence").alias("values"))


def conversion_losses(members: DataFrame) -> DataFrame:
    """Per XML member, kind and name: pieces of its records that flattening leaves out.

    ``members`` pass the root check and carry their schema.  A piece is an
    attribute's value or the text between two tags.  ``name`` is the path of its
    element below the record, with @ and the attribute's name added.  ``kind`` is
    'attribute', 'known' for text of a column's element (a repeated one, say) or 'unknown'.
    """
    ship_task_modules()
    return members.select("path", "entry_index", "content", "record_tag", "columns", "steps").mapInArrow(
        _loss_task.count_losses, "path string, entry_index int, kind string, name string, pieces long")


def orphan_parent_codes(entries: DataFrame) -> DataFrame:
    """Entries whose non-empty parent equals no id of the same file (exact comparison)."""
    ids = entries.select("path", F.col("id").alias("parent")).distinct()
    return entries.filter(F.col("parent") != "").join(ids, ["path", "parent"], "left_anti") \
        .select("path", "record_index", "id", "parent")


def code_hierarchy_paths(entries: DataFrame, checkpoint=None) -> DataFrame:
    """Walk each entry's parent chain within its file: root reached, depth, orphans and cycles.

    ``entries``: path, record_index, id, parent.  The parent of an entry is
    the first entry of the same file whose id equals its parent value; a
    parent of '' makes a root and an unmatched parent an orphan.  The walk is
    pointer jumping: each round joins every pointer with its target's pointer,
    doubling the distance covered, so a chain of length L needs about log2(L)
    rounds.  Joins are keyed by (file, entry), so one huge file still spreads
    over the cluster.  Pointers that never reach an end lie on or lead into a
    cycle.  ``checkpoint`` (a function DataFrame -> DataFrame) cuts lineage
    between rounds; by default ``DataFrame.checkpoint`` is used.
    """
    cut = checkpoint or (lambda df: df.checkpoint())
    first = entries.groupBy("path", "id").agg(F.min("record_index").alias("target"))
    linked = entries.join(first.withColumnRenamed("id", "parent"), ["path", "parent"], "left")
    kind = F.when(F.col("parent") == "", F.lit("root")).when(F.col("target").isNull(), F.lit("orphan"))
    state = linked.select(
        "path", "record_index",
        F.when(kind.isNull(), F.col("target")).alias("ptr"),
        F.when(kind.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(kind.isNotNull(), F.col("record_index")).alias("end"),
    )
    ends = linked.select("path", F.col("record_index").alias("end"), kind.alias("end_kind"),
                         F.col("id").alias("end_id"))
    state = cut(state)
    pending = state.filter(F.col("ptr").isNotNull()).count()
    while pending > 0:
        target = state.select("path", F.col("record_index").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"), F.col("end").alias("t_end"))
        stepped = state.join(target, ["path", "ptr"], "left").select(
            "path", "record_index",
            F.when(F.col("ptr").isNull(), F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.coalesce(F.col("t_dist"), F.lit(0))).alias("dist"),
            F.coalesce(F.col("end"), F.col("t_end")).alias("end"),
        )
        state = cut(stepped)
        now = state.filter(F.col("ptr").isNotNull()).count()
        if now == pending:
            break
        pending = now
    walked = state.join(ends, ["path", "end"], "left").join(entries.select("path", "record_index", "id"),
                                                           ["path", "record_index"])
    is_root = F.col("end_kind") == "root"
    return walked.select(
        "path", "record_index", "id",
        F.when(is_root, F.col("end_id")).alias("root_id"),
        F.when(is_root, F.col("dist")).cast("int").alias("depth"),
        F.coalesce(F.col("end_kind") == "orphan", F.lit(False)).alias("orphan"),
        F.col("end").isNull().alias("in_cycle"),
    )
