"""Audit of deliveries: manifests, record counts, member outcomes and rejects, all as data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codebook.functions.periods import period_sort_key, update_number
from codebook.operators.delivery import Delivery
from codebook.session import ship_task_modules
from codebook.sources import _audit_task
from codebook.sources.dbf import decode_dbf
from codebook.sources.xml_members import parse_xml

MANIFEST_COLUMNS = ["path", "entry_index", "package_name", "nsi_ot_per", "nsi_number", "filename", "basename",
                    "ext", "sha256", "modified", "records_read"]


def _member_checks(members: DataFrame) -> DataFrame:
    """Adds ``check`` (first failing check, null when it converts) and ``records`` to members; both are null unless it survives."""
    ship_task_modules()
    carried = [f for f in members.schema.fields if f.name not in _audit_task.CHECK_SPEC]
    schema = T.StructType(carried + [T.StructField("check", T.StringType()), T.StructField("records", T.LongType())])
    return members.mapInArrow(_audit_task.check_batches, schema)


def _audit_counts(members: DataFrame) -> DataFrame:
    """Adds ``records_read`` (the audit count) to members that carry ext, has_schema, record_tag and content."""
    ship_task_modules()
    carried = [f for f in members.schema.fields if f.name not in _audit_task.SPEC]
    schema = T.StructType(carried + [T.StructField("records_read", T.LongType())])
    return members.mapInArrow(_audit_task.count_batches, schema)


def _counted(delivery: Delivery, members: DataFrame) -> DataFrame:
    keyed = delivery.with_basename_schema(members)
    return _audit_counts(keyed.withColumns({
        "has_schema": F.col("audit_schema").isNotNull(),
        "record_tag": F.col("audit_tag"),
    }).drop("audit_schema", "audit_tag"))


def count_xml_records(delivery: Delivery) -> DataFrame:
    """Audit count of every readable XML member of every archive (names and roots unchecked)."""
    xml = delivery.routed.filter((F.col("ext") == "xml") & F.col("readable"))
    return _counted(delivery, xml.select("path", "entry_index", "basename", "ext", "content")) \
        .select("path", "entry_index", "records_read")


def count_dbf_records(delivery: Delivery) -> DataFrame:
    """Live records of every readable DBF member of every archive; -1 when the header is unreadable."""
    dbf = delivery.routed.filter((F.col("ext") == "dbf") & F.col("readable"))
    return _counted(delivery, dbf.select("path", "entry_index", "basename", "ext", "content")) \
        .select("path", "entry_index", "records_read")


def build_manifest(delivery: Delivery) -> DataFrame:
    """One row per readable XML/DBF member of every valid package that opens.

    Checksum and time come from the member; the record count is the audit's
    (schema by base name).  Members that later fail conversion still appear.
    """
    members = delivery.routed.filter(F.col("valid") & F.col("readable"))
    prepared = members.select("path", "entry_index", "package_name", "nsi_ot_per", "nsi_number", "filename",
                              "basename", "ext", "sha256", "modified", "content")
    return _counted(delivery, prepared).select(*MANIFEST_COLUMNS)


def member_outcomes(delivery: Delivery) -> DataFrame:
    """Conversion outcome of every routed member of every valid package (see ``_member_outcomes``)."""
    return delivery.staged("outcomes", lambda: _member_outcomes(delivery))


def _member_outcomes(delivery: Delivery) -> DataFrame:
    """Conversion outcome of every routed member of every valid package that opens.

    Columns: path, entry_index, filename, ext, basename, table, readable,
    survivor, reason and records.  ``reason`` is null for a converted member,
    else the first that applies: 'bad member', 'bad member name',
    'superseded', then 'no schema', 'bad schema', 'parse error',
    'root mismatch' (XML) or 'parse error' (DBF header unreadable).
    ``records`` is the converted record count: XML records found ignoring
    case and namespace, DBF live records.
    """
    members = delivery.with_table_schema(delivery.members.filter("valid")).select(
        "path", "entry_index", "filename", "ext", "basename", "table", "readable", "survivor",
        "content", "schema", "root", "record_tag", "steps")
    joined = _member_checks(members)
    reason = (F.when(~F.col("readable"), F.lit("bad member"))
              .when(F.col("table").isNull(), F.lit("bad member name"))
              .when(~F.col("survivor"), F.lit("superseded"))
              .otherwise(F.col("check")))
    return joined.withColumn("reason", reason).withColumn(
        "records", F.when(F.col("reason").isNull(), F.col("records"))).drop("check")


def bad_packages(delivery: Delivery) -> DataFrame:
    """Packages rejected as a whole: 'bad package name', else 'bad archive' when it does not open."""
    names = delivery.names.select("path", "valid")
    joined = names.join(delivery.unopened.withColumn("unopened", F.lit(True)), "path", "left")
    reason = (F.when(~F.col("valid"), F.lit("bad package name"))
              .when(F.col("unopened"), F.lit("bad archive")))
    return joined.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def collect_rejects(delivery: Delivery) -> DataFrame:
    """Every rejected package and member with its stage and reason; one failure never stops the rest."""
    packages = bad_packages(delivery).select(
        "path", F.lit(None).cast("int").alias("entry_index"), F.lit("package").alias("stage"), "reason")
    members = (member_outcomes(delivery)
               .filter(F.col("reason").isNotNull() & (F.col("reason") != "superseded"))
               .select("path", "entry_index", F.lit("member").alias("stage"), "reason"))
    return packages.unionByName(members)


def unconverted_members(delivery: Delivery) -> DataFrame:
    """Manifest members (readable, valid package) that produce no table, with the first reason."""
    return (member_outcomes(delivery).filter(F.col("readable") & F.col("reason").isNotNull())
            .select("path", "entry_index", "filename", "reason"))


def converted_members(delivery: Delivery) -> DataFrame:
    """Members that become tables, with package keys and converted record counts."""
    outcomes = member_outcomes(delivery).filter(F.col("reason").isNull())
    return outcomes.join(delivery.names.select("path", "nsi_ot_per", "nsi_number", "modification_time"), "path")


def records_per_table_per_period(manifest: DataFrame) -> DataFrame:
    """Per package, base name and extension: manifest rows and records counted (-1 rows ignored)."""
    return manifest.groupBy("path", "nsi_ot_per", "nsi_number", "basename", "ext").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(F.when(F.col("records_read") != -1, F.col("records_read"))).alias("records"),
    )


def package_table_coverage(delivery: Delivery, manifest: DataFrame) -> DataFrame:
    """Per valid, readable package: tables delivered, tables converted, and the ones lost."""
    opened = delivery.names.filter("valid").join(bad_packages(delivery), "path", "left_anti").select("path")
    delivered = manifest.groupBy("path").agg(F.array_sort(F.collect_set("basename")).alias("delivered"))
    converted = converted_members(delivery).groupBy("path").agg(
        F.array_sort(F.collect_set("table")).alias("converted"))
    empty = F.array().cast("array<string>")
    out = opened.join(delivered, "path", "left").join(converted, "path", "left").select(
        "path",
        F.coalesce("delivered", empty).alias("delivered"),
        F.coalesce("converted", empty).alias("converted"),
    )
    return out.withColumn("lost", F.array_sort(F.array_except("delivered", "converted")))


def validate_packages(delivery: Delivery) -> DataFrame:
    """Dry run: per package file, accepted or not and how many members would convert or be rejected."""
    outcomes = member_outcomes(delivery)
    counts = outcomes.groupBy("path").agg(
        F.count_if(F.col("readable")).alias("members"),
        F.count_if(F.col("reason").isNull()).alias("converted"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "superseded")).alias("rejected"),
    )
    names = delivery.names.select("path").join(bad_packages(delivery), "path", "left")
    joined = names.join(counts, "path", "left")
    accepted = F.col("reason").isNull()
    zero = F.lit(0).cast("long")
    return joined.select(
        "path", accepted.alias("accepted"), "reason",
        F.when(accepted, F.coalesce("members", zero)).alias("members"),
        F.when(accepted, F.coalesce("converted", zero)).alias("converted"),
        F.when(accepted, F.coalesce("rejected", zero)).alias("rejected"),
    )


def manifest_vs_converted_counts(delivery: Delivery) -> DataFrame:
    """For surviving XML members that convert: audit count against records actually converted."""
    converted = member_outcomes(delivery).filter((F.col("ext") == "xml") & F.col("reason").isNull())
    audit = count_xml_records(delivery)
    return converted.join(audit, ["path", "entry_index"], "left").select(
        "path", "entry_index", "table", "records_read", F.col("records").alias("records_converted"),
        (~F.col("records_read").eqNullSafe(F.col("records"))).alias("differs"))


def loadable_tables(delivery: Delivery) -> DataFrame:
    """Tables that can be loaded: XML with a schema and a member passing the root check; DBF with a header."""
    return _passing_members(delivery).select("table", F.col("ext").alias("format")).distinct()


def _passing_members(delivery: Delivery) -> DataFrame:
    """Readable members with a table whose own content passes the checks (survivor or not)."""
    members = delivery.members.filter(F.col("valid") & F.col("readable") & F.col("table").isNotNull())
    xml = delivery.with_table_schema(members.filter(F.col("ext") == "xml"))
    xml_ok = parse_xml(xml, mode="status", spread_first=False).filter(F.col("status").isNull())
    dbf_ok = decode_dbf(members.filter(F.col("ext") == "dbf"), mode="header", spread_first=False) \
        .filter(F.col("fields").isNotNull())
    ok = xml_ok.select("path", "entry_index").unionByName(dbf_ok.select("path", "entry_index"))
    return members.drop("content").join(ok, ["path", "entry_index"], "left_semi")


def delivery_order(df: DataFrame) -> list:
    """Order of deliveries: period (20YY, MM), update number as an integer, file time, path."""
    return [period_sort_key(F.col("nsi_ot_per")), update_number(F.col("nsi_number")),
            F.col("modification_time"), F.col("path")]


def latest_snapshot_per_table(delivery: Delivery) -> DataFrame:
    """Per table, the package whose converting survivor is last in delivery order."""
    converted = converted_members(delivery)
    w = Window.partitionBy("table").orderBy(*[c.desc() for c in delivery_order(converted)])
    return (converted.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
            .select("table", "path", "nsi_ot_per", "nsi_number", "ext"))
