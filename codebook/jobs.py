"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds Parquet tables named ``nsi_packages``, ``staged_files``,
``xsd_schemas``, ``csv_exports``, ``loaded_tariffs`` and ``delivery_log``
(package and staged files in the binaryFile layout: path, modification_time,
length, content).  Every job returns a DataFrame; jobs whose purpose is to
write (CSV, catalogs, bundles, reloads) write below the session's shared
checkpoint folder and return a report of what they wrote.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codebook.operators import audit, dbf_tables, history, layouts, packages, references, tariffs, xml_tables
from codebook.operators.delivery import Delivery
from codebook.operators.delivery import parse_package_names as package_names
from codebook.plans.ingest import TMU_COLUMNS
from codebook.sources.archive import explode_archives as expand_listing
from codebook.sources.csvfiles import read_csv_table as parse_csv_files
from codebook.sources.dbf import code_page_name, decode_dbf
from codebook.sources.files import read_files, scan_packages as scan_listing


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _packages(spark, tables_dir) -> DataFrame:
    return read_files(spark, f"{tables_dir.rstrip('/')}/nsi_packages.parquet")


def _staged(spark, tables_dir) -> DataFrame:
    return read_files(spark, f"{tables_dir.rstrip('/')}/staged_files.parquet")


def _delivery(spark, tables_dir, keep_content: bool = True) -> Delivery:
    """The delivered packages; expanded members and outcomes are staged once in a fresh shared folder.

    Jobs that only look at member metadata pass ``keep_content=False``.
    """
    return Delivery(_packages(spark, tables_dir), _table(spark, tables_dir, "xsd_schemas"),
                    work_dir=_work_dir(spark, "delivery"), keep_content=keep_content)


def _delivered(spark, tables_dir) -> Delivery:
    """The delivered packages for jobs that stage them themselves and remove what they staged."""
    return Delivery(_packages(spark, tables_dir), _table(spark, tables_dir, "xsd_schemas"))


def _audited(spark, tables_dir) -> Delivery:
    """The delivered packages for jobs that read each member once; only facts about members are staged, not their bytes."""
    return Delivery(_packages(spark, tables_dir), _table(spark, tables_dir, "xsd_schemas"),
                    work_dir=_work_dir(spark, "delivery"), stage_entries=False)


# ---- packages and names -------------------------------------------------------------------------

def scan_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered package file with its name, time and size."""
    return scan_listing(_packages(spark, tables_dir))


def parse_package_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate package names; extract period and update number as strings."""
    names = package_names(_packages(spark, tables_dir).select("path"))
    return names.select("path", "package_name", "valid", "nsi_ot_per", "nsi_number")


def distinct_load_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct load keys of valid packages."""
    return packages.distinct_load_keys(package_names(_packages(spark, tables_dir).select("path")))


def stamp_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period stamp columns of every valid package."""
    return packages.stamp_period(package_names(_packages(spark, tables_dir).select("path")))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package files delivered more than once with identical bytes."""
    return packages.duplicate_deliveries(_packages(spark, tables_dir))


def late_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages that arrived after a package of a later period."""
    names = package_names(_packages(spark, tables_dir).select("path", "modification_time"))
    return packages.late_packages(names)


def update_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update numbers missing within each period's delivered sequence."""
    return packages.update_number_gaps(package_names(_packages(spark, tables_dir).select("path")))


def first_notice_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between a package file's write and its first arrival notice."""
    return packages.first_notice_latency(_table(spark, tables_dir, "delivery_log"),
                                         _packages(spark, tables_dir).select("path", "modification_time"))


# ---- archives and members -----------------------------------------------------------------------

def explode_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per archive entry with order, time, size and readability."""
    return expand_listing(_packages(spark, tables_dir))


def route_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XML and DBF members with file name, extension and base name."""
    return _delivery(spark, tables_dir, keep_content=False).routed.select("path", "entry_index", "filename", "ext", "basename")


def resolve_table_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed members with the table they convert to (null when the name does not qualify)."""
    return _delivery(spark, tables_dir, keep_content=False).routed.select("path", "entry_index", "filename", "table")


def fingerprint_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 and stored time of every readable, non-directory archive entry."""
    entries = Delivery(_packages(spark, tables_dir), work_dir=_work_dir(spark, "delivery"), keep_content=False).entries
    return (entries.filter(F.col("opened") & F.col("readable") & ~F.col("is_dir"))
            .select("path", "entry_index", "sha256", "modified"))


def latest_member_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member that supplies each table of each valid package."""
    return _delivery(spark, tables_dir, keep_content=False).survivors


def member_encoding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared encoding and BOM of every readable XML/DBF member.

    XML: the declaration is read from the first bytes in the JVM; DBF: the
    header's code page byte, 'unknown' for other values or an unreadable header.
    """
    members = _delivery(spark, tables_dir).routed.filter("readable")
    xml = members.filter(F.col("ext") == "xml")
    head = F.substring_index(F.decode("content", "ISO-8859-1"), "?>", 1)
    declared = F.regexp_extract(head, r"^(?:\xEF\xBB\xBF)?<\?xml[^>]*?encoding\s*=\s*[\"']([^\"']+)[\"']", 1)
    xml_out = xml.select(
        "path", "entry_index", "ext",
        F.when(declared != "", F.lower(declared)).otherwise(F.lit("utf-8")).alias("encoding"),
        (F.substring("content", 1, 3) == F.unhex(F.lit("EFBBBF"))).alias("bom"))
    dbf = members.filter(F.col("ext") == "dbf")
    headers = decode_dbf(dbf, mode="header", spread_first=False)
    dbf_out = headers.select(
        "path", "entry_index", F.lit("dbf").alias("ext"),
        F.coalesce(F.when(F.col("fields").isNotNull(), code_page_name(F.col("code_page"))), F.lit("unknown"))
        .alias("encoding"), F.lit(False).alias("bom"))
    return xml_out.unionByName(dbf_out)


def member_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member sizes per table and format across valid packages."""
    members = _delivery(spark, tables_dir, keep_content=False).routed.filter(F.col("valid") & F.col("readable") & F.col("table").isNotNull())
    return members.groupBy("table", "ext").agg(
        F.count(F.lit(1)).alias("members"), F.sum("size").alias("total_bytes"), F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"), (F.sum("size") / F.count(F.lit(1))).cast("double").alias("avg_bytes"))


def member_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and delivery: whether the surviving member's bytes changed since the previous delivery."""
    d = _delivery(spark, tables_dir, keep_content=False)
    members = d.members.filter("survivor").select("path", "table", "nsi_ot_per", "nsi_number", "modification_time",
                                                  "sha256")
    from pyspark.sql import Window
    w = Window.partitionBy("table").orderBy(*audit.delivery_order(members))
    ordered = members.withColumns({"prev_path": F.lag("path").over(w), "prev_sha": F.lag("sha256").over(w)})
    return ordered.select("table", "path", "prev_path",
                          (F.col("prev_sha").isNull() | (F.col("prev_sha") != F.col("sha256"))).alias("changed"))


# ---- audit ------------------------------------------------------------------------------------

def count_xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit count of every readable XML member."""
    return audit.count_xml_records(_audited(spark, tables_dir))


def count_dbf_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live records of every readable DBF member."""
    return audit.count_dbf_records(_audited(spark, tables_dir))


def build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit manifest of every valid package, written as a table and as a CSV file per package."""
    from codebook.plans.ingest import write_manifest
    return write_manifest(audit.build_manifest(_audited(spark, tables_dir)), _work_dir(spark, "manifest"))


def records_per_table_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package and table: manifest members and records."""
    return audit.records_per_table_per_period(audit.build_manifest(_audited(spark, tables_dir)))


def attach_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convertible XML members with the schema their name asks for (null when absent)."""
    d = _delivery(spark, tables_dir, keep_content=False)
    xml = d.routed.filter((F.col("ext") == "xml") & F.col("table").isNotNull()).drop("content")
    return d.with_table_schema(xml).select("path", "entry_index", "table", "schema")


def collect_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected package and member with stage and reason."""
    return audit.collect_rejects(_audited(spark, tables_dir))


def unconverted_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest members that produce no table, with the reason."""
    return audit.unconverted_members(_audited(spark, tables_dir))


def package_table_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid package: tables delivered, converted and lost."""
    d = _delivery(spark, tables_dir)
    return audit.package_table_coverage(d, audit.build_manifest(d))


def validate_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run check of every package file; nothing is written."""
    return audit.validate_packages(Delivery(_packages(spark, tables_dir), _table(spark, tables_dir, "xsd_schemas")))


def manifest_vs_converted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit count against converted count for surviving XML members."""
    return audit.manifest_vs_converted_counts(_delivery(spark, tables_dir))


def loadable_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables that can be loaded, by format."""
    return audit.loadable_tables(_delivery(spark, tables_dir))


def latest_snapshot_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, the package delivering its current snapshot."""
    return audit.latest_snapshot_per_table(_audited(spark, tables_dir))


def dbf_layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How DBF field layouts change across delivered periods."""
    d = _delivery(spark, tables_dir)
    members = d.routed.filter(F.col("valid") & F.col("readable") & (F.col("ext") == "dbf") & F.col("table").isNotNull())
    headers = decode_dbf(members, mode="header", spread_first=False).filter(F.col("fields").isNotNull())
    meta = members.select("path", "entry_index", "table", "nsi_ot_per")
    return dbf_tables.dbf_layout_drift(headers.join(meta, ["path", "entry_index"]))


# ---- staged XML ---------------------------------------------------------------------------------

def _staged_xml(spark, tables_dir) -> DataFrame:
    return xml_tables.staged_xml(_staged(spark, tables_dir), _table(spark, tables_dir, "xsd_schemas"))


def check_xml_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each staged XML file that has a schema."""
    return xml_tables.check_xml_root(_staged_xml(spark, tables_dir))


def xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each staged XML file, ignoring case and namespace."""
    return xml_tables.xml_records(_staged_xml(spark, tables_dir))


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One string value per record and schema leaf of accepted staged XML files."""
    return xml_tables.flatten_records(_staged_xml(spark, tables_dir)).drop("entry_index")


def missing_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First record lacking each column's path, per accepted staged XML file."""
    return xml_tables.missing_field_report(_staged_xml(spark, tables_dir))


def xsd_column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf columns of every schema with declared and Spark types."""
    return xml_tables.xsd_column_catalog(_table(spark, tables_dir, "xsd_schemas"))


def cast_by_xsd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged v039 records typed by their schema."""
    leaves = [("id_vz", "xs:integer"), ("n_vz", "xs:string"), ("datebeg", "xs:string"), ("dateend", "xs:string")]
    return xml_tables.cast_by_xsd(_staged_xml(spark, tables_dir), "v039.xsd", leaves)


def rule_child_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated RULE of staged v016 records."""
    child = xml_tables.child_table(_staged_xml(spark, tables_dir), "v016.xsd", "dtrule-rule", "iddt")
    return child.select("path", "record_index", F.col("key").alias("iddt"), F.col("index").alias("rule_index"),
                        F.col("values")[0].alias("rule"))


def insurer_advice_child_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated insAdvice group of staged f002 insurers."""
    child = xml_tables.child_table(_staged_xml(spark, tables_dir), "f002.xsd", "insadvice", "smocod")
    return child.select("path", "record_index", F.col("key").alias("smocod"), F.col("index").alias("advice_index"),
                        F.col("values")[0].alias("year_work"), F.col("values")[1].alias("duved"),
                        F.col("values")[2].alias("kol_zl"))


def _m003_entries(spark, tables_dir) -> DataFrame:
    wide = xml_tables.wide_records(_staged_xml(spark, tables_dir), "m003.xsd", ["id", "parent"])
    return wide.select("path", "record_index", "id", "parent")


def code_hierarchy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root, depth, orphan and cycle flags of every staged m003 entry."""
    return xml_tables.code_hierarchy_paths(_m003_entries(spark, tables_dir))


def orphan_parent_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged m003 entries whose parent code is not an id of the same file."""
    return xml_tables.orphan_parent_codes(_m003_entries(spark, tables_dir))


# ---- staged DBF ---------------------------------------------------------------------------------

def _staged_dbf(spark, tables_dir) -> DataFrame:
    return dbf_tables.staged_dbf(_staged(spark, tables_dir))


def dbf_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live record and field of staged DBF files, as decoded text."""
    return dbf_tables.dbf_records(_staged_dbf(spark, tables_dir)).select("path", "record_index", "field", "value")


def dbf_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field descriptors of every staged DBF file."""
    return dbf_tables.dbf_field_catalog(_staged_dbf(spark, tables_dir)).drop("entry_index")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text fields of staged DBF records."""
    records = dbf_tables.dbf_records(_staged_dbf(spark, tables_dir))
    return dbf_tables.clean_text(records).select("path", "record_index", "field", "value")


def dbf_value_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged DBF file and field: values that do not fit the declared type."""
    return dbf_tables.dbf_value_violations(dbf_tables.dbf_records(_staged_dbf(spark, tables_dir)))


def replacement_character_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged DBF file and text field: values with undecodable bytes."""
    return dbf_tables.replacement_character_report(_staged_dbf(spark, tables_dir))


def duplicate_records_within_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live records repeating an earlier record of the same staged DBF file."""
    return dbf_tables.duplicate_records_within_member(_staged_dbf(spark, tables_dir))


def cast_by_dbf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tmu tariff records typed by the compact profile, with misfit fields listed."""
    files = _staged_dbf(spark, tables_dir).filter(F.col("table") == "tmu")
    return dbf_tables.cast_by_dbf(files, TMU_COLUMNS).drop("entry_index")


# ---- CSV exports ----------------------------------------------------------------------------------

def read_csv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every earlier CSV export as header-named string maps."""
    return parse_csv_files(read_files(spark, f"{tables_dir.rstrip('/')}/csv_exports.parquet"))


def reload_from_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier CSV exports as long all-string rows stamped with their bundle's period."""
    from codebook.functions.names import BUNDLE_FOLDER_PATTERN
    rows = parse_csv_files(read_files(spark, f"{tables_dir.rstrip('/')}/csv_exports.parquet"))
    rows = rows.filter(F.col("path").rlike(BUNDLE_FOLDER_PATTERN))
    table = F.regexp_replace(F.substring_index("path", "/", -1), r"(?i)\.csv$", "")
    return rows.select(
        "path", table.alias("table"),
        F.regexp_extract("path", BUNDLE_FOLDER_PATTERN, 1).alias("nsi_ot_per"),
        F.regexp_extract("path", BUNDLE_FOLDER_PATTERN, 2).alias("nsi_number"),
        "row_index", F.explode("values").alias("column", "value"))


# ---- tariff target --------------------------------------------------------------------------------

def _target(spark, tables_dir) -> DataFrame:
    return _table(spark, tables_dir, "loaded_tariffs")


def target_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the tariff target holds per load key."""
    return tariffs.target_load_history(_target(spark, tables_dir))


def provider_tariff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's tariffs per load."""
    return tariffs.provider_tariff_summary(_target(spark, tables_dir))


def conflicting_tariffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups priced with two or more different tariffs in one load."""
    return tariffs.conflicting_tariffs(_target(spark, tables_dir))


def tariff_changes_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tariffs added, removed or changed from each load to the next."""
    return tariffs.tariff_changes_between_loads(_target(spark, tables_dir))


def approx_distinct_services_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct services and providers per load."""
    return tariffs.approx_distinct_services_per_load(_target(spark, tables_dir))


def tariff_quantiles_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of tariffs per provider."""
    return tariffs.tariff_quantiles_by_provider(_target(spark, tables_dir))


def tariff_provider_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target providers that no delivered lpu table lists."""
    d = _delivery(spark, tables_dir)
    lpu = d.routed.filter(F.col("valid") & F.col("readable") & (F.col("table") == "lpu") & (F.col("ext") == "dbf"))
    codes = decode_dbf(lpu, mode="long", only_fields=["CODE_LPU"], spread_first=False).filter(
        (F.col("kind") == "value") & F.col("value").isNotNull()).select(F.col("value").alias("code"))
    return tariffs.unknown_providers(_target(spark, tables_dir), codes)


def _v002_codes(xml_members: DataFrame) -> DataFrame:
    """(path, record_index, idpr text, prname, datebeg, dateend) of accepted v002 members."""
    wide = xml_tables.wide_records(xml_members, "v002.xsd", ["idpr", "prname", "datebeg", "dateend"])
    return wide.select("path", "record_index", "idpr", "prname", "datebeg", "dateend")


def _member_xml(d: Delivery, members: DataFrame) -> DataFrame:
    """Package XML members shaped like staged files for the XML table operators."""
    return d.with_table_schema(members.filter(F.col("ext") == "xml")).select(
        "path", "entry_index", "content", "filename", "table", "schema", "root", "record_tag", "steps", "columns",
        "group_steps", "group_leaves", "usable", "leaves", "groups")


def _ascii_int(text):
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def tariff_profile_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile codes in the target that no delivered v002 table defines."""
    d = _delivery(spark, tables_dir)
    v002 = d.routed.filter(F.col("valid") & F.col("readable") & (F.col("table") == "v002"))
    codes = _v002_codes(_member_xml(d, v002)).select(_ascii_int(F.col("idpr")).alias("code")).filter("code is not null")
    return tariffs.unknown_profiles(_target(spark, tables_dir), codes)


def _current_v002(spark, tables_dir) -> DataFrame:
    d = _delivery(spark, tables_dir)
    converted = audit.converted_members(d).filter(F.col("table") == "v002")
    from pyspark.sql import Window
    w = Window.partitionBy("table").orderBy(*[c.desc() for c in audit.delivery_order(converted)])
    current = converted.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("path", "entry_index")
    members = d.members.join(current, ["path", "entry_index"], "left_semi")
    return _v002_codes(_member_xml(d, members))


def tariffs_with_profile_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every target row with the current profile name."""
    codes = _current_v002(spark, tables_dir).select("record_index", _ascii_int(F.col("idpr")).alias("code"), "prname")
    names = codes.filter("code is not null").groupBy("code").agg(F.min_by("prname", "record_index").alias("name"))
    return tariffs.with_profile_names(_target(spark, tables_dir), names)


def code_valid_on_date(spark: SparkSession, tables_dir: str, day: str = "2024-06-15") -> DataFrame:
    """Profile codes of the current snapshot valid on a day."""
    codes = _current_v002(spark, tables_dir)
    first = codes.groupBy("idpr").agg(F.min_by(F.struct("prname", "datebeg", "dateend"), "record_index").alias("r"))
    beg = F.try_to_date(F.col("r.datebeg"), "dd.MM.yyyy")
    end = F.try_to_date(F.col("r.dateend"), "dd.MM.yyyy")
    real_beg = F.col("r.datebeg").rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$") & beg.isNotNull()
    open_end = F.col("r.dateend") == ""
    real_end = F.col("r.dateend").rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$") & end.isNotNull()
    d = F.to_date(F.lit(day))
    valid = real_beg & (open_end | real_end) & (beg <= d) & (open_end | (d <= end))
    return first.filter(valid).select("idpr", F.col("r.prname").alias("prname"), beg.alias("datebeg"),
                                      F.when(~open_end, end).alias("dateend"))


def code_table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the v002 profile table from each delivered snapshot to the next."""
    d = _delivery(spark, tables_dir)
    converted = audit.converted_members(d).filter(F.col("table") == "v002")
    from pyspark.sql import Window
    order = converted.select("path", "entry_index", "nsi_ot_per", "nsi_number", "modification_time") \
        .withColumn("seq", F.row_number().over(Window.orderBy(*audit.delivery_order(converted))))
    members = d.members.join(order.select("path", "entry_index"), ["path", "entry_index"], "left_semi")
    codes = _v002_codes(_member_xml(d, members))
    first = codes.groupBy("path", "idpr").agg(
        F.min_by(F.struct("prname", "datebeg", "dateend"), "record_index").alias("r"))
    snap = first.join(order.select("path", "seq"), "path")
    cur = snap.select("seq", "path", "idpr", F.col("r").alias("new"))
    prev = snap.select((F.col("seq") + 1).alias("seq"), F.col("path").alias("prev_path_row"), "idpr",
                       F.col("r").alias("old"))
    both = cur.join(prev, ["seq", "idpr"], "full_outer")
    # The inner joins with this and the previous snapshot keep only real pairs (no first, no past-last).
    paths = order.select("seq", F.col("path").alias("cur_path"))
    prev_paths = order.select((F.col("seq") + 1).alias("seq"), F.col("path").alias("prev_path"))
    both = both.join(paths, "seq").join(prev_paths, "seq")
    change = (F.when(F.col("old").isNull(), F.lit("added"))
              .when(F.col("new").isNull(), F.lit("removed"))
              .when(~F.col("old.prname").eqNullSafe(F.col("new.prname")), F.lit("renamed"))
              .when(~F.col("old.datebeg").eqNullSafe(F.col("new.datebeg"))
                    | ~F.col("old.dateend").eqNullSafe(F.col("new.dateend")), F.lit("redated")))
    return both.select(F.col("cur_path").alias("path"), "prev_path", "idpr", change.alias("change"),
                       F.col("old.prname").alias("old_name"), F.col("new.prname").alias("new_name")) \
        .filter(F.col("change").isNotNull())


# ---- conversions, sinks and ingest ------------------------------------------------------------------

def _work_dir(spark, name):
    from codebook.session import new_work_dir
    return new_work_dir(spark, name)


def convert_staged_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert staged XML files into CSV files; report each file's outcome."""
    from codebook.plans.convert import convert_staged_xml as run
    return run(_staged_xml(spark, tables_dir), _work_dir(spark, "staged-xml"))


def convert_staged_dbf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert staged DBF files into CSV files and field catalogs; report each file's outcome."""
    from codebook.plans.convert import convert_staged_dbf as run
    return run(_staged_dbf(spark, tables_dir), _work_dir(spark, "staged-dbf"))


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each accepted staged XML file as a fully quoted CSV; report header and row count."""
    from codebook.plans.convert import xml_csv_lines, xml_csv_report
    from codebook.sinks.files import write_lines
    from pyspark import StorageLevel
    files = _staged_xml(spark, tables_dir).filter(F.col("schema").isNotNull())
    from codebook.sources.xml_members import parse_xml
    parsed = parse_xml(files, mode="records").persist(StorageLevel.MEMORY_AND_DISK)
    out = _work_dir(spark, "write-csv")
    try:
        write_lines(xml_csv_lines(parsed, files, F.col("path")), f"{out}/csv")
        xml_csv_report(parsed, files).write.mode("overwrite").parquet(f"{out}/report")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/report")


def write_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON field catalog per converted staged DBF file."""
    from codebook.plans.convert import convert_staged_dbf as run
    out = _work_dir(spark, "catalogs")
    run(_staged_dbf(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/catalog_table")


def replace_by_load_key(spark: SparkSession, tables_dir: str, loaded_at: datetime.datetime = datetime.datetime(2026, 1, 1)) -> DataFrame:
    """Tariff target after replacing the load keys delivered in packages with their tmu records, stamped with ``loaded_at`` (UTC)."""
    from codebook.plans.ingest import reload_tariffs
    moment = loaded_at.replace(tzinfo=loaded_at.tzinfo or datetime.timezone.utc)
    return reload_tariffs(_delivery(spark, tables_dir), _target(spark, tables_dir), _work_dir(spark, "tariffs"), moment)


def tariff_key_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load key of the tariff target, the package that supplies its rows after an ingest (null if none does)."""
    from codebook.plans.ingest import tariff_sources
    return tariffs.key_sources(_target(spark, tables_dir), tariff_sources(_audited(spark, tables_dir)))


def reconcile_tariff_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tariffs that the target holds more or less often than the packages delivered them."""
    from codebook.plans.ingest import tariff_sources, tmu_batch
    delivery = _delivery(spark, tables_dir)
    return tariffs.reconcile(_target(spark, tables_dir), tmu_batch(delivery), tariff_sources(delivery))


def reload_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load key: rows before, arriving and after a tariff reload, and the action."""
    from codebook.plans.ingest import tmu_batch
    return tariffs.reload_impact(_target(spark, tables_dir), tmu_batch(_delivery(spark, tables_dir)))


def ingest_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivered package into stamped code tables, manifest, rejects, CSV, bundles and tariffs."""
    from codebook.plans.ingest import ingest_packages as run
    return run(_delivered(spark, tables_dir), _work_dir(spark, "ingest"), _target(spark, tables_dir))


def bundle_converted_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the converted bundle written for every valid package."""
    from codebook.plans.ingest import ingest_packages as run
    out = _work_dir(spark, "bundles")
    run(_delivered(spark, tables_dir), out)
    from codebook.plans.ingest import BUNDLE_ENTRY_DDL
    from codebook.sinks.tables import read_partitioned
    return read_partitioned(spark, f"{out}/bundle_entries", BUNDLE_ENTRY_DDL).drop("package_id")


def withdraw_packages(spark: SparkSession, tables_dir: str, paths: DataFrame | None = None) -> DataFrame:
    """Ingest every package, then undo packages: by default, the one delivered last of each load key."""
    from codebook.plans.ingest import ingest_packages as run
    from codebook.plans.ingest import withdraw_packages as withdraw
    delivery, out = _delivery(spark, tables_dir), _work_dir(spark, "withdrawn")
    run(delivery, out, _target(spark, tables_dir))
    if paths is None:
        opened = delivery.names.filter("valid").join(audit.bad_packages(delivery), "path", "left_anti")
        paths = opened.groupBy("nsi_ot_per", "nsi_number").agg(F.max(F.struct("modification_time", "path"))["path"].alias("path"))
    return withdraw(out, paths)


def migrate_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every package, add earlier CSV exports where no package supplies the load, and compare the others."""
    from codebook.plans.exports import migrate_csv_exports as migrate
    from codebook.plans.ingest import ingest_packages as run
    delivery, out = _delivery(spark, tables_dir), _work_dir(spark, "migrated")
    run(delivery, out)
    return migrate(read_files(spark, f"{tables_dir.rstrip('/')}/csv_exports.parquet"), delivery, out, _work_dir(spark, "exports"))


# ---- streams ------------------------------------------------------------------------------------

def package_arrivals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival notices per UTC day and status, counted by a streaming query."""
    from codebook.streaming.notices import package_arrivals
    return package_arrivals(spark, f"{tables_dir.rstrip('/')}/delivery_log.parquet", _work_dir(spark, "arrivals"))


def dedupe_delivery_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival notice of each package file, kept by a streaming query with per-path state."""
    from codebook.streaming.notices import first_notices
    return first_notices(spark, f"{tables_dir.rstrip('/')}/delivery_log.parquet", _work_dir(spark, "first-notices"))


def notice_size_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed notices whose size differs from the package file's length."""
    from codebook.streaming.notices import size_mismatches
    files = _table(spark, tables_dir, "nsi_packages").select("path", "length")
    return size_mismatches(spark, f"{tables_dir.rstrip('/')}/delivery_log.parquet", files,
                           _work_dir(spark, "size-mismatch"))


def ingest_packages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package files ingested by a streaming query; the accumulated ingest report."""
    from codebook.streaming.packages import ingest_stream
    work = _work_dir(spark, "ingest-stream")
    ingest_stream(spark, f"{tables_dir.rstrip('/')}/nsi_packages.parquet", _table(spark, tables_dir, "xsd_schemas"),
                  f"{work}/target", f"{work}/checkpoint", _target(spark, tables_dir))
    from codebook.plans.ingest import REPORT_DDL
    from codebook.sinks.tables import read_partitioned
    report = read_partitioned(spark, f"{work}/target/ingest_report", REPORT_DDL + ", package_id string")
    return report.drop("package_id") if report is not None else spark.createDataFrame([], REPORT_DDL)


# ---- further views of the delivered code tables -------------------------------------------------

def code_table_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current snapshot of every code table as long rows: table, path, record_index, column, value.

    XML tables give their flattened values; DBF tables their decoded field
    values with text cleaned as in conversion.  Lets users look up current
    codes without knowing each table's schema.
    """
    d = _delivery(spark, tables_dir)
    current = audit.latest_snapshot_per_table(d).select("table", "path")
    chosen = d.survivors.join(current, ["path", "table"]).select("path", "entry_index", "table")
    members = d.members.join(chosen.select("path", "entry_index"), ["path", "entry_index"], "left_semi")
    xml = xml_tables.flatten_records(_member_xml(d, members))
    dbf = dbf_tables.dbf_records(members.filter(F.col("ext") == "dbf"))
    dbf = dbf.select("path", "entry_index", "record_index", F.col("field").alias("column"),
                     F.when(F.col("type") == "C", dbf_tables.clean_expr(F.col("value"))).otherwise(F.col("value"))
                     .alias("value"))
    return xml.unionByName(dbf).join(chosen, ["path", "entry_index"]).select(
        "table", "path", "record_index", "column", "value")


def profile_code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile code of the current v002 snapshot: its name and how much of the tariff target uses it."""
    codes = _current_v002(spark, tables_dir).select("record_index", _ascii_int(F.col("idpr")).alias("profil"),
                                                     "prname")
    names = codes.filter("profil is not null").groupBy("profil").agg(
        F.min_by("prname", "record_index").alias("prname"))
    usage = _target(spark, tables_dir).filter(F.col("profil").isNotNull()).groupBy("profil").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("code_lpu").alias("providers"),
        F.count_distinct(F.struct("nsi_ot_per", "nsi_number")).alias("loads"))
    zero = F.lit(0).cast("long")
    return names.join(usage, "profil", "left").select(
        "profil", "prname", F.coalesce("rows", zero).alias("rows"), F.coalesce("providers", zero).alias("providers"),
        F.coalesce("loads", zero).alias("loads"))


def member_history_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable member of every code table across valid packages, in delivery order.

    One row per member with a table (survivor or not): table, path, entry_index,
    nsi_ot_per, nsi_number, sha256, records_read (audit count), survivor and
    delivery (1-based rank of its package among the table's deliveries by
    period, update number, file time and path).  Shows redeliveries and
    superseded duplicates next to the members that were loaded.
    """
    from pyspark.sql import Window
    d = _delivery(spark, tables_dir)
    manifest = audit.build_manifest(d).select("path", "entry_index", "nsi_ot_per", "nsi_number", "sha256",
                                             "records_read")
    members = d.members.filter(F.col("valid") & F.col("readable") & F.col("table").isNotNull()).select(
        "path", "entry_index", "table", "survivor", "modification_time")
    joined = members.join(manifest, ["path", "entry_index"])
    w = Window.partitionBy("table").orderBy(*audit.delivery_order(joined))
    return joined.withColumn("delivery", F.dense_rank().over(w)).select(
        "table", "path", "entry_index", "nsi_ot_per", "nsi_number", "sha256", "records_read", "survivor", "delivery")


def code_table_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code table and column, the type that holds the values of all deliveries, and how many of them have the column."""
    d = _delivery(spark, tables_dir)
    members = d.members.filter("survivor")
    leaves = F.transform("leaves", lambda x: F.struct(x["column"].alias("name"), xml_tables.spark_type_of(x["xsd_type"]).alias("type")))
    xml = d.with_table_schema(members.filter(F.col("ext") == "xml")).select("path", "entry_index", leaves.cast(layouts.LAYOUT_DDL).alias("layout"))
    fields = F.transform("fields", lambda f: F.struct(f["name"].alias("name"), layouts.dbf_type(f).alias("type")))
    dbf = decode_dbf(members.filter(F.col("ext") == "dbf"), mode="header", spread_first=False).select(
        "path", "entry_index", fields.cast(layouts.LAYOUT_DDL).alias("layout"))
    converted = audit.converted_members(d).select("path", "entry_index", "table")
    return layouts.merged_layouts(xml.unionByName(dbf).join(converted, ["path", "entry_index"]).select("table", "layout"))


def code_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that any code table ever had, with the deliveries between which it was in force."""
    d = _delivery(spark, tables_dir)
    return history.code_table_history(history.member_records(d, d.members.filter("survivor")), audit.converted_members(d))


def code_table_references(spark: SparkSession, tables_dir: str, share: float = 0.9) -> DataFrame:
    """Undeclared keys of the current code tables, and the columns with at least ``share`` of their values among them."""
    from codebook.session import stage
    rows = stage(code_table_snapshot_rows(spark, tables_dir), _work_dir(spark, "snapshot"))
    return references.code_table_references(rows, share)


def xml_conversion_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered XML member that converts: content of its records that no column takes, by kind and name."""
    d = _delivery(spark, tables_dir)
    converted = audit.converted_members(d).filter(F.col("ext") == "xml").select("path", "entry_index", "table")
    members = d.members.filter("survivor and ext = 'xml'").join(converted.drop("table"), ["path", "entry_index"], "left_semi")
    return xml_tables.conversion_losses(d.with_table_schema(members)).join(converted, ["path", "entry_index"]).select(
        "path", "entry_index", "table", "kind", "name", "pieces")
