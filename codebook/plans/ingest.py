"""Package ingest: every delivered package into period-stamped code tables, a manifest and rejects.

Outputs below ``target_root``:

- ``tables/`` and ``catalog/``: all code tables, and ``tariffs``, the tariff
  target, as loads that take effect together (see ``sinks.loads``).
- ``manifest/``: the audit manifest, partitioned by package; ``rejects/``:
  skipped packages and members with stage and reason.
- ``csv/`` and ``json/``: one CSV per converted member and one field catalog
  per converted DBF member; ``manifest_csv/``: one manifest with a header per
  package; ``bundles/``: one deflated archive per package.  File keys start with
  the package's id, as several packages may share a load key.

When several valid packages share a load key, each table's rows for that key
come from the latest of them (modification time, then path) that delivers
the table in convertible form, as if packages were loaded one by one in
delivery order.  Running twice over the same input leaves every table as it was.
"""

from __future__ import annotations

import datetime
import functools
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebook.functions.periods import stamp_columns
from codebook.functions.text import once
from codebook.operators import audit, dbf_tables
from codebook.operators.delivery import Delivery
from codebook.operators.layouts import LAYOUT_DDL, dbf_type
from codebook.operators.tariffs import LOAD_KEY, TARGET_COLUMNS
from codebook.operators.xml_tables import cast_value, spark_type_of
from codebook.plans.convert import csv_texts
from codebook.session import remove_own_folder, stage
from codebook.sinks.bundles import bundle_name, pack_bundles
from codebook.sinks.files import csv_line, field_catalog_json, write_documents, write_lines, write_texts
from codebook.sinks.loads import LoadStore, stamped
from codebook.sinks.tables import read_partitioned, replace_partitions
from codebook.sources.dbf import decode_dbf
from codebook.sources.xml_members import parse_xml

# Fields of the tmu tariff table and the types the tariff target holds them as.
TMU_COLUMNS = [("CODE_LPU", "string"), ("VID_MP", "int"), ("USL_OK", "int"), ("VOZR", "string"),
               ("PROFIL", "int"), ("CODE_USL", "string"), ("TARIF", "decimal(10,2)"), ("TARIF_D", "decimal(10,2)")]
TARIFF_LAYOUT = [{"name": c.lower(), "type": t} for c, t in TMU_COLUMNS] + [{"name": "loaded_at", "type": "timestamp"}]
#: The tariff target's name among the tables; tmu is the code table as delivered.
TARIFFS = "tariffs"

BUNDLE_ENTRY_DDL = "path string, bundle_name string, entry string, kind string, package_id string"
REPORT_DDL = "path string, nsi_ot_per string, nsi_number string, table string, format string, rows_loaded long"


def key_winners(converted: DataFrame) -> DataFrame:
    """Per load key and table, the converting member of the latest package (modification time, then path)."""
    w = Window.partitionBy(*LOAD_KEY, "table").orderBy(F.col("modification_time").desc(), F.col("path").desc())
    return converted.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def tariff_sources(delivery: Delivery) -> DataFrame:
    """The tmu member that supplies each load key of the tariff target."""
    return key_winners(audit.converted_members(delivery).filter((F.col("table") == "tmu") & (F.col("ext") == "dbf")))


def tmu_batch(delivery: Delivery, loaded_at=None) -> DataFrame:
    """Tariff rows a delivery brings: live tmu records of each load key's latest converting package."""
    winners = tariff_sources(delivery).select("path", "entry_index", *LOAD_KEY)
    # Superseded files are decoded too: their bytes would cost more in a join with the winners.
    members = delivery.members.filter("survivor AND table = 'tmu' AND ext = 'dbf'")
    typed = dbf_tables.cast_by_dbf(members, TMU_COLUMNS, clean=False, spread_first=False).join(F.broadcast(winners), ["path", "entry_index"])
    stamps = stamp_columns(F.col("nsi_ot_per"), F.col("nsi_number"))
    stamp_time = F.lit(loaded_at) if loaded_at is not None else F.current_timestamp()
    return typed.select(*[F.col(c.lower()) for c, _ in TMU_COLUMNS], *[v.alias(k) for k, v in stamps.items()],
                        *LOAD_KEY, stamp_time.cast("timestamp").alias("loaded_at"))


def _typed_field(position: int, fields: list, spark_type: str) -> F.Column:
    """One field of wide DBF records typed by its header (values that do not fit become null)."""
    return once(F.element_at("values", position + 1), lambda value: _typed_value(value, fields[position], spark_type))


def _typed_value(value: F.Column, field, spark_type: str) -> F.Column:
    v = F.nullif(F.trim(value), F.lit(""))
    if spark_type == "string":
        return dbf_tables.clean_expr(value)
    if spark_type == "date":
        return F.try_to_date(v, "yyyyMMdd")
    if spark_type == "boolean":
        return F.when(v.isin("T", "t", "Y", "y"), True).when(v.isin("F", "f", "N", "n"), False)
    if spark_type == "double":
        return F.when(v.rlike(dbf_tables.PLAIN_NUMBER), v.try_cast("double"))
    return dbf_tables.typed_dbf_value(value, _literal(field), spark_type)[0]


def _literal(field) -> F.Column:
    return F.struct(*(F.lit(field[c]).alias(c) for c in ("type", "length", "decimals")))


def ingest_packages(delivery: Delivery, target_root: str, loaded_tariffs: DataFrame | None = None,
                    loaded_at: datetime.datetime | None = None, profile: str = "compact") -> DataFrame:
    """Ingest every package; returns one row per converted (package, table) with the rows it holds.

    ``profile`` types DBF fields ('strict', 'register' or 'compact', see ``layouts.dbf_type``).
    """
    loaded_at = loaded_at or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    work = f"{target_root}/_work/{uuid.uuid4().hex[:12]}"
    # Expand archives once; every later step reads the staged members, also those of a delivery that stages its own.
    own = delivery.work_dir and delivery.keep_content and delivery.stage_entries
    staged = delivery if own else Delivery(delivery.files, delivery.xsd_schemas, work_dir=f"{work}/delivery")
    try:
        outcomes = audit.member_outcomes(staged)
        return _ingest(staged, target_root, outcomes, loaded_tariffs, loaded_at, work, profile)
    finally:
        remove_own_folder(delivery.files.sparkSession, work)


def _ingest(delivery, target_root, outcomes, loaded_tariffs, loaded_at, work, profile):
    spark = delivery.files.sparkSession
    store = LoadStore(spark, target_root)
    names = delivery.names.select("path", "nsi_ot_per", "nsi_number", "modification_time", "package_name")
    converted = outcomes.filter(F.col("reason").isNull()).join(names, "path")
    package_id = F.substring(F.sha2(F.col("path"), 256), 1, 16).alias("package_id")
    report = converted.select("path", *LOAD_KEY, "table", F.col("ext").alias("format"),
                              F.col("records").alias("rows_loaded"), package_id)
    manifest = audit.build_manifest(delivery)
    rejects = audit.collect_rejects(delivery).withColumn("package_id", package_id)
    writes = [
        lambda: replace_partitions(report, f"{target_root}/ingest_report", ["package_id"]),
        lambda: replace_partitions(rejects, f"{target_root}/rejects", ["package_id"]),
        lambda: write_manifest(manifest, target_root),
    ]

    # One parse of every surviving member feeds the typed tables; its CSV text feeds the CSV files and the bundles.
    survivors = delivery.members.filter("survivor")
    xml = delivery.with_table_schema(survivors.filter(F.col("ext") == "xml"))
    parsed = stage(parse_xml(xml, mode="records", spread_first=False), f"{work}/parsed")
    dbf = survivors.filter(F.col("ext") == "dbf")
    decoded = stage(decode_dbf(dbf, mode="wide", spread_first=False), f"{work}/decoded")

    headers = _headers(delivery, parsed, decoded, profile)
    loads = stage(store.missing(converted.select("path", "entry_index", "table", *LOAD_KEY, "modification_time", F.col("records").alias("rows"))
                                .join(headers, ["path", "entry_index"])), f"{work}/loads")
    entries = [loads.select("table", *LOAD_KEY, "path", "modification_time", "rows", "layout", "load")]

    # One write per table and header: as many as there are kinds of header, however many packages there are.
    for kind in loads.select("table", "layout", "leaves", "fields", "header").distinct().collect():
        writes.append(functools.partial(_write_records, store, kind, loads, parsed if kind["fields"] is None else decoded))
        if kind["table"] == "tmu" and kind["fields"] is not None and loaded_tariffs is not None:
            writes.append(functools.partial(_write_records, store, kind, loads, decoded, tariffs_at=loaded_at))
    if loaded_tariffs is not None:
        base, write = _first_tariffs(store, loaded_tariffs, work)
        writes.append(write)
        tmu = loads.filter((F.col("table") == "tmu") & F.col("fields").isNotNull()).select(*entries[0].columns)
        entries += [base, tmu.withColumns({"table": F.lit(TARIFFS), "layout": _layout_literal(TARIFF_LAYOUT)})]

    # CSV per converted member, catalogs per converted DBF member, one bundle per package.
    meta = stage(converted.select("path", "entry_index", "table", package_id), f"{work}/meta")
    key = F.concat_ws("/", F.col("package_id"), F.lit("csv"), F.concat(F.col("table"), F.lit(".csv")))
    catalogs = decoded.filter((F.col("kind") == "file") & F.col("fields").isNotNull()).join(meta, ["path", "entry_index"]) \
        .select("path", "table", "package_id", field_catalog_json(F.col("fields")).alias("document"))
    json_docs = catalogs.withColumn("file_key", F.concat_ws("/", "package_id", F.lit("json"),
                                                            F.concat(F.col("table"), F.lit(".json"))))
    writes.append(lambda: write_documents(json_docs, f"{target_root}/json"))

    def write_csv_and_bundles():
        texts = stage(csv_texts(xml, dbf, delivery.specs), f"{work}/csv").join(F.broadcast(meta), ["path", "entry_index"])
        run_concurrently([lambda: write_texts(texts.withColumn("file_key", key), f"{target_root}/csv"),
                          lambda: _write_bundles(delivery, texts, catalogs, target_root)])

    # The longest one first.
    run_concurrently([write_csv_and_bundles, *writes])

    # All tables change here, in one step: a stop before it leaves them as they were.
    store.add(entries)
    written = read_partitioned(spark, f"{target_root}/ingest_report", REPORT_DDL + ", package_id string")
    if written is None:
        return spark.createDataFrame([], REPORT_DDL)
    return written.drop("package_id").join(delivery.files.select("path"), "path", "left_semi")


def _first_tariffs(store: LoadStore, loaded_tariffs: DataFrame, work: str):
    """The target's rows from before any package, as loads not yet in the store, and the function that writes them."""
    loads = stage(store.missing(loaded_tariffs.groupBy(*LOAD_KEY).agg(F.count("*").alias("rows")).select(
        F.lit(TARIFFS).alias("table"), *LOAD_KEY, F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("timestamp").alias("modification_time"), "rows", _layout_literal(TARIFF_LAYOUT).alias("layout"))), f"{work}/first-tariffs")
    rows = loaded_tariffs.join(F.broadcast(loads.select(*LOAD_KEY, "load")), LOAD_KEY)
    return loads, lambda: store.write(TARIFFS, TARIFF_LAYOUT, rows, gather=True)


def reload_tariffs(delivery: Delivery, loaded_tariffs: DataFrame, target_root: str, loaded_at: datetime.datetime) -> DataFrame:
    """Brings the tariffs of a delivery into the target and returns it; only load keys that the delivery carries are written.

    The target starts as ``loaded_tariffs``.  A delivery that is there already, or an empty one, changes nothing.
    """
    store, work = LoadStore(delivery.files.sparkSession, target_root), f"{target_root}/_work/{uuid.uuid4().hex[:12]}"
    try:
        base, write = _first_tariffs(store, loaded_tariffs, work)
        loads = stage(store.missing(tariff_sources(delivery).select(
            F.lit(TARIFFS).alias("table"), *LOAD_KEY, "path", "modification_time", F.col("records").alias("rows"),
            _layout_literal(TARIFF_LAYOUT).alias("layout"))), f"{work}/loads")
        batch = tmu_batch(delivery, loaded_at).join(F.broadcast(loads.select(*LOAD_KEY, "load")), LOAD_KEY)
        run_concurrently([write, lambda: store.write(TARIFFS, TARIFF_LAYOUT, batch)])
        store.add([base, loads])
    finally:
        remove_own_folder(delivery.files.sparkSession, work)
    return store.read(TARIFFS).select(*TARGET_COLUMNS)


def withdraw_packages(target_root: str, paths: DataFrame) -> DataFrame:
    """Undoes the loads of packages (column path) in all tables of an ingest.

    Returns a row per load key and table whose rows came from one of them: what
    supplied them, what does now, and how many rows there were and are.  The
    tariff target is reported as tmu.
    """
    store = LoadStore(paths.sparkSession, target_root)
    columns = ["table", *LOAD_KEY, "path", "rows"]
    before = store.catalog().where("current").select(*columns)
    store.withdraw(paths)
    after = store.catalog().where("current").select(*columns[:3], F.col("path").alias("restored_path"), F.col("rows").alias("rows_after"))
    gone = before.join(paths.select("path").distinct(), "path", "left_semi").where(F.col("table") != "tmu")
    return gone.join(after, columns[:3], "left").select(
        *LOAD_KEY, F.when(F.col("table") == TARIFFS, "tmu").otherwise(F.col("table")).alias("table"), F.col("path").alias("withdrawn_path"),
        "restored_path", F.col("rows").alias("rows_before"), F.coalesce("rows_after", F.lit(0).cast("long")).alias("rows_after"))


def read_tariffs(spark, target_root: str) -> DataFrame:
    """The tariff target as it stands after the last ingest that ended."""
    return LoadStore(spark, target_root).read(TARIFFS).select(*TARGET_COLUMNS)


def _headers(delivery: Delivery, parsed: DataFrame, decoded: DataFrame, profile: str) -> DataFrame:
    """What each parsed member says of its columns: ``layout``, the schema's ``leaves`` or the DBF ``fields``, and both as text."""
    leaf = F.transform("leaves", lambda x: F.struct(x["column"].alias("name"), spark_type_of(x["xsd_type"]).alias("type")))
    xml = parsed.filter(F.col("kind") == "file").join(delivery.specs, F.col("schema") == F.col("file_name")).select(
        "path", "entry_index", leaf.cast(LAYOUT_DDL).alias("layout"), "leaves")
    names = F.transform("fields", lambda f: F.lower(f["name"]))
    once = F.filter("fields", lambda f, i: F.array_position(names, F.lower(f["name"])) == i + 1)
    field = F.transform(once, lambda f: F.struct(f["name"].alias("name"), F.coalesce(dbf_type(f, profile), F.lit("string")).alias("type")))
    dbf = decoded.filter(F.col("kind") == "file").select("path", "entry_index", field.cast(LAYOUT_DDL).alias("layout"), "fields")
    return xml.unionByName(dbf, allowMissingColumns=True).withColumn("header", F.to_json(F.struct("leaves", "fields")))


def _layout_literal(layout: list) -> F.Column:
    return F.array(*(F.struct(F.lit(c["name"]).alias("name"), F.lit(c["type"]).alias("type")) for c in layout)).cast(LAYOUT_DDL)


def _tariff_columns(places: dict[str, int], fields: list, loaded_at) -> list[F.Column]:
    """The tariff target's columns from wide tmu records; fields that the header lacks give null."""
    columns = [F.lit(loaded_at).cast("timestamp").alias("loaded_at")]
    for name, spark_type in TMU_COLUMNS:
        at = places.get(name.lower())
        value = F.lit(None) if at is None else once(
            F.element_at("values", at + 1), lambda v: dbf_tables.typed_dbf_value(v, _literal(fields[at]), spark_type)[0])
        columns.append(value.cast(spark_type).alias(name.lower()))
    return columns


def _write_records(store: LoadStore, kind, loads: DataFrame, parsed: DataFrame, tariffs_at=None) -> None:
    """Writes the records of all loads with one table and header, typed; with ``tariffs_at``, as loads of the tariff target."""
    # One row per member, so that the records stay where they are.
    mine = F.broadcast(loads.filter((F.col("table") == kind["table"]) & (F.col("header") == kind["header"])).select(
        "path", "entry_index", *LOAD_KEY, "load"))
    table, layout, fields, records = kind["table"], kind["layout"], kind["fields"], F.col("kind") == "record"
    if fields is None:
        records &= F.col("accepted")
        columns = [once(F.element_at("values", i + 1), lambda v: cast_value(v, leaf["xsd_type"])).alias(leaf["column"])
                   for i, leaf in enumerate(kind["leaves"])]
    else:
        places = {f["name"].lower(): i for i, f in reversed(list(enumerate(fields)))}
        if tariffs_at is None:
            columns = [_typed_field(places[c["name"].lower()], fields, c["type"]).alias(c["name"]) for c in layout]
        else:
            table, layout, columns = TARIFFS, TARIFF_LAYOUT, _tariff_columns(places, fields, tariffs_at)
    rows = stamped(parsed.filter(records).join(mine, ["path", "entry_index"]))
    store.write(table, layout, rows.select(*columns, "ot_per_y", "ot_per_m", "ot_per_n", *LOAD_KEY, "load"))


def write_manifest(manifest: DataFrame, target_root: str) -> DataFrame:
    """Keeps the manifest as a table and as one CSV file with a header per package; returns the packages' rows of the table."""
    keyed = manifest.withColumn("package_id", F.substring(F.sha2(F.col("path"), 256), 1, 16))
    replace_partitions(keyed, f"{target_root}/manifest", ["package_id"])
    written = manifest.sparkSession.read.schema(keyed.schema).parquet(f"{target_root}/manifest")
    write_lines(_manifest_lines(written), f"{target_root}/manifest_csv")
    return written.drop("package_id")


def _manifest_lines(manifest: DataFrame) -> DataFrame:
    """The manifest of every package as CSV lines (file_key, line_no, line), header first."""
    columns = [c for c in manifest.columns if c != "package_id"]
    key = F.concat("package_id", F.lit("/manifest.csv")).alias("file_key")
    texts = F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns))
    header = manifest.select(key, F.lit(-1).alias("line_no"), F.lit(",".join(columns)).alias("line")).distinct()
    return header.unionByName(manifest.select(key, F.col("entry_index").alias("line_no"), csv_line(texts, quote_all=False).alias("line")))


def run_concurrently(writes: list, workers: int = 8) -> None:
    """Run independent write jobs from several driver threads so their small stages overlap.

    Every write is waited for; the first failure is raised after all have ended.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()


def _write_bundles(delivery: Delivery, texts: DataFrame, catalogs: DataFrame, target_root: str) -> None:
    """One deflated archive per valid, readable package: csv/, json/, every schema in xsd/, and source/."""
    opened = delivery.names.filter("valid").join(audit.bad_packages(delivery), "path", "left_anti")
    packages = F.broadcast(opened.select("path", bundle_name(F.col("nsi_ot_per"), F.col("nsi_number")).alias("bundle_name")))
    csv_entries = texts.select("path", F.concat(F.lit("csv/"), F.col("table"), F.lit(".csv")).alias("entry"),
                                  F.lit("csv").alias("kind"), F.lit(1).alias("ord"),
                                  F.encode(F.concat(F.col("document"), F.lit("\n")), "UTF-8").alias("data"))
    json_entries = catalogs.select("path", F.concat(F.lit("json/"), F.col("table"), F.lit(".json")).alias("entry"),
                                   F.lit("json").alias("kind"), F.lit(2).alias("ord"),
                                   F.encode("document", "UTF-8").alias("data"))
    xsd = delivery.xsd_schemas.select(F.concat(F.lit("xsd/"), F.col("file_name")).alias("entry"),
                                      F.lit(3).alias("ord"), F.encode("content", "UTF-8").alias("data"))
    source = delivery.files.select("path", F.concat(F.lit("source/"), F.substring_index("path", "/", -1)).alias("entry"),
                                   F.lit("source").alias("kind"), F.lit(4).alias("ord"), F.col("content").alias("data"))
    entries = csv_entries.unionByName(json_entries).unionByName(source).join(packages, "path")
    # Only the schemas' names reach the driver; their bytes join each package's entries by name.
    names = F.array(*(F.lit(r["entry"]) for r in xsd.select("entry").collect())).cast("array<string>")
    schemas = packages.withColumn("entry", F.explode(names)).withColumn("kind", F.lit("xsd")).join(xsd, "entry")
    entries = entries.unionByName(schemas)
    package_id = F.substring(F.sha2(F.col("path"), 256), 1, 16).alias("package_id")
    listed = entries.select("path", "bundle_name", "entry", "kind")
    replace_partitions(listed.withColumn("package_id", package_id), f"{target_root}/bundle_entries", ["package_id"])
    replace_partitions(pack_bundles(entries).withColumn("package_id", package_id),
                       f"{target_root}/bundles", ["package_id"], gather=False)
