"""The delivery model: package files, their names, and the members inside them.

``Delivery`` builds each layer once as a lazy DataFrame.  Archives are
expanded in one pass and the members are hash-spread by (path, entry_index)
right after decompression; every later consumer reads that one exchange, which
Spark reuses, so no plan decompresses an archive twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebook.functions.names import file_name, member_basename, member_ext, member_table, package_key, schema_file_for
from codebook.session import stage
from codebook.sources.archive import expand_archives
from codebook.sources.files import spread
from codebook.sources.xsd import schema_specs


def parse_package_names(files: DataFrame) -> DataFrame:
    """Validate package file names; period (MMYY) and update number stay strings as written."""
    valid, period, number = package_key(F.col("path"))
    return files.withColumns({
        "package_name": file_name(F.col("path")),
        "valid": valid,
        "nsi_ot_per": period,
        "nsi_number": number,
    })


def route_members(entries: DataFrame) -> DataFrame:
    """XML and DBF entries (any case) with file name, extension and base name; directories dropped."""
    filename = file_name(F.col("member_name"))
    routed = entries.filter(F.col("opened") & ~F.col("is_dir")).withColumns({
        "filename": filename,
        "ext": member_ext(filename),
    })
    return routed.filter(F.col("ext").isin("xml", "dbf")).withColumn("basename", member_basename(F.col("filename")))


def resolve_table_names(members: DataFrame) -> DataFrame:
    """Adds ``table``: the lower-cased name prefix when the file name qualifies for conversion, else null."""
    return members.withColumn("table", member_table(F.col("filename"), F.col("ext")))


class Delivery:
    """All layers of one set of delivered package files and the schemas that read them.

    ``keep_content=False`` keeps only member metadata (names, sizes, times,
    checksums) for jobs that never read member bytes.  With ``work_dir`` (a
    folder below the shared checkpoint folder), the
    expanded members, the schema catalog and the member outcomes are written
    there once as Parquet and every later step scans them; without it they
    stay lazy and each plan recomputes what it uses.  ``stage_entries=False``
    keeps the members lazy in any case: jobs that read them once need no copy of them.
    """

    def __init__(self, files: DataFrame, xsd_schemas: DataFrame | None = None, work_dir: str | None = None,
                 keep_content: bool = True, stage_entries: bool = True):
        self.files = files
        self.xsd_schemas = xsd_schemas
        self.work_dir = work_dir
        self.keep_content = keep_content
        self.stage_entries = stage_entries
        self.cache: dict[str, DataFrame] = {}

    def staged(self, name: str, build) -> DataFrame:
        """``build()`` written once below work_dir (when set) and read back; lazy otherwise."""
        if name not in self.cache:
            df = build()
            self.cache[name] = stage(df, f"{self.work_dir}/{name}") if self.work_dir else df
        return self.cache[name]

    @cached_property
    def names(self) -> DataFrame:
        """One row per package file: path, package_name, valid, nsi_ot_per, nsi_number, modification_time."""
        return parse_package_names(self.files.select("path", "modification_time", "length"))

    @cached_property
    def entries(self) -> DataFrame:
        """Expanded archives of all files (names are not checked), spread over the cluster.

        Carries the package columns; ``opened`` false marks a file that is not a readable ZIP.
        """
        packages = parse_package_names(self.files.select("path", "modification_time", "content"))
        exts = ("xml", "dbf") if self.keep_content else ()
        expanded = spread(expand_archives(packages, content_exts=exts), "path", "entry_index")
        return self.staged("entries", lambda: expanded) if self.stage_entries else expanded

    @cached_property
    def unopened(self) -> DataFrame:
        """Paths of files that don't open as a ZIP."""
        if self.stage_entries:
            return self.entries.filter(~F.col("opened")).select("path")
        return expand_archives(self.files.select("path", "content"), content_exts=()).filter(~F.col("opened")).select("path")

    @cached_property
    def routed(self) -> DataFrame:
        """Routed XML/DBF members of all archives with table names (bytes included)."""
        return resolve_table_names(route_members(self.entries))

    @cached_property
    def members(self) -> DataFrame:
        """Routed members; ``survivor`` marks the one that supplies each table of each valid package."""
        return self.routed.withColumn("survivor", F.col("valid") & F.col("survivor"))

    @cached_property
    def survivors(self) -> DataFrame:
        """(path, table, entry_index, ext) of the member that supplies each table of each valid package."""
        return self.members.filter("survivor").select("path", "table", "entry_index", "ext")

    @cached_property
    def specs(self) -> DataFrame:
        return self.staged("specs", lambda: schema_specs(self.xsd_schemas))

    def with_table_schema(self, members: DataFrame) -> DataFrame:
        """XML members joined to the schema their file name asks for (first four characters + '.xsd')."""
        specs = self.specs.select(
            F.col("file_name").alias("schema"), "root", "record_tag", "steps", "columns", "group_steps",
            "group_leaves", "usable", "leaves", "groups")
        keyed = members.withColumn("schema_key", schema_file_for(F.col("filename")))
        return keyed.join(specs, keyed["schema_key"] == specs["schema"], "left").drop("schema_key")

    def with_basename_schema(self, members: DataFrame) -> DataFrame:
        """Members joined to the schema named by their base name (basename + '.xsd'), as the audit does."""
        specs = self.specs.select(F.col("file_name").alias("audit_schema"), F.col("record_tag").alias("audit_tag"))
        keyed = members.withColumn("schema_key", F.concat(F.col("basename"), F.lit(".xsd")))
        return keyed.join(specs, keyed["schema_key"] == specs["audit_schema"], "left").drop("schema_key")
