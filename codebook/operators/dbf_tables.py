"""DBF code tables: records, field catalogs, cleaning, typing and value checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codebook.functions.names import DBF_MEMBER_PATTERN
from codebook.functions.periods import period_label, period_sort_key
from codebook.functions.text import clean_text as clean_expr
from codebook.functions.text import once
from codebook.sources.dbf import code_page_name, decode_dbf

# A plain decimal number: optional sign, digits, then an optional point and fraction digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Logical values a DBF L field may hold.
LOGICAL_VALUES = ["T", "F", "Y", "N", "t", "f", "y", "n", "?"]


def staged_dbf(staged_files: DataFrame) -> DataFrame:
    """Loose DBF files (extension dbf in any case) with their table name, null when the name does not qualify."""
    filename = F.substring_index("path", "/", -1)
    files = staged_files.select("path", "content").withColumn("filename", filename).filter(
        F.lower(F.substring_index("filename", ".", -1)) == "dbf")
    table = F.when(F.col("filename").rlike(DBF_MEMBER_PATTERN),
                   F.lower(F.regexp_extract("filename", DBF_MEMBER_PATTERN, 1)))
    return files.withColumn("table", table)


def dbf_records(files: DataFrame, only_fields: list[str] | None = None) -> DataFrame:
    """One row per live record and field of files whose header is complete: raw decoded text values."""
    decoded = decode_dbf(files, mode="long", only_fields=only_fields)
    return decoded.filter(F.col("kind") == "value").select(
        "path", "entry_index", "record_index", "position", "field", "type", "length", "decimals", "value")


def dbf_field_catalog(files: DataFrame) -> DataFrame:
    """One row per field descriptor of every file whose header is complete."""
    headers = decode_dbf(files, mode="header").filter((F.col("kind") == "file") & F.col("fields").isNotNull())
    return headers.select("path", "entry_index", F.posexplode("fields").alias("position", "f")).select(
        "path", "entry_index", F.col("position").cast("int").alias("position"), F.col("f.name").alias("name"),
        F.col("f.type").alias("type"), F.col("f.length").alias("length"), F.col("f.decimals").alias("decimals"))


def clean_text(records: DataFrame) -> DataFrame:
    """Text (C) values with line breaks turned into spaces and white-space runs collapsed."""
    return records.filter(F.col("type") == "C").withColumn("value", clean_expr(F.col("value")))


def integer_digits(value: Column) -> Column:
    """Digits before the point of a plain decimal number."""
    signed = value.startswith("-") | value.startswith("+")
    return F.length(F.substring_index(value, ".", 1)) - signed.cast("int")


def fits_number(value: Column, length: Column, decimals: Column) -> Column:
    """A plain decimal number whose integer digits fit the declared length less decimals."""
    return value.rlike(PLAIN_NUMBER) & (integer_digits(value) <= length - decimals)


def violates(value: Column, ftype: Column, length: Column, decimals: Column) -> Column:
    """True when a non-null value does not fit its declared DBF type."""
    number_bad = ~fits_number(value, length, decimals)
    date_bad = ~value.rlike(r"^[0-9]{8}$") | F.try_to_date(value, "yyyyMMdd").isNull()
    logical_bad = ~value.isin(*LOGICAL_VALUES)
    return (F.when(ftype.isin("N", "F"), number_bad)
            .when(ftype == "D", date_bad)
            .when(ftype == "L", logical_bad)
            .otherwise(F.lit(False)))


def dbf_value_violations(records: DataFrame) -> DataFrame:
    """Per file and field: values that do not fit the declared type, and the smallest such value."""
    bad = records.filter(F.col("value").isNotNull()).filter(
        violates(F.col("value"), F.col("type"), F.col("length"), F.col("decimals")))
    return bad.groupBy("path", "field", "type").agg(
        F.count(F.lit(1)).alias("violations"), F.min("value").alias("example"))


def replacement_character_report(files: DataFrame) -> DataFrame:
    """Per file and text field: values holding U+FFFD, the mark of bytes the code page could not decode."""
    decoded = decode_dbf(files, mode="long")
    pages = decoded.filter(F.col("kind") == "file").select(
        "path", F.coalesce(code_page_name(F.col("code_page")), F.lit("cp1251")).alias("code_page"))
    bad = decoded.filter((F.col("kind") == "value") & (F.col("type") == "C")
                         & F.col("value").contains("\ufffd"))
    counts = bad.groupBy("path", "field").agg(F.count(F.lit(1)).alias("bad_values"))
    return counts.join(pages, "path").select("path", "field", "code_page", "bad_values")


def duplicate_records_within_member(files: DataFrame) -> DataFrame:
    """Live records equal in every field (nulls equal) to an earlier record of the same file."""
    wide = decode_dbf(files, mode="wide").filter(F.col("kind") == "record").select(
        "path", "entry_index", "record_index", "values")
    # A partial aggregation collapses even a file of identical records before the shuffle; the join
    # back is an equi-join that AQE can split when one record value is hot.
    key = ["path", "entry_index", "values"]
    first = wide.groupBy(*key).agg(F.min("record_index").alias("first_index"), F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") > 1).select(*[F.col(k).alias(f"k_{k}") for k in key], "first_index")
    # Staged files have no entry index (null), so keys compare null-safely.
    on = [wide[k].eqNullSafe(first[f"k_{k}"]) for k in key]
    return wide.join(first, on).filter(F.col("record_index") > F.col("first_index")).select(
        "path", "record_index", "first_index")


def typed_dbf_value(value: Column, meta: Column, target: str) -> tuple[Column, Column]:
    """(typed value, bad flag) of one projected DBF value by the compact profile.

    N with no decimals becomes int, with decimals decimal(length, decimals)
    (then the target type); values that are not plain numbers fitting the
    declared precision, more decimals than declared included, become null and are flagged; blanks are null, not flagged.
    """
    v = F.nullif(F.trim(value), F.lit(""))
    ftype, length, decimals = meta["type"], meta["length"], meta["decimals"]
    if target == "string":
        return value, F.lit(False)
    fraction = F.rtrim(F.translate(F.when(v.contains("."), F.substring_index(v, ".", -1)).otherwise(""), "0", " "))
    ok = fits_number(v, length, decimals) & (F.length(fraction) <= decimals)
    as_decimal = v.try_cast("decimal(38,10)")
    typed = F.when(ok, as_decimal.try_cast(target))
    bad = v.isNotNull() & (ftype.isin("N", "F")) & ~F.coalesce(ok, F.lit(False))
    return typed, bad


def cast_by_dbf(files: DataFrame, columns: list[tuple[str, str]], clean: bool = True, spread_first: bool = True) -> DataFrame:
    """Live records typed by the compact profile, with the names of fields whose values did not fit.

    ``columns``: [(FIELD_NAME, spark_type), ...]; a field absent from a file's
    header gives null.  ``bad_fields`` lists offending fields in header order.
    """
    names = [n.upper() for n, _ in columns]
    wide = decode_dbf(files, mode="wide", only_fields=names, spread_first=spread_first).filter(F.col("kind") == "record")
    out = []
    flags = []
    for i, (name, target) in enumerate(columns):
        value = F.element_at("values", i + 1)
        meta = F.element_at("value_fields", i + 1)
        if target == "string":
            text = clean_expr(value) if clean else value
            out.append(text.alias(name.lower()))
            continue
        out.append(once(value, lambda v: typed_dbf_value(v, meta, target)[0]).alias(name.lower()))
        bad = once(value, lambda v: typed_dbf_value(v, meta, target)[1])
        flags.append(F.when(bad, F.struct(F.element_at("value_positions", i + 1).alias("pos"),
                                          meta["name"].alias("name"))))
    bad_sorted = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull())) if flags else F.array()
    return wide.select("path", "entry_index", "record_index", *out,
                       F.transform(bad_sorted, lambda x: x["name"]).alias("bad_fields"))


def dbf_layout_drift(headers: DataFrame) -> DataFrame:
    """Per table and field variant: first and last period carrying it and how many members did.

    ``headers``: one row per DBF member with table, nsi_ot_per and ``fields``.
    """
    fields = headers.select("table", "nsi_ot_per", F.explode("fields").alias("f"))
    keyed = fields.select("table", F.col("f.name").alias("field"), F.col("f.type").alias("type"),
                          F.col("f.length").alias("length"), F.col("f.decimals").alias("decimals"),
                          period_sort_key(F.col("nsi_ot_per")).alias("k"), period_label(F.col("nsi_ot_per")).alias("p"))
    return keyed.groupBy("table", "field", "type", "length", "decimals").agg(
        F.min_by("p", "k").alias("first_period"), F.max_by("p", "k").alias("last_period"),
        F.count(F.lit(1)).alias("members"))
