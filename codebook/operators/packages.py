"""Package deliveries over time: load keys, redeliveries, late packages, gaps and notice latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebook.functions.periods import period_sort_key, stamp_columns


def distinct_load_keys(names: DataFrame) -> DataFrame:
    """Distinct (nsi_ot_per, nsi_number) of valid packages, as written."""
    return names.filter("valid").select("nsi_ot_per", "nsi_number").distinct()


def stamp_period(names: DataFrame) -> DataFrame:
    """Period stamp (ot_per_y, ot_per_m, ot_per_n) of every valid package."""
    stamps = stamp_columns(F.col("nsi_ot_per"), F.col("nsi_number"))
    return names.filter("valid").select("path", *[v.alias(k) for k, v in stamps.items()])


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Package files delivered more than once with identical bytes (grouped by SHA-256)."""
    hashed = files.select("path", "modification_time", F.sha2("content", 256).alias("sha256"))
    return hashed.groupBy("sha256").agg(
        F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("path")).alias("paths"),
        F.min("modification_time").alias("first_time")).filter(F.col("files") >= 2)


def late_packages(names: DataFrame) -> DataFrame:
    """Valid packages overtaken by an earlier-arriving package of a later period.

    overtaken_by(p) counts valid packages q with a later period and a strictly
    earlier modification time.  Exact, without pairing packages: every q
    becomes a counter for each earlier period that occurs (a bounded number),
    and each package counts the counters of its own period that arrived
    before it with prefix sums partitioned by (period, arrival day) - a day
    total over earlier days plus a running count within the day.
    """
    valid = names.filter("valid").select("path", "nsi_ot_per", "nsi_number", "modification_time",
                                          period_sort_key(F.col("nsi_ot_per")).alias("pk"))
    periods = valid.select("pk").distinct().withColumn("pi", F.dense_rank().over(Window.orderBy("pk")) - 1)
    indexed = valid.join(periods, "pk")
    micros = F.unix_micros("modification_time")
    probes = indexed.select("path", F.col("pi").alias("x"), micros.alias("t"), F.lit(0).alias("c"))
    counters = indexed.filter(F.col("pi") > 0).select(
        F.lit(None).cast("string").alias("path"), F.explode(F.sequence(F.lit(0), F.col("pi") - 1)).alias("x"),
        micros.alias("t"), F.lit(1).alias("c"))
    events = probes.unionByName(counters).withColumn("day", F.floor(F.col("t") / F.lit(86400 * 1000000)))
    per_day = events.groupBy("x", "day").agg(F.sum("c").alias("n"))
    before_day = per_day.withColumn(
        "earlier", F.coalesce(F.sum("n").over(Window.partitionBy("x").orderBy("day")
                                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("x", "day").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    counted = events.withColumn("same_day", F.coalesce(F.sum("c").over(within), F.lit(0))).filter(F.col("c") == 0)
    totals = counted.join(before_day.select("x", "day", "earlier"), ["x", "day"]).select(
        "path", (F.col("earlier") + F.col("same_day")).cast("long").alias("overtaken_by"))
    return valid.join(totals, "path").filter(F.col("overtaken_by") > 0).select(
        "path", "nsi_ot_per", "nsi_number", "modification_time", "overtaken_by")


def update_number_gaps(names: DataFrame) -> DataFrame:
    """Per period, update numbers 1..max-1 that no package of the period carries."""
    numbers = names.filter("valid").select("nsi_ot_per", F.col("nsi_number").cast("int").alias("n"))
    per_period = numbers.groupBy("nsi_ot_per").agg(F.max("n").alias("top"), F.collect_set("n").alias("seen"))
    candidates = per_period.select("nsi_ot_per", "seen", F.explode(F.sequence(F.lit(1), F.col("top"))).alias("m"))
    return candidates.filter((F.col("m") < F.col("top")) & ~F.array_contains("seen", F.col("m"))) \
        .select("nsi_ot_per", F.col("m").cast("int").alias("missing_number"))


def first_notice_latency(notices: DataFrame, files: DataFrame) -> DataFrame:
    """Per package file with notices: first notice time and seconds since the file was written."""
    first = notices.groupBy("path").agg(F.min("event_time").alias("first_notice"))
    joined = files.select("path", "modification_time").join(first, "path")
    seconds = F.floor((F.unix_micros("first_notice") - F.unix_micros("modification_time")) / F.lit(1000000))
    return joined.select("path", "modification_time", "first_notice", seconds.cast("long").alias("latency_seconds"))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the
# package-level queries return; the tests compare each query with its statement.

PACKAGE_LISTING_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS package_name, modification_time, length
FROM nsi_packages
"""

PACKAGE_NAMES_SQL = """
WITH n AS (SELECT path, regexp_extract(path, '[^/]*$') AS package_name FROM nsi_packages)
SELECT path, package_name,
       regexp_full_match(package_name, '(?i)NSI[0-9]{4}[0-9]{1,3}\\.zip') AS valid,
       CASE WHEN regexp_full_match(package_name, '(?i)NSI[0-9]{4}[0-9]{1,3}\\.zip')
            THEN regexp_extract(package_name, '(?i)^NSI([0-9]{4})([0-9]{1,3})\\.zip$', 1) END AS nsi_ot_per,
       CASE WHEN regexp_full_match(package_name, '(?i)NSI[0-9]{4}[0-9]{1,3}\\.zip')
            THEN regexp_extract(package_name, '(?i)^NSI([0-9]{4})([0-9]{1,3})\\.zip$', 2) END AS nsi_number
FROM n
"""

_VALID_PACKAGES = """
WITH n AS (SELECT path, modification_time, regexp_extract(path, '[^/]*$') AS package_name FROM nsi_packages),
v AS (SELECT path, modification_time,
             regexp_extract(package_name, '(?i)^NSI([0-9]{4})([0-9]{1,3})\\.zip$', 1) AS nsi_ot_per,
             regexp_extract(package_name, '(?i)^NSI([0-9]{4})([0-9]{1,3})\\.zip$', 2) AS nsi_number
      FROM n WHERE regexp_full_match(package_name, '(?i)NSI[0-9]{4}[0-9]{1,3}\\.zip'))
"""

LOAD_KEYS_SQL = _VALID_PACKAGES + "SELECT DISTINCT nsi_ot_per, nsi_number FROM v"

PERIOD_STAMP_SQL = _VALID_PACKAGES + """
SELECT path, substr(nsi_ot_per, 3, 2) AS ot_per_y, substr(nsi_ot_per, 1, 2) AS ot_per_m, nsi_number AS ot_per_n FROM v
"""

REDELIVERED_FILES_SQL = """
SELECT sha256(content) AS sha256, count(*) AS files, list_sort(list(path)) AS paths,
       min(modification_time) AS first_time
FROM nsi_packages GROUP BY 1 HAVING count(*) >= 2
"""

LATE_PACKAGES_SQL = _VALID_PACKAGES + """,
k AS (SELECT *, '20' || substr(nsi_ot_per, 3, 2) || substr(nsi_ot_per, 1, 2) AS pk FROM v)
SELECT a.path, a.nsi_ot_per, a.nsi_number, a.modification_time, count(*) AS overtaken_by
FROM k a JOIN k b ON b.pk > a.pk AND b.modification_time < a.modification_time
GROUP BY 1, 2, 3, 4
"""

UPDATE_GAPS_SQL = _VALID_PACKAGES + """,
p AS (SELECT nsi_ot_per, CAST(nsi_number AS INTEGER) AS n FROM v),
t AS (SELECT nsi_ot_per, max(n) AS top FROM p GROUP BY 1),
c AS (SELECT nsi_ot_per, unnest(range(1, top)) AS m FROM t)
SELECT nsi_ot_per, CAST(m AS INTEGER) AS missing_number FROM c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.nsi_ot_per = c.nsi_ot_per AND p.n = c.m)
"""

NOTICE_LATENCY_SQL = """
SELECT f.path, f.modification_time, min(d.event_time) AS first_notice,
       CAST(floor(epoch_us(min(d.event_time)) / 1e6 - epoch_us(f.modification_time) / 1e6) AS BIGINT) AS latency_seconds
FROM nsi_packages f JOIN delivery_log d ON d.path = f.path
GROUP BY f.path, f.modification_time
"""
