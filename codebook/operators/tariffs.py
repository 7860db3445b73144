"""The tariff target: load history, summaries, conflicts, changes between loads and reference checks.

The target is partitioned logically by its load key (nsi_ot_per, nsi_number);
keys are strings, so '1' and '01' are different loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebook.functions.periods import period_sort_key, update_number

LOAD_KEY = ["nsi_ot_per", "nsi_number"]
NATURAL_KEY = ["code_lpu", "vid_mp", "usl_ok", "vozr", "profil", "code_usl"]
TARGET_COLUMNS = ["code_lpu", "vid_mp", "usl_ok", "vozr", "profil", "code_usl", "tarif", "tarif_d",
                  "ot_per_y", "ot_per_m", "ot_per_n", "nsi_ot_per", "nsi_number", "loaded_at"]


def _natural(df: DataFrame) -> DataFrame:
    """Natural key with null and '' age groups made the same (null)."""
    return df.withColumn("vozr", F.nullif(F.col("vozr"), F.lit("")))


def target_load_history(target: DataFrame) -> DataFrame:
    """Per load key: rows, rows without exact repeats, providers and first/last load time."""
    return target.groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*TARGET_COLUMNS)).alias("distinct_rows"),
        F.count_distinct("code_lpu").alias("providers"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def provider_tariff_summary(target: DataFrame) -> DataFrame:
    """Per load key and provider: rows, distinct services, null tariffs, min/max/sum of tariffs (exact)."""
    return target.groupBy(*LOAD_KEY, "code_lpu").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("code_usl").alias("services"),
        F.count_if(F.col("tarif").isNull()).alias("null_tarifs"),
        F.min("tarif").alias("min_tarif"),
        F.max("tarif").alias("max_tarif"),
        F.sum("tarif").cast("decimal(20,2)").alias("sum_tarif"),
    )


def conflicting_tariffs(target: DataFrame) -> DataFrame:
    """Groups of one load and natural key priced with two or more different tariffs."""
    grouped = _natural(target).groupBy(*LOAD_KEY, *NATURAL_KEY).agg(
        F.count_distinct("tarif").alias("n_values"), F.min("tarif").alias("min_tarif"),
        F.max("tarif").alias("max_tarif"))
    return grouped.filter(F.col("n_values") >= 2)


def load_order(target: DataFrame) -> DataFrame:
    """Distinct load keys numbered in load order: 20YY, MM, update as an integer, update as text.

    The key list is one row per load, so the global numbering runs over a
    small, already-aggregated table.
    """
    keys = target.select(*LOAD_KEY).distinct()
    w = Window.orderBy(period_sort_key(F.col("nsi_ot_per")), update_number(F.col("nsi_number")), F.col("nsi_number"))
    return keys.withColumn("seq", F.row_number().over(w))


def tariff_changes_between_loads(target: DataFrame) -> DataFrame:
    """Tariffs added, removed or changed from each load (by load order) to the next.

    Per load and natural key the tariff is the greatest non-null one.  Each
    load's table is full-outer-joined with the previous load's, shifted by one
    in load order, on (sequence, natural key); a null tariff against a value
    counts as a change.
    """
    per_load = _natural(target).groupBy(*LOAD_KEY, *NATURAL_KEY).agg(F.max("tarif").alias("tarif"))
    order = load_order(target)
    numbered = per_load.join(order, LOAD_KEY)
    cur = numbered.select(F.col("seq").alias("c_seq"), *[F.col(c).alias(f"c_{c}") for c in NATURAL_KEY],
                          F.col("tarif").alias("new_tarif"))
    prev = numbered.select((F.col("seq") + 1).alias("p_seq"), *[F.col(c).alias(f"p_{c}") for c in NATURAL_KEY],
                           F.col("tarif").alias("old_tarif"))
    # eqNullSafe keeps null parts of the natural key matching each other.
    cond = [F.col("c_seq") == F.col("p_seq")] + [F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}")) for c in NATURAL_KEY]
    both = cur.join(prev, cond, "full_outer")
    change = (F.when(F.col("p_seq").isNull(), F.lit("added"))
              .when(F.col("c_seq").isNull(), F.lit("removed"))
              .when(~F.col("old_tarif").eqNullSafe(F.col("new_tarif")), F.lit("changed")))
    out = both.select(F.coalesce("c_seq", "p_seq").alias("seq"),
                      *[F.coalesce(f"c_{c}", f"p_{c}").alias(c) for c in NATURAL_KEY],
                      change.alias("change"), "old_tarif", "new_tarif").filter(F.col("change").isNotNull())
    # Only pairs where both loads exist: the first load has no predecessor, the last none after it.
    here = order.select("seq", *LOAD_KEY)
    before = order.select((F.col("seq") + 1).alias("seq"), F.col("nsi_ot_per").alias("prev_ot_per"),
                          F.col("nsi_number").alias("prev_number"))
    return out.join(here, "seq").join(before, "seq").select(
        *LOAD_KEY, "prev_ot_per", "prev_number", *NATURAL_KEY, "change", "old_tarif", "new_tarif")


def approx_distinct_services_per_load(target: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per load: exact rows and HyperLogLog++ estimates of distinct services and providers."""
    return target.groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("code_usl", rsd).alias("services"),
        F.approx_count_distinct("code_lpu", rsd).alias("providers"),
    )


def tariff_quantiles_by_provider(target: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per provider: non-null tariff count and approximate median and 90th percentile (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("tarif").cast("double"), [0.5, 0.9], accuracy)
    return target.filter(F.col("tarif").isNotNull()).groupBy("code_lpu").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "code_lpu", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def unknown_providers(target: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Per load and provider: target rows whose code_lpu no provider table lists (exact comparison)."""
    known = known_codes.select(F.col("code").alias("code_lpu")).distinct()
    return target.join(known, "code_lpu", "left_anti").groupBy(*LOAD_KEY, "code_lpu").agg(
        F.count(F.lit(1)).alias("rows"))


def unknown_profiles(target: DataFrame, known_profiles: DataFrame) -> DataFrame:
    """Profile codes used by the target that no profile table defines, with their row counts."""
    known = known_profiles.select(F.col("code").alias("profil")).distinct()
    used = target.filter(F.col("profil").isNotNull()).groupBy("profil").agg(F.count(F.lit(1)).alias("rows"))
    return used.join(known, "profil", "left_anti")


def with_profile_names(target: DataFrame, names: DataFrame) -> DataFrame:
    """Every target row with the profile name of its profil (null when none); repeats kept.

    ``names``: one row per integer code (code, name).  The name table is a
    code table, bounded by the codes a profile list holds.
    """
    lookup = names.select(F.col("code").alias("profil"), F.col("name").alias("profile_name"))
    return target.join(lookup, "profil", "left").select(*TARGET_COLUMNS, "profile_name")


def reload_impact(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Per load key in the target or the batch: rows before, arriving and after, and the action."""
    before = target.groupBy(*LOAD_KEY).agg(F.count(F.lit(1)).alias("rows_before"))
    arriving = batch.groupBy(*LOAD_KEY).agg(F.count(F.lit(1)).alias("batch_rows"))
    both = before.join(arriving, LOAD_KEY, "full_outer")
    action = (F.when(F.col("rows_before").isNotNull() & F.col("batch_rows").isNotNull(), F.lit("replace"))
              .when(F.col("batch_rows").isNotNull(), F.lit("insert")).otherwise(F.lit("keep")))
    zero = F.lit(0).cast("long")
    return both.select(
        *LOAD_KEY, F.coalesce("rows_before", zero).alias("rows_before"),
        F.coalesce("batch_rows", zero).alias("batch_rows"),
        F.when(F.col("batch_rows").isNotNull(), F.col("batch_rows")).otherwise(F.col("rows_before")).alias("rows_after"),
        action.alias("action"))


def replace_by_load_key(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows whose load key is not in the batch, unchanged, plus every batch row.

    Idempotent: applying the result of one batch with the same batch again
    gives the same rows; an empty batch leaves the target as it was.
    """
    keys = batch.select(*LOAD_KEY).distinct()
    kept = target.join(keys, LOAD_KEY, "left_anti")
    return kept.select(*TARGET_COLUMNS).unionByName(batch.select(*TARGET_COLUMNS))


def key_sources(target: DataFrame, supplied: DataFrame) -> DataFrame:
    """Per load key of the target or of a package: the package (path, modification_time) that supplies it, else nulls.

    ``supplied`` has one row per load key that a package delivers tariffs for.
    """
    keys = target.select(*LOAD_KEY).union(supplied.select(*LOAD_KEY)).distinct()
    return keys.join(supplied.select(*LOAD_KEY, "path", "modification_time"), LOAD_KEY, "left")


def reconcile(target: DataFrame, batch: DataFrame, supplied: DataFrame) -> DataFrame:
    """Distinct tariffs of which the target holds another number of copies than the packages delivered.

    Only load keys that a package supplies are judged.  Both sides are added up
    in one pass, so a tariff with many copies never meets its copies in a join.
    """
    columns = [*NATURAL_KEY, "tarif", "tarif_d"]
    held = target.join(supplied.select(*LOAD_KEY), LOAD_KEY, "left_semi")
    sides = [_natural(rows).select(*LOAD_KEY, *columns, F.lit(mine).alias("mine"), F.lit(1 - mine).alias("theirs"))
             for rows, mine in ((held, 1), (batch, 0))]
    return sides[0].unionByName(sides[1]).groupBy(*LOAD_KEY, *columns).agg(
        F.sum("mine").alias("target_copies"), F.sum("theirs").alias("package_copies")).where("target_copies <> package_copies")


# Reference SQL (DuckDB dialect) stating what the tariff-target queries return.

LOAD_HISTORY_SQL = """
SELECT nsi_ot_per, nsi_number, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_tariffs x
                              WHERE x.nsi_ot_per = t.nsi_ot_per AND x.nsi_number = t.nsi_number)) AS distinct_rows,
       count(DISTINCT code_lpu) AS providers, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM loaded_tariffs t GROUP BY nsi_ot_per, nsi_number
"""

PROVIDER_SUMMARY_SQL = """
SELECT nsi_ot_per, nsi_number, code_lpu, count(*) AS rows, count(DISTINCT code_usl) AS services,
       count(*) FILTER (WHERE tarif IS NULL) AS null_tarifs, min(tarif) AS min_tarif, max(tarif) AS max_tarif,
       CAST(sum(tarif) AS DECIMAL(20, 2)) AS sum_tarif
FROM loaded_tariffs GROUP BY 1, 2, 3
"""

CONFLICTING_TARIFFS_SQL = """
SELECT nsi_ot_per, nsi_number, code_lpu, vid_mp, usl_ok, NULLIF(vozr, '') AS vozr, profil, code_usl,
       count(DISTINCT tarif) AS n_values, min(tarif) AS min_tarif, max(tarif) AS max_tarif
FROM loaded_tariffs GROUP BY 1, 2, 3, 4, 5, 6, 7, 8 HAVING count(DISTINCT tarif) >= 2
"""

TARIFF_CHANGES_SQL = """
WITH per AS (
  SELECT nsi_ot_per, nsi_number, code_lpu, vid_mp, usl_ok, NULLIF(vozr, '') AS vozr, profil, code_usl,
         max(tarif) AS tarif
  FROM loaded_tariffs GROUP BY 1, 2, 3, 4, 5, 6, 7, 8),
ord AS (
  SELECT nsi_ot_per, nsi_number,
         row_number() OVER (ORDER BY '20' || substr(nsi_ot_per, 3, 2) || substr(nsi_ot_per, 1, 2),
                                     TRY_CAST(nsi_number AS INTEGER), nsi_number) AS seq
  FROM (SELECT DISTINCT nsi_ot_per, nsi_number FROM loaded_tariffs)),
cur AS (SELECT per.*, ord.seq FROM per JOIN ord USING (nsi_ot_per, nsi_number)),
pairs AS (
  SELECT COALESCE(c.seq, p.seq + 1) AS seq,
         COALESCE(c.code_lpu, p.code_lpu) AS code_lpu, COALESCE(c.vid_mp, p.vid_mp) AS vid_mp,
         COALESCE(c.usl_ok, p.usl_ok) AS usl_ok, COALESCE(c.vozr, p.vozr) AS vozr,
         COALESCE(c.profil, p.profil) AS profil, COALESCE(c.code_usl, p.code_usl) AS code_usl,
         CASE WHEN p.seq IS NULL THEN 'added' WHEN c.seq IS NULL THEN 'removed'
              WHEN p.tarif IS DISTINCT FROM c.tarif THEN 'changed' END AS change,
         p.tarif AS old_tarif, c.tarif AS new_tarif
  FROM cur c FULL OUTER JOIN cur p
    ON c.seq = p.seq + 1 AND c.code_lpu IS NOT DISTINCT FROM p.code_lpu AND c.vid_mp IS NOT DISTINCT FROM p.vid_mp
   AND c.usl_ok IS NOT DISTINCT FROM p.usl_ok AND c.vozr IS NOT DISTINCT FROM p.vozr
   AND c.profil IS NOT DISTINCT FROM p.profil AND c.code_usl IS NOT DISTINCT FROM p.code_usl)
SELECT o.nsi_ot_per, o.nsi_number, q.nsi_ot_per AS prev_ot_per, q.nsi_number AS prev_number,
       code_lpu, vid_mp, usl_ok, vozr, profil, code_usl, change, old_tarif, new_tarif
FROM pairs JOIN ord o ON o.seq = pairs.seq JOIN ord q ON q.seq = pairs.seq - 1
WHERE change IS NOT NULL
"""
