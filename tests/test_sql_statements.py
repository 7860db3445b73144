"""Queries whose results plain SQL can state, compared with DuckDB over the same tables."""

import duckdb
import pytest

from codebook import jobs
from codebook.operators import packages, tariffs
from codebook.streaming import notices
from tests.conftest import rows_of

TABLES = ["nsi_packages", "delivery_log", "loaded_tariffs"]

CASES = [
    (jobs.scan_packages, packages.PACKAGE_LISTING_SQL),
    (jobs.parse_package_names, packages.PACKAGE_NAMES_SQL),
    (jobs.distinct_load_keys, packages.LOAD_KEYS_SQL),
    (jobs.stamp_period, packages.PERIOD_STAMP_SQL),
    (jobs.duplicate_deliveries, packages.REDELIVERED_FILES_SQL),
    (jobs.late_packages, packages.LATE_PACKAGES_SQL),
    (jobs.update_number_gaps, packages.UPDATE_GAPS_SQL),
    (jobs.first_notice_latency, packages.NOTICE_LATENCY_SQL),
    (jobs.target_load_history, tariffs.LOAD_HISTORY_SQL),
    (jobs.provider_tariff_summary, tariffs.PROVIDER_SUMMARY_SQL),
    (jobs.conflicting_tariffs, tariffs.CONFLICTING_TARIFFS_SQL),
    (jobs.tariff_changes_between_loads, tariffs.TARIFF_CHANGES_SQL),
    (jobs.package_arrivals_stream, notices.ARRIVALS_PER_DAY_SQL),
    (jobs.dedupe_delivery_notices, notices.FIRST_NOTICES_SQL),
    (jobs.notice_size_mismatch, notices.SIZE_MISMATCH_SQL),
]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    got = rows_of(job(spark, path).collect())
    want = rows_of(duck(path, sql))
    assert got == want
