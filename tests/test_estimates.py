"""Approximate tariff statistics checked against exact values computed in DuckDB."""

import math

import duckdb
import pytest

from codebook import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = dict(duckdb.sql(f"""
        SELECT code_lpu, list_sort(list(CAST(tarif AS DOUBLE))) FROM '{path}/loaded_tariffs.parquet'
        WHERE tarif IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.code_lpu: r for r in jobs.tariff_quantiles_by_provider(spark, path).collect()}
    assert set(got) == set(exact)
    for code, values in exact.items():
        n = len(values)
        assert got[code].n == n
        for q, value in ((0.5, got[code].p50), (0.9, got[code].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = {(a, b): (rows, services, providers) for a, b, rows, services, providers in duckdb.sql(f"""
        SELECT nsi_ot_per, nsi_number, count(*), count(DISTINCT code_usl), count(DISTINCT code_lpu)
        FROM '{path}/loaded_tariffs.parquet' GROUP BY 1, 2""").fetchall()}
    got = jobs.approx_distinct_services_per_load(spark, path).collect()
    assert {(r.nsi_ot_per, r.nsi_number) for r in got} == set(exact)
    for r in got:
        rows, services, providers = exact[(r.nsi_ot_per, r.nsi_number)]
        assert r.rows == rows
        assert abs(r.services - services) <= 0.05 * services
        assert abs(r.providers - providers) <= 0.05 * providers
