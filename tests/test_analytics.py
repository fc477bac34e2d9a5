"""Analyses against check SQL, and the approximate ones against exact answers."""

from __future__ import annotations

import pytest

from fieldops import jobs
from fieldops.operators import analytics as an
from oracle import duckdb_rows
from oracle import assert_same

CASES = [
    (jobs.monthly_department_summary, an.MONTHLY_DEPARTMENT_SUMMARY_SQL),
    (jobs.supervisor_monthly_ranking, an.SUPERVISOR_MONTHLY_RANKING_SQL),
    (jobs.commune_tyres, an.COMMUNE_TYRES_SQL),
    (jobs.collected_vs_delivered, an.COLLECTED_VS_DELIVERED_SQL),
    (jobs.latest_site_state, an.LATEST_SITE_STATE_SQL),
    (jobs.site_saturation_spells, an.SITE_SATURATION_SPELLS_SQL),
    (jobs.problem_monthly_trend, an.PROBLEM_MONTHLY_TREND_SQL),
    (jobs.vehicle_fill_efficiency, an.VEHICLE_FILL_EFFICIENCY_SQL),
    (jobs.geo_grid_density, an.GEO_GRID_DENSITY_SQL),
    (jobs.supervisor_treatment_rates, an.SUPERVISOR_TREATMENT_RATES_SQL),
    (jobs.department_weekly_trend, an.DEPARTMENT_WEEKLY_TREND_SQL),
    (jobs.origin_weekly_trend, an.ORIGIN_WEEKLY_TREND_SQL),
    (jobs.supervisor_handle_variants, an.SUPERVISOR_HANDLE_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analysis_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_bound(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, rows = duckdb_rows(
        data_dir,
        "SELECT provenance, list(duree_minutes ORDER BY duree_minutes) FROM livraisons_ctt "
        "WHERE date_livraison IS NOT NULL AND duree_minutes IS NOT NULL AND provenance IS NOT NULL GROUP BY 1",
    )
    values = dict(rows)
    got = {r.provenance: r for r in jobs.dwell_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(values)
    for prov, vals in values.items():
        n = len(vals)
        assert got[prov].n == n
        for p, q in ((0.25, got[prov].q1), (0.5, got[prov].median), (0.75, got[prov].q3)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, (prov, p, q)
            assert min(abs(r - p * n) for r in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, rows = duckdb_rows(
        data_dir,
        "SELECT departement, COUNT(*), COUNT(DISTINCT NULLIF(quartier, '')), COUNT(DISTINCT NULLIF(site_transit, '')) "
        "FROM collectes WHERE date_collecte IS NOT NULL AND departement IS NOT NULL GROUP BY 1",
    )
    got = {r.departement: r for r in jobs.approx_distinct_quartiers(spark, data_dir).collect()}
    assert set(got) == {r[0] for r in rows}
    for dept, rounds, quartiers, sites in rows:
        assert got[dept].rounds == rounds
        assert abs(got[dept].quartiers - quartiers) <= 0.05 * quartiers
        assert abs(got[dept].sites - sites) <= 0.05 * sites
