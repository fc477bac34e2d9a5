"""Report jobs against check SQL over the stored tables, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from fieldops import jobs
from fieldops.operators import collection_reports as cr
from fieldops.operators import delivery_reports as dr
from oracle import assert_same

CASES = [
    (jobs.collection_kpis, cr.COLLECTION_KPIS_SQL),
    (jobs.tyres_by_department, cr.TYRES_BY_DEPARTMENT_SQL),
    (jobs.collection_mode_shares, cr.COLLECTION_MODE_SHARES_SQL),
    (jobs.site_state_shares, cr.SITE_STATE_SHARES_SQL),
    (jobs.collection_problem_counts, cr.COLLECTION_PROBLEM_COUNTS_SQL),
    (jobs.collection_supervisors, cr.COLLECTION_SUPERVISORS_SQL),
    (jobs.collection_geo_points, cr.COLLECTION_GEO_POINTS_SQL),
    (jobs.collection_geo_center, cr.COLLECTION_GEO_CENTER_SQL),
    (jobs.collection_daily_trend, cr.COLLECTION_DAILY_TREND_SQL),
    (jobs.top_collection_places, cr.TOP_COLLECTION_PLACES_SQL),
    (jobs.top_collection_words_compat, cr.TOP_COLLECTION_WORDS_COMPAT_SQL),
    (jobs.collection_detail, cr.COLLECTION_DETAIL_SQL),
    (jobs.support_requests, cr.SUPPORT_REQUESTS_SQL),
    (jobs.collection_date_bounds, cr.COLLECTION_DATE_BOUNDS_SQL),
    (jobs.collection_filter_options, cr.COLLECTION_FILTER_OPTIONS_SQL),
    (jobs.delivery_kpis, dr.DELIVERY_KPIS_SQL),
    (jobs.delivery_kpis_compat, dr.DELIVERY_KPIS_COMPAT_SQL),
    (jobs.tyres_by_origin, dr.TYRES_BY_ORIGIN_SQL),
    (jobs.vehicle_shares, dr.VEHICLE_SHARES_SQL),
    (jobs.capacity_shares, dr.CAPACITY_SHARES_SQL),
    (jobs.fill_level_counts, dr.FILL_LEVEL_COUNTS_SQL),
    (jobs.tonnage_by_origin, dr.TONNAGE_BY_ORIGIN_SQL),
    (jobs.delivery_supervisors, dr.DELIVERY_SUPERVISORS_SQL),
    (jobs.delivery_daily_trend, dr.DELIVERY_DAILY_TREND_SQL),
    (jobs.delivery_detail, dr.DELIVERY_DETAIL_SQL),
    (jobs.delivery_date_bounds, dr.DELIVERY_DATE_BOUNDS_SQL),
    (jobs.delivery_filter_options, dr.DELIVERY_FILTER_OPTIONS_SQL),
    (jobs.delivery_fill_coefficients, dr.DELIVERY_FILL_COEFFICIENTS_SQL),
    (jobs.dwell_distribution, dr.DWELL_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
