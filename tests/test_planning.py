"""Trucks on site and suspect tyre counts against check SQL and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldops import jobs
from fieldops.operators import planning
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(jobs.trucks_on_site, planning.TRUCKS_ON_SITE_SQL), (jobs.suspect_tyre_counts, planning.SUSPECT_TYRE_COUNTS_SQL)],
    ids=["trucks", "counts"],
)
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    found = job(spark, f"{data_root}/{folder}")
    assert found.count() > 0
    assert_same(found, f"{data_root}/{folder}", sql)


def test_trucks_overnight_and_at_the_same_minute(spark):
    first, second = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    rows = [(first, "08:00", "09:00"), (first, "09:00", "09:00"), (first, "23:50", "00:10"), (first, "11:00", "12:00"), (first, "12:00", "12:30"),
            (first, "8:00", "09:00"), (first, "24:00", "09:00"), (first, "08:00", None), (None, "08:00", "09:00"), (first, "08:00\n", "09:00")]
    found = planning.trucks_on_site(spark.createDataFrame(rows, "date_livraison date, heure_arrivee string, heure_depart string"))
    assert sorted(map(tuple, found.collect())) == [(first, 5, 2, "09:00", 2), (second, 1, 1, "00:00", 11)]
