"""Transit sites against exhaustive search on small departments and the tyres of all rounds."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from fieldops import jobs
from fieldops.operators import site_plan
from fieldops.sources import tables

ROUNDS = "departement string, latitude double, longitude double, pneus_collectes int"


def km(a, b):
    """Spherical law of cosines, a formula other than the one under test."""
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    return 6371 * math.acos(max(-1, min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s))))


def used(rows):
    return [r for r in rows if r[0] and None not in r and r[3] > 0 and abs(r[1]) <= 90 and abs(r[2]) <= 180 and (r[1], r[2]) != (0, 0)]


def check_tyres(plan, rows):
    """Tyres and mean distances follow from the positions of the sites; returns the total way per department."""
    total = {}
    for place in {r[0] for r in used(rows)}:
        sites = sorted((p for p in plan if p.departement == place), key=lambda p: p.site_no)
        assert [p.site_no for p in sites] == list(range(1, len(sites) + 1))
        assert [p.tyres for p in sites] == sorted((p.tyres for p in sites), reverse=True) and sites[-1].tyres > 0
        own = [r for r in used(rows) if r[0] == place]
        assert sum(p.tyres for p in sites) == sum(r[3] for r in own)
        total[place] = sum(r[3] * min(km(r[1:3], (p.latitude, p.longitude)) for p in sites) for r in own)
        assert sum(p.tyres * p.mean_km for p in sites) == pytest.approx(total[place], abs=1e-2 * sum(r[3] for r in own))
    assert {p.departement for p in plan} == set(total)
    return total


@pytest.mark.parametrize("seed", range(3))
def test_sites_are_near_the_best_ones(spark, seed):
    """No choice of sites among the rounds' own positions is better; the best sites anywhere are at most half as far."""
    pick = random.Random(seed)
    rows = [("a", pick.uniform(14, 15), pick.uniform(-18, -17), pick.choice([1, 5, 200])) for _ in range(14)]
    rows += [("far", pick.choice([-40.0, 14.5, 14.6]) + pick.random() / 50, pick.uniform(-17.1, -17), 9) for _ in range(12)]
    rows += [("few", 1.0, 2.0, 3), ("few", 1.0, 2.0, 4), ("few", -1.0, 2.0, 5)]
    rows += [("few", 0.0, 0.0, 9), ("few", 91.0, 0.0, 9), ("few", None, 1.0, 9), ("few", 1.0, 1.0, -9), ("", 1.0, 1.0, 9), (None, 1.0, 1.0, 9)]
    plan = site_plan.transit_site_plan(spark.createDataFrame(rows, ROUNDS), 3).collect()
    total = check_tyres(plan, rows)
    for place in ("a", "far"):
        own = [r for r in rows if r[0] == place]
        best = min(sum(r[3] * min(km(r[1:3], s[1:3]) for s in sites) for r in own) for sites in itertools.combinations(own, 3))
        assert total[place] <= best * 1.001
    assert {(p.latitude, p.longitude, p.tyres) for p in plan if p.departement == "few"} == {(1.0, 2.0, 7), (-1.0, 2.0, 5)}


def test_merged_positions_give_equally_good_sites(spark, sf_dir, monkeypatch):
    rounds = tables.read_collections(spark, sf_dir).select("departement", "latitude", "longitude", "pneus_collectes")
    rows = [tuple(r) for r in rounds.collect()]
    exact = check_tyres(jobs.transit_site_plan(spark, sf_dir).collect(), rows)
    monkeypatch.setattr(site_plan, "MOST_POINTS", 150)
    merged = check_tyres(jobs.transit_site_plan(spark, sf_dir).collect(), rows)
    assert all(merged[place] <= 1.1 * exact[place] + 1 for place in exact)


def test_no_rounds_need_no_sites(spark):
    assert site_plan.transit_site_plan(spark.createDataFrame([], ROUNDS)).count() == 0
