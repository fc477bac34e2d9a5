"""Where transit sites should lie so that collected tyres travel as little as possible."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.session import ship_package, stored

EARTH_KM = 6371.0
MOST_POINTS = 5000  # points that stand for all positions of a department when its sites are placed
GRIDS = [2.0**-i for i in range(24, -6, -1)]  # degrees that the cells of a grid are wide, from a centimetre on
STARTS = 24
FINALISTS = 3
SITES = "departement string, site int, latitude double, longitude double"


def distance_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Great-circle distance (haversine formula)."""
    a, b = F.radians(latitude), F.radians(to_latitude)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(to_longitude - longitude) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def transit_site_plan(collections: DataFrame, k: int = 5) -> DataFrame:
    """`k` sites per department: position, tyres that go there and their mean distance, most tyres first.

    Every round's tyres go to the nearest site of their department. A department with at most `k` distinct positions
    gets a site at each. Used are rounds with a department, a positive tyre count and a valid position other than 0, 0.

    Tyres are summed per position first. A department with many positions is then merged on the finest grid that leaves
    at most about `MOST_POINTS` cells, each standing at its tyres' mean position, so one task can place its sites however many
    rounds it has. Tyres and distances are those of all positions.
    """
    ship_package(collections.sparkSession)
    used = collections.where(
        "departement != '' and pneus_collectes > 0 and abs(latitude) <= 90 and abs(longitude) <= 180 and (latitude != 0 or longitude != 0)"
    )
    positions = used.groupBy("departement", "latitude", "longitude").agg(F.sum("pneus_collectes").alias("tyres"))
    positions = stored(positions, "transit_site_plan")
    sites = _merged(positions).groupBy("departement").applyInPandas(lambda points: place_sites(points, k), SITES)
    sites = stored(sites, "transit_site_plan").groupBy("departement").agg(F.collect_list(F.struct("site", "latitude", "longitude")).alias("sites"))

    def visit(site: Column) -> Column:
        km = distance_km(F.col("latitude"), F.col("longitude"), site.latitude, site.longitude)
        return F.struct(km.alias("km"), site.site.alias("site"), site.latitude.alias("latitude"), site.longitude.alias("longitude"))

    nearest = positions.join(sites, "departement").select("departement", "tyres", F.array_min(F.transform("sites", visit)).alias("to"))
    plan = nearest.groupBy("departement", "to.site", "to.latitude", "to.longitude").agg(
        F.sum("tyres").alias("tyres"), (F.sum(F.col("to.km") * F.col("tyres")) / F.sum("tyres")).alias("mean_km")
    )
    number = F.row_number().over(Window.partitionBy("departement").orderBy(F.desc("tyres"), "site"))
    return plan.select("departement", number.alias("site_no"), "latitude", "longitude", "tyres", "mean_km")


def _merged(positions: DataFrame) -> DataFrame:
    """Positions as they are where a department has few, else merged by grid cell."""

    def cell(width: float | Column) -> Column:
        return F.struct(F.floor(F.col("latitude") / width).alias("y"), F.floor(F.col("longitude") / width).alias("x"))

    counts = positions.groupBy("departement").agg(
        F.count("*").alias("n"), *[F.approx_count_distinct(cell(width)).alias(f"n{i}") for i, width in enumerate(GRIDS)]
    )
    fine_enough = [F.when(F.col(f"n{i}") <= MOST_POINTS, F.lit(width)) for i, width in enumerate(GRIDS)]
    width = F.when(F.col("n") > MOST_POINTS, F.coalesce(*fine_enough, F.lit(GRIDS[-1])))
    positions = positions.join(counts.select("departement", width.alias("width")), "departement")
    as_it_is = F.when(F.col("width").isNull(), F.struct("latitude", "longitude"))
    key = F.struct(as_it_is.alias("position"), F.when(F.col("width").isNotNull(), cell(F.col("width"))).alias("cell"))
    means = [(F.sum(F.col(c) * F.col("tyres")) / F.sum("tyres")).alias(c) for c in ("latitude", "longitude")]
    return positions.groupBy("departement", key.alias("key")).agg(*means, F.sum("tyres").alias("tyres")).drop("key")


def place_sites(points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best of several weighted k-median solutions for one department's `points`."""
    points = points.sort_values(["latitude", "longitude"])  # the same result in every run
    weights, at = points["tyres"].to_numpy(float), unit_vectors(points["latitude"], points["longitude"])
    if len(points) <= k:
        sites = at
    else:
        random = np.random.default_rng(0)
        tried = [improve(at, weights, first_sites(at, weights, k, random), 1e-2) for _ in range(STARTS)]
        sites = min((improve(at, weights, sites, 1e-5) for _, sites in sorted(tried, key=lambda found: found[0])[:FINALISTS]), key=lambda found: found[0])[1]
    latitude, longitude = np.degrees(np.arcsin(np.clip(sites[:, 2], -1, 1))), np.degrees(np.arctan2(sites[:, 1], sites[:, 0]))
    if len(points) <= k:
        latitude, longitude = points["latitude"], points["longitude"]
    return pd.DataFrame({"departement": points["departement"].iloc[0], "site": range(len(sites)), "latitude": latitude, "longitude": longitude})


def unit_vectors(latitude, longitude) -> np.ndarray:
    a, b = np.radians(np.asarray(latitude)), np.radians(np.asarray(longitude))
    return np.column_stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)])


def angles(at: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Great-circle angle from every point to every site, exact for near ones too."""
    chords = np.sqrt(sum((at[:, None, i] - sites[None, :, i]) ** 2 for i in range(3)))
    return 2 * np.arcsin(np.minimum(chords / 2, 1))


def first_sites(at: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """Up to `k` different points, each drawn in proportion to the way its tyres would travel to those drawn before."""
    chosen = [random.choice(len(at), p=weights / weights.sum())]
    way = angles(at, at[chosen])[:, 0]
    while len(chosen) < k:
        pull = weights * way
        pull[chosen] = 0
        if not pull.sum() > 0:  # the other points lie where sites are already
            break
        chosen.append(random.choice(len(at), p=pull / pull.sum()))
        way = np.minimum(way, angles(at, at[chosen[-1:]])[:, 0])
    return at[chosen]


def improve(at: np.ndarray, weights: np.ndarray, sites: np.ndarray, least_gain: float) -> tuple[float, np.ndarray]:
    """Move every site towards the median of its tyres while that gains a share of `least_gain`; the total way and the sites.

    A move that would leave a site without tyres ends the search, so each site keeps some.
    """
    way = angles(at, sites)
    total, nearest = float(weights @ way.min(axis=1)), way.argmin(axis=1)
    for _ in range(50):
        moved = np.array([median(at[nearest == i], weights[nearest == i], site) for i, site in enumerate(sites)])
        way = angles(at, moved)
        cost, owner = float(weights @ way.min(axis=1)), way.argmin(axis=1)
        if cost >= total or len(np.unique(owner)) < len(sites):
            break
        gain, total, nearest, sites = 1 - cost / total, cost, owner, moved
        if gain < least_gain:
            break
    return total, sites


def median(at: np.ndarray, weights: np.ndarray, site: np.ndarray) -> np.ndarray:
    """A point with a smaller total way to `at` than `site`, if a few of Weiszfeld's steps on the sphere find one.

    They start halfway to the mean, because they can't leave a point of `at`. The nearest such point is tried as well.
    """
    best, least = site, float(weights @ angles(at, site[None])[:, 0])
    place = site + weights @ at / weights.sum()
    if not np.linalg.norm(place) > 0:
        return best
    place = place / np.linalg.norm(place)
    for _ in range(4):
        way = np.maximum(angles(at, place[None])[:, 0], 1e-10)
        towards = at - (at @ place)[:, None] * place
        towards /= np.maximum(np.linalg.norm(towards, axis=1), 1e-15)[:, None]
        step = (weights @ towards) / (weights / way).sum()
        length = np.linalg.norm(step)
        if length < 1e-9:
            break
        place = place * np.cos(length) + step / length * np.sin(length)
        place /= np.linalg.norm(place)
    for candidate in (place, at[angles(at, place[None])[:, 0].argmin()]):
        cost = float(weights @ angles(at, candidate[None])[:, 0])
        if cost < least:
            best, least = candidate, cost
    return best
