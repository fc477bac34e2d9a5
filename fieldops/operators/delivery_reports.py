"""Delivery report: indicators, breakdowns, time-on-site statistics, daily trend, detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.codebooks import FILL_COEFFICIENTS, WELL_LOADED_MIN, fill_coefficient, fill_order
from fieldops.operators.common import category_counts, count_if, decimal_total, newest_first, ranked, total

DETAIL_COLUMNS = (
    "date_livraison",
    "provenance",
    "superviseur",
    "type_vehicule",
    "capacite",
    "taux_remplissage",
    "nombre_pneus",
    "tonnage",
    "heure_arrivee",
    "heure_depart",
    "duree_minutes",
    "observation",
)

# Display names of the detail listing, keyed by stored column name.
DETAIL_DISPLAY_NAMES = {
    "date_livraison": "Date",
    "provenance": "Provenance",
    "superviseur": "Superviseur",
    "type_vehicule": "Véhicule",
    "capacite": "Capacité",
    "taux_remplissage": "Remplissage",
    "nombre_pneus": "Pneus",
    "tonnage": "Tonnage (t)",
    "heure_arrivee": "Arrivée",
    "heure_depart": "Départ",
    "duree_minutes": "Durée (min)",
    "observation": "Observation",
}


def well_loaded(label: Column) -> Column:
    """A fill label whose coefficient is at least 3/4; false for unknown labels."""
    return F.coalesce(fill_coefficient(label) >= F.lit(WELL_LOADED_MIN), F.lit(False))


def well_loaded_compat(label: Column) -> Column:
    """The legacy well-loaded test: the text (null read as 'None') contains 100, 75 or plein."""
    return F.coalesce(label, F.lit("None")).rlike("(?i)100|75|plein")


def _kpis(df: DataFrame, tonnage: Column, loaded: Column) -> DataFrame:
    agg = df.agg(
        total("nombre_pneus").alias("total_livre"),
        F.count(F.lit(1)).alias("nb_voyages"),
        F.coalesce(F.sum(tonnage), F.lit(0)).alias("tonnage_sum"),
        F.avg("duree_minutes").alias("duree_avg"),
        count_if(loaded).alias("well_loaded"),
    )
    n = F.col("nb_voyages")
    return agg.select(
        "total_livre",
        "nb_voyages",
        F.bround(F.col("tonnage_sum"), 2).cast("decimal(20,2)").alias("tonnage_total"),
        F.when(n > 0, (F.col("total_livre") / n).cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias(
            "moyenne_par_voyage"
        ),
        F.coalesce(F.col("duree_avg").cast("bigint"), F.lit(0).cast("bigint")).alias("duree_moy"),
        F.when(n > 0, (F.col("well_loaded") / n * 100).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("taux_bien_charges"),
    )


def delivery_kpis(df: DataFrame, compat: bool = False) -> DataFrame:
    """The six headline indicators in one row; zeros on empty input.

    compat=True reproduces previously published figures: whole-tonne rounding per row before the
    sum, and its text test for well-loaded trucks.
    """
    if compat:
        return _kpis(df, F.bround(F.col("tonnage"), 0), well_loaded_compat(F.col("taux_remplissage")))
    return _kpis(df, F.col("tonnage"), well_loaded(F.col("taux_remplissage")))


def tyres_by_origin(df: DataFrame) -> DataFrame:
    sums = df.where(F.col("provenance").isNotNull()).groupBy("provenance").agg(total("nombre_pneus").alias("pneus"))
    return ranked(sums, F.asc("pneus"), F.asc("provenance"))


def vehicle_shares(df: DataFrame) -> DataFrame:
    return category_counts(df, "type_vehicule")


def capacity_shares(df: DataFrame) -> DataFrame:
    return category_counts(df, "capacite")


def fill_level_counts(df: DataFrame) -> DataFrame:
    """Deliveries per known fill level, ordered from full to empty; unseen levels absent."""
    known = df.where(F.col("taux_remplissage").isin(*FILL_COEFFICIENTS))
    counts = known.groupBy("taux_remplissage").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "taux_remplissage",
        "n",
        fill_order(F.col("taux_remplissage")).alias("level_order"),
        fill_coefficient(F.col("taux_remplissage")).alias("coefficient"),
    ).orderBy("level_order")


def tonnage_by_origin(df: DataFrame) -> DataFrame:
    sums = df.where(F.col("provenance").isNotNull()).groupBy("provenance").agg(decimal_total("tonnage").alias("tonnage"))
    return ranked(sums, F.desc("tonnage"), F.asc("provenance"))


def delivery_supervisors(df: DataFrame) -> DataFrame:
    sums = (
        df.where(F.col("superviseur").isNotNull())
        .groupBy("superviseur")
        .agg(
            total("nombre_pneus").alias("pneus"),
            F.count(F.lit(1)).alias("livraisons"),
            decimal_total("tonnage").alias("tonnage"),
        )
    )
    return ranked(sums, F.desc("pneus"), F.asc("superviseur"))


def daily_trend(df: DataFrame) -> DataFrame:
    """Tyres and tonnage per observed day, with the running tyre total (one row per day)."""
    daily = df.groupBy("date_livraison").agg(
        total("nombre_pneus").alias("pneus"), decimal_total("tonnage").alias("tonnage")
    )
    w = Window.orderBy("date_livraison").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumul_pneus", F.sum("pneus").over(w))


def _value_at_rank(rank: Column) -> Column:
    """Smallest value whose cumulative count reaches `rank`, over the group's histogram."""
    return F.min(F.when(F.col("cum") >= rank, F.col("v"))).over(Window.partitionBy("provenance"))


def dwell_distribution(df: DataFrame) -> DataFrame:
    """Box-plot statistics of minutes on site per origin.

    Quantiles interpolate at 1-based rank n*p + 0.5, clamped to the first and last value;
    whiskers are the furthest values within 1.5 IQR of the quartiles; outliers are listed
    ascending with repeats. The work runs on a histogram (count per origin and minute), so an
    origin holds at most one row per distinct duration however many deliveries it has.
    """
    values = df.where(F.col("duree_minutes").isNotNull() & F.col("provenance").isNotNull())
    hist = values.groupBy("provenance", F.col("duree_minutes").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    by_origin = Window.partitionBy("provenance")
    running = by_origin.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(running)).withColumn("n", F.sum("c").over(by_origin))
    n = F.col("n")
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        r = F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
        lo_rank = F.floor(r)
        hi_rank = F.least(lo_rank + 1, n)
        lo_v, hi_v = _value_at_rank(lo_rank), _value_at_rank(hi_rank)
        hist = hist.withColumn(name, lo_v + (r - lo_rank) * (hi_v - lo_v))
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    outside = (F.col("v") < lo_fence) | (F.col("v") > hi_fence)
    stats = hist.groupBy("provenance").agg(
        F.max("n").alias("n"),
        F.max("q1").cast("double").alias("q1"),
        F.max("median").cast("double").alias("median"),
        F.max("q3").cast("double").alias("q3"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.array_sort(F.collect_list(F.when(outside, F.struct("v", "c")))).alias("out"),
    )
    outliers = F.flatten(F.transform(F.col("out"), lambda x: F.array_repeat(x["v"], x["c"].cast("int"))))
    return stats.select(
        "provenance",
        "n",
        "q1",
        "median",
        "q3",
        F.col("lower_whisker").cast("int").alias("lower_whisker"),
        F.col("upper_whisker").cast("int").alias("upper_whisker"),
        outliers.cast("array<int>").alias("outliers"),
    )


def delivery_detail(df: DataFrame, display: bool = False) -> DataFrame:
    """The twelve-column detail listing with id, newest first then id ascending."""
    rows = newest_first(df.select("id", *DETAIL_COLUMNS), "date_livraison")
    if display:
        rows = rows.withColumnsRenamed(DETAIL_DISPLAY_NAMES)
    return rows


def fill_coefficients(df: DataFrame) -> DataFrame:
    """Every stored delivery with the numeric coefficient of its fill label."""
    coefficient = fill_coefficient(F.col("taux_remplissage"))
    return df.select(
        "id",
        "taux_remplissage",
        coefficient.alias("coefficient"),
        F.coalesce(coefficient >= F.lit(WELL_LOADED_MIN), F.lit(False)).alias("well_loaded"),
    )


# Check SQL (DuckDB dialect) of the default report over all dated rows, used by the tests
# to check the DataFrame jobs above on the stored delivery table registered as `livraisons_ctt`.

_WELL_LOADED = "taux_remplissage IN ('Plein', '3/4 plein')"
_WELL_LOADED_COMPAT = "regexp_matches(COALESCE(taux_remplissage, 'None'), '100|75|plein', 'i')"


def _kpis_sql(tonnage: str, loaded: str) -> str:
    return f"""
SELECT CAST(COALESCE(SUM(nombre_pneus), 0) AS BIGINT) AS total_livre,
       COUNT(*) AS nb_voyages,
       CAST(round_even(COALESCE(SUM({tonnage}), 0), 2) AS DECIMAL(20, 2)) AS tonnage_total,
       CASE WHEN COUNT(*) > 0 THEN CAST(trunc(COALESCE(SUM(nombre_pneus), 0)::DOUBLE / COUNT(*)) AS BIGINT)
            ELSE 0 END AS moyenne_par_voyage,
       COALESCE(CAST(trunc(AVG(duree_minutes)) AS BIGINT), 0) AS duree_moy,
       CASE WHEN COUNT(*) > 0
            THEN CAST(trunc((COUNT(*) FILTER (WHERE {loaded}))::DOUBLE / COUNT(*) * 100) AS BIGINT)
            ELSE 0 END AS taux_bien_charges
FROM livraisons_ctt WHERE date_livraison IS NOT NULL
"""


DELIVERY_KPIS_SQL = _kpis_sql("tonnage", _WELL_LOADED)
DELIVERY_KPIS_COMPAT_SQL = _kpis_sql("round_even(tonnage, 0)", _WELL_LOADED_COMPAT)

TYRES_BY_ORIGIN_SQL = """
SELECT provenance, pneus, CAST(ROW_NUMBER() OVER (ORDER BY pneus, provenance) AS INTEGER) AS position
FROM (SELECT provenance, CAST(COALESCE(SUM(nombre_pneus), 0) AS BIGINT) AS pneus
      FROM livraisons_ctt WHERE date_livraison IS NOT NULL AND provenance IS NOT NULL GROUP BY provenance)
"""


def _shares_sql(col: str) -> str:
    return f"""
SELECT {col}, n, n::DOUBLE / SUM(n) OVER () AS share,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, {col}) AS INTEGER) AS position
FROM (SELECT {col}, COUNT(*) AS n FROM livraisons_ctt
      WHERE date_livraison IS NOT NULL AND {col} IS NOT NULL GROUP BY {col})
"""


VEHICLE_SHARES_SQL = _shares_sql("type_vehicule")
CAPACITY_SHARES_SQL = _shares_sql("capacite")

FILL_LEVEL_COUNTS_SQL = """
SELECT taux_remplissage, COUNT(*) AS n,
       CAST(list_position(['Plein', '3/4 plein', 'Moitié plein', '1/4 plein', 'Vide'], taux_remplissage)
            AS INTEGER) AS level_order,
       CASE taux_remplissage WHEN 'Plein' THEN 1.0 WHEN '3/4 plein' THEN 0.75 WHEN 'Moitié plein' THEN 0.5
            WHEN '1/4 plein' THEN 0.25 ELSE 0.0 END AS coefficient
FROM livraisons_ctt
WHERE date_livraison IS NOT NULL AND taux_remplissage IN ('Plein', '3/4 plein', 'Moitié plein', '1/4 plein', 'Vide')
GROUP BY taux_remplissage
"""

TONNAGE_BY_ORIGIN_SQL = """
SELECT provenance, tonnage, CAST(ROW_NUMBER() OVER (ORDER BY tonnage DESC, provenance) AS INTEGER) AS position
FROM (SELECT provenance, CAST(COALESCE(SUM(tonnage), 0) AS DECIMAL(28, 3)) AS tonnage
      FROM livraisons_ctt WHERE date_livraison IS NOT NULL AND provenance IS NOT NULL GROUP BY provenance)
"""

DELIVERY_SUPERVISORS_SQL = """
SELECT superviseur, pneus, livraisons, tonnage,
       CAST(ROW_NUMBER() OVER (ORDER BY pneus DESC, superviseur) AS INTEGER) AS position
FROM (SELECT superviseur, CAST(COALESCE(SUM(nombre_pneus), 0) AS BIGINT) AS pneus, COUNT(*) AS livraisons,
             CAST(COALESCE(SUM(tonnage), 0) AS DECIMAL(28, 3)) AS tonnage
      FROM livraisons_ctt WHERE date_livraison IS NOT NULL AND superviseur IS NOT NULL GROUP BY superviseur)
"""

DELIVERY_DAILY_TREND_SQL = """
SELECT date_livraison, pneus, tonnage, CAST(SUM(pneus) OVER (ORDER BY date_livraison) AS BIGINT) AS cumul_pneus
FROM (SELECT date_livraison, CAST(COALESCE(SUM(nombre_pneus), 0) AS BIGINT) AS pneus,
             CAST(COALESCE(SUM(tonnage), 0) AS DECIMAL(28, 3)) AS tonnage
      FROM livraisons_ctt WHERE date_livraison IS NOT NULL GROUP BY date_livraison)
"""

DELIVERY_DETAIL_SQL = """
SELECT id, date_livraison, provenance, superviseur, type_vehicule, capacite, taux_remplissage, nombre_pneus,
       tonnage, heure_arrivee, heure_depart, duree_minutes, observation
FROM livraisons_ctt WHERE date_livraison IS NOT NULL
"""

DELIVERY_DATE_BOUNDS_SQL = """
SELECT MIN(date_livraison) AS min_date, MAX(date_livraison) AS max_date,
       COALESCE(MIN(date_livraison) IS NOT NULL, FALSE) AS whole_period
FROM livraisons_ctt
"""

DELIVERY_FILTER_OPTIONS_SQL = """
SELECT field, value, CAST(ROW_NUMBER() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'provenance' AS field, provenance AS value FROM livraisons_ctt WHERE provenance IS NOT NULL
      UNION SELECT DISTINCT 'type_vehicule', type_vehicule FROM livraisons_ctt WHERE type_vehicule IS NOT NULL)
"""

DELIVERY_FILL_COEFFICIENTS_SQL = """
SELECT id, taux_remplissage,
       CASE taux_remplissage WHEN 'Plein' THEN 1.0 WHEN '3/4 plein' THEN 0.75 WHEN 'Moitié plein' THEN 0.5
            WHEN '1/4 plein' THEN 0.25 WHEN 'Vide' THEN 0.0 END AS coefficient,
       COALESCE(taux_remplissage IN ('Plein', '3/4 plein'), FALSE) AS well_loaded
FROM livraisons_ctt
"""

DWELL_DISTRIBUTION_SQL = """
WITH v AS (
  SELECT provenance, duree_minutes AS x,
         ROW_NUMBER() OVER (PARTITION BY provenance ORDER BY duree_minutes) AS rk,
         COUNT(*) OVER (PARTITION BY provenance) AS n
  FROM livraisons_ctt
  WHERE date_livraison IS NOT NULL AND duree_minutes IS NOT NULL AND provenance IS NOT NULL),
r AS (
  SELECT provenance, n, p, LEAST(GREATEST(n * p + 0.5, 1.0), n) AS rr
  FROM (SELECT DISTINCT provenance, n FROM v), (VALUES (0.25), (0.5), (0.75)) t(p)),
q AS (
  SELECT r.provenance, r.n, r.p,
         lo.x + (r.rr - floor(r.rr)) * (hi.x - lo.x) AS qv
  FROM r
  JOIN v lo ON lo.provenance = r.provenance AND lo.rk = floor(r.rr)
  JOIN v hi ON hi.provenance = r.provenance AND hi.rk = LEAST(floor(r.rr) + 1, r.n)),
s AS (
  SELECT provenance, ANY_VALUE(n) AS n,
         MAX(qv) FILTER (WHERE p = 0.25) AS q1, MAX(qv) FILTER (WHERE p = 0.5) AS median,
         MAX(qv) FILTER (WHERE p = 0.75) AS q3
  FROM q GROUP BY provenance)
SELECT s.provenance, CAST(s.n AS BIGINT) AS n, s.q1::DOUBLE AS q1, s.median::DOUBLE AS median, s.q3::DOUBLE AS q3,
       CAST(MIN(v.x) FILTER (WHERE v.x >= s.q1 - 1.5 * (s.q3 - s.q1)) AS INTEGER) AS lower_whisker,
       CAST(MAX(v.x) FILTER (WHERE v.x <= s.q3 + 1.5 * (s.q3 - s.q1)) AS INTEGER) AS upper_whisker,
       COALESCE(list_sort(list(v.x) FILTER (WHERE v.x < s.q1 - 1.5 * (s.q3 - s.q1)
                                          OR v.x > s.q3 + 1.5 * (s.q3 - s.q1))), [])::INTEGER[] AS outliers
FROM s JOIN v ON v.provenance = s.provenance
GROUP BY s.provenance, s.n, s.q1, s.median, s.q3
"""
