"""Analyses over the stored tables beyond the two dashboards: monthly and weekly trends,
rankings, site history, loading efficiency, density grids and approximate statistics.

All of them are grouped aggregations with partial (map-side) aggregation; windows only run
over already aggregated rows (one per month, week or category), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.codebooks import AT_RISK, SATURATED, WELL_LOADED_MIN, fill_coefficient
from fieldops.operators.collection_reports import geo_points, is_problem
from fieldops.operators.common import count_if, month_of, rate, total


def dated_collections(df: DataFrame) -> DataFrame:
    return df.where(F.col("date_collecte").isNotNull())


def dated_deliveries(df: DataFrame) -> DataFrame:
    return df.where(F.col("date_livraison").isNotNull())


def monthly_department_summary(collections: DataFrame) -> DataFrame:
    """Rounds, visits, treatments, tyres, treatment rate and problems per month and department."""
    rows = dated_collections(collections).where(F.col("departement").isNotNull())
    agg = rows.groupBy(month_of("date_collecte").alias("month"), "departement").agg(
        F.count(F.lit(1)).alias("rounds"),
        total("points_visites").alias("visited"),
        total("points_traites").alias("treated"),
        total("pneus_collectes").alias("pneus"),
        count_if(is_problem()).alias("problems"),
    )
    return agg.select(
        "month",
        "departement",
        "rounds",
        "visited",
        "treated",
        "pneus",
        rate(F.col("treated"), F.col("visited")).alias("taux_traitement"),
        "problems",
    )


def supervisor_monthly_ranking(collections: DataFrame, k: int = 3) -> DataFrame:
    """The k supervisors with most tyres in each month (ties by handle)."""
    rows = dated_collections(collections).where(F.col("superviseur").isNotNull())
    per = rows.groupBy(month_of("date_collecte").alias("month"), "superviseur").agg(
        total("pneus_collectes").alias("pneus"), F.count(F.lit(1)).alias("sorties")
    )
    w = Window.partitionBy("month").orderBy(F.desc("pneus"), F.asc("superviseur"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "superviseur", "pneus", "sorties")


def commune_tyres(collections: DataFrame) -> DataFrame:
    """Rounds, tyres and first and last date per department and commune."""
    rows = dated_collections(collections).where(F.col("departement").isNotNull() & F.col("commune").isNotNull())
    return rows.groupBy("departement", "commune").agg(
        F.count(F.lit(1)).alias("rounds"),
        total("pneus_collectes").alias("pneus"),
        F.min("date_collecte").alias("first_date"),
        F.max("date_collecte").alias("last_date"),
    )


def collected_vs_delivered(collections: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Monthly tyres collected per department against tyres delivered from that origin."""
    collected = (
        dated_collections(collections)
        .where(F.col("departement").isNotNull())
        .groupBy(month_of("date_collecte").alias("month"), F.col("departement").alias("area"))
        .agg(total("pneus_collectes").alias("collected"))
    )
    delivered = (
        dated_deliveries(deliveries)
        .where(F.col("provenance").isNotNull())
        .groupBy(month_of("date_livraison").alias("month"), F.col("provenance").alias("area"))
        .agg(total("nombre_pneus").alias("delivered"))
    )
    both = collected.join(delivered, ["month", "area"], "full_outer").select(
        "month",
        "area",
        F.coalesce("collected", F.lit(0).cast("bigint")).alias("collected"),
        F.coalesce("delivered", F.lit(0).cast("bigint")).alias("delivered"),
    )
    both = both.withColumn("balance", F.col("collected") - F.col("delivered"))
    w = Window.partitionBy("area").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("cumulative_balance", F.sum("balance").over(w))


def latest_site_state(collections: DataFrame) -> DataFrame:
    """Latest reported state of every transit site (by date, then creation time, then id)."""
    rows = dated_collections(collections).where(F.length("site_transit") > 0)
    latest = F.max(F.struct("date_collecte", "created_at", "id", "etat_site"))
    agg = rows.groupBy("site_transit").agg(
        latest.alias("last"),
        F.count(F.lit(1)).alias("reports"),
        count_if(F.col("etat_site") == F.lit(SATURATED)).alias("saturated_reports"),
        count_if(F.col("etat_site") == F.lit(AT_RISK)).alias("risk_reports"),
    )
    return agg.select(
        "site_transit",
        F.col("last.date_collecte").alias("last_date"),
        F.col("last.etat_site").alias("last_state"),
        F.col("last.id").alias("last_id"),
        "reports",
        "saturated_reports",
        "risk_reports",
    )


def site_saturation_spells(df: DataFrame) -> DataFrame:
    """Runs of reported days on which a transit site was saturated; `end_date` is null if it still is.

    A day counts with its latest report; days without a report don't end a spell. Windows run over one
    row per site and day.
    """
    rows = df.where(F.col("date_collecte").isNotNull() & (F.col("site_transit") != ""))
    days = rows.groupBy("site_transit", "date_collecte").agg(F.max_by("etat_site", F.struct("created_at", "id")).alias("state"))
    by_day = Window.partitionBy("site_transit").orderBy("date_collecte")
    saturated = F.coalesce(F.col("state") == "Saturé", F.lit(False))
    days = days.withColumns({
        "saturated": saturated,
        "next_day": F.lead("date_collecte").over(by_day),
        "spell": F.count_if(~saturated).over(by_day),  # stays the same while the site is saturated
    })
    return days.where("saturated").groupBy("site_transit", "spell").agg(
        F.min("date_collecte").alias("start_date"),
        F.max("date_collecte").alias("last_date"),
        F.max_by("next_day", "date_collecte").alias("end_date"),
        F.count("*").alias("reported_days"),
    ).drop("spell")


def problem_monthly_trend(collections: DataFrame) -> DataFrame:
    """Monthly count of each problem type and its share of the month's rounds."""
    per = (
        dated_collections(collections)
        .groupBy(month_of("date_collecte").alias("month"), "type_probleme")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per = per.withColumn("rounds", F.sum("n").over(Window.partitionBy("month")))
    return per.where(is_problem()).select(
        "month", "type_probleme", "n", "rounds", (F.col("n") / F.col("rounds")).alias("share")
    )


def vehicle_fill_efficiency(deliveries: DataFrame) -> DataFrame:
    """Loading efficiency per vehicle combination and capacity."""
    rows = dated_deliveries(deliveries).where(F.col("type_vehicule").isNotNull() & F.col("capacite").isNotNull())
    coefficient = fill_coefficient(F.col("taux_remplissage"))
    agg = rows.groupBy("type_vehicule", "capacite").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(coefficient).alias("known_fill"),
        F.avg(coefficient).alias("mean_fill"),
        count_if(coefficient >= F.lit(WELL_LOADED_MIN)).alias("well_loaded"),
        total("nombre_pneus").alias("tyres"),
        F.coalesce(F.sum("tonnage"), F.lit(0)).alias("tonnage"),
    )
    trips = F.col("trips")
    return agg.select(
        "type_vehicule",
        "capacite",
        "trips",
        "known_fill",
        "mean_fill",
        (F.col("well_loaded") / trips * 100).alias("well_loaded_pct"),
        (F.col("tyres") / trips).alias("tyres_per_trip"),
        (F.col("tonnage").cast("double") / trips).alias("tonnage_per_trip"),
    )


def geo_grid_density(collections: DataFrame) -> DataFrame:
    """Rounds and tyres per cell of a hundredth of a degree."""
    points = geo_points(dated_collections(collections))
    cells = points.select(
        F.floor(F.col("latitude") * 100).cast("bigint").alias("cell_y"),
        F.floor(F.col("longitude") * 100).cast("bigint").alias("cell_x"),
        "pneus_collectes",
    )
    return cells.groupBy("cell_y", "cell_x").agg(
        F.count(F.lit(1)).alias("rounds"), total("pneus_collectes").alias("pneus")
    )


def supervisor_treatment_rates(collections: DataFrame) -> DataFrame:
    """Treatment rate per supervisor and their reports claiming more treated than visited."""
    rows = collections.where(F.col("superviseur").isNotNull())
    v, t, p = F.col("points_visites"), F.col("points_traites"), F.col("pneus_collectes")
    agg = rows.groupBy("superviseur").agg(
        total("points_visites").alias("visited"),
        total("points_traites").alias("treated"),
        count_if(v.isNotNull() & t.isNotNull() & (t > v)).alias("over_treated"),
        count_if((v < 0) | (t < 0) | (p < 0)).alias("negative_counts"),
    )
    return agg.select(
        "superviseur",
        "visited",
        "treated",
        rate(F.col("treated"), F.col("visited")).alias("taux_traitement"),
        "over_treated",
        "negative_counts",
    )


def department_weekly_trend(collections: DataFrame) -> DataFrame:
    """Weekly tyres per department (weeks start on Monday) and the four-week trailing average."""
    rows = dated_collections(collections).where(F.col("departement").isNotNull())
    weekly = rows.groupBy("departement", F.trunc("date_collecte", "week").alias("week_start")).agg(
        total("pneus_collectes").alias("pneus")
    )
    day = F.unix_date("week_start")
    w = Window.partitionBy("departement").orderBy(day).rangeBetween(-21, 0)
    return weekly.withColumn("avg_4w", F.sum("pneus").over(w) / F.lit(4.0))


def dwell_quantiles_approx(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of minutes on site per origin, each an observed value whose rank is
    within n/accuracy of the exact one; mergeable sketches, so it scales to any table size."""
    rows = dated_deliveries(deliveries).where(F.col("duree_minutes").isNotNull() & F.col("provenance").isNotNull())
    agg = rows.groupBy("provenance").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duree_minutes", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "provenance",
        "n",
        F.col("q")[0].cast("int").alias("q1"),
        F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )


def approx_distinct_quartiers(collections: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty neighbourhoods and transit sites per department.

    Uses HLL sketches (2^lg_k buckets, about 0.8 % standard error at the default): compact,
    mergeable partial aggregates whatever the number of rows or distinct values.
    """
    rows = dated_collections(collections).where(F.col("departement").isNotNull())

    def estimate(c: str):
        non_empty = F.when(F.length(c) > 0, F.col(c))
        return F.hll_sketch_estimate(F.hll_sketch_agg(non_empty, lg_k)).cast("double")

    return rows.groupBy("departement").agg(
        F.count(F.lit(1)).alias("rounds"),
        estimate("quartier").alias("quartiers"),
        estimate("site_transit").alias("sites"),
    )


def origin_weekly_trend(deliveries: DataFrame) -> DataFrame:
    """Weekly tyres and tonnage delivered per origin (weeks start on Monday), with the tyres'
    four-week trailing average (weeks without deliveries count 0)."""
    rows = dated_deliveries(deliveries).where(F.col("provenance").isNotNull())
    weekly = rows.groupBy("provenance", F.trunc("date_livraison", "week").alias("week_start")).agg(
        total("nombre_pneus").alias("pneus"),
        F.coalesce(F.sum("tonnage"), F.lit(0)).cast("decimal(28,3)").alias("tonnage"),
        F.count(F.lit(1)).alias("trips"),
    )
    w = Window.partitionBy("provenance").orderBy(F.unix_date("week_start")).rangeBetween(-21, 0)
    return weekly.withColumn("avg_4w", F.sum("pneus").over(w) / F.lit(4.0))


def handle_key(c: str):
    """A supervisor handle compared loosely: lower-cased, trimmed, inner spaces removed."""
    return F.lower(F.regexp_replace(F.col(c), r"\s+", ""))


def supervisor_handle_variants(collections: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Supervisor handles that differ only by letter case or spacing, with their rows per form.

    One row per (handle_key, variant) for keys written in more than one way across both stored
    tables; helps merge the roster before ranking supervisors.
    """
    both = collections.select(F.col("superviseur").alias("variant"), F.lit("collectes").alias("form")).unionByName(
        deliveries.select(F.col("superviseur").alias("variant"), F.lit("livraisons").alias("form"))
    ).where(F.length("variant") > 0)
    per = both.groupBy(handle_key("variant").alias("handle_key"), "variant").agg(
        count_if(F.col("form") == "collectes").alias("collection_rows"),
        count_if(F.col("form") == "livraisons").alias("delivery_rows"),
    )
    spelled = per.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("handle_key")))
    return spelled.where(F.col("spellings") > 1).select(
        "handle_key", "variant", "collection_rows", "delivery_rows", F.col("spellings").cast("int")
    )


# Check SQL (DuckDB dialect) over `collectes` and `livraisons_ctt`, used by the tests.

MONTHLY_DEPARTMENT_SUMMARY_SQL = """
SELECT month, departement, rounds, visited, treated, pneus,
       CASE WHEN visited > 0 THEN round_even(treated::DOUBLE / visited * 100, 1) ELSE 0.0 END AS taux_traitement,
       problems
FROM (SELECT CAST(date_trunc('month', date_collecte) AS DATE) AS month, departement, COUNT(*) AS rounds,
             CAST(COALESCE(SUM(points_visites), 0) AS BIGINT) AS visited,
             CAST(COALESCE(SUM(points_traites), 0) AS BIGINT) AS treated,
             CAST(COALESCE(SUM(pneus_collectes), 0) AS BIGINT) AS pneus,
             COUNT(*) FILTER (WHERE type_probleme IS NOT NULL AND type_probleme <> 'RAS') AS problems
      FROM collectes WHERE date_collecte IS NOT NULL AND departement IS NOT NULL GROUP BY 1, 2)
"""

SUPERVISOR_MONTHLY_RANKING_SQL = """
SELECT month, CAST(rk AS INTEGER) AS rank, superviseur, pneus, sorties
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY pneus DESC, superviseur) AS rk
      FROM (SELECT CAST(date_trunc('month', date_collecte) AS DATE) AS month, superviseur,
                   CAST(COALESCE(SUM(pneus_collectes), 0) AS BIGINT) AS pneus, COUNT(*) AS sorties
            FROM collectes WHERE date_collecte IS NOT NULL AND superviseur IS NOT NULL GROUP BY 1, 2))
WHERE rk <= 3
"""

COMMUNE_TYRES_SQL = """
SELECT departement, commune, COUNT(*) AS rounds, CAST(COALESCE(SUM(pneus_collectes), 0) AS BIGINT) AS pneus,
       MIN(date_collecte) AS first_date, MAX(date_collecte) AS last_date
FROM collectes
WHERE date_collecte IS NOT NULL AND departement IS NOT NULL AND commune IS NOT NULL
GROUP BY departement, commune
"""

COLLECTED_VS_DELIVERED_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', date_collecte) AS DATE) AS month, departement AS area,
                  CAST(COALESCE(SUM(pneus_collectes), 0) AS BIGINT) AS collected
           FROM collectes WHERE date_collecte IS NOT NULL AND departement IS NOT NULL GROUP BY 1, 2),
     d AS (SELECT CAST(date_trunc('month', date_livraison) AS DATE) AS month, provenance AS area,
                  CAST(COALESCE(SUM(nombre_pneus), 0) AS BIGINT) AS delivered
           FROM livraisons_ctt WHERE date_livraison IS NOT NULL AND provenance IS NOT NULL GROUP BY 1, 2),
     b AS (SELECT COALESCE(c.month, d.month) AS month, COALESCE(c.area, d.area) AS area,
                  COALESCE(collected, 0) AS collected, COALESCE(delivered, 0) AS delivered
           FROM c FULL OUTER JOIN d ON c.month = d.month AND c.area = d.area)
SELECT month, area, collected, delivered, collected - delivered AS balance,
       CAST(SUM(collected - delivered) OVER (PARTITION BY area ORDER BY month) AS BIGINT) AS cumulative_balance
FROM b
"""

LATEST_SITE_STATE_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY site_transit
                                        ORDER BY date_collecte DESC, created_at DESC NULLS LAST, id DESC,
                                                 etat_site DESC NULLS LAST) AS rk,
                  COUNT(*) OVER (PARTITION BY site_transit) AS reports,
                  COUNT(*) FILTER (WHERE etat_site = 'Saturé') OVER (PARTITION BY site_transit) AS saturated_reports,
                  COUNT(*) FILTER (WHERE etat_site = 'Risque') OVER (PARTITION BY site_transit) AS risk_reports
           FROM collectes WHERE date_collecte IS NOT NULL AND length(site_transit) > 0)
SELECT site_transit, date_collecte AS last_date, etat_site AS last_state, id AS last_id, reports, saturated_reports,
       risk_reports
FROM r WHERE rk = 1
"""

PROBLEM_MONTHLY_TREND_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', date_collecte) AS DATE) AS month, type_probleme FROM collectes
           WHERE date_collecte IS NOT NULL),
     r AS (SELECT month, COUNT(*) AS rounds FROM m GROUP BY month)
SELECT m.month, m.type_probleme, COUNT(*) AS n, ANY_VALUE(r.rounds) AS rounds, COUNT(*)::DOUBLE / ANY_VALUE(r.rounds) AS share
FROM m JOIN r ON m.month = r.month
WHERE m.type_probleme IS NOT NULL AND m.type_probleme <> 'RAS'
GROUP BY m.month, m.type_probleme
"""

VEHICLE_FILL_EFFICIENCY_SQL = """
WITH v AS (SELECT *, CASE taux_remplissage WHEN 'Plein' THEN 1.0 WHEN '3/4 plein' THEN 0.75
                       WHEN 'Moitié plein' THEN 0.5 WHEN '1/4 plein' THEN 0.25 WHEN 'Vide' THEN 0.0 END AS coef
           FROM livraisons_ctt
           WHERE date_livraison IS NOT NULL AND type_vehicule IS NOT NULL AND capacite IS NOT NULL)
SELECT type_vehicule, capacite, COUNT(*) AS trips, COUNT(coef) AS known_fill, AVG(coef)::DOUBLE AS mean_fill,
       (COUNT(*) FILTER (WHERE coef >= 0.75))::DOUBLE / COUNT(*) * 100 AS well_loaded_pct,
       COALESCE(SUM(nombre_pneus), 0)::DOUBLE / COUNT(*) AS tyres_per_trip,
       COALESCE(SUM(tonnage), 0)::DOUBLE / COUNT(*) AS tonnage_per_trip
FROM v GROUP BY type_vehicule, capacite
"""

GEO_GRID_DENSITY_SQL = """
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_y, CAST(floor(longitude * 100) AS BIGINT) AS cell_x,
       COUNT(*) AS rounds, CAST(COALESCE(SUM(COALESCE(pneus_collectes, 0)), 0) AS BIGINT) AS pneus
FROM collectes
WHERE date_collecte IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""

SUPERVISOR_TREATMENT_RATES_SQL = """
SELECT superviseur, visited, treated,
       CASE WHEN visited > 0 THEN round_even(treated::DOUBLE / visited * 100, 1) ELSE 0.0 END AS taux_traitement,
       over_treated, negative_counts
FROM (SELECT superviseur, CAST(COALESCE(SUM(points_visites), 0) AS BIGINT) AS visited,
             CAST(COALESCE(SUM(points_traites), 0) AS BIGINT) AS treated,
             COUNT(*) FILTER (WHERE points_traites > points_visites) AS over_treated,
             COUNT(*) FILTER (WHERE points_visites < 0 OR points_traites < 0 OR pneus_collectes < 0) AS negative_counts
      FROM collectes WHERE date_collecte IS NOT NULL AND superviseur IS NOT NULL GROUP BY superviseur)
"""

DEPARTMENT_WEEKLY_TREND_SQL = """
WITH w AS (SELECT departement, CAST(date_trunc('week', date_collecte) AS DATE) AS week_start,
                  CAST(COALESCE(SUM(pneus_collectes), 0) AS BIGINT) AS pneus
           FROM collectes WHERE date_collecte IS NOT NULL AND departement IS NOT NULL GROUP BY 1, 2)
SELECT departement, week_start, pneus,
       SUM(pneus) OVER (PARTITION BY departement ORDER BY week_start
                        RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) / 4.0 AS avg_4w
FROM w
"""

ORIGIN_WEEKLY_TREND_SQL = """
WITH w AS (SELECT provenance, CAST(date_trunc('week', date_livraison) AS DATE) AS week_start,
                  CAST(COALESCE(SUM(nombre_pneus), 0) AS BIGINT) AS pneus,
                  CAST(COALESCE(SUM(tonnage), 0) AS DECIMAL(28, 3)) AS tonnage, COUNT(*) AS trips
           FROM livraisons_ctt WHERE date_livraison IS NOT NULL AND provenance IS NOT NULL GROUP BY 1, 2)
SELECT provenance, week_start, pneus, tonnage, trips,
       SUM(pneus) OVER (PARTITION BY provenance ORDER BY week_start
                        RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) / 4.0 AS avg_4w
FROM w
"""

SUPERVISOR_HANDLE_VARIANTS_SQL = """
WITH b AS (SELECT superviseur AS variant, 'collectes' AS form FROM collectes WHERE length(superviseur) > 0
           UNION ALL
           SELECT superviseur, 'livraisons' FROM livraisons_ctt WHERE length(superviseur) > 0),
     p AS (SELECT lower(regexp_replace(variant, '\\s+', '', 'g')) AS handle_key, variant,
                  COUNT(*) FILTER (WHERE form = 'collectes') AS collection_rows,
                  COUNT(*) FILTER (WHERE form = 'livraisons') AS delivery_rows
           FROM b GROUP BY 1, 2)
SELECT handle_key, variant, collection_rows, delivery_rows, spellings
FROM (SELECT *, CAST(COUNT(*) OVER (PARTITION BY handle_key) AS INTEGER) AS spellings FROM p)
WHERE spellings > 1
"""

SITE_SATURATION_SPELLS_SQL = """
WITH days AS (
  SELECT site_transit, date_collecte AS day, COALESCE(etat_site = 'Saturé', FALSE) AS saturated
  FROM collectes WHERE date_collecte IS NOT NULL AND site_transit <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY site_transit, date_collecte ORDER BY created_at DESC NULLS LAST, id DESC) = 1),
ends AS (
  SELECT s.site_transit, s.day, (SELECT MIN(day) FROM days e WHERE e.site_transit = s.site_transit AND e.day > s.day
                                 AND NOT e.saturated) AS end_date
  FROM days s WHERE s.saturated)
SELECT site_transit, MIN(day) AS start_date, MAX(day) AS last_date, end_date, COUNT(*) AS reported_days
FROM ends GROUP BY site_transit, end_date
"""
