"""Collection report: indicators, breakdowns, daily trend, place ranking, map data, detail.

Every function takes the (already filtered) collection table and returns a small DataFrame.
Aggregations use partial (map-side) aggregation, so a department or supervisor holding a
large share of the rows costs one pre-aggregated row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.codebooks import AT_RISK, NOTHING_TO_REPORT, SATURATED, SUPPORT_YES
from fieldops.operators.common import (
    category_counts,
    count_if,
    newest_first,
    ranked,
    rate,
    total,
)

DETAIL_COLUMNS = (
    "date_collecte",
    "departement",
    "commune",
    "superviseur",
    "points_visites",
    "points_traites",
    "pneus_collectes",
    "taux_traitement",
    "mode_collecte",
    "etat_site",
    "type_probleme",
)

# Display names of the detail listing, keyed by stored column name.
DETAIL_DISPLAY_NAMES = {
    "date_collecte": "Date",
    "departement": "Département",
    "commune": "Commune",
    "superviseur": "Superviseur",
    "points_visites": "Pts visités",
    "points_traites": "Pts traités",
    "pneus_collectes": "Pneus",
    "taux_traitement": "Taux (%)",
    "mode_collecte": "Mode",
    "etat_site": "État site",
    "type_probleme": "Problème",
}


def is_problem(col: str = "type_probleme"):
    """A reported problem: non-null and not 'nothing to report'; empty text counts."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(NOTHING_TO_REPORT))


def treatment_rate(df: DataFrame) -> DataFrame:
    """Adds taux_traitement = treated / visited x 100 (half-even, one decimal), 0 unless visited > 0."""
    return df.withColumn("taux_traitement", rate(F.col("points_traites"), F.col("points_visites")))


def collection_kpis(df: DataFrame) -> DataFrame:
    """The nine headline indicators in one row; zeros on empty input."""
    agg = df.agg(
        total("pneus_collectes").alias("total_pneus"),
        total("points_visites").alias("total_points_visites"),
        total("points_traites").alias("total_points_traites"),
        F.count(F.lit(1)).alias("nb_collectes"),
        count_if(F.col("etat_site") == F.lit(SATURATED)).alias("sites_satures"),
        count_if(F.col("etat_site") == F.lit(AT_RISK)).alias("sites_risque"),
        count_if(F.col("besoin_appui") == F.lit(SUPPORT_YES)).alias("besoins_appui"),
        count_if(is_problem()).alias("problems"),
    )
    return agg.select(
        "total_pneus",
        "total_points_visites",
        "total_points_traites",
        rate(F.col("total_points_traites"), F.col("total_points_visites")).alias("taux_traitement_global"),
        "nb_collectes",
        "sites_satures",
        "sites_risque",
        "besoins_appui",
        rate(F.col("problems"), F.col("nb_collectes")).alias("taux_problemes"),
    )


def tyres_by_department(df: DataFrame) -> DataFrame:
    """Tyres per department, smallest first."""
    sums = df.where(F.col("departement").isNotNull()).groupBy("departement").agg(total("pneus_collectes").alias("pneus"))
    return ranked(sums, F.asc("pneus"), F.asc("departement"))


def mode_shares(df: DataFrame) -> DataFrame:
    return category_counts(df, "mode_collecte")


def site_state_shares(df: DataFrame) -> DataFrame:
    return category_counts(df, "etat_site")


def problem_counts(df: DataFrame) -> DataFrame:
    """Rounds per reported problem type, most frequent first."""
    counts = df.where(is_problem()).groupBy("type_probleme").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, F.desc("n"), F.asc("type_probleme"))


def collection_supervisors(df: DataFrame) -> DataFrame:
    """Tyres and rounds per supervisor handle as stored, most tyres first."""
    sums = (
        df.where(F.col("superviseur").isNotNull())
        .groupBy("superviseur")
        .agg(total("pneus_collectes").alias("pneus"), F.count(F.lit(1)).alias("sorties"))
    )
    return ranked(sums, F.desc("pneus"), F.asc("superviseur"))


def geo_points(df: DataFrame) -> DataFrame:
    """Rounds with both coordinates, for mapping; no range check."""
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id",
        "quartier",
        F.coalesce(F.col("pneus_collectes"), F.lit(0)).alias("pneus_collectes"),
        "latitude",
        "longitude",
    )


def geo_center(df: DataFrame) -> DataFrame:
    """Unweighted mean position of the positioned rounds; no row when there is none."""
    points = geo_points(df)
    agg = points.agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"), F.count(F.lit(1)).alias("n")
    )
    return agg.where(F.col("n") > 0).select("latitude", "longitude")


def daily_trend(df: DataFrame) -> DataFrame:
    """Tyres per observed day and the running total from the first selected day.

    The running sum runs over one row per day, so its single window partition stays small.
    """
    daily = df.groupBy("date_collecte").agg(total("pneus_collectes").alias("pneus"))
    w = Window.orderBy("date_collecte").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumul", F.sum("pneus").over(w))


def _top_pieces(pieces: DataFrame, k: int) -> DataFrame:
    counts = pieces.groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("place")).limit(k)
    return ranked(top, F.desc("n"), F.asc("place"))


def top_places(df: DataFrame, k: int = 8) -> DataFrame:
    """The k place types mentioned most often; each ' | '-separated piece is one mention."""
    pieces = df.where(F.col("lieu_de_collecte").isNotNull()).select(
        F.explode(F.split(F.col("lieu_de_collecte"), r" \| ", -1)).alias("place")
    )
    return _top_pieces(pieces, k)


def top_words_compat(df: DataFrame, k: int = 8) -> DataFrame:
    """The legacy ranking of previously published figures: pieces between single spaces, bars included."""
    pieces = df.where(F.col("lieu_de_collecte").isNotNull()).select(
        F.explode(F.split(F.col("lieu_de_collecte"), " ", -1)).alias("place")
    )
    return _top_pieces(pieces, k)


def collection_detail(df: DataFrame, display: bool = False) -> DataFrame:
    """The eleven-column detail listing with id, newest first then id ascending."""
    rows = treatment_rate(df).select("id", *DETAIL_COLUMNS)
    rows = newest_first(rows, "date_collecte")
    if display:
        rows = rows.withColumnsRenamed(DETAIL_DISPLAY_NAMES)
    return rows


def support_requests(df: DataFrame) -> DataFrame:
    """Rounds whose support flag is exactly 'oui', with the problem and the support detail."""
    return df.where(F.col("besoin_appui") == F.lit(SUPPORT_YES)).select(
        "id",
        "date_collecte",
        "departement",
        "superviseur",
        "site_transit",
        "type_probleme",
        "description_probleme",
        "detail_appui",
    )


# Check SQL (DuckDB dialect) of the default report over all dated rows, used by the tests
# to check the DataFrame jobs above on the stored collection table registered as `collectes`.

COLLECTION_KPIS_SQL = """
SELECT CAST(COALESCE(SUM(pneus_collectes), 0) AS BIGINT) AS total_pneus,
       CAST(COALESCE(SUM(points_visites), 0) AS BIGINT) AS total_points_visites,
       CAST(COALESCE(SUM(points_traites), 0) AS BIGINT) AS total_points_traites,
       CASE WHEN COALESCE(SUM(points_visites), 0) > 0
            THEN round_even(COALESCE(SUM(points_traites), 0)::DOUBLE / SUM(points_visites) * 100, 1)
            ELSE 0.0 END AS taux_traitement_global,
       COUNT(*) AS nb_collectes,
       COUNT(*) FILTER (WHERE etat_site = 'Saturé') AS sites_satures,
       COUNT(*) FILTER (WHERE etat_site = 'Risque') AS sites_risque,
       COUNT(*) FILTER (WHERE besoin_appui = 'oui') AS besoins_appui,
       CASE WHEN COUNT(*) > 0
            THEN round_even((COUNT(*) FILTER (WHERE type_probleme IS NOT NULL AND type_probleme <> 'RAS'))::DOUBLE
                            / COUNT(*) * 100, 1)
            ELSE 0.0 END AS taux_problemes
FROM collectes WHERE date_collecte IS NOT NULL
"""

TYRES_BY_DEPARTMENT_SQL = """
SELECT departement, pneus, CAST(ROW_NUMBER() OVER (ORDER BY pneus, departement) AS INTEGER) AS position
FROM (SELECT departement, CAST(COALESCE(SUM(pneus_collectes), 0) AS BIGINT) AS pneus
      FROM collectes WHERE date_collecte IS NOT NULL AND departement IS NOT NULL GROUP BY departement)
"""


def _shares_sql(col: str) -> str:
    return f"""
SELECT {col}, n, n::DOUBLE / SUM(n) OVER () AS share,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, {col}) AS INTEGER) AS position
FROM (SELECT {col}, COUNT(*) AS n FROM collectes
      WHERE date_collecte IS NOT NULL AND {col} IS NOT NULL GROUP BY {col})
"""


COLLECTION_MODE_SHARES_SQL = _shares_sql("mode_collecte")
SITE_STATE_SHARES_SQL = _shares_sql("etat_site")

COLLECTION_PROBLEM_COUNTS_SQL = """
SELECT type_probleme, n, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, type_probleme) AS INTEGER) AS position
FROM (SELECT type_probleme, COUNT(*) AS n FROM collectes
      WHERE date_collecte IS NOT NULL AND type_probleme IS NOT NULL AND type_probleme <> 'RAS'
      GROUP BY type_probleme)
"""

COLLECTION_SUPERVISORS_SQL = """
SELECT superviseur, pneus, sorties,
       CAST(ROW_NUMBER() OVER (ORDER BY pneus DESC, superviseur) AS INTEGER) AS position
FROM (SELECT superviseur, CAST(COALESCE(SUM(pneus_collectes), 0) AS BIGINT) AS pneus, COUNT(*) AS sorties
      FROM collectes WHERE date_collecte IS NOT NULL AND superviseur IS NOT NULL GROUP BY superviseur)
"""

COLLECTION_GEO_POINTS_SQL = """
SELECT id, quartier, COALESCE(pneus_collectes, 0) AS pneus_collectes, latitude, longitude
FROM collectes
WHERE date_collecte IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

COLLECTION_GEO_CENTER_SQL = """
SELECT AVG(latitude) AS latitude, AVG(longitude) AS longitude
FROM collectes
WHERE date_collecte IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
HAVING COUNT(*) > 0
"""

COLLECTION_DAILY_TREND_SQL = """
SELECT date_collecte, pneus, CAST(SUM(pneus) OVER (ORDER BY date_collecte) AS BIGINT) AS cumul
FROM (SELECT date_collecte, CAST(COALESCE(SUM(pneus_collectes), 0) AS BIGINT) AS pneus
      FROM collectes WHERE date_collecte IS NOT NULL GROUP BY date_collecte)
"""


def _top_pieces_sql(separator: str) -> str:
    return f"""
SELECT place, n, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, place) AS INTEGER) AS position
FROM (SELECT place, COUNT(*) AS n
      FROM (SELECT UNNEST(string_split(lieu_de_collecte, '{separator}')) AS place FROM collectes
            WHERE date_collecte IS NOT NULL AND lieu_de_collecte IS NOT NULL)
      GROUP BY place)
ORDER BY n DESC, place LIMIT 8
"""


TOP_COLLECTION_PLACES_SQL = _top_pieces_sql(" | ")
TOP_COLLECTION_WORDS_COMPAT_SQL = _top_pieces_sql(" ")

COLLECTION_DETAIL_SQL = """
SELECT id, date_collecte, departement, commune, superviseur, points_visites, points_traites, pneus_collectes,
       CASE WHEN points_visites > 0 THEN round_even(points_traites::DOUBLE / points_visites * 100, 1)
            ELSE 0.0 END AS taux_traitement,
       mode_collecte, etat_site, type_probleme
FROM collectes WHERE date_collecte IS NOT NULL
"""

SUPPORT_REQUESTS_SQL = """
SELECT id, date_collecte, departement, superviseur, site_transit, type_probleme, description_probleme,
       detail_appui
FROM collectes WHERE date_collecte IS NOT NULL AND besoin_appui = 'oui'
"""

COLLECTION_DATE_BOUNDS_SQL = """
SELECT MIN(date_collecte) AS min_date, MAX(date_collecte) AS max_date,
       COALESCE(MIN(date_collecte) IS NOT NULL, FALSE) AS whole_period
FROM collectes
"""

COLLECTION_FILTER_OPTIONS_SQL = """
SELECT field, value, CAST(ROW_NUMBER() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'departement' AS field, departement AS value FROM collectes WHERE departement IS NOT NULL
      UNION SELECT DISTINCT 'etat_site', etat_site FROM collectes WHERE etat_site IS NOT NULL)
"""
