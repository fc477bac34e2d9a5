"""Planning aids: how many trucks stand at the plant at once, and which tyre counts look mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLOCK = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"
DAY_MINUTES = 24 * 60


def _minute(name: str) -> Column:
    """The minute of the day of an `HH:mm` text; null for anything else."""
    return F.when(F.col(name).rlike(CLOCK), F.substring(name, 1, 2).cast("int") * 60 + F.substring(name, 4, 2).cast("int"))


def trucks_on_site(deliveries: DataFrame) -> DataFrame:
    """Per day with a truck on site: `trucks`, the `peak` number at once, `peak_from` when, and for how many minutes.

    A delivery is one truck, on site in every minute from arrival to departure, both included. A departure before the
    arrival is on the next day, and the truck counts on both days. Deliveries without a date or a valid clock time are
    left out.

    Arrivals and departures are summed per minute first, so a day is at most one row per minute however busy it is.
    """
    stays = deliveries.select(F.col("date_livraison").alias("day"), _minute("heure_arrivee").alias("since"), _minute("heure_depart").alias("until"))
    stays = stays.where("day is not null and since is not null and until is not null")
    whole = F.array(F.struct("day", "since", "until"))
    overnight = F.array(
        F.struct("day", "since", F.lit(DAY_MINUTES - 1).alias("until")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).alias("since"), "until"),
    )
    stays = stays.select(F.inline(F.when(F.col("until") < F.col("since"), overnight).otherwise(whole)))
    changes = F.array(
        F.struct(F.col("since").alias("minute"), F.lit(1).alias("change"), F.lit(1).alias("truck")),
        F.struct((F.col("until") + 1).alias("minute"), F.lit(-1).alias("change"), F.lit(0).alias("truck")),
    )
    minutes = stays.select("day", F.inline(changes)).groupBy("day", "minute").agg(F.sum("change").alias("change"), F.sum("truck").alias("came"))
    order = Window.partitionBy("day").orderBy("minute")
    levels = minutes.select(
        "day",
        "minute",
        "came",
        F.sum("change").over(order).alias("there"),
        (F.lead("minute", 1, DAY_MINUTES).over(order) - F.col("minute")).alias("lasts"),
    )
    per_level = levels.groupBy("day", "there").agg(F.sum("came").alias("came"), F.min("minute").alias("since"), F.sum("lasts").alias("lasts"))
    top = F.max(F.struct("there", "since", "lasts"))
    days = per_level.groupBy("day").agg(F.sum("came").alias("trucks"), top.alias("top"))
    clock = F.format_string("%02d:%02d", F.expr("top.since div 60"), F.expr("top.since % 60"))
    return days.select("day", "trucks", F.col("top.there").alias("peak"), clock.alias("peak_from"), F.col("top.lasts").cast("int").alias("peak_minutes"))


def suspect_tyre_counts(collections: DataFrame, factor: float = 10) -> DataFrame:
    """Rounds whose tyre count is negative or over `factor` times what is typical for their department.

    Typical is the median of the department's positive counts over all months, null if there are none. Each round comes
    with its department's total of that month, with and without the suspect rounds. Used are dated rows; rows without a
    department are a group of their own, and a null count is 0 in totals and never suspect.
    """
    rows = collections.where("date_collecte is not null").select(
        "id", F.trunc("date_collecte", "month").alias("month"), "departement", "superviseur", "pneus_collectes"
    )
    # An exact median counts distinct values, so its size depends on how many different counts there are.
    typical = rows.groupBy(F.col("departement").alias("of")).agg(F.median(F.when(F.col("pneus_collectes") > 0, F.col("pneus_collectes"))).alias("typical"))
    rows = rows.join(typical, F.col("departement").eqNullSafe(F.col("of"))).drop("of")
    count = F.col("pneus_collectes")
    rows = rows.withColumn("suspect", F.coalesce((count < 0) | (count > factor * F.col("typical")), F.lit(False)))
    tyres = F.coalesce(count, F.lit(0)).cast("bigint")
    totals = rows.groupBy(F.col("departement").alias("of"), F.col("month").alias("in_month")).agg(
        F.sum(tyres).alias("month_total"), F.sum(F.when(F.col("suspect"), 0).otherwise(tyres)).alias("month_total_without")
    )
    found = rows.where("suspect").join(totals, F.col("departement").eqNullSafe(F.col("of")) & (F.col("month") == F.col("in_month")))
    return found.select("id", "month", "departement", "superviseur", "pneus_collectes", "typical", "month_total", "month_total_without")


# Check SQL (DuckDB dialect), used by the tests.

TRUCKS_ON_SITE_SQL = r"""
WITH t AS (
  SELECT id, date_livraison AS d,
         CASE WHEN regexp_full_match(heure_arrivee, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN CAST(heure_arrivee[1:2] AS INT) * 60 + CAST(heure_arrivee[4:5] AS INT) END AS a,
         CASE WHEN regexp_full_match(heure_depart, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN CAST(heure_depart[1:2] AS INT) * 60 + CAST(heure_depart[4:5] AS INT) END AS z
  FROM livraisons_ctt WHERE date_livraison IS NOT NULL),
m AS (
  SELECT id, d + CAST(u.i // 1440 AS INT) AS day, u.i % 1440 AS minute
  FROM t, unnest(range(a, CASE WHEN z < a THEN z + 1440 ELSE z END + 1)) AS u(i)
  WHERE a IS NOT NULL AND z IS NOT NULL),
n AS (SELECT day, minute, COUNT(*) AS n FROM m GROUP BY ALL),
p AS (SELECT day, MAX(n) AS peak FROM n GROUP BY day)
SELECT p.day, (SELECT COUNT(DISTINCT id) FROM m WHERE m.day = p.day) AS trucks, peak,
       printf('%02d:%02d', MIN(minute) // 60, MIN(minute) % 60) AS peak_from, CAST(COUNT(*) AS INT) AS peak_minutes
FROM p JOIN n ON n.day = p.day AND n.n = p.peak GROUP BY p.day, peak
"""

SUSPECT_TYRE_COUNTS_SQL = """
WITH r AS (
  SELECT *, CAST(date_trunc('month', date_collecte) AS DATE) AS month,
         median(pneus_collectes) FILTER (pneus_collectes > 0) OVER (PARTITION BY departement) AS typical
  FROM collectes WHERE date_collecte IS NOT NULL),
s AS (SELECT *, COALESCE(pneus_collectes < 0 OR pneus_collectes > 10 * typical, pneus_collectes < 0, FALSE) AS suspect FROM r),
w AS (
  SELECT *, CAST(SUM(COALESCE(pneus_collectes, 0)) OVER (PARTITION BY departement, month) AS BIGINT) AS month_total,
         CAST(SUM(CASE WHEN suspect THEN 0 ELSE COALESCE(pneus_collectes, 0) END) OVER (PARTITION BY departement, month) AS BIGINT)
           AS month_total_without
  FROM s)
SELECT id, month, departement, superviseur, pneus_collectes, typical, month_total, month_total_without FROM w WHERE suspect
"""
