"""How late and edited submissions change the figures of past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_restatements(normalised: DataFrame, form: str, date: str, tyres: str) -> DataFrame:
    """Each month's submissions and tyres as known at every month end: one row per month and `as_of`.

    `normalised` are cleaned landings with `fetched_at`. At a month end, an id counts with the `date` and `tyres` of its
    greatest landing so far, or in no month if that date is null. Month ends are those of months in which landings with an
    id were fetched. A month appears from the first one at which it has an id, and stays even if all its ids move away.

    Landings are reduced to one row per id and month end, so an id landing very often is no large group. Each of these
    rows takes the id's former figures back and adds its new ones; only the sums of these changes are accumulated.
    """
    state = F.struct("landing_id", F.trunc(date, "month").alias("month"), F.coalesce(tyres, F.lit(0)).cast("bigint").alias("pneus"))
    landed = normalised.where("id is not null").select("id", F.last_day("fetched_at").alias("as_of"), "landing_id", state.alias("state"))
    latest = landed.groupBy("id", "as_of").agg(F.max_by("state", "landing_id").alias("state"))

    earlier = Window.partitionBy("id").orderBy("as_of")
    known = latest.select("id", "as_of", F.max("state").over(earlier).alias("now"))
    known = known.withColumn("before", F.lag("now").over(earlier))
    added = F.struct("now.month", F.lit(1).alias("submissions"), "now.pneus")
    taken = F.struct("before.month", F.lit(-1).alias("submissions"), (-F.col("before.pneus")).alias("pneus"))
    changes = known.select("as_of", F.inline(F.when(F.col("before").isNull(), F.array(added)).otherwise(F.array(added, taken))))
    changes = changes.groupBy("month", "as_of").agg(F.sum("submissions").alias("submissions"), F.sum("pneus").alias("pneus"))

    # From here on there is one row per month and month end.
    month_ends = F.collect_set("as_of").over(Window.partitionBy())
    months = changes.withColumn("month_ends", month_ends).where("month is not null").groupBy("month").agg(
        F.first("month_ends").alias("month_ends"),
        F.min("as_of").alias("since"),
        F.map_from_entries(F.collect_list(F.struct("as_of", F.struct("submissions", "pneus")))).alias("changes"),
    )
    rows = months.select("month", "changes", F.explode(F.filter("month_ends", lambda day: day >= F.col("since"))).alias("as_of"))
    change = F.try_element_at("changes", F.col("as_of"))
    rows = rows.select("month", "as_of", *[F.coalesce(change[name], F.lit(0)).alias(name) for name in ("submissions", "pneus")])
    so_far = Window.partitionBy("month").orderBy("as_of")
    return rows.select(
        F.lit(form).alias("form"),
        "month",
        "as_of",
        F.sum("submissions").over(so_far).alias("submissions"),
        F.sum("pneus").over(so_far).alias("pneus"),
        F.col("pneus").alias("pneus_change"),
    )
