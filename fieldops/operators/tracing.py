"""Following tyres and submissions: storage times, submissions entered twice, and what each landing changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.operators.components import connected_components
from fieldops.operators.normalize import answer, submission_id
from fieldops.operators.quality import SEQUENCE_BLOCK
from fieldops.schemas import COLLECTION_UPDATABLE
from fieldops.session import stored


def storage_time(collections: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per place and month of delivery: tyres delivered, those matched to a collected tyre, and their days in storage.

    The oldest tyres leave first. A delivered tyre takes the oldest one of its place that was collected on or before
    that day and is still there; if there is none it stays unmatched for good. Used are dated rows with a place and a
    positive tyre count.

    Tyres of a place are numbered in order of collection, so every day of collection and every day of delivery is a
    range of numbers. The ranges are cut at each other's ends, which gives at most one piece per day of either kind.
    Rows are summed per place and day first, so windows run over days however many rows a place has.
    """
    flows = _daily(collections, "departement", "date_collecte", "pneus_collectes", "collected").unionByName(
        _daily(deliveries, "provenance", "date_livraison", "nombre_pneus", "delivered"), allowMissingColumns=True
    )
    days = flows.groupBy("place", "day").agg(
        *[F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("collected", "delivered")]
    )
    until = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("in", F.sum("collected").over(until)).withColumn("out", F.sum("delivered").over(until))
    # Deliveries that found nothing left are the largest lack of tyres so far.
    days = days.withColumn("lack", F.greatest(F.lit(0), F.max(F.col("out") - F.col("in")).over(until)))
    days = days.withColumn("taken", F.col("out") - F.col("lack"))
    matched = F.col("taken") - F.lag("taken", 1, 0).over(Window.partitionBy("place").orderBy("day"))
    days = days.withColumn("matched", matched)

    ends = days.where("collected > 0").select("place", F.col("in").alias("end"), F.col("day").alias("since"))
    ends = ends.unionByName(
        days.where("matched > 0").select("place", F.col("taken").alias("end"), F.col("day").alias("left")), allowMissingColumns=True
    )
    ends = ends.groupBy("place", "end").agg(F.max("since").alias("since"), F.max("left").alias("left"))
    order = Window.partitionBy("place").orderBy("end")
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = ends.select(
        "place",
        (F.col("end") - F.lag("end", 1, 0).over(order)).alias("tyres"),
        F.first("since", ignorenulls=True).over(onwards).alias("since"),
        F.first("left", ignorenulls=True).over(onwards).alias("left"),
    ).where("left is not null")
    waited = F.date_diff("left", "since")
    waits = pieces.select("place", F.col("left").alias("day"), "tyres", waited.alias("days"), (waited * F.col("tyres")).alias("tyre_days"))

    rows = days.where("delivered > 0").select("place", "day", "delivered", "matched").unionByName(waits, allowMissingColumns=True)
    return rows.groupBy("place", F.trunc("day", "month").alias("month")).agg(
        F.sum("delivered").alias("delivered"),
        F.sum("matched").alias("matched"),
        (F.sum("tyre_days") / F.sum("tyres")).alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def _daily(table: DataFrame, place: str, day: str, tyres: str, name: str) -> DataFrame:
    used = table.where(F.col(place).isNotNull() & F.col(day).isNotNull() & (F.col(tyres) > 0))
    return used.groupBy(F.col(place).alias("place"), F.col(day).alias("day")).agg(F.sum(F.col(tyres).cast("bigint")).alias(name))


def split_submissions(landings: DataFrame, form: str) -> DataFrame:
    """Ids under which one submission entered several times: `form`, `id`, `kept_id` (the first landed), `landings`.

    Ids are linked if landings of both carry the same non-empty `_uuid`, directly or over other ids. Ids of a single
    submission are left out, as are landings without an id.

    An id is known by its first landing, so the smallest number of a group names the id to keep. A `_uuid` links each
    of its ids to the first one only, so one shared by very many ids costs no more links than ids.
    """
    keyed = landings.select(submission_id().alias("id"), answer("_uuid").alias("uuid"), "landing_id").where("id is not null")
    ids = keyed.groupBy("id").agg(F.min("landing_id").alias("node"), F.count("*").alias("landings"))
    ids = stored(ids, "split_submissions")
    entries = keyed.where("uuid != ''").select("id", "uuid").distinct().join(ids.select("id", "node"), "id")
    entries = stored(entries.select("uuid", "node"), "split_submissions")
    shared = entries.groupBy("uuid").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    links = entries.join(shared.select("uuid", "first"), "uuid").where("node > first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    kept = groups.where("node = component").join(ids, "node").select("component", F.col("id").alias("kept_id"))
    return groups.join(kept, "component").join(ids, "node").select(F.lit(form).alias("form"), "id", "kept_id", "landings")


def edit_log(normalised: DataFrame, stored_rows: DataFrame, block: int = SEQUENCE_BLOCK) -> DataFrame:
    """Every stored value that a landing replaced: landing, id, column, old and new value as text, and when.

    `normalised` are cleaned landings with `fetched_at`; they apply to `stored_rows` in order of landing id and replace
    the columns that a merge may change. First inserts and equal values give no row. Undoing the log from its end turns
    the merged rows of stored ids back into the stored ones.

    The value before a landing is that of the row before it with the same id. Landings are cut into blocks of `block`
    ids, each opened by the last row of an earlier block, so that an id landing very often is no single task.
    """
    values = F.array(*[F.col(name).cast("string") for name in COLLECTION_UPDATABLE]).alias("values")
    landed = normalised.where("id is not null").select("id", "landing_id", "fetched_at", values)
    landed = landed.withColumn("block", F.floor(F.col("landing_id") / block))
    last = landed.groupBy("id", "block").agg(F.max_by("values", "landing_id").alias("values"))
    before = stored_rows.where("id is not null").select("id", F.lit(None).cast("bigint").alias("block"), values)
    following = F.lead("block").over(Window.partitionBy("id").orderBy(F.col("block").asc_nulls_first()))
    opening = last.unionByName(before).withColumn("block", following).where("block is not null")

    order = Window.partitionBy("id", "block").orderBy(F.col("landing_id").asc_nulls_first())
    rows = landed.unionByName(opening, allowMissingColumns=True).withColumn("old", F.lag("values").over(order))
    rows = rows.where("landing_id is not null and old is not null")
    return rows.select("landing_id", "id", F.inline(_changes(F.col("old"), F.col("values"))), F.col("fetched_at").alias("changed_at"))


def _changes(old: Column, new: Column) -> Column:
    """`(column_name, old_value, new_value)` of the columns whose values differ, null being a value of its own."""
    columns = [
        F.struct(F.lit(name).alias("column_name"), old[i].alias("old_value"), new[i].alias("new_value"))
        for i, name in enumerate(COLLECTION_UPDATABLE)
    ]
    return F.filter(F.array(*columns), lambda change: ~change.old_value.eqNullSafe(change.new_value))
