"""From fetched feed pages to updated stored tables, and what the update changed.

Pages are landed first: their submissions get an arrival order and a fetch time and are kept as files.
Each form is then synced like any other landings, into a new version of its stored table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.plans.sync import LANDING_COLUMNS, SyncResult, sync_collections, sync_deliveries
from fieldops.schemas import LANDING_SCHEMA
from fieldops.session import stored
from fieldops.sources.pages import page_submissions
from fieldops.sources.tables import COLLECTIONS, DELIVERIES

FORMS = ("collectes", "livraisons")
OTHER_FORM = "page of an unknown form"
REJECTED = "rejected"
LARGEST_PAGE = 1 << 30  # more entries than a text of the greatest possible length holds


def page_numbers(pages: DataFrame) -> DataFrame:
    """`(page_id, fetched_at, number)`: the place of every page in order of fetch time, then page id.

    Only these keys are sorted, in ranges, and only the sizes of the ranges meet in one task.
    """
    keys = pages.select("page_id", "fetched_at").distinct().orderBy("fetched_at", "page_id")
    keys = stored(keys.withColumn("place", F.monotonically_increasing_id()), "page_order")  # the range from bit 33 on
    keys = keys.withColumn("range", F.shiftright("place", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy("range").agg(F.count("*").alias("n"))
    before = sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return keys.join(before, "range").select("page_id", "fetched_at", number.alias("number"))


def land_pages(pages: DataFrame) -> DataFrame:
    """One row per entry of `pages` with its `kind`: the form of a submission, or `rejected`.

    Submissions are landings: their ids follow the order of arrival, which is fetch time, page, place on the page, and
    have gaps. Rejected are pages of unknown forms, pages that are not one complete JSON object, and entries that are
    no object; `problem` and `content` say why and what.
    """
    known = F.coalesce(F.col("form").isin(*FORMS), F.lit(False))
    other = pages.where(~known).select(
        *[c for c in pages.columns if c != "body"],
        F.lit(None).cast("int").alias("page_pos"),
        F.lit(None).cast("map<string,string>").alias("payload"),
        F.lit(OTHER_FORM).alias("problem"),
        F.col("body").alias("content"),
    )
    entries = page_submissions(pages.where(known)).unionByName(other)
    entries = entries.join(page_numbers(pages), ["page_id", "fetched_at"])
    landing = F.col("number") * LARGEST_PAGE + F.coalesce("page_pos", F.lit(0))
    kind = F.when(F.col("problem").isNull(), F.col("form")).otherwise(REJECTED)
    return entries.select(kind.alias("kind"), landing.alias("landing_id"), *LANDING_COLUMNS[1:], "form", "page_id", "problem", "content")


def monthly_figures(table: DataFrame, form: str, date: str, place: str, tyres: str, when: str) -> DataFrame:
    """Rows and tyres per month and place of a stored table, in the columns of `when` (before or after)."""
    dated = table.where(F.col(date).isNotNull() & F.col(place).isNotNull())
    groups = dated.groupBy(F.lit(form).alias("form"), F.trunc(date, "month").alias("month"), F.col(place).alias("place"))
    found = groups.agg(F.count("*").alias("rows"), F.coalesce(F.sum(tyres), F.lit(0)).alias("pneus"))
    sides = [F.when(F.lit(side == when), F.col(c)).otherwise(0).alias(f"{c}_{side}") for side in ("before", "after") for c in ("rows", "pneus")]
    return found.select("form", "month", "place", *sides)


def refresh_from_pages(spark: SparkSession, pages: DataFrame, collections: DataFrame, deliveries: DataFrame, target_dir: str) -> DataFrame:
    """Apply the submissions of all `pages` to both stored tables; monthly figures before and after.

    New versions go to `<target_dir>/collectes.parquet` and `<target_dir>/livraisons_ctt.parquet`, where the
    table readers find the newest one, each with a summary and its keyless submissions beside it. Landed submissions,
    and what `land_pages` rejects, are kept under `<target_dir>/landed`. A form without submissions gets no new version.
    """
    landed = os.path.join(target_dir, "landed", f"run-{uuid.uuid4().hex}")
    land_pages(pages).write.partitionBy("kind").parquet(landed)
    landings = spark.read.schema(T.StructType([*LANDING_SCHEMA.fields, T.StructField("kind", T.StringType())])).parquet(landed)
    parts = []
    for form, name, current, sync, columns in (
        ("collectes", COLLECTIONS, collections, sync_collections, ("date_collecte", "departement", "pneus_collectes")),
        ("livraisons", DELIVERIES, deliveries, sync_deliveries, ("date_livraison", "provenance", "nombre_pneus")),
    ):
        own = landings.where(F.col("kind") == form).drop("kind")
        result: SyncResult = sync(spark, own, current, os.path.join(target_dir, f"{name}.parquet"))
        merged = spark.read.schema(current.schema).parquet(result.table_path) if result.table_path else current
        parts += [monthly_figures(current, form, *columns, "before"), monthly_figures(merged, form, *columns, "after")]
    figures = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    sums = [F.sum(c).alias(c) for c in ("rows_before", "pneus_before", "rows_after", "pneus_after")]
    return figures.groupBy("form", "month", "place").agg(*sums)
