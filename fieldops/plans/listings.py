"""The detail listings as one CSV file per month and place, for the local offices."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.operators.common import month_of, total
from fieldops.plans.export import CSV_OPTIONS


def folder_name(place: Column) -> Column:
    """A folder name made of the plain letters of `place` and a hash of its exact text.

    The hash keeps places apart that differ only by letter case or signs. The column is never null.
    """
    letters = F.regexp_replace(F.lower(place), "[^a-z0-9]+", "_")
    return F.concat(F.lit("lieu_"), F.substring(letters, 1, 40), F.lit("_"), F.substring(F.sha2(place.cast("binary"), 256), 1, 16))


def monthly_listing_files(
    rows: DataFrame, detail: DataFrame, names: dict[str, str], form: str, date: str, place: str, tyres: str, out_dir: str
) -> DataFrame:
    """Write `detail` under its display `names`, one file per month and place; returns the files with their rows and tyres.

    `rows` are the stored rows behind `detail`, both with `id`, `date`, `place` and `tyres`. Undated rows are left out,
    and a null place is the place without a name. Files list the newest date first, then the smallest id, in the format of
    the whole exports. They lie in `<out_dir>/<form>/month=<month>/office=<place>`.

    Rows are spread by month and place, so each file is written by one task, which sorts on disk if need be. Spark
    keeps the order because it begins with the folders that it writes to.
    """
    month, office = month_of(date), F.coalesce(F.col(place), F.lit(""))
    folder = os.path.join(out_dir, form)
    listed = detail.where(F.col(date).isNotNull()).withColumns({"month": month, "office": folder_name(office)})
    listed = listed.repartition("month", "office").sortWithinPartitions("month", "office", F.desc(date), "id")
    listed = listed.drop("id").withColumnsRenamed(names)
    listed.write.partitionBy("month", "office").options(**CSV_OPTIONS).option("header", "true").csv(folder)

    # Only names are read here, not what is in the files.
    files = rows.sparkSession.read.format("binaryFile").options(pathGlobFilter="*.csv", recursiveFileLookup=True).load(folder)
    folders = [F.regexp_extract("path", "/month=([^/]+)/office=([^/]+)/[^/]+$", i) for i in (1, 2)]
    files = files.select("path", folders[0].cast("date").alias("month"), folders[1].alias("office"))
    groups = rows.where(F.col(date).isNotNull()).groupBy(month.alias("month"), office.alias("place"))
    found = groups.agg(F.count("*").alias("row_count"), total(tyres).alias("pneus")).withColumn("office", folder_name(F.col("place")))
    return found.join(files, ["month", "office"]).select(F.lit(form).alias("form"), "month", "place", "row_count", "pneus", "path")
