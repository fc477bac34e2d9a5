"""Whole reports: every part of the collection or delivery dashboard for one filter.

The filtered table is persisted once and every part (indicators, breakdowns, trend, map
data, statistics, detail, receipts) is computed from it and written under one folder, with
the CSV export beside them. The result is a manifest: one row per part with its row count
and location.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.operators import collection_reports as cr
from fieldops.operators import delivery_reports as dr
from fieldops.operators import receipts
from fieldops.operators.common import date_bounds
from fieldops.operators.filters import filter_collections, filter_deliveries
from fieldops.plans.export import export_csv

# Report parts written concurrently (each part is a small Spark job).
PARALLEL_PARTS = 8

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("part", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def _write_part(name: str, df: DataFrame, out_dir: str) -> tuple:
    path = os.path.join(out_dir, name)
    rows = Observation(name)
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return name, int(rows.get["rows"]), path


def _write_parts(parts: dict[str, DataFrame], out_dir: str, parallelism: int = PARALLEL_PARTS) -> list[tuple]:
    """Write all parts, several Spark jobs at a time; the row counts come from the writes."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(_write_part, name, df, out_dir) for name, df in parts.items()]
        return [f.result() for f in futures]


def collection_report(
    spark: SparkSession, collections: DataFrame, out_dir: str, as_of, start=None, end=None, department=None, state=None
) -> DataFrame:
    """Write every part of the collection report for one filter; returns the manifest."""
    selected = filter_collections(collections, start, end, department, state).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = {
            "date_bounds": date_bounds(collections, "date_collecte", start, end),
            "kpis": cr.collection_kpis(selected),
            "tyres_by_department": cr.tyres_by_department(selected),
            "mode_shares": cr.mode_shares(selected),
            "problem_counts": cr.problem_counts(selected),
            "site_state_shares": cr.site_state_shares(selected),
            "supervisors": cr.collection_supervisors(selected),
            "daily_trend": cr.daily_trend(selected),
            "top_places": cr.top_places(selected),
            "geo_points": cr.geo_points(selected),
            "geo_center": cr.geo_center(selected),
            "detail": cr.collection_detail(selected),
        }
        manifest = _write_parts(parts, out_dir)
        csv = export_csv(spark, cr.collection_detail(selected).drop("id"), out_dir, "collectes_pneus", as_of)
        manifest.append(("csv_export", dict((m[0], m[1]) for m in manifest)["detail"], csv))
    finally:
        selected.unpersist()
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def delivery_report(
    spark: SparkSession,
    deliveries: DataFrame,
    fetches: DataFrame,
    out_dir: str,
    as_of,
    start=None,
    end=None,
    origin=None,
    vehicle=None,
) -> DataFrame:
    """Write every part of the delivery report for one filter; returns the manifest."""
    selected = filter_deliveries(deliveries, start, end, origin, vehicle).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = {
            "date_bounds": date_bounds(deliveries, "date_livraison", start, end),
            "kpis": dr.delivery_kpis(selected),
            "tyres_by_origin": dr.tyres_by_origin(selected),
            "vehicle_shares": dr.vehicle_shares(selected),
            "fill_level_counts": dr.fill_level_counts(selected),
            "capacity_shares": dr.capacity_shares(selected),
            "tonnage_by_origin": dr.tonnage_by_origin(selected),
            "dwell_distribution": dr.dwell_distribution(selected),
            "supervisors": dr.delivery_supervisors(selected),
            "daily_trend": dr.daily_trend(selected),
            "detail": dr.delivery_detail(selected),
            "receipt_index": receipts.receipt_index(selected),
            "receipt_downloads": receipts.receipt_download(selected, fetches),
        }
        manifest = _write_parts(parts, out_dir)
        csv = export_csv(spark, dr.delivery_detail(selected).drop("id"), out_dir, "livraisons_ctt", as_of)
        manifest.append(("csv_export", dict((m[0], m[1]) for m in manifest)["detail"], csv))
    finally:
        selected.unpersist()
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)
