"""Whole-report bundles write every part, and each part equals the job run on its own."""

from __future__ import annotations

import os

from fieldops import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_collection_report_parts(spark, sf_dir, scratch):
    out = os.path.join(scratch, "c")
    manifest = {r.part: r for r in jobs.collection_report(spark, sf_dir, as_of="2026-02-01", out_dir=out,
                                                           start="2025-01-01", department="Dakar").collect()}
    assert {"kpis", "daily_trend", "top_places", "geo_points", "detail", "csv_export"} <= set(manifest)
    kpis = spark.read.parquet(manifest["kpis"].path)
    assert _rows(kpis) == _rows(jobs.collection_kpis(spark, sf_dir, start="2025-01-01", department="Dakar"))
    detail_rows = jobs.collection_detail(spark, sf_dir, start="2025-01-01", department="Dakar").count()
    assert manifest["detail"].rows == detail_rows == manifest["csv_export"].rows
    assert os.path.exists(os.path.join(out, "collectes_pneus_20260201.csv"))


def test_delivery_report_parts(spark, sf_dir, scratch):
    out = os.path.join(scratch, "d")
    manifest = {r.part: r for r in jobs.delivery_report(spark, sf_dir, as_of="2026-02-01", out_dir=out,
                                                         origin="CTT").collect()}
    assert {"kpis", "dwell_distribution", "receipt_index", "receipt_downloads", "csv_export"} <= set(manifest)
    dwell = spark.read.parquet(manifest["dwell_distribution"].path)
    assert _rows(dwell) == _rows(jobs.dwell_distribution(spark, sf_dir, origin="CTT"))
    assert manifest["receipt_index"].rows == jobs.receipt_index(spark, sf_dir, origin="CTT").count()
