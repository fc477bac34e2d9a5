"""The command-line entry runs a job with keyword options and writes its result."""

from __future__ import annotations

import os

from fieldops.__main__ import available_jobs, main


def test_every_job_is_runnable_from_the_command_line():
    names = available_jobs()
    assert {"collection_kpis", "delivery_sync", "receipt_status_stream", "origin_weekly_trend"} <= set(names)


def test_cli_writes_result(spark, sf_dir, scratch):
    out = os.path.join(scratch, "out")
    assert main(["tyres_by_department", sf_dir, "--start", "2025-01-01", "--end", "2025-03-31", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r.position for r in rows} == set(range(1, len(rows) + 1))
