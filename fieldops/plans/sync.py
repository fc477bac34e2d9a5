"""Sync jobs: clean landed submissions, quarantine keyless ones and write the merged table.

Each run writes a new table version into its own folder and never over its input; the
summary reports what was fetched, applied and rejected. An empty batch writes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.operators.merge import COLLECTION_MERGE, DELIVERY_MERGE, MergeSpec, merge
from fieldops.operators.filters import month_column
from fieldops.operators.normalize import normalize_collections, normalize_deliveries, submission_id
from fieldops.schemas import LANDING_SCHEMA
from fieldops.sources import files

LANDING_COLUMNS = ("landing_id", "page_file", "page_pos", "fetched_at", "payload")


@dataclass
class SyncResult:
    """Outcome of one sync run."""

    status: str  # "success" or "empty"
    fetched: int  # landings read
    inserted: int  # keyed landings applied to the table
    rejected: int  # keyless landings quarantined
    table_path: str | None  # the new table version, None for an empty batch
    quarantine_path: str | None

    def as_dict(self) -> dict:
        return {
            "status": self.status,
            "fetched": self.fetched,
            "inserted": self.inserted,
            "rejected": self.rejected,
            "table_path": self.table_path,
            "quarantine_path": self.quarantine_path,
        }


def new_version_path(target_dir: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")  # later runs sort last
    return os.path.join(target_dir, f"version={stamp}-{uuid.uuid4().hex[:8]}")


def write_table_version(table: DataFrame, date_column: str, path: str) -> None:
    """Write a stored-table version partitioned by month of its date, rows sorted by date.

    Period filters then skip whole months (partition pruning) and, inside a month, row groups
    (min/max statistics). Undated rows go to the null-month partition.
    """
    month = month_column(date_column)
    (
        table.withColumn(month, F.trunc(F.col(date_column), "month"))
        # Group rows by month for few, large files; adaptive execution splits a month holding
        # a large share of rows into several tasks and merges small ones.
        .hint("rebalance", month)
        .sortWithinPartitions(month, date_column)
        .write.mode("errorifexists")
        .partitionBy(month)
        .parquet(path)
    )


def keyless(landings: DataFrame) -> DataFrame:
    """Landings with neither a non-null `_id` nor a non-null `_uuid`."""
    return landings.where(submission_id().isNull())


def run_sync(
    spark: SparkSession,
    landings: DataFrame,
    stored: DataFrame,
    normalise: Callable[..., DataFrame],
    spec: MergeSpec,
    target_dir: str,
) -> SyncResult:
    """Merge `landings` into `stored` and write the new version under `target_dir`."""
    if landings.isEmpty():
        return SyncResult("empty", 0, 0, 0, None, None)
    table_path = new_version_path(target_dir)
    quarantine_path = os.path.join(table_path + "-quarantine")
    write_table_version(merge(stored, normalise(landings, keep=("fetched_at",)), spec), spec.date_column, table_path)
    keyless(landings).select(*LANDING_COLUMNS).write.mode("errorifexists").parquet(quarantine_path)
    # Counted from the files, not while writing: a repeated task would count its rows twice.
    fetched, rejected = landings.count(), spark.read.schema(LANDING_SCHEMA).parquet(quarantine_path).count()
    result = SyncResult("success", fetched, fetched - rejected, rejected, table_path, quarantine_path)
    write_summary(spark, table_path + "-summary.json", result)
    return result


def write_summary(spark: SparkSession, path: str, result: SyncResult) -> None:
    """The run's summary as a small JSON document beside the table version."""
    files.write_text(spark, path, json.dumps(result.as_dict()))


def sync_collections(spark: SparkSession, landings: DataFrame, stored: DataFrame, target_dir: str) -> SyncResult:
    """Merge collection landings into the stored collection table (new version under target_dir)."""
    return run_sync(spark, landings, stored, normalize_collections, COLLECTION_MERGE, target_dir)


def sync_deliveries(spark: SparkSession, landings: DataFrame, stored: DataFrame, target_dir: str) -> SyncResult:
    """Merge delivery landings into the stored delivery table (new version under target_dir)."""
    return run_sync(spark, landings, stored, normalize_deliveries, DELIVERY_MERGE, target_dir)


# Check SQL (DuckDB dialect) of the keyless quarantine over both landing tables.
KEYLESS_SUBMISSIONS_SQL = """
SELECT 'collectes' AS form, landing_id, page_file, page_pos, fetched_at, 'no key' AS reason
FROM collection_submissions WHERE payload['_id'] IS NULL AND payload['_uuid'] IS NULL
UNION ALL
SELECT 'livraisons', landing_id, page_file, page_pos, fetched_at, 'no key'
FROM delivery_submissions WHERE payload['_id'] IS NULL AND payload['_uuid'] IS NULL
"""
