"""Parquet readers with declared schemas, and conforming older stored layouts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.schemas import (
    COLLECTION_SCHEMA,
    DELIVERY_SCHEMA,
    LANDING_SCHEMA,
    RECEIPT_FETCH_SCHEMA,
)
from fieldops.sources import files

COLLECTION_LANDINGS = "collection_submissions"
DELIVERY_LANDINGS = "delivery_submissions"
COLLECTIONS = "collectes"
DELIVERIES = "livraisons_ctt"
RECEIPT_FETCHES = "receipt_fetches"
FEED_PAGES = "feed_pages"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in a data folder holding `<name>.parquet` files or folders."""
    return os.path.join(data_dir, f"{name}.parquet")


def current_version(spark: SparkSession, path: str) -> str:
    """The newest complete version under `path` if syncs write there, else `path` itself."""
    versions = [name for name in files.children(spark, path) if name.startswith("version=") and not name.endswith("-quarantine")]
    for name in sorted(versions, reverse=True):
        if files.exists(spark, os.path.join(path, name, "_SUCCESS")):
            return os.path.join(path, name)
    return path


def read_landings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Landed submissions of one form, one row per landing, with the declared schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(data_dir, name))


def read_collection_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landings(spark, data_dir, COLLECTION_LANDINGS)


def read_delivery_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landings(spark, data_dir, DELIVERY_LANDINGS)


def read_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored collection table (24 columns), in its newest version if syncs write it there."""
    return spark.read.schema(COLLECTION_SCHEMA).parquet(current_version(spark, table_path(data_dir, COLLECTIONS)))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored delivery table (17 columns), in its newest version if syncs write it there."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(current_version(spark, table_path(data_dir, DELIVERIES)))


def read_receipt_fetches(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """All receipt download attempts: those of the stored table and those that later runs logged.

    Runs log into folders of their own, either inside the table's folder or under `log_dir`.
    """
    table = table_path(data_dir, RECEIPT_FETCHES)
    paths = [table, log_dir] if log_dir and log_dir != table and files.exists(spark, log_dir) else [table]
    return spark.read.schema(RECEIPT_FETCH_SCHEMA).option("recursiveFileLookup", True).parquet(*paths)


def load_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored collections with their treatment rate (taux_traitement)."""
    from fieldops.operators.collection_reports import treatment_rate

    return treatment_rate(read_collections(spark, data_dir))


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored deliveries, a null tonnage read as 0."""
    return read_deliveries(spark, data_dir).withColumn(
        "tonnage", F.coalesce(F.col("tonnage"), F.lit(0).cast("decimal(18,3)"))
    )


def _conform(df: DataFrame | None, schema: T.StructType, zero_counts: tuple[str, ...]) -> DataFrame:
    present = set(df.columns) if df is not None else set()
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name).cast(field.dataType)
            if field.name in zero_counts:
                col = F.coalesce(col, F.lit(0).cast(field.dataType))
        elif field.name in zero_counts:
            col = F.lit(0).cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def conform_collections(df: DataFrame) -> DataFrame:
    """Bring a stored collection table of any older layout to the current 24-column schema.

    Null or missing counts become 0; a missing column is added as null; every other value is
    kept as it is. Idempotent.
    """
    return _conform(df, COLLECTION_SCHEMA, ("points_visites", "points_traites", "pneus_collectes"))


def conform_deliveries(df: DataFrame) -> DataFrame:
    """Bring a stored delivery table of any older layout to the current 17-column schema.

    A missing receipt URL column is added as null and a null tyre count becomes 0; tonnage
    stays as stored (null included). Idempotent.
    """
    return _conform(df, DELIVERY_SCHEMA, ("nombre_pneus",))


def read_stored_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table as written, whatever its layout, or an empty table when it is missing."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # an absent table reads as empty
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# Check SQL (DuckDB dialect) of the loaded and the conformed current tables, used by the tests.
LOADED_COLLECTIONS_SQL = """
SELECT *, CASE WHEN points_visites > 0 THEN round_even(points_traites::DOUBLE / points_visites * 100, 1)
          ELSE 0.0 END AS taux_traitement
FROM collectes
"""

LOADED_DELIVERIES_SQL = "SELECT * REPLACE (COALESCE(tonnage, 0) AS tonnage) FROM livraisons_ctt"

COLLECTION_CONFORM_SQL = """
SELECT * REPLACE (COALESCE(points_visites, 0) AS points_visites, COALESCE(points_traites, 0) AS points_traites,
                  COALESCE(pneus_collectes, 0) AS pneus_collectes)
FROM collectes
"""

DELIVERY_CONFORM_SQL = """
SELECT * REPLACE (COALESCE(nombre_pneus, 0) AS nombre_pneus) FROM livraisons_ctt
"""
