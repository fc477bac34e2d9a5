"""Spark session settings for these jobs and the shared working folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC wall-clock for dates, adaptive execution for skewed keys and
# small shuffles, stream state in RocksDB (off the JVM heap, changelog checkpoints), no web UI.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fieldops", conf: dict | None = None) -> SparkSession:
    """A session with the settings above; `master` is only needed outside a cluster launcher."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this setting names storage every executor can reach. When it is unset (a
    single-machine session) a new private folder is created and registered as the setting; on a
    cluster that is an error, because each executor would write to a disk of its own.
    """
    current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current and not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="fieldops-")
        spark.sparkContext.setCheckpointDir(current)
    return current


def run_folder(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of `job` under the shared working folder."""
    return os.path.join(checkpoint_dir(spark), "fieldops", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to the shared working folder and read back.

    Later steps start from the files, so a lost executor costs a re-read and not a recomputation.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by the Python data source).

    A zip of the package is added to the session once; clusters that install the package on
    every node get the same effect without it.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_fieldops_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="fieldops-pkg-"), "fieldops.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._fieldops_shipped = True
