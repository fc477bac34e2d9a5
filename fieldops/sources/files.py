"""Small file-system operations through the Hadoop API, so they work on any storage Spark
reads (local disks, HDFS, object stores). Only metadata and tiny documents pass through the
driver; bulk data is always read and written by Spark tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 document; fails if it already exists."""
    p, fs = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def move_only_part(spark: SparkSession, folder: str, target: str) -> None:
    """Give the single part file that a job of this run wrote into `folder` its final name, and remove the folder.

    Fails if `target` already exists.
    """
    (part,) = [name for name in children(spark, folder) if name.startswith("part-")]
    source, fs = _path(spark, f"{folder}/{part}")
    final, _ = _path(spark, target)
    if fs.exists(final) or not fs.rename(source, final):
        raise FileExistsError(target)
    fs.delete(source.getParent(), True)
