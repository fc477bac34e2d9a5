"""What a stream keeps of its micro-batches, in a bounded number of folders that take turns."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.sources import files

MARK = "_holds_"
PARTS = 16
PARTS_MARK = "parts="


class Slots:
    """Numbered results under `path`, one folder each.

    An empty file inside, written last, names the result's number, so a folder without it was never finished. A new
    result overwrites one that nobody needs any more.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _contents(self) -> dict[str, int | None]:
        found = {}
        for name in files.children(self.spark, self.path):
            marks = [child for child in files.children(self.spark, os.path.join(self.path, name)) if child.startswith(MARK)]
            found[name] = int(marks[0][len(MARK) :]) if marks else None
        return found

    def held(self) -> dict[int, str]:
        """The folder of every finished result by its number."""
        return {number: os.path.join(self.path, name) for name, number in self._contents().items() if number is not None}

    def write(self, number: int, result: DataFrame, unneeded: Callable[[int], bool], partition: str | None = None) -> str:
        """Keep `result` under `number`, in place of itself, an unfinished one or an unneeded one; returns its folder.

        `result` must not read a folder that it may replace.
        """
        contents = self._contents()
        free = [name for name, held in contents.items() if held == number]
        free += [name for name, held in contents.items() if held is None or unneeded(held)]
        new = next(name for i in range(len(contents) + 1) if (name := f"slot-{i}") not in contents)
        folder = os.path.join(self.path, (free or [new])[0])
        writer = result.write.mode("overwrite")
        (writer.partitionBy(partition) if partition else writer).parquet(folder)
        files.write_text(self.spark, os.path.join(folder, f"{MARK}{number}"), "")
        return folder


class BatchLog:
    """Rows that micro-batches add, folded now and then into a snapshot.

    `fold` combines rows of several batches and may be applied again to its own result. With a `key`, snapshots are cut
    into parts by a hash of that column, and a reader who asks for some keys reads only their parts. A batch may be
    written again after a failure. The two latest snapshots are kept, so the state before a repeated batch is still
    there; batches that both hold are overwritten by later ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        key: str | None = None,
        parts: int = PARTS,
    ):
        self.spark, self.path, self.schema, self.fold, self.key = spark, path, schema, fold, key
        self.batches, self.snapshots = (Slots(spark, os.path.join(path, name)) for name in ("batches", "snapshots"))
        kept = [name for name in files.children(spark, path) if name.startswith(PARTS_MARK)]
        self.parts = int(kept[0][len(PARTS_MARK) :]) if kept else parts  # as the snapshots there are cut
        if key and not kept:
            files.write_text(spark, os.path.join(path, f"{PARTS_MARK}{parts}"), "")

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Keep the rows of a batch; returns them as written."""
        covered = min(self.snapshots.held(), default=-1)
        return self.spark.read.schema(self.schema).parquet(self.batches.write(batch_id, rows, lambda held: held <= covered))

    def write_snapshot(self, upto: int, rows: DataFrame) -> None:
        """Keep `rows` as the state after batch `upto`, in place of the older of two earlier ones."""
        newest = max(self.snapshots.held(), default=upto)
        if self.key:
            rows = rows.withColumn("part", self._part()).hint("rebalance", "part")
        self.snapshots.write(upto, rows, lambda held: held < newest, "part" if self.key else None)

    def compact(self, upto: int) -> None:
        """Take all batches up to `upto` into a new snapshot."""
        if upto not in self.snapshots.held():
            self.write_snapshot(upto, self.read(upto))

    def read(self, upto: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The folded rows of all batches, optionally only up to batch `upto` and only for the keys in `keys`.

        `keys` is read twice and must hold the same rows each time.
        """
        start, snapshot = max((held for held in self.snapshots.held().items() if upto is None or held[0] <= upto), default=(-1, None))
        later = [path for held, path in self.batches.held().items() if held > start and (upto is None or held <= upto)]
        rows = self.spark.read.schema(self.schema).parquet(*later) if later else self.spark.createDataFrame([], self.schema)
        if snapshot:
            # The declared schema also covers a snapshot without rows, which has no files.
            schema = T.StructType([*self.schema.fields, T.StructField("part", T.IntegerType())]) if self.key else self.schema
            folded = self.spark.read.schema(schema).parquet(snapshot)
            if keys is not None:
                touched = keys.select(self._part().alias("part")).distinct().collect()
                folded = folded.where(F.col("part").isin([row.part for row in touched]))
            folded = folded.select(*self.schema.names)
            rows = folded.unionByName(rows) if later else folded
        return self.fold(rows if keys is None else rows.join(keys, self.key, "left_semi"))
