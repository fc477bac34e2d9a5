"""Streaming state of receipt downloads: one row per URL, kept by a stateful aggregation.

Download attempts may arrive in any order and batching. The per-URL state (attempt count,
success flag, latest attempt by time then id, first success) is a Structured Streaming
aggregation held in the state store and checkpointed; every micro-batch writes only the URLs
it changed (a replayed batch rewrites the same rows), and every few batches the latest row of
each URL goes into a snapshot. The current table takes, per URL, the row of the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.schemas import RECEIPT_FETCH_SCHEMA
from fieldops.streaming.slots import BatchLog
from fieldops.streaming.sources import stream_table

COMPACT_EVERY = 10
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("succeeded", T.BooleanType()),
        T.StructField("last_status", T.IntegerType()),
        T.StructField("last_attempt", T.TimestampType()),
        T.StructField("first_success", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def receipt_status(attempts: DataFrame) -> DataFrame:
    """Per URL: attempts, any success, the latest attempt's status and time, the first success.

    Works on a batch or a streaming DataFrame.
    """
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    order = F.struct("fetched_at", "fetch_id")
    return attempts.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(ok).alias("succeeded"),
        F.max_by("http_status", order).alias("last_status"),
        F.max("fetched_at").alias("last_attempt"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_success"),
    )


def _latest(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("url").agg(F.max_by(F.struct(*STATUS_SCHEMA.names[1:]), "batch_id").alias("s"))
    return latest.select("url", "s.*")


def _log(spark: SparkSession, state_dir: str) -> BatchLog:
    return BatchLog(spark, os.path.join(state_dir, "updates"), STATUS_SCHEMA, _latest)


def run_receipt_status_stream(
    spark: SparkSession,
    fetches_path: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Consume every download attempt available now into `state_dir` (restartable)."""
    attempts = stream_table(spark, fetches_path, RECEIPT_FETCH_SCHEMA, max_files_per_trigger)

    log = _log(spark, state_dir)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*log.schema.names))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            log.compact(batch_id)

    query = (
        receipt_status(attempts)
        .writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_receipt_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-URL state: each URL's row from the latest batch that changed it."""
    return _log(spark, state_dir).read().drop("batch_id")
