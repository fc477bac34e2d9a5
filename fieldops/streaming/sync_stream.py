"""Streaming sync: keep a stored table current as landings arrive.

The table is a log of deltas: the starting stored table, then per micro-batch one row per id touched (first and latest
version). Every few batches a snapshot takes them in (see ``streaming.slots``), cut into parts by a hash of the id.

Each micro-batch writes only its own delta. A batch replayed after a failure rewrites the same content; the merge (see
``operators.merge``) is commutative and idempotent, so order, replays and restarts cannot change the result and no
landing is dropped for lateness. Progress lives in the query's checkpoint folder. The state folder holds about two
copies of the table and a fixed number of deltas however long the stream runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.operators.merge import (
    COLLECTION_MERGE,
    DELIVERY_MERGE,
    MergeSpec,
    combine,
    landing_delta,
    materialise,
    stored_delta,
)
from fieldops.operators.normalize import normalize_collections, normalize_deliveries
from fieldops.plans.sync import LANDING_COLUMNS, keyless
from fieldops.schemas import LANDING_SCHEMA
from fieldops.streaming.slots import BatchLog, Slots
from fieldops.streaming.sources import stream_table

COMPACT_EVERY = 10


class DeltaLogTable:
    """A stored table kept as a log of deltas, and the landings without a key beside it."""

    def __init__(self, spark: SparkSession, state_dir: str, spec: MergeSpec):
        self.spark, self.state_dir, self.spec = spark, state_dir, spec
        schema = stored_delta(spark.createDataFrame([], spec.schema), spec).schema
        self.deltas = BatchLog(spark, os.path.join(state_dir, "table"), schema, combine, "id")
        self.quarantine = BatchLog(spark, os.path.join(state_dir, "quarantine"), LANDING_SCHEMA)

    def init_base(self, stored: DataFrame) -> None:
        if not self.deltas.snapshots.held():
            self.deltas.write_snapshot(-1, stored_delta(stored, self.spec))

    def state(self, upto: int | None = None, ids: DataFrame | None = None) -> DataFrame:
        """The combined delta of the table, optionally only up to batch `upto` and only for the ids in `ids`."""
        return self.deltas.read(upto, ids)

    def compact(self, upto: int) -> None:
        self.quarantine.compact(upto)
        self.deltas.compact(upto)

    def table(self) -> DataFrame:
        return materialise(self.state(), self.spec)


def run_sync_stream(
    spark: SparkSession,
    landing_path: str,
    stored: DataFrame,
    state_dir: str,
    spec: MergeSpec,
    normalise: Callable[..., DataFrame],
    max_files_per_trigger: int | None = None,
    on_batch: Callable[[DeltaLogTable, int, DataFrame], None] | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DeltaLogTable:
    """Consume every landing available now, keeping the delta-log table in `state_dir` current.

    Safe to stop and rerun at any point: progress is in `state_dir/checkpoint`.
    """
    log = DeltaLogTable(spark, state_dir, spec)
    log.init_base(stored)
    landings = stream_table(spark, landing_path, LANDING_SCHEMA, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # read twice: quarantine and delta
        try:
            normalised = normalise(batch, keep=("fetched_at",)).where(F.col("id").isNotNull())
            log.quarantine.write(batch_id, keyless(batch).select(*LANDING_COLUMNS))
            delta = log.deltas.write(batch_id, landing_delta(normalised, spec))
        finally:
            batch.unpersist()
        if on_batch is not None:
            on_batch(log, batch_id, delta)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            log.compact(batch_id)

    query = (
        landings.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def collection_stream_sync(spark, landing_path, stored, state_dir, **kwargs) -> DeltaLogTable:
    return run_sync_stream(spark, landing_path, stored, state_dir, COLLECTION_MERGE, normalize_collections, **kwargs)


def delivery_stream_sync(spark, landing_path, stored, state_dir, **kwargs) -> DeltaLogTable:
    return run_sync_stream(spark, landing_path, stored, state_dir, DELIVERY_MERGE, normalize_deliveries, **kwargs)


def additive_report(
    name: str,
    contributions: Callable[[DataFrame], DataFrame],
    keys: list[str],
    measures: list[str],
) -> Callable[[DeltaLogTable, int, DataFrame], None]:
    """A per-batch hook keeping the sums of report `name` current by retraction.

    `contributions(table)` gives, per table row, the report keys and additive measures (sums
    and counts). After each batch only the ids it touched are re-read: their previous rows'
    contributions are subtracted and their new rows' added, and the change is folded into the
    previous sums (one row per key). A batch never reshuffles the whole table; a replayed batch
    recomputes the same sums from the same inputs.
    """

    def sums_of(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*keys, *[(F.col(m) * sign).alias(m) for m in measures])

    def hook(log: DeltaLogTable, batch_id: int, delta: DataFrame) -> None:
        kept = report_sums(log.spark, log.state_dir, name)
        previous = {number: path for number, path in kept.held().items() if number < batch_id}
        if previous:
            before_sums = log.spark.read.parquet(previous[max(previous)])
            touched = delta.select("id").distinct()
            before = log.state(upto=batch_id - 1, ids=touched)
            after = combine(before.unionByName(delta))
            change = sums_of(contributions(materialise(after, log.spec)), 1).unionByName(
                sums_of(contributions(materialise(before, log.spec)), -1)
            )
        else:  # first batch: start from the whole table up to this batch, once
            before_sums = None
            change = sums_of(contributions(materialise(log.state(upto=batch_id), log.spec)), 1)
        parts = change if before_sums is None else before_sums.unionByName(change)
        sums = parts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
        sums = sums.where(F.greatest(*[F.col(m) != 0 for m in measures]))
        kept.write(batch_id, sums, lambda number: number < max(previous, default=batch_id))

    return hook


def report_sums(spark: SparkSession, state_dir: str, name: str) -> Slots:
    """Where a stream keeps the sums of report `name`: those of the latest batch and of the one before."""
    return Slots(spark, os.path.join(state_dir, "reports", name))


def latest_sums(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    held = report_sums(spark, state_dir, name).held()
    return spark.read.parquet(held[max(held)]) if held else None
