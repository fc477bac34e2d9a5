"""Streaming jobs equal their batch counterparts, over several micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops import jobs
from fieldops.operators import delivery_reports as dr
from fieldops.operators.merge import COLLECTION_MERGE, DELIVERY_MERGE, merge
from fieldops.operators.normalize import normalize_collections, normalize_deliveries
from fieldops.sources import tables
from fieldops.streaming import receipt_stream, sync_stream
from fieldops.streaming.slots import BatchLog


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split_landings(spark, source, target, parts):
    """Land the table as `parts` files, each a range of landing ids, in landing order."""
    landings = spark.read.parquet(source)
    landings.repartitionByRange(parts, "landing_id").write.parquet(target)
    return sorted(f for f in os.listdir(target) if f.endswith(".parquet"))


def test_stream_sync_equals_batch_over_batches_and_restart(spark, sf_dir, scratch):
    source = tables.table_path(sf_dir, tables.COLLECTION_LANDINGS)
    staged = os.path.join(scratch, "staged")
    files = _split_landings(spark, source, staged, 5)
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    stored = tables.read_collections(spark, sf_dir)
    state = os.path.join(scratch, "state")
    for name in files[:2]:
        os.link(os.path.join(staged, name), os.path.join(landing_dir, name))
    sync_stream.collection_stream_sync(spark, landing_dir, stored, state, max_files_per_trigger=1, compact_every=2)
    for name in files[2:]:
        os.link(os.path.join(staged, name), os.path.join(landing_dir, name))
    log = sync_stream.collection_stream_sync(spark, landing_dir, stored, state, max_files_per_trigger=1, compact_every=2)
    normalised = normalize_collections(tables.read_collection_landings(spark, sf_dir), keep=("fetched_at",))
    assert _rows(log.table()) == _rows(merge(stored, normalised, COLLECTION_MERGE))
    again = sync_stream.collection_stream_sync(spark, landing_dir, stored, state, max_files_per_trigger=1)
    assert _rows(again.table()) == _rows(merge(stored, normalised, COLLECTION_MERGE))


def test_delivery_stream_and_reports_equal_batch(spark, sf_dir, scratch):
    stored = tables.read_deliveries(spark, sf_dir)
    normalised = normalize_deliveries(tables.read_delivery_landings(spark, sf_dir), keep=("fetched_at",))
    merged = merge(stored, normalised, DELIVERY_MERGE)
    streamed = jobs.delivery_stream_sync(spark, sf_dir, state_dir=os.path.join(scratch, "sync"))
    assert _rows(streamed) == _rows(merged)
    kpis = jobs.delivery_kpi_stream(spark, sf_dir, state_dir=os.path.join(scratch, "kpi"))
    assert _rows(kpis) == _rows(dr.delivery_kpis(merged.where(F.col("date_livraison").isNotNull())))


def test_daily_stream_equals_trend_of_sync(spark, sf_dir, scratch):
    stored = tables.read_collections(spark, sf_dir)
    normalised = normalize_collections(tables.read_collection_landings(spark, sf_dir), keep=("fetched_at",))
    merged = merge(stored, normalised, COLLECTION_MERGE)
    daily = jobs.collection_daily_stream(spark, sf_dir, state_dir=os.path.join(scratch, "daily"))
    assert _rows(daily) == _rows(jobs.daily_totals(merged))
    last = daily.orderBy(F.desc("date_collecte")).first()
    total = merged.where("date_collecte is not null").agg(F.sum("pneus_collectes")).first()[0]
    assert last.cumul == total


def test_receipt_status_stream_equals_batch(spark, sf_dir, scratch):
    source = tables.table_path(sf_dir, tables.RECEIPT_FETCHES)
    staged = os.path.join(scratch, "fetches")
    spark.read.parquet(source).orderBy(F.rand(7)).repartition(4).write.parquet(staged)
    state = os.path.join(scratch, "state")
    receipt_stream.run_receipt_status_stream(spark, staged, state, max_files_per_trigger=1)
    got = receipt_stream.current_receipt_status(spark, state)
    expected = receipt_stream.receipt_status(tables.read_receipt_fetches(spark, sf_dir))
    assert _rows(got) == _rows(expected)
    fetches = [r.asDict() for r in tables.read_receipt_fetches(spark, sf_dir).collect()]
    for row in got.collect():
        mine = [f for f in fetches if f["url"] == row.url]
        latest = max(mine, key=lambda f: (f["fetched_at"], f["fetch_id"]))
        assert row.attempts == len(mine)
        assert row.last_status == latest["http_status"]
        assert row.succeeded == any(f["http_status"] == 200 for f in mine)


def test_stream_reports_by_retraction_over_many_batches(spark, sf_dir, scratch):
    """Daily totals and indicators kept by retraction equal the batch reports of the merged table."""
    for form, source, stored, spec, normalise, contributions, keys, measures, finish, batch_report in (
        (
            "collections",
            tables.table_path(sf_dir, tables.COLLECTION_LANDINGS),
            tables.read_collections(spark, sf_dir),
            COLLECTION_MERGE,
            normalize_collections,
            jobs._daily_contributions,
            ["date_collecte"],
            ["pneus", "rounds"],
            lambda sums: jobs._daily_from_sums(sums),
            lambda merged: jobs.daily_totals(merged),
        ),
        (
            "deliveries",
            tables.table_path(sf_dir, tables.DELIVERY_LANDINGS),
            tables.read_deliveries(spark, sf_dir),
            DELIVERY_MERGE,
            normalize_deliveries,
            jobs._kpi_contributions,
            ["k"],
            jobs._KPI_MEASURES,
            lambda sums: jobs._kpis_from_sums(spark, sums),
            lambda merged: dr.delivery_kpis(merged.where(F.col("date_livraison").isNotNull())),
        ),
    ):
        staged = os.path.join(scratch, form, "staged")
        _split_landings(spark, source, staged, 4)
        state = os.path.join(scratch, form, "state")
        hook = sync_stream.additive_report("r", contributions, keys, measures)
        sync_stream.run_sync_stream(
            spark, staged, stored, state, spec, normalise, max_files_per_trigger=1, on_batch=hook, compact_every=2
        )
        normalised = normalise(spark.read.parquet(source), keep=("fetched_at",))
        merged = merge(stored, normalised, spec)
        assert len(sync_stream.report_sums(spark, state, "r").held()) == 2
        assert _rows(finish(sync_stream.latest_sums(spark, state, "r"))) == _rows(batch_report(merged))


def test_many_small_batches_leave_a_fixed_number_of_folders(spark, sf_dir, scratch):
    """Thirty batches, with restarts: the folders stop growing, and the table equals the batch sync."""
    source = tables.table_path(sf_dir, tables.COLLECTION_LANDINGS)
    staged, landing_dir, state = (os.path.join(scratch, name) for name in ("staged", "landing", "state"))
    landings = spark.read.parquet(source).where("landing_id % 3 = 0")
    landings.repartitionByRange(30, "landing_id").write.parquet(staged)
    names = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(landing_dir)
    stored = tables.read_collections(spark, sf_dir)
    folders = []
    for start in range(0, 30, 10):
        for name in names[start : start + 10]:
            os.link(os.path.join(staged, name), os.path.join(landing_dir, name))
        log = sync_stream.collection_stream_sync(spark, landing_dir, stored, state, max_files_per_trigger=1, compact_every=3)
        kept = [os.path.join(state, kind) for kind in ("table/batches", "table/snapshots", "quarantine/batches", "quarantine/snapshots")]
        folders.append([len(os.listdir(path)) for path in kept])
    assert len(names) == 30 and folders[0] == folders[1] == folders[2]
    assert folders[0][1] == 2 and folders[0][0] <= 7
    merged = merge(stored, normalize_collections(landings, keep=("fetched_at",)), COLLECTION_MERGE)
    assert _rows(log.table()) == _rows(merged)
    keyless = landings.where("payload['_id'] is null and payload['_uuid'] is null").select("landing_id")
    assert _rows(log.quarantine.read().select("landing_id")) == _rows(keyless)

    # A batch that touches one id reads one part of the snapshot.
    one = merged.where("id != ''").agg(F.min("id").alias("id"))
    plan = spark._jvm.PythonSQLUtils.explainString(log.state(ids=one)._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(part" in plan and len(log.state(ids=one).collect()) == 1


def test_repeated_batch_finds_the_state_before_it(spark, scratch):
    """A batch that is replayed after its snapshot was written changes nothing."""
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    log = BatchLog(spark, scratch, schema, lambda rows: rows.groupBy("id").agg(F.max("n").alias("n")), "id", parts=3)
    for batch in range(9):
        rows = spark.createDataFrame([("a", batch), (str(batch), 1)], schema)
        for _ in range(2):
            log.write(batch, rows)
            if batch % 4 == 0:
                log.compact(batch)
            if batch > 4:
                assert dict(log.read(batch - 1).collect())["a"] == batch - 1
    assert dict(log.read().collect()) == {"a": 8} | {str(i): 1 for i in range(9)}
    assert dict(log.read(keys=spark.createDataFrame([("3",)], "id string")).collect()) == {"3": 1}
