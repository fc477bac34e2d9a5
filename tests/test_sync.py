"""The merge against a brute-force replay of the landings, one at a time, in landing order."""

from __future__ import annotations

import pytest

from fieldops import jobs
from fieldops.operators.merge import COLLECTION_MERGE, DELIVERY_MERGE, merge
from fieldops.operators.normalize import normalize_collections, normalize_deliveries
from fieldops.sources import tables


def replay(stored_rows, landing_rows, spec):
    """Apply landings one by one to a dict keyed by id, as a row-at-a-time upsert would."""
    table = {r["id"]: dict(r) for r in stored_rows}
    for land in sorted(landing_rows, key=lambda r: r["landing_id"]):
        if land["id"] is None:
            continue
        if land["id"] in table:
            for c in spec.updatable:
                table[land["id"]][c] = land[c]
        else:
            row = {c: land.get(c) for c in spec.columns}
            row["created_at"] = land["fetched_at"]
            table[land["id"]] = row
    return table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "form",
    [
        (tables.read_collection_landings, tables.read_collections, normalize_collections, COLLECTION_MERGE),
        (tables.read_delivery_landings, tables.read_deliveries, normalize_deliveries, DELIVERY_MERGE),
    ],
    ids=["collections", "deliveries"],
)
def test_merge_equals_sequential_upsert(spark, data_root, folder, form):
    read_landings, read_stored, normalise, spec = form
    data_dir = f"{data_root}/{folder}"
    stored = read_stored(spark, data_dir)
    normalised = normalise(read_landings(spark, data_dir), keep=("fetched_at",))
    expected = replay(
        [r.asDict() for r in stored.collect()], [r.asDict() for r in normalised.collect()], spec
    )
    got = {r["id"]: r.asDict() for r in merge(stored, normalised, spec).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert got[key] == {c: row[c] for c in spec.columns}, key


def test_merge_is_idempotent_and_split_invariant(spark, sf_dir):
    stored = tables.read_collections(spark, sf_dir)
    normalised = normalize_collections(tables.read_collection_landings(spark, sf_dir), keep=("fetched_at",))
    once = merge(stored, normalised, COLLECTION_MERGE)
    twice = merge(once, normalised, COLLECTION_MERGE)
    cut = normalised.approxQuantile("landing_id", [0.5], 0.0)[0]
    early = normalised.where(normalised.landing_id < cut)
    rest = normalised.where(normalised.landing_id >= cut)
    split = merge(merge(stored, early, COLLECTION_MERGE), rest, COLLECTION_MERGE)
    base = sorted(map(tuple, once.collect()), key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == base
    assert sorted(map(tuple, split.collect()), key=repr) == base


def test_sync_job_writes_new_version(spark, sf_dir, scratch):
    import json
    import os

    out = jobs.collection_sync(spark, sf_dir, target_dir=scratch)
    assert out.count() == out.select("id").distinct().count()
    assert out.columns == COLLECTION_MERGE.columns
    summary_file = [f for f in os.listdir(scratch) if f.endswith("-summary.json")][0]
    with open(os.path.join(scratch, summary_file)) as f:
        summary = json.load(f)
    landings = tables.read_collection_landings(spark, sf_dir)
    keyless = landings.where("payload['_id'] is null and payload['_uuid'] is null").count()
    assert summary["status"] == "success"
    assert (summary["fetched"], summary["inserted"], summary["rejected"]) == (
        landings.count(), landings.count() - keyless, keyless)


def test_empty_batch_writes_nothing(spark, sf_dir, scratch):
    import os

    from fieldops.plans.sync import sync_collections

    empty = tables.read_collection_landings(spark, sf_dir).limit(0)
    result = sync_collections(spark, empty, tables.read_collections(spark, sf_dir), scratch)
    assert result.status == "empty" and result.table_path is None
    assert os.listdir(scratch) == []


def test_sync_versions_are_month_partitioned_and_prune(spark, sf_dir, scratch):
    from fieldops import jobs as j
    from fieldops.operators.filters import filter_collections

    j.collection_sync(spark, sf_dir, target_dir=scratch)
    import os

    version = [
        os.path.join(scratch, d)
        for d in os.listdir(scratch)
        if os.path.isdir(os.path.join(scratch, d)) and not d.endswith("quarantine")
    ][0]
    assert any(d.startswith("date_collecte_month=") for d in os.listdir(version))
    table = spark.read.parquet(version)
    selected = filter_collections(table, "2025-03-05", "2025-04-20")
    plan = spark._jvm.PythonSQLUtils.explainString(selected._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(date_collecte_month" in plan and "2025-03-01" in plan and "2025-04-01" in plan
    dates = [r.date_collecte for r in selected.select("date_collecte").collect()]
    assert dates and all("2025-03-05" <= d.isoformat() <= "2025-04-20" for d in dates)
