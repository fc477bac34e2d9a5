"""Restated months, listing files per office and photo archives against plain replays."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import os
import random
import zipfile
from collections import defaultdict

import pytest

from fieldops import jobs
from fieldops.operators.normalize import normalize_collections, normalize_deliveries
from fieldops.operators.restatements import monthly_restatements
from fieldops.plans.receipt_archive import pack_receipts
from fieldops.schemas import DELIVERY_SCHEMA, RECEIPT_FETCH_SCHEMA
from fieldops.sources import tables


def month_end(day):
    return (day.replace(day=28) + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)


def restated(landings):
    """`{(month, as_of): (submissions, tyres, change)}`: the whole table rebuilt at every month end."""
    landings = [row for row in landings if row[1] is not None]
    found, before = {}, {}
    for as_of in sorted({month_end(fetched.date()) for _, _, fetched, _, _ in landings}):
        latest = {}
        for landing, key, fetched, date, tyres in sorted(landings, key=lambda row: row[0]):
            if fetched.date() <= as_of:
                latest[key] = (date, tyres)
        months = {month: [0, 0] for month in before}
        for date, tyres in latest.values():
            if date:
                figures = months.setdefault(date.replace(day=1), [0, 0])
                figures[0] += 1
                figures[1] += tyres or 0
        found |= {(month, as_of): (n, tyres, tyres - before.get(month, 0)) for month, (n, tyres) in months.items()}
        before = {month: tyres for month, (_, tyres) in months.items()}
    return found


def figures(df):
    return {(r.month, r.as_of): (r.submissions, r.pneus, r.pneus_change) for r in df.collect()}


@pytest.mark.parametrize("seed", range(3))
def test_restatements_equal_rebuilding_every_month_end(spark, seed):
    pick = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    rows = [
        (
            landing,
            pick.choice(["a", "b", "c", "d", None]),
            start + dt.timedelta(hours=pick.randrange(6 * 30 * 24)),  # arrival and landing order may differ
            pick.choice([None, *(dt.date(2025, m, 9) for m in range(1, 5))]),
            pick.choice([None, 0, 3, 50]),
        )
        for landing in range(40)
    ] + [(99, "moves", dt.datetime(2025, 3, 31, 23, 59, 59), dt.date(2024, 2, 29), 7), (100, "moves", dt.datetime(2025, 4, 1), None, 7)]
    df = spark.createDataFrame(rows, "landing_id bigint, id string, fetched_at timestamp, day date, tyres int")
    found = monthly_restatements(df, "x", "day", "tyres")
    assert figures(found) == restated(df.rdd.map(tuple).collect())
    assert found.count() == len(figures(found))
    assert monthly_restatements(df.limit(0), "x", "day", "tyres").count() == 0


def test_restatements_of_the_landings(spark, odd_dir):
    got = jobs.monthly_restatements(spark, odd_dir)
    for form, read, clean, date, tyres in (
        ("collectes", tables.read_collection_landings, normalize_collections, "date_collecte", "pneus_collectes"),
        ("livraisons", tables.read_delivery_landings, normalize_deliveries, "date_livraison", "nombre_pneus"),
    ):
        rows = clean(read(spark, odd_dir), keep=("fetched_at",)).select("landing_id", "id", "fetched_at", date, tyres).collect()
        assert figures(got.where(got.form == form)) == restated([tuple(r) for r in rows])


def test_every_dated_row_is_in_the_file_of_its_month_and_place(spark, odd_dir, scratch):
    files = jobs.monthly_listing_files(spark, odd_dir, scratch).collect()
    assert len({f.path.lower() for f in files}) == len(files)
    assert len(files) == sum(name.endswith(".csv") for _, _, names in os.walk(scratch) for name in names)
    for form, job, date, place, tyres in (
        ("collectes", jobs.collection_detail, "date_collecte", "departement", "pneus_collectes"),
        ("livraisons", jobs.delivery_detail, "date_livraison", "provenance", "nombre_pneus"),
    ):
        expected = defaultdict(list)
        for row in job(spark, odd_dir).collect():  # newest first, then by id
            expected[row[date].replace(day=1), row[place] or ""].append(row)
        own = [f for f in files if f.form == form]
        assert {(f.month, f.place): (f.row_count, f.pneus) for f in own} == {
            key: (len(rows), sum(r[tyres] or 0 for r in rows)) for key, rows in expected.items()
        }
        names = job(spark, odd_dir, display=True).columns[1:]
        for f in own:
            with open(f.path.removeprefix("file:"), encoding="utf-8", newline="") as lines:
                header, *written = csv.reader(lines)
            assert header == names
            shown = [(str(r[date]), r.superviseur or "", "" if r[tyres] is None else str(r[tyres])) for r in expected[f.month, f.place]]
            at = names.index("Pneus")
            assert [(w[0], w[names.index("Superviseur")], w[at]) for w in written] == shown


def unpacked(rows):
    """Name in lower case to hash, of all files in the archives that `rows` name."""
    found = {}
    for path in {r.archive for r in rows}:
        with zipfile.ZipFile(path.removeprefix("file:")) as archive:
            for name in archive.namelist():
                assert name.lower() not in found
                found[name.lower()] = hashlib.sha256(archive.read(name)).hexdigest()
    return found


def test_archives_hold_every_fetched_photo(spark, odd_dir, scratch):
    rows = jobs.receipt_archive(spark, odd_dir, scratch, archive_bytes=20_000).collect()
    assert len({r.archive for r in rows}) > 1
    assert unpacked(rows) == {r.file_name.lower(): r.sha256 for r in rows}
    latest = {}
    for f in sorted(tables.read_receipt_fetches(spark, odd_dir).collect(), key=lambda f: (f.fetched_at, f.fetch_id)):
        if f.http_status == 200 and f.content:
            latest[f.url] = (f.fetch_id, len(f.content), hashlib.sha256(f.content).hexdigest())
    deliveries = tables.read_deliveries(spark, odd_dir).collect()
    expected = {d.id: latest[d.bon_livraison_url] for d in deliveries if d.bon_livraison_url and d.bon_livraison_url in latest}
    assert {r.id: (r.fetch_id, r.size, r.sha256) for r in rows} == expected
    hashes = [sha for _, _, sha in expected.values()]
    assert all(r.same_photo == hashes.count(r.sha256) for r in rows)


def test_archived_names_never_meet(spark, scratch):
    """Made-up deliveries on one day whose places differ only by case or hold a slash, two of them with one photo."""
    places = ["Dakar", "DAKAR", "dakar", "a/b", "a\\b", None]
    day, at = dt.date(2025, 3, 1), dt.datetime(2025, 3, 2)
    blank = dict.fromkeys(DELIVERY_SCHEMA.names)
    rows = [blank | {"id": str(i), "date_livraison": day, "provenance": p, "bon_livraison_url": f"u{i % 5}"} for i, p in enumerate(places)]
    fetches = [(i, f"u{i}", at, 200, "image/png" if i else " IMAGE/PNG ", b"photo%d" % (i // 2), None) for i in range(5)]
    fetches += [(9, "u1", at + dt.timedelta(1), 200, "image/png", b"", None), (10, "u1", at + dt.timedelta(1), 500, None, None, "HTTP 500")]
    deliveries = spark.createDataFrame([tuple(r.values()) for r in rows], DELIVERY_SCHEMA)
    found = {r.id: r for r in pack_receipts(deliveries, spark.createDataFrame(fetches, RECEIPT_FETCH_SCHEMA), scratch).collect()}
    assert len(unpacked(found.values())) == len(places)
    assert found["0"].file_name == "bon_livraison_20250301_dakar.PNG" and found["3"].file_name == "bon_livraison_20250301_a_b.png"
    assert found["1"].fetch_id == 1 and [found[str(i)].same_photo for i in range(6)] == [3, 3, 2, 2, 1, 3]
    assert os.listdir(scratch) and not [name for name in os.listdir(scratch) if name.startswith("_")]
    assert pack_receipts(deliveries.limit(0), spark.createDataFrame(fetches, RECEIPT_FETCH_SCHEMA), scratch).count() == 0
