"""Feed pages into stored tables, missing receipts, and single answers of landed submissions."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from fieldops import jobs
from fieldops.operators.merge import COLLECTION_MERGE, DELIVERY_MERGE, merge
from fieldops.operators.normalize import normalize_collections, normalize_deliveries
from fieldops.plans.refresh import land_pages, refresh_from_pages
from fieldops.schemas import FEED_PAGE_SCHEMA, LANDING_SCHEMA
from fieldops.sources import tables
from fieldops.sources.pages import page_submissions


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def landed_by_hand(spark, pages, form):
    rows = []
    for page in sorted(pages, key=lambda page: (page.fetched_at, page.page_id)):
        try:
            body = json.loads(page.body or "")
        except ValueError:
            continue
        if page.form == form and isinstance(body, dict):
            for i, item in enumerate(body.get("results") or []):
                rows.append((len(rows), page.page_file, i, page.fetched_at, {k: as_text(v) for k, v in item.items()}))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def figures(table, form, date, place, tyres):
    sums = defaultdict(lambda: [0, 0])
    for row in table.where(f"{date} is not null and {place} is not null").collect():
        total = sums[form, row[date].replace(day=1), row[place]]
        total[0] += 1
        total[1] += row[tyres] or 0
    return sums


def test_refresh_equals_merge_and_repeats_without_change(spark, sf_dir, scratch):
    pages = spark.read.schema(FEED_PAGE_SCHEMA).parquet(tables.table_path(sf_dir, tables.FEED_PAGES))
    collected = pages.collect()
    expected = {}
    for form, read, clean, spec, columns in (
        ("collectes", tables.read_collections, normalize_collections, COLLECTION_MERGE, ("date_collecte", "departement", "pneus_collectes")),
        ("livraisons", tables.read_deliveries, normalize_deliveries, DELIVERY_MERGE, ("date_livraison", "provenance", "nombre_pneus")),
    ):
        stored = read(spark, sf_dir)
        merged = merge(stored, clean(landed_by_hand(spark, collected, form), keep=("fetched_at",)), spec)
        before, after = figures(stored, form, *columns), figures(merged, form, *columns)
        expected |= {key: (*before[key], *after[key]) for key in {*before, *after}}
    found = jobs.feed_refresh(spark, sf_dir, target_dir=scratch)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected
    assert any(row[:2] != row[2:] for row in expected.values())

    # Reports and the next refresh read the new versions; the same pages change nothing more.
    tyres = sum(row[3] for key, row in expected.items() if key[0] == "collectes")
    assert jobs.tyres_by_department(spark, scratch).groupBy().sum("pneus").first()[0] >= tyres
    again = refresh_from_pages(spark, pages, tables.read_collections(spark, scratch), tables.read_deliveries(spark, scratch), scratch)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in again.collect()} == {key: (*row[2:], *row[2:]) for key, row in expected.items() if any(row[2:])}


def made_up_pages(spark, bodies, form="collectes"):
    rows = [(i, form, f"p{i}", dt.datetime(2026, 4, 1), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_PAGE_SCHEMA)


def test_pages_cost_only_what_is_broken(spark):
    # Made-up answers, some deliberately broken.
    bodies = [
        '{"results": [{"_id": "1"}, 5, null, {"_id": 2, "a": 1.10, "b": 1e5, "c": [{"x": 2.50, "y": "é"}], "d": null, "e": true}]}',
        '{"results": [{"_id": "3", "a": "old", "a": "new"}], "count": 1, "count": 2}',
        '{"results": [{"_id": "4"}',
        '{"a": 1} x', '{"a": 1}, {"b": 2}', "[1]", "<html>", "", None, '{"results": [{"a": NaN}]}', "[" * 100_000,
        "{}", '{"results": null}', '{"results": []}',
        '{"results": {"_id": "5"}}',
        '{"results": [{"_id": "6", "half": "\\ud83d"}]}',
    ]
    found = page_submissions(made_up_pages(spark, bodies)).collect()
    good = {(r.page_id, r.page_pos): r.payload for r in found if r.problem is None}
    second = {"_id": "2", "a": "1.10", "b": "1e5", "c": '[{"x":2.50,"y":"é"}]', "d": None, "e": "true"}
    assert good == {(0, 0): {"_id": "1"}, (0, 3): second, (1, 0): {"_id": "3", "a": "new"}, (15, 0): {"_id": "6", "half": "?"}}
    bad = sorted((r.page_id, -1 if r.page_pos is None else r.page_pos, r.content or "") for r in found if r.problem)
    assert bad == [(0, 1, "5"), (0, 2, "null"), *((i, -1, bodies[i] or "") for i in (*range(2, 11), 14))]


def test_refresh_lands_every_good_submission(spark, sf_dir, scratch):
    """One broken entry, a repeated key and a cut-off page; all answers are made up."""
    bodies = [
        '{"results": [{"_id": "new-1", "pneus_collectes": "3"}, 5, {"_id": "new-2", "pneus_collectes": "4"}]}',
        '{"results": [{"_id": "new-3", "zone": "a", "zone": "b"}]}',
        '{"results": [{"_id": "new-4"}',
    ]
    pages = made_up_pages(spark, bodies).union(made_up_pages(spark, ['{"results": [{"_id": "x"}]}'], "other").selectExpr("page_id + 9", "form", "page_file", "fetched_at", "body"))
    stored = tables.read_collections(spark, sf_dir)
    refresh_from_pages(spark, pages, stored, tables.read_deliveries(spark, sf_dir), scratch)
    merged = {r.id: r for r in tables.read_collections(spark, scratch).where("id like 'new-%'").collect()}
    assert {key: row.pneus_collectes for key, row in merged.items()} == {"new-1": 3, "new-2": 4, "new-3": 0}
    assert merged["new-3"].zone == "b"
    landed = spark.read.parquet(f"{scratch}/landed/{os.listdir(f'{scratch}/landed')[0]}")
    rejected = {(r.page_id, r.page_pos): r.content for r in landed.where("kind = 'rejected'").collect()}
    assert rejected == {(0, 1): "5", (2, None): bodies[2], (9, None): '{"results": [{"_id": "x"}]}'}
    assert not tables.current_version(spark, f"{scratch}/livraisons_ctt.parquet").count("version=")


def test_landings_follow_the_order_of_arrival(spark):
    """Ids grow with fetch time, then page id, then place, over many ranges of pages."""
    rows = [(i, "collectes", "p", dt.datetime(2026, 4, 1 + (i * 7) % 5), '{"results": [{"_id": "a"}, {"_id": "b"}]}') for i in range(200)]
    found = land_pages(spark.createDataFrame(rows, FEED_PAGE_SCHEMA).repartition(7)).collect()
    assert len({r.landing_id for r in found}) == 400
    ordered = sorted(found, key=lambda r: r.landing_id)
    assert ordered == sorted(found, key=lambda r: (r.fetched_at, r.page_id, r.page_pos))


def test_page_table_and_page_files_give_the_same_submissions(spark, sf_dir, scratch):
    pages = spark.read.schema(FEED_PAGE_SCHEMA).parquet(tables.table_path(sf_dir, tables.FEED_PAGES))
    for page in pages.where("body is not null").collect():
        with open(f"{scratch}/{page.page_id}.json", "w", encoding="utf-8", newline="") as f:
            f.write(page.body)
    table, files = jobs.landed_page_scan(spark, sf_dir), jobs.landed_page_scan(spark, sf_dir, pages_dir=scratch)

    def by_page(rows, page):
        return sorted((page(r), -1 if r.page_pos is None else r.page_pos, sorted((r.payload or {}).items(), key=repr), r.problem) for r in rows)

    expected = by_page(table.where("content != '' or problem is null").collect(), lambda r: r.page_id)
    assert len(expected) > 100
    assert by_page(files.collect(), lambda r: int(r.page_file.split("/")[-1][:-5])) == expected


def test_missing_receipts_are_requested_until_they_succeed(spark, sf_dir, scratch):
    log = f"{scratch}/log"
    failed = jobs.receipt_fetch(spark, sf_dir, log_dir=log).collect()
    assert failed and all(r.http_status is None and r.content is None and r.error for r in failed)

    def made_up_answer(url):
        return (200, b"image", "image/png") if len(url) % 2 else (404, b"no", "text/html")

    second = jobs.receipt_fetch(spark, sf_dir, made_up_answer, log).collect()
    assert {r.url for r in second} == {r.url for r in failed}
    assert not {r.fetch_id for r in second} & {r.fetch_id for r in failed}
    assert {(r.http_status, r.content, r.error) for r in second} <= {(200, b"image", None), (404, None, "HTTP 404")}
    third = jobs.receipt_fetch(spark, sf_dir, log_dir=log).collect()
    assert {r.url for r in third} == {r.url for r in second if r.http_status != 200}

    # The other receipt jobs see the log.
    fetched = {r.url for r in second if r.http_status == 200}
    before, after = (jobs.receipt_backlog(spark, sf_dir, log_dir=d).collect() for d in (None, log))
    assert {r.id for r in after} == {r.id for r in before if r.url not in fetched}
    photos = {r.url: bytes(r.content) for r in jobs.receipt_download(spark, sf_dir, log_dir=log).where("status = 200").collect()}
    assert fetched <= set(photos) and all(photos[url] == b"image" for url in fetched)


def test_a_log_inside_the_stored_table_is_read_without_being_named(spark, sf_dir, scratch):
    for name in (tables.DELIVERIES, tables.RECEIPT_FETCHES):
        spark.read.parquet(tables.table_path(sf_dir, name)).write.parquet(tables.table_path(scratch, name))
    before = jobs.receipt_backlog(spark, scratch).count()
    log = tables.table_path(scratch, tables.RECEIPT_FETCHES)
    fetched = jobs.receipt_fetch(spark, scratch, lambda url: (200, b"image", None), log).count()
    assert before >= fetched > 0
    assert jobs.receipt_backlog(spark, scratch).count() == 0
    assert jobs.receipt_fetch(spark, scratch, log_dir=log).count() == 0


def test_image_bytes_stay_out_of_names(spark, sf_dir):
    for job in (jobs.receipt_file_names, jobs.export_name_collisions, jobs.receipt_backlog):
        plan = spark._jvm.PythonSQLUtils.explainString(job(spark, sf_dir)._jdf.queryExecution(), "formatted")
        assert "content:binary" not in plan


@pytest.fixture()
def made_up_landings(spark, scratch):
    payloads = [
        {"gps": "14.5 -17.5 10 5", "Lieu_de_collecte": "parc_4x4 garage", "Tonnage": "2,4505", "Heure_d_arriv_e": "8:5",
         "Heure_de_d_part": "09:15", "Bons_SOCOCIM": "1.jpg",
         "_attachments": '[{"filename": null}, {"filename": "u/1.jpg", "download_url": "", "url": "mem://a"}]'},
        {"gps": "14.5", "Tonnage": "", "tonnage": "3.5", "Heure_d_arriv_e": "23:30", "Heure_de_d_part": "00:10", "Bons_SOCOCIM": "1.jpg",
         "_attachments": "[{"},
        {"Tonnage": "inf"},
    ]
    rows = [(i, "p", i, dt.datetime(2025, 3, 5), payload) for i, payload in enumerate(payloads)]
    for name in (tables.COLLECTION_LANDINGS, tables.DELIVERY_LANDINGS):
        spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(tables.table_path(scratch, name))
    return scratch


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.collection_geopoints, [("14.5 -17.5 10 5", 14.5, -17.5), ("14.5", None, None), (None, None, None)]),
        (jobs.collection_place_labels, [(["parc_4x4", "garage"], "Parc 4X4 | Garage"), ([], ""), ([], "")]),
        (jobs.delivery_tonnage, [("Tonnage", "2,4505", Decimal("2.451"), 2), ("tonnage", "3.5", Decimal("3.500"), 4), ("Tonnage", "inf", 0, 0)]),
        (jobs.delivery_dwell_times, [("08:05", "09:15", 70), ("23:30", "00:10", None), (None, None, None)]),
        (jobs.delivery_receipt_urls, [("1.jpg", "mem://a"), ("1.jpg", None), (None, None)]),
    ],
)
def test_single_answers(spark, made_up_landings, job, expected):
    assert [tuple(r)[1:] for r in job(spark, made_up_landings).orderBy("landing_id").collect()] == expected
