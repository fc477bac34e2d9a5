"""Landing-quality jobs: worked examples, and brute-force Python over the collected landings."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from fieldops import jobs
from fieldops.operators import quality
from fieldops.operators.normalize import normalize_collections, normalize_deliveries
from fieldops.schemas import LANDING_SCHEMA
from fieldops.sources import tables


def _landings(spark, data_dir, reader):
    return [r.asDict() for r in reader(spark, data_dir).collect()]


def _key(p):
    return p.get("_id") if p.get("_id") is not None else p.get("_uuid")


def _made_up(spark, payloads):
    rows = [(i, "page", i, dt.datetime(2025, 3, 5), payload) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_collection_field_quality(spark):
    # Made-up submissions; per field: landings, absent, null, unusable.
    landings = _made_up(spark, [
        {"Date": "2025-03-01", "start": "2025-03-01T08:00:00Z", "end": None, "departement": "dakar", "points_visites": "12",
         "points_traites": "12.0", "pneus_collectes": " 7 ", "mode_collecte": "camion", "etat_site": "sature",
         "type_probleme": "aucun", "gps": "14.5 -17.5 10 5", "superviseur_001": "sup_a"},
        {"Date": "05/03/2025", "start": "10:00", "departement": "Atlantis", "points_visites": "", "pneus_collectes": "-3",
         "mode_collecte": "avion", "gps": "14.7 x", "superviseur_001": " \t"},
        {"Date": "2025-02-30", "departement": None, "pneus_collectes": "3000000000", "gps": "nan 1"},
    ])
    assert {r.field: tuple(r)[1:] for r in quality.collection_field_quality(landings).collect()} == {
        "Date": (3, 0, 0, 2),
        "start": (3, 1, 0, 1),
        "end": (3, 2, 1, 0),
        "departement": (3, 0, 1, 1),
        "points_visites": (3, 1, 0, 1),
        "points_traites": (3, 2, 0, 1),
        "pneus_collectes": (3, 0, 0, 1),
        "mode_collecte": (3, 1, 0, 1),
        "etat_site": (3, 2, 0, 0),
        "type_probleme": (3, 2, 0, 0),
        "gps": (3, 0, 0, 2),
        "superviseur_001": (3, 1, 0, 1),
    }


def test_delivery_field_quality(spark):
    # Made-up submissions; per field: landings, absent, null, unusable.
    landings = _made_up(spark, [
        {"Date": "2025-03-01", "Provenance": "ctt", "Capacit_m3_ou_tonne": "16m3", "Taux_de_remplissage": "plein",
         "Nombre_de_pneus": "200", "Tonnage": "2,4", "Heure_d_arriv_e": "08:30", "Heure_de_d_part": "24:00",
         "Bons_SOCOCIM": "1.jpg", "_attachments": '[{"filename": "u/1.jpg", "url": "mem://a"}]'},
        {"Date": None, "Provenance": "mars", "Capacit_m3_ou_tonne": "16_m3", "Taux_de_remplissage": "inconnu",
         "Nombre_de_pneus": "douze", "Tonnage": "", "tonnage": "abc", "Heure_d_arriv_e": "12h30",
         "Bons_SOCOCIM": "2.jpg", "_attachments": "[]"},
        {"Tonnage": None, "Bons_SOCOCIM": None},
    ])
    assert {r.field: tuple(r)[1:] for r in quality.delivery_field_quality(landings).collect()} == {
        "Date": (3, 1, 1, 0),
        "Provenance": (3, 1, 0, 1),
        "Capacit_m3_ou_tonne": (3, 1, 0, 1),
        "Taux_de_remplissage": (3, 1, 0, 1),
        "Nombre_de_pneus": (3, 1, 0, 1),
        "tonnage": (3, 1, 0, 1),
        "Heure_d_arriv_e": (3, 1, 0, 1),
        "Heure_de_d_part": (3, 2, 0, 1),
        "Bons_SOCOCIM": (3, 0, 1, 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_submission_versions(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = _landings(spark, data_dir, tables.read_collection_landings)
    by_id = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["landing_id"]):
        if _key(r["payload"]) is not None:
            by_id[_key(r["payload"])].append(r)
    cleaned = {r.landing_id: r for r in normalize_collections(tables.read_collection_landings(spark, data_dir)).collect()}
    expected = {}
    for key, lands in by_id.items():
        norm = [cleaned[r["landing_id"]] for r in lands]
        frozen = [tuple(n[c] for c in quality.FROZEN_COLLECTION_COLUMNS) for n in norm]
        dates = [n["date_collecte"] for n in norm]
        expected[key] = (
            len(lands),
            len({frozenset(r["payload"].items()) for r in lands}),
            lands[0]["landing_id"],
            lands[-1]["landing_id"],
            sum(1 for f in frozen[1:] if f != frozen[0]),
            sum(1 for a, b in zip(dates, dates[1:]) if a != b),
        )
    got = {r.id: tuple(r)[1:] for r in jobs.submission_versions(spark, data_dir).collect()}
    assert got == expected


def test_count_changes_across_blocks(spark, sf_dir):
    normalised = normalize_collections(tables.read_collection_landings(spark, sf_dir)).where("id is not null")
    small = quality.count_changes(normalised, "id", "landing_id", "date_collecte", block=3)
    large = quality.count_changes(normalised, "id", "landing_id", "date_collecte")
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeats_latency_and_runs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    repeated = {r.form: tuple(r)[1:] for r in jobs.repeated_landings(spark, data_dir).collect()}
    latency = {(r.form, r.bucket): (r.ids, r.max_lag_days) for r in jobs.submission_latency(spark, data_dir).collect()}
    runs = {(r.form, r.fetched_at): tuple(r)[2:] for r in jobs.sync_run_summary(spark, data_dir).collect()}
    exp_latency, exp_runs = {}, {}
    for form, reader in (("collectes", tables.read_collection_landings), ("livraisons", tables.read_delivery_landings)):
        rows = sorted(_landings(spark, data_dir, reader), key=lambda r: r["landing_id"])
        fps = [frozenset(r["payload"].items()) for r in rows]
        ids = [_key(r["payload"]) for r in rows]
        clean, column = (normalize_collections, "date_collecte") if form == "collectes" else (normalize_deliveries, "date_livraison")
        dates = {r.landing_id: r[column] for r in clean(reader(spark, data_dir)).collect()}
        n, distinct = len(rows), len(set(fps))
        assert repeated[form] == (n, distinct, n - distinct, len({i for i in ids if i is not None}), ids.count(None))
        first = {}
        for r, i in zip(rows, ids):
            if i is not None and i not in first:
                first[i] = r
        for r in first.values():
            d = dates[r["landing_id"]]
            lag = None if d is None else (r["fetched_at"].date() - d).days
            bucket = (
                "no date" if lag is None else "future" if lag < 0 else "0-1" if lag <= 1 else "2-7"
                if lag <= 7 else "8-30" if lag <= 30 else "31+"
            )
            ids_, mx = exp_latency.get((form, bucket), (0, None))
            exp_latency[(form, bucket)] = (ids_ + 1, lag if mx is None or (lag is not None and lag > mx) else mx)
        seen = set()
        for r, fp, i in zip(rows, fps, ids):
            k = (form, r["fetched_at"])
            pages, lands, new, refetch, keyless, page_set = exp_runs.get(k, (0, 0, 0, 0, 0, frozenset()))
            exp_runs[k] = (
                0,
                lands + 1,
                new + (1 if i is not None and first[i] is r else 0),
                refetch + (1 if fp in seen else 0),
                keyless + (1 if i is None else 0),
                page_set | {r["page_file"]},
            )
            seen.add(fp)
    assert latency == exp_latency
    assert runs == {k: (len(v[5]), v[1], v[2], v[3], v[4]) for k, v in exp_runs.items()}
