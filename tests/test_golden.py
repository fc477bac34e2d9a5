"""Hand-worked examples: a few made-up submissions of each form and their expected results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldops.operators import collection_reports as cr
from fieldops.operators import delivery_reports as dr
from fieldops.operators import notes
from fieldops.operators.filters import filter_collections
from fieldops.operators.merge import COLLECTION_MERGE, DELIVERY_MERGE, merge
from fieldops.operators.normalize import normalize_collections, normalize_deliveries
from fieldops.schemas import COLLECTION_SCHEMA, DELIVERY_SCHEMA, LANDING_SCHEMA

# Made-up submissions; JSON numbers arrive as text, nested lists as JSON text.
COLLECTIONS = [
    {"_id": "1", "Date": "2025-03-01", "start": "2025-03-01T08:00:00Z", "end": "2025-03-01T11:30:00+02:00",
     "departement": "dakar", "Communes_de_Dakar": "medina plateau", "Lieu_de_collecte": "garage bord_de_route",
     "points_visites": "16", "points_traites": "1", "pneus_collectes": "100", "mode_collecte": "camion",
     "etat_site": "sature", "type_probleme": "aucun", "besoin_appui": "oui", "superviseur_001": "sup_a",
     "gps": "14.5 -17.5 10 5"},
    {"_id": "2", "Date": "2025-03-01T09:00:00", "departement": "guediawaye", "Communes_de_Gu_diawaye": "golf_sud",
     "Communes_de_Dakar": "medina", "Lieu_de_collecte": "garage", "points_visites": "4", "points_traites": "5",
     "pneus_collectes": "50", "mode_collecte": "camion_btp_16_m3", "etat_site": "risque", "type_probleme": "acces",
     "besoin_appui": "Oui", "superviseur_001": "sup_a", "gps": "15.0 -17.0"},
    {"_uuid": "u-3", "Date": "2025-03-03", "departement": "thies", "points_visites": "0", "pneus_collectes": "12.0",
     "superviseur_001": "sup_b", "gps": "14.7 x"},
    {"_id": "4", "Date": "2025-03-04", "departement": "dakar", "Lieu_de_collecte": "parc_4x4", "points_visites": "10",
     "points_traites": "4", "pneus_collectes": " 30 ", "mode_collecte": "tri", "etat_site": "normal",
     "type_probleme": None, "superviseur_001": "sup_b"},
    {"_id": "5", "Date": "05/03/2025", "departement": "pikine", "pneus_collectes": "999"},
]

ATTACHMENTS = json.dumps(
    [{"filename": "u/11.jpg", "download_url": "", "url": "mem://a"}, {"filename": "u/1.jpg", "download_url": "mem://b"}]
)
DELIVERIES = [
    {"_id": "11", "Date": "2025-03-01", "Provenance": "keur_massar", "Superviseur": "sup_a",
     "Type_de_v_hicule": "camion_20_m3 caisse_polybenne_20_m3", "Capacit_m3_ou_tonne": "20_m3",
     "Taux_de_remplissage": "plein", "Nombre_de_pneus": "200", "Tonnage": "2,4",
     "Heure_d_arriv_e": "08:30:59.000+00:00", "Heure_de_d_part": "09:15", "Bons_SOCOCIM": "1.jpg",
     "_attachments": ATTACHMENTS},
    {"_id": "12", "Date": "2025-03-01", "Provenance": "ctt", "Superviseur": "sup_b", "Type_de_v_hicule": "petit_camion",
     "Capacit_m3_ou_tonne": "16m3", "Taux_de_remplissage": "1_4_plein", "Nombre_de_pneus": "51", "Tonnage": "",
     "poids_total_en_tonne_t": "0.7", "Heure_d_arriv_e": "23:30", "Heure_de_d_part": "00:10"},
    {"_id": "13", "Date": "2025-03-02", "Provenance": "ctt", "Superviseur": "sup_b", "Type_de_v_hicule": "camion_20_m3",
     "Capacit_m3_ou_tonne": "16_m3", "Taux_de_remplissage": "vide", "Tonnage": "abc", "tonnage": "9",
     "Heure_d_arriv_e": "00:00", "Heure_de_d_part": "00:20"},
    {"_id": "14", "Date": "2025-03-02", "Provenance": "dakar", "Superviseur": "sup_a", "Taux_de_remplissage": "inconnu",
     "Nombre_de_pneus": "20", "tonnage": "1.25", "Heure_d_arriv_e": "24:00", "Bons_SOCOCIM": "x.jpg"},
]

FETCHED = dt.datetime(2025, 3, 5, 12, 0)


def landings(spark, payloads, first_id=0):
    rows = [(first_id + i, f"page-{i}.json", 0, FETCHED, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


@pytest.fixture()
def collections(spark):
    stored = spark.createDataFrame([], COLLECTION_SCHEMA)
    norm = normalize_collections(landings(spark, COLLECTIONS), keep=("fetched_at",))
    return merge(stored, norm, COLLECTION_MERGE)


@pytest.fixture()
def deliveries(spark):
    stored = spark.createDataFrame([], DELIVERY_SCHEMA)
    norm = normalize_deliveries(landings(spark, DELIVERIES), keep=("fetched_at",))
    return merge(stored, norm, DELIVERY_MERGE)


def test_collection_cleaning(collections):
    rows = {r.id: r for r in collections.collect()}
    r1 = rows["1"]
    assert (r1.date_collecte, r1.departement, r1.commune, r1.lieu_de_collecte) == (
        dt.date(2025, 3, 1), "Dakar", "medina plateau", "Garage | Bord De Route")
    assert (r1.start_time, r1.end_time) == (dt.datetime(2025, 3, 1, 8, 0), dt.datetime(2025, 3, 1, 9, 30))
    assert (r1.latitude, r1.longitude, r1.type_probleme) == (14.5, -17.5, "RAS")
    assert (rows["2"].departement, rows["2"].commune, rows["2"].type_probleme) == ("Guédiawaye", "golf_sud", "Accès difficile")
    u3 = rows["u-3"]
    assert (u3.departement, u3.commune, u3.pneus_collectes, u3.type_probleme, u3.latitude) == ("thies", "", 0, "", None)
    assert (rows["4"].lieu_de_collecte, rows["4"].pneus_collectes, rows["4"].type_probleme) == ("Parc 4X4", 30, None)
    assert (rows["5"].date_collecte, rows["5"].departement, rows["5"].pneus_collectes) == (None, "Pikine", 999)
    rates = {r.id: r.taux_traitement for r in cr.treatment_rate(collections).collect()}
    assert rates == {"1": 6.2, "2": 125.0, "u-3": 0.0, "4": 40.0, "5": 0.0}


def test_collection_report(collections):
    sel = filter_collections(collections)
    k = cr.collection_kpis(sel).first()
    assert tuple(k) == (180, 30, 10, 33.3, 4, 1, 1, 1, 50.0)
    assert [tuple(r) for r in cr.daily_trend(sel).orderBy("date_collecte").collect()] == [
        (dt.date(2025, 3, 1), 150, 150), (dt.date(2025, 3, 3), 0, 150), (dt.date(2025, 3, 4), 30, 180)]
    assert [tuple(r) for r in cr.tyres_by_department(sel).orderBy("position").collect()] == [
        ("thies", 0, 1), ("Guédiawaye", 50, 2), ("Dakar", 130, 3)]
    assert [tuple(r) for r in cr.mode_shares(sel).orderBy("position").collect()] == [
        ("Camion BTP 16 m³", 2, 0.5, 1), ("", 1, 0.25, 2), ("Tricycle", 1, 0.25, 3)]
    assert [tuple(r)[:2] for r in cr.problem_counts(sel).orderBy("position").collect()] == [("", 1), ("Accès difficile", 1)]
    assert [tuple(r)[:3] for r in cr.collection_supervisors(sel).orderBy("position").collect()] == [
        ("sup_a", 150, 2), ("sup_b", 30, 2)]
    assert tuple(cr.geo_center(sel).first()) == (14.75, -17.25)
    assert [tuple(r)[:2] for r in cr.top_places(sel).orderBy("position").collect()] == [
        ("Garage", 2), ("", 1), ("Bord De Route", 1), ("Parc 4X4", 1)]
    assert [tuple(r)[:2] for r in cr.top_words_compat(sel).orderBy("position").collect()] == [
        ("Garage", 2), ("", 1), ("4X4", 1), ("Bord", 1), ("De", 1), ("Parc", 1), ("Route", 1), ("|", 1)]


def test_reversed_period_and_empty_selection(collections):
    sel = filter_collections(collections, "2025-03-04", "2025-03-03")
    assert sorted(r.id for r in sel.collect()) == ["4", "u-3"]
    assert [r.cumul for r in cr.daily_trend(sel).orderBy("date_collecte").collect()] == [0, 30]
    assert tuple(cr.collection_kpis(filter_collections(collections, department="Rufisque")).first()) == (
        0, 0, 0, 0.0, 0, 0, 0, 0, 0.0)


def test_partial_update_and_duplicates_in_batch(spark, collections):
    later = [
        {"_id": "1", "departement": "pikine", "pneus_collectes": "7"},
        {"_id": "6", "departement": "dakar", "pneus_collectes": "1"},
        {"_id": "6", "departement": "pikine", "pneus_collectes": "2"},
        {"_id": "2", "Date": "2025-04-02"},
    ]
    norm = normalize_collections(landings(spark, later, first_id=100), keep=("fetched_at",))
    rows = {r.id: r for r in merge(collections, norm, COLLECTION_MERGE).collect()}
    assert (rows["1"].departement, rows["1"].pneus_collectes, rows["1"].date_collecte) == ("Dakar", 7, None)
    assert rows["1"].created_at == FETCHED
    assert (rows["6"].departement, rows["6"].pneus_collectes) == ("Dakar", 2)
    assert rows["2"].date_collecte == dt.date(2025, 4, 2)
    assert len(rows) == 6


def test_delivery_cleaning(deliveries):
    rows = {r.id: r for r in deliveries.collect()}
    assert (rows["11"].provenance, rows["11"].type_vehicule, rows["11"].capacite, rows["11"].taux_remplissage) == (
        "Keur Massar", "Camion | Caisse polybenne", "20 m³", "Plein")
    assert (rows["11"].tonnage, rows["11"].duree_minutes, rows["11"].bon_livraison_url) == (Decimal("2.400"), 45, "mem://a")
    assert (rows["12"].type_vehicule, rows["12"].tonnage, rows["12"].duree_minutes) == ("Petit Camion", Decimal("0.700"), None)
    assert (rows["13"].capacite, rows["13"].tonnage, rows["13"].duree_minutes) == ("16_m3", Decimal("0.000"), 20)
    assert (rows["14"].type_vehicule, rows["14"].taux_remplissage, rows["14"].heure_arrivee) == ("", "inconnu", None)


def test_notes(spark, deliveries):
    as_of = dt.datetime(2026, 1, 1)
    n = {r.id: r for r in notes.note_register(deliveries, as_of).collect()}
    assert (n["12"].tonnage, n["12"].duree, n["12"].observation) == ("0.70 t", "—", "Aucune observation")
    assert (n["11"].note_number, n["11"].document_name) == ("11", "bon_livraison_01-03-2025_11")
    blank = spark.createDataFrame([(" ", "Dakar", dt.date(2025, 3, 2))], "id string, provenance string, date_livraison date")
    number = blank.select(notes.note_number(F.col("id"), F.col("provenance"), F.col("date_livraison"))).first()[0]
    assert number == "BL-DAK-02032025"


def test_box_statistics(spark):
    values = [10, 12, 14, 16, 18, 20, 22, 200]
    df = spark.createDataFrame([("CTT", v) for v in values], "provenance string, duree_minutes int")
    row = dr.dwell_distribution(df).first()
    assert (row.n, row.q1, row.median, row.q3) == (8, 13.0, 17.0, 21.0)
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (10, 22, [200])
