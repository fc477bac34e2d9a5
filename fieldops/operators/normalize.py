"""Cleaning jobs: one typed row per landed submission.

Each job is a short chain of projections over the landing table (see `functions.staged`):
no shuffle, no Python on rows, and every regex or JSON parse evaluated once per row. The
payload is a map, so an absent key and a key holding JSON null can be told apart where the
stored value depends on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.codebooks import (
    CAPACITY_LABELS,
    COMMUNE_KEYS,
    DEPARTMENT_LABELS,
    FILL_LABELS,
    MODE_LABELS,
    ORIGIN_LABELS,
    PROBLEM_LABELS,
    SITE_STATE_LABELS,
    VEHICLE_LABELS,
    literal_map,
)
from fieldops.functions import split_words
from fieldops.functions import staged as S

TONNAGE_KEYS = ("Tonnage", "poids_total_en_tonne_t", "tonnage")

COLLECTION_OUTPUT = (
    "id", "date_collecte", "start_time", "end_time", "departement", "commune", "quartier", "zone",
    "lieu_de_collecte", "points_visites", "points_traites", "pneus_collectes", "mode_collecte",
    "site_transit", "etat_site", "type_probleme", "description_probleme", "action_corrective",
    "besoin_appui", "detail_appui", "superviseur", "latitude", "longitude",
)

DELIVERY_OUTPUT = (
    "id", "date_livraison", "start_time", "end_time", "provenance", "superviseur", "type_vehicule",
    "capacite", "taux_remplissage", "nombre_pneus", "tonnage", "heure_arrivee", "heure_depart",
    "duree_minutes", "observation", "bon_livraison_url",
)


def answer(key: str, payload: str = "payload") -> Column:
    """The raw answer under `key`; null when the key is absent or holds JSON null."""
    return F.try_element_at(F.col(payload), F.lit(key))


def has_key(key: str, payload: str = "payload") -> Column:
    return F.map_contains_key(F.col(payload), F.lit(key))


def submission_id(payload: str = "payload") -> Column:
    """The submission key: `_id` when non-null, else `_uuid`, else null (a keyless landing)."""
    return F.coalesce(answer("_id", payload), answer("_uuid", payload))


def _text(st: S.Stages, key: str, out: str) -> str:
    """Free text kept as typed; absent or null gives empty text."""
    return st.add(1, out, F.coalesce(F.col(S.answer(st, key)), F.lit("")))


def _choice_or_null(st: S.Stages, key: str, labels: dict, out: str) -> str:
    """Single choice: absent gives empty text, JSON null stays null, unknown codes kept."""
    a = S.answer(st, key)
    present = st.add(0, f"_k_{key.encode('utf-8').hex()}", has_key(key))
    label = S.decoded(st, a, labels, f"_l_{out}", level=1)
    return st.add(2, out, F.when(F.col(present), F.col(label)).otherwise(F.lit("")))


def _choice_or_empty(st: S.Stages, key: str, labels: dict, out: str) -> str:
    """Single choice where absent and null both give empty text."""
    code = _text(st, key, f"_c_{out}")
    return S.decoded(st, code, labels, out, level=2)


def collection_stages() -> S.Stages:
    st = S.Stages()
    st.add(0, "id", submission_id())
    S.date(st, S.answer(st, "Date"), "date_collecte")
    S.timestamp(st, S.answer(st, "start"), "start_time")
    S.timestamp(st, S.answer(st, "end"), "end_time")
    dept = _text(st, "departement", "_dept_code")
    S.decoded(st, dept, DEPARTMENT_LABELS, "departement")
    commune_key = st.add(2, "_commune_key", F.try_element_at(literal_map(COMMUNE_KEYS), F.col(dept)))
    st.add(
        3,
        "commune",
        F.when(
            F.col(commune_key).isNotNull(),
            F.coalesce(F.try_element_at(F.col("payload"), F.col(commune_key)), F.lit("")),
        ).otherwise(F.lit("")),
    )
    _text(st, "Quartiers", "quartier")
    _text(st, "zone", "zone")
    S.labels(st, S.answer(st, "Lieu_de_collecte"), "lieu_de_collecte")
    for col in ("points_visites", "points_traites", "pneus_collectes"):
        S.count(st, S.answer(st, col), col)
    _choice_or_null(st, "mode_collecte", MODE_LABELS, "mode_collecte")
    _choice_or_null(st, "etat_site", SITE_STATE_LABELS, "etat_site")
    _choice_or_null(st, "type_probleme", PROBLEM_LABELS, "type_probleme")
    for key in ("site_transit", "description_probleme", "action_corrective", "besoin_appui", "detail_appui"):
        _text(st, key, key)
    _text(st, "superviseur_001", "superviseur")
    S.geopoint(st, S.answer(st, "gps"), "latitude", "longitude")
    return st


def delivery_stages() -> S.Stages:
    st = S.Stages()
    st.add(0, "id", submission_id())
    S.date(st, S.answer(st, "Date"), "date_livraison")
    S.timestamp(st, S.answer(st, "start"), "start_time")
    S.timestamp(st, S.answer(st, "end"), "end_time")
    _choice_or_empty(st, "Provenance", ORIGIN_LABELS, "provenance")
    _text(st, "Superviseur", "superviseur")
    S.labels(st, S.answer(st, "Type_de_v_hicule"), "type_vehicule", VEHICLE_LABELS)
    _choice_or_empty(st, "Capacit_m3_ou_tonne", CAPACITY_LABELS, "capacite")
    _choice_or_empty(st, "Taux_de_remplissage", FILL_LABELS, "taux_remplissage")
    S.count(st, S.answer(st, "Nombre_de_pneus"), "nombre_pneus")
    S.tonnage(st, TONNAGE_KEYS, "tonnage")
    arrival = S.clock(st, S.answer(st, "Heure_d_arriv_e"), "_arrival")
    departure = S.clock(st, S.answer(st, "Heure_de_d_part"), "_departure")
    st.add(5, "heure_arrivee", S.clock_text(F.col(arrival)))
    st.add(5, "heure_depart", S.clock_text(F.col(departure)))
    st.add(5, "duree_minutes", S.dwell(F.col(arrival), F.col(departure)))
    _text(st, "Observation", "observation")
    S.attachment(st, S.answer(st, "Bons_SOCOCIM"), S.answer(st, "_attachments"), "bon_livraison_url")
    return st


def normalize_collections(landings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per collection landing: landing_id, the landing columns in `keep`, then the
    23 form-derived columns."""
    staged = collection_stages().apply(landings)
    return staged.select("landing_id", *keep, *COLLECTION_OUTPUT)


def normalize_deliveries(landings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per delivery landing: landing_id, the landing columns in `keep`, then the
    16 form-derived columns."""
    staged = delivery_stages().apply(landings)
    return staged.select(
        "landing_id", *keep, *[F.col(c).cast("decimal(18,3)").alias(c) if c == "tonnage" else c for c in DELIVERY_OUTPUT]
    )


def collection_geopoints(landings: DataFrame) -> DataFrame:
    """Latitude and longitude split from each landing's geopoint text."""
    st = S.Stages()
    gps = S.answer(st, "gps")
    S.geopoint(st, gps, "latitude", "longitude")
    return st.apply(landings).select("landing_id", F.col(gps).alias("gps_text"), "latitude", "longitude")


def delivery_tonnage(landings: DataFrame) -> DataFrame:
    """The weight of each landed delivery, its source key and the whole-tonne compat value."""
    st = S.Stages()
    source, raw, weight = S.tonnage(st, TONNAGE_KEYS, "tonnage")
    return st.apply(landings).select(
        "landing_id",
        F.col(source).alias("source_key"),
        F.col(raw).alias("raw"),
        F.col(weight).cast("decimal(18,3)").alias("tonnage"),
        F.bround(F.col(weight), 0).cast("decimal(18,0)").alias("compat_tonnage"),
    )


def delivery_dwell_times(landings: DataFrame) -> DataFrame:
    """Arrival and departure clock times of each landed delivery and the minutes on site."""
    st = S.Stages()
    arrival = S.clock(st, S.answer(st, "Heure_d_arriv_e"), "_arrival")
    departure = S.clock(st, S.answer(st, "Heure_de_d_part"), "_departure")
    return st.apply(landings).select(
        "landing_id",
        S.clock_text(F.col(arrival)).alias("heure_arrivee"),
        S.clock_text(F.col(departure)).alias("heure_depart"),
        S.dwell(F.col(arrival), F.col(departure)).alias("duree_minutes"),
    )


def collection_place_labels(landings: DataFrame) -> DataFrame:
    """Place codes of each landed collection and their joined label text."""
    st = S.Stages()
    raw = S.answer(st, "Lieu_de_collecte")
    S.labels(st, raw, "lieu_de_collecte")
    return st.apply(landings).select("landing_id", split_words(F.col(raw)).alias("codes"), "lieu_de_collecte")


def delivery_receipt_urls(landings: DataFrame) -> DataFrame:
    """The receipt photo name of each landed delivery and its URL among the attachments."""
    st = S.Stages()
    name = S.answer(st, "Bons_SOCOCIM")
    S.attachment(st, name, S.answer(st, "_attachments"), "bon_livraison_url")
    return st.apply(landings).select("landing_id", F.col(name).alias("receipt_name"), "bon_livraison_url")
