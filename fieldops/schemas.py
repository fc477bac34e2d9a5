"""Declared schemas of the landed submissions, the stored tables and the receipt downloads.

Every reader passes one of these schemas so that no scan infers types, and every writer emits
columns in exactly this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One landed submission: where it landed and its raw answers. The payload is a map, not a
# struct, because answer keys can differ only by letter case and any key may be missing.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("page_file", T.StringType()),
        T.StructField("page_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.MapType(T.StringType(), T.StringType())),
    ]
)

COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date_collecte", T.DateType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("departement", T.StringType()),
        T.StructField("commune", T.StringType()),
        T.StructField("quartier", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("lieu_de_collecte", T.StringType()),
        T.StructField("points_visites", T.IntegerType()),
        T.StructField("points_traites", T.IntegerType()),
        T.StructField("pneus_collectes", T.IntegerType()),
        T.StructField("mode_collecte", T.StringType()),
        T.StructField("site_transit", T.StringType()),
        T.StructField("etat_site", T.StringType()),
        T.StructField("type_probleme", T.StringType()),
        T.StructField("description_probleme", T.StringType()),
        T.StructField("action_corrective", T.StringType()),
        T.StructField("besoin_appui", T.StringType()),
        T.StructField("detail_appui", T.StringType()),
        T.StructField("superviseur", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date_livraison", T.DateType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("provenance", T.StringType()),
        T.StructField("superviseur", T.StringType()),
        T.StructField("type_vehicule", T.StringType()),
        T.StructField("capacite", T.StringType()),
        T.StructField("taux_remplissage", T.StringType()),
        T.StructField("nombre_pneus", T.IntegerType()),
        T.StructField("tonnage", T.DecimalType(18, 3)),
        T.StructField("heure_arrivee", T.StringType()),
        T.StructField("heure_depart", T.StringType()),
        T.StructField("duree_minutes", T.IntegerType()),
        T.StructField("observation", T.StringType()),
        T.StructField("bon_livraison_url", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RECEIPT_FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

ATTACHMENTS_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("filename", T.StringType()),
            T.StructField("download_url", T.StringType()),
            T.StructField("url", T.StringType()),
        ]
    )
)

# Columns a later landing of an already stored id may change; all others keep their first value.
COLLECTION_UPDATABLE = (
    "date_collecte",
    "points_visites",
    "points_traites",
    "pneus_collectes",
    "etat_site",
    "type_probleme",
    "besoin_appui",
)
DELIVERY_UPDATABLE = (
    "date_livraison",
    "nombre_pneus",
    "tonnage",
    "taux_remplissage",
    "observation",
    "bon_livraison_url",
)


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


COLLECTION_COLUMNS = columns(COLLECTION_SCHEMA)
DELIVERY_COLUMNS = columns(DELIVERY_SCHEMA)

FEED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("page_file", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
