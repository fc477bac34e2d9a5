"""Print-ready delivery notes: every field formatted as the printed note shows it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.functions.parsing import trim_spaces
from fieldops.operators.receipts import tonnage_text

MISSING = "—"
NO_OBSERVATION = "Aucune observation"
_PLACEHOLDERS = ("", "nan", "None", "NaT")


def is_missing(text: Column) -> Column:
    """Null, or text whose trimmed form is empty, 'nan', 'None' or 'NaT'."""
    return text.isNull() | trim_spaces(text).isin(*_PLACEHOLDERS)


def shown(text: Column, default: str = MISSING) -> Column:
    """Trimmed text, or the default when missing."""
    return F.when(is_missing(text), F.lit(default)).otherwise(trim_spaces(text))


def note_fields(df: DataFrame, as_of) -> list[Column]:
    date = F.date_format("date_livraison", "dd/MM/yyyy")
    duration = F.col("duree_minutes").cast("string")
    return [
        F.col("id"),
        F.coalesce(date, F.lit(MISSING)).alias("date"),
        shown(F.col("provenance")).alias("provenance"),
        shown(F.col("superviseur")).alias("superviseur"),
        shown(F.col("type_vehicule")).alias("type_vehicule"),
        shown(F.col("capacite")).alias("capacite"),
        shown(F.col("taux_remplissage")).alias("taux_remplissage"),
        shown(F.col("nombre_pneus").cast("string")).alias("pneus"),
        F.when(F.col("tonnage").isNull(), F.lit(MISSING)).otherwise(tonnage_text(F.col("tonnage"))).alias("tonnage"),
        F.when(is_missing(F.col("heure_arrivee")), F.lit(MISSING))
        .otherwise(F.substring("heure_arrivee", 1, 5))
        .alias("arrivee"),
        F.when(is_missing(F.col("heure_depart")), F.lit(MISSING))
        .otherwise(F.substring("heure_depart", 1, 5))
        .alias("depart"),
        F.when(is_missing(duration), F.lit(MISSING)).otherwise(F.concat(duration, F.lit(" min"))).alias("duree"),
        shown(F.col("observation"), NO_OBSERVATION).alias("observation"),
        utc_literal(as_of).alias("generated_at"),
    ]


def utc_literal(moment) -> Column:
    """A timestamp literal from a datetime or ISO text; without a zone it is UTC, wherever the session starts."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(moment.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")


def delivery_notes(df: DataFrame, as_of) -> DataFrame:
    """One note record per delivery; `as_of` (a timestamp) is the generation time of all notes."""
    return df.select(*note_fields(df, as_of))


def note_number(df_id: Column, origin: Column, date: Column) -> Column:
    """The trimmed id's first twelve characters upper-cased; for a blank id
    'BL-<origin's first three, upper-cased>-<ddMMyyyy>'."""
    raw = trim_spaces(F.coalesce(df_id, F.lit("")))
    day = F.coalesce(F.date_format(date, "ddMMyyyy"), F.lit("00000000"))
    fallback = F.concat(
        F.lit("BL-"), F.upper(F.substring(F.coalesce(origin, F.lit("CTT")), 1, 3)), F.lit("-"), day
    )
    return F.when(raw.isin("", "nan", "None"), fallback).otherwise(F.upper(F.substring(raw, 1, 12)))


def note_register(df: DataFrame, as_of) -> DataFrame:
    """Every note numbered and named 'bon_livraison_<dd-MM-yyyy>_<number>'."""
    number = note_number(F.col("id"), F.col("provenance"), F.col("date_livraison"))
    day = F.coalesce(F.date_format("date_livraison", "dd-MM-yyyy"), F.lit("00000000"))
    notes = df.select(
        *note_fields(df, as_of),
        number.alias("note_number"),
        F.concat(F.lit("bon_livraison_"), day, F.lit("_"), number).alias("document_name"),
    )
    return notes


def name_collisions(named: DataFrame) -> DataFrame:
    """Rows of (kind, name, id) whose name is shared by several deliveries of the same kind,
    with the number sharing it: one row per delivery, never a collected group."""
    sharing = named.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("sharing")).where(F.col("sharing") > 1)
    return named.join(sharing, ["kind", "name"]).select("kind", "name", "id", "sharing")


def note_numbers(df: DataFrame) -> DataFrame:
    """(kind 'note_number', name, id) for every stored delivery."""
    number = note_number(F.col("id"), F.col("provenance"), F.col("date_livraison"))
    return df.select(F.lit("note_number").alias("kind"), number.alias("name"), "id")
