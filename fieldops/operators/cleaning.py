"""Single cleaning stages as DataFrame operations, for use on any column.

The two normalisers compose these same rules; here each one is applied on its own, for
example to re-clean a column of a stored table or to clean answers of a new form. Every
function adds or replaces columns and leaves the rest of the frame as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.codebooks import COMMUNE_KEYS, literal_map
from fieldops.functions import staged as S
from fieldops.operators.normalize import TONNAGE_KEYS, submission_id


def _apply(df: DataFrame, st: S.Stages, outputs: dict[str, str]) -> DataFrame:
    """Apply the stages, then keep the original columns plus `outputs` (name -> stage column)."""
    staged = st.apply(df)
    kept = [c for c in df.columns if c not in outputs]
    return staged.select(*kept, *[F.col(src).alias(name) for name, src in outputs.items()])


def assign_keys(raw: DataFrame, payload: str = "payload", out: str = "id") -> DataFrame:
    """Submission key: `_id` when non-null, else `_uuid`, else null."""
    return raw.withColumn(out, submission_id(payload))


def fill_text(raw: DataFrame, fields: dict[str, str], payload: str = "payload") -> DataFrame:
    """Answers copied as text under new names ({column: answer key}); absent or null gives ''."""
    return raw.withColumns(
        {out: F.coalesce(F.try_element_at(F.col(payload), F.lit(key)), F.lit("")) for out, key in fields.items()}
    )


def coerce_counts(df: DataFrame, cols: list[str], default: int | None = 0) -> DataFrame:
    """Text counts to INT: sign and ASCII digits with spaces around; anything else gives `default`."""
    st = S.Stages()
    outputs = {c: S.count(st, c, f"_out_{c}", default) for c in cols}
    return _apply(df, st, outputs)


def parse_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Text to DATE from the first ten characters as year-month-day; else null."""
    st = S.Stages()
    return _apply(df, st, {c: S.date(st, c, f"_out_{c}") for c in cols})


def parse_timestamps(df: DataFrame, cols: list[str]) -> DataFrame:
    """ISO-8601 text (optional offset or Z) to a UTC TIMESTAMP; else null."""
    st = S.Stages()
    return _apply(df, st, {c: S.timestamp(st, c, f"_out_{c}") for c in cols})


def parse_clock_times(df: DataFrame, cols: list[str]) -> DataFrame:
    """Clock text 'H:M[:...]' to 'HH:mm'; invalid hours, minutes or forms give null."""
    st = S.Stages()
    minutes = {c: S.clock(st, c, f"_min_{c}") for c in cols}
    outputs = {c: st.add(5, f"_out_{c}", S.clock_text(F.col(m))) for c, m in minutes.items()}
    return _apply(df, st, outputs)


def dwell_minutes(df: DataFrame, arrival: str, departure: str, out: str = "duree_minutes") -> DataFrame:
    """Minutes from arrival to departure ('HH:mm' text) on the same day; null if missing or negative."""
    st = S.Stages()
    a, d = S.clock(st, arrival, "_arr"), S.clock(st, departure, "_dep")
    return _apply(df, st, {out: st.add(5, "_dwell", S.dwell(F.col(a), F.col(d)))})


def resolve_tonnage(raw: DataFrame, compat: bool = False, out: str = "tonnage") -> DataFrame:
    """Weight from the first non-empty of the three weight answers (decimal comma accepted,
    invalid gives 0); compat=True rounds it half-even to whole tonnes."""
    st = S.Stages()
    _, _, weight = S.tonnage(st, TONNAGE_KEYS, "_weight")
    value = F.bround(F.col(weight), 0) if compat else F.col(weight)
    return _apply(raw, st, {out: st.add(6, "_weight_out", value.cast("decimal(18,3)"))})


def split_geopoints(df: DataFrame, col: str, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Latitude and longitude from the first two tokens of a geopoint text; both null if either fails."""
    st = S.Stages()
    la, lo = S.geopoint(st, col, "_lat", "_lon")
    return _apply(df, st, {lat: la, lon: lo})


def route_communes(raw: DataFrame, payload: str = "payload", out: str = "commune") -> DataFrame:
    """The commune answer under the key of the raw department code; unknown department gives ''."""
    dept = F.coalesce(F.try_element_at(F.col(payload), F.lit("departement")), F.lit(""))
    key = F.try_element_at(literal_map(COMMUNE_KEYS), dept)
    value = F.coalesce(F.try_element_at(F.col(payload), key), F.lit(""))
    return raw.withColumn(out, F.when(key.isNotNull(), value).otherwise(F.lit("")))


def label_multiselect(df: DataFrame, col: str, labels: dict | None = None, out: str | None = None) -> DataFrame:
    """Multi-select codes to ' | '-joined labels (title case for codes without a label)."""
    st = S.Stages()
    return _apply(df, st, {out or col: S.labels(st, col, f"_out_{col}", labels)})


def decode_labels(df: DataFrame, codebooks: dict[str, dict]) -> DataFrame:
    """Codes to labels per column ({column: {code: label}}); unknown codes pass through."""
    return df.withColumns(
        {c: F.coalesce(F.try_element_at(literal_map(book), F.col(c)), F.col(c)) for c, book in codebooks.items()}
    )
