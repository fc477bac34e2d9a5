"""Parsers as staged projections.

A parser that needs an intermediate value more than once (the digits of a count, the parts of
a clock time, the tokens of a geopoint) adds it as a named column of an earlier stage and
refers to it by name. Catalyst keeps a projection apart when merging it would repeat a costly
expression, so every regex, split or JSON parse runs once per row, and expression trees stay
small (nested conditionals that repeat their inputs grow exponentially otherwise).

Usage: create a `Stages`, call the parsers (each returns the name of its result column),
then `stages.apply(df)` and select the results. Intermediate names start with `_`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.codebooks import literal_map
from fieldops.functions.parsing import (
    _DECIMAL,
    _INTEGER,
    _ISO_DATE,
    _ISO_DATETIME,
    _BASIC_DATETIME,
    _HAS_OFFSET,
    _WS,
    WHITESPACE,
    multiselect_labels,
    split_words,
)
from fieldops.schemas import ATTACHMENTS_SCHEMA


class Stages:
    """Ordered groups of named columns; each group may use the columns of earlier groups."""

    def __init__(self) -> None:
        self.levels: list[dict[str, Column]] = []
        self.names: set[str] = set()

    def add(self, level: int, name: str, column: Column) -> str:
        while len(self.levels) <= level:
            self.levels.append({})
        if name not in self.names:
            self.levels[level][name] = column
            self.names.add(name)
        return name

    def apply(self, df: DataFrame) -> DataFrame:
        for level in self.levels:
            if level:
                df = df.withColumns(level)
        return df


def answer(st: Stages, key: str, payload: str = "payload") -> str:
    """Stage 0: the raw answer under `key` (null when absent or JSON null)."""
    # Column names are case-insensitive, and answer keys may differ only by case.
    return st.add(0, f"_a_{key.encode('utf-8').hex()}", F.try_element_at(F.col(payload), F.lit(key)))


def count(st: Stages, src: str, out: str, default: int | None = 0) -> str:
    """Whole number (optional sign, ASCII digits, spaces around), else `default`."""
    digits = st.add(1, f"_d_{out}", F.regexp_extract(F.col(src), _INTEGER, 1))
    value = F.when(F.col(digits) != "", F.col(digits).try_cast("int"))
    return st.add(2, out, value if default is None else F.coalesce(value, F.lit(default)))


def date(st: Stages, src: str, out: str) -> str:
    """First ten characters as a valid year-month-day, else null."""
    head = st.add(1, f"_h_{out}", F.substring(F.col(src), 1, 10))
    return st.add(2, out, F.when(F.col(head).rlike(_ISO_DATE), F.try_to_date(F.col(head), "yyyy-M-d")))


def timestamp(st: Stages, src: str, out: str) -> str:
    """ISO-8601 date-time (extended or basic form, optional offset or Z) as UTC, else null."""
    text = F.replace(F.col(src), F.lit("Z"), F.lit("+00:00"))
    text = F.regexp_replace(text, F.lit(_BASIC_DATETIME), "$1-$2-$3T$4:$5:$6$7")
    text = F.replace(text, F.lit(","), F.lit("."))
    for shorter in (r"([T ]\d{2})($|[+-])", r"([T ]\d{2}:\d{2})($|[+-])"):  # the cast below needs minutes and seconds
        text = F.regexp_replace(text, F.lit(shorter), "$1:00$2")
    t = st.add(1, f"_t_{out}", text)
    c = F.col(t)
    zoned = (
        F.when(c.rlike(_HAS_OFFSET), c)
        .when(F.length(c) > 10, F.concat(c, F.lit("+00:00")))
        .otherwise(F.concat(c, F.lit("T00:00:00+00:00")))
    )
    return st.add(2, out, F.when(c.rlike(_ISO_DATETIME), zoned.try_cast("timestamp")))


def clock(st: Stages, src: str, out: str) -> str:
    """Minutes since midnight of 'H:M[:...]' (hour 0-23, minute 0-59), else null."""
    parts = st.add(1, f"_p_{out}", F.split(F.col(src), ":"))
    h_txt = st.add(2, f"_ht_{out}", F.regexp_extract(F.get(F.col(parts), 0), _INTEGER, 1))
    m_txt = st.add(2, f"_mt_{out}", F.regexp_extract(F.get(F.col(parts), 1), _INTEGER, 1))
    h = st.add(3, f"_hv_{out}", F.when(F.col(h_txt) != "", F.col(h_txt).try_cast("int")))
    m = st.add(3, f"_mv_{out}", F.when(F.col(m_txt) != "", F.col(m_txt).try_cast("int")))
    valid = F.col(h).between(0, 23) & F.col(m).between(0, 59) & (F.col(src) != "")
    return st.add(4, out, F.when(valid, F.col(h) * 60 + F.col(m)))


def clock_text(minutes: Column) -> Column:
    """HH:mm text of minutes since midnight."""
    return F.when(minutes.isNotNull(), F.format_string("%02d:%02d", (minutes / 60).cast("int"), minutes % 60))


def dwell(arrival: Column, departure: Column) -> Column:
    """Departure minus arrival on the same day; null if either is missing or it is negative."""
    return F.when(departure >= arrival, (departure - arrival).cast("int"))


def decimal(st: Stages, src: str, out: str, precision: int = 18, scale: int = 3) -> str:
    """Decimal with point or comma, spaces around; null for NaN, infinities, words, overflow."""
    text = F.regexp_replace(F.replace(F.col(src), F.lit(","), F.lit(".")), f"^{_WS}+|{_WS}+$", "")
    t = st.add(3, f"_n_{out}", text)
    return st.add(4, out, F.when(F.col(t).rlike(_DECIMAL), F.col(t).try_cast(f"decimal({precision},{scale})")))


def tonnage(st: Stages, keys: tuple[str, ...], out: str = "tonnage") -> tuple[str, str, str]:
    """(source key, raw text, weight): the first of `keys` with non-empty text; invalid gives 0."""
    answers = [answer(st, k) for k in keys]
    choice = None
    for key, a in zip(keys, answers):
        present = F.length(F.col(a)) > 0
        choice = F.when(present, F.lit(key)) if choice is None else choice.when(present, F.lit(key))
    raw_value = None
    for key, a in zip(keys, answers):
        present = F.length(F.col(a)) > 0
        raw_value = F.when(present, F.col(a)) if raw_value is None else raw_value.when(present, F.col(a))
    source = st.add(1, f"_src_{out}", choice)
    raw = st.add(1, f"_raw_{out}", raw_value)
    parsed = decimal(st, raw, f"_val_{out}")
    weight = st.add(5, out, F.coalesce(F.col(parsed), F.lit(0).cast("decimal(18,3)")))
    return source, raw, weight


def geopoint(st: Stages, src: str, lat_out: str, lon_out: str) -> tuple[str, str]:
    """Latitude and longitude from the first two tokens; both null unless both are finite numbers."""
    tokens = st.add(1, f"_tok_{lat_out}", split_words(F.col(src)))
    values = []
    for i, name in enumerate((f"_g0_{lat_out}", f"_g1_{lat_out}")):
        token = st.add(2, f"{name}_t", F.get(F.col(tokens), i))
        value = st.add(3, f"{name}_v", F.when(F.col(token).rlike(_DECIMAL), F.col(token).try_cast("double")))
        values.append(value)
    finite = [F.abs(F.col(v)) < F.lit(float("inf")) for v in values]
    both = st.add(4, f"_both_{lat_out}", F.coalesce(finite[0] & finite[1], F.lit(False)))
    return (
        st.add(5, lat_out, F.when(F.col(both), F.col(values[0]))),
        st.add(5, lon_out, F.when(F.col(both), F.col(values[1]))),
    )


def attachment(st: Stages, name_src: str, json_src: str, out: str) -> str:
    """URL of the first attachment whose file name contains the receipt name, else null."""
    atts = st.add(1, f"_att_{out}", F.from_json(F.col(json_src), ATTACHMENTS_SCHEMA))
    name = F.col(name_src)
    hit = st.add(2, f"_hit_{out}", F.get(F.filter(F.col(atts), lambda a: F.contains(a["filename"], name)), 0))
    h = F.col(hit)
    url = F.when(F.length(h["download_url"]) > 0, h["download_url"]).otherwise(h["url"])
    return st.add(3, out, F.when(F.length(name) > 0, url))


def decoded(st: Stages, src: str, mapping: dict, out: str, level: int = 2) -> str:
    """Label of a code (unknown codes kept, null stays null)."""
    return st.add(level, out, F.coalesce(F.try_element_at(literal_map(mapping), F.col(src)), F.col(src)))


def labels(st: Stages, src: str, out: str, mapping: dict | None = None) -> str:
    return st.add(1, out, multiselect_labels(F.col(src), mapping))


__all__ = [
    "Stages",
    "WHITESPACE",
    "answer",
    "attachment",
    "clock",
    "clock_text",
    "count",
    "date",
    "decimal",
    "decoded",
    "dwell",
    "geopoint",
    "labels",
    "timestamp",
    "tonnage",
]
