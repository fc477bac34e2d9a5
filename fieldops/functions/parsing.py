"""Patterns and single-expression helpers for form answers (see `staged` for the parsers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldops.codebooks import SEP, literal_map

# Characters that separate words in form answers: ASCII whitespace, the information
# separators and the Unicode spaces, as a Java regex character-class body.
WHITESPACE = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_WS = f"[{WHITESPACE}]"
_WORD = f"[^{WHITESPACE}]+"
# A whole number: optional sign and ASCII digits, whitespace around.
_INTEGER = rf"^{_WS}*([+-]?[0-9]+){_WS}*$"
# A finite decimal number with optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Extended ISO-8601 date-time: date, optional time to the hour, minute, second or fraction,
# and an offset only after a time.
_ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?([+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
# Basic ISO-8601 form yyyyMMddTHHmmss, rewritten to the extended form before parsing.
_BASIC_DATETIME = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})(.*)$"
_HAS_OFFSET = r"[T ][0-9]{2}[0-9:.,]*[+-][0-9]{2}(:?[0-9]{2})?$"


def trim_spaces(c: Column) -> Column:
    """Text without leading and trailing whitespace (Unicode spaces included)."""
    return F.regexp_replace(c, F.lit(f"^{_WS}+|{_WS}+$"), "")


def split_words(c: Column) -> Column:
    """Whitespace-separated words of a text, empty pieces dropped; empty array for null."""
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(_WORD), 0)


def python_title(c: Column) -> Column:
    """Title case as the forms' tooling applies it: a letter after any non-letter is upper-case.

    'parc 4x4' gives 'Parc 4X4' and "d'eau" gives "D'Eau". Runs of letters and of non-letters
    are cased separately and rejoined.
    """
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|\P{L}+"), 0)
    general = F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    # Letters and spaces only: initcap (which starts words after spaces) gives the same result.
    return F.when(c.rlike(r"^[\p{L} ]*$"), F.initcap(c)).otherwise(general)


def multiselect_labels(c: Column, labels: dict | None = None) -> Column:
    """Label text of a multi-select answer: codes split on whitespace, each its label or else
    underscores as spaces in title case, joined by ' | ' in answer order, repeats kept.
    An absent or blank answer gives empty text.
    """
    codes = split_words(c)

    def label(code: Column) -> Column:
        fallback = python_title(F.regexp_replace(code, "_", " "))
        if not labels:
            return fallback
        return F.coalesce(F.try_element_at(literal_map(labels), code), fallback)

    return F.array_join(F.transform(codes, label), SEP)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
