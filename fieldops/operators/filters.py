"""Report filters: an inclusive date period plus optional equality on one or two columns.

All predicates are plain comparisons, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = "dt.date | str | None"


def as_date(value) -> dt.date | None:
    """A date from a date, a datetime or ISO text; None stays None."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value)[:10])


def resolve_period(start=None, end=None) -> tuple[dt.date | None, dt.date | None]:
    """Both bounds as dates, swapped when given in reverse order."""
    lo, hi = as_date(start), as_date(end)
    if lo is not None and hi is not None and lo > hi:
        lo, hi = hi, lo
    return lo, hi


def period_condition(col: str, start=None, end=None) -> Column:
    """Inclusive period on a date column. Undated rows never match, even with no bounds."""
    lo, hi = resolve_period(start, end)
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return cond


def month_column(col: str) -> str:
    """The partition column that table versions derive from the date column `col`."""
    return f"{col}_month"


def month_condition(df: DataFrame, col: str, start=None, end=None) -> Column:
    """The period on the month partition column of `col`, when the table has one (prunes folders).

    The name ties the month to its date column, so months of other dates are left alone.
    """
    lo, hi = resolve_period(start, end)
    cond = F.lit(True)
    month = month_column(col)
    if month in df.columns:
        if lo is not None:
            cond = cond & (F.col(month) >= F.lit(lo.replace(day=1)))
        if hi is not None:
            cond = cond & (F.col(month) <= F.lit(hi.replace(day=1)))
    return cond


def filter_period(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    return df.where(period_condition(col, start, end) & month_condition(df, col, start, end))


def filter_collections(df: DataFrame, start=None, end=None, department=None, state=None) -> DataFrame:
    """Collections of a period, optionally of one department and one site state (exact text)."""
    cond = period_condition("date_collecte", start, end) & month_condition(df, "date_collecte", start, end)
    if department is not None:
        cond = cond & (F.col("departement") == F.lit(department))
    if state is not None:
        cond = cond & (F.col("etat_site") == F.lit(state))
    return df.where(cond)


def filter_deliveries(df: DataFrame, start=None, end=None, origin=None, vehicle=None) -> DataFrame:
    """Deliveries of a period, optionally of one origin and one whole vehicle text (exact)."""
    cond = period_condition("date_livraison", start, end) & month_condition(df, "date_livraison", start, end)
    if origin is not None:
        cond = cond & (F.col("provenance") == F.lit(origin))
    if vehicle is not None:
        cond = cond & (F.col("type_vehicule") == F.lit(vehicle))
    return df.where(cond)
