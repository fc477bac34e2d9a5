"""Building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.operators.filters import resolve_period


def total(col: str) -> Column:
    """Sum of an integer column as BIGINT, nulls and empty input as 0."""
    return F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0).cast("bigint"))


def decimal_total(col: str, precision: int = 28, scale: int = 3) -> Column:
    """Exact decimal sum, nulls and empty input as 0."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(f"decimal({precision},{scale})")


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def rate(part: Column, whole: Column, digits: int = 1) -> Column:
    """part / whole x 100 rounded half-even, 0 unless whole > 0 (may exceed 100)."""
    return F.when(whole > 0, F.bround(part / whole * 100, digits)).otherwise(F.lit(0.0))


def ranked(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Adds a 1-based position in the given order.

    Only used on aggregated rows (one per category), so the single window partition holds at
    most the number of categories.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def category_shares(counts: DataFrame, n: str = "n") -> DataFrame:
    """Adds each category's share of the total count (aggregated rows only)."""
    return counts.withColumn("share", F.col(n) / F.sum(n).over(Window.partitionBy()))


def newest_first(df: DataFrame, col: str, key: str = "id") -> DataFrame:
    """Listing order: date descending with undated rows first, then key ascending."""
    return df.orderBy(F.desc_nulls_first(col), F.asc(key))


def category_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of `col` with share and position (count descending, value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    counts = category_shares(counts)
    return ranked(counts, F.desc("n"), F.asc(col)).select(col, "n", "share", "position")


def date_bounds(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Earliest and latest date of the whole table and whether the period covers exactly that."""
    lo, hi = resolve_period(start, end)
    bounds = df.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date"))
    start_c = F.lit(lo) if lo is not None else F.col("min_date")
    end_c = F.lit(hi) if hi is not None else F.col("max_date")
    whole = F.coalesce((start_c == F.col("min_date")) & (end_c == F.col("max_date")), F.lit(False))
    return bounds.select("min_date", "max_date", whole.alias("whole_period"))


def filter_options(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Sorted distinct non-null values of each column, as (field, value, position)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    values = df.select(pairs.alias("p")).select("p.field", "p.value").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("field").orderBy("value")
    return values.withColumn("position", F.row_number().over(w))


def month_of(col: str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(col), "month")
