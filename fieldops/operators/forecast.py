"""Weekly tyres per department: a forecast shown next to how it did in past weeks.

Weekly totals grow slowly and swing with single large rounds. So outliers are held down first, and the forecast lies
halfway between the recent level and a trend that half of all pairs of weeks agree on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.session import ship_package

TEST_WEEKS = 8
FUTURE_WEEKS = 4
MEMORY = 26  # weeks that a forecast looks back
RECENT = 8  # weeks that make up the recent level


def forecast_weeks(weeks: np.ndarray, horizon: int) -> np.ndarray:
    """Tyres to expect in each of the `horizon` weeks after `weeks`, never below 0.

    Weeks further above the median than three times the median deviation count as if they were that far. The trend is
    the median slope over all pairs of weeks (Theil-Sen).
    """
    weeks = weeks[-MEMORY:]
    middle = np.median(weeks)
    weeks = np.minimum(weeks, middle + 3 * np.median(np.abs(weeks - middle)))
    level = weeks[-RECENT:].mean()
    if len(weeks) < RECENT:
        return np.full(horizon, max(level, 0.0))
    earlier, later = np.triu_indices(len(weeks), 1)
    slope = np.median((weeks[later] - weeks[earlier]) / (later - earlier))
    start = np.median(weeks - slope * np.arange(len(weeks)))
    trend = start + slope * np.arange(len(weeks), len(weeks) + horizon)
    return np.maximum((level + trend) / 2, 0)


def weekly_forecast(collections: DataFrame) -> DataFrame:
    """Per department and week: `actual` tyres and their `forecast`, for eight past weeks and the four after them.

    Weeks start on Monday; the last one is that before the week of the latest date, and later rows are ignored. The
    eight weeks up to it are forecast from the weeks before them only, the four future ones (`actual` null) from all.
    Null tyre counts are 0, rows without a department or date are left out, and so are departments without rows before
    the eight weeks. An empty table gives an empty result.

    Rows are summed per department and week first, so a department's series is as long as its weeks.
    """
    ship_package(collections.sparkSession)
    dated = collections.where("date_collecte is not null")
    latest = dated.agg(F.date_sub(F.trunc(F.max("date_collecte"), "week"), 7).alias("last"))
    weeks = dated.where("departement is not null").groupBy("departement", F.trunc("date_collecte", "week").alias("week_start"))
    weeks = weeks.agg(F.coalesce(F.sum("pneus_collectes"), F.lit(0)).cast("bigint").alias("tyres"))
    weeks = weeks.crossJoin(F.broadcast(latest)).where("week_start <= last")  # one row beside each week

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        last = pd.Timestamp(rows["last"].iloc[0])
        known = pd.Series(rows["tyres"].to_numpy(), pd.to_datetime(rows["week_start"])).sort_index()
        tested = pd.date_range(end=last, periods=TEST_WEEKS, freq="7D")
        if known.index[0] >= tested[0]:
            return pd.DataFrame(columns=["departement", "week_start", "actual", "forecast"], dtype=object)
        series = known.reindex(pd.date_range(known.index[0], last, freq="7D"), fill_value=0)
        numbers = series.to_numpy(float)
        future = pd.date_range(last + pd.Timedelta(days=7), periods=FUTURE_WEEKS, freq="7D")
        return pd.DataFrame(
            {
                "departement": rows["departement"].iloc[0],
                "week_start": [day.date() for day in [*tested, *future]],
                "actual": pd.array([*series[tested], *[None] * FUTURE_WEEKS], "Int64"),
                "forecast": [*forecast_weeks(numbers[:-TEST_WEEKS], TEST_WEEKS), *forecast_weeks(numbers, FUTURE_WEEKS)],
            }
        )

    return weeks.groupBy("departement").applyInPandas(forecast, "departement string, week_start date, actual bigint, forecast double")
