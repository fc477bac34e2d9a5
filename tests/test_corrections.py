"""Period filters beside unrelated month columns, short ISO times, and note times in any zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldops.operators.cleaning import parse_timestamps
from fieldops.operators.filters import filter_period
from fieldops.operators.notes import utc_literal


def test_period_ignores_months_of_other_dates(spark):
    rows = spark.createDataFrame(
        [(dt.date(2025, 3, 5), dt.date(2024, 1, 1)), (dt.date(2025, 3, 6), dt.date(2025, 3, 1))], "landed date, month date"
    )
    assert filter_period(rows, "landed", "2025-03-01", "2025-03-31").count() == 2


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2025-03-01T10:00", "2025-03-01 10:00:00"),
        ("2025-03-01T10", "2025-03-01 10:00:00"),
        ("2025-03-01T10:30+02:00", "2025-03-01 08:30:00"),
        ("2025-03-01 10:30:15Z", "2025-03-01 10:30:15"),
        ("2025-03-01", "2025-03-01 00:00:00"),
        ("10:30", None),
    ],
)
def test_times_without_seconds(spark, text, expected):
    row = parse_timestamps(spark.createDataFrame([(text,)], "start string"), ["start"])
    assert row.select(F.col("start").cast("string")).first()[0] == expected


def test_note_time_is_utc_in_every_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for moment in (dt.datetime(2025, 3, 1), "2025-03-01T00:00:00", dt.date(2025, 3, 1)):
                seconds = spark.range(1).select(F.unix_timestamp(utc_literal(moment))).first()[0]
                assert seconds == 1740787200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
