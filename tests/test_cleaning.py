"""Single cleaning stages on small made-up columns, including malformed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fieldops.codebooks import MODE_LABELS
from fieldops.operators import cleaning


def test_counts_dates_and_timestamps(spark):
    df = spark.createDataFrame(
        [("12", "2025-03-01", "2025-03-01T11:30:00+02:00"), (" 7 ", "05/03/2025", "10:00"),
         ("12.0", "2025-02-30", "20250301T080000"), (None, None, None), ("-3", "2025-3-1x", "2025")],
        "n string, d string, t string",
    )
    out = cleaning.parse_timestamps(cleaning.parse_dates(cleaning.coerce_counts(df, ["n"]), ["d"]), ["t"]).collect()
    assert [r.n for r in out] == [12, 7, 0, 0, -3]
    assert [r.d for r in out] == [dt.date(2025, 3, 1), None, None, None, None]
    assert [r.t for r in out] == [dt.datetime(2025, 3, 1, 9, 30), None, dt.datetime(2025, 3, 1, 8, 0), None, None]


def test_clock_times_and_dwell(spark):
    df = spark.createDataFrame(
        [("8:5", "09:15"), ("24:00", "10:00"), ("08:30+00:00", "09:00"), ("23:30", "00:10"), ("00:00", "00:00")],
        "a string, b string",
    )
    clocks = cleaning.parse_clock_times(df, ["a", "b"])
    rows = cleaning.dwell_minutes(clocks, "a", "b").collect()
    assert [(r.a, r.b, r.duree_minutes) for r in rows] == [
        ("08:05", "09:15", 70), (None, "10:00", None), (None, "09:00", None), ("23:30", "00:10", None), ("00:00", "00:00", 0)]


def test_geopoints_labels_and_codes(spark):
    df = spark.createDataFrame(
        [("14.5 -17.5 10 5", "parc_4x4 garage", "camion"), ("14.7 x", "", "inconnu"), ("0 0 0 0", None, None)],
        "gps string, places string, mode string",
    )
    df = cleaning.split_geopoints(df, "gps")
    df = cleaning.label_multiselect(df, "places", out="labels")
    rows = cleaning.decode_labels(df, {"mode": MODE_LABELS}).collect()
    assert [(r.latitude, r.longitude) for r in rows] == [(14.5, -17.5), (None, None), (0.0, 0.0)]
    assert [r.labels for r in rows] == ["Parc 4X4 | Garage", "", ""]
    assert [r.mode for r in rows] == ["Camion BTP 16 m³", "inconnu", None]


def test_payload_stages(spark):
    # Made-up submissions.
    df = spark.createDataFrame(
        [({"_id": "1", "departement": "dakar", "Communes_de_Dakar": "medina", "Tonnage": "2,45"},),
         ({"_uuid": "u", "departement": "thies", "Tonnage": "", "tonnage": "1.5"},),
         ({"Tonnage": "abc", "tonnage": "9"},)],
        "payload map<string,string>",
    )
    df = cleaning.assign_keys(df)
    df = cleaning.route_communes(df)
    df = cleaning.fill_text(df, {"dept": "departement"})
    exact = cleaning.resolve_tonnage(df).collect()
    whole = cleaning.resolve_tonnage(df, compat=True).collect()
    assert [r.id for r in exact] == ["1", "u", None]
    assert [r.commune for r in exact] == ["medina", "", ""]
    assert [r.dept for r in exact] == ["dakar", "thies", ""]
    assert [r.tonnage for r in exact] == [Decimal("2.450"), Decimal("1.500"), Decimal("0.000")]
    assert [r.tonnage for r in whole] == [Decimal("2.000"), Decimal("2.000"), Decimal("0.000")]
