"""Properties: random dirty answers never fail and give one row each with values in range; the merge
equals a sequential upsert in any batching or order; results survive repartitioning;
report plans push filters into the scan and run no Python on rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldops import jobs
from fieldops.operators.normalize import normalize_collections, normalize_deliveries
from fieldops.schemas import LANDING_SCHEMA

# Pieces that dirty answers are made of: digits, separators, signs, Unicode spaces, letters.
PIECES = st.sampled_from(
    ["0", "7", "12", "2025", "-", "+", ":", ".", ",", " ", "\t", " ", " ", "T", "Z", "e", "x",
     "_", "é", "4x4", "03", "31", "24", "60", "1e3", "nan", "inf", "/", "[", "]", "{", "}", '"']
)  # A made-up alphabet for generated answers.
TEXT = st.one_of(st.none(), st.lists(PIECES, max_size=8).map("".join), st.text(max_size=6))
KEYS = [
    "_id", "_uuid", "Date", "start", "end", "departement", "Communes_de_Dakar", "Lieu_de_collecte",
    "points_visites", "pneus_collectes", "mode_collecte", "etat_site", "type_probleme", "gps",
    "Provenance", "Type_de_v_hicule", "Taux_de_remplissage", "Nombre_de_pneus", "Tonnage",
    "poids_total_en_tonne_t", "tonnage", "Heure_d_arriv_e", "Heure_de_d_part", "Bons_SOCOCIM", "_attachments",
]
PAYLOADS = st.lists(st.dictionaries(st.sampled_from(KEYS), TEXT, max_size=12), min_size=1, max_size=150)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(payloads=PAYLOADS)
def test_dirty_answers_never_fail_and_stay_in_range(spark, payloads):
    now = dt.datetime(2025, 1, 1)
    landings = spark.createDataFrame([(i, "p", 0, now, p) for i, p in enumerate(payloads)], LANDING_SCHEMA)
    for normalise in (normalize_collections, normalize_deliveries):
        rows = {r.landing_id: r.asDict() for r in normalise(landings).collect()}
        assert sorted(rows) == list(range(len(payloads)))
        for i, row in rows.items():
            given = [payloads[i].get(key) for key in ("_id", "_uuid")]
            assert row["id"] == next((key for key in given if key is not None), None)
            for column in ("points_visites", "pneus_collectes", "nombre_pneus", "tonnage"):
                assert row.get(column, 0) is not None
            assert (row.get("latitude") is None) == (row.get("longitude") is None)
            assert math.isfinite(row.get("latitude") or 0) and math.isfinite(row.get("longitude") or 0)
            assert 0 <= (row.get("duree_minutes") or 0) < 1440


def _plan(df) -> str:
    """The formatted physical plan, as `explain("formatted")` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(jobs.collection_kpis(spark, sf_dir, start="2025-01-01", end="2025-03-31", department="Dakar"))
    assert "GreaterThanOrEqual(date_collecte,2025-01-01)" in plan
    assert "LessThanOrEqual(date_collecte,2025-03-31)" in plan
    assert "EqualTo(departement,Dakar)" in plan
    plan = _plan(jobs.delivery_kpis(spark, sf_dir, origin="CTT"))
    assert "EqualTo(provenance,CTT)" in plan


def test_no_python_on_rows_in_reports_and_cleaning(spark, sf_dir):
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
    for job in (
        jobs.collection_kpis, jobs.delivery_kpis, jobs.dwell_distribution, jobs.collection_normalize,
        jobs.delivery_normalize, jobs.submission_versions, jobs.receipt_download, jobs.collection_field_quality,
    ):
        plan = _plan(job(spark, sf_dir))
        assert not any(node in plan for node in python_nodes), job.__name__


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repartitioning_changes_no_result(spark, odd_dir):
    from fieldops.operators import collection_reports as cr
    from fieldops.operators import delivery_reports as dr
    from fieldops.sources import tables

    collections = tables.read_collections(spark, odd_dir)
    deliveries = tables.read_deliveries(spark, odd_dir)
    for op, df in (
        (cr.collection_kpis, collections),
        (cr.collection_supervisors, collections),
        (cr.top_places, collections),
        (cr.daily_trend, collections),
        (dr.dwell_distribution, deliveries),
        (dr.delivery_kpis, deliveries),
        (dr.vehicle_shares, deliveries),
    ):
        assert _sorted_rows(op(df)) == _sorted_rows(op(df.repartition(7, "id"))), op.__name__
        assert _sorted_rows(op(df)) == _sorted_rows(op(df.coalesce(1))), op.__name__


@given(
    period=st.tuples(
        st.dates(dt.date(2024, 6, 1), dt.date(2026, 1, 31)), st.dates(dt.date(2024, 6, 1), dt.date(2026, 1, 31))
    )
)
@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
def test_last_running_total_equals_indicator(spark, sf_dir, period):
    start, end = period
    trend = jobs.collection_daily_trend(spark, sf_dir, start=start, end=end).orderBy("date_collecte").collect()
    kpis = jobs.collection_kpis(spark, sf_dir, start=start, end=end).first()
    assert (trend[-1].cumul if trend else 0) == kpis.total_pneus
    assert sum(r.pneus for r in trend) == kpis.total_pneus


# Made-up landings: few ids, random counts, dates and departments, random landing order.
LANDING = st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),
    st.one_of(st.none(), st.integers(-5, 500)),
    st.one_of(st.none(), st.dates(dt.date(2025, 1, 1), dt.date(2025, 12, 31))),
    st.sampled_from(["Dakar", "Pikine", ""]),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(landings=st.lists(LANDING, min_size=1, max_size=40), cuts=st.lists(st.integers(0, 40), max_size=4))
def test_merge_in_any_batching_equals_sequential_upsert(spark, landings, cuts):
    from fieldops.operators.merge import COLLECTION_MERGE, merge
    from fieldops.schemas import COLLECTION_SCHEMA

    fetched = dt.datetime(2025, 6, 1)
    stored_rows = [{c: None for c in COLLECTION_SCHEMA.names} | {"id": "a", "departement": "Rufisque",
                                                                  "pneus_collectes": 9, "created_at": fetched}]
    stored = spark.createDataFrame([tuple(r[c] for c in COLLECTION_SCHEMA.names) for r in stored_rows], COLLECTION_SCHEMA)
    rows = []
    for i, (key, tyres, day, dept) in enumerate(landings):
        row = {c: None for c in COLLECTION_SCHEMA.names if c != "created_at"}
        row.update(id=key, pneus_collectes=tyres, date_collecte=day, departement=dept, landing_id=i,
                   fetched_at=fetched + dt.timedelta(hours=i))
        rows.append(row)
    columns = ["landing_id", "fetched_at", *[c for c in COLLECTION_SCHEMA.names if c != "created_at"]]
    schema = "landing_id bigint, fetched_at timestamp, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in COLLECTION_SCHEMA.fields if f.name != "created_at"
    )
    normalised = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)

    expected = {r["id"]: dict(r) for r in stored_rows}
    for r in rows:
        if r["id"] in expected:
            for c in COLLECTION_MERGE.updatable:
                expected[r["id"]][c] = r[c]
        else:
            expected[r["id"]] = {c: r.get(c) for c in COLLECTION_SCHEMA.names} | {"created_at": r["fetched_at"]}

    bounds = sorted(set([0, *[min(c, len(rows)) for c in cuts], len(rows)]))
    table = stored
    for lo, hi in zip(bounds, bounds[1:]):
        table = merge(table, normalised.where(f"landing_id >= {lo} and landing_id < {hi}"), COLLECTION_MERGE)
    once = merge(stored, normalised, COLLECTION_MERGE)
    reordered = merge(stored, normalised.orderBy(F.rand(3)), COLLECTION_MERGE)
    for result in (table, once, reordered):
        got = {r.id: r.asDict() for r in result.collect()}
        assert got == expected
