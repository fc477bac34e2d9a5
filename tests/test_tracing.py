"""Storage times, split submissions, the edit log and the forecast against row-by-row replays."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from fieldops import jobs
from fieldops.operators import tracing
from fieldops.operators.forecast import weekly_forecast
from fieldops.operators.merge import COLLECTION_MERGE, merge
from fieldops.operators.normalize import normalize_collections
from fieldops.schemas import COLLECTION_SCHEMA, COLLECTION_UPDATABLE, LANDING_SCHEMA
from fieldops.sources import tables

DAY = dt.date(2025, 1, 1)


def storage_by_tyre(collected, delivered):
    """Every tyre on its own: deliveries in date order, each tyre taking the oldest one there."""
    stock, found = defaultdict(list), defaultdict(lambda: [0, []])
    events = [(day, 0, place, n) for place, day, n in collected] + [(day, 1, place, n) for place, day, n in delivered]
    for day, leaves, place, n in sorted((e for e in events if None not in e and e[3] > 0), key=lambda e: e[:2]):
        if not leaves:
            stock[place] += [day] * n
            continue
        month = found[place, day.replace(day=1)]
        month[0] += n
        taken, stock[place] = stock[place][:n], stock[place][n:]
        month[1] += [(day - since).days for since in taken]
    return {key: (n, len(days), sum(days) / len(days) if days else None, max(days, default=None)) for key, (n, days) in found.items()}


@pytest.mark.parametrize("seed", range(3))
def test_storage_time_equals_tyre_by_tyre_replay(spark, seed):
    pick = random.Random(seed)

    def rows(n, most):
        places = ["a", "a", "a", "b", "", "A", None]
        return [(pick.choice(places), pick.choice([None] + [DAY + dt.timedelta(pick.randrange(90))] * 20), pick.choice([None, -3, 0, *range(1, most)])) for _ in range(n)]

    collected, delivered = rows(300, 12), rows(250, 18) + [("only delivers", DAY, 4)]
    found = tracing.storage_time(
        spark.createDataFrame(collected, "departement string, date_collecte date, pneus_collectes int"),
        spark.createDataFrame(delivered, "provenance string, date_livraison date, nombre_pneus int"),
    )
    assert found.columns == ["place", "month", "delivered", "matched", "avg_days", "max_days"]
    got = {(r.place, r.month): tuple(r)[2:] for r in found.collect()}
    expected = storage_by_tyre(collected, delivered)
    assert got == {key: pytest.approx(value) for key, value in expected.items()}
    assert got["only delivers", DAY] == (4, 0, None, None)


def test_storage_time_of_the_tables(spark, sf_dir):
    collected = [tuple(r) for r in tables.read_collections(spark, sf_dir).select("departement", "date_collecte", "pneus_collectes").collect()]
    delivered = [tuple(r) for r in tables.read_deliveries(spark, sf_dir).select("provenance", "date_livraison", "nombre_pneus").collect()]
    got = {(r.place, r.month): tuple(r)[2:] for r in jobs.tyre_storage_time(spark, sf_dir).collect()}
    assert got == {key: pytest.approx(value) for key, value in storage_by_tyre(collected, delivered).items()}


def linked_ids(landings):
    """Groups of ids by joining them one `_uuid` at a time; `landings` are (landing id, payload)."""
    first, count, group, known = {}, Counter(), {}, {}
    for landing, payload in sorted(landings, key=lambda row: row[0]):
        key = payload["_id"] if payload.get("_id") is not None else payload.get("_uuid")
        if key is None:
            continue
        first.setdefault(key, landing)
        count[key] += 1
        group.setdefault(key, {key})
        uuid = payload.get("_uuid")
        if uuid:
            other = known.setdefault(uuid, key)
            if group[other] is not group[key]:
                merged = group[other] | group[key]
                group |= dict.fromkeys(merged)
                for member in merged:
                    group[member] = merged
    return {key: (min(members, key=first.get), count[key]) for key, members in group.items() if len(members) > 1}


def test_split_submissions_of_long_chains_and_shared_uuids(spark):
    payloads = [{"_id": f"chain{i}", "_uuid": f"link{i + side}"} for i in range(120) for side in (0, 1)]
    payloads += [{"_id": f"shared{i}", "_uuid": "everywhere"} for i in range(400)]
    payloads += [{"_id": "alone", "_uuid": "x"}, {"_id": None, "_uuid": "x"}, {"_id": "e1", "_uuid": ""}, {"_id": "e2", "_uuid": ""}]
    payloads += [{"_uuid": None}, {}, {"_id": "n1", "_uuid": None}, {"_id": "n2"}, {"_id": "alone", "_uuid": "x"}]
    random.Random(1).shuffle(payloads)
    rows = [(i * 3, "p", i, dt.datetime(2025, 1, 1), payload) for i, payload in enumerate(payloads)]
    found = tracing.split_submissions(spark.createDataFrame(rows, LANDING_SCHEMA), "collectes").collect()
    expected = linked_ids([(row[0], row[4]) for row in rows])
    assert len(expected) == 120 + 400 + 2
    assert {r.id: (r.kept_id, r.landings) for r in found} == expected and len(found) == len(expected)


def test_split_submissions_of_the_tables(spark, sf_dir):
    found = {(r.form, r.id): (r.kept_id, r.landings) for r in jobs.split_submissions(spark, sf_dir).collect()}
    expected = {}
    for form, read in (("collectes", tables.read_collection_landings), ("livraisons", tables.read_delivery_landings)):
        landings = [(r.landing_id, r.payload) for r in read(spark, sf_dir).collect()]
        expected |= {(form, key): value for key, value in linked_ids(landings).items()}
    assert found == expected


def as_text(value):
    return value if value is None else str(value)


@pytest.mark.parametrize("block", [None, 50])
def test_edit_log_can_be_undone(spark, sf_dir, block):
    landings = normalize_collections(tables.read_collection_landings(spark, sf_dir), keep=("fetched_at",))
    stored = tables.read_collections(spark, sf_dir)
    log = jobs.collection_edit_log(spark, sf_dir) if block is None else tracing.edit_log(landings, stored, block)
    columns = ["landing_id", "id", "column_name", "old_value", "new_value", "changed_at"]
    assert log.columns == columns
    changes = log.orderBy("landing_id").collect()
    assert len({(r.landing_id, r.column_name) for r in changes}) == len(changes) > 100
    before = {r.id: {name: as_text(r[name]) for name in COLLECTION_UPDATABLE} for r in stored.collect()}
    rows = {r.id: {name: as_text(r[name]) for name in COLLECTION_UPDATABLE} for r in merge(stored, landings, COLLECTION_MERGE).collect()}
    for change in reversed(changes):
        assert change.old_value != change.new_value
        assert rows[change.id][change.column_name] == change.new_value
        rows[change.id][change.column_name] = change.old_value
    assert {key: rows[key] for key in before} == before
    times = {r.landing_id: r.fetched_at for r in landings.select("landing_id", "fetched_at").collect()}
    assert all(r.changed_at == times[r.landing_id] for r in changes)


def test_edit_log_of_first_inserts_and_nulls(spark):
    stored = spark.createDataFrame([("s", dt.date(2025, 1, 2), None, 1, 5, "é ", None, "oui")], "id string, date_collecte date, points_visites int, points_traites int, pneus_collectes int, etat_site string, type_probleme string, besoin_appui string")
    landed = [(4, "s", dt.date(2025, 1, 2), None, 1, -5, "é", None, "oui"), (2, "new", None, 1, 1, 1, "", "", ""), (9, "new", None, 1, 1, 1, "", None, ""), (3, None, None, 1, 1, 1, "", "", "")]
    landings = spark.createDataFrame([(*row, dt.datetime(2025, 2, 1)) for row in landed], "landing_id long, id string, date_collecte date, points_visites int, points_traites int, pneus_collectes int, etat_site string, type_probleme string, besoin_appui string, fetched_at timestamp")
    found = sorted(tuple(r)[:5] for r in tracing.edit_log(landings, stored).collect())
    assert found == [(4, "s", "etat_site", "é ", "é"), (4, "s", "pneus_collectes", "5", "-5"), (9, "new", "type_probleme", "", None)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_is_near_enough(spark, data_root, folder):
    """Over the test weeks it misses by at most 1.2 times what the mean of the eight weeks before would."""
    data_dir = f"{data_root}/{folder}"
    weekly, days = defaultdict(int), []
    for r in tables.read_collections(spark, data_dir).where("date_collecte is not null").collect():
        days.append(r.date_collecte)
        weekly[r.departement, r.date_collecte - dt.timedelta(r.date_collecte.weekday())] += r.pneus_collectes or 0
    last = max(days) - dt.timedelta(max(days).weekday() + 7)
    rows = jobs.weekly_tyre_forecast(spark, data_dir).collect()
    tested = [last - dt.timedelta(7 * i) for i in range(7, -1, -1)]
    future = [last + dt.timedelta(7 * i) for i in range(1, 5)]
    departments = {place for place, week in weekly if place is not None and week < tested[0]}
    assert sorted((r.departement, r.week_start) for r in rows) == sorted((d, w) for d in departments for w in tested + future)
    assert all(0 <= r.forecast < float("inf") for r in rows)
    assert all(r.actual == (None if r.week_start > last else weekly.get((r.departement, r.week_start), 0)) for r in rows)
    usual = {d: sum(weekly.get((d, tested[0] - dt.timedelta(7 * i)), 0) for i in range(1, 9)) / 8 for d in departments}
    past = [r for r in rows if r.actual is not None]
    assert sum(abs(r.forecast - r.actual) for r in past) <= 1.2 * sum(abs(usual[r.departement] - r.actual) for r in past)


def test_forecast_looks_only_back(spark):
    """Test forecasts don't change with the test weeks; gaps are weeks without tyres."""

    def forecasts(later):
        rows = [(f"{i}", "d", DAY + dt.timedelta(7 * i), 70) for i in range(0, 20, 2)]
        rows += [(f"l{i}", "d", DAY + dt.timedelta(7 * i), later) for i in range(20, 29)] + [("n", None, DAY, 5), ("x", "new", DAY + dt.timedelta(7 * 27), 5)]
        table = spark.createDataFrame([(key, day, None, None, place, *[None] * 6, n, *[None] * 12) for key, place, day, n in rows], COLLECTION_SCHEMA)
        assert weekly_forecast(table.limit(0)).collect() == []
        return [(r.departement, r.forecast) for r in weekly_forecast(table).orderBy("week_start").collect()]

    some, many = forecasts(10), forecasts(9000)
    assert some[:8] == many[:8] and some[8:] != many[8:]
    assert {place for place, _ in some} == {"d"} and 0 < some[0][1] < 70
