"""Jobs that write their result (conform, exports) and the receipt lookup, against check SQL."""

from __future__ import annotations

import csv
import os

import pytest

from fieldops import jobs
from fieldops.sources import tables
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_tables_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(jobs.loaded_collections(spark, data_dir), data_dir, tables.LOADED_COLLECTIONS_SQL)
    assert_same(jobs.loaded_deliveries(spark, data_dir), data_dir, tables.LOADED_DELIVERIES_SQL)


def test_export_leaves_one_file(spark, sf_dir, scratch):
    """Rows come newest first under one header; nothing else stays in the folder."""
    rows = jobs.collection_csv_export(spark, sf_dir, as_of="2026-01-31", out_dir=scratch)
    assert [name for name in os.listdir(scratch) if not name.startswith(".")] == ["collectes_pneus_20260131.csv"]
    with open(f"{scratch}/collectes_pneus_20260131.csv", encoding="utf-8", newline="") as f:
        written = list(csv.DictReader(f))
    detail = jobs.collection_detail(spark, sf_dir).drop("id").collect()
    assert list(written[0]) == rows.columns
    assert [(r["date_collecte"], r["departement"], r["superviseur"]) for r in written] == [
        (str(r.date_collecte), r.departement or "", r.superviseur or "") for r in detail
    ]
    with pytest.raises(FileExistsError):
        jobs.collection_csv_export(spark, sf_dir, as_of="2026-01-31", out_dir=scratch)


def test_export_of_no_rows_has_a_header(spark, sf_dir, scratch):
    assert jobs.delivery_csv_export(spark, sf_dir, as_of="2026-01-31", out_dir=scratch, start="1999-01-01", end="1999-01-02").count() == 0
    with open(f"{scratch}/livraisons_ctt_20260131.csv", encoding="utf-8") as f:
        assert f.read().startswith("date_livraison,provenance,")


def test_listings_with_the_names_users_see(spark, sf_dir):
    for job, names in ((jobs.collection_detail, ["Date", "Département", "Commune"]), (jobs.delivery_detail, ["Date", "Provenance", "Superviseur"])):
        shown, plain = job(spark, sf_dir, display=True), job(spark, sf_dir)
        assert shown.columns[1:4] == names
        assert [tuple(r) for r in shown.collect()] == [tuple(r) for r in plain.collect()]
