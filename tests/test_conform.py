"""Bringing older stored layouts to the current schema."""

from __future__ import annotations

import os

from fieldops import jobs
from fieldops.schemas import COLLECTION_SCHEMA, DELIVERY_SCHEMA
from fieldops.sources import tables


def _layout(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_older_delivery_layout_gains_columns_and_is_idempotent(spark, odd_dir):
    stored = tables.read_deliveries(spark, odd_dir)
    older = stored.drop("bon_livraison_url", "duree_minutes")
    once = tables.conform_deliveries(older)
    assert _layout(once.schema) == _layout(DELIVERY_SCHEMA)
    assert once.where("bon_livraison_url is not null").count() == 0
    assert once.where("nombre_pneus is null").count() == 0
    assert _rows(tables.conform_deliveries(once)) == _rows(once)
    kept = once.select("id", "tonnage", "taux_remplissage").exceptAll(stored.select("id", "tonnage", "taux_remplissage"))
    assert kept.count() == 0


def test_collection_counts_become_zero_and_values_are_kept(spark, odd_dir):
    stored = tables.read_collections(spark, odd_dir)
    once = tables.conform_collections(stored)
    assert _layout(once.schema) == _layout(COLLECTION_SCHEMA)
    for col in ("points_visites", "points_traites", "pneus_collectes"):
        assert once.where(f"{col} is null").count() == 0
    unchanged = [c for c in COLLECTION_SCHEMA.names if c not in ("points_visites", "points_traites", "pneus_collectes")]
    assert _rows(once.select(*unchanged)) == _rows(stored.select(*unchanged))
    assert _rows(tables.conform_collections(once)) == _rows(once)


def test_missing_table_reads_as_empty(spark, scratch):
    out = jobs.collection_conform(spark, scratch, out_dir=os.path.join(scratch, "out"))
    assert out.count() == 0 and _layout(out.schema) == _layout(COLLECTION_SCHEMA)
