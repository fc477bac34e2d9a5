"""Receipts, notes, exports and the keyless quarantine."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fieldops import jobs


def _shown(v, default="—"):
    if v is None or str(v).strip() in ("", "nan", "None", "NaT"):
        return default
    return str(v).strip()


def test_notes_match_row_rules(spark, odd_dir):
    as_of = dt.datetime(2026, 1, 2, 3, 4, 5)
    stored = {r.id: r for r in jobs.tables.read_deliveries(spark, odd_dir).collect()}
    notes = {r.id: r for r in jobs.delivery_notes(spark, odd_dir, as_of=as_of).collect()}
    register = {r.id: r for r in jobs.delivery_note_register(spark, odd_dir, as_of=as_of).collect()}
    assert set(notes) == set(stored) == set(register)
    for key, s in stored.items():
        n = notes[key]
        assert n.date == (s.date_livraison.strftime("%d/%m/%Y") if s.date_livraison else "—")
        assert n.provenance == _shown(s.provenance)
        assert n.pneus == _shown(s.nombre_pneus)
        assert n.observation == _shown(s.observation, "Aucune observation")
        assert n.duree == ("—" if s.duree_minutes is None else f"{s.duree_minutes} min")
        assert n.arrivee == ("—" if _shown(s.heure_arrivee) == "—" else s.heure_arrivee[:5])
        if s.tonnage is None:
            assert n.tonnage == "—"
        else:
            from decimal import ROUND_HALF_EVEN, Decimal

            assert n.tonnage == f"{s.tonnage.quantize(Decimal('0.01'), rounding=ROUND_HALF_EVEN)} t"
        assert n.generated_at == as_of
        raw = (s.id or "").strip()
        if raw in ("", "nan", "None"):
            day = s.date_livraison.strftime("%d%m%Y") if s.date_livraison else "00000000"
            number = f"BL-{(s.provenance if s.provenance is not None else 'CTT')[:3].upper()}-{day}"
        else:
            number = raw[:12].upper()
        assert register[key].note_number == number
        day = s.date_livraison.strftime("%d-%m-%Y") if s.date_livraison else "00000000"
        assert register[key].document_name == f"bon_livraison_{day}_{number}"


def test_csv_export_round_trip(spark, odd_dir, scratch):
    out = jobs.delivery_csv_export(spark, odd_dir, as_of=dt.date(2026, 3, 1), out_dir=scratch)
    assert os.path.exists(os.path.join(scratch, "livraisons_ctt_20260301.csv"))
    detail = jobs.delivery_detail(spark, odd_dir).drop("id")
    def blank(r):
        return tuple(None if v == "" else v for v in r)

    assert [blank(r) for r in out.collect()] == [blank(r) for r in detail.collect()]
    with open(os.path.join(scratch, "livraisons_ctt_20260301.csv"), encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(detail.columns)
