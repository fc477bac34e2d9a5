"""Page-file scan and paged feed reader on small pages built by the test."""

from __future__ import annotations

import json
import os

import pytest

from fieldops.sources.feed import FeedError, http_transport, read_paged_feed
from fieldops.sources.pages import scan_submission_pages


def _write_chain(folder, pages):
    """Page files page-0.json ... chained by `next`; submissions are made up for the test."""
    paths = [os.path.join(folder, f"page-{i}.json") for i in range(len(pages))]
    for i, results in enumerate(pages):
        doc = {"results": results, "next": paths[i + 1] if i + 1 < len(paths) else None}
        with open(paths[i], "w", encoding="utf-8") as f:
            json.dump(doc, f)
    return paths


PAGES = [
    [{"_id": 1, "Tonnage": "2,4", "tonnage": "9"}, {"_uuid": "u-2", "gps": None}],
    [{"_id": 3, "_attachments": [{"filename": "a/1.jpg", "download_url": ""}]}, {}],
    [{"_id": 5, "Date": "2025-03-01"}, {"_id": 6}],
]


def test_feed_follows_next_links_and_keeps_values_as_text(spark, scratch):
    paths = _write_chain(scratch, PAGES)
    rows = read_paged_feed(spark, [paths[0]], transport="file").orderBy("page", "page_pos").collect()
    assert [(r.page, r.page_pos) for r in rows] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (2, 1)]
    first = rows[0].payload
    assert first["_id"] == "1" and first["Tonnage"] == "2,4" and first["tonnage"] == "9"
    assert rows[1].payload == {"_uuid": "u-2", "gps": None}
    assert json.loads(rows[2].payload["_attachments"]) == [{"filename": "a/1.jpg", "download_url": ""}]
    assert rows[3].payload == {}


def test_feed_limit_is_checked_between_pages(spark, scratch):
    paths = _write_chain(scratch, PAGES)
    assert read_paged_feed(spark, [paths[0]], transport="file", limit=3).count() == 4


def test_feeds_are_partitions(spark, scratch):
    for name in ("a", "b"):
        os.makedirs(os.path.join(scratch, name))
    a = _write_chain(os.path.join(scratch, "a"), PAGES[:1])
    b = _write_chain(os.path.join(scratch, "b"), PAGES[1:])
    df = read_paged_feed(spark, [a[0], b[0]], transport="file")
    assert df.rdd.getNumPartitions() == 2
    assert df.count() == 6


def test_http_transport_requires_token_and_configured_host():
    with pytest.raises(FeedError):
        http_transport(None, "forms.example.org")
    fetch = http_transport("made-up-token-for-test", "forms.example.org")
    with pytest.raises(FeedError):
        fetch("https://elsewhere.example.net/api/v2/assets/x/data/")


def test_page_scan_one_page_per_file(spark, scratch):
    _write_chain(scratch, PAGES)
    rows = scan_submission_pages(spark, scratch).orderBy("page_file", "page_pos").collect()
    assert len(rows) == 6
    assert [r.page_pos for r in rows if r.page_file.endswith("page-0.json")] == [0, 1]
    assert rows[0].payload["_id"] == "1"


def test_page_without_results_adds_nothing(spark, scratch):
    with open(os.path.join(scratch, "empty.json"), "w") as f:
        json.dump({"next": None}, f)
    assert scan_submission_pages(spark, scratch).count() == 0
