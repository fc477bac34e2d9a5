"""Receipt requests through a fake transport (no server); URLs and bytes are made up."""

from __future__ import annotations

import sys
import time

import pytest
from pyspark import cloudpickle

from fieldops.sources.receipts import request_receipts

# Python workers cannot import this test module; send the fake transport by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_transport(url):
    if url.endswith("/missing"):
        return 404, b"no such photo", "text/html"
    if url.endswith("/broken"):
        raise ConnectionError("connection lost")
    if url.endswith("/slow"):
        for _ in range(100):  # a server that sends a little at a time
            time.sleep(0.1)
    return 200, b"\x89PNG-made-up", "image/png"


def test_failures_are_rows(spark):
    urls = spark.createDataFrame([(f"mem://x/{name}",) for name in ("ok", "missing", "broken", "slow")], "url string")
    start = time.monotonic()
    rows = {r.url[8:]: r for r in request_receipts(urls, 7, fake_transport, seconds=1).collect()}
    assert time.monotonic() - start < 9
    assert len({r.fetch_id for r in rows.values()}) == 4 and min(r.fetch_id for r in rows.values()) >= 7
    assert (rows["ok"].http_status, rows["ok"].content, rows["ok"].content_type, rows["ok"].error) == (200, b"\x89PNG-made-up", "image/png", None)
    assert (rows["missing"].http_status, rows["missing"].content, rows["missing"].error) == (404, None, "HTTP 404")
    assert rows["broken"].http_status is None and "connection lost" in rows["broken"].error
    assert rows["slow"].http_status is None and "TimeoutError" in rows["slow"].error


@pytest.mark.parametrize("n", [0, 1])
def test_none_or_one(spark, n):
    assert request_receipts(spark.createDataFrame([("mem://x/ok",)][:n], "url string"), 1, fake_transport).count() == n
