"""Nearest vectors against brute force, and WARC archives as an exact round trip."""

import base64
import gzip
import hashlib
import os

import numpy as np
import pytest

from fieldops.llm import neighbours, warc


def test_nearest_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = np.concatenate([random.normal(size=(900, 12)), random.normal(size=(300, 12)) * 0.05 + 3])
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 12), (2100, [float("nan")] * 12), (2150, [None] * 12), (2200, [1.0]), (None, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = sorted(map(tuple, neighbours.nearest(table).collect()))
    sizes, expected = np.sqrt((vectors**2).sum(axis=1)), []
    for query in range(0, len(vectors), 50):
        scores = (vectors * vectors[query]).sum(axis=1) / (sizes * sizes[query])
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores.round(12))) if i != query][:5]
        expected += [(query, rank + 1, int(i), pytest.approx(scores[i], abs=1e-12)) for rank, i in enumerate(best)]
    assert found == expected
    assert neighbours.nearest(table.where("false")).collect() == []


def test_repeated_query_has_each_neighbour_once(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(4).normal(size=(40, 6)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    repeated = spark.createDataFrame([*rows, rows[0], rows[0]], table.schema)
    assert sorted(neighbours.nearest(repeated).collect()) == sorted(neighbours.nearest(table).collect())


@pytest.mark.parametrize("range_bytes", [64 << 20, 200])
def test_archives_round_trip(spark, scratch, range_bytes):
    noise = "".join(map(chr, np.random.default_rng(1).integers(32, 50_000, 60_000)))
    pages = [(5, "http://a.example/x y", "same"), (3, None, "same"), (9, "http://b.example", "same\r\n\r\n"), (7, "u", None), (8, "u", ""), (2, "u", noise)]
    files = warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    found = {r.record_id: r for r in warc.read_archives(spark, files, range_bytes).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        row, payload = found[f"urn:page:{page}"], (html or "").encode()
        first = {5: 3, 8: 7}.get(page)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.record_type) == (len(payload), "revisit" if first else "response")
        assert row.refers_to == (f"urn:page:{first}" if first else None)
        assert row.payload == (None if first else payload)


def test_reader_skips_what_is_no_record(scratch):
    record = gzip.compress(warc.encode_record(1, "u", b"text", None, None, "2025-01-01T00:00:00Z"))
    other = gzip.compress(b"not an archive record")
    path = os.path.join(scratch, "odd.warc.gz")
    with open(path, "wb") as file:
        file.write(b"junk" + warc.MAGIC + b"junk" + other + record + record[:-9])
    size = os.path.getsize(path)
    assert [row[-1] for row in warc.records_in(path, 0, size)] == [b"text"]
    starts = [len(list(warc.records_in(path, at, at + 10))) for at in range(0, size, 10)]
    assert sum(starts) == 1  # one range owns the record
