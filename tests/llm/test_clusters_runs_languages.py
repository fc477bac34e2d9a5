"""Vector clusters and periodic runs against brute force, languages by held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
from zlib import crc32

import pytest

from fieldops.llm.clustering import cluster
from fieldops.llm.languages import identify_languages
from fieldops.llm.periodic_runs import periodic_runs, summarise_runs

VECTORS = "vec_id long, embedding array<float>, cluster string, distance int, id int, planes string"
DOCS = "doc_id long, text string, lang string, found int, score string, language int, starts int"


def lloyd(vectors: dict[int, list[float]], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    """Clusters and squared distances in plain whole-number arithmetic."""
    rows = {key: [math.floor(1024 * x) for x in vector] for key, vector in vectors.items()}
    first = sorted(rows, key=lambda key: hashlib.sha256(f"3:{key}".encode()).hexdigest())[:k]
    centroids = [rows[key] for key in first]

    def nearest(row: list[int]) -> tuple[int, int]:
        distances = [sum((a - b) ** 2 for a, b in zip(row, centroid)) for centroid in centroids]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        members: dict[int, list[list[int]]] = {}
        for row in rows.values():
            members.setdefault(nearest(row)[0], []).append(row)
        for number, own in members.items():
            centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    return {key: nearest(row) for key, row in rows.items()}, centroids


@pytest.mark.parametrize("spread", [1.0, 90.0])
def test_clusters_equal_plain_arithmetic(spark, spread):
    pick = random.Random(5)
    vectors = {key: [round(pick.gauss(key % 3, 1) * 256) / 256 * spread for _ in range(64)] for key in range(150)}
    vectors[150] = vectors[151] = vectors[7]
    rows = [(key, vector, "x", 1, 2, "y") for key, vector in vectors.items()]
    bad = [None, [], [1.0] * 63, [1.0] * 65, [1.0] * 63 + [None], [1.0] * 63 + [math.nan], [1.0] * 63 + [math.inf], [1e30] * 64]
    rows += [(1000 + i, vector, None, None, None, None) for i, vector in enumerate(bad)]
    found = cluster(spark.createDataFrame(rows, VECTORS).repartition(3), k=4, rounds=5).collect()
    expected, centroids = lloyd(vectors, 4, 5)
    assert {row.vec_id: (row.cluster, row.distance) for row in found} == expected
    assert all(row.centroid == centroids[row.cluster] for row in found)


def test_clusters_of_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [0.5] * 64), (3, [0.25] * 64), (3, [0.25] * 64)], "vec_id long, embedding array<double>")
    assert {(row.vec_id, row.distance) for row in cluster(one).collect()} == {(None, 0), (3, 0)}
    assert cluster(one.limit(0)).collect() == []


def all_runs(words: list[str], repeats: int, least: int) -> list[tuple[int, int, int]]:
    """Every run by comparing words at every distance."""
    runs = []
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(least, repeats * period) and not smaller:
                runs.append((start, length, period))
            at += 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    pick, rows = random.Random(2), []
    for key in range(600):
        words = [str(pick.randrange(pick.choice([1, 2, 4]))) for _ in range(pick.randrange(60))]
        if words and key % 2:
            start, period = pick.randrange(len(words)), pick.randint(1, 12)
            words = [words[i] if i < start else words[start + (i - start) % period] if start + (i - start) % period < len(words) else "z" for i in range(len(words))]
        rows.append((key, pick.choice([" ", "\n", " \t "]).join(words), None, 1, "a", 2, 3))
    found = {row.doc_id: row for row in periodic_runs(spark.createDataFrame(rows, DOCS)).collect()}
    for key, text, *_ in rows:
        words, row = text.split(), found[key]
        runs = all_runs(words, 4, 6)
        assert list(zip(row.starts, row.lengths, row.periods)) == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_runs_of_odd_texts(spark):
    long = "once " + "over and out " * 30_000 + "end"
    texts = [None, "", " \n", "no break no break", "Ab ab " * 9, long, long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(summarise_runs(periodic_runs(docs)).collect())
    empty = hashlib.sha256(b"").hexdigest()
    for row in rows[:3]:
        assert tuple(row)[1:] == (0, 0, None, None, None, None, empty, empty)
    assert (rows[3].n_words, rows[3].n_runs) == (2, 0)
    assert (rows[4].start, rows[4].length, rows[4].period, rows[4].exponent_milli) == (0, 18, 2, 9000)
    assert (rows[5].start, rows[5].length, rows[5].period) == (1, 90_000, 3)
    assert rows[5].runs_sha256 == hashlib.sha256(b"1,90000,3\n").hexdigest()
    assert rows[5].collapsed_sha256 == hashlib.sha256(b"once over and out end").hexdigest()
    assert periodic_runs(docs.limit(0)).collect() == []


def test_languages_of_documents_kept_from_learning(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    truth = {row.doc_id: row.lang for row in docs.select("doc_id", "lang").collect()}
    found = identify_languages(docs).collect()
    assert len(found) == len(truth)
    assert all(row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in found)
    assert all(0 <= row.score <= 1 for row in found)
    held = [row for row in found if row.held_out]
    assert sum(row.language == truth[row.doc_id] for row in held) >= 0.97 * len(held)


def test_languages_of_mixed_and_odd_texts(spark):
    # Made-up sentences; ids 100 and up are learned from.
    english = "the house stands on the hill and the children play with the dog while it rains over there "
    german = "das Haus steht auf dem Hügel und die Kinder spielen mit dem Hund während es dort drüben regnet "
    learned = [(key, text * 5, lang) for key, (text, lang) in enumerate([(english, "en"), (german, "de")] * 20, 100)]
    tried = [None, "", "12 + 34 = 46 !?", english * 3, german.upper(), english * 3 + german * 2, english * 20_000]
    rows = [(*row, 1, "s", 2, 3) for row in learned + [(key, text, None) for key, text in enumerate(tried)]]
    docs = spark.createDataFrame(rows, DOCS)
    found = {row.doc_id: row for row in identify_languages(docs).collect()}
    assert [found[key].language for key in range(7)] == ["und", "und", "und", "en", "de", "en", "en"]
    assert [len(found[key].languages) for key in range(7)] == [0, 0, 0, 1, 1, 2, 1]
    assert found[5].shares[0] == pytest.approx(0.6, abs=0.05)
    assert identify_languages(docs.limit(0)).collect() == []
    unlabelled = identify_languages(docs.withColumn("lang", docs.lang.substr(9, 0)).where("lang is null"))
    assert {(row.language, row.score) for row in unlabelled.collect()} == {("und", 0.0)}
