"""Scans against plain readings of their patterns on random texts, hostile texts, and the pipeline as a whole."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from fieldops.llm import decontaminate, pii, secret_scan, toxicity


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    """The patterns as they are usually written, each match checked on its own."""

    def digits(match: re.Match) -> str:
        return re.sub(r"[^0-9]", "", match.group())

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] * all(int(part) <= 255 for part in m.group().split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        found += [("card", *m.span())] * (12 <= len(digits(m)) <= 19 and luhn(digits(m)))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] * (9 <= len(digits(m)) <= 15)
    return sorted(found)


def test_personal_data_on_random_texts():
    pick = random.Random(3)
    parts = ["a", "b.c", "@", "@@", ".", "..", "-", " ", "+", "(", ")", "1", "25", "255", "256", "007", "0000", "4111 1111 1111 1111", "\n", "é", "٣"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 25)))
        assert sorted(pii.find_plain(text)) == plain_personal_data(text), text


def plain_hits(text: str, items: dict[str, str], window: int) -> tuple[list[tuple[int, int]], list[str]]:
    """Hit words and items by comparing every run of words with every window."""

    def words(value: str) -> list[tuple[str, int, int]]:
        lower = "".join(c.lower() if c.isascii() else c for c in value)
        return [(m.group(), *m.span()) for m in re.finditer("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)]

    found, hit, named = words(text), set(), set()
    for item, passage in items.items():
        own = [word for word, _, _ in words(passage)]
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for start in range(len(found) - size + 1):
                if [word for word, _, _ in found[start : start + size]] == own[at : at + size]:
                    hit |= set(range(start, start + size))
                    named.add(item)
    return [found[i][1:] for i in sorted(hit)], sorted(named)


@pytest.mark.parametrize("words_per_part", [200_000, 30])
def test_benchmark_passages_equal_brute_force(spark, tmp_path, words_per_part):
    """Also with a benchmark of many parts, whose automata are built once in every worker."""
    pick = random.Random(9)

    def passage(most: int) -> str:
        return "".join(pick.choice(["a", "B", "é", "7", "cc"]) + pick.choice([" ", "\n", ", ", "_", "-", " "]) for _ in range(pick.randint(0, most)))

    items = {f"i{i}": passage(9) for i in range(150)}
    texts = {i: passage(40) for i in range(60)} | {60: None, 61: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(items.items()) + [("none", None)], "item_id string, text string")
    build, log = decontaminate.build_automaton, str(tmp_path / "builds")

    def counted(*args):
        with open(log, "a") as f:
            f.write("x")
        return build(*args)

    decontaminate.build_automaton = counted
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        find = decontaminate.passage_finder(benchmark, window=4, words_per_part=words_per_part)
        found = {r.doc_id: r.found for r in docs.select("doc_id", find(docs.text).alias("found")).collect()}
    finally:
        decontaminate.build_automaton = build
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    parts = 1 + sum(len(text.encode()) for text in items.values()) // (6 * words_per_part)
    assert (tmp_path / "builds").stat().st_size == parts and (parts > 4) == (words_per_part < 100)
    for key, text in texts.items():
        spans, named = plain_hits(text or "", items, 4)
        assert (list(zip(found[key].starts, found[key].ends)), found[key]["items"]) == (spans, named)


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    found = []
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    for m in re.finditer(assign + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [("assign", *m.span())] * (len(m[2]) >= 12)
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 16]
    return sorted(found)


def test_secrets_on_random_texts():
    pick = random.Random(4)  # the pieces are made up and none is a real secret
    parts = ["password", "PassWd", "secret", "toKen", "ſecret", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "\n", "abcdef", "0123456789", "XYZ", "AKIA", "AKIAQ7", "Z9Z9Z9", "/", "é"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 20)))
        assert sorted((kind, start, end) for kind, start, end, _ in secret_scan.find_known(text)) == plain_secrets(text), text


HOSTILE = {
    "dots between hyphens": "a-dot-",
    "spelled signs": "a at dot ",
    "mailboxes": "jane at ",
    "hyphens": "-",
    "spaces": " ",
    "open brackets": "( ",
    "number names": "one ",
    "hidden addresses": "jane@exаmple.com ann@example.com ",
}


@pytest.mark.parametrize("piece", HOSTILE.values(), ids=HOSTILE.keys())
def test_personal_data_takes_time_in_proportion_to_the_text(piece):
    def seconds(size: int) -> float:
        text = ("x at " + piece * (size // len(piece)) + "a! (").encode()
        start = time.process_time()
        pii.scan(text)
        return time.process_time() - start

    seconds(1000)
    assert seconds(20_000) < 1
    assert seconds(160_000) < 30 * max(seconds(20_000), 0.01)  # 64 times as long if it grew with the square


def test_addresses_with_very_long_numbers():
    address = "1.2.3." + "0" * 5000 + "4"
    assert list(pii.find_plain(address)) == [("ip", 0, len(address))]


def test_secret_scan_takes_time_in_proportion_to_the_text():
    def seconds(lines: int) -> float:
        text = "\n".join(f"{i:032x}  part-{i:06d}.bin" for i in range(lines))
        start = time.process_time()
        known = list(secret_scan.find_known(text))
        assert len(known) == lines
        secret_scan.examples(text.encode())
        list(secret_scan.find_learned(text, known, np.zeros((secret_scan.BUCKETS, 3)), np.zeros((3, 3))))
        return time.process_time() - start

    assert seconds(4000) < 9 * max(seconds(1000), 0.05)  # 16 times as long if it grew with the square


def test_toxicity_with_any_columns_and_without_labels(spark):
    texts = [(i, "vile scum" if i % 3 == 0 else "fine day", 1, 2, 3, "x") for i in range(90)] + [(200, None, 1, 2, 3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label int, labelled int, toxic int, buckets string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), "x") for i in range(90)], "doc_id long, toxic int, text string")
    found = {row.doc_id: row.predicted for row in toxicity.score_toxicity(docs, labels).collect()}
    assert found == {i: int(i % 3 == 0) for i in range(90)} | {200: 0}
    assert toxicity.drop_toxic(docs, labels).count() == 61
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 91
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_pipeline_from_documents_to_mix(spark, tmp_path):
    """Made-up documents: abuse, a shared line, copies and a benchmark passage go; clean texts stay."""
    pick = random.Random(8)
    words = [f"{a}{b}" for a in ("ba", "ko", "lu", "mi", "ne", "so") for b in ("ra", "ti", "vo", "zu", "pe", "xa", "do", "gi")]

    def prose(n: int) -> str:
        return " ".join(pick.choices(words, k=n))

    shared = "this line stands below every page of the site, whatever the page is about"
    question = prose(30)
    texts = {i: prose(60) for i in range(300)}
    texts |= {i: f"{texts[i]} you vile rotten scum" for i in range(0, 100, 2)}
    texts |= {i: f"{texts[i]}\n{shared}" for i in range(200, 210)}
    texts |= {301: texts[299], 302: texts[299].upper(), 303: f"{prose(20)} {question} {prose(20)}", 304: None, 305: ""}
    rows = [(key, text, "s" if key % 3 else None, "en", 7, key) for key, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, lines_before int, LINES_DROPPED long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 100 and i % 2 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", question), ("a", words[0])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(str(tmp_path / name))
        after = spark.read.parquet(str(tmp_path / name))
        ids = {row.doc_id for row in after.select("doc_id").collect()}
        gone[name] = {row.doc_id for row in kept.select("doc_id").collect()} - ids
        kept = after
    assert gone["toxicity"] == set(range(0, 100, 2))
    assert gone["line_dedup"] == set()
    assert gone["near_duplicates"] == {301, 302, 305}
    assert gone["decontamination"] == {303}
    lines = {row.doc_id: row for row in kept.collect()}
    assert [key for key in range(200, 210) if shared in lines[key].text] == [209]
    assert all((row.lines_before, row.LINES_DROPPED) == (7, key) for key, row in lines.items())

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) < set(mix.columns)
    assert {row.doc_id for row in mix.collect()} <= set(lines)
