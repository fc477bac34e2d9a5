"""Toxic documents by logistic regression on hashed word n-grams and skip-grams, trained by FTRL-proximal."""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.common import once_per_worker, per_text

BUCKETS = 1 << 20
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORDS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Settings:
    """FTRL-proximal parameters: learning rate `alpha`, `beta`, L1 and L2 strength, passes over the rows."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    passes: int = 4


def features(text: bytes) -> np.ndarray:
    """Distinct buckets of all words, word pairs and pairs with one word between them; A-Z lower-cased."""
    words = WORD.findall(text.lower())
    found = []
    for at in range(0, len(words), WORDS_AT_ONCE):
        block = words[at : at + WORDS_AT_ONCE + 2]
        hashes = np.fromiter(map(crc32, block), np.uint64, len(block))
        pairs, skips = hashes[:-1] * 3 + hashes[1:] * 5, hashes[:-2] * 7 + hashes[2:] * 11
        mixed = np.concatenate([hashes, pairs, skips]) * np.uint64(0x9E3779B97F4A7C15)
        found.append(np.unique(mixed >> np.uint64(44)))
    return np.unique(np.concatenate(found)).astype(np.int32) if found else np.zeros(0, np.int32)


def train(rows: list[tuple[np.ndarray, int]], settings: Settings = Settings()) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets with a weight, their weights, and the intercept. Every coordinate has its own rate."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == BUCKETS, 0.0, settings.l1)  # the intercept is not held down
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for buckets, label in rows:
            at = np.append(buckets, BUCKETS)
            w = weights(at)
            gradient = sigmoid(w.sum()) - label
            square = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += square
    final = weights(np.arange(BUCKETS + 1))
    used = np.flatnonzero(final[:-1])
    return used, final[used], float(final[-1])


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -40, 40))))


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, a fifth of all."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, settings: Settings = Settings()):
    """Train on labelled documents that are not held out and return a column function text -> score.

    `labels(doc_id, toxic)`; rows with a null in either are left out, and repeated ones count again. At most
    `max_rows` labelled documents are used, the first in order of a hash of their ids. Features are computed
    in parallel, where the texts are; one task trains on their bucket numbers, and only the few weights that L1
    leaves are broadcast. Without any labelled row nothing is known to be toxic and every score is 0.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = chosen.select(F.col("doc_id").alias("labelled"), (F.col("toxic") > 0).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "label").limit(max_rows)
    extract = per_text(lambda text: (features(text).tobytes(),), buckets="binary")
    texts = docs.select(F.col("doc_id").alias("labelled"), F.col("text"))
    rows = texts.join(F.broadcast(chosen), "labelled")  # at most `max_rows` ids and labels
    rows = rows.select("labelled", "label", extract(F.col("text")).buckets.alias("buckets"))

    def learn(batches):
        rows = [
            (np.frombuffer(buckets, np.int32), label)
            for batch in batches
            for buckets, label in zip(batch.column("buckets").to_pylist(), batch.column("label").to_pylist())
        ]
        if not rows:
            return
        used, values, intercept = train(rows, settings)
        yield pa.RecordBatch.from_pydict({"used": [used.tolist()], "values": [values.tolist()], "intercept": [intercept]})

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("labelled", "label"), F.xxhash64("buckets"))
    model = ordered.mapInArrow(learn, "used array<bigint>, values array<double>, intercept double").first()
    if model is None:
        return per_text(lambda text: (0.0,), score="double")
    intercept = model.intercept
    shared = docs.sparkSession.sparkContext.broadcast((model.used, model["values"]))
    weights = once_per_worker(shared, _weight_table)
    return per_text(lambda text: (sigmoid(float(weights()[features(text)].sum()) + intercept),), score="double")


def _weight_table(sparse: tuple[list[int], list[float]]) -> np.ndarray:
    table = np.zeros(BUCKETS)
    table[np.array(sparse[0], int)] = sparse[1]
    return table


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Per document: `doc_id`, `held_out`, `score` from 0 to 1, `predicted` (1 from 0.5 on).

    Null and empty texts get the score of a text without words. Other columns are ignored.
    """
    score = fit(docs, labels, max_rows)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """`docs` without the rows whose text scores 0.5 or more.

    Null and empty texts stay, unless most labelled documents are toxic. Without any label all rows stay.
    """
    return docs.where(fit(docs, labels, max_rows)(F.col("text")).score < 0.5)
