"""The languages of a text: a mixture of character models, fitted by expectation-maximisation.

Each language is a distribution over three-byte sequences, counted over all documents known to be in it. A text is
taken as a mixture of languages. Expectation-maximisation finds the shares that explain it best, and a further
language is accepted only if it explains more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.common import once_per_worker, per_text
from fieldops.session import ship_package

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
GRAM = 3  # bytes
BLOCK = 1 << 20
UNKNOWN = "und"
# ASCII signs and digits say nothing about the language; they part words like spaces.
LETTERS = bytes(code if chr(code).islower() or code >= 128 else 32 for code in range(256))
LANGUAGES_AT_ONCE = 64  # counted by a task before it hands them on


def gram_counts(text: str) -> np.ndarray:
    """How often the three-byte sequences of each bucket occur in the lower-cased text, word ends included."""
    plain = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split()) + b" "
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(plain) - GRAM + 1, BLOCK):
        codes = np.frombuffer(plain[at : at + BLOCK + GRAM - 1], np.uint8).astype(np.uint32)
        grams = codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]
        counts += np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return counts


def mixture_shares(likely: np.ndarray, weights: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The shares of the rows of `likely` (language, sequence) that explain sequences of these weights best."""
    shares = np.full(len(likely), 1 / len(likely), np.float32)
    for _ in range(rounds if len(shares) > 1 else 0):
        before = shares
        shares = shares * (likely @ (weights / (shares @ likely)))
        if np.abs(shares - before).max() < 1e-3:
            break
    return shares


def text_languages(counts: np.ndarray, model: np.ndarray, penalty: float) -> tuple[list[int], list[float], float]:
    """Numbers and shares of the accepted languages, largest first, and the first one's share among all.

    Languages join in order of their shares among all, as long as the log-likelihood gains more than `penalty`
    times the logarithm of the text's length. Each letter stands in three sequences, so a third of the gain counts.
    """
    used = np.flatnonzero(counts > 0)
    total = counts[used].sum()
    weights, likely = (counts[used] / total).astype(np.float32), model[:, used]
    overall = mixture_shares(likely, weights)
    order, best = np.argsort(-overall, kind="stable"), None
    for size in range(1, len(order) + 1):
        part = likely[order[:size]]
        shares = mixture_shares(part, weights)
        value = total * float(weights @ np.log(shares @ part)) / GRAM - penalty * size * np.log(total)
        if best and value <= best[0]:
            break
        best = value, shares
    ranked = np.argsort(-best[1], kind="stable")
    return order[ranked].tolist(), best[1][ranked].tolist(), float(min(overall[order[ranked[0]]], 1.0))


def count_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """`(language, bucket, n)`: the sequences of all texts of each language. Rows with a null in either are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for language, counts in found.items():
                used = np.flatnonzero(counts > 0)
                yield pa.RecordBatch.from_pydict({"language": [language] * len(used), "bucket": pa.array(used, pa.int32()), "n": counts[used]})
            found.clear()

        for batch in batches:
            for text, language in zip(batch.column("text"), batch.column("language").to_pylist()):
                if language not in found and len(found) >= LANGUAGES_AT_ONCE:
                    yield from rows()
                counts = gram_counts(text.as_py().decode("utf-8", "replace"))
                found[language] = found[language] + counts if language in found else counts
        yield from rows()

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text_column).cast("binary").alias("text"), F.col(language_column).cast("string").alias("language"))
    parts = rows.where("text is not null and language is not null").mapInArrow(count, "language string, bucket int, n bigint")
    return parts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang", penalty: float = 1.0):
    """Learn every language in `docs`; a column function text -> struct of `languages`, `shares` and `score`.

    All texts with a language count. The model holds 65,536 numbers a language, however many documents there are.
    """
    counts = count_languages(docs, text_column, language_column).toArrow()
    names = sorted(set(counts["language"].to_pylist()))
    numbers = {name: number for number, name in enumerate(names)}
    table = np.full((len(names), BUCKETS), 0.1)
    table[[numbers[name] for name in counts["language"].to_pylist()], counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    table /= table.sum(axis=1, keepdims=True)
    shared = docs.sparkSession.sparkContext.broadcast((names, table.astype(np.float32)))
    model = once_per_worker(shared, lambda value: value)

    def identify(text: bytes) -> tuple:
        names, table = model()
        text = text.decode("utf-8", "replace")
        if not names or not any(map(str.isalpha, text)):
            return [], [], 0.0
        numbers, shares, score = text_languages(gram_counts(text), table, penalty)
        return [names[number] for number in numbers], shares, score

    return per_text(identify, languages="array<string>", shares="array<double>", score="double")


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from learning: CRC-32 of its id as text, a quarter of all."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", penalty: float = 1.0
) -> DataFrame:
    """Per document: id, `held_out`, `language`, `score` (its share, 0 to 1), all `languages` and their `shares`.

    The models learn from the documents that are not held out and have a language; a document's own language, id or
    source never enters its prediction. Texts that are null or hold no letter get the language `und`, score 0 and no
    shares, as do all texts if no document has a language. Repeated rows are predicted, and counted, each; an empty
    table gives an empty result. Other columns are ignored.
    """
    find = fit(docs.where(~held_out(F.col(id_column))), text_column, language_column, penalty)
    found = docs.select(F.col(id_column), held_out(F.col(id_column)).alias("held_out"), find(F.col(text_column)).alias("found"))
    language = F.coalesce(F.get("found.languages", F.lit(0)), F.lit(UNKNOWN))
    return found.select(id_column, "held_out", language.alias("language"), "found.score", "found.languages", "found.shares")
