"""Benchmark passages inside documents, found by one Aho-Corasick automaton over words."""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.common import once_per_worker, per_text

# Every byte to itself, A-Z to a-z and other ASCII characters than letters and digits to a space. Bytes
# of non-ASCII characters stay, so words and their places are the same in the result and in the text.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[^ ]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def build_automaton(items: list[tuple[str | None, bytes]], window: int, least: int = 1) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """Word numbers, and an automaton over them holding each item's windows of consecutive words.

    An item of fewer words is one window, and one of fewer than `least` words has none. A window's value is
    its length and the items that have it.
    """
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set] = {}
    for item, text in items:
        words = [numbers.setdefault(word, len(numbers) + 1) for word in words_of(text)]
        for at in range(max(len(words) - window, 0) + 1 if len(words) >= max(least, 1) else 0):
            owners.setdefault(tuple(words[at : at + window]), set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, ids in owners.items():
        automaton.add_word(words, (len(words), ids))
    automaton.make_automaton()
    return numbers, automaton


def scan(text: bytes, numbers: dict[bytes, int], automaton: ahocorasick.Automaton) -> tuple[int, list[int], list[int], list[str]]:
    """Number of words; start and end in the original text (in characters) of each hit word; items found."""
    clean = text.translate(NORMAL)
    words = clean.split()
    hits: set[int] = set()
    items: set = set()
    if len(automaton):
        for end, (length, ids) in automaton.iter(tuple([numbers.get(word, 0) for word in words])):
            hits.update(range(end - length + 1, end + 1))
            items |= ids
    if not hits:
        return len(words), [], [], []
    spans = np.array([match.span() for match in WORD.finditer(clean)])[sorted(hits)]
    # Characters before each byte: all bytes but the continuation bytes of UTF-8.
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    starts, ends = chars[spans].T.tolist()
    return len(words), starts, ends, sorted(items - {None})


def passage_finder(
    benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text", window: int = 10, words_per_part: int = 200_000, least: int = 1
):
    """A column function giving, for a document text, a struct of `n_words`, `starts`, `ends` and `items`.

    A document word is hit if it lies in an occurrence of `window` consecutive words of a benchmark text
    (all its words, if fewer). `starts` and `ends` are the places of hit words in the original text, in
    characters; `items` are the ids, as strings, of benchmark rows with occurring windows. Words are runs
    of letters, digits and non-ASCII characters, A-Z lower-cased. Null texts have no words; benchmark
    rows with a null id count for hits and not among items. Those of fewer than `least` words are left out.

    The benchmark is cut into parts of about `words_per_part` words. Each part is one broadcast automaton
    of bounded size, so a usual benchmark needs one scan of the texts and a huge one needs several. Every worker
    builds each of them once and keeps all.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("binary").alias("text"))
    items = items.where("text is not null").distinct()
    spark = items.sparkSession
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = 1 + total // (6 * words_per_part)
    finders = []
    for part in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == part).collect()
        shared = spark.sparkContext.broadcast([(row.item, bytes(row.text)) for row in rows])
        automaton = once_per_worker(shared, lambda items: build_automaton(items, window, least), keep=max(4, n))
        finders.append(
            per_text(
                lambda text, automaton=automaton: scan(text, *automaton()),
                n_words="bigint",
                starts="array<int>",
                ends="array<int>",
                items="array<string>",
            )
        )

    def find(text: Column) -> Column:
        found = [finder(text) for finder in finders]
        if n == 1:
            return found[0]
        union = {f: F.array_sort(F.array_distinct(F.flatten(F.array(*[part[f] for part in found])))) for f in ("starts", "ends", "items")}
        return F.struct(found[0].n_words.alias("n_words"), *[column.alias(name) for name, column in union.items()])

    return find


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 10) -> DataFrame:
    """Per document its id and the fields of `passage_finder`: `n_words`, `starts`, `ends`, `items`."""
    find = passage_finder(benchmark, window=window)
    return docs.select(F.col(id_column), find(F.col(text_column)).alias("found")).select(id_column, "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10, least: int = 5) -> DataFrame:
    """`docs` without the rows that hold a benchmark passage of at least `least` words (`window`, if that is less).

    Shorter items, such as the answers "yes" or "the king", are in many clean texts. They tell of a leak only beside
    a longer passage, such as their question, and that one rejects the text anyway.
    """
    find = passage_finder(benchmark, window=window, least=min(least, window))
    return docs.where(F.size(find(F.col(text_column)).starts) == 0)
