"""Near-duplicate documents by SimHash fingerprints and Hamming distance."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldops.llm.common import per_text, pick_rows
from fieldops.operators.components import connected_components
from fieldops.session import stored

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    A-Z are lower-cased and words split at ASCII white space. Each run of `shingle_words` words
    (all words, if fewer) is hashed, repeats included; a bit is set if it is set in over half of
    the hashes. A text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    spans = list(zip(starts, ends[min(shingle_words, len(words)) - 1 :]))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = [xxh64_intdigest(joined[start:end], SEED) for start, end in spans[at : at + HASHES_AT_ONCE]]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    blocks: int = 7,
    crowd: int = 32,
) -> DataFrame:
    """One row per document: id, `fingerprint` (16 hex digits), `component_id` and `text_hash`.

    Documents whose fingerprints differ in at most `max_bits` bits are linked; `component_id` is the
    smallest id reachable over links, the document's own included. Null and empty texts have
    fingerprint 0 and link like any other; repeated rows stay repeated; a null id never names a
    component unless all its ids are null. An empty table gives an empty result. Other columns are
    ignored.
    """
    hasher = per_text(lambda text: (fingerprint(text, shingle_words),), f="bigint")
    text = F.col(text_column)
    hashed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), hasher(text).f.alias("f"))
    hashed = stored(hashed, "simhash")
    firsts = stored(hashed.groupBy("f").agg(F.min("id").alias("first")), "simhash")
    roots = connected_components(close_fingerprints(firsts.select("f"), max_bits, blocks, crowd))
    firsts = firsts.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("component", "f"))
    named = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    named = firsts.select("f", "root").join(named, "root")
    return hashed.join(named, "f").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
        "component_id",
        "text_hash",
    )


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 4, blocks: int = 7, crowd: int = 32) -> DataFrame:
    """Links `(a, b)` joining all distinct fingerprints `f` that differ in at most `max_bits` bits.

    Pigeonhole: cut into `blocks` blocks, two such fingerprints agree on some choice of
    `blocks - max_bits` blocks, so rows are grouped by every choice and compared within groups.
    With 7 blocks and 4 bits a group shares about 27 bits; take 8 beyond some billion texts.

    A group of more than `crowd` fingerprints is not compared in pairs. Its members are listed under
    every value within half of `max_bits`: two fingerprints are close exactly if they share such a
    midpoint, and all sharing one are close to each other, so a star per midpoint loses no connection.
    That needs an even `max_bits`.
    """
    if max_bits % 2 or not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be even and smaller than the number of blocks")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << end) - (1 << start)) for start, end in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = fingerprints.select("f", F.posexplode(F.array(*[F.col("f").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "shared"))
    group = ["choice", "shared"]
    sizes = keys.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    # Spark takes `keys` for about as small as the fingerprints and would broadcast all their choices.
    members = stored(keys.hint("merge").join(sizes, group), "simhash")

    lists = members.where(F.col("n") <= crowd).groupBy(group).agg(F.collect_list("f").alias("fs"))
    pairs = lists.select("fs", F.explode("fs").alias("a")).select(
        "a", F.explode(F.filter("fs", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= max_bits))).alias("b")
    )

    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fixed number: few bytes, much work
    crowded = members.where(F.col("n") > crowd).select("f").repartition(tasks, "f").distinct()
    ball = crowded.select("f", F.col("f").alias("mid"), F.lit(0).alias("bit"))
    flip = F.when(F.col("bit") < 64, F.expr("shiftleft(1L, bit)")).otherwise(0)  # bit 64 stands for no change
    for _ in range(max_bits // 2):
        ball = ball.select("f", "mid", F.explode(F.sequence("bit", F.lit(64))).alias("bit"))
        ball = ball.select("f", F.col("mid").bitwiseXOR(flip).alias("mid"), "bit")
    # Not a join: Spark takes `ball` for as small as the members it comes from, and would broadcast it. A midpoint
    # has few fingerprints within reach (2,081 for 2 bits), so its window stays small.
    stars = ball.select(F.min("f").over(Window.partitionBy("mid")).alias("a"), F.col("f").alias("b")).where("a < b")
    return pairs.union(stars).distinct()


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """`docs` with one document left of each group that `near_duplicates` finds: that of the smallest id.

    Rows repeating both id and text become one. Rows that share the smallest id and hold different texts
    stay, as do those of a group in which every id is null.
    """
    groups = near_duplicates(docs, id_column, text_column, **options)
    keep = groups.where(F.col(id_column).eqNullSafe(F.col("component_id")))
    return pick_rows(docs, keep.select(id_column, "text_hash").distinct(), id_column, text_column)
