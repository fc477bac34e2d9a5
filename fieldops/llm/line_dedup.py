"""Removal of lines that many documents repeat, kept in one document only.

DataFrame functions do all the work. Only line hashes are shuffled to find repeats; what comes back to a
document is a compressed bitmap of the lines it loses, so its text moves at most once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.common import free_name
from fieldops.session import stored

SPACES = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: ASCII white space stripped at both ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def dropped_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
) -> DataFrame:
    """`(id, text_hash, bitmap)` for each document that loses lines.

    A line goes if its key has at least `min_chars` characters, occurs in at least `min_docs` documents
    (distinct ids) and a larger id holds it too. Keys are compared by 128 hash bits. Occurrences are
    range-partitioned by hash, then document, and sorted by position within it, so one line found in a
    third of all documents spreads over many tasks. The number of its range then joins each occurrence with
    what is known of its line, which keeps such a line spread.

    `bitmap` lists runs `(skip, bits)`: after `skip` empty groups of 64 lines, the bits of lines to drop.
    """
    lines = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        F.posexplode(F.split(text_column, "\n")).alias("position", "line"),
    )
    lines = lines.where(F.length("line") >= min_chars).withColumn("line", line_key(F.col("line")))
    lines = lines.where(F.length("line") >= min_chars).select(
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "id", "text_hash", "position"
    )
    lines = stored(lines, "line_dedup")  # ranges are found by a first look at the rows: hash the texts once
    lines = lines.repartitionByRange("h1", "h2", "id").sortWithinPartitions("h1", "h2", "id", "position")
    lines = stored(lines.withColumn("range", F.spark_partition_id()), "line_dedup")
    # All of a document's occurrences of a line are in one range, and a line's ranges follow each other.
    holders = lines.groupBy("h1", "h2", "id").agg(F.min("range").alias("range")).groupBy("h1", "h2")
    repeated = holders.agg(
        F.count("*").alias("n"), F.max("id").alias("keeper"), F.sequence(F.min("range"), F.max("range")).alias("ranges")
    )
    repeated = repeated.where(F.col("n") >= min_docs).select("h1", "h2", "keeper", F.explode("ranges").alias("range"))
    drops = lines.join(repeated, ["h1", "h2", "range"]).where("id < keeper")
    bit = F.expr("shiftleft(1L, position % 64)")
    words = drops.groupBy("id", "text_hash", F.expr("position div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = words.groupBy("id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
    skips = F.transform(
        "words",
        lambda w, i: F.struct((w.word - F.when(i > 0, F.get("words", i - 1).word).otherwise(-1) - 1).alias("skip"), w.bits.alias("bits")),
    )
    return words.select("id", "text_hash", skips.alias("bitmap"))


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    lines_column: str = "n_lines",
    dropped_column: str = "n_dropped",
) -> DataFrame:
    """`docs` with repeated lines taken out of the text, and two columns: lines before, lines dropped.

    See `dropped_lines` for which lines go; of those only the largest id keeps its own, all of them.
    The rest stay, joined by line feeds. Null and empty texts are one empty line and become `""`. Rows with a
    null id stay whole and don't count as documents. Repeated rows are treated alike. Columns
    of `docs` named like the two new ones are replaced.
    """
    found = dropped_lines(docs, id_column, text_column, min_chars, min_docs)
    names = {c: free_name(docs, f"dedup_{c}") for c in found.columns}
    found = found.withColumnsRenamed(names)
    same = (docs[id_column] == found[names["id"]]) & (F.xxhash64(docs[text_column]) == found[names["text_hash"]])
    joined = docs.join(found, same, "left")
    bitmap = F.col(names["bitmap"])
    # Runs of (skip, bits) back to one number per 64 lines; lines past the end are kept.
    words = F.flatten(F.transform(bitmap, lambda run: F.concat(F.array_repeat(F.lit(0).cast("long"), run.skip), F.array(run.bits))))
    lines_name, words_name = free_name(joined, "dedup_lines"), free_name(joined, "dedup_words")
    joined = joined.withColumns({lines_name: F.split(F.coalesce(text_column, F.lit("")), "\n"), words_name: words})
    lines, words = F.col(lines_name), F.col(words_name)

    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.get(words, F.floor(i / 64).cast("int")), F.lit(0))
        return F.call_function("shiftright", word, i % 64).bitwiseAND(F.lit(1)) == 0

    kept = F.when(bitmap.isNull(), lines).otherwise(F.filter(lines, stays))
    result = joined.withColumns({lines_column: F.size(lines).cast("long"), words_name: kept})
    result = result.withColumns(
        {dropped_column: F.col(lines_column) - F.size(words_name), text_column: F.array_join(words_name, "\n")}
    )
    return result.drop(*names.values(), lines_name, words_name)
