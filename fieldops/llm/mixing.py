"""Mixing document sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.common import pick_rows
from fieldops.session import stored

# Characters that prose hardly uses; their share lowers a document's quality weight.
JUNK = "0123456789#$%&*|<>{}[]=+~^_\\/@"
WORD = r"[^\x20\x09-\x0D]+"
# What prose has in few of its words: capitals in a row, signs in a row, signs that stand alone, and a word that follows itself.
NOISE = r"\p{Lu}{2,}|[\p{P}\p{S}]{2,}| [\p{P}\p{S}] | (\S+)(?= \1 )"
LEAST_QUALITY = 0.05


def prose_quality(text: Column) -> Column:
    """How much a text reads like prose, from `LEAST_QUALITY` to 1, in any language.

    The share of ordinary characters times the share of words without noise. Tables, code, shouting, garbled and stuttered words
    score low; a few abbreviations or figures cost little. An empty text has 1.
    """
    ordinary = F.length(F.translate(text, JUNK, "")) / F.length(text)
    noise = F.regexp_count(text, F.lit(NOISE)) / F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1))
    return F.when(F.length(text) == 0, 1.0).otherwise(F.greatest(F.lit(LEAST_QUALITY), ordinary * (1 - F.least(noise, F.lit(1.0)))))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """`sizes(source, source_size)` with a `target` each: shares of the total size by weight.

    Sources in order of code points, null last, get `weights` in turn. A target stops at `max_epochs`
    times its source's size, and the others share the excess by weight. In closed form: with sources
    ordered by cap per unit of weight, the level all others reach is the largest of
    (total - caps before) / (weights from here on). One row per source is all that meets in one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    table = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    table = table.withColumn("cap", F.col("source_size") * max_epochs)
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    table = table.withColumn("level", (F.sum("source_size").over(everything) - before) / left)
    table = table.withColumn("level", F.max("level").over(everything))
    return table.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 7,
    bins: int = 4096,
) -> DataFrame:
    """Per document: id, `size` (words), `source_size`, `target` of its source, `taken`, `copies`
    and `text_hash`.

    `taken` is the number of words the mix takes from the document, repeats counted: `copies` times its
    size. Each source is first taken whole as often as its target allows. The rest is filled by
    Efraimidis-Spirakis sampling: documents in order of -ln(u) / `prose_quality`, until their sizes reach the
    budget; the last one is in if at least half of it fits. `u` comes from a hash of id and text, so reruns agree.

    Running sums go over `bins` ranges of keys per source first and within each range after that, so a
    source holding a third of all documents is no single task. Null texts have size 0, a null source is a
    source of its own, repeated rows are taken alike or next to each other.
    """
    text = F.coalesce(text_column, F.lit(""))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text), F.lit(1 << 52)) + 0.5) / (1 << 52)
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.xxhash64(text_column).alias("text_hash"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (-F.log(uniform) / prose_quality(text)).alias("key"),
    )
    rows = stored(rows.withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * bins)), "mixing")
    binned = stored(rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")), "mixing")
    targets = source_targets(binned.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    binned = binned.withColumn("before", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    targets = targets.withColumnRenamed("source", "of")
    binned = binned.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of", "bin_size")
    binned = binned.withColumnsRenamed({"source": "of", "bin": "of_bin"})

    within = Window.partitionBy("source", "bin").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(binned, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("of_bin")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.col("target") - epochs * F.col("source_size")
    chosen = F.col("before") + F.col("ahead") + F.col("size") / 2 <= budget
    copies = (epochs + F.when(chosen & (F.col("size") > 0), 1).otherwise(0)).cast("long")
    taken = (copies * F.col("size")).alias("taken")
    return rows.select(
        F.col("id").alias(id_column), "size", "source_size", "target", taken, copies.alias("copies"), "text_hash"
    )


def take_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents that `mix_sources` takes, with `copies`: how often each goes into the mix.

    Rows repeating both id and text become one row with their copies summed.
    """
    mix = mix_sources(docs, id_column, text_column, **options)
    taken = mix.groupBy(id_column, "text_hash").agg(F.sum("copies").alias("copies")).where("copies > 0")
    return pick_rows(docs, taken, id_column, text_column)
