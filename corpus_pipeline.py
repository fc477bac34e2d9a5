"""From raw documents to a training mix: toxic texts, repeated lines, near copies and benchmark leaks go.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents. A lost executor therefore costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm import decontaminate, line_dedup, mixing, simhash, toxicity
from fieldops.llm.common import free_name
from fieldops.llm.jobs import table
from fieldops.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that at least five of them share; the largest id keeps its own."""
    columns = docs.columns
    counts = {"lines_column": free_name(docs, "lines_before"), "dropped_column": free_name(docs, "lines_dropped")}
    cleaned = line_dedup.drop_repeated_lines(docs, **counts)
    if "n_chars" in columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents taken into the mix and how often each is (`copies`)."""
    return mixing.take_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents table; returns the mix."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
