"""Jobs over the corpus tables: each takes a session and a data folder and returns its full result.

The folder holds `documents(doc_id, text, source, ...)`, `labels(doc_id, toxic, ...)`,
`benchmark(item_id, text)`, `embeddings(vec_id, embedding)` and `pages(page_id, url, html)` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.llm import (
    clustering,
    decontaminate,
    languages,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    pii,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from fieldops.session import run_folder, stored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (4-word shingles, 4 bits)."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many repeat elsewhere and go, and a digest of the text that stays."""
    docs = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, words inside benchmark passages, and the benchmark items they come from."""
    hits = decontaminate.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("starts") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their target weights."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on the labels that are not held out."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of known patterns, and all spans with learned ones."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known_spans", 256).alias("base_sha256"), "spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of plain spans, and all spans with disguised ones."""
    found = pii.find_personal_data(table(spark, data_dir, "documents"))
    counts = [f"n_{kind}" for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document and the licences they name."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size, digest and what each revisit refers to."""
    files = warc.write_pages(table(spark, data_dir, "pages"), run_folder(spark, "archives"))
    page = "nullif(substring({}, length('urn:page:') + 1), '')"
    return warc.read_archives(spark, files).select(
        F.expr(page.format("record_id")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr(page.format("refers_to")).cast("long").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every fiftieth vector."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector, its distance to the centroid, and how tight each cluster and all of them are."""
    found = stored(clustering.cluster(table(spark, data_dir, "embeddings")), "clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row per cluster
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out, and all languages found in it."""
    found = languages.identify_languages(table(spark, data_dir, "documents"))
    return found.withColumnRenamed("language", "lang_pred")
