"""Data-quality measures of the landing zone: unusable answers, versions of a submission,
exact re-deliveries, arrival latency and per-run sync statistics.

Exact payload identity uses a SHA-256 fingerprint of the map's sorted entries, so grouping
shuffles 32 bytes per landing instead of the whole (possibly very long) payload. Per-id
sequences are handled without unbounded windows: see `count_changes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.codebooks import (
    CAPACITY_LABELS,
    DEPARTMENT_LABELS,
    FILL_LABELS,
    MODE_LABELS,
    ORIGIN_LABELS,
    PROBLEM_LABELS,
    SITE_STATE_LABELS,
)
from fieldops.functions import staged as S
from fieldops.functions import utc_date
from fieldops.functions.parsing import _WS
from fieldops.operators.normalize import TONNAGE_KEYS, has_key, submission_id
from fieldops.session import stored

# Landing orders are cut into blocks of this many ids for per-id sequence windows.
SEQUENCE_BLOCK = 1 << 20


def payload_fingerprint(payload: str = "payload") -> Column:
    """SHA-256 of the map's entries sorted by key; equal maps give equal fingerprints."""
    return F.sha2(F.to_json(F.array_sort(F.map_entries(F.col(payload)))), 256)


def _quality(landings: DataFrame, st: S.Stages, checks: list[tuple[str, Column, Column, Column]]) -> DataFrame:
    """One aggregate pass, then one row per field: (field, landings, absent, null_values, invalid)."""
    aggs = [F.count(F.lit(1)).alias("landings")]
    for i, (_, absent, null, invalid) in enumerate(checks):
        aggs += [
            F.count(F.when(absent, 1)).alias(f"a{i}"),
            F.count(F.when(null, 1)).alias(f"n{i}"),
            F.count(F.when(invalid, 1)).alias(f"i{i}"),
        ]
    one = st.apply(landings).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("field"),
                    F.col("landings"),
                    F.col(f"a{i}").alias("absent"),
                    F.col(f"n{i}").alias("null_values"),
                    F.col(f"i{i}").alias("invalid"),
                )
                for i, (name, *_) in enumerate(checks)
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*")


def _key_check(st: S.Stages, key: str, unusable) -> tuple[str, Column, Column, Column]:
    """(field, absent, null, invalid) where `unusable(stages, answer column name)` gives a Column."""
    value = S.answer(st, key)
    present = st.add(0, f"_k_{key.encode('utf-8').hex()}", has_key(key))
    return key, ~F.col(present), F.col(present) & F.col(value).isNull(), F.col(value).isNotNull() & unusable(st, value)


def _not_in(codes: dict):
    return lambda st, v: ~F.col(v).isin(*codes)


def _bad_date(st, v):
    return F.col(S.date(st, v, f"_q_{v}")).isNull()


def _bad_timestamp(st, v):
    return F.col(S.timestamp(st, v, f"_q_{v}")).isNull()


def _bad_count(st, v):
    return F.col(S.count(st, v, f"_q_{v}", default=None)).isNull()


def _bad_clock(st, v):
    return F.col(S.clock(st, v, f"_q_{v}")).isNull()


def _bad_gps(st, v):
    lat, _ = S.geopoint(st, v, f"_q_{v}_lat", f"_q_{v}_lon")
    return F.col(lat).isNull()


def _blank(st, v):
    return F.regexp_replace(F.col(v), f"^{_WS}+|{_WS}+$", "") == ""


def collection_field_quality(landings: DataFrame) -> DataFrame:
    """Per collection form field: landings lacking it, holding null, or holding an unusable value."""
    st = S.Stages()
    checks = [
        _key_check(st, "Date", _bad_date),
        _key_check(st, "start", _bad_timestamp),
        _key_check(st, "end", _bad_timestamp),
        _key_check(st, "departement", _not_in(DEPARTMENT_LABELS)),
        _key_check(st, "points_visites", _bad_count),
        _key_check(st, "points_traites", _bad_count),
        _key_check(st, "pneus_collectes", _bad_count),
        _key_check(st, "mode_collecte", _not_in(MODE_LABELS)),
        _key_check(st, "etat_site", _not_in(SITE_STATE_LABELS)),
        _key_check(st, "type_probleme", _not_in(PROBLEM_LABELS)),
        _key_check(st, "gps", _bad_gps),
        _key_check(st, "superviseur_001", _blank),
    ]
    return _quality(landings, st, checks)


def delivery_field_quality(landings: DataFrame) -> DataFrame:
    """Per delivery form field (and the resolved weight): absent, null and unusable landings."""
    st = S.Stages()
    source, _, _ = S.tonnage(st, TONNAGE_KEYS, "_q_tonnage")
    parsed = "_val__q_tonnage"
    weight = ("tonnage", F.col(source).isNull(), F.lit(False), F.col(source).isNotNull() & F.col(parsed).isNull())
    attachments = S.answer(st, "_attachments")

    def no_match(st_, v):
        return F.col(S.attachment(st_, v, attachments, f"_q_{v}")).isNull()

    checks = [
        _key_check(st, "Date", _bad_date),
        _key_check(st, "Provenance", _not_in(ORIGIN_LABELS)),
        _key_check(st, "Capacit_m3_ou_tonne", _not_in(CAPACITY_LABELS)),
        _key_check(st, "Taux_de_remplissage", _not_in(FILL_LABELS)),
        _key_check(st, "Nombre_de_pneus", _bad_count),
        weight,
        _key_check(st, "Heure_d_arriv_e", _bad_clock),
        _key_check(st, "Heure_de_d_part", _bad_clock),
        _key_check(st, "Bons_SOCOCIM", no_match),
    ]
    return _quality(landings, st, checks)


def count_changes(df: DataFrame, key: str, order: str, value: str, block: int = SEQUENCE_BLOCK) -> DataFrame:
    """Per key: how many rows after the first differ (null-safely) from the row before them.

    Rows are ordered by `order` (unique). A window per key would put a hot key in one task, so
    the sequence is cut into blocks of `block` consecutive orders: a window per (key, block)
    counts changes inside each block, then a window over the per-block summaries (a handful
    of rows per key) adds the changes at block boundaries.
    """
    blocked = df.select(key, order, value, F.floor(F.col(order) / block).alias("_block"))
    inner = Window.partitionBy(key, "_block").orderBy(order)
    prev = F.lag(value).over(inner)
    has_prev = F.row_number().over(inner) > 1
    blocked = blocked.withColumn("_chg", has_prev & ~prev.eqNullSafe(F.col(value)))
    per_block = blocked.groupBy(key, "_block").agg(
        F.count(F.when(F.col("_chg"), 1)).alias("_inner"),
        F.min_by(value, order).alias("_first"),
        F.max_by(value, order).alias("_last"),
    )
    outer = Window.partitionBy(key).orderBy("_block")
    before = F.lag("_last").over(outer)
    per_block = per_block.withColumn(
        "_edge", F.when((F.row_number().over(outer) > 1) & ~before.eqNullSafe(F.col("_first")), 1).otherwise(0)
    )
    return per_block.groupBy(key).agg((F.sum("_inner") + F.sum("_edge")).alias("changes"))


FROZEN_COLLECTION_COLUMNS = (
    "departement",
    "commune",
    "lieu_de_collecte",
    "superviseur",
    "mode_collecte",
    "latitude",
    "longitude",
)


def submission_versions(normalised: DataFrame) -> DataFrame:
    """Per submission id: landings, distinct payload versions, first and last landing, edits the
    merge ignores (frozen columns differing from the first landing) and date changes.

    `normalised` carries landing_id, payload and the normalised collection columns.
    """
    rows = normalised.where(F.col("id").isNotNull()).select(
        "id",
        "landing_id",
        "date_collecte",
        payload_fingerprint().alias("fp"),
        F.sha2(F.to_json(F.struct(*FROZEN_COLLECTION_COLUMNS)), 256).alias("frozen"),
    )
    rows = stored(rows, "submission_versions")  # payloads are read and cleaned once
    per_frozen = rows.groupBy("id", "frozen").agg(F.count(F.lit(1)).alias("n"), F.min("landing_id").alias("first"))
    frozen = per_frozen.groupBy("id").agg(
        (F.sum("n") - F.min_by("n", "first")).alias("frozen_edits"),
    )
    summary = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("fp").alias("versions"),
        F.min("landing_id").alias("first_landing"),
        F.max("landing_id").alias("last_landing"),
    )
    dates = count_changes(rows, "id", "landing_id", "date_collecte").withColumnRenamed("changes", "date_changes")
    return summary.join(frozen, "id").join(dates, "id").select(
        "id",
        "landings",
        "versions",
        "first_landing",
        "last_landing",
        F.col("frozen_edits").cast("bigint").alias("frozen_edits"),
        F.col("date_changes").cast("bigint").alias("date_changes"),
    )


def repeated_landings(landings: DataFrame, form: str) -> DataFrame:
    """Landings, distinct payloads, exact repeats, distinct ids and keyless landings of one form."""
    rows = landings.select(payload_fingerprint().alias("fp"), submission_id().alias("id"))
    agg = rows.agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("fp").alias("distinct_payloads"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("keyless"),
    )
    return agg.select(
        F.lit(form).alias("form"),
        "landings",
        "distinct_payloads",
        (F.col("landings") - F.col("distinct_payloads")).alias("repeats"),
        "distinct_ids",
        "keyless",
    )


def latency_bucket(lag: Column) -> Column:
    return (
        F.when(lag.isNull(), F.lit("no date"))
        .when(lag < 0, F.lit("future"))
        .when(lag <= 1, F.lit("0-1"))
        .when(lag <= 7, F.lit("2-7"))
        .when(lag <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+"))
    )


def submission_latency(landings: DataFrame, form: str) -> DataFrame:
    """Ids by days between the form date and their first landing, in buckets."""
    st = S.Stages()
    date = S.date(st, S.answer(st, "Date"), "_form_date")
    rows = st.apply(landings).select(
        submission_id().alias("id"),
        "landing_id",
        F.struct(utc_date(F.col("fetched_at")).alias("day"), F.col(date).alias("date")).alias("f"),
    ).where(F.col("id").isNotNull())
    first = rows.groupBy("id").agg(F.min_by("f", "landing_id").alias("f"))
    lag = F.datediff(F.col("f.day"), F.col("f.date"))
    per = first.select(latency_bucket(lag).alias("bucket"), lag.alias("lag"))
    return per.groupBy("bucket").agg(F.count(F.lit(1)).alias("ids"), F.max("lag").alias("max_lag_days")).select(
        F.lit(form).alias("form"), "bucket", "ids", F.col("max_lag_days").cast("int")
    )


def sync_run_summary(landings: DataFrame, form: str) -> DataFrame:
    """Per sync run (one fetched_at) of one form: pages, landings, new ids, re-fetches, keyless."""
    rows = landings.select(
        "landing_id", "fetched_at", "page_file", submission_id().alias("id"), payload_fingerprint().alias("fp")
    )
    rows = stored(rows, "sync_run_summary")  # payloads are read once
    runs = rows.groupBy("fetched_at").agg(
        F.count_distinct("page_file").alias("pages"),
        F.count(F.lit(1)).alias("landings"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("keyless"),
    )
    new_ids = (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by("fetched_at", "landing_id").alias("fetched_at"))
        .groupBy("fetched_at")
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    per_fp_run = rows.groupBy("fp", "fetched_at").agg(F.count(F.lit(1)).alias("n"), F.min("landing_id").alias("first"))
    first_of_fp = F.min("first").over(Window.partitionBy("fp"))
    refetch = per_fp_run.withColumn(
        "refetches", F.col("n") - F.when(F.col("first") == first_of_fp, 1).otherwise(0)
    ).groupBy("fetched_at").agg(F.sum("refetches").alias("refetches"))
    out = runs.join(new_ids, "fetched_at", "left").join(refetch, "fetched_at", "left")
    return out.select(
        F.lit(form).alias("form"),
        "fetched_at",
        "pages",
        "landings",
        F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
        F.coalesce("refetches", F.lit(0)).cast("bigint").alias("refetches"),
        "keyless",
    )
