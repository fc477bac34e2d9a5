"""Runnable jobs: each reads its tables from a data folder and returns a DataFrame.

Every function takes (spark, data_dir) plus optional report parameters (period, department,
state, origin, vehicle, ...). `data_dir` holds one `<table>.parquet` per table: the landed
submissions (`collection_submissions`, `delivery_submissions`), the stored tables
(`collectes`, `livraisons_ctt`) and the landed receipt downloads (`receipt_fetches`).
Jobs that write output put it in a new folder under the session's shared working folder
(`spark.checkpoint.dir`) unless an output path is given.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.operators import analytics, forecast
from fieldops.operators import collection_reports as cr
from fieldops.operators import normalize, notes, planning, quality, receipts, restatements, site_plan, tracing
from fieldops.operators import delivery_reports as dr
from fieldops.operators.common import date_bounds, filter_options
from fieldops.operators.filters import filter_collections, filter_deliveries
from fieldops.plans import export, listings, refresh, reports, sync
from fieldops.plans import receipt_archive as archives
from fieldops.schemas import COLLECTION_SCHEMA, DELIVERY_SCHEMA, FEED_PAGE_SCHEMA, RECEIPT_FETCH_SCHEMA
from fieldops.session import run_folder
from fieldops.sources import pages, tables
from fieldops.sources.receipts import Transport, request_receipts
from fieldops.streaming import receipt_stream, sync_stream


def _collections(spark, data_dir, start=None, end=None, department=None, state=None) -> DataFrame:
    return filter_collections(tables.read_collections(spark, data_dir), start, end, department, state)


def _deliveries(spark, data_dir, start=None, end=None, origin=None, vehicle=None) -> DataFrame:
    return filter_deliveries(tables.read_deliveries(spark, data_dir), start, end, origin, vehicle)


def loaded_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored collection table with each round's treatment rate, for analyses of one's own."""
    return tables.load_collections(spark, data_dir)


def loaded_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored delivery table, missing tonnage as 0, for analyses of one's own."""
    return tables.load_deliveries(spark, data_dir)


# Collection report -------------------------------------------------------------------------


def collection_kpis(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Nine headline indicators of the selected collection rounds."""
    return cr.collection_kpis(_collections(spark, data_dir, **filters))


def collection_date_bounds(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Date extent of the whole collection table and whether the period covers it exactly."""
    return date_bounds(tables.read_collections(spark, data_dir), "date_collecte", start, end)


def collection_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments and site states offered as filters."""
    return filter_options(tables.read_collections(spark, data_dir), ("departement", "etat_site"))


def tyres_by_department(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Tyres collected per department, smallest total first."""
    return cr.tyres_by_department(_collections(spark, data_dir, **filters))


def collection_mode_shares(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Rounds and share of rounds per collection mode, most frequent first."""
    return cr.mode_shares(_collections(spark, data_dir, **filters))


def collection_problem_counts(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Rounds per reported problem type (nothing-to-report excluded), most frequent first."""
    return cr.problem_counts(_collections(spark, data_dir, **filters))


def site_state_shares(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Reports and share of reports per transit-site state, most frequent first."""
    return cr.site_state_shares(_collections(spark, data_dir, **filters))


def collection_supervisors(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Tyres and rounds per supervisor handle as stored, most tyres first."""
    return cr.collection_supervisors(_collections(spark, data_dir, **filters))


def collection_geo_points(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Selected rounds that carry both coordinates, for a map."""
    return cr.geo_points(_collections(spark, data_dir, **filters))


def collection_geo_center(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Unweighted centre of the positioned rounds; no row without positions."""
    return cr.geo_center(_collections(spark, data_dir, **filters))


def collection_daily_trend(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Tyres per observed day and their running total over the selection."""
    return cr.daily_trend(_collections(spark, data_dir, **filters))


def top_collection_places(spark: SparkSession, data_dir: str, k: int = 8, **filters) -> DataFrame:
    """The k place types mentioned most often (each ' | ' piece is a mention)."""
    return cr.top_places(_collections(spark, data_dir, **filters), k)


def top_collection_words_compat(spark: SparkSession, data_dir: str, k: int = 8, **filters) -> DataFrame:
    """The legacy word ranking: single words of the place labels, kept to reconcile old figures."""
    return cr.top_words_compat(_collections(spark, data_dir, **filters), k)


def collection_detail(spark: SparkSession, data_dir: str, display: bool = False, **filters) -> DataFrame:
    """The eleven-column detail listing with each round's treatment rate, newest first; `display` gives the names users see."""
    return cr.collection_detail(_collections(spark, data_dir, **filters), display)


def support_requests(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Rounds whose support flag is exactly 'oui', with problem and support detail."""
    return cr.support_requests(_collections(spark, data_dir, **filters))


# Delivery report ---------------------------------------------------------------------------


def delivery_kpis(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Six headline indicators of the selected deliveries."""
    return dr.delivery_kpis(_deliveries(spark, data_dir, **filters))


def delivery_kpis_compat(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """The six indicators computed the legacy way, to reconcile previously published figures."""
    return dr.delivery_kpis(_deliveries(spark, data_dir, **filters), compat=True)


def delivery_date_bounds(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Date extent of the whole delivery table and whether the period covers it exactly."""
    return date_bounds(tables.read_deliveries(spark, data_dir), "date_livraison", start, end)


def delivery_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins and whole vehicle texts offered as filters."""
    return filter_options(tables.read_deliveries(spark, data_dir), ("provenance", "type_vehicule"))


def tyres_by_origin(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Tyres delivered per origin, smallest total first."""
    return dr.tyres_by_origin(_deliveries(spark, data_dir, **filters))


def vehicle_shares(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Deliveries and share per vehicle combination, most frequent first."""
    return dr.vehicle_shares(_deliveries(spark, data_dir, **filters))


def fill_level_counts(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Deliveries per known fill level, from full to empty."""
    return dr.fill_level_counts(_deliveries(spark, data_dir, **filters))


def capacity_shares(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Deliveries and share per declared capacity, most frequent first."""
    return dr.capacity_shares(_deliveries(spark, data_dir, **filters))


def tonnage_by_origin(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Exact tonnage delivered per origin, largest first."""
    return dr.tonnage_by_origin(_deliveries(spark, data_dir, **filters))


def dwell_distribution(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Box-plot statistics of minutes on site per origin."""
    return dr.dwell_distribution(_deliveries(spark, data_dir, **filters))


def delivery_supervisors(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Tyres, trips and tonnage per supervisor, most tyres first."""
    return dr.delivery_supervisors(_deliveries(spark, data_dir, **filters))


def delivery_daily_trend(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Tyres and tonnage per observed day with the running tyre total."""
    return dr.daily_trend(_deliveries(spark, data_dir, **filters))


def delivery_detail(spark: SparkSession, data_dir: str, display: bool = False, **filters) -> DataFrame:
    """The twelve-column delivery listing, newest first; `display` gives the names users see."""
    return dr.delivery_detail(_deliveries(spark, data_dir, **filters), display)


def delivery_fill_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored delivery with the loaded fraction of its fill label."""
    return dr.fill_coefficients(tables.read_deliveries(spark, data_dir))


# Cleaning ----------------------------------------------------------------------------------


def collection_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed collection as one typed row of the 23 form-derived columns."""
    return normalize.normalize_collections(tables.read_collection_landings(spark, data_dir))


def delivery_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed delivery as one typed row of the 16 form-derived columns."""
    return normalize.normalize_deliveries(tables.read_delivery_landings(spark, data_dir))


def collection_geopoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude split from each landed collection's geopoint."""
    return normalize.collection_geopoints(tables.read_collection_landings(spark, data_dir))


def delivery_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed delivery's weight, the answer key it came from and whole tonnes."""
    return normalize.delivery_tonnage(tables.read_delivery_landings(spark, data_dir))


def delivery_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed delivery's arrival and departure times and minutes on site."""
    return normalize.delivery_dwell_times(tables.read_delivery_landings(spark, data_dir))


def collection_place_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed collection's place codes and their joined labels."""
    return normalize.collection_place_labels(tables.read_collection_landings(spark, data_dir))


def delivery_receipt_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed delivery's receipt photo name and URL among its attachments."""
    return normalize.delivery_receipt_urls(tables.read_delivery_landings(spark, data_dir))


# Sync --------------------------------------------------------------------------------------


def collection_sync(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge all collection landings into the stored table; returns the new version as written."""
    target = target_dir or run_folder(spark, "collection_sync")
    result = sync.sync_collections(
        spark, tables.read_collection_landings(spark, data_dir), tables.read_collections(spark, data_dir), target
    )
    if result.table_path is None:
        return tables.read_collections(spark, data_dir)
    return spark.read.schema(COLLECTION_SCHEMA).parquet(result.table_path).select(*COLLECTION_SCHEMA.names)


def delivery_sync(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge all delivery landings into the stored table; returns the new version as written."""
    target = target_dir or run_folder(spark, "delivery_sync")
    result = sync.sync_deliveries(
        spark, tables.read_delivery_landings(spark, data_dir), tables.read_deliveries(spark, data_dir), target
    )
    if result.table_path is None:
        return tables.read_deliveries(spark, data_dir)
    return spark.read.schema(DELIVERY_SCHEMA).parquet(result.table_path).select(*DELIVERY_SCHEMA.names)


def feed_refresh(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Bring both stored tables up to date from fetched feed pages; monthly figures before and after."""
    return refresh.refresh_from_pages(
        spark,
        spark.read.schema(FEED_PAGE_SCHEMA).parquet(tables.table_path(data_dir, tables.FEED_PAGES)),
        tables.read_collections(spark, data_dir),
        tables.read_deliveries(spark, data_dir),
        target_dir or run_folder(spark, "feed_refresh"),
    )


def keyless_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine landings of both forms that carry no usable key; returns the written rows."""
    out = out_dir or run_folder(spark, "keyless_submissions")
    parts = []
    for form, reader in (("collectes", tables.read_collection_landings), ("livraisons", tables.read_delivery_landings)):
        parts.append(
            sync.keyless(reader(spark, data_dir)).select(
                F.lit(form).alias("form"),
                "landing_id",
                "page_file",
                "page_pos",
                "fetched_at",
                F.lit("no key").alias("reason"),
            )
        )
    parts[0].unionByName(parts[1]).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def collection_conform(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored collection table in the current 24-column layout, written as a new table."""
    out = out_dir or run_folder(spark, "collection_conform")
    source = tables.read_stored_or_empty(spark, tables.table_path(data_dir, tables.COLLECTIONS), COLLECTION_SCHEMA)
    tables.conform_collections(source).write.mode("errorifexists").parquet(out)
    return spark.read.schema(COLLECTION_SCHEMA).parquet(out)


def delivery_conform(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored delivery table in the current 17-column layout, written as a new table."""
    out = out_dir or run_folder(spark, "delivery_conform")
    source = tables.read_stored_or_empty(spark, tables.table_path(data_dir, tables.DELIVERIES), DELIVERY_SCHEMA)
    tables.conform_deliveries(source).write.mode("errorifexists").parquet(out)
    return spark.read.schema(DELIVERY_SCHEMA).parquet(out)


def landed_page_scan(spark: SparkSession, data_dir: str, pages_dir: str | None = None) -> DataFrame:
    """Every submission on the landed feed pages with its page and place there, and every page or entry that can't be read.

    Reads the table `feed_pages`, or the page files under `pages_dir`.
    """
    if pages_dir:
        return pages.scan_submission_pages(spark, pages_dir)
    return pages.page_submissions(spark.read.schema(FEED_PAGE_SCHEMA).parquet(tables.table_path(data_dir, tables.FEED_PAGES)))


# Receipts, notes and exports ---------------------------------------------------------------


def today_utc() -> dt.datetime:
    """Midnight UTC of the current day: the default generation time of notes and exports."""
    now = dt.datetime.now(dt.timezone.utc)
    return dt.datetime(now.year, now.month, now.day)


def receipt_index(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Selected deliveries that have a receipt photo, with their display labels."""
    return receipts.receipt_index(_deliveries(spark, data_dir, **filters))


def receipt_lookup(spark: SparkSession, data_dir: str, labels: list[str] | None = None, **filters) -> DataFrame:
    """Requested receipt labels (default: all) resolved to one delivery each."""
    return receipts.receipt_lookup(_deliveries(spark, data_dir, **filters), labels)


def receipt_download(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Every delivery with a receipt URL and the outcome of its landed downloads."""
    return receipts.receipt_download(tables.read_deliveries(spark, data_dir), tables.read_receipt_fetches(spark, data_dir, log_dir))


def receipt_file_names(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Download file name and extension of every successfully fetched receipt."""
    return receipts.receipt_file_names(tables.read_deliveries(spark, data_dir), tables.read_receipt_fetches(spark, data_dir, log_dir))


def receipt_fetch(
    spark: SparkSession, data_dir: str, transport: Transport | None = None, log_dir: str | None = None
) -> DataFrame:
    """Request every receipt photo that is still missing and add the attempts to the log in `log_dir`.

    The other receipt jobs see the new photos if they are given the same `log_dir`, or without it if that is the
    folder of the stored `receipt_fetches` table. A URL is left out once it has succeeded. Returns this run's
    attempts. Without a transport no request is sent.
    """
    log = log_dir or run_folder(spark, "receipt_fetch")
    earlier = tables.read_receipt_fetches(spark, data_dir, log)
    missing = receipts.missing_receipts(tables.read_deliveries(spark, data_dir), earlier)
    last_id = earlier.agg(F.max("fetch_id")).first()[0] or 0
    run = os.path.join(log, f"run-{uuid.uuid4().hex}")
    request_receipts(missing, last_id + 1, transport).write.parquet(run)
    return spark.read.schema(RECEIPT_FETCH_SCHEMA).parquet(run)


def receipt_backlog(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Deliveries whose receipt photo was never downloaded successfully."""
    return receipts.receipt_backlog(tables.read_deliveries(spark, data_dir), tables.read_receipt_fetches(spark, data_dir, log_dir))


def receipt_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, log_dir: str | None = None, archive_bytes: int = 1 << 30
) -> DataFrame:
    """Pack every receipt photo fetched so far into ZIP archives of about `archive_bytes`; returns the index by delivery."""
    out = out_dir or run_folder(spark, "receipt_archive")
    fetches = tables.read_receipt_fetches(spark, data_dir, log_dir)
    return archives.pack_receipts(tables.read_deliveries(spark, data_dir), fetches, out, archive_bytes)


def delivery_notes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One print-ready note record per stored delivery."""
    return notes.delivery_notes(tables.read_deliveries(spark, data_dir), as_of or today_utc())


def delivery_note_register(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Number and name every note, write the register in bulk, and return it as written."""
    out = out_dir or run_folder(spark, "delivery_note_register")
    register = notes.note_register(tables.read_deliveries(spark, data_dir), as_of or today_utc())
    path = export.write_note_register(register, out)
    written = spark.read.schema(register.schema).json(path)
    return written.select("id", "note_number", "document_name", "date", "provenance", "tonnage", "observation")


def export_name_collisions(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Receipt download names and note numbers shared by several deliveries, so downloads and
    printed notes that would overwrite each other can be renamed."""
    deliveries = tables.read_deliveries(spark, data_dir)
    names = receipts.receipt_file_names(deliveries, tables.read_receipt_fetches(spark, data_dir, log_dir)).select(
        F.lit("receipt_file").alias("kind"), F.col("file_name").alias("name"), "id"
    )
    return notes.name_collisions(names.unionByName(notes.note_numbers(deliveries)))


def collection_csv_export(
    spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None, **filters
) -> DataFrame:
    """Write the selected collection detail as `collectes_pneus_<yyyyMMdd>.csv`; returns it read back."""
    out = out_dir or run_folder(spark, "collection_csv_export")
    rows = cr.collection_detail(_collections(spark, data_dir, **filters)).drop("id")
    path = export.export_csv(spark, rows, out, "collectes_pneus", as_of or today_utc())
    return export.read_csv_export(spark, path, rows.schema)


def delivery_csv_export(
    spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None, **filters
) -> DataFrame:
    """Write the selected delivery detail as `livraisons_ctt_<yyyyMMdd>.csv`; returns it read back."""
    out = out_dir or run_folder(spark, "delivery_csv_export")
    rows = dr.delivery_detail(_deliveries(spark, data_dir, **filters)).drop("id")
    path = export.export_csv(spark, rows, out, "livraisons_ctt", as_of or today_utc())
    return export.read_csv_export(spark, path, rows.schema)


def monthly_listing_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the detail listings of both forms as one CSV file per month and place; returns the files."""
    out = out_dir or run_folder(spark, "monthly_listing_files")
    collections, deliveries = tables.read_collections(spark, data_dir), tables.read_deliveries(spark, data_dir)
    rounds = listings.monthly_listing_files(
        collections, cr.collection_detail(collections), cr.DETAIL_DISPLAY_NAMES,
        "collectes", "date_collecte", "departement", "pneus_collectes", out,
    )
    trips = listings.monthly_listing_files(
        deliveries, dr.delivery_detail(deliveries), dr.DETAIL_DISPLAY_NAMES,
        "livraisons", "date_livraison", "provenance", "nombre_pneus", out,
    )
    return rounds.unionByName(trips)


# Analyses ----------------------------------------------------------------------------------


def monthly_department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds, visits, treatments, tyres, treatment rate and problems per month and department."""
    return analytics.monthly_department_summary(tables.read_collections(spark, data_dir))


def supervisor_monthly_ranking(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k supervisors with most tyres collected in each month."""
    return analytics.supervisor_monthly_ranking(tables.read_collections(spark, data_dir), k)


def commune_tyres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds, tyres and first and last date per department and commune."""
    return analytics.commune_tyres(tables.read_collections(spark, data_dir))


def collected_vs_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tyres collected per department against tyres delivered from it, with running balance."""
    return analytics.collected_vs_delivered(tables.read_collections(spark, data_dir), tables.read_deliveries(spark, data_dir))


def latest_site_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported state of every transit site, with its report counts."""
    return analytics.latest_site_state(tables.read_collections(spark, data_dir))


def site_saturation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each transit site was saturated, for how long, and which sites still are."""
    return analytics.site_saturation_spells(tables.read_collections(spark, data_dir))


def problem_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count of each problem type and its share of the month's rounds."""
    return analytics.problem_monthly_trend(tables.read_collections(spark, data_dir))


def vehicle_fill_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill level, tyres and tonnage per trip for each vehicle combination and capacity."""
    return analytics.vehicle_fill_efficiency(tables.read_deliveries(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds and tyres per cell of a hundredth of a degree."""
    return analytics.geo_grid_density(tables.read_collections(spark, data_dir))


def supervisor_treatment_rates(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Treatment rate per supervisor and reports claiming more treated than visited."""
    return analytics.supervisor_treatment_rates(_collections(spark, data_dir, **filters))


def department_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly tyres per department with a four-week trailing average."""
    return analytics.department_weekly_trend(tables.read_collections(spark, data_dir))


def origin_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly tyres, tonnage and trips per origin with a four-week trailing average."""
    return analytics.origin_weekly_trend(tables.read_deliveries(spark, data_dir))


def supervisor_handle_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervisor handles written in several ways (case, spacing) across both tables."""
    return analytics.supervisor_handle_variants(
        tables.read_collections(spark, data_dir), tables.read_deliveries(spark, data_dir)
    )


def dwell_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of minutes on site per origin, for very large tables."""
    return analytics.dwell_quantiles_approx(tables.read_deliveries(spark, data_dir))


def approx_distinct_quartiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct neighbourhoods and transit sites reached per department."""
    return analytics.approx_distinct_quartiers(tables.read_collections(spark, data_dir))


def tyre_storage_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long collected tyres lie in each department before they are delivered, oldest first, per month."""
    return tracing.storage_time(tables.read_collections(spark, data_dir), tables.read_deliveries(spark, data_dir))


def weekly_tyre_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tyres each department will collect in the next four weeks, and how the forecast did in the last eight."""
    return forecast.weekly_forecast(tables.read_collections(spark, data_dir))


def trucks_on_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: trucks at the plant, the most at one time, when and for how long."""
    return planning.trucks_on_site(tables.read_deliveries(spark, data_dir))


def suspect_tyre_counts(spark: SparkSession, data_dir: str, factor: float = 10) -> DataFrame:
    """Rounds whose tyre count looks mistyped, with their department's monthly total with and without them."""
    return planning.suspect_tyre_counts(tables.read_collections(spark, data_dir), factor)


def transit_site_plan(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Where each department's k transit sites should lie so that its tyres travel as little as possible."""
    return site_plan.transit_site_plan(tables.read_collections(spark, data_dir), k)


# Landing quality ---------------------------------------------------------------------------

_FORMS = (
    ("collectes", tables.read_collection_landings),
    ("livraisons", tables.read_delivery_landings),
)


def _both_forms(spark: SparkSession, data_dir: str, measure) -> DataFrame:
    parts = [measure(reader(spark, data_dir), form) for form, reader in _FORMS]
    return parts[0].unionByName(parts[1])


def collection_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection form field: landings lacking it, null, or unusable."""
    return quality.collection_field_quality(tables.read_collection_landings(spark, data_dir))


def delivery_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery form field and the resolved weight: landings lacking it, null, or unusable."""
    return quality.delivery_field_quality(tables.read_delivery_landings(spark, data_dir))


def submission_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission id: landings, versions, first and last landing, ignored edits, date changes."""
    landings = tables.read_collection_landings(spark, data_dir)
    return quality.submission_versions(normalize.normalize_collections(landings, keep=("payload",)))


def repeated_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact re-deliveries of identical submissions in both landing tables."""
    return _both_forms(spark, data_dir, quality.repeated_landings)


def submission_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids by days between form date and first landing, in buckets, for both forms."""
    return _both_forms(spark, data_dir, quality.submission_latency)


def sync_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sync run of each form: pages, landings, new ids, re-fetches and keyless landings."""
    return _both_forms(spark, data_dir, quality.sync_run_summary)


def split_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions of both forms that entered under several ids, each with the id to keep."""
    return _both_forms(spark, data_dir, tracing.split_submissions)


def collection_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landing changed which column of which collection, from what to what."""
    landings = normalize.normalize_collections(tables.read_collection_landings(spark, data_dir), keep=("fetched_at",))
    return tracing.edit_log(landings, tables.read_collections(spark, data_dir))


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's submissions and tyres of both forms changed from month end to month end."""
    collections = normalize.normalize_collections(tables.read_collection_landings(spark, data_dir), keep=("fetched_at",))
    deliveries = normalize.normalize_deliveries(tables.read_delivery_landings(spark, data_dir), keep=("fetched_at",))
    found = restatements.monthly_restatements(collections, "collectes", "date_collecte", "pneus_collectes")
    return found.unionByName(restatements.monthly_restatements(deliveries, "livraisons", "date_livraison", "nombre_pneus"))


# Streaming ---------------------------------------------------------------------------------


def collection_stream_sync(spark: SparkSession, data_dir: str, state_dir: str | None = None, **kwargs) -> DataFrame:
    """Stream the collection landings into the stored table; returns the current table."""
    state = state_dir or run_folder(spark, "collection_stream_sync")
    log = sync_stream.collection_stream_sync(
        spark,
        tables.table_path(data_dir, tables.COLLECTION_LANDINGS),
        tables.read_collections(spark, data_dir),
        state,
        **kwargs,
    )
    return log.table()


def delivery_stream_sync(spark: SparkSession, data_dir: str, state_dir: str | None = None, **kwargs) -> DataFrame:
    """Stream the delivery landings into the stored table; returns the current table."""
    state = state_dir or run_folder(spark, "delivery_stream_sync")
    log = sync_stream.delivery_stream_sync(
        spark,
        tables.table_path(data_dir, tables.DELIVERY_LANDINGS),
        tables.read_deliveries(spark, data_dir),
        state,
        **kwargs,
    )
    return log.table()


def daily_totals(table: DataFrame) -> DataFrame:
    """Daily tyres and rounds of a collection table with the running tyre total."""
    daily = cr.daily_trend(table.where(F.col("date_collecte").isNotNull()))
    rounds = table.where(F.col("date_collecte").isNotNull()).groupBy("date_collecte").agg(
        F.count(F.lit(1)).alias("rounds")
    )
    return daily.join(rounds, "date_collecte").select("date_collecte", "pneus", "rounds", "cumul")


def _daily_contributions(table: DataFrame) -> DataFrame:
    return table.where(F.col("date_collecte").isNotNull()).select(
        "date_collecte",
        F.coalesce(F.col("pneus_collectes"), F.lit(0)).cast("bigint").alias("pneus"),
        F.lit(1).cast("bigint").alias("rounds"),
    )


def _daily_from_sums(sums: DataFrame) -> DataFrame:
    w = Window.orderBy("date_collecte").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.where(F.col("rounds") > 0).select(
        "date_collecte", "pneus", "rounds", F.sum("pneus").over(w).alias("cumul")
    )


def collection_daily_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, **kwargs) -> DataFrame:
    """Daily tyre totals of the merged collection table, kept current by retraction per micro-batch."""
    state = state_dir or run_folder(spark, "collection_daily_stream")
    sync_stream.collection_stream_sync(
        spark,
        tables.table_path(data_dir, tables.COLLECTION_LANDINGS),
        tables.read_collections(spark, data_dir),
        state,
        on_batch=sync_stream.additive_report("daily", _daily_contributions, ["date_collecte"], ["pneus", "rounds"]),
        **kwargs,
    )
    sums = sync_stream.latest_sums(spark, state, "daily")
    if sums is None:
        return daily_totals(tables.read_collections(spark, data_dir))
    return _daily_from_sums(sums)


_KPI_MEASURES = ["tyres", "trips", "tonnage", "minutes", "timed", "loaded"]


def _kpi_contributions(table: DataFrame) -> DataFrame:
    dur = F.col("duree_minutes")
    return table.where(F.col("date_livraison").isNotNull()).select(
        F.lit(0).alias("k"),
        F.coalesce(F.col("nombre_pneus"), F.lit(0)).cast("bigint").alias("tyres"),
        F.lit(1).cast("bigint").alias("trips"),
        F.coalesce(F.col("tonnage"), F.lit(0)).cast("decimal(28,3)").alias("tonnage"),
        F.coalesce(dur, F.lit(0)).cast("bigint").alias("minutes"),
        F.when(dur.isNotNull(), 1).otherwise(0).cast("bigint").alias("timed"),
        F.when(dr.well_loaded(F.col("taux_remplissage")), 1).otherwise(0).cast("bigint").alias("loaded"),
    )


def _kpis_from_sums(spark: SparkSession, sums: DataFrame) -> DataFrame:
    totals = sums.agg(*[F.sum(m).alias(m) for m in _KPI_MEASURES])
    zero = F.lit(0).cast("bigint")
    trips = F.coalesce(F.col("trips"), zero)
    return totals.select(
        F.coalesce(F.col("tyres"), zero).alias("total_livre"),
        trips.alias("nb_voyages"),
        F.bround(F.coalesce(F.col("tonnage"), F.lit(0)), 2).cast("decimal(20,2)").alias("tonnage_total"),
        F.when(trips > 0, (F.col("tyres") / trips).cast("bigint")).otherwise(zero).alias("moyenne_par_voyage"),
        F.when(F.col("timed") > 0, (F.col("minutes") / F.col("timed")).cast("bigint"))
        .otherwise(zero)
        .alias("duree_moy"),
        F.when(trips > 0, (F.col("loaded") / trips * 100).cast("bigint")).otherwise(zero).alias("taux_bien_charges"),
    )


def delivery_kpi_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, **kwargs) -> DataFrame:
    """The six delivery indicators of the merged delivery table, kept current by retraction."""
    state = state_dir or run_folder(spark, "delivery_kpi_stream")
    sync_stream.delivery_stream_sync(
        spark,
        tables.table_path(data_dir, tables.DELIVERY_LANDINGS),
        tables.read_deliveries(spark, data_dir),
        state,
        on_batch=sync_stream.additive_report("kpis", _kpi_contributions, ["k"], _KPI_MEASURES),
        **kwargs,
    )
    sums = sync_stream.latest_sums(spark, state, "kpis")
    if sums is None:
        return dr.delivery_kpis(filter_deliveries(tables.read_deliveries(spark, data_dir)))
    return _kpis_from_sums(spark, sums)


def receipt_status_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, **kwargs) -> DataFrame:
    """Per receipt URL download state, kept by a stateful stream over the download attempts."""
    state = state_dir or run_folder(spark, "receipt_status_stream")
    receipt_stream.run_receipt_status_stream(
        spark, tables.table_path(data_dir, tables.RECEIPT_FETCHES), state, **kwargs
    )
    return receipt_stream.current_receipt_status(spark, state)


# Whole reports -----------------------------------------------------------------------------


def collection_report(
    spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None, **filters
) -> DataFrame:
    """Every part of the collection report for one filter, written together; returns the manifest."""
    out = out_dir or run_folder(spark, "collection_report")
    return reports.collection_report(
        spark, tables.read_collections(spark, data_dir), out, as_of or today_utc(), **filters
    )


def delivery_report(
    spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None, log_dir: str | None = None, **filters
) -> DataFrame:
    """Every part of the delivery report for one filter, written together; returns the manifest."""
    out = out_dir or run_folder(spark, "delivery_report")
    return reports.delivery_report(
        spark,
        tables.read_deliveries(spark, data_dir),
        tables.read_receipt_fetches(spark, data_dir, log_dir),
        out,
        as_of or today_utc(),
        **filters,
    )
