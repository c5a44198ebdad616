"""Read-only jobs: each takes a session and an input folder and returns a DataFrame.

They derive what they need from the input tables with no stored state (a first run,
honouring the given ledger and stored metadata) and write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon import functions as fx
from stockrecon.config import BOOK_KIND, REVIEW_KIND
from stockrecon.operators import catalog, counts as cnt, findings, reconcile, sheets, stock_views
from stockrecon.operators.state import insert_if_absent
from stockrecon.plans.first_run import FirstRun
from stockrecon.plans.ingest import new_keys
from stockrecon.schemas import BOOK_KEY, LINE_KEY, REPORT_COLUMNS
from stockrecon.sources.extract import chunked_extract, range_filter, table_id_ranges
from stockrecon.sources.tables import Inputs

# ------------------------------------------------------------------ scalar functions


def product_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's SKU: current code, else old code."""
    return Inputs(spark, folder).products.select(
        "id", fx.canonical_sku("cod", "old_cod").alias("sku"))


def file_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date in each landing file's name (first dd-MM-yyyy), NULL if none or impossible."""
    return Inputs(spark, folder).landing.select(
        "path", fx.date_from_filename("file_name").alias("file_date"))


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Bare file name of each landing path."""
    return Inputs(spark, folder).landing.select("path", fx.file_basename("path").alias("name"))


def count_times_to_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Both count timestamps without fractions of a second."""
    return Inputs(spark, folder).raw_counts.select(
        "id", fx.timestamp_to_seconds("data_creazione").alias("counted_at"),
        fx.timestamp_to_seconds("ultima_modifica").alias("modified_at"))


def count_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar day of each count."""
    return Inputs(spark, folder).raw_counts.select(
        "id", fx.calendar_day("data_creazione").alias("day"))


def site_depots(spark: SparkSession, folder: str) -> DataFrame:
    """Depot each site is compared with."""
    return Inputs(spark, folder).sites.select(
        "id", F.col("nome").alias("site"), fx.depot_of_site("nome").alias("depot"))


def description_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog descriptions cut to 50 characters plus '...' for display."""
    return Inputs(spark, folder).products.select(
        "id", fx.truncate_description("descrizione").alias("preview"))


def line_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Book quantity minus counted site total for every count line."""
    return FirstRun(spark, folder, materialize=True).lines.select(
        *LINE_KEY, fx.signed_discrepancy("book_qty", "counted_total").alias("discrepancy"))


def metadata_load_times(spark: SparkSession, folder: str) -> DataFrame:
    """Load time stamped on the metadata rows a backfill adds."""
    return FirstRun(spark, folder).meta_added.select("sku", "loaded_at")

# ------------------------------------------------------------------ counts


def resolved_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Remote count rows with product, site and user ids resolved (left joins)."""
    return FirstRun(spark, folder).flat_counts


def conformed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved count rows that meet the counts table's types and NOT NULL rules."""
    return FirstRun(spark, folder).conformed


def first_count_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Per line key the conforming row with the lowest id."""
    return cnt.first_wins_dedup(FirstRun(spark, folder).conformed)


def counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """The counts table after one load into empty state."""
    return FirstRun(spark, folder).counts


def count_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of remote count rows."""
    i = Inputs(spark, folder)
    return cnt.source_row_count(i.raw_counts, i.products, i.sites)


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows whose product, site or user id matches nothing."""
    i = Inputs(spark, folder)
    return cnt.orphan_count_rows(i.raw_counts, i.products, i.sites, i.users)


def recounts_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """Valid count rows that lose first-wins, with the kept row."""
    return cnt.ignored_recounts(FirstRun(spark, folder).conformed)


def sku_site_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Counted quantity per SKU and site."""
    return cnt.site_totals(FirstRun(spark, folder).counts)


def lines_with_site_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every count line with its SKU's total at its site."""
    return reconcile.attach_site_totals(FirstRun(spark, folder, materialize=True).counts).select(
        *LINE_KEY, "qty", "counted_total")


def progress_by_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, quantity and distinct SKUs per site, day and counter."""
    return cnt.counting_progress(FirstRun(spark, folder).counts)


def quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines with a negative or implausibly high quantity."""
    return reconcile.qty_outlier_lines(FirstRun(spark, folder, materialize=True).counts)


def distinct_skus_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counted SKUs per site."""
    return reconcile.approx_distinct_skus_per_site(FirstRun(spark, folder).counts)


def counts_in_ranges(spark: SparkSession, folder: str, ranges: int = 8) -> DataFrame:
    """All remote count rows read as contiguous id ranges, one partition each."""
    raw = Inputs(spark, folder).raw_counts
    return chunked_extract(lambda lo, hi: raw.where(range_filter("id", lo, hi)),
                           table_id_ranges(raw, "id", ranges))

# ------------------------------------------------------------------ catalog


def counted_skus_without_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Counted SKUs with no stored metadata."""
    run = FirstRun(spark, folder)
    return catalog.missing_meta_skus(run.counts, run.inputs.known_meta)


def catalog_hits_for_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products whose current or old code is a counted SKU lacking metadata."""
    run = FirstRun(spark, folder)
    wanted = catalog.missing_meta_skus(run.counts, run.inputs.known_meta)
    return catalog.lookup_by_either_code(run.inputs.products, wanted)


def metadata_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows a backfill appends for counted SKUs lacking them."""
    return FirstRun(spark, folder, materialize=True).meta_added.select("sku", "alt_code", "description")


def skus_still_without_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Counted SKUs still lacking metadata after the backfill, with the cause."""
    run = FirstRun(spark, folder, materialize=True)
    return catalog.unresolved_meta_skus(run.counts, run.meta, run.inputs.products)


def shared_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes carried by more than one catalog product."""
    return catalog.ambiguous_product_codes(Inputs(spark, folder).products)


def outdated_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Stored metadata whose description differs from the catalog's."""
    i = Inputs(spark, folder)
    return catalog.stale_product_meta(i.known_meta, i.products)


def meta_after_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored metadata after inserting every catalog row whose SKU is new."""
    i = Inputs(spark, folder)
    incoming = catalog.catalog_as_meta(i.products)
    added = insert_if_absent(incoming, i.known_meta, key=["sku"], order=["id"],
                             required=["sku", "description"])
    cols = ["sku", "alt_code", "description"]
    return i.known_meta.select(*cols).unionByName(added.select(*cols))

# ------------------------------------------------------------------ workbooks


def _listed(spark, folder, kind=None):
    listed = sheets.landing_file_scan(Inputs(spark, folder).landing)
    return listed if kind is None else listed.where(F.col("kind") == kind)


def waiting_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks in the two landing folders, by the name rules, with their kind."""
    return _listed(spark, folder)


def workbooks_not_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Listed workbooks the ledger does not hold for their kind."""
    return sheets.unseen_files(_listed(spark, folder), Inputs(spark, folder).ledger)


def workbook_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required headers each listed workbook lacks."""
    i = Inputs(spark, folder)
    return sheets.require_columns(_listed(spark, folder), i.sheet_rows).select(
        "path", "kind", "missing", "ok")


def _book_files(spark, folder):
    i = Inputs(spark, folder)
    return sheets.with_headers(_listed(spark, folder, BOOK_KIND), i.sheet_rows), i.sheet_rows


def book_sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Book-stock data rows with raw sku, qty and depot texts under renamed headers."""
    files, rows = _book_files(spark, folder)
    return sheets.map_headers(files.select("path", "headers"), rows)


def book_sheet_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Book-stock data rows with the date in their file's name."""
    files, rows = _book_files(spark, folder)
    return sheets.stamp_snapshot_date(
        sheets.map_headers(files.select("path", "headers", "file_name"), rows)
    ).select("path", "row_number", "stock_date")


def complete_book_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Book-stock rows of dated, complete-header files with no blank required cell."""
    i = Inputs(spark, folder)
    checked = sheets.require_columns(_listed(spark, folder, BOOK_KIND), i.sheet_rows)
    good = checked.where(F.col("ok") & fx.date_from_filename("file_name").isNotNull())
    return sheets.drop_incomplete(sheets.map_headers(good.select("path", "headers"),
                                                     i.sheet_rows))


def flagged_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed rows whose flag is set, before any other check."""
    i = Inputs(spark, folder)
    files = sheets.with_headers(_listed(spark, folder, REVIEW_KIND), i.sheet_rows)
    return sheets.flagged_rows(files, i.sheet_rows).select("path", "row_number")


def refused_files(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen workbooks the ingests refuse, with the reason."""
    run = FirstRun(spark, folder)
    return run.book_stage.rejected_files.unionByName(run.corrections_stage.rejected_files)


def refused_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Input rows the three ingests refuse, with source, reference and reason."""
    run = FirstRun(spark, folder)
    return (run.counts_stage.rejected_rows.unionByName(run.book_stage.rejected_rows)
            .unionByName(run.corrections_stage.rejected_rows))


def book_stock_table(spark: SparkSession, folder: str) -> DataFrame:
    """The book_stock table after one load into empty state."""
    return FirstRun(spark, folder).book_stock


def corrections_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct line keys flagged resolved in unseen, valid reviewed workbooks."""
    return FirstRun(spark, folder).corrections.select(*LINE_KEY)


def losing_book_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid book-stock rows that lose to an earlier row with the same key."""
    run = FirstRun(spark, folder)
    i = run.inputs
    checks = sheets.file_checks(
        sheets.unseen_files(_listed(spark, folder, BOOK_KIND), i.ledger), i.sheet_rows)
    rows = sheets.book_rows_checked(sheets.accepted_files(checks, BOOK_KIND), i.sheet_rows)
    return sheets.duplicate_book_rows(rows.where(F.col("reason").isNull()))


def ledger_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The import ledger after one run of both workbook ingests."""
    run = FirstRun(spark, folder)
    stored = run.inputs.ledger.select("kind", "file_name", "loaded_at").dropDuplicates(
        ["kind", "file_name"])
    return (stored.unionByName(run.book_stage.ledger_rows)
            .unionByName(run.corrections_stage.ledger_rows))


def ledger_vs_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries against landing files: loaded_present, loaded_missing or pending."""
    ledger = Inputs(spark, folder).ledger.select("kind", "file_name").distinct() \
        .withColumn("__in_ledger", F.lit(True))
    listed = _listed(spark, folder).select("kind", "file_name").distinct() \
        .withColumn("__listed", F.lit(True))
    status = (F.when(F.col("__in_ledger") & F.col("__listed"), F.lit("loaded_present"))
              .when(F.col("__in_ledger"), F.lit("loaded_missing")).otherwise(F.lit("pending")))
    return ledger.join(listed, ["kind", "file_name"], "full").select(
        "kind", "file_name", status.alias("status"))

# ------------------------------------------------------------------ report


def report(spark: SparkSession, folder: str) -> DataFrame:
    """The discrepancy report of a first run."""
    return FirstRun(spark, folder, materialize=True).report


def report_all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every count line in report columns, balanced and corrected lines included."""
    return reconcile.report_projection(FirstRun(spark, folder, materialize=True).lines)


def lines_with_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Every count line with its metadata SKU, alternative code and description."""
    run = FirstRun(spark, folder, materialize=True)
    return reconcile.enrich_with_meta(run.counts, run.meta).select(
        *LINE_KEY, "meta_sku", "alt_code", "description")


def lines_with_book_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every count line with its matched book row (NULL without one)."""
    return FirstRun(spark, folder, materialize=True).lines.select(
        *LINE_KEY, "counted_at", "book_qty", "depot", "stock_date")


def lines_not_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines whose key no correction holds."""
    run = FirstRun(spark, folder)
    return reconcile.exclude_corrected(run.counts, run.corrections).select(*cnt.COUNT_COLUMNS)


def unbalanced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines whose total differs from the book or that have no book row."""
    return reconcile.discrepancy_filter(FirstRun(spark, folder, materialize=True).lines).select(
        *LINE_KEY, "counted_total", "book_qty")


def report_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """The report with a blank flag column in front."""
    return reconcile.review_sheet(FirstRun(spark, folder, materialize=True).report)


def report_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Report summary per site."""
    return reconcile.discrepancy_summary_by_site(FirstRun(spark, folder, materialize=True).report)


def report_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report summary per counting day."""
    return reconcile.discrepancy_by_day(FirstRun(spark, folder, materialize=True).report)


def largest_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, the ten SKUs with the largest absolute discrepancy."""
    return reconcile.top_discrepant_skus(FirstRun(spark, folder, materialize=True).report)


def discrepancy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, approximate median and 90th percentile of |discrepancy|."""
    return reconcile.approx_discrepancy_quantiles(FirstRun(spark, folder, materialize=True).report)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 5% sample of report lines for a physical audit."""
    return reconcile.audit_sample_lines(FirstRun(spark, folder, materialize=True).report)


def unmatched_lines_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Why each reported line without a book figure has none."""
    run = FirstRun(spark, folder, materialize=True)
    return reconcile.unmatched_count_lines(run.report, run.meta, run.book_stock)


def book_rows_never_counted(spark: SparkSession, folder: str) -> DataFrame:
    """Book-stock rows no count line reaches."""
    run = FirstRun(spark, folder, materialize=True)
    return reconcile.uncounted_book_stock(run.counts, run.meta, run.book_stock)


def snapshot_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Book rows on file against count lines needing them, per day and depot."""
    run = FirstRun(spark, folder)
    return reconcile.snapshot_coverage(run.counts, run.book_stock)


def review_column_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Column widths of the review workbook."""
    from stockrecon.operators.review import column_widths
    return column_widths(reconcile.review_sheet(FirstRun(spark, folder, materialize=True).report),
                         ["Corretto"] + [h for _, h in REPORT_COLUMNS])


def code_lineages(spark: SparkSession, folder: str) -> DataFrame:
    """Codes grouped into lineages across recodings of any length."""
    from stockrecon.operators.lineage import sku_code_lineage
    return sku_code_lineage(Inputs(spark, folder).products)


def resolve_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that reviewers mark each current report line resolved."""
    from stockrecon.operators.review_model import correction_likelihood
    run = FirstRun(spark, folder, materialize=True)
    return correction_likelihood(run.inputs.landing, run.inputs.sheet_rows, run.report,
                                 keep=run.keep)


def suspicious_count_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows edited before they were counted, or dated far before their site's
    other counts."""
    return cnt.count_time_anomalies(Inputs(spark, folder).raw_counts)


def report_with_listed_depots(spark: SparkSession, folder: str) -> DataFrame:
    """The discrepancy report with depots of sites, and their book figures, from tables.

    Figures in depot_stock count as stored: sheets add only what they lack.
    """
    run = FirstRun(spark, folder, materialize=True)
    stored = run.inputs.table("depot_stock").select("sku", "stock_date", "qty", "depot")
    book = stored.unionByName(new_keys(run.book_stock, stored, BOOK_KEY))
    return reconcile.discrepancy_report(run.counts, run.meta, book, run.corrections, run.rules,
                                        run.inputs.table("site_depots"))


def stock_by_depot(spark: SparkSession, folder: str) -> DataFrame:
    """Counted and book stock per SKU and depot on the latest day of the books."""
    run = FirstRun(spark, folder, materialize=True)
    return stock_views.consolidated_stock(run.counts, run.keep("book", run.book_stock), run.meta)


def periods_of_book_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which the book figure of a SKU and depot did not move."""
    run = FirstRun(spark, folder, materialize=True)
    return stock_views.book_stock_periods(run.keep("book", run.book_stock))


def shelves_counted_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Shelf positions where several people counted the same SKU."""
    return stock_views.double_counted_shelves(FirstRun(spark, folder).counts)


def values_spelled_differently(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs, sites, shelves, people and depots with more than one spelling."""
    run = FirstRun(spark, folder, materialize=True)
    return stock_views.spelling_variants(run.counts, run.keep("book", run.book_stock))


def counts_matching_other_days(spark: SparkSession, folder: str) -> DataFrame:
    """Reported discrepancies that vanish against the book figure of another day."""
    run = FirstRun(spark, folder, materialize=True)
    book = run.keep("book", run.book_stock)
    report = reconcile.discrepancy_report(run.counts, run.meta, book, run.corrections, run.rules)
    return findings.timing_differences(report, book, run.rules)


def bookings_to_settle(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings that bring the book stock in line with the counts."""
    run = FirstRun(spark, folder)
    return findings.stock_adjustments(run.counts, run.book_stock, run.rules)


def articles_probably_swapped(spark: SparkSession, folder: str) -> DataFrame:
    """Shortages next to an equal surplus of a similar article."""
    run = FirstRun(spark, folder, materialize=True)
    return findings.swapped_articles(run.keep("report", run.report))
