"""Jobs that run the pipelines against a fresh state folder.

Each makes a new folder under the session's checkpoint directory, seeds it as the
inputs describe (the given ledger and stored metadata), runs, and returns the result.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.config import new_work_dir
from stockrecon.operators import sheets
from stockrecon.operators.changes import open_since
from stockrecon.plans import maintenance, pipelines
from stockrecon.plans.pipelines import Sources
from stockrecon.plans.state import REJECTED_FILES_TABLE, REJECTS_TABLE, StateStore
from stockrecon.schemas import LINE_KEY
from stockrecon.sources.tables import Inputs


def seeded_store(spark: SparkSession, folder: str, purpose: str = "state") -> StateStore:
    """A new state folder holding the input folder's ledger and stored metadata."""
    store = StateStore(spark, new_work_dir(spark, purpose))
    i = Inputs(spark, folder)
    pipelines.seed_state(store, i.ledger, i.known_meta)
    return store


def _after(spark: SparkSession, folder: str, *stages) -> StateStore:
    """A seeded state folder on which the given pipeline stages have run."""
    store, sources = seeded_store(spark, folder), Sources.from_folder(spark, folder)
    for stage in stages:
        stage(store, sources)
    return store


def store_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load every remote count row; returns the stored counts."""
    return _after(spark, folder, pipelines.ingest_counts).read("counts")


def store_book_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Load the new dated book-stock workbooks; returns the stored book stock."""
    return _after(spark, folder, pipelines.ingest_book_stock).read("book_stock")


def store_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Load the new reviewed workbooks; returns the line keys stored as resolved."""
    return _after(spark, folder, pipelines.ingest_corrections).read("corrections").select(
        *LINE_KEY)


def store_missing_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Load the counts, then the metadata they lack; returns the metadata rows added."""
    store = _after(spark, folder, pipelines.ingest_counts, pipelines.backfill_product_meta)
    return store.read_newest("product_meta").select("sku", "alt_code", "description")


def ledger_of_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load both kinds of workbooks; returns the ledger of all files loaded so far."""
    return _after(spark, folder, pipelines.ingest_book_stock,
                  pipelines.ingest_corrections).read("import_ledger")


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three ingests; returns the input rows they refused and stored as rejects."""
    return _after(spark, folder, pipelines.ingest_book_stock, pipelines.ingest_counts,
                  pipelines.ingest_corrections).read(REJECTS_TABLE)


def quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load both kinds of workbooks; returns the files refused, which no ledger row names."""
    return _after(spark, folder, pipelines.ingest_book_stock,
                  pipelines.ingest_corrections).read(REJECTED_FILES_TABLE)


def audit_of_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three ingests; returns per file what became of each of its rows."""
    store = _after(spark, folder, pipelines.ingest_book_stock, pipelines.ingest_counts,
                   pipelines.ingest_corrections)
    return store.read(pipelines.AUDIT_TABLE).drop("loaded_at")


def withdraw_ambiguous_sheets(spark: SparkSession, folder: str, named: str = "sostituisce") -> DataFrame:
    """Load the book-stock workbooks, then take back those whose name says that they replace
    another day's sheet, since they may have landed on the wrong day; returns the book stock."""
    store = _after(spark, folder, pipelines.ingest_book_stock)
    maintenance.withdraw_workbooks(store, store.read("import_ledger").where(F.col("file_name").contains(named)))
    return store.read("book_stock")


def versions_of_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the counts, let recounts replace them, and return every figure each line has had."""
    store = _after(spark, folder, pipelines.ingest_counts, maintenance.apply_recounts)
    return store.read("count_versions").select(*LINE_KEY, "version", "id", "qty", "valid_from", "valid_to")


def report_after_recoding(spark: SparkSession, folder: str) -> DataFrame:
    """Run all ingests, bring the stored state to the codes of the changed catalog, then report."""
    store = _after(spark, folder, pipelines.ingest_book_stock, pipelines.ingest_counts,
                   pipelines.backfill_product_meta, pipelines.ingest_corrections)
    maintenance.recode(store, Sources.from_folder(spark, folder), Inputs(spark, folder).table("catalog_changes"))
    return pipelines.report(store)


def history_of_daily_reports(spark: SparkSession, folder: str, first: date = date(2026, 3, 2),
                             last: date = date(2026, 3, 15)) -> DataFrame:
    """Run once per day with what had arrived by its end (UTC), and once more, dated a day later, with
    everything; returns since when each discrepancy has been open."""
    store, sources = seeded_store(spark, folder, "history"), Sources.from_folder(spark, folder)
    days = [first + timedelta(days=n) for n in range((last - first).days + 2)]
    for day, end in zip(days, days[1:]):
        pipelines.reconcile_day(store, pipelines.arrived_before(sources, datetime.combine(end, time())), day)
    pipelines.reconcile_day(store, sources, days[-1])
    return open_since(store.read("daily_reports"), days)


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the branches' workbooks from their bytes into an empty state; returns the book stock."""
    store = StateStore(spark, new_work_dir(spark, "deliveries"))
    pipelines.ingest_book_stock(store, pipelines.delivered_sources(Inputs(spark, folder).table("workbook_files")))
    return store.read("book_stock")


def faults_of_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The branches' workbooks that cannot be loaded, with what is wrong with each."""
    sources = pipelines.delivered_sources(Inputs(spark, folder).table("workbook_files"))
    files = sheets.landing_file_scan(sources.listing())
    return sheets.workbook_faults(files, sources.sheet_rows(files))


def reconcile_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A full run (all four ingests, then the report) against the given stored state."""
    store = seeded_store(spark, folder)
    return pipelines.reconcile_run(store, Sources.from_folder(spark, folder))


def refresh_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A reset: every state table rebuilt from the inputs alone, then the report."""
    return pipelines.full_refresh(seeded_store(spark, folder, "refresh"),
                                  Sources.from_folder(spark, folder))


def export_report_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Report, then write it as review workbooks per site plus a Parquet table.

    Returns the manifest of written workbooks (site, part, file_name, path, rows).
    """
    from stockrecon.sources.workbooks import export_review_workbooks

    report = pipelines.reconcile_run(seeded_store(spark, folder),
                                     Sources.from_folder(spark, folder))
    manifest_dir = new_work_dir(spark, "review-export")
    manifest = export_review_workbooks(report, manifest_dir)
    path = f"{manifest_dir}/manifest"
    manifest.write.parquet(path)
    return spark.read.parquet(path)
