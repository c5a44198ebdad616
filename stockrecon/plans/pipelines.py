"""Ingest and reconcile pipelines over a folder of stored state tables.

Stages, in the fixed order of a run:

1. book stock  - new dated workbooks -> ``book_stock``, then their ledger rows
2. counts      - every remote count row -> new line keys in ``counts``
3. metadata    - counted SKUs lacking metadata -> ``product_meta``
4. corrections - flagged lines of new reviewed workbooks -> ``corrections``, then ledger
5. report      - the discrepancy report, written as the ``report`` table

Every stage appends only keys that are not stored yet, so a stage can be re-run after
a crash: data is appended before the ledger rows that mark its files as loaded, and a
file without a ledger row is simply processed again, its keys already stored skipped.
Sources are opened lazily, only by the stages that run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.config import BOOK_FOLDER, BOOK_KIND, DEFAULT_RULES, REVIEW_KIND, ReconcileRules, new_work_dir
from stockrecon.functions import date_from_filename, file_basename, load_timestamp
from stockrecon.operators import reconcile, sheets
from stockrecon.operators.joins import null_reason
from stockrecon.plans import ingest
from stockrecon.plans.state import REJECTED_FILES_TABLE, REJECTS_TABLE, StateStore
from stockrecon.schemas import BOOK_KEY, COUNTS_REQUIRED, LEDGER, LINE_KEY, ORIGIN_COLUMNS
from stockrecon.sources.tables import Inputs

REPORT_TABLE = "report"
AUDIT_TABLE = "load_audit"
RUN_LOG_TABLE = "run_log"


@dataclass
class Sources:
    """Readers of every input; a stage calls only the ones it needs."""

    raw_counts: Callable[[], DataFrame]
    products: Callable[[], DataFrame]
    sites: Callable[[], DataFrame]
    users: Callable[[], DataFrame]
    listing: Callable[[], DataFrame]
    sheet_rows: Callable[[DataFrame], DataFrame]  # given the files wanted: at least their rows

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        i = Inputs(spark, folder)
        return cls(raw_counts=lambda: i.raw_counts, products=lambda: i.products,
                   sites=lambda: i.sites, users=lambda: i.users,
                   listing=lambda: i.landing, sheet_rows=lambda files: i.sheet_rows)


def arrived_before(sources: Sources, end: datetime) -> Sources:
    """The sources as they were at a time (UTC): workbooks changed and lines counted before it."""
    return replace(
        sources, listing=lambda: sources.listing().where(F.col("modified_at") < F.lit(f"{end}Z").cast("timestamp")),
        raw_counts=lambda: sources.raw_counts().where(F.col("data_creazione") < F.lit(str(end)).cast("timestamp_ntz")))


def landing_sources(spark: SparkSession, root: str, base: Sources | None = None) -> Sources:
    """Sources whose workbooks come from real landing folders under ``root``.

    The listing and the decoded sheet rows replace those of ``base`` (other inputs are
    kept).  Only the files a stage asks for are opened, each once: the decoded rows are
    written and read back.  Their paths pass through the driver, which lists the files of
    every read anyway.
    """
    from stockrecon.sources import workbooks

    def listing():
        return workbooks.list_landing(spark, root)

    def sheet_rows(files):
        paths = [row.path for row in files.select("path").distinct().collect()]
        decoded = new_work_dir(spark, "decoded")
        workbooks.read_workbooks(spark, paths).write.parquet(decoded)
        return workbooks.sheet_rows_and_errors(spark.read.schema(workbooks.DECODED).parquet(decoded))

    if base is None:
        def none():
            raise ValueError("this source was not given")
        base = Sources(none, none, none, none, none, none)
    return replace(base, listing=listing, sheet_rows=sheet_rows)


def delivered_sources(deliveries: DataFrame) -> Sources:
    """Sources whose book-stock workbooks are rows (path, modified_at, content), whatever their folder.

    Each file is decoded once: the cells are written and read back.  The other inputs are not given.
    """
    from stockrecon.sources import workbooks

    spark = deliveries.sparkSession

    def listing():
        return deliveries.select("path", F.lit(BOOK_FOLDER).alias("folder"), file_basename("path").alias("file_name"), "modified_at")

    def sheet_rows(files):
        decoded = new_work_dir(spark, "decoded")
        wanted = deliveries.join(files.select("path"), "path", "left_semi")
        workbooks.decode_files(wanted, as_shown=True).write.parquet(decoded)
        return workbooks.sheet_rows_and_errors(spark.read.schema(workbooks.DECODED).parquet(decoded))

    def none():
        raise ValueError("this source was not given")
    return Sources(none, none, none, none, listing, sheet_rows)


def _log(store: StateStore, stage: str, **metrics) -> None:
    rows = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(k).alias("metric"), F.lit(int(v or 0)).cast("long").alias("value"))
                     for k, v in metrics.items()])
    store.spark.range(0, 1, 1, 1).select(F.inline(rows)).withColumn("logged_at", F.current_timestamp()) \
        .write.mode("append").parquet(store.path(RUN_LOG_TABLE))


def _together(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Make writes that do not need each other at the same time, since small ones leave most of a cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
    return [write.result() for write in started]


def scratch_keeper(store: StateStore):
    """A ``keep`` hook that writes an intermediate table once under the state folder's
    ``_work`` area (a fresh folder per call) and reads it back."""
    def keep(name: str, df: DataFrame) -> DataFrame:
        path = store.path(f"_work/{name}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        return store.spark.read.schema(df.schema).parquet(path)
    return keep


def _append_counted(store: StateStore, table: str, rows: DataFrame) -> int:
    """Append rows and return how many were written (read from the new load's footers)."""
    return store.rows_in(table, store.append(table, rows))


def _workbook_stage(store: StateStore, table: str, key: list[str], result: ingest.IngestResult,
                    loaded_at=None, days: set[date] | None = None) -> dict:
    # Data first; the ledger rows are written only once the data is stored, so a crash
    # in between leaves the files unrecorded and a re-run loads them again, idempotently.
    added, *_ = _together(
        store.spark, lambda: _append_counted(store, table, result.new_rows),
        lambda: store.append_absent(REJECTS_TABLE, result.rejected_rows, ["source", "ref"]),
        lambda: store.append_absent(REJECTED_FILES_TABLE, result.rejected_files, ["path"]))
    stored = store.rows_of(table, store.loads(table, days))
    rows = scratch_keeper(store)("outcomes", sheets.row_outcomes(result.checked_rows, stored, key))
    repeats = rows.where("outcome = 'repeated'").withColumn("loaded_at", load_timestamp(loaded_at))
    audit = sheets.file_audit(result.accepted_files, rows).withColumns(
        {"source": F.lit(table), "loaded_at": load_timestamp(loaded_at)})
    _together(store.spark, lambda: store.append_absent(f"{table}_repeats", repeats, ORIGIN_COLUMNS),
              lambda: store.append_absent(AUDIT_TABLE, audit, ["source", "file_name"]))
    files = _append_counted(store, "import_ledger", result.ledger_rows)
    return {"rows_added": added, "files_recorded": files}


def ingest_book_stock(store: StateStore, sources: Sources,
                      rules: ReconcileRules = DEFAULT_RULES, loaded_at=None) -> dict:
    """Load new dated book-stock workbooks into ``book_stock`` and record them.

    Only the stored days that the new workbooks are about are read.
    """
    metrics = {"rows_added": 0, "files_recorded": 0}
    unseen = ingest.unseen_workbooks(sources.listing(), store.read("import_ledger"), BOOK_KIND)
    days = {row[0] for row in unseen.select(date_from_filename("file_name")).distinct().collect()}
    if days:
        stored = store.rows_of("book_stock", store.loads("book_stock", days))
        result = ingest.book_stock_stage(sources.listing(), sources.sheet_rows, store.read("import_ledger"), stored,
                                         rules, loaded_at, keep=scratch_keeper(store))
        metrics = _workbook_stage(store, "book_stock", BOOK_KEY, result, loaded_at, days)
    _log(store, "book_stock", **metrics)
    return metrics


def ingest_corrections(store: StateStore, sources: Sources,
                       rules: ReconcileRules = DEFAULT_RULES, loaded_at=None) -> dict:
    """Load flagged lines of new reviewed workbooks into ``corrections`` and record them."""
    metrics = {"rows_added": 0, "files_recorded": 0}
    if not ingest.unseen_workbooks(sources.listing(), store.read("import_ledger"), REVIEW_KIND).isEmpty():
        result = ingest.corrections_stage(sources.listing(), sources.sheet_rows,
                                          store.read("import_ledger"), store.read("corrections"),
                                          rules, loaded_at, keep=scratch_keeper(store))
        metrics = _workbook_stage(store, "corrections", LINE_KEY, result, loaded_at)
    _log(store, "corrections", **metrics)
    return metrics


def ingest_counts(store: StateStore, sources: Sources, loaded_at=None) -> dict:
    """Append new count lines, and record what became of the source rows.

    The resolved source rows are landed once: the lines, the rejects and the row counts then come
    from the same extract, and a remote database is read a single time.
    """
    result = ingest.counts_stage(sources.raw_counts(), sources.products(), sources.sites(), sources.users(),
                                 store.read("counts"), keep=scratch_keeper(store))
    rejected = null_reason(COUNTS_REQUIRED).isNotNull()
    read = result.checked_rows.agg(F.count("*").alias("rows_read"), F.count_if(rejected).alias("rows_rejected"))
    added, _, read = _together(
        store.spark, lambda: _append_counted(store, "counts", result.new_rows),
        lambda: store.append_absent(REJECTS_TABLE, result.rejected_rows, ["source", "ref"]),
        read.first)
    audit = store.spark.range(0, 1, 1, 1).select(*[F.lit(n).cast("long").alias(name) for name, n in {
        **read.asDict(), "rows_stored": added, "rows_repeated": read.rows_read - read.rows_rejected - added, "rows_unflagged": 0}.items()])
    metrics = {"source_rows": read.rows_read, "rows_added": added}
    _together(
        store.spark, lambda: store.append(AUDIT_TABLE, audit.withColumns({
            "source": F.lit("counts"), "file_name": F.lit("inventory_counts"), "loaded_at": load_timestamp(loaded_at)})),
        lambda: _log(store, "counts", **metrics))
    return metrics


def backfill_product_meta(store: StateStore, sources: Sources, loaded_at=None) -> dict:
    """Append catalog metadata for counted SKUs that have none; stored rows never change."""
    added = ingest.meta_stage(store.read("counts"), sources.products(),
                              store.read("product_meta"), loaded_at)
    n = _append_counted(store, "product_meta", added)
    _log(store, "product_meta", rows_added=n)
    return {"rows_added": n}


def report(store: StateStore, rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Write the discrepancy report over the stored state and return it (read back).

    Each run is a numbered load of its own, so a report returned earlier stays readable and
    past reports remain for audit.  State tables are only read.
    """
    df = reconcile.discrepancy_report(store.read("counts"), store.read("product_meta"),
                                      store.read("book_stock"), store.read("corrections"),
                                      rules)
    path = store.append(REPORT_TABLE, df)
    return store.spark.read.schema(df.schema).parquet(path)


def reconcile_run(store: StateStore, sources: Sources, *, skip_book_stock: bool = False,
                  skip_counts: bool = False, skip_meta: bool = False,
                  skip_corrections: bool = False, rules: ReconcileRules = DEFAULT_RULES,
                  loaded_at=None) -> DataFrame:
    """Run the four ingests in order (any can be skipped), then the report."""
    if not skip_book_stock:
        ingest_book_stock(store, sources, rules, loaded_at)
    if not skip_counts:
        ingest_counts(store, sources, loaded_at)
    if not skip_meta:
        backfill_product_meta(store, sources, loaded_at)
    if not skip_corrections:
        ingest_corrections(store, sources, rules, loaded_at)
    return report(store, rules)


def reconcile_day(store: StateStore, sources: Sources, run_date: date, **options) -> None:
    """A full run whose report is kept under its date in ``daily_reports``; a repeated run replaces it."""
    rows = reconcile_run(store, sources, **options).withColumn("run_date", F.lit(run_date))
    earlier = [p for p in store.loads("daily_reports") if p.endswith(f"/run_date={run_date}")]
    store.swap("daily_reports", rows, earlier)


def seed_state(store: StateStore, ledger: DataFrame | None = None,
               meta: DataFrame | None = None) -> None:
    """Start a state folder from an existing ledger and stored metadata."""
    if ledger is not None:
        store.seed("import_ledger", ledger.select(*LEDGER.fieldNames())
                   .dropDuplicates(["kind", "file_name"]))
    if meta is not None:
        store.seed("product_meta", meta)


def full_refresh(store: StateStore, sources: Sources, rules: ReconcileRules = DEFAULT_RULES,
                 loaded_at=None) -> DataFrame:
    """Discard the stored state, rebuild it from the current inputs and report.

    The tables are built as a new generation with an empty ledger and no stored metadata, so
    every file still in the folders is loaded again and all metadata comes from the catalog.
    Stores opened afterwards, and ``store`` itself, see the new generation; one that was not
    completed is never used.  Stream checkpoints lie beside the tables, so streams restart
    from scratch.  The old generation stays on disk for the caller to archive or remove.
    """
    fresh = store.next_generation()
    report_rows = reconcile_run(fresh, sources, rules=rules, loaded_at=loaded_at)
    fresh.publish()
    store.generation = fresh.generation
    return report_rows
