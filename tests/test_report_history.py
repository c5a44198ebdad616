"""Daily runs on one state: since when discrepancies have been open."""

from __future__ import annotations

from datetime import date, datetime
from stockrecon.plans import pipelines, runs
from stockrecon.plans.pipelines import Sources
from tests.conftest import data_dir

D = [date(2026, 3, n) for n in range(1, 6)]


def test_runs_without_new_workbooks_write_nothing_for_them(spark):
    folder = data_dir("odd")
    store, sources = runs.seeded_store(spark, folder), Sources.from_folder(spark, folder)
    tables = ["book_stock", "corrections", "book_stock_repeats", "corrections_repeats", "rejected_rows", "load_audit", "import_ledger"]
    load = lambda: [stage(store, sources) for stage in (pipelines.ingest_book_stock, pipelines.ingest_corrections)]
    assert all(m["files_recorded"] > 0 for m in load())
    stored = [store.loads(t) for t in tables]
    sources = pipelines.arrived_before(sources, datetime(2020, 1, 1))  # before any workbook
    assert load() == [{"rows_added": 0, "files_recorded": 0}] * 2 and [store.loads(t) for t in tables] == stored
