"""Persisted pipelines on the golden inputs: idempotence, skips, refresh, resume, rejects."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stockrecon.plans import pipelines
from stockrecon.plans.pipelines import Sources
from stockrecon.plans.state import StateStore
from tests.golden import EXPECTED, write_inputs

STATE = ["book_stock", "counts", "import_ledger", "product_meta", "corrections",
         "rejected_rows", "rejected_files"]


def _tables(store):
    return {t: sorted(map(repr, store.read(t).drop("loaded_at").collect())) for t in STATE}


def _report_set(df):
    return {(r.sku, r.site, r.counted_qty, r.counted_total, r.book_qty, r.discrepancy, r.depot)
            for r in df.collect()}


def _fresh(spark, tmp_folder, **kw):
    folder = write_inputs(spark, os.path.join(tmp_folder, "in"), **kw)
    store = StateStore(spark, os.path.join(tmp_folder, "state"))
    store.seed("product_meta", spark.read.parquet(f"{folder}/known_meta.parquet"))
    return folder, store, Sources.from_folder(spark, folder)


def test_run_twice_changes_nothing(spark, tmp_folder):
    folder, store, sources = _fresh(spark, tmp_folder)
    first = pipelines.reconcile_run(store, sources)
    assert _report_set(first) == EXPECTED
    assert store.read("rejected_rows").count() == 1  # the count without a quantity
    before = _tables(store)
    second = pipelines.reconcile_run(store, sources)
    assert before == _tables(store)
    assert _report_set(second) == EXPECTED
    assert _report_set(first) == EXPECTED  # an earlier report stays readable


def test_skipped_stages_open_no_source(spark, tmp_folder):
    folder, store, sources = _fresh(spark, tmp_folder)

    def closed(*files):
        raise AssertionError("a skipped stage opened its source")

    counts_only = Sources(sources.raw_counts, sources.products, sources.sites, sources.users,
                          closed, closed)
    report = pipelines.reconcile_run(store, counts_only, skip_book_stock=True,
                                     skip_corrections=True)
    # Without book stock every line lacks a book figure; nothing is corrected.
    assert report.where(F.col("book_qty").isNotNull()).count() == 0
    assert report.count() == 12
    assert store.read("book_stock").count() == 0


def test_reset_rebuilds_from_the_inputs_alone_and_can_be_repeated(spark, tmp_folder):
    folder, store, sources = _fresh(spark, tmp_folder)
    pipelines.reconcile_run(store, sources)
    assert _report_set(pipelines.full_refresh(store, sources)) == EXPECTED
    # Metadata now comes from the catalog alone; E has no description, so still none.
    assert {r.sku for r in store.read("product_meta").collect()} == set("ABCDFGH")
    once = _tables(store)
    assert _report_set(pipelines.full_refresh(store, sources)) == EXPECTED
    assert _tables(store) == once
    assert _tables(StateStore(spark, store.root)) == once


def test_unfinished_reset_leaves_the_stored_state(spark, tmp_folder):
    folder, store, sources = _fresh(spark, tmp_folder)
    pipelines.ingest_book_stock(store, sources)
    pipelines.ingest_counts(store.next_generation(), sources)  # stopped before the rest
    reopened = StateStore(spark, store.root)
    assert reopened.read("book_stock").count() == 10 and reopened.read("counts").count() == 0
    assert reopened.next_generation().read("counts").count() == 0


def _stop_midway(store, table, rows):
    """Leave what an append stopped midway leaves: some rows and no commit marker."""
    (rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(store.path(f"{table}/load=000000000007-stopped")))


def test_resume_after_interrupted_appends(spark, tmp_folder):
    folder, store, sources = _fresh(spark, tmp_folder)
    whole = StateStore(spark, os.path.join(tmp_folder, "whole"))
    whole.seed("product_meta", store.read("product_meta").where("sku < 'D'"))
    pipelines.reconcile_run(whole, sources)

    part = StateStore(spark, os.path.join(tmp_folder, "part"))
    part.seed("product_meta", store.read("product_meta").where("sku < 'D'"))
    part.append("book_stock", whole.read("book_stock"))  # stored, but no ledger rows yet
    for table in ("counts", "product_meta", "corrections"):
        _stop_midway(part, table, whole.read(table).where("sku in ('B', 'F')"))
    assert part.read("counts").count() == 0 and part.read("import_ledger").count() == 0
    pipelines.reconcile_run(part, sources)
    assert _tables(part) == _tables(whole)


def test_bad_files_rejected_and_not_recorded(spark, tmp_folder):
    header = ["Codice articolo", "Giac.att", "Giac.att.1", "Dep"]
    mtime = dt.datetime(2024, 11, 6)
    extra, rows = [], []
    for name, hdr in [("stock.xlsx", header), ("stock 31-02-2024.xlsx", header),
                      ("nodep 04-11-2024.xlsx", header[:3]),
                      ("empty 04-11-2024.xlsx", header)]:
        path = f"/landing/db_files/{name}"
        extra.append((path, "db_files", name, mtime, 10))
        rows.append((path, 1, hdr))
        if not name.startswith("empty"):
            rows.append((path, 2, ["Q", "1", "5", "00"][:len(hdr)]))
    folder, store, sources = _fresh(spark, tmp_folder, extra_landing=extra,
                                    extra_sheet_rows=rows)
    pipelines.reconcile_run(store, sources)
    rejected = {r.file_name for r in store.read("rejected_files").collect()}
    assert rejected == {"stock.xlsx", "stock 31-02-2024.xlsx", "nodep 04-11-2024.xlsx"}
    ledger = {r.file_name for r in store.read("import_ledger").collect()}
    assert "empty 04-11-2024.xlsx" in ledger and not (ledger & rejected)
    assert store.read("book_stock").where("sku = 'Q'").count() == 0
