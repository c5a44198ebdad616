"""The hand-derived report on the golden inputs, rule by rule."""

from __future__ import annotations

from stockrecon.plans import jobs
from tests.golden import EXPECTED, write_inputs


def test_golden_report(spark, tmp_folder):
    folder = write_inputs(spark, tmp_folder)
    report = jobs.report(spark, folder)
    assert [f.name for f in report.schema] == [
        "sku", "alt_code", "description", "counted_qty", "counted_total", "book_qty",
        "discrepancy", "site", "location", "section", "depot", "counted_at", "stock_date",
        "note", "counted_by"]
    got = {(r.sku, r.site, r.counted_qty, r.counted_total, r.book_qty, r.discrepancy, r.depot)
           for r in report.collect()}
    assert got == EXPECTED


def test_golden_all_lines_include_balanced_and_corrected(spark, tmp_folder):
    folder = write_inputs(spark, tmp_folder)
    lines = jobs.report_all_lines(spark, folder).collect()
    assert len(lines) == 12  # 14 rows, one recount ignored, one rejected
    b_u2 = [r for r in lines if r.sku == "B" and r.counted_by == "u2"]
    assert b_u2 and b_u2[0].counted_total == 7


def test_golden_rejects_and_recounts(spark, tmp_folder):
    folder = write_inputs(spark, tmp_folder)
    rejected = {(r.source, r.ref) for r in jobs.refused_rows(spark, folder).collect()}
    assert ("counts", "12") in rejected
    recounts = [(r.id, r.kept_id) for r in jobs.recounts_ignored(spark, folder).collect()]
    assert recounts == [(11, 1)]
    book = {(r.sku, str(r.stock_date), r.depot): r.qty
            for r in jobs.book_stock_table(spark, folder).collect()}
    assert book[("A", "2024-11-04", "00")] == 10
    assert len(book) == 10  # nine keys on D1 (one repeat of A), one on D2


def test_golden_unmatched_causes(spark, tmp_folder):
    folder = write_inputs(spark, tmp_folder)
    causes = {r.sku: r.cause for r in jobs.unmatched_lines_explained(spark, folder).collect()}
    # D2 has a depot-00 snapshot (the F row), so D is simply not on the books that day.
    assert causes == {"D": "not_on_books", "E": "no_meta", "H": "not_on_books"}
