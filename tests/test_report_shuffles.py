"""How often the rows of large tables are shuffled when nothing is small enough to be sent to them."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from stockrecon.operators import reconcile, sheets
from stockrecon.schemas import BOOK_STOCK, COUNTS, PRODUCT_META


@pytest.fixture()
def nothing_is_small(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffles_of(df, column):
    """How many shuffles of the plan carry a column."""
    df = df.select("*")  # planned afresh: a plan that has run is printed twice
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return len(re.findall(rf"\) Exchange *\nInput \[\d+\]: \[[^\n]*\b{column}#", plan))


def test_report_lines_are_shuffled_once(spark, nothing_is_small):
    day, at = date(2026, 3, 2), datetime(2026, 3, 2, 9)
    line = lambda sku, qty, site: (sku, qty, "A-1", 1, site, at, at, "n", "u")
    counts = spark.createDataFrame([line("a", 2, "Rende"), line("a", 3, "Cosenza"), line("b", 4, "Rende"), line("c", 5, "Rende")], COUNTS)
    meta = spark.createDataFrame([(sku, None, sku, at) for sku in "ab"], PRODUCT_META)
    book = spark.createDataFrame([("a", day, 7, "00"), ("a", day, 8, "FE"), ("a", date(2026, 3, 3), 9, "00"), ("b", date(2026, 3, 3), 1, "00"), ("c", day, 6, "00")], BOOK_STOCK)
    lines = reconcile.reconciled_lines(counts, meta, book)
    assert {(r.sku, r.site): (r.counted_total, r.meta_sku, r.book_qty, r.depot, r.stock_date) for r in lines.collect()} == {
        ("a", "Rende"): (2, "a", 7, "00", day), ("a", "Cosenza"): (3, "a", 8, "FE", day),
        ("b", "Rende"): (4, "b", None, None, None), ("c", "Rende"): (5, None, None, None, None)}
    assert shuffles_of(lines, "note") == 1


def test_sheet_rows_stay_in_place(spark, nothing_is_small):
    rows = spark.createDataFrame([("p", 1, ["Codice articolo", "Giac.att.1", "Dep"]), ("p", 2, ["a", "3", "00"])], "path string, row_number long, cells array<string>")
    files = sheets.with_headers(spark.createDataFrame([("p",), ("q",)], "path string"), rows)
    read = sheets.map_headers(files, rows)
    assert [tuple(r) for r in read.select("path", "row_number", "sku", "qty", "depot").collect()] == [("p", 2, "a", "3", "00")]
    assert shuffles_of(read, "cells") == 0
