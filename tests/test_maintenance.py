"""Upkeep of the stored state: compaction, withdrawn workbooks, load audit and report changes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from stockrecon.plans.pipelines import Sources
from stockrecon.plans.state import StateStore
from stockrecon.schemas import BOOK_STOCK
from tests.golden import BOOK_HEADER, write_inputs

# Made-up workbooks: the first takes keys that other files hold too, the second is a copy
# whose name comes before that of the day's own sheet.
WRONG, COPY = "a wrong 04-11-2024.xlsx", "stock 04-11-2024 bis.xlsx"
SHEETS = {WRONG: [("A", "1", "00"), ("B", "2", "00"), ("Q", "3", "00"), ("Q", "n.d.", "00")],
          COPY: [("B", "55", "00"), ("Z", "56", "00"), ("R", "57", "00")]}
MTIME = dt.datetime(2024, 11, 6)


def _inputs(spark, folder, names):
    listing = [(f"/landing/db_files/{n}", "db_files", n, MTIME, 10) for n in names]
    rows = [(f"/landing/db_files/{n}", i, cells) for n in names
            for i, cells in enumerate([BOOK_HEADER, *[[sku, "x", "0", qty, depot] for sku, qty, depot in SHEETS[n]]], 1)]
    return Sources.from_folder(spark, write_inputs(spark, folder, extra_landing=listing, extra_sheet_rows=rows))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_folders_of_some_days_of_the_book(spark, tmp_folder):
    days = [dt.date(2026, 3, n) for n in (2, 3, 4)]
    store = StateStore(spark, tmp_folder)
    for day in days:
        store.append("book_stock", spark.createDataFrame([("a", day, day.day, "00"), ("a", days[0], 9, "FE")], BOOK_STOCK))
    rows = store.rows_of("book_stock", store.loads("book_stock", {days[1], dt.date(2020, 1, 1)})).collect()
    assert [(r.stock_date, r.qty) for r in rows] == [(days[1], 3)] and store.loads("book_stock", set()) == []
