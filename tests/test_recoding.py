"""Recoded articles: the stored state under present codes, and what happens when it is repeated."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime

import pytest

from stockrecon.operators import recoding
from stockrecon.plans import equivalent_sql, runs
from stockrecon.plans.state import StateStore
from tests.conftest import data_dir
from tests.test_equivalent_sql import duck

CATALOG = "id long, cod string, old_cod string, uf_cod string, descrizione string"
CHANGES = f"change_id long, {CATALOG}"
TABLES = ["book_stock", "corrections", "product_meta", "counts"]
DAY = date(2024, 11, 4)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_codes_mean_the_articles_of_the_catalog_before(spark):
    before = spark.createDataFrame([
        (1, "A", None, None, None), (2, "B", "A", None, None), (3, None, "C", None, None), (4, "D", "E", None, None),
        (5, "F", "E", None, None), (6, "G", None, None, None), (7, "G", None, None, None), (8, None, None, None, None)], CATALOG)
    changes = spark.createDataFrame([
        (1, 1, "X", None, None, None), (2, 1, "B", "A", None, None), (3, 2, "A", "B", None, None), (4, 3, "c", "C", None, None),
        (5, 5, "H", "F", None, None), (6, 6, None, None, None, None), (7, 7, "Z", None, None, None), (8, 9, "F", "D", None, None)], CHANGES)
    after = recoding.changed_catalog(before, changes)
    assert sorted((r.id, r.cod) for r in after.collect()) == [
        (1, "B"), (2, "A"), (3, "c"), (4, "D"), (5, "H"), (6, None), (7, "Z"), (8, None), (9, "F")]
    # A and B change places; E is an old code of the lower id 4; G is that of 6, which has no code any more.
    assert _rows(recoding.present_codes(before, after)) == [("A", "B"), ("B", "A"), ("C", "c"), ("E", "D"), ("F", "H")]


def _state(spark, folder):
    """A made-up state in which articles of several codes have rows on one key."""
    store = StateStore(spark, folder)
    store.append("book_stock", spark.createDataFrame(
        [("A", DAY, 1, "00", "f", 2), ("B", DAY, 2, "00", "f", 3), ("C", DAY, 4, "00", "g", 2), ("B", DAY, 8, "FE", "g", 3), ("N", date(2024, 11, 5), 9, "FE", "h", 2)],
        "sku string, stock_date date, qty long, depot string, file_name string, row_number long"))
    line = lambda sku, n: (sku, "L", 1, "S", "u", datetime(2024, 11, n), None, "r", n)
    store.append("corrections", spark.createDataFrame(
        [line("A", 1), line("B", 2), line("N", 3)],
        "sku string, location string, section long, site string, counted_by string, loaded_at timestamp, note string, file_name string, row_number long"))
    store.append("product_meta", spark.createDataFrame(
        [(s, None, f"was {s}", datetime(2024, 11, 1)) for s in "BAN"], "sku string, alt_code string, description string, loaded_at timestamp"))
    return store


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    con.register("spark_out", runs.report_after_recoding(spark, folder).toArrow())
    con.sql(f"CREATE TEMP TABLE sql_out AS {equivalent_sql.RECODED_REPORT_SQL}")
    assert con.sql("SELECT count(*) FROM sql_out").fetchall()[0][0] > 0
    for one, other in (("spark_out", "sql_out"), ("sql_out", "spark_out")):
        assert con.sql(f"FROM {one} EXCEPT ALL FROM {other}").fetchall() == []
