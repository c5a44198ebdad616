"""Column functions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockrecon import functions as fx


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_date_from_filename(spark):
    names = ["stock 04-11-2024.xlsx", "a 04-11-2024 b 05-11-2024.xlsx", "stock.xlsx",
             "2024-11-04.xlsx", "stock 31-02-2024.xlsx", "x 31-02-2024 y 04-11-2024.xlsx", None]
    got = one_col(spark, names, fx.date_from_filename)
    d = dt.date(2024, 11, 4)
    assert got == [d, d, None, None, None, None, None]


def test_file_basename_keeps_plus_and_spaces(spark):
    got = one_col(spark, ["/landing/db_files/stock a+b 04-11-2024.xlsx",
                          "/landing/db_files/archive 01-03-2026/x.xlsx"], fx.file_basename)
    assert got == ["stock a+b 04-11-2024.xlsx", "x.xlsx"]


def test_whole_number(spark):
    got = one_col(spark, ["12", "12.0", "2.5", "abc", "n.d.", "-3", None, "00"], fx.whole_number)
    assert got == [12, 12, None, None, None, -3, None, 0]


def test_flag(spark):
    got = one_col(spark, ["1", "1.0", "TRUE", "0", "2", "x", "FALSE", None, ""], fx.is_flag_set)
    assert got == [True, True, True, False, False, False, False, False, False]


def test_truncate_description(spark):
    s50, s51 = "x" * 50, "y" * 51
    got = one_col(spark, [s50, s51, None, "Ø½″" * 20], fx.truncate_description)
    assert got[0] == s50
    assert got[1] == "y" * 50 + "..." and len(got[1]) == 53
    assert got[2] is None
    assert len(got[3]) == 53


def test_timestamp_to_seconds_truncates(spark):
    ts = dt.datetime(2024, 11, 4, 9, 0, 0, 999000)
    df = spark.createDataFrame([(ts,), (None,)], "v timestamp_ntz")
    got = [r[0] for r in df.select(fx.timestamp_to_seconds("v")).collect()]
    assert got == [dt.datetime(2024, 11, 4, 9, 0, 0), None]


def test_calendar_day_last_microsecond(spark):
    ts = dt.datetime(2024, 11, 4, 23, 59, 59, 999999)
    df = spark.createDataFrame([(ts,)], "v timestamp_ntz")
    assert df.select(fx.calendar_day("v")).first()[0] == dt.date(2024, 11, 4)


def test_depot_of_site_is_exact(spark):
    got = one_col(spark, ["Rende", "rende", "Rende ", None, "North"], fx.depot_of_site)
    assert got == ["00", "FE", "FE", "FE", "FE"]
    other = one_col(spark, ["Rende", "North"],
                    lambda c: fx.depot_of_site(c, {"North": "NN"}, "ZZ"))
    assert other == ["ZZ", "NN"]


def test_canonical_sku_keeps_empty_code(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("", "B"), (None, None)],
                               "cod string, old_cod string")
    got = [r[0] for r in df.select(fx.canonical_sku()).collect()]
    assert got == ["A", "B", "", None]


def test_distinct_headers(spark):
    df = spark.createDataFrame([(["A", "B", "A", "A", None],)], "h array<string>")
    assert df.select(fx.distinct_headers("h")).first()[0] == ["A", "B", "A.1", "A.2", None]
