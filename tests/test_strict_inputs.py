"""Whole numbers and flags are read strictly; sites that differ in one sign get files of their own."""

from __future__ import annotations

import pandas as pd

from stockrecon.functions.columns import is_flag_set, whole_number


def test_whole_numbers_and_flags(spark):
    cells = {"12": 12, "12.0": 12, " -3 ": -3, "12.000000001": None, "1d": None, "1f": None, "n.d.": None, "": None, None: None, "9" * 25: None, "1.": 1}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", whole_number("cell").alias("n"), is_flag_set("cell").alias("set")).collect()
    assert {r.cell: r.n for r in rows} == cells
    assert {r.cell for r in rows if r.set} == {"1."}
