"""Timing differences, adjustments, swapped articles and recounts on rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from stockrecon.operators.counts import count_versions

BOOK = "sku string, stock_date date, qty long, depot string"


def day(n: int) -> date:
    return date(2026, 3, n)


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_only_changed_quantities_open_versions(spark):
    at = [datetime(2026, 3, 5, hour) for hour in range(5)]
    key = {"sku": "a", "section": 1, "site": "s", "location": "l", "counted_by": "u"}
    edits = [(1, 5, at[2]), (2, 4, at[0]), (3, 4, at[1]), (4, 4, at[3]), (5, 5, at[3])]
    made = spark.createDataFrame([(*key.values(), i, qty, when) for i, qty, when in edits],
                                 "sku string, section long, site string, location string, counted_by string, id long, qty long, modified_at timestamp_ntz")
    assert rows(count_versions(made).select("version", "id", "qty", "valid_from", "valid_to")) == {
        (1, 2, 4, at[0], at[2]), (2, 1, 5, at[2], at[3]), (3, 4, 4, at[3], at[3]), (4, 5, 5, at[3], None)}
