"""Views of counted and book stock beyond the line-by-line report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.config import DEFAULT_RULES, ReconcileRules
from stockrecon.functions import calendar_day, depot_of_site, signed_discrepancy


def consolidated_stock(counts: DataFrame, book: DataFrame, meta: DataFrame, day=None,
                       rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Per SKU and depot: everything counted up to ``day`` next to the book figure of that day.

    ``day`` is the latest day in ``book`` by default; without any there are no rows.  All sites
    of a depot are pooled.  A figure that is missing is NULL, and so is then the discrepancy.
    """
    day = F.lit(day or book.agg(F.max("stock_date")).first()[0]).cast("date")
    depot = depot_of_site("site", rules.site_depots, rules.default_depot)
    counted = (counts.where(calendar_day("counted_at") <= day)
               .groupBy("sku", depot.alias("depot")).agg(F.sum("qty").alias("counted_qty")))
    on_books = book.where(F.col("stock_date") == day).select("sku", "depot", F.col("qty").alias("book_qty"))
    return (counted.join(on_books, ["sku", "depot"], "full")
            .join(meta.select("sku", "description"), "sku", "left")
            .select("sku", "depot", day.alias("stock_date"), "description", "counted_qty", "book_qty",
                    signed_discrepancy("book_qty", "counted_qty").alias("discrepancy")))


def book_stock_periods(book: DataFrame) -> DataFrame:
    """Runs of successive snapshot days of a depot on which a SKU keeps its quantity.

    A snapshot without the SKU ends its period; a day on which the depot has no snapshot does not.
    """
    days = book.select("depot", "stock_date").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy("depot").orderBy("stock_date")))
    same = Window.partitionBy("sku", "depot", "qty").orderBy("n")
    return (book.join(days, ["depot", "stock_date"])
            .withColumn("run", F.col("n") - F.row_number().over(same))
            .groupBy("sku", "depot", "qty", "run")
            .agg(F.min("stock_date").alias("valid_from"), F.max("stock_date").alias("valid_to"),
                 F.count(F.lit(1)).alias("snapshots"))
            .select("sku", "depot", "valid_from", "valid_to", "qty", "snapshots"))


def double_counted_shelves(counts: DataFrame) -> DataFrame:
    """Shelf positions where at least two people counted a SKU, and by how much the total may be too high.

    The counts hold one line per person and position, so the lines of a position are its counters.
    """
    return (counts.groupBy("sku", "site", "location", "section")
            .agg(F.count(F.lit(1)).alias("counters"), F.sum("qty").alias("total_qty"),
                 F.max("qty").alias("largest_qty"),
                 (F.sum("qty") - F.max("qty")).alias("excess_qty"),
                 F.min("counted_at").alias("first_counted_at"), F.max("counted_at").alias("last_counted_at"))
            .where("counters > 1"))


def spelling_variants(counts: DataFrame, book: DataFrame) -> DataFrame:
    """Values that differ from another of the same field only in case or in blanks at their ends."""
    def values(table: DataFrame, fields: list[str], rows: str) -> DataFrame:
        return (table.select(*fields).unpivot([], fields, "field", "value")
                .groupBy("field", "value").agg(F.count(F.lit(1)).alias(rows)))

    found = values(counts, ["sku", "site", "location", "counted_by"], "count_rows").join(
        values(book, ["sku", "depot"], "book_rows"), ["field", "value"], "full")
    folded = found.withColumn("folded", F.lower(F.trim("value")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("field", "folded"))
    return (folded.withColumn("spellings", spellings).where("spellings > 1")
            .select("field", "value", "folded", F.coalesce("count_rows", F.lit(0)).alias("count_rows"),
                    F.coalesce("book_rows", F.lit(0)).alias("book_rows")))
