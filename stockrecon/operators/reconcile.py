"""The discrepancy report and the views built on it.

For each count line: the SKU's counted total at its site over all dates, the product
metadata by SKU, and the book-stock row of the metadata SKU, the line's calendar day
and its site's depot.  A line is reported when it has no book row or the book quantity
differs from the site total, unless a reviewer already marked its line key resolved.

Plan shape: the per-(sku, site) totals are a grouped sum (partial sums before the
shuffle) joined back to the lines, not a window, so one hot SKU at one site never has
to sit in a single task; adaptive execution splits skewed join partitions and turns
joins whose measured side is small into broadcasts.  The lines meet everything known of their SKU
(totals, metadata and the book rows of the counting days) in one join, so they are shuffled once and
descriptions never travel with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import DEFAULT_RULES, ReconcileRules
from stockrecon.functions import calendar_day, depot_of_site, signed_discrepancy
from stockrecon.operators.counts import site_totals
from stockrecon.operators.joins import with_group_figures
from stockrecon.schemas import BOOK_KEY, LINE_KEY, REPORT_COLUMNS

REPORT_NAMES = [name for name, _ in REPORT_COLUMNS]


def _depot(rules: ReconcileRules):
    return depot_of_site("site", rules.site_depots, rules.default_depot)


def attach_site_totals(counts: DataFrame) -> DataFrame:
    """Each line with ``counted_total``: the sum of qty over its SKU and site, all dates."""
    totals = site_totals(counts).withColumnRenamed("total", "counted_total")
    return with_group_figures(counts, totals, ["sku", "site"])


def enrich_with_meta(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Attach meta_sku, alt_code and description by exact SKU; NULL without metadata."""
    m = meta.select(F.col("sku").alias("meta_sku"), "alt_code", "description")
    return lines.join(m, lines.sku == m.meta_sku, "left")


def _with_day_and_depot(lines: DataFrame, rules: ReconcileRules, site_depots: DataFrame | None) -> DataFrame:
    """Each line with the day (``__day``) and the depot (``__want_depot``) whose book row it is compared with."""
    own = F.lit(None)
    if site_depots is not None:
        lines = lines.join(site_depots.select("site", F.col("depot").alias("__own_depot")), "site", "left")
        own = F.col("__own_depot")
    return lines.withColumn("__day", calendar_day("counted_at")).withColumn(
        "__want_depot", F.coalesce(own, _depot(rules))).drop("__own_depot")


def match_book_stock(lines: DataFrame, book: DataFrame,
                     rules: ReconcileRules = DEFAULT_RULES,
                     site_depots: DataFrame | None = None) -> DataFrame:
    """Attach book_qty, depot and stock_date of the book row for the metadata SKU, the
    calendar day of counted_at and the site's depot.  No metadata, no match; no fallback
    to another day.  ``site_depots`` (site, depot; a site once) goes before the rules."""
    b = book.select(F.col("sku").alias("__bsku"), F.col("stock_date"),
                    F.col("depot").alias("__bdepot"), F.col("qty").alias("book_qty"))
    keyed = _with_day_and_depot(lines, rules, site_depots)
    cond = ((keyed.meta_sku == b.__bsku) & (keyed.__day == b.stock_date)
            & (keyed.__want_depot == b.__bdepot))
    return (keyed.join(b, cond, "left")
            .withColumn("depot", F.col("__bdepot"))
            .drop("__bsku", "__bdepot", "__day", "__want_depot"))


def exclude_corrected(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Lines whose five-field line key is in no correction row."""
    return lines.join(corrections.select(*LINE_KEY), LINE_KEY, "left_anti")


def report_projection(lines: DataFrame) -> DataFrame:
    """The 15 report columns, in order."""
    return lines.select(
        "sku", "alt_code", "description", F.col("qty").alias("counted_qty"), "counted_total",
        "book_qty", signed_discrepancy("book_qty", "counted_total").alias("discrepancy"),
        "site", "location", "section", "depot", "counted_at", "stock_date", "note",
        "counted_by",
    )


def discrepancy_filter(lines: DataFrame) -> DataFrame:
    """Keep lines with no book figure or whose book figure differs from the site total.

    NULL is never read as zero; the total is never NULL, so a NULL-safe inequality says it.
    """
    return lines.where(~F.col("counted_total").eqNullSafe(F.col("book_qty")))


def with_all_figures(lines: DataFrame, counts: DataFrame, meta: DataFrame, book: DataFrame,
                     rules: ReconcileRules = DEFAULT_RULES, site_depots: DataFrame | None = None) -> DataFrame:
    """Some of the lines in ``counts`` with their total, metadata and book row.

    Gives what ``attach_site_totals``, ``enrich_with_meta`` and ``match_book_stock`` give one after
    the other, but the lines are shuffled once instead of once for each of them.  A SKU brings
    along its book rows of the days on which anything was counted; ``book`` has one row per key.
    """
    days = counts.select(calendar_day("counted_at").alias("stock_date")).distinct()
    books = book.join(days, "stock_date", "left_semi").groupBy(F.col("sku").alias("meta_sku")).agg(
        F.collect_list(F.struct("stock_date", "depot")).alias("__books"), F.collect_list(F.struct("qty")).alias("__qtys"))
    totals = site_totals(counts).groupBy("sku").agg(F.collect_list(F.struct("site", "total")).alias("__totals"))
    figures = enrich_with_meta(totals, meta).join(books, "meta_sku", "left")
    known = with_group_figures(_with_day_and_depot(lines, rules, site_depots), figures, ["sku"])
    own = F.filter("__totals", lambda t: t["site"].eqNullSafe(F.col("site")))
    place = F.array_position("__books", F.struct(F.col("__day").alias("stock_date"), F.col("__want_depot").alias("depot")))
    found = known.withColumns({"counted_total": own[0]["total"], "__place": F.nullif(place, F.lit(0)).cast("int")})
    return found.withColumns({
        "book_qty": F.get("__qtys", F.col("__place") - 1)["qty"],
        **{c: F.when(F.col("__place").isNotNull(), F.col(of)) for c, of in (("depot", "__want_depot"), ("stock_date", "__day"))},
    }).drop("__totals", "__books", "__qtys", "__place", "__day", "__want_depot")


def reconciled_lines(counts: DataFrame, meta: DataFrame, book: DataFrame,
                     rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Every count line with its total, metadata and book row (before any filter)."""
    return with_all_figures(counts, counts, meta, book, rules)


def full_report(counts: DataFrame, meta: DataFrame, book: DataFrame,
                rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """All count lines, balanced and corrected ones included, in report columns."""
    return report_projection(reconciled_lines(counts, meta, book, rules))


def discrepancy_report(counts: DataFrame, meta: DataFrame, book: DataFrame,
                       corrections: DataFrame,
                       rules: ReconcileRules = DEFAULT_RULES,
                       site_depots: DataFrame | None = None) -> DataFrame:
    """Lines to review: unbalanced or without a book row, and not yet marked resolved.

    Totals are taken over all lines, so corrected lines still count in them; the corrections
    anti join drops resolved lines before all other joins.
    """
    lines = exclude_corrected(counts, corrections)
    matched = with_all_figures(lines, counts, meta, book, rules, site_depots)
    return report_projection(discrepancy_filter(matched))


def review_sheet(report: DataFrame, flag_column: str = DEFAULT_RULES.flag_column) -> DataFrame:
    """A blank flag column (empty text) in front of the report columns."""
    return report.select(F.lit("").alias(flag_column), *REPORT_NAMES)


# ---------------------------------------------------------------- views of the report

def _summary_aggs():
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discrepancy") > 0).alias("shortage_lines"),
        F.count_if(F.col("discrepancy") < 0).alias("surplus_lines"),
        F.count_if(F.col("book_qty").isNull()).alias("unmatched_lines"),
        F.countDistinct("sku").alias("skus"),
    ]


def discrepancy_summary_by_site(report: DataFrame) -> DataFrame:
    """Per site: reported lines, shortages, surpluses, lines without a book row, SKUs."""
    return report.groupBy("site").agg(*_summary_aggs())


def discrepancy_by_day(report: DataFrame) -> DataFrame:
    """Per counting day: reported lines, shortages, surpluses, unmatched lines, SKUs."""
    return report.groupBy(calendar_day("counted_at").alias("day")).agg(*_summary_aggs())


def top_discrepant_skus(report: DataFrame, k: int = 10) -> DataFrame:
    """Per site, the k SKUs with the largest absolute discrepancy (ties by SKU)."""
    from pyspark.sql import Window

    per_sku = (report.where(F.col("discrepancy").isNotNull())
               .groupBy("site", "sku").agg(F.max(F.abs("discrepancy")).alias("abs_discrepancy")))
    w = Window.partitionBy("site").orderBy(F.col("abs_discrepancy").desc(), F.col("sku"))
    return (per_sku.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("site", "rank", "sku", "abs_discrepancy"))


def approx_discrepancy_quantiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site, approximate p50 and p90 of |discrepancy| from mergeable sketches."""
    q = F.percentile_approx(F.abs("discrepancy"), [0.5, 0.9], accuracy)
    return (report.where(F.col("discrepancy").isNotNull()).groupBy("site")
            .agg(q.alias("__q"))
            .select("site", F.col("__q")[0].cast("double").alias("p50"),
                    F.col("__q")[1].cast("double").alias("p90")))


def audit_sample_lines(report: DataFrame, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """Each report line independently with probability ``fraction``, repeatably.

    The draw is a hash of the seed and the line key, so it does not depend on how the
    data is partitioned or ordered.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in LINE_KEY])
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return report.where(u < F.lit(fraction))


def unmatched_count_lines(report: DataFrame, meta: DataFrame, book: DataFrame,
                          rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Why a reported line has no book figure: no_meta, no_snapshot or not_on_books."""
    snapshots = (book.select(F.col("stock_date").alias("__day"), F.col("depot").alias("__dep"))
                 .distinct().withColumn("__snap", F.lit(True)))
    has_meta = meta.select(F.col("sku").alias("__msku")).withColumn("__meta", F.lit(True))
    lines = (report.where(F.col("book_qty").isNull())
             .withColumn("__day", calendar_day("counted_at"))
             .withColumn("__dep", _depot(rules)))
    out = (lines.join(has_meta, lines.sku == has_meta.__msku, "left")
           .join(snapshots, ["__day", "__dep"], "left"))
    cause = (F.when(F.col("__meta").isNull(), F.lit("no_meta"))
             .when(F.col("__snap").isNull(), F.lit("no_snapshot"))
             .otherwise(F.lit("not_on_books")))
    return out.select(*LINE_KEY, "counted_at", cause.alias("cause"))


def uncounted_book_stock(counts: DataFrame, meta: DataFrame, book: DataFrame,
                         rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Book rows no count line reaches through its metadata SKU, day and site depot."""
    reached = (enrich_with_meta(counts, meta).where(F.col("meta_sku").isNotNull())
               .select(F.col("meta_sku").alias("sku"),
                       calendar_day("counted_at").alias("stock_date"),
                       _depot(rules).alias("depot")))
    return book.select(*BOOK_KEY, "qty").join(reached, BOOK_KEY, "left_anti")


def snapshot_coverage(counts: DataFrame, book: DataFrame,
                      rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Per (day, depot): book rows on file and count lines that need them."""
    books = (book.groupBy(F.col("stock_date").alias("day"), "depot")
             .agg(F.count(F.lit(1)).alias("book_rows")))
    lines = (counts.groupBy(calendar_day("counted_at").alias("day"), _depot(rules).alias("depot"))
             .agg(F.count(F.lit(1)).alias("count_lines")))
    return (books.join(lines, ["day", "depot"], "full")
            .select("day", "depot", F.coalesce("book_rows", F.lit(0)).alias("book_rows"),
                    F.coalesce("count_lines", F.lit(0)).alias("count_lines")))


def qty_outlier_lines(counts: DataFrame, high_min: int = 100, high_factor: float = 10.0
                      ) -> DataFrame:
    """Lines with a negative quantity, or one at least ``high_min`` and over
    ``high_factor`` times the SKU's median count.

    The exact median is taken over each SKU's distinct quantities weighted by their lines,
    so a SKU holding a large share of all lines is condensed before its shuffle.
    """
    medians = (counts.groupBy("sku", "qty").agg(F.count(F.lit(1)).alias("__lines"))
               .groupBy("sku").agg(F.percentile("qty", 0.5, F.col("__lines")).alias("sku_median")))
    kind = (F.when(F.col("qty") < 0, F.lit("negative"))
            .when((F.col("qty") >= high_min) & (F.col("qty") > F.col("sku_median") * high_factor),
                  F.lit("high")))
    return (with_group_figures(counts, medians, ["sku"]).withColumn("kind", kind)
            .where(F.col("kind").isNotNull())
            .select(*LINE_KEY, "qty", "sku_median", "kind"))


def approx_distinct_skus_per_site(counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per site, a HyperLogLog++ estimate of distinct SKUs (about 1% standard error)."""
    return counts.groupBy("site").agg(
        F.approx_count_distinct("sku", rsd).cast("double").alias("distinct_skus"))
