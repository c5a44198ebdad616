"""Drop lines that a site repeats on too many of its pages (menus, notices, footers).

A line's ratio is the number of the site's pages that hold it over the site's page total.  The
counts are grouped sums with partial sums per task, so a site with a third of all pages is no
single group.  Lines above the ratio are few per site: at most the mean number of lines on a
page divided by the ratio.  So they fit in one array per site.  These arrays are written first, so that
the planner knows their size: while they are small, it sends them to the pages, and no text is
shuffled.  Texts are filtered in place and never exploded for the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.scratch import written


def host(url: str | Column) -> Column:
    """The lower-case host of a URL, to use as a site; NULL if the URL has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def repeated_lines(pages: DataFrame, site: str | Column = "source", text: str = "text", most: float = 0.1,
                   least_pages: int = 5) -> DataFrame:
    """Per site and line hash above the ratio: ``site``, ``line``, ``pages``, ``site_pages``.

    A line counts once per page, without the blanks around it; blank lines do not count.  Lines
    on fewer than ``least_pages`` pages stay, so that small sites keep their texts.  Pages with a
    NULL site are a site of their own.
    """
    pages = pages.select((F.col(site) if isinstance(site, str) else site).alias("site"), F.col(text).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    counts = (pages.select("site", F.explode(F.array_distinct(F.transform(lines, _line_key))).alias("line"))
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))
              .where(F.col("pages") >= least_pages))
    totals = pages.groupBy(F.col("site").alias("of")).agg(F.count(F.lit(1)).alias("site_pages"))
    return (counts.join(totals, F.col("site").eqNullSafe(F.col("of"))).drop("of")
            .where(F.col("pages") > most * F.col("site_pages")))


def drop_repeated_lines(pages: DataFrame, site: str | Column = "source", text: str = "text", most: float = 0.1,
                        least_pages: int = 5, least_left: float = 0.0) -> DataFrame:
    """The pages with ``text`` cleaned, plus ``lines_dropped``; all rows and columns are kept.

    ``site`` is a column or an expression, as ``host("url")``.  NULL texts stay NULL; a page of repeated
    lines only becomes empty.  A page that would keep less than ``least_left`` of its letters stays
    whole: it is rather one of many copies of a text.  An earlier ``lines_dropped`` is replaced.
    """
    repeated = (repeated_lines(pages, site, text, most, least_pages)
                .groupBy(F.col("site").alias("of")).agg(F.collect_set("line").alias("repeated")))
    others = [c for c in pages.columns if c not in (text, "lines_dropped")]
    # Other columns travel in a struct, so that their names cannot clash with those used here.
    rows = pages.select(F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("page"),
                        (F.col(site) if isinstance(site, str) else site).alias("site"), F.col(text).alias("text"))
    joined = rows.join(written(repeated, "repeated_lines"), F.col("site").eqNullSafe(F.col("of")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("repeated", _line_key(x)))
    whole = F.struct(F.col("text"), F.lit(0).alias("dropped"))
    cleaned = joined.withColumn("cleaned", F.when(F.col("repeated").isNull() | F.col("text").isNull(), whole).otherwise(
        F.struct(F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("dropped"))))
    if least_left:
        short = F.length(F.trim("cleaned.text")) < least_left * F.length(F.trim("text"))
        cleaned = cleaned.withColumn("cleaned", F.when(short, whole).otherwise(F.col("cleaned")))
    return cleaned.select(*[F.col("cleaned.text").alias(c) if c == text else F.col(f"page.`{c}`") for c in pages.columns if c != "lines_dropped"],
                          F.col("cleaned.dropped").alias("lines_dropped"))
