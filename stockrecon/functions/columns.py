"""Scalar column expressions.

Each function returns a ``Column`` made only of built-in Spark expressions, so it runs
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockrecon.config import DEFAULT_DEPOT, PREVIEW_CHARS, SITE_DEPOTS

_DATE_IN_NAME = r"[0-9]{2}-[0-9]{2}-[0-9]{4}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_sku(code="cod", old_code="old_cod") -> Column:
    """The product's SKU: its current code, or its old code when the current one is NULL.

    An empty current code is a value and is kept.
    """
    return F.coalesce(_col(code), _col(old_code))


def file_basename(path="path") -> Column:
    """Text after the last '/', so a date in a folder name is never read."""
    return F.substring_index(_col(path), "/", -1)


def date_from_filename(name="file_name") -> Column:
    """Date of the leftmost ``dd-MM-yyyy`` in a file name.

    NULL when there is none, or when that first match is no real calendar date; a later
    match is never tried.
    """
    found = F.regexp_extract(_col(name), _DATE_IN_NAME, 0)
    return F.try_to_date(F.nullif(found, F.lit("")), "dd-MM-yyyy")


def timestamp_to_seconds(ts) -> Column:
    """Drop the fraction of a second from a wall-clock timestamp (truncating, no zone)."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def calendar_day(ts) -> Column:
    """The date part of a wall-clock timestamp."""
    return _col(ts).cast("date")


def depot_of_site(site="site", site_depots: dict | None = None,
                  default_depot: str = DEFAULT_DEPOT) -> Column:
    """Depot a site is compared with: exact, case-sensitive lookup with a default.

    A NULL site maps to the default depot as well.
    """
    mapping = SITE_DEPOTS if site_depots is None else site_depots
    expr = None
    for name, depot in mapping.items():
        expr = (F.when(_col(site) == F.lit(name), F.lit(depot)) if expr is None
                else expr.when(_col(site) == F.lit(name), F.lit(depot)))
    return F.lit(default_depot) if expr is None else expr.otherwise(F.lit(default_depot))


def signed_discrepancy(book_qty="book_qty", counted_total="counted_total") -> Column:
    """Book quantity minus counted total; positive is a shortage, NULL without a book row."""
    return _col(book_qty) - _col(counted_total)


def truncate_description(text="description", limit: int = PREVIEW_CHARS) -> Column:
    """Text over ``limit`` characters becomes its first ``limit`` characters plus '...'."""
    c = _col(text)
    return F.when(F.char_length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit("..."))
                  ).otherwise(c)


def load_timestamp(at=None) -> Column:
    """Load time stamped on appended state rows; pass a fixed instant to pin it."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def whole_number(text) -> Column:
    """Parse cell text as a 64-bit whole number: '12' and '12.0' give 12.

    Anything else ('2.5', 'n.d.', blank, out of range) gives NULL.
    """
    c = _col(text).cast("string")
    return F.when(c.rlike(r"^\s*[+-]?\d+(\.0*)?\s*$"), F.regexp_replace(c, r"\.0*\s*$", "").try_cast("bigint"))


def is_flag_set(text) -> Column:
    """A reviewer flag is set when the cell is 'TRUE' or reads as a number equal to 1."""
    c = _col(text)
    return F.coalesce((c == F.lit("TRUE")) | c.cast("string").rlike(r"^\s*\+?0*1(\.0*)?\s*$"), F.lit(False))


def distinct_headers(headers) -> Column:
    """Make header names distinct: the k-th repeat of a name gets '.k' appended.

    ``['A', 'B', 'A', 'A']`` becomes ``['A', 'B', 'A.1', 'A.2']``, so a second 'Giac.att'
    reads 'Giac.att.1'.
    """
    h = _col(headers)
    return F.transform(
        h,
        lambda name, i: F.when(
            i == 0, name
        ).otherwise(
            F.when(
                F.size(F.filter(F.slice(h, 1, i), lambda x: x == name)) == 0, name
            ).otherwise(
                F.concat(name, F.lit("."),
                         F.size(F.filter(F.slice(h, 1, i), lambda x: x == name)).cast("string"))
            )
        ),
    )


def header_position(headers, name: str) -> Column:
    """1-based position of header ``name`` (exact match), 0 when absent, NULL without headers.

    Computed once per file and joined to its rows, so rows are read by position instead
    of searching the header list row by row.
    """
    return F.array_position(_col(headers), F.lit(name)).cast("int")


def cell_at(cells, position) -> Column:
    """Cell text at a 1-based position; NULL when the position is 0 or past the row's end."""
    pos = _col(position)
    return F.when(pos > 0, F.try_element_at(_col(cells), pos))


def cell(cells, headers, name: str) -> Column:
    """Raw text of the cell under header ``name``; NULL if absent, blank or missing."""
    pos = F.array_position(_col(headers), F.lit(name))
    return F.when(pos > 0, F.try_element_at(_col(cells), pos.cast("int")))
