"""Landing-folder workbooks: listing rules, ledger check, header checks and row rules.

Workbooks arrive decoded as sheet rows ``(path, row_number, cells)`` with row 1 the
header (see ``stockrecon.sources.workbooks`` for decoding real files); a workbook that could
not be decoded has a single row 0 with the error.  Every step here
is a DataFrame transformation; the per-file header row is joined back to the data rows
by path, with the list of files sent to the rows so that the rows themselves stay in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import (BOOK_KIND, DEFAULT_RULES, FOLDER_KINDS, LOCK_FILE_PREFIX,
                               REVIEW_KIND, WORKBOOK_SUFFIX, ReconcileRules)
from stockrecon.functions import (cell_at, date_from_filename, distinct_headers,
                                  header_position, is_flag_set, whole_number)
from stockrecon.operators.joins import first_wins, null_reason
from stockrecon.schemas import BOOK_KEY, LINE_KEY


def _required(kind: str, rules: ReconcileRules) -> list[str]:
    if kind == BOOK_KIND:
        return list(rules.book_headers)
    return [rules.flag_column, *rules.review_headers]


def landing_file_scan(listing: DataFrame, folder_kinds: dict | None = None) -> DataFrame:
    """Workbooks waiting in the landing folders, non-recursively, with their kind.

    Keeps names ending exactly in '.xlsx' that are not office lock files ('~$...').
    """
    kinds = FOLDER_KINDS if folder_kinds is None else folder_kinds
    kind = None
    for folder, k in kinds.items():
        kind = (F.when(F.col("folder") == folder, F.lit(k)) if kind is None
                else kind.when(F.col("folder") == folder, F.lit(k)))
    return (listing.where(F.col("folder").isin(list(kinds)))
            .where(F.col("file_name").endswith(WORKBOOK_SUFFIX))
            .where(~F.col("file_name").startswith(LOCK_FILE_PREFIX))
            .select("path", kind.alias("kind"), "file_name"))


def unseen_files(listed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed workbooks whose (kind, file_name) the ledger does not hold yet."""
    return listed.join(ledger.select("kind", "file_name"), ["kind", "file_name"], "left_anti"
                       ).select("path", "kind", "file_name")


def sheet_headers(sheet_rows: DataFrame) -> DataFrame:
    """Per workbook path, its row-1 headers made distinct ('.1', '.2' on repeats).

    A decoded sheet holds one row per (path, row_number), so this is one row per file.
    """
    return (sheet_rows.where(F.col("row_number") == 1)
            .select("path", distinct_headers("cells").alias("headers")))


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows: every sheet row below the header."""
    return sheet_rows.where(F.col("row_number") > 1)


def require_columns(files: DataFrame, sheet_rows: DataFrame,
                    rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Per file (path, kind, file_name): required headers it lacks, sorted, and ok.

    A workbook with no rows lacks all of them.
    """
    book = F.array(*[F.lit(h) for h in sorted(_required(BOOK_KIND, rules))])
    review = F.array(*[F.lit(h) for h in sorted(_required(REVIEW_KIND, rules))])
    required = F.when(F.col("kind") == BOOK_KIND, book).otherwise(review)
    headers = F.coalesce(F.col("headers"), F.array().cast("array<string>"))
    return (files.join(sheet_headers(sheet_rows), "path", "left")
            .withColumn("missing", F.array_sort(F.array_except(required, headers)))
            .withColumn("ok", F.size("missing") == 0))


def file_checks(unseen: DataFrame, sheet_rows: DataFrame,
                rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Unseen files with their headers, name date, decoding error and a rejection reason (NULL = accepted).

    A book-stock file needs a real date in its name; every file needs its required
    headers.  Accepted files keep their ``headers`` column for the row step.
    """
    errors = sheet_rows.where(F.col("row_number") == 0).select("path", F.col("cells")[0].alias("error"))
    checked = require_columns(unseen, sheet_rows, rules).join(errors, "path", "left").withColumn(
        "file_date", date_from_filename("file_name"))
    no_date = (F.col("kind") == BOOK_KIND) & F.col("file_date").isNull()
    reason = F.concat_ws(
        "; ",
        F.when(no_date, F.lit("no valid dd-MM-yyyy date in file name")),
        F.when(F.col("error").isNotNull(), F.concat(F.lit("cannot decode: "), F.col("error")))
        .when(~F.col("ok"), F.concat(F.lit("missing columns: "), F.array_join("missing", ", "))),
    )
    return checked.withColumn("reason", F.nullif(reason, F.lit("")))


def workbook_faults(files: DataFrame, sheet_rows: DataFrame,
                    rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Files that an ingest refuses and the first thing wrong with each: path, fault, missing, detail.

    ``fault`` is 'unreadable' (``detail`` holds the decoder's error), 'no_date' or
    'missing_columns' (``missing`` lists them in binary order; a sheet without rows lacks all).
    """
    checks = file_checks(files, sheet_rows, rules)
    no_date = (F.col("kind") == BOOK_KIND) & F.col("file_date").isNull()
    fault = (F.when(F.col("error").isNotNull(), "unreadable")
             .when(no_date, "no_date").otherwise("missing_columns"))
    none = F.array().cast("array<string>")
    return checks.where(F.col("reason").isNotNull()).withColumn("fault", fault).select(
        "path", "fault", F.when(F.col("fault") == "missing_columns", F.col("missing")).otherwise(none).alias("missing"),
        F.col("reason").alias("detail"))


def rejected_files(checks: DataFrame) -> DataFrame:
    """Files the ingest refuses, with the reason; they get no ledger row."""
    return checks.where(F.col("reason").isNotNull()).select("path", "kind", "file_name", "reason")


def accepted_files(checks: DataFrame, kind: str) -> DataFrame:
    return checks.where(F.col("reason").isNull() & (F.col("kind") == kind))


def _pos(name: str) -> str:
    return "__pos_" + "".join(ch if ch.isalnum() else "_" for ch in name)


def with_positions(files: DataFrame, names) -> DataFrame:
    """Add, per file, the position of each header in ``names`` (see ``header_position``)."""
    return files.select("*", *[header_position("headers", n).alias(_pos(n)) for n in names])


def read_cells(rows: DataFrame, renames: dict) -> list:
    """Cell texts of ``rows`` (joined to their file's positions) under new names."""
    return [cell_at("cells", _pos(src)).alias(dst) for src, dst in renames.items()]


def map_headers(files: DataFrame, sheet_rows: DataFrame,
                rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Raw cell texts of book-stock data rows under their renamed headers.

    ``files`` needs path and a ``headers`` column; a header the file lacks gives NULL.
    Header positions are found once per file; each row is then read by position.
    """
    positioned = with_positions(files, rules.book_headers)
    rows = data_rows(sheet_rows).join(F.broadcast(positioned), "path", "inner")
    extra = [c for c in files.columns if c not in ("path", "headers")]
    return rows.select("path", "row_number", *read_cells(rows, rules.book_headers), *extra)


def with_headers(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Attach each file's distinct headers (NULL for a file with no rows)."""
    return files.join(sheet_headers(sheet_rows), "path", "left")


def stamp_snapshot_date(book_rows: DataFrame) -> DataFrame:
    """Every row gets the date in its file's own name; a 'data' column is never read."""
    return book_rows.withColumn("stock_date", date_from_filename("file_name"))


def drop_incomplete(book_rows: DataFrame, required=("sku", "qty", "depot")) -> DataFrame:
    """Rows whose required raw texts are all non-NULL; other columns play no part."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return book_rows.where(cond)


def _ref() -> F.Column:
    return F.concat(F.col("path"), F.lit("#"), F.col("row_number").cast("string"))


def book_rows_checked(accepted: DataFrame, sheet_rows: DataFrame,
                      rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Book-stock rows of accepted files, converted, with a reason when invalid.

    Columns: path, file_name, row_number, sku, stock_date, qty, depot, reason.
    """
    raw = map_headers(accepted.select("path", "headers", "file_name", "file_date"),
                      sheet_rows, rules)
    missing = null_reason(["sku", "qty", "depot"], prefix="blank ")
    qty = whole_number("qty")
    reason = F.coalesce(missing, F.when(qty.isNull(), F.lit("qty is not a whole number")))
    return raw.select("path", "file_name", "row_number", "sku",
                      F.col("file_date").alias("stock_date"), qty.alias("qty"), "depot",
                      reason.alias("reason"))


def book_stock_first_wins(valid_rows: DataFrame) -> DataFrame:
    """Per (sku, stock_date, depot), the row first by (file_name, row_number); of files with one name, by path."""
    return first_wins(valid_rows, BOOK_KEY, ["file_name", "path", "row_number"])


def duplicate_book_rows(valid_rows: DataFrame) -> DataFrame:
    """Valid rows that lose to an earlier row with the same key, with the kept quantity."""
    kept = book_stock_first_wins(valid_rows).select(
        *BOOK_KEY, F.col("path").alias("__kp"), F.col("row_number").alias("__kr"),
        F.col("qty").alias("kept_qty"))
    return (valid_rows.join(kept, BOOK_KEY, "inner")
            .where((F.col("path") != F.col("__kp")) | (F.col("row_number") != F.col("__kr")))
            .select("path", "row_number", "sku", "stock_date", "depot", "qty", "kept_qty"))


def _review_rows(files: DataFrame, sheet_rows: DataFrame, rules: ReconcileRules) -> DataFrame:
    """Data rows of reviewed workbooks with the positions of their headers, and ``flagged``."""
    names = [rules.flag_column, *rules.review_headers]
    positioned = with_positions(files.select("path", "headers", "file_name"), names)
    flagged = F.coalesce(is_flag_set(cell_at("cells", _pos(rules.flag_column))), F.lit(False))
    return data_rows(sheet_rows).join(F.broadcast(positioned), "path").withColumn("flagged", flagged)


def flagged_rows(files: DataFrame, sheet_rows: DataFrame,
                 rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Data rows of reviewed workbooks whose flag cell is set; tested before anything else.

    ``files`` needs path and ``headers``; a file without the flag header yields nothing.
    """
    return _review_rows(files, sheet_rows, rules).where("flagged").drop("flagged")


def review_rows_checked(accepted: DataFrame, sheet_rows: DataFrame,
                        rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """All rows of accepted reviewed files as line keys: ``flagged``, and a reason when a flagged one is invalid."""
    named = {dst: cell_at("cells", _pos(src)) for src, dst in rules.review_headers.items()}
    section_text = named.pop("section")
    cols = _review_rows(accepted, sheet_rows, rules).select(
        "path", "file_name", "row_number", "flagged", section_text.alias("__sez"), *[c.alias(n) for n, c in named.items()])
    section = whole_number("__sez")
    missing = null_reason(["sku", "location", "__sez", "site", "counted_by"], prefix="blank ")
    reason = F.coalesce(F.regexp_replace(missing, "__sez", "section"),
                        F.when(section.isNull(), F.lit("section is not a whole number")))
    return cols.select("path", "file_name", "row_number", *_line_key_columns(section), "flagged",
                       F.when(F.col("flagged"), reason).alias("reason"))


def correction_rows_checked(accepted: DataFrame, sheet_rows: DataFrame,
                            rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Flagged rows of accepted reviewed files as line keys, with a reason when invalid."""
    return review_rows_checked(accepted, sheet_rows, rules).where("flagged").drop("flagged")


def _line_key_columns(section):
    return [F.col("sku"), section.alias("section"), F.col("site"), F.col("location"),
            F.col("counted_by")]


def rejected_sheet_rows(checked: DataFrame, source: str) -> DataFrame:
    """Invalid rows of accepted files as (source, ref = path#row_number, reason)."""
    return checked.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), _ref().alias("ref"), "reason")


def correction_keys(checked: DataFrame) -> DataFrame:
    """Per line key, the first valid flagged row by (file_name, row_number)."""
    return first_wins(checked.where(F.col("reason").isNull()), LINE_KEY, ["file_name", "row_number"])


def row_outcomes(checked: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Give each row of accepted files one outcome: stored, repeated, rejected or unflagged.

    ``stored`` is the table after the load, with origins.  A valid row that is not in it has a
    key that an earlier row holds.
    """
    origin = [*key, "file_name", "row_number"]
    marked = checked.join(stored.select(*origin, F.lit(True).alias("in_table")), origin, "left")
    outcome = (F.when(~F.col("flagged"), "unflagged").when(F.col("reason").isNotNull(), "rejected")
               .when(F.col("in_table"), "stored").otherwise("repeated"))
    return marked.withColumn("outcome", outcome).drop("in_table")


def file_audit(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per accepted file: rows read, stored, rejected, repeated and not flagged; zeros without rows."""
    kinds = ["stored", "rejected", "repeated", "unflagged"]
    counted = outcomes.groupBy("file_name").agg(
        F.count("*").alias("rows_read"), *[F.count_if(F.col("outcome") == k).alias(f"rows_{k}") for k in kinds])
    return files.select("file_name").distinct().join(counted, "file_name", "left").fillna(0)
