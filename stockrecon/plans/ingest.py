"""The four ingest stages as pure functions of their inputs and the stored state.

Each returns what to append (new keys only), the rows it refused with a reason, and -
for workbook stages - the files to record in the ledger and the files it refused.
Passing empty stored tables gives the result of a first run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import BOOK_KIND, DEFAULT_RULES, REVIEW_KIND, ReconcileRules
from stockrecon.functions import load_timestamp
from stockrecon.operators import catalog, counts as cnt, sheets
from stockrecon.operators.state import ledger_entries
from stockrecon.schemas import BOOK_KEY, LINE_KEY, ORIGIN_COLUMNS


@dataclass
class IngestResult:
    new_rows: DataFrame
    rejected_rows: DataFrame
    ledger_rows: DataFrame | None = None
    rejected_files: DataFrame | None = None
    accepted_files: DataFrame | None = None
    checked_rows: DataFrame | None = None  # every input row of accepted files, valid or not


Keep = Callable[[str, DataFrame], DataFrame]
RowsOf = Callable[[DataFrame], DataFrame]


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


def unseen_workbooks(listing: DataFrame, ledger: DataFrame, kind: str) -> DataFrame:
    """Waiting workbooks of one kind that the ledger does not hold yet."""
    listed = sheets.landing_file_scan(listing).where(F.col("kind") == kind)
    return sheets.unseen_files(listed, ledger)


def new_keys(rows: DataFrame, stored: DataFrame | None, key: list[str]) -> DataFrame:
    """Rows whose key is not stored yet; with nothing stored, all of them."""
    return rows if stored is None else rows.join(stored.select(*key), key, "left_anti")


def book_stock_stage(listing: DataFrame, sheet_rows: RowsOf, ledger: DataFrame,
                     stored_book: DataFrame | None, rules: ReconcileRules = DEFAULT_RULES,
                     loaded_at=None, keep: Keep = _as_is) -> IngestResult:
    """New dated book-stock rows from unseen, valid workbooks (first row per key wins).

    Stored rows always win over new ones: new rows are first deduplicated by
    (file_name, row_number) and then anti-joined with the stored keys.  ``sheet_rows`` is
    asked for the rows of unseen files only, so files already loaded stay closed.  ``keep`` may
    write the per-file checks and the checked rows once (each feeds several outputs),
    so the sheet rows are scanned once for headers and once for data.
    """
    unseen = unseen_workbooks(listing, ledger, BOOK_KIND)
    cells = sheet_rows(unseen)
    checks = keep("book_file_checks", sheets.file_checks(unseen, cells, rules))
    accepted = sheets.accepted_files(checks, BOOK_KIND)
    rows = keep("book_rows", sheets.book_rows_checked(accepted, cells, rules))
    valid = rows.where(F.col("reason").isNull())
    new = new_keys(sheets.book_stock_first_wins(valid), stored_book, BOOK_KEY)
    return IngestResult(
        new_rows=new.select("sku", "stock_date", "qty", "depot", *ORIGIN_COLUMNS),
        rejected_rows=sheets.rejected_sheet_rows(rows, "book_stock"),
        ledger_rows=ledger_entries(accepted, BOOK_KIND, loaded_at),
        rejected_files=sheets.rejected_files(checks),
        accepted_files=accepted,
        checked_rows=rows.withColumn("flagged", F.lit(True)),
    )


def corrections_stage(listing: DataFrame, sheet_rows: RowsOf, ledger: DataFrame,
                      stored: DataFrame | None, rules: ReconcileRules = DEFAULT_RULES,
                      loaded_at=None, keep: Keep = _as_is) -> IngestResult:
    """New line keys flagged as resolved in unseen, valid reviewed workbooks."""
    unseen = unseen_workbooks(listing, ledger, REVIEW_KIND)
    cells = sheet_rows(unseen)
    checks = keep("review_file_checks", sheets.file_checks(unseen, cells, rules))
    accepted = sheets.accepted_files(checks, REVIEW_KIND)
    rows = keep("review_rows", sheets.review_rows_checked(accepted, cells, rules))
    new = new_keys(sheets.correction_keys(rows.where("flagged")), stored, LINE_KEY)
    return IngestResult(
        new_rows=new.select(*LINE_KEY, load_timestamp(loaded_at).alias("loaded_at"),
                            F.lit(None).cast("string").alias("note"), *ORIGIN_COLUMNS),
        rejected_rows=sheets.rejected_sheet_rows(rows, "corrections"),
        ledger_rows=ledger_entries(accepted, REVIEW_KIND, loaded_at),
        rejected_files=sheets.rejected_files(checks),
        accepted_files=accepted,
        checked_rows=rows,
    )


def counts_stage(raw: DataFrame, products: DataFrame, sites: DataFrame, users: DataFrame,
                 stored: DataFrame | None, keep: Keep = _as_is) -> IngestResult:
    """New count lines: resolved, validated, lowest id per line key, keys not yet stored.

    ``keep`` may write the resolved rows once; new lines and rejects then come from one extract.
    """
    flat = keep("count_rows", cnt.flatten_counts(raw, products, sites, users))
    winners = cnt.first_wins_dedup(cnt.conform_to_schema(flat))
    new = new_keys(winners, stored, LINE_KEY)
    return IngestResult(new_rows=new.select(*cnt.COUNT_COLUMNS),
                        rejected_rows=cnt.rejected_counts(flat), checked_rows=flat)


def meta_stage(counts: DataFrame, products: DataFrame, stored_meta: DataFrame,
               loaded_at=None) -> DataFrame:
    """Metadata rows to append for counted SKUs that have none."""
    return catalog.backfill_product_meta(counts, products, stored_meta, loaded_at)
