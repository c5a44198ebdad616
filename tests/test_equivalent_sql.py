"""Each read-only job against its DuckDB statement, on the shared input tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from stockrecon.plans import equivalent_sql as E
from stockrecon.plans import jobs
from tests.conftest import data_dir

PAIRS = [
    ("report", "DISCREPANCY_REPORT_SQL"), ("report_all_lines", "REPORT_PROJECTION_SQL"),
    ("counts_table", "INGEST_COUNTS_SQL"), ("first_count_per_line", "FIRST_WINS_DEDUP_SQL"),
    ("conformed_counts", "CONFORM_TO_SCHEMA_SQL"), ("resolved_counts", "FLATTEN_COUNTS_SQL"),
    ("book_stock_table", "INGEST_BOOK_STOCK_SQL"),
    ("corrections_table", "INGEST_CORRECTIONS_SQL"),
    ("metadata_backfill", "BACKFILL_PRODUCT_META_SQL"),
    ("counted_skus_without_meta", "MISSING_META_SKUS_SQL"), ("sku_site_totals", "SITE_TOTALS_SQL"),
    ("lines_with_site_totals", "ATTACH_SITE_TOTALS_SQL"),
    ("lines_with_meta", "ENRICH_WITH_META_SQL"), ("lines_with_book_rows", "MATCH_BOOK_STOCK_SQL"),
    ("line_discrepancies", "SIGNED_DISCREPANCY_SQL"),
    ("unbalanced_lines", "DISCREPANCY_FILTER_SQL"),
    ("lines_not_corrected", "EXCLUDE_CORRECTED_SQL"), ("report_for_review", "REVIEW_SHEET_SQL"),
    ("report_by_site", "DISCREPANCY_SUMMARY_BY_SITE_SQL"), ("report_by_day", "DISCREPANCY_BY_DAY_SQL"),
    ("largest_discrepancies", "TOP_DISCREPANT_SKUS_SQL"),
    ("unmatched_lines_explained", "UNMATCHED_COUNT_LINES_SQL"),
    ("book_rows_never_counted", "UNCOUNTED_BOOK_STOCK_SQL"),
    ("snapshot_coverage_by_day", "SNAPSHOT_COVERAGE_SQL"),
    ("progress_by_counter", "COUNTING_PROGRESS_SQL"), ("quantity_outliers", "QTY_OUTLIER_LINES_SQL"),
    ("recounts_ignored", "IGNORED_RECOUNTS_SQL"),
    ("skus_still_without_meta", "UNRESOLVED_META_SKUS_SQL"),
    ("catalog_hits_for_missing", "LOOKUP_BY_EITHER_CODE_SQL"),
    ("losing_book_rows", "DUPLICATE_BOOK_ROWS_SQL"),
    ("flagged_review_rows", "FLAGGED_CORRECTIONS_SQL"), ("book_sheet_cells", "MAP_HEADERS_SQL"),
    ("workbooks_not_loaded", "UNSEEN_FILES_SQL"), ("waiting_workbooks", "LANDING_FILE_SCAN_SQL"),
    ("ledger_vs_folders", "LEDGER_RECONCILIATION_SQL"), ("product_sku", "CANONICAL_SKU_SQL"),
    ("file_dates", "DATE_FROM_FILENAME_SQL"), ("file_names", "FILE_BASENAME_SQL"),
    ("count_times_to_seconds", "TIMESTAMP_TO_SECONDS_SQL"), ("count_days", "CALENDAR_DAY_SQL"),
    ("site_depots", "SITE_TO_DEPOT_SQL"), ("description_previews", "TRUNCATE_DESCRIPTION_SQL"),
    ("count_source_rows", "SOURCE_ROW_COUNT_SQL"), ("counts_in_ranges", "CHUNKED_EXTRACT_SQL"),
    ("orphan_counts", "ORPHAN_COUNT_ROWS_SQL"),
    ("shared_product_codes", "AMBIGUOUS_PRODUCT_CODES_SQL"),
    ("outdated_meta", "STALE_PRODUCT_META_SQL"), ("meta_after_insert", "INSERT_IF_ABSENT_SQL"),
    ("workbook_header_check", "REQUIRE_COLUMNS_SQL"),
    ("book_sheet_dates", "STAMP_SNAPSHOT_DATE_SQL"), ("complete_book_rows", "DROP_INCOMPLETE_SQL"),
    ("code_lineages", "SKU_CODE_LINEAGE_SQL"), ("review_column_widths", "COLUMN_WIDTHS_SQL"),
    ("suspicious_count_times", "COUNT_TIME_ANOMALIES_SQL"),
    ("report_with_listed_depots", "SITE_DEPOT_OVERRIDES_SQL"),
    ("stock_by_depot", "CONSOLIDATED_STOCK_SQL"),
    ("periods_of_book_stock", "BOOK_STOCK_PERIODS_SQL"),
    ("shelves_counted_twice", "DOUBLE_COUNTED_SHELVES_SQL"),
    ("values_spelled_differently", "SPELLING_VARIANTS_SQL"),
    ("counts_matching_other_days", "TIMING_DIFFERENCES_SQL"),
    ("bookings_to_settle", "STOCK_ADJUSTMENTS_SQL"),
    ("articles_probably_swapped", "SWAPPED_ARTICLES_SQL"),
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def assert_same(spark, con, folder, job, sql_name):
    got = getattr(jobs, job)(spark, folder).toArrow()
    con.register("spark_out", got)
    con.sql(f"CREATE OR REPLACE TEMP TABLE sql_out AS {getattr(E, sql_name)}")
    cols = [r[0] for r in con.sql("DESCRIBE sql_out").fetchall()]
    assert got.column_names == cols
    sel = ", ".join(f'"{c}"' for c in cols)
    only_spark = con.sql(f"SELECT count(*) FROM (SELECT {sel} FROM spark_out "
                         f"EXCEPT ALL SELECT {sel} FROM sql_out)").fetchall()[0][0]
    only_sql = con.sql(f"SELECT count(*) FROM (SELECT {sel} FROM sql_out "
                       f"EXCEPT ALL SELECT {sel} FROM spark_out)").fetchall()[0][0]
    assert (only_spark, only_sql) == (0, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    failures = []
    for job, sql_name in PAIRS:
        try:
            assert_same(spark, con, folder, job, sql_name)
        except AssertionError as e:
            failures.append(f"{job}: {e}")
    assert not failures, failures
