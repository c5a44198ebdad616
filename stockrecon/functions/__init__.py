"""Column expressions used across the jobs; all are built-in Spark expressions."""

from stockrecon.functions.columns import (
    calendar_day,
    canonical_sku,
    cell,
    cell_at,
    date_from_filename,
    depot_of_site,
    distinct_headers,
    file_basename,
    header_position,
    is_flag_set,
    load_timestamp,
    signed_discrepancy,
    timestamp_to_seconds,
    truncate_description,
    whole_number,
)

__all__ = [
    "calendar_day", "canonical_sku", "cell", "cell_at", "date_from_filename", "depot_of_site",
    "distinct_headers", "file_basename", "header_position", "is_flag_set", "load_timestamp",
    "signed_discrepancy", "timestamp_to_seconds", "truncate_description", "whole_number",
]
