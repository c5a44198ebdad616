"""Schemas and keys of the state tables and the report.

Parquet enforces no keys or NOT NULL rules; the ingest operators do (validation first,
then first-wins deduplication, then an anti join against the stored keys).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DateType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOOK_STOCK = _schema(("sku", S), ("stock_date", D), ("qty", L), ("depot", S))
BOOK_KEY = ["sku", "stock_date", "depot"]

COUNTS = _schema(
    ("sku", S), ("qty", L), ("location", S), ("section", L), ("site", S),
    ("counted_at", NTZ), ("modified_at", NTZ), ("note", S), ("counted_by", S),
)
LINE_KEY = ["sku", "section", "site", "location", "counted_by"]
COUNTS_REQUIRED = ["sku", "qty", "location", "section", "site", "counted_at",
                   "modified_at", "counted_by"]

# Every quantity a line has had; the counts table may hold the last ones (see apply_recounts).
COUNT_VERSIONS = T.StructType([*COUNTS.fields, *_schema(
    ("version", L), ("id", L), ("valid_from", NTZ), ("valid_to", NTZ)).fields])

LEDGER = _schema(("kind", S), ("file_name", S), ("loaded_at", TS))
LEDGER_KEY = ["kind", "file_name"]

PRODUCT_META = _schema(("sku", S), ("alt_code", S), ("description", S), ("loaded_at", TS))
META_KEY = ["sku"]

CORRECTIONS = _schema(
    ("sku", S), ("location", S), ("section", L), ("site", S), ("counted_by", S),
    ("loaded_at", TS), ("note", S),
)

REJECTED_ROWS = _schema(("source", S), ("ref", S), ("reason", S))
REJECTED_FILES = _schema(("path", S), ("kind", S), ("file_name", S), ("reason", S))

# Remote count rows as the handheld database holds them.
RAW_COUNTS = _schema(
    ("id", L), ("id_prod", L), ("id_sede", L), ("id_user", L), ("qta", L), ("luogo", S),
    ("sezione", L), ("data_creazione", NTZ), ("ultima_modifica", NTZ), ("note", S),
)

# Report columns, in order, and the workbook header of each.
REPORT_COLUMNS = [
    ("sku", "sku"), ("alt_code", "uf_cod"), ("description", "descrizione"),
    ("counted_qty", "qta_rilevata"), ("counted_total", "totale_qta_rilevata"),
    ("book_qty", "qta_ts"), ("discrepancy", "discrepanza"), ("site", "sede"),
    ("location", "luogo"), ("section", "sez"), ("depot", "deposito"),
    ("counted_at", "data_rilevazione"), ("stock_date", "data_ts"),
    ("note", "note_rilevazione"), ("counted_by", "operatore"),
]
REPORT = _schema(
    ("sku", S), ("alt_code", S), ("description", S), ("counted_qty", L), ("counted_total", L),
    ("book_qty", L), ("discrepancy", L), ("site", S), ("location", S), ("section", L),
    ("depot", S), ("counted_at", NTZ), ("stock_date", D), ("note", S), ("counted_by", S),
)

# The report of each day's run.
DAILY_REPORTS = T.StructType([*REPORT.fields, *_schema(("run_date", D)).fields])

# Per file and load: how many of its rows were stored, or why not.
LOAD_AUDIT = _schema(
    ("source", S), ("file_name", S), ("rows_read", L), ("rows_stored", L), ("rows_rejected", L),
    ("rows_repeated", L), ("rows_unflagged", L), ("loaded_at", TS),
)
WITHDRAWN_FILES = _schema(("kind", S), ("file_name", S), ("withdrawn_at", TS))

# The workbook row that each stored row came from; NULL for rows carried over from elsewhere.
ORIGIN = _schema(("file_name", S), ("row_number", L))
ORIGIN_COLUMNS = ORIGIN.fieldNames()

STATE_TABLES = {
    "book_stock": BOOK_STOCK,
    "counts": COUNTS,
    "count_versions": COUNT_VERSIONS,
    "import_ledger": LEDGER,
    "product_meta": PRODUCT_META,
    "corrections": CORRECTIONS,
    "rejected_rows": REJECTED_ROWS,
    "rejected_files": REJECTED_FILES,
    "load_audit": LOAD_AUDIT,
    "withdrawn_files": WITHDRAWN_FILES,
    "daily_reports": DAILY_REPORTS,
}
# Tables loaded from workbooks also store each row's origin.  Valid rows that an earlier row
# displaced are kept beside them, in "<table>_repeats".
STORED_TABLES = STATE_TABLES | {
    name: T.StructType([*STATE_TABLES[table].fields, *ORIGIN.fields])
    for table in ("book_stock", "corrections") for name in (table, f"{table}_repeats")
}
# Tables stored in a folder per value, so that one value can be read or rewritten alone.
PARTITIONS = {"book_stock": "stock_date", "daily_reports": "run_date"}
# Partitioned tables of which one load holds many values; a load of the others holds a single one.
MANY_VALUES = {"book_stock"}
