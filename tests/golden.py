"""A small hand-made set of input tables with a hand-derived expected report.

All names, codes and quantities are made up for the tests.  Two days: D1 = 2024-11-04
and D2 = 2024-11-05.  Each count row's purpose is noted beside it.
"""

from __future__ import annotations

import datetime as dt
import os

D1, D2 = dt.date(2024, 11, 4), dt.date(2024, 11, 5)


def at(day, h, m=0, s=0):
    return dt.datetime(day.year, day.month, day.day, h, m, s)


PRODUCTS = [  # id, cod, old_cod, uf_cod, descrizione
    (1, "A", None, "UA", "Alpha"), (2, "B", None, "UB", "Bravo"),
    (3, "C", None, "UC", "Charlie"), (4, "D", None, "UD", "Delta"),
    (5, "E", None, "UE", None), (6, "F", None, "UF", "Foxtrot"),
    (7, "G", None, "UG", "Golf"), (8, "H", None, "UH", "Hotel"),
]
SITES = [(1, "Rende"), (2, "North"), (3, "South"), (4, "rende")]
USERS = [(1, "u1"), (2, "u2")]

# id, product, site, user, qty, location, section, counted_at
COUNTS = [
    (1, 1, 1, 1, 4, "L1", 1, at(D1, 9)),        # A balances together with 2
    (2, 1, 1, 1, 6, "L2", 1, at(D1, 10)),
    (3, 2, 1, 1, 3, "L1", 1, at(D1, 23, 59, 59)),  # B shortage, last second of the day
    (4, 2, 1, 2, 4, "L1", 1, at(D1, 9)),        # B corrected, still in the total
    (5, 3, 2, 1, 8, "L1", 1, at(D1, 9)),        # C surplus against FE
    (6, 3, 3, 1, 5, "L1", 1, at(D1, 9)),        # C balances against the same FE row
    (7, 4, 1, 1, 2, "L1", 1, at(D2, 0)),        # D: no snapshot that day
    (8, 5, 1, 1, 9, "L1", 1, at(D1, 9)),        # E: book agrees, but no metadata
    (9, 6, 1, 1, 2, "L1", 1, at(D1, 9)),        # F: total spans both days
    (10, 6, 1, 1, 3, "L2", 1, at(D2, 9)),       # F balances on D2
    (11, 1, 1, 1, 99, "L1", 1, at(D2, 9)),      # recount of 1, ignored
    (12, 7, 1, 1, None, "L1", 1, at(D1, 9)),    # G rejected, claims no key
    (13, 7, 1, 1, 1, "L1", 1, at(D1, 9)),       # G: book quantity is zero
    (14, 8, 4, 1, 7, "L1", 1, at(D1, 9)),       # H at lower-case site, so depot FE
]

BOOK_HEADER = ["Codice articolo", "Descrizione", "Giac.att", "Giac.att", "Dep"]
BOOK_FILES = {
    "stock 04-11-2024.xlsx": [
        ("A", "10", "00"), ("A", "77", "00"), ("B", "10", "00"), ("D", "2", "00"),
        ("E", "9", "00"), ("F", "2", "00"), ("G", "0", "00"), ("H", "7", "00"),
        ("Z", "50", "00"), ("C", "5", "FE"),
    ],
    "stock 05-11-2024.xlsx": [("F", "5", "00")],
}
REVIEW_HEADER = ["Corretto", "sku", "uf_cod", "descrizione", "qta_rilevata",
                 "totale_qta_rilevata", "qta_ts", "discrepanza", "sede", "luogo", "sez",
                 "deposito", "data_rilevazione", "data_ts", "note_rilevazione", "operatore"]
REVIEW_ROWS = [  # flag, sku, site, user (location L1, section 1)
    ("1", "B", "Rende", "u2"), (None, "C", "North", "u1"), ("1", "D", "Rende", "u2"),
]

# sku, site, counted_qty, counted_total, book_qty, discrepancy, depot
EXPECTED = {
    ("B", "Rende", 3, 7, 10, 3, "00"),
    ("C", "North", 8, 8, 5, -3, "FE"),
    ("D", "Rende", 2, 2, None, None, None),
    ("E", "Rende", 9, 9, None, None, None),
    ("F", "Rende", 2, 5, 2, -3, "00"),
    ("G", "Rende", 1, 1, 0, -1, "00"),
    ("H", "rende", 7, 7, None, None, None),
}


def write_inputs(spark, folder: str, extra_landing=(), extra_sheet_rows=()) -> str:
    """Write the golden input tables as Parquet files under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    raw = [(i, p, s, u, q, loc, sec, ts, ts, None) for i, p, s, u, q, loc, sec, ts in COUNTS]
    tables = {
        "inventory_counts": (raw, "id bigint, id_prod bigint, id_sede bigint, id_user bigint, "
                                  "qta bigint, luogo string, sezione bigint, "
                                  "data_creazione timestamp_ntz, ultima_modifica timestamp_ntz, "
                                  "note string"),
        "product_catalog": (PRODUCTS, "id bigint, cod string, old_cod string, uf_cod string, "
                                      "descrizione string"),
        "count_sites": (SITES, "id bigint, nome string"),
        "count_users": (USERS, "id bigint, username string"),
        "known_meta": ([(c, u, d, dt.datetime(2024, 1, 1)) for _, c, _, u, d in PRODUCTS
                        if c != "E"],
                       "sku string, alt_code string, description string, loaded_at timestamp"),
        "loaded_files": ([], "kind string, file_name string, loaded_at timestamp"),
    }
    landing, sheet = [], []
    mtime = dt.datetime(2024, 11, 6)
    for name, rows in BOOK_FILES.items():
        path = f"/landing/db_files/{name}"
        landing.append((path, "db_files", name, mtime, 100))
        sheet.append((path, 1, BOOK_HEADER))
        for n, (sku, qty, dep) in enumerate(rows, start=2):
            sheet.append((path, n, [sku, "desc", "0", qty, dep]))
    rpath = "/landing/corrected_files/review 06-11-2024.xlsx"
    landing.append((rpath, "corrected_files", "review 06-11-2024.xlsx", mtime, 100))
    sheet.append((rpath, 1, REVIEW_HEADER))
    for n, (flag, sku, site, user) in enumerate(REVIEW_ROWS, start=2):
        sheet.append((rpath, n, [flag, sku, None, None, "1", "1", None, None, site, "L1", "1",
                                 None, None, None, None, user]))
    landing.extend(extra_landing)
    sheet.extend(extra_sheet_rows)
    tables["landing_files"] = (landing, "path string, folder string, file_name string, "
                                        "modified_at timestamp, size_bytes bigint")
    tables["sheet_rows"] = (sheet, "path string, row_number bigint, cells array<string>")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
