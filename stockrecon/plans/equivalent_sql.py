"""DuckDB SQL that states what the read-only jobs in ``jobs.py`` return.

Written independently of the DataFrame code, over the input tables registered as views
under their own names; the tests run both and compare the rows.  ``FIRST_RUN`` derives
the state tables a first run stores (counts, book_stock, corrections, product meta) and
the reconciled lines; each constant below adds one final SELECT.
"""

FIRST_RUN = r"""
WITH
flat AS (
  SELECT c.id, coalesce(p.cod, p.old_cod) AS sku, c.qta AS qty, c.luogo AS location,
         c.sezione AS section, s.nome AS site, c.data_creazione AS counted_at_raw,
         c.ultima_modifica AS modified_at_raw, c.note, u.username AS counted_by
  FROM inventory_counts c
  LEFT JOIN product_catalog p ON p.id = c.id_prod
  LEFT JOIN count_sites s ON s.id = c.id_sede
  LEFT JOIN count_users u ON u.id = c.id_user),
conformed AS (
  SELECT id, sku, qty, location, section, site,
         date_trunc('second', counted_at_raw)::TIMESTAMP AS counted_at,
         date_trunc('second', modified_at_raw)::TIMESTAMP AS modified_at, note, counted_by
  FROM flat
  WHERE sku IS NOT NULL AND qty IS NOT NULL AND location IS NOT NULL AND section IS NOT NULL
    AND site IS NOT NULL AND counted_at_raw IS NOT NULL AND modified_at_raw IS NOT NULL
    AND counted_by IS NOT NULL),
first_counts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, section, site, location, counted_by
                                 ORDER BY id) AS rn
    FROM conformed) WHERE rn = 1),
counts AS (SELECT * EXCLUDE (id) FROM first_counts),
listed AS (
  SELECT path, CASE folder WHEN 'db_files' THEN 'ts_by_date' ELSE 'corrected' END AS kind,
         file_name
  FROM landing_files
  WHERE folder IN ('db_files', 'corrected_files') AND suffix(file_name, '.xlsx')
    AND NOT starts_with(file_name, '~$')),
unseen AS (
  SELECT * FROM listed l
  WHERE NOT EXISTS (SELECT 1 FROM loaded_files f
                    WHERE f.kind = l.kind AND f.file_name = l.file_name)),
hdr AS (
  SELECT DISTINCT path,
    list_transform(cells, lambda x, i:
      CASE WHEN len(list_filter(cells[1:i - 1], lambda y: y = x)) = 0 THEN x
           ELSE x || '.' || len(list_filter(cells[1:i - 1], lambda y: y = x)) END) AS headers
  FROM sheet_rows WHERE row_number = 1),
files AS (
  SELECT u.*, h.headers,
         CAST(try_strptime(nullif(regexp_extract(u.file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}'), ''),
                           '%d-%m-%Y') AS DATE) AS file_date
  FROM unseen u LEFT JOIN hdr h USING (path)),
book_files AS (
  SELECT * FROM files
  WHERE kind = 'ts_by_date' AND file_date IS NOT NULL
    AND coalesce(list_contains(headers, 'Codice articolo') AND list_contains(headers, 'Giac.att.1')
                 AND list_contains(headers, 'Dep'), false)),
data AS (SELECT DISTINCT path, row_number, cells FROM sheet_rows WHERE row_number > 1),
book_raw AS (
  SELECT d.path, f.file_name, d.row_number, f.file_date AS stock_date,
         d.cells[list_position(f.headers, 'Codice articolo')] AS sku,
         d.cells[list_position(f.headers, 'Giac.att.1')] AS qty_text,
         d.cells[list_position(f.headers, 'Dep')] AS depot
  FROM data d JOIN book_files f USING (path)),
book_valid AS (
  SELECT path, file_name, row_number, sku, stock_date,
         CAST(try_cast(qty_text AS DECIMAL(38, 8)) AS BIGINT) AS qty, depot
  FROM book_raw
  WHERE sku IS NOT NULL AND depot IS NOT NULL AND qty_text IS NOT NULL
    AND try_cast(qty_text AS DECIMAL(38, 8)) = floor(try_cast(qty_text AS DECIMAL(38, 8)))),
book_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku, stock_date, depot
                               ORDER BY file_name, row_number) AS rn
  FROM book_valid),
book_stock AS (SELECT sku, stock_date, qty, depot FROM book_ranked WHERE rn = 1),
review_files AS (
  SELECT * FROM files
  WHERE kind = 'corrected'
    AND coalesce(list_contains(headers, 'Corretto') AND list_contains(headers, 'sku')
                 AND list_contains(headers, 'luogo') AND list_contains(headers, 'sez')
                 AND list_contains(headers, 'sede') AND list_contains(headers, 'operatore'),
                 false)),
review_rows AS (
  SELECT d.path, d.row_number,
         d.cells[list_position(f.headers, 'Corretto')] AS flag,
         d.cells[list_position(f.headers, 'sku')] AS sku,
         d.cells[list_position(f.headers, 'luogo')] AS location,
         d.cells[list_position(f.headers, 'sez')] AS sez_text,
         d.cells[list_position(f.headers, 'sede')] AS site,
         d.cells[list_position(f.headers, 'operatore')] AS counted_by
  FROM data d JOIN review_files f USING (path)),
flagged AS (
  SELECT * FROM review_rows
  WHERE coalesce(flag = 'TRUE' OR try_cast(flag AS DOUBLE) = 1, false)),
corrections AS (
  SELECT DISTINCT sku, CAST(try_cast(sez_text AS DECIMAL(38, 8)) AS BIGINT) AS section,
         site, location, counted_by
  FROM flagged
  WHERE sku IS NOT NULL AND location IS NOT NULL AND site IS NOT NULL
    AND counted_by IS NOT NULL
    AND try_cast(sez_text AS DECIMAL(38, 8)) = floor(try_cast(sez_text AS DECIMAL(38, 8)))),
missing AS (
  SELECT DISTINCT sku FROM counts WHERE sku NOT IN (SELECT sku FROM known_meta)),
candidates AS (
  SELECT p.id, coalesce(p.cod, p.old_cod) AS sku, p.uf_cod AS alt_code,
         p.descrizione AS description
  FROM product_catalog p
  WHERE (p.cod IN (SELECT sku FROM missing) OR p.old_cod IN (SELECT sku FROM missing))),
added AS (
  SELECT sku, alt_code, description FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY id) AS rn FROM candidates
    WHERE description IS NOT NULL AND sku NOT IN (SELECT sku FROM known_meta))
  WHERE rn = 1),
meta AS (
  SELECT sku, alt_code, description FROM known_meta
  UNION ALL SELECT sku, alt_code, description FROM added),
totals AS (
  SELECT sku, site, CAST(sum(qty) AS BIGINT) AS counted_total FROM counts GROUP BY sku, site),
lines AS (
  SELECT c.*, t.counted_total, m.sku AS meta_sku, m.alt_code, m.description,
         b.qty AS book_qty, b.depot, b.stock_date
  FROM counts c
  JOIN totals t ON t.sku = c.sku AND t.site = c.site
  LEFT JOIN meta m ON m.sku = c.sku
  LEFT JOIN book_stock b
    ON b.sku = m.sku AND b.stock_date = CAST(c.counted_at AS DATE)
   AND b.depot = CASE WHEN c.site = 'Rende' THEN '00' ELSE 'FE' END),
report_all AS (
  SELECT sku, alt_code, description, qty AS counted_qty, counted_total, book_qty,
         book_qty - counted_total AS discrepancy, site, location, section, depot,
         counted_at, stock_date, note, counted_by
  FROM lines),
report AS (
  SELECT r.* FROM report_all r
  WHERE (r.book_qty IS NULL OR r.book_qty <> r.counted_total)
    AND NOT EXISTS (SELECT 1 FROM corrections k
                    WHERE k.sku = r.sku AND k.section = r.section AND k.site = r.site
                      AND k.location = r.location AND k.counted_by = r.counted_by))
"""

LINE_KEY = "sku, section, site, location, counted_by"


def _q(select: str) -> str:
    return FIRST_RUN + select


DISCREPANCY_REPORT_SQL = _q("SELECT * FROM report")
REPORT_PROJECTION_SQL = _q("SELECT * FROM report_all")
INGEST_COUNTS_SQL = _q("SELECT * FROM counts")
FIRST_WINS_DEDUP_SQL = _q("SELECT * FROM first_counts")
CONFORM_TO_SCHEMA_SQL = _q("SELECT * FROM conformed")
FLATTEN_COUNTS_SQL = _q(
    "SELECT id, sku, qty, location, section, site, counted_at_raw AS counted_at, "
    "modified_at_raw AS modified_at, note, counted_by FROM flat")
INGEST_BOOK_STOCK_SQL = _q("SELECT * FROM book_stock")
INGEST_CORRECTIONS_SQL = _q("SELECT * FROM corrections")
BACKFILL_PRODUCT_META_SQL = _q("SELECT * FROM added")
MISSING_META_SKUS_SQL = _q("SELECT * FROM missing")
SITE_TOTALS_SQL = _q("SELECT sku, site, counted_total AS total FROM totals")
ATTACH_SITE_TOTALS_SQL = _q(f"SELECT {LINE_KEY}, qty, counted_total FROM lines")
ENRICH_WITH_META_SQL = _q(f"SELECT {LINE_KEY}, meta_sku, alt_code, description FROM lines")
MATCH_BOOK_STOCK_SQL = _q(
    f"SELECT {LINE_KEY}, counted_at, book_qty, depot, stock_date FROM lines")
SIGNED_DISCREPANCY_SQL = _q(f"SELECT {LINE_KEY}, book_qty - counted_total AS discrepancy "
                            "FROM lines")
DISCREPANCY_FILTER_SQL = _q(
    f"SELECT {LINE_KEY}, counted_total, book_qty FROM lines "
    "WHERE book_qty IS NULL OR book_qty <> counted_total")
EXCLUDE_CORRECTED_SQL = _q(
    "SELECT c.* FROM counts c WHERE NOT EXISTS (SELECT 1 FROM corrections k "
    "WHERE k.sku = c.sku AND k.section = c.section AND k.site = c.site "
    "AND k.location = c.location AND k.counted_by = c.counted_by)")
REVIEW_SHEET_SQL = _q("SELECT '' AS Corretto, * FROM report")
DISCREPANCY_SUMMARY_BY_SITE_SQL = _q("""
SELECT site, count(*) AS lines, count(*) FILTER (WHERE discrepancy > 0) AS shortage_lines,
       count(*) FILTER (WHERE discrepancy < 0) AS surplus_lines,
       count(*) FILTER (WHERE book_qty IS NULL) AS unmatched_lines,
       count(DISTINCT sku) AS skus
FROM report GROUP BY site""")
DISCREPANCY_BY_DAY_SQL = _q("""
SELECT CAST(counted_at AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE discrepancy > 0) AS shortage_lines,
       count(*) FILTER (WHERE discrepancy < 0) AS surplus_lines,
       count(*) FILTER (WHERE book_qty IS NULL) AS unmatched_lines,
       count(DISTINCT sku) AS skus
FROM report GROUP BY 1""")
TOP_DISCREPANT_SKUS_SQL = _q("""
SELECT site, rank, sku, abs_discrepancy FROM (
  SELECT site, sku, abs_discrepancy,
         CAST(row_number() OVER (PARTITION BY site ORDER BY abs_discrepancy DESC, sku)
              AS INTEGER) AS rank
  FROM (SELECT site, sku, max(abs(discrepancy)) AS abs_discrepancy FROM report
        WHERE discrepancy IS NOT NULL GROUP BY site, sku))
WHERE rank <= 10""")
UNMATCHED_COUNT_LINES_SQL = _q("""
SELECT r.sku, r.section, r.site, r.location, r.counted_by, r.counted_at,
  CASE WHEN NOT EXISTS (SELECT 1 FROM meta m WHERE m.sku = r.sku) THEN 'no_meta'
       WHEN NOT EXISTS (SELECT 1 FROM book_stock b
                        WHERE b.stock_date = CAST(r.counted_at AS DATE)
                          AND b.depot = CASE WHEN r.site = 'Rende' THEN '00' ELSE 'FE' END)
            THEN 'no_snapshot'
       ELSE 'not_on_books' END AS cause
FROM report r WHERE r.book_qty IS NULL""")
UNCOUNTED_BOOK_STOCK_SQL = _q("""
SELECT b.sku, b.stock_date, b.depot, b.qty FROM book_stock b
WHERE NOT EXISTS (SELECT 1 FROM lines l
                  WHERE l.meta_sku = b.sku AND CAST(l.counted_at AS DATE) = b.stock_date
                    AND CASE WHEN l.site = 'Rende' THEN '00' ELSE 'FE' END = b.depot)""")
SNAPSHOT_COVERAGE_SQL = _q("""
SELECT coalesce(b.day, c.day) AS day, coalesce(b.depot, c.depot) AS depot,
       coalesce(b.n, 0) AS book_rows, coalesce(c.n, 0) AS count_lines
FROM (SELECT stock_date AS day, depot, count(*) AS n FROM book_stock GROUP BY 1, 2) b
FULL JOIN (SELECT CAST(counted_at AS DATE) AS day,
                  CASE WHEN site = 'Rende' THEN '00' ELSE 'FE' END AS depot, count(*) AS n
           FROM counts GROUP BY 1, 2) c
  ON b.day = c.day AND b.depot = c.depot""")
COUNTING_PROGRESS_SQL = _q("""
SELECT site, CAST(counted_at AS DATE) AS day, counted_by, count(*) AS lines,
       CAST(sum(qty) AS BIGINT) AS qty, count(DISTINCT sku) AS skus
FROM counts GROUP BY 1, 2, 3""")
QTY_OUTLIER_LINES_SQL = _q("""
SELECT * FROM (
  SELECT c.sku, c.section, c.site, c.location, c.counted_by, c.qty, m.sku_median,
         CASE WHEN c.qty < 0 THEN 'negative'
              WHEN c.qty >= 100 AND c.qty > 10 * m.sku_median THEN 'high' END AS kind
  FROM counts c
  JOIN (SELECT sku, CAST(quantile_cont(qty, 0.5) AS DOUBLE) AS sku_median
        FROM counts GROUP BY sku) m ON m.sku = c.sku)
WHERE kind IS NOT NULL""")
IGNORED_RECOUNTS_SQL = _q("""
SELECT c.id, c.sku, c.site, c.qty, c.counted_at, k.id AS kept_id, k.qty AS kept_qty
FROM conformed c JOIN first_counts k
  ON k.sku = c.sku AND k.section = c.section AND k.site = c.site
 AND k.location = c.location AND k.counted_by = c.counted_by
WHERE c.id <> k.id""")
UNRESOLVED_META_SKUS_SQL = _q("""
SELECT s.sku,
  CASE WHEN EXISTS (SELECT 1 FROM product_catalog p WHERE p.old_cod = s.sku
                    AND p.cod IS NOT NULL AND p.cod <> s.sku) THEN 'recoded'
       ELSE 'no_description' END AS cause
FROM (SELECT DISTINCT sku FROM counts WHERE sku NOT IN (SELECT sku FROM meta)) s""")
LOOKUP_BY_EITHER_CODE_SQL = _q("""
SELECT id, coalesce(cod, old_cod) AS sku, uf_cod AS alt_code, descrizione AS description
FROM product_catalog
WHERE cod IN (SELECT sku FROM missing) OR old_cod IN (SELECT sku FROM missing)""")
DUPLICATE_BOOK_ROWS_SQL = _q("""
SELECT v.path, v.row_number, v.sku, v.stock_date, v.depot, v.qty, k.qty AS kept_qty
FROM book_ranked v JOIN book_ranked k
  ON k.sku = v.sku AND k.stock_date = v.stock_date AND k.depot = v.depot AND k.rn = 1
WHERE v.rn > 1""")
FLAGGED_CORRECTIONS_SQL = _q("""
SELECT d.path, d.row_number FROM data d
JOIN listed l USING (path) JOIN hdr h USING (path)
WHERE l.kind = 'corrected' AND list_contains(h.headers, 'Corretto')
  AND coalesce(d.cells[list_position(h.headers, 'Corretto')] = 'TRUE'
       OR try_cast(d.cells[list_position(h.headers, 'Corretto')] AS DOUBLE) = 1, false)""")
MAP_HEADERS_SQL = _q("""
SELECT d.path, d.row_number,
       d.cells[list_position(h.headers, 'Codice articolo')] AS sku,
       d.cells[list_position(h.headers, 'Giac.att.1')] AS qty,
       d.cells[list_position(h.headers, 'Dep')] AS depot
FROM data d JOIN listed l USING (path) LEFT JOIN hdr h USING (path)
WHERE l.kind = 'ts_by_date'""")
UNSEEN_FILES_SQL = _q("SELECT path, kind, file_name FROM unseen")
LANDING_FILE_SCAN_SQL = _q("SELECT * FROM listed")
LEDGER_RECONCILIATION_SQL = _q("""
SELECT coalesce(f.kind, l.kind) AS kind, coalesce(f.file_name, l.file_name) AS file_name,
  CASE WHEN f.kind IS NOT NULL AND l.kind IS NOT NULL THEN 'loaded_present'
       WHEN f.kind IS NOT NULL THEN 'loaded_missing' ELSE 'pending' END AS status
FROM (SELECT DISTINCT kind, file_name FROM loaded_files) f
FULL JOIN (SELECT DISTINCT kind, file_name FROM listed) l
  ON f.kind = l.kind AND f.file_name = l.file_name""")

# Single-table functions need none of the derived tables.
CANONICAL_SKU_SQL = "SELECT id, coalesce(cod, old_cod) AS sku FROM product_catalog"
DATE_FROM_FILENAME_SQL = """
SELECT path, CAST(try_strptime(nullif(regexp_extract(file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}'),
                                      ''), '%d-%m-%Y') AS DATE) AS file_date
FROM landing_files"""
FILE_BASENAME_SQL = "SELECT path, regexp_extract(path, '[^/]*$') AS name FROM landing_files"
TIMESTAMP_TO_SECONDS_SQL = """
SELECT id, date_trunc('second', data_creazione)::TIMESTAMP AS counted_at,
       date_trunc('second', ultima_modifica)::TIMESTAMP AS modified_at
FROM inventory_counts"""
CALENDAR_DAY_SQL = "SELECT id, CAST(data_creazione AS DATE) AS day FROM inventory_counts"
SITE_TO_DEPOT_SQL = """
SELECT id, nome AS site, CASE WHEN nome = 'Rende' THEN '00' ELSE 'FE' END AS depot
FROM count_sites"""
TRUNCATE_DESCRIPTION_SQL = """
SELECT id, CASE WHEN length(descrizione) > 50 THEN substring(descrizione, 1, 50) || '...'
                ELSE descrizione END AS preview
FROM product_catalog"""
SOURCE_ROW_COUNT_SQL = "SELECT count(*) AS n FROM inventory_counts"
CHUNKED_EXTRACT_SQL = "SELECT * FROM inventory_counts"
ORPHAN_COUNT_ROWS_SQL = """
SELECT c.id, p.id IS NULL AS unknown_product, s.id IS NULL AS unknown_site,
       u.id IS NULL AS unknown_user
FROM inventory_counts c
LEFT JOIN product_catalog p ON p.id = c.id_prod
LEFT JOIN count_sites s ON s.id = c.id_sede
LEFT JOIN count_users u ON u.id = c.id_user
WHERE p.id IS NULL OR s.id IS NULL OR u.id IS NULL"""
AMBIGUOUS_PRODUCT_CODES_SQL = """
SELECT code, count(DISTINCT id) AS n_products, list_sort(list(DISTINCT id)) AS product_ids
FROM (SELECT id, cod AS code FROM product_catalog WHERE cod IS NOT NULL
      UNION SELECT id, old_cod FROM product_catalog WHERE old_cod IS NOT NULL)
GROUP BY code HAVING count(DISTINCT id) > 1"""
STALE_PRODUCT_META_SQL = """
SELECT k.sku, k.description AS stored_description, c.description AS catalog_description
FROM known_meta k JOIN (
  SELECT sku, description FROM (
    SELECT coalesce(cod, old_cod) AS sku, descrizione AS description,
           row_number() OVER (PARTITION BY coalesce(cod, old_cod) ORDER BY id) AS rn
    FROM product_catalog WHERE descrizione IS NOT NULL AND coalesce(cod, old_cod) IS NOT NULL)
  WHERE rn = 1) c ON c.sku = k.sku
WHERE k.description IS DISTINCT FROM c.description"""
INSERT_IF_ABSENT_SQL = """
SELECT sku, alt_code, description FROM known_meta
UNION ALL
SELECT sku, alt_code, description FROM (
  SELECT coalesce(cod, old_cod) AS sku, uf_cod AS alt_code, descrizione AS description,
         row_number() OVER (PARTITION BY coalesce(cod, old_cod) ORDER BY id) AS rn
  FROM product_catalog
  WHERE coalesce(cod, old_cod) IS NOT NULL AND descrizione IS NOT NULL
    AND coalesce(cod, old_cod) NOT IN (SELECT sku FROM known_meta))
WHERE rn = 1"""
REQUIRE_COLUMNS_SQL = _q("""
SELECT l.path, l.kind,
  list_sort(list_filter(
    CASE WHEN l.kind = 'ts_by_date' THEN ['Codice articolo', 'Dep', 'Giac.att.1']
         ELSE ['Corretto', 'luogo', 'operatore', 'sede', 'sez', 'sku'] END,
    lambda r: NOT coalesce(list_contains(h.headers, r), false))) AS missing,
  len(list_filter(
    CASE WHEN l.kind = 'ts_by_date' THEN ['Codice articolo', 'Dep', 'Giac.att.1']
         ELSE ['Corretto', 'luogo', 'operatore', 'sede', 'sez', 'sku'] END,
    lambda r: NOT coalesce(list_contains(h.headers, r), false))) = 0 AS ok
FROM listed l LEFT JOIN hdr h USING (path)""")
STAMP_SNAPSHOT_DATE_SQL = _q("""
SELECT d.path, d.row_number,
       CAST(try_strptime(nullif(regexp_extract(l.file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}'), ''),
                         '%d-%m-%Y') AS DATE) AS stock_date
FROM data d JOIN listed l USING (path) WHERE l.kind = 'ts_by_date'""")
DROP_INCOMPLETE_SQL = _q("""
SELECT d.path, d.row_number,
       d.cells[list_position(h.headers, 'Codice articolo')] AS sku,
       d.cells[list_position(h.headers, 'Giac.att.1')] AS qty,
       d.cells[list_position(h.headers, 'Dep')] AS depot
FROM data d JOIN listed l USING (path) JOIN hdr h USING (path)
WHERE l.kind = 'ts_by_date'
  AND try_strptime(nullif(regexp_extract(l.file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}'), ''),
                   '%d-%m-%Y') IS NOT NULL
  AND list_contains(h.headers, 'Codice articolo') AND list_contains(h.headers, 'Giac.att.1')
  AND list_contains(h.headers, 'Dep')
  AND d.cells[list_position(h.headers, 'Codice articolo')] IS NOT NULL
  AND d.cells[list_position(h.headers, 'Giac.att.1')] IS NOT NULL
  AND d.cells[list_position(h.headers, 'Dep')] IS NOT NULL""")

# A full run against the given ledger and stored metadata reports what a first run does.
RECONCILE_RUN_SQL = DISCREPANCY_REPORT_SQL
# A reset starts with no ledger and no stored metadata.
FULL_REFRESH_SQL = (FIRST_RUN
                    .replace("FROM loaded_files f", "FROM (SELECT * FROM loaded_files WHERE false) f")
                    .replace("FROM known_meta", "FROM (SELECT * FROM known_meta WHERE false)")
                    + "SELECT * FROM report")

SKU_CODE_LINEAGE_SQL = """
WITH RECURSIVE
links AS (
  SELECT cod AS a, old_cod AS b FROM product_catalog
  WHERE cod IS NOT NULL AND old_cod IS NOT NULL AND cod <> old_cod
  UNION SELECT old_cod, cod FROM product_catalog
  WHERE cod IS NOT NULL AND old_cod IS NOT NULL AND cod <> old_cod),
codes AS (
  SELECT cod AS code FROM product_catalog WHERE cod IS NOT NULL
  UNION SELECT old_cod FROM product_catalog WHERE old_cod IS NOT NULL),
reach(code, other) AS (
  SELECT code, code FROM codes
  UNION SELECT r.code, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT code, min(other) AS lineage, count(DISTINCT other) AS group_size
FROM reach GROUP BY code"""

# Review workbook column widths: 2 + max(header length, longest value as text).
COLUMN_WIDTHS_SQL = _q("""
SELECT CAST(0 AS INTEGER) AS position, 'Corretto' AS header, CAST(greatest(coalesce(max(length('')), 0), 8) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(1 AS INTEGER) AS position, 'sku' AS header, CAST(greatest(coalesce(max(length(sku)), 0), 3) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'uf_cod' AS header, CAST(greatest(coalesce(max(length(alt_code)), 0), 6) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'descrizione' AS header, CAST(greatest(coalesce(max(length(description)), 0), 11) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'qta_rilevata' AS header, CAST(greatest(coalesce(max(length(CAST(counted_qty AS VARCHAR))), 0), 12) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'totale_qta_rilevata' AS header, CAST(greatest(coalesce(max(length(CAST(counted_total AS VARCHAR))), 0), 19) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'qta_ts' AS header, CAST(greatest(coalesce(max(length(CAST(book_qty AS VARCHAR))), 0), 6) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'discrepanza' AS header, CAST(greatest(coalesce(max(length(CAST(discrepancy AS VARCHAR))), 0), 11) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'sede' AS header, CAST(greatest(coalesce(max(length(site)), 0), 4) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'luogo' AS header, CAST(greatest(coalesce(max(length(location)), 0), 5) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'sez' AS header, CAST(greatest(coalesce(max(length(CAST(section AS VARCHAR))), 0), 3) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'deposito' AS header, CAST(greatest(coalesce(max(length(depot)), 0), 8) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'data_rilevazione' AS header, CAST(greatest(coalesce(max(length(strftime(counted_at, '%Y-%m-%d %H:%M:%S'))), 0), 16) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'data_ts' AS header, CAST(greatest(coalesce(max(length(strftime(stock_date, '%Y-%m-%d'))), 0), 7) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'note_rilevazione' AS header, CAST(greatest(coalesce(max(length(note)), 0), 16) + 2 AS INTEGER) AS width FROM report
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'operatore' AS header, CAST(greatest(coalesce(max(length(counted_by)), 0), 9) + 2 AS INTEGER) AS width FROM report""")

COUNT_TIME_ANOMALIES_SQL = """
WITH days AS (SELECT *, CAST(data_creazione AS DATE) - DATE '1970-01-01' AS day
              FROM inventory_counts),
usual AS (SELECT id_sede, quantile_cont(day, 0.5) AS day FROM days GROUP BY id_sede)
SELECT id, 'edited_before_counted' AS kind, data_creazione AS counted_at,
       ultima_modifica AS modified_at
FROM days WHERE ultima_modifica < data_creazione
UNION ALL
SELECT d.id, CASE WHEN d.day < u.day THEN 'dated_far_back' ELSE 'dated_far_ahead' END,
       d.data_creazione, d.ultima_modifica
FROM days d JOIN usual u ON u.id_sede IS NOT DISTINCT FROM d.id_sede
WHERE abs(d.day - u.day) > 180"""

SITE_DEPOT_OVERRIDES_SQL = _q("""
SELECT c.sku, m.alt_code, m.description, c.qty AS counted_qty, t.counted_total, b.qty AS book_qty,
       b.qty - t.counted_total AS discrepancy, c.site, c.location, c.section, b.depot, c.counted_at,
       b.stock_date, c.note, c.counted_by
FROM counts c
JOIN totals t ON t.sku = c.sku AND t.site = c.site
LEFT JOIN meta m ON m.sku = c.sku
LEFT JOIN site_depots d ON d.site = c.site
LEFT JOIN (SELECT sku, stock_date, depot, qty FROM depot_stock
           UNION ALL
           SELECT sku, stock_date, depot, qty FROM book_stock s
           WHERE NOT EXISTS (SELECT 1 FROM depot_stock o WHERE o.sku = s.sku
                             AND o.stock_date = s.stock_date AND o.depot = s.depot)) b
  ON b.sku = m.sku AND b.stock_date = CAST(c.counted_at AS DATE)
 AND b.depot = coalesce(d.depot, CASE WHEN c.site = 'Rende' THEN '00' ELSE 'FE' END)
WHERE (b.qty IS NULL OR b.qty <> t.counted_total)
  AND NOT EXISTS (SELECT 1 FROM corrections k
                  WHERE k.sku = c.sku AND k.section = c.section AND k.site = c.site
                    AND k.location = c.location AND k.counted_by = c.counted_by)""")
CONSOLIDATED_STOCK_SQL = _q("""
SELECT sku, depot, (SELECT max(stock_date) FROM book_stock) AS stock_date,
       (SELECT any_value(m.description) FROM meta m WHERE m.sku = f.sku) AS description,
       CAST(sum(counted) AS BIGINT) AS counted_qty, CAST(sum(booked) AS BIGINT) AS book_qty,
       CAST(sum(booked) - sum(counted) AS BIGINT) AS discrepancy
FROM (SELECT sku, CASE WHEN site = 'Rende' THEN '00' ELSE 'FE' END AS depot, qty AS counted, NULL AS booked
      FROM counts WHERE CAST(counted_at AS DATE) <= (SELECT max(stock_date) FROM book_stock)
      UNION ALL
      SELECT sku, depot, NULL, qty FROM book_stock
      WHERE stock_date = (SELECT max(stock_date) FROM book_stock)) f
GROUP BY sku, depot""")
BOOK_STOCK_PERIODS_SQL = _q("""
, days AS (SELECT depot, stock_date, lag(stock_date) OVER (PARTITION BY depot ORDER BY stock_date) AS before
           FROM (SELECT DISTINCT depot, stock_date FROM book_stock)),
starts AS (
  SELECT b.*, sum(CASE WHEN p.sku IS NULL THEN 1 ELSE 0 END)
                OVER (PARTITION BY b.sku, b.depot ORDER BY b.stock_date) AS period
  FROM book_stock b JOIN days d ON d.depot = b.depot AND d.stock_date = b.stock_date
  LEFT JOIN book_stock p ON p.sku = b.sku AND p.depot = b.depot AND p.stock_date = d.before AND p.qty = b.qty)
SELECT sku, depot, min(stock_date) AS valid_from, max(stock_date) AS valid_to, any_value(qty) AS qty,
       count(*) AS snapshots
FROM starts GROUP BY sku, depot, period""")
DOUBLE_COUNTED_SHELVES_SQL = _q("""
SELECT sku, site, location, section, count(DISTINCT counted_by) AS counters,
       CAST(sum(qty) AS BIGINT) AS total_qty, max(qty) AS largest_qty,
       CAST(sum(qty) - max(qty) AS BIGINT) AS excess_qty, min(counted_at) AS first_counted_at,
       max(counted_at) AS last_counted_at
FROM counts GROUP BY sku, site, location, section HAVING count(DISTINCT counted_by) >= 2""")
SPELLING_VARIANTS_SQL = _q("""
, spelled AS (
  SELECT 'sku' AS field, sku AS value, 1 AS c, 0 AS b FROM counts
  UNION ALL SELECT 'site', site, 1, 0 FROM counts
  UNION ALL SELECT 'location', location, 1, 0 FROM counts
  UNION ALL SELECT 'counted_by', counted_by, 1, 0 FROM counts
  UNION ALL SELECT 'sku', sku, 0, 1 FROM book_stock
  UNION ALL SELECT 'depot', depot, 0, 1 FROM book_stock),
forms AS (SELECT field, value, lower(trim(value, ' ')) AS folded, CAST(sum(c) AS BIGINT) AS count_rows,
                 CAST(sum(b) AS BIGINT) AS book_rows FROM spelled GROUP BY field, value)
SELECT f.* FROM forms f
WHERE EXISTS (SELECT 1 FROM forms o WHERE o.field = f.field AND o.folded = f.folded AND o.value <> f.value)""")
TIMING_DIFFERENCES_SQL = _q("""
, reported AS (SELECT DISTINCT sku, site, CAST(counted_at AS DATE) AS day, counted_total, book_qty,
                      count(*) OVER (PARTITION BY sku, site, CAST(counted_at AS DATE)) AS lines FROM report)
SELECT r.sku, r.site, r.day, r.counted_total, r.book_qty, b.stock_date AS matching_day,
       CAST(b.stock_date - r.day AS INTEGER) AS days_off, r.lines
FROM reported r JOIN book_stock b ON b.sku = r.sku AND b.qty = r.counted_total AND b.stock_date <> r.day
     AND b.depot = CASE WHEN r.site = 'Rende' THEN '00' ELSE 'FE' END
QUALIFY row_number() OVER (PARTITION BY r.sku, r.site, r.day ORDER BY abs(b.stock_date - r.day), b.stock_date) = 1""")
STOCK_ADJUSTMENTS_SQL = _q("""
, counted AS (SELECT sku, CASE WHEN site = 'Rende' THEN '00' ELSE 'FE' END AS depot,
                     max(CAST(counted_at AS DATE)) AS count_day, CAST(sum(qty) AS BIGINT) AS counted_qty
              FROM counts GROUP BY ALL),
latest AS (SELECT sku, depot, qty FROM book_stock
           QUALIFY row_number() OVER (PARTITION BY sku, depot ORDER BY stock_date DESC) = 1)
SELECT c.sku, c.depot, c.count_day, c.counted_qty, b.stock_date AS book_day, b.qty AS book_then, l.qty AS book_now,
       c.counted_qty - b.qty AS adjustment, l.qty + c.counted_qty - b.qty AS expected_qty
FROM counted c ASOF LEFT JOIN book_stock b ON b.sku = c.sku AND b.depot = c.depot AND c.count_day >= b.stock_date
LEFT JOIN latest l ON l.sku = c.sku AND l.depot = c.depot
WHERE c.counted_qty IS DISTINCT FROM b.qty""")
SWAPPED_ARTICLES_SQL = _q("""
, items AS (SELECT DISTINCT sku, site, stock_date, discrepancy,
                   list_distinct(list_filter(string_split(lower(description), ' '), lambda w: w <> '')) AS words
            FROM report WHERE discrepancy <> 0 AND description IS NOT NULL),
pairs AS (SELECT s.site, s.stock_date, s.sku AS short_sku, p.sku AS surplus_sku, s.discrepancy AS qty,
                 len(list_intersect(s.words, p.words)) AS common, len(s.words) + len(p.words) AS total
          FROM items s JOIN items p ON s.site = p.site AND s.stock_date = p.stock_date AND s.discrepancy = -p.discrepancy
          WHERE s.discrepancy > 0)
SELECT site, stock_date, short_sku, surplus_sku, qty, common / (total - common) AS similarity
FROM pairs WHERE total > 0 AND common / (total - common) >= 0.5""")
COUNT_VERSIONS_SQL = _q(f"""
, edits AS (SELECT *, lag(qty) OVER (PARTITION BY {LINE_KEY} ORDER BY modified_at, id) AS before FROM conformed)
SELECT {LINE_KEY}, row_number() OVER w AS version, id, qty, modified_at AS valid_from, lead(modified_at) OVER w AS valid_to
FROM edits WHERE before IS DISTINCT FROM qty WINDOW w AS (PARTITION BY {LINE_KEY} ORDER BY modified_at, id)""")

# The report after the changes to the catalog were applied to the state that a first run stores.
RECODED_REPORT_SQL = _q("""
SELECT r.* FROM (
  WITH latest AS (
    SELECT id, cod, old_cod, uf_cod, descrizione FROM catalog_changes c
    WHERE change_id = (SELECT max(change_id) FROM catalog_changes d WHERE d.id = c.id)),
  catalog AS (
    SELECT * FROM latest
    UNION ALL
    SELECT id, cod, old_cod, uf_cod, descrizione FROM product_catalog WHERE id NOT IN (SELECT id FROM latest)),
  stored AS (
    SELECT sku FROM book_stock UNION SELECT sku FROM corrections UNION SELECT sku FROM meta),
  by_code AS (
    SELECT coalesce(cod, old_cod) AS code, min(id) AS id FROM product_catalog GROUP BY 1),
  by_old_code AS (SELECT old_cod AS code, min(id) AS id FROM product_catalog GROUP BY 1),
  renamed AS (
    SELECT s.sku AS was, coalesce(c.cod, c.old_cod, s.sku) AS sku
    FROM stored s LEFT JOIN by_code a ON a.code = s.sku LEFT JOIN by_old_code b ON b.code = s.sku
    LEFT JOIN catalog c ON c.id = coalesce(a.id, b.id)),
  books AS (
    SELECT n.sku, b.stock_date, b.depot, CAST(sum(b.qty) AS BIGINT) AS qty
    FROM book_stock b JOIN renamed n ON n.was = b.sku GROUP BY ALL),
  resolved AS (
    SELECT DISTINCT n.sku, k.section, k.site, k.location, k.counted_by
    FROM corrections k JOIN renamed n ON n.was = k.sku),
  kept_meta AS (
    SELECT n.sku, m.alt_code, m.description FROM meta m JOIN renamed n ON n.was = m.sku
    QUALIFY row_number() OVER (PARTITION BY n.sku ORDER BY n.was <> n.sku, n.was) = 1),
  recounted AS (
    SELECT c.* REPLACE (coalesce(p.cod, p.old_cod) AS sku)
    FROM (SELECT r.id_prod, f.* FROM inventory_counts r JOIN flat f USING (id)) c
    LEFT JOIN catalog p ON p.id = c.id_prod),
  new_counts AS (
    SELECT sku, qty, location, section, site, date_trunc('second', counted_at_raw)::TIMESTAMP AS counted_at,
           note, counted_by
    FROM recounted
    WHERE sku IS NOT NULL AND qty IS NOT NULL AND location IS NOT NULL AND section IS NOT NULL
      AND site IS NOT NULL AND counted_at_raw IS NOT NULL AND modified_at_raw IS NOT NULL
      AND counted_by IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, section, site, location, counted_by ORDER BY id) = 1),
  without_meta AS (SELECT sku FROM new_counts EXCEPT SELECT sku FROM kept_meta),
  new_meta AS (
    SELECT coalesce(cod, old_cod) AS sku, uf_cod AS alt_code, descrizione AS description FROM catalog
    WHERE (cod IN (FROM without_meta) OR old_cod IN (FROM without_meta)) AND descrizione IS NOT NULL
      AND coalesce(cod, old_cod) NOT IN (SELECT sku FROM kept_meta)
    QUALIFY row_number() OVER (PARTITION BY coalesce(cod, old_cod) ORDER BY id) = 1),
  all_meta AS (FROM kept_meta UNION ALL FROM new_meta)
  SELECT c.sku, m.alt_code, m.description, c.qty AS counted_qty, t.total AS counted_total, b.qty AS book_qty,
         b.qty - t.total AS discrepancy, c.site, c.location, c.section, b.depot, c.counted_at, b.stock_date,
         c.note, c.counted_by
  FROM new_counts c
  JOIN (SELECT sku, site, CAST(sum(qty) AS BIGINT) AS total FROM new_counts GROUP BY ALL) t USING (sku, site)
  LEFT JOIN all_meta m ON m.sku = c.sku
  LEFT JOIN books b ON b.sku = m.sku AND b.stock_date = CAST(c.counted_at AS DATE)
       AND b.depot = CASE WHEN c.site = 'Rende' THEN '00' ELSE 'FE' END
  WHERE b.qty IS DISTINCT FROM t.total
    AND (c.sku, c.section, c.site, c.location, c.counted_by) NOT IN (
        SELECT (sku, section, site, location, counted_by) FROM resolved)) r""")
