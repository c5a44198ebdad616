"""Stock reconciliation on Spark.

Compares what staff physically counted with what the book-stock system says was on hand
that day, and reports every count line whose site total disagrees with the books or has
no book figure.  Inputs are dated book-stock workbooks, count rows from the handheld
database, a product catalog and reviewed report workbooks; state lives in keyed,
append-only Parquet tables.

Subpackages:

* ``functions`` - column expressions (SKU choice, dates from file names, depot mapping...).
* ``sources``   - input tables, file listings, workbook decoding, JDBC extracts.
* ``operators`` - DataFrame-to-DataFrame steps: validation, first-wins dedup, joins, reports.
* ``plans``     - the ingest and reconcile pipelines and their stored state.
* ``streaming`` - Structured Streaming forms of the ingests and the report.
"""

__version__ = "0.1.0"
