"""The state one run produces from empty tables.

Used by the read-only jobs: the counts, book-stock, corrections and metadata tables a
run would store, derived from the inputs.  The stored ledger and metadata inputs are
honoured (files already in the ledger are skipped, stored metadata is kept and only
backfilled).

With ``materialize=True`` the counts table is written once to a fresh folder under the
session's checkpoint directory and read back, as a real run stores it: the deduplicated
counts feed the report lines, the site totals and the metadata backfill, and without the
written table each of those would repeat the resolve-validate-dedup shuffle over all
count rows.  The written table also cuts lineage and gives adaptive execution exact
sizes.  Jobs that use the counts once leave it out, which keeps column pruning down to the
scan.  The other state tables are read once by the report and stay lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockrecon.config import DEFAULT_RULES, ReconcileRules, new_work_dir
from stockrecon.operators import catalog, counts as cnt, reconcile
from stockrecon.plans import ingest
from stockrecon.schemas import ORIGIN_COLUMNS
from stockrecon.sources.tables import Inputs


class FirstRun:
    """Derived state tables and report for one input folder."""

    def __init__(self, spark: SparkSession, folder: str,
                 rules: ReconcileRules = DEFAULT_RULES, loaded_at=None,
                 materialize: bool = False):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.rules = rules
        self.loaded_at = loaded_at
        self.work = new_work_dir(spark, "first-run") if materialize else None

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once under this run's folder and read it back (as-is without one)."""
        return self._keep(name, df)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self.work is None:
            return df
        path = f"{self.work}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def flat_counts(self) -> DataFrame:
        i = self.inputs
        return cnt.flatten_counts(i.raw_counts, i.products, i.sites, i.users)

    @cached_property
    def conformed(self) -> DataFrame:
        return cnt.conform_to_schema(self.flat_counts)

    @cached_property
    def counts_stage(self) -> ingest.IngestResult:
        i = self.inputs
        return ingest.counts_stage(i.raw_counts, i.products, i.sites, i.users, None)

    @cached_property
    def counts(self) -> DataFrame:
        return self._keep("counts", self.counts_stage.new_rows)

    @cached_property
    def book_stage(self) -> ingest.IngestResult:
        i = self.inputs
        return ingest.book_stock_stage(i.landing, lambda files: i.sheet_rows, i.ledger, None, self.rules,
                                       self.loaded_at)

    @cached_property
    def book_stock(self) -> DataFrame:
        return self.book_stage.new_rows.drop(*ORIGIN_COLUMNS)

    @cached_property
    def corrections_stage(self) -> ingest.IngestResult:
        i = self.inputs
        return ingest.corrections_stage(i.landing, lambda files: i.sheet_rows, i.ledger, None, self.rules,
                                        self.loaded_at)

    @cached_property
    def corrections(self) -> DataFrame:
        return self.corrections_stage.new_rows.drop(*ORIGIN_COLUMNS)

    @cached_property
    def meta_added(self) -> DataFrame:
        return ingest.meta_stage(self.counts, self.inputs.products, self.inputs.known_meta,
                                 self.loaded_at)

    @cached_property
    def meta(self) -> DataFrame:
        return catalog.product_meta(self.inputs.known_meta, self.meta_added)

    @cached_property
    def report(self) -> DataFrame:
        """The discrepancy report; lazy, so a summary computes only the columns it needs."""
        return reconcile.discrepancy_report(
            self.counts, self.meta, self.book_stock, self.corrections, self.rules)

    @cached_property
    def lines(self) -> DataFrame:
        """Every count line with total, metadata and book row, before any filter."""
        return reconcile.reconciled_lines(self.counts, self.meta, self.book_stock, self.rules)
