"""Read the job's input tables from a folder of Parquet files.

The remote database tables (count rows, catalog, sites, users) and the landing-folder
inputs (file listing, decoded sheet rows, stored ledger and metadata) are read lazily;
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "inventory_counts", "product_catalog", "count_sites", "count_users",
    "landing_files", "sheet_rows", "loaded_files", "known_meta",
)


@dataclass
class Inputs:
    """Lazily read input tables stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str
    _read: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """The table, read once per ``Inputs`` (listing and footer reads happen once)."""
        if name not in self._read:
            self._read[name] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self._read[name]

    @property
    def raw_counts(self) -> DataFrame:
        return self.table("inventory_counts")

    @property
    def products(self) -> DataFrame:
        return self.table("product_catalog")

    @property
    def sites(self) -> DataFrame:
        return self.table("count_sites")

    @property
    def users(self) -> DataFrame:
        return self.table("count_users")

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @property
    def ledger(self) -> DataFrame:
        return self.table("loaded_files")

    @property
    def known_meta(self) -> DataFrame:
        return self.table("known_meta")
