"""Insert-if-absent into keyed, append-only tables, and the import ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.functions import load_timestamp
from stockrecon.operators.joins import first_wins


def insert_if_absent(incoming: DataFrame, stored: DataFrame, key: list[str],
                     order: list[Column | str], required: list[str] | None = None
                     ) -> DataFrame:
    """Rows of ``incoming`` to append: valid, first per key by ``order``, key not stored.

    Validation runs before deduplication, so an invalid row claims no key; stored rows
    are never rewritten, so re-inserting the same rows appends nothing.
    """
    valid = incoming
    for c in required or []:
        valid = valid.where(F.col(c).isNotNull())
    return first_wins(valid, key, order).join(stored.select(*key), key, "left_anti")


def ledger_entries(files: DataFrame, kind: str, loaded_at=None) -> DataFrame:
    """Ledger rows (kind, file_name, loaded_at) for accepted files of one kind."""
    return files.select(F.lit(kind).alias("kind"), "file_name",
                        load_timestamp(loaded_at).alias("loaded_at")).distinct()


def loaded_file_names(ledger: DataFrame, kind: str) -> DataFrame:
    """File names already loaded for one kind."""
    return ledger.where(F.col("kind") == kind).select("file_name").distinct()
