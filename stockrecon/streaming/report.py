"""Keep the discrepancy report current while counts and workbooks stream in.

Counts arrive through the count stream, book-stock and reviewed workbooks through the
landing file stream, all into one state folder.  After every micro-batch of either
stream the metadata backfill runs and a fresh report is written; the newest report is
the current one.  A line may leave the report when a later book row balances it or a
later correction hides it, and its figures change when its site total grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockrecon.config import DEFAULT_RULES, ReconcileRules
from stockrecon.plans import pipelines
from stockrecon.plans.pipelines import REPORT_TABLE, Sources
from stockrecon.plans.state import StateStore


def refresher(sources: Sources, rules: ReconcileRules = DEFAULT_RULES):
    """A callback for the streams: backfill metadata, then write a new report."""
    def refresh(store: StateStore) -> None:
        pipelines.backfill_product_meta(store, sources)
        pipelines.report(store, rules)
    return refresh


def current_report(store: StateStore) -> DataFrame:
    """The most recently written report."""
    return store.read_newest(REPORT_TABLE)
