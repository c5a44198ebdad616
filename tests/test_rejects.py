"""Every considered input row is either accepted or quarantined with a reason."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockrecon.config import BOOK_KIND
from stockrecon.operators import sheets
from stockrecon.plans import jobs
from stockrecon.sources.tables import Inputs
from tests.conftest import data_dir


def test_valid_plus_rejected_equals_considered(spark):
    folder = data_dir("odd")
    i = Inputs(spark, folder)
    rejected = jobs.refused_rows(spark, folder)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert rejected.groupBy("source", "ref").count().where("count > 1").count() == 0
    by_source = {r.source: r["count"] for r in rejected.groupBy("source").count().collect()}

    assert jobs.conformed_counts(spark, folder).count() + by_source.get("counts", 0) == \
        i.raw_counts.count()

    listed = sheets.landing_file_scan(i.landing).where(F.col("kind") == BOOK_KIND)
    checks = sheets.file_checks(sheets.unseen_files(listed, i.ledger), i.sheet_rows)
    accepted = sheets.accepted_files(checks, BOOK_KIND)
    rows = sheets.book_rows_checked(accepted, i.sheet_rows)
    considered = sheets.data_rows(i.sheet_rows).join(accepted.select("path"), "path").count()
    valid = rows.where(F.col("reason").isNull()).count()
    assert valid + by_source.get("book_stock", 0) == considered
