"""Plan shape of the report: equi joins, no Python, pruned scans, hot groups split."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockrecon.operators import catalog, reconcile
from stockrecon.plans import jobs, pipelines
from stockrecon.plans.pipelines import Sources
from stockrecon.plans.state import StateStore
from stockrecon.schemas import BOOK_STOCK, CORRECTIONS, COUNTS, PRODUCT_META
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def stored(spark, tmp_folder):
    store = StateStore(spark, os.path.join(tmp_folder, "state"))
    pipelines.reconcile_run(store, Sources.from_folder(spark, data_dir("sf0.001")))
    return store


def test_report_and_backfill_are_jvm_only_and_equi_joined(spark, stored):
    state = [stored.read(t) for t in ("counts", "product_meta", "book_stock", "corrections")]
    plans = [_plan(reconcile.discrepancy_report(*state)),
             _plan(catalog.backfill_product_meta(
                 state[0], Sources.from_folder(spark, data_dir("sf0.001")).products(), state[1]))]
    assert plans[0].count("Join") >= 4
    for plan in plans:
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                    "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert bad not in plan, bad


def test_descriptions_do_not_travel_with_the_lines(spark, tmp_folder):
    """With broadcasts off, lines are shuffled for corrections, books and what is known of their SKU."""
    state = {"counts": COUNTS, "product_meta": PRODUCT_META, "book_stock": BOOK_STOCK, "corrections": CORRECTIONS}
    for name, schema in state.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(tmp_folder, name))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = reconcile.discrepancy_report(*[spark.read.parquet(os.path.join(tmp_folder, name)) for name in state])
        plan = report._jdf.queryExecution().optimizedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan if "Join" in line]
    assert "__group" in joins[0] and sum("__group" in line for line in joins) == 1  # the join by SKU is the last


def test_totals_never_read_the_notes(spark):
    scans = [line for line in _plan(jobs.sku_site_totals(spark, data_dir("sf0.001"))).split("\n")
             if "inventory_counts" in line]
    assert scans and all("note" not in line.split("ReadSchema")[-1] for line in scans)


def test_joins_split_a_hot_sku(spark, tmp_folder):
    """A third of all lines on one SKU at one site, with broadcasts off."""
    path = os.path.join(tmp_folder, "counts")
    hot = F.col("id") % 3 == 0
    (spark.range(0, 300_000, 1, 8).select(
        F.when(hot, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5000)).alias("sku"),
        (F.col("id") % 50).alias("qty"), F.sha2(F.col("id").cast("string"), 256).alias("location"),
        F.lit(1).cast("bigint").alias("section"), F.lit("North").alias("site"),
        F.lit("u").alias("counted_by"), "id").write.parquet(path))
    counts = spark.read.parquet(path)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        totals = reconcile.attach_site_totals(counts)
        outliers = reconcile.qty_outlier_lines(counts, high_min=1, high_factor=0.1)
        assert totals.toArrow().num_rows == 300_000
        assert outliers.toArrow().num_rows > 0
        assert "skew=true" in _plan(totals)
        assert "skew=true" in _plan(outliers)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
