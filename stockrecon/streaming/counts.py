"""Count rows as a stream: resolve, validate, keep the first row per line key.

The source delivers remote count rows in arrival (id) order, e.g. as Parquet files
appended to a folder.  No watermark is used: a late upload is a new row like any other,
and the first-wins rule (stored keys first, then the lowest id within the batch) needs
no event-time bound.  Running per-(sku, site) totals are kept as per-batch deltas.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockrecon.operators.counts import site_totals
from stockrecon.plans import ingest
from stockrecon.plans.state import REJECTS_TABLE, StateStore
from stockrecon.schemas import LINE_KEY, RAW_COUNTS

TOTALS_DELTA_TABLE = "site_totals_delta"
SITE_DELTAS = "sku string, site string, qty bigint"


def count_rows_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                      files_per_trigger: int | None = None) -> DataFrame:
    """Remote count rows arriving as Parquet files in ``folder`` (oldest files first)."""
    reader = (spark.readStream.schema(RAW_COUNTS).option("pathGlobFilter", glob)
              .option("maxFileAge", "36500d"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _process(store: StateStore, products: DataFrame, sites: DataFrame, users: DataFrame,
             after: Callable[[StateStore], None] | None):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        result = ingest.counts_stage(batch, products, sites, users, None)
        # The batch's first rows per line key are written once; the stored table is then
        # only probed for those keys (a semi join whose small side can be broadcast), so a
        # micro-batch never shuffles the whole stored counts table.
        path = store.path(f"_batches/counts-{batch_id}-{uuid.uuid4().hex[:8]}")
        result.new_rows.write.parquet(path)
        winners = spark.read.schema(result.new_rows.schema).parquet(path)
        stored = store.before_batch("counts", batch_id)
        existing = stored.join(winners.select(*LINE_KEY), LINE_KEY, "left_semi")
        new = winners.join(existing.select(*LINE_KEY), LINE_KEY, "left_anti")
        store.append_batch("counts", new, batch_id, LINE_KEY)
        store.append_batch(TOTALS_DELTA_TABLE,
                           site_totals(new).withColumnRenamed("total", "qty"), batch_id,
                           ["sku", "site"])
        store.append_batch(REJECTS_TABLE, result.rejected_rows, batch_id, ["source", "ref"])
        if after is not None:
            after(store)
    return run


def start_count_ingest(rows: DataFrame, store: StateStore, products: DataFrame,
                       sites: DataFrame, users: DataFrame, checkpoint: str,
                       after: Callable[[StateStore], None] | None = None,
                       available_now: bool = True, processing_time: str | None = None
                       ) -> StreamingQuery:
    """Start the stream into ``store``; progress is saved under ``checkpoint``.

    ``after`` runs once each micro-batch is stored (e.g. to refresh the report).
    """
    writer = (rows.writeStream.foreachBatch(_process(store, products, sites, users, after))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now or not processing_time \
        else writer.trigger(processingTime=processing_time)
    return writer.start()


def streamed_site_totals(store: StateStore) -> DataFrame:
    """Current totals per (sku, site): the sum of all stored batch deltas."""
    deltas = store.read(TOTALS_DELTA_TABLE, SITE_DELTAS)
    return deltas.groupBy("sku", "site").agg(F.sum("qty").alias("total"))
