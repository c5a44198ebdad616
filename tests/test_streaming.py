"""Streams equal the batch ingests, and a restart from saved progress adds nothing."""

from __future__ import annotations

import os

from stockrecon.plans import jobs
from stockrecon.plans.state import StateStore
from stockrecon.sources.tables import Inputs
from stockrecon.streaming import counts as count_stream
from tests.golden import  write_inputs


def _rows(df):
    return sorted(map(str, df.collect()))


def test_count_stream_equals_batch_and_restarts(spark, tmp_folder):
    folder = write_inputs(spark, os.path.join(tmp_folder, "in"))
    i = Inputs(spark, folder)
    arrivals = os.path.join(tmp_folder, "arrivals")
    raw = i.raw_counts
    raw.where("id <= 7").coalesce(1).write.parquet(os.path.join(arrivals, "a"))
    raw.where("id > 7").coalesce(1).write.parquet(os.path.join(arrivals, "b"))
    store = StateStore(spark, os.path.join(tmp_folder, "state"))
    ckpt = os.path.join(tmp_folder, "ckpt")

    def run():
        rows = count_stream.count_rows_stream(spark, arrivals + "/*", files_per_trigger=1)
        count_stream.start_count_ingest(rows, store, i.products, i.sites, i.users,
                                        ckpt).awaitTermination()

    run()
    assert _rows(store.read("counts")) == _rows(jobs.counts_table(spark, folder))
    assert _rows(count_stream.streamed_site_totals(store)) == \
        _rows(jobs.sku_site_totals(spark, folder))
    run()  # restart from the saved progress: nothing new
    assert store.read("counts").count() == jobs.counts_table(spark, folder).count()
