"""Both landing folders as one file stream of workbooks.

Each trigger sees only files it has not seen before, whatever their date or
modification time (``maxFileAge`` is set far back, since a stream would otherwise skip
old-dated files on its first run).  Every file passes the listing, ledger, date, header,
flag and row rules of the batch ingests, and its rows are inserted if their key is new;
data is appended before the file's ledger row.  A file the rules reject is reported and
not retried by the stream (a batch run would meet it again).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockrecon.config import DEFAULT_RULES, ReconcileRules, WORKBOOK_SUFFIX
from stockrecon.plans import pipelines
from stockrecon.plans.pipelines import Sources
from stockrecon.plans.state import StateStore
from stockrecon.sources import workbooks


BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def landing_stream(spark: SparkSession, root: str,
                   folders=("db_files", "corrected_files")) -> DataFrame:
    """New '.xlsx' files directly inside the landing folders, as ``binaryFile`` rows."""
    pattern = f"{root.rstrip('/')}/{{{','.join(folders)}}}"
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE)
            .option("pathGlobFilter", f"*{WORKBOOK_SUFFIX}")
            .option("maxFileAge", "36500d")
            .load(pattern))


def _listing(batch: DataFrame) -> DataFrame:
    parent = F.element_at(F.split("path", "/"), -2)
    return batch.select("path", parent.alias("folder"),
                        F.substring_index("path", "/", -1).alias("file_name"),
                        F.col("modificationTime").alias("modified_at"),
                        F.col("length").alias("size_bytes"))


def _process(store: StateStore, base: Sources, rules: ReconcileRules,
             after: Callable[[StateStore], None] | None):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Decode each file once; the rows feed both workbook stages.
        path = store.path(f"_batches/sheets-{batch_id}-{uuid.uuid4().hex[:8]}")
        workbooks.decode_files(batch).write.parquet(path)
        decoded = spark.read.parquet(path)
        listing_path = path + "-listing"
        _listing(batch).write.parquet(listing_path)
        listing = spark.read.parquet(listing_path)
        sources = Sources(base.raw_counts, base.products, base.sites, base.users,
                          lambda: listing, lambda files: workbooks.sheet_rows_and_errors(decoded))
        pipelines.ingest_book_stock(store, sources, rules)
        pipelines.ingest_corrections(store, sources, rules)
        if after is not None:
            after(store)
    return run


def start_file_ingest(files: DataFrame, store: StateStore, checkpoint: str,
                      base: Sources | None = None, rules: ReconcileRules = DEFAULT_RULES,
                      after: Callable[[StateStore], None] | None = None,
                      available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start loading workbooks from the file stream into ``store``."""
    if base is None:
        def absent():
            raise ValueError("the workbook stream reads no remote tables")
        base = Sources(absent, absent, absent, absent, absent, absent)
    writer = (files.writeStream.foreachBatch(_process(store, base, rules, after))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now or not processing_time \
        else writer.trigger(processingTime=processing_time)
    return writer.start()
