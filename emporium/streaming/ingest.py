"""Streaming ingest of fetched order records into bronze.

The landing folder is read as a file stream; every micro-batch runs the same
insert-only bronze load as the batch job inside ``foreachBatch``: dead
letters for failing rows, an anti join against every stored id (so an id is
never inserted twice however long ago it arrived), and a watermark update.
Because each batch only adds rows whose keys are absent, a batch replayed
after a failure (the sink commit and the checkpoint commit are not atomic)
adds nothing, and stream progress lives in the checkpoint folder so a
restarted query resumes where it stopped.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.plans.common import DEFAULT_AS_OF
from emporium.plans.loads import load_bronze_orders
from emporium.sources.files import Warehouse, new_warehouse, shared_work_dir


def order_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder's order files as a stream; a table may also be a folder of files."""
    # In braces the name stays a pattern, which a stream may resolve to a single file as well as to a folder.
    files = f"{landing_dir.rstrip('/')}/{{{file_glob}}}"
    reader = spark.readStream.schema(spark.read.parquet(files).schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(files)


def start_order_ingest(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str,
                       as_of: _dt.datetime = DEFAULT_AS_OF, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None):
    """Start (or resume) the stream over the landing folder's order files.

    Returns the StreamingQuery; it stops once the files present are drained.
    """
    stream = order_stream(spark, landing_dir, file_glob, max_files_per_trigger)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        load_bronze_orders(warehouse, batch, as_of)

    return (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_ingest(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stream the fetched order records into an empty bronze table; returns the table."""
    wh = new_warehouse(spark, "stream")
    checkpoint = f"{shared_work_dir(spark)}/stream-checkpoint-{uuid.uuid4().hex}"
    query = start_order_ingest(spark, source_dir, wh, checkpoint, as_of, file_glob="shop_orders.parquet")
    query.awaitTermination()
    return wh.read("bronze_orders").select("id", "customer_id", "status", "total_amount", "created_at", "loaded_at")
