"""Feed streams and run helpers.

Streams are file streams over Parquet message files (``seq``,
``received_at``, ``path``, ``line_no``, ``value``).  Jobs run with
``availableNow`` so a run processes what has arrived and stops; the
checkpoint makes the next run continue where the last one committed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over a folder of message files, or over one message file.

    Files are offered oldest first; without ``files_per_batch`` everything
    that has arrived is one batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "1000000d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not os.path.isdir(path):
        # A single file is streamed through a glob that matches only itself;
        # the file source wants a directory as its base path.
        path = path.rstrip("/")
        reader = reader.option("basePath", os.path.dirname(path))
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, done: Callable[[], bool] | None = None) -> None:
    """Process everything available, then stop (one restartable run).

    ``done`` stops the run earlier, as soon as it returns true.  The last
    batch may then be offered again by the next run.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if done is None:
        q.awaitTermination()
    else:
        while not q.awaitTermination(0.1):
            if done():
                q.stop()
    exc = q.exception()
    if exc is not None:
        raise exc


def snapshot_writer(path: str):
    """foreachBatch function that replaces a snapshot table with the batch."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write
