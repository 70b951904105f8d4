"""Budgeted captures: take the first ``size`` matching messages, then stop.

Each micro-batch is handled in ``foreachBatch``: the rows still within the
budget are the smallest ``seq`` values that match, found with a top-k
rather than a sort of the batch.  What a batch takes is landed under
``ingest_date=<date>/batch_id=<k>`` and recorded in a capture log
partitioned by ``batch_id``, both with dynamic partition overwrite, so a
replayed batch rewrites its own files and nothing else.  Once the budget
is spent the stream is stopped, so later batches are not read.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.dates import utc_date
from postlake.operators.topk import take_first
from postlake.sinks.files import NO_SUCCESS_MARKER
from postlake.sinks.land import one_line
from postlake.streaming.source import run_until_caught_up

LOG_SCHEMA = "seq bigint, ingest_date date, value string, batch_id bigint"
DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def read_log(spark: SparkSession, log_root: str) -> DataFrame:
    try:
        df = spark.read.schema(LOG_SCHEMA).parquet(log_root)
        _ = df.columns
        return df
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def take_batch(df: DataFrame, batch_id: int, *, spark: SparkSession, budget: int, log_root: str,
               raw_root: str | None, select: Callable[[DataFrame], DataFrame] | None) -> bool:
    """Take what one batch adds; true when the budget is spent."""
    taken = read_log(spark, log_root).where(F.col("batch_id") < batch_id).count()
    remaining = budget - taken
    if remaining <= 0:
        return True
    cand = select(df) if select is not None else df
    picked = (take_first(cand.select("seq", "received_at", "value"), remaining, [F.col("seq")])
              .select("seq", utc_date("received_at").alias("ingest_date"), "value",
                      F.lit(batch_id).cast("long").alias("batch_id")))
    picked = picked.cache()
    try:
        if raw_root is not None:
            (picked.select(one_line(F.col("value")).alias("value"), "ingest_date", "batch_id")
             .write.mode("overwrite").options(**DYNAMIC).options(**NO_SUCCESS_MARKER)
             .option("compression", "gzip").partitionBy("ingest_date", "batch_id").text(raw_root))
        picked.write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(log_root)
        return picked.count() >= remaining
    finally:
        picked.unpersist()


def run_capture(spark: SparkSession, stream: DataFrame, budget: int, checkpoint: str, log_root: str,
                raw_root: str | None = None, select: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run a capture until the available feed is consumed or the budget is spent.

    ``select`` keeps the messages that pass the capture's filter; every
    message counts when it is None.  Returns the capture log
    (``seq``, ``ingest_date``, ``value``, ``batch_id``).
    """
    if budget < 1:
        raise ValueError("a capture must take at least one message")

    spent = threading.Event()

    def handle(df: DataFrame, batch_id: int) -> None:
        if not spent.is_set() and take_batch(df, batch_id, spark=spark, budget=budget, log_root=log_root,
                                             raw_root=raw_root, select=select):
            spent.set()

    run_until_caught_up(stream.writeStream.foreachBatch(handle), checkpoint, done=spent.is_set)
    return read_log(spark, log_root)


def spec_selector(condition: Callable[[DataFrame], Column], decode: Callable[[DataFrame], DataFrame]):
    """Selector that decodes posts and keeps those matching a condition."""
    def select(df: DataFrame) -> DataFrame:
        posts = decode(df)
        return posts.where(condition(posts))
    return select
