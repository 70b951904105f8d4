"""Landing raw messages: gzip JSON lines in ``ingest_date=<yyyy-MM-dd>`` folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.dates import utc_date
from postlake.sinks.files import NO_SUCCESS_MARKER


def one_line(value: Column) -> Column:
    """The message with every CR or LF replaced by one space."""
    return F.regexp_replace(value, r"[\r\n]", " ")


def landing_rows(messages: DataFrame, ts_col: str = "received_at", extra_partitions: tuple[str, ...] = ()) -> DataFrame:
    return messages.select(*extra_partitions, utc_date(ts_col).alias("ingest_date"),
                           one_line(F.col("value")).alias("value"))


def land_raw(messages: DataFrame, root: str, ts_col: str = "received_at",
             extra_partitions: tuple[str, ...] = (), replace_dates: bool = False) -> None:
    """Append whole messages as gzip text lines under their UTC ingest date.

    Appends only add new files; earlier files are never rewritten.  With
    ``replace_dates`` the messages take the place of what their dates held, so
    a job that owns whole dates can be run again.  Rows are rebalanced on the folder keys so one hot day is split over several
    files rather than one task.
    """
    rows = landing_rows(messages, ts_col, extra_partitions)
    keys = [*extra_partitions, "ingest_date"]
    (rows.hint("rebalance", *keys).write.mode("overwrite" if replace_dates else "append")
     .option("partitionOverwriteMode", "dynamic").options(**NO_SUCCESS_MARKER)
     .option("compression", "gzip").partitionBy(*keys).text(root))


def read_landed(spark, root: str) -> DataFrame:
    """Landed lines with their folder keys (``ingest_date`` as DATE)."""
    return spark.read.text(root)
