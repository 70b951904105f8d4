"""A small summary by day that follows a curated table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.plans.curate import DYNAMIC, CurateJob, curated_columns
from postlake.plans.jobs import run_each_day
from postlake.session import broadcast_if_small
from postlake.sinks.files import write_partitioned
from postlake.sources.tables import files_table, publish_table

SUMMARY_DAYS = "rows bigint, posts bigint, authors bigint, last_run_id bigint, CreatedDate date"


def table_parts(job: CurateJob) -> DataFrame:
    """``CreatedDate`` and ``run_id`` of what committed runs added, from the catalog's list of partitions."""
    parts = job.spark.sql(f"SHOW PARTITIONS {files_table(job.spark, job.table)}")
    day = F.regexp_extract("partition", "CreatedDate=([^/]*)", 1).try_cast("date")  # null for the default folder
    run = F.regexp_extract("partition", "run_id=([0-9]+)", 1).cast("bigint")
    return parts.select(day.alias("CreatedDate"), run.alias("run_id")).where(F.col("run_id") < job.next_run_id())


def _keys(rows: DataFrame) -> DataFrame:
    """The posts and authors of each day, one row for each mention."""
    pair = [F.struct(F.lit(author).alias("author"), F.col(c).alias("key")) for author, c in ((False, "id"), (True, "user_id"))]
    return rows.select("CreatedDate", F.inline(F.array(*pair))).where("key is not null")


def _tally(rows: str, posts: str, authors: str, last_run_id: str) -> list[Column]:
    return [F.expr(f"CAST({e} AS bigint)").alias(c) for c, e in
            (("rows", rows), ("posts", posts), ("authors", authors), ("last_run_id", last_run_id))]


def refresh_summary(job: CurateJob, root: str, everything: bool = False) -> int:
    """Bring the SQL table ``<table>_days`` up to date and return how many days had new rows.

    It has a row per ``CreatedDate`` of the curated table: ``rows``, distinct
    ``posts`` and ``authors``, and the last run that added rows.  Only the rows
    added since the last refresh are counted; earlier rows of their days are
    only searched for the same posts and authors.  Other days are left as they
    are, and a second refresh does nothing.  A purge or compaction changes rows
    without a run: refresh ``everything`` after it, into a new ``root``.
    """
    spark, name = job.spark, f"{job.table}_days"
    if not spark.catalog.tableExists(job.table):
        return 0
    known = spark.table(name) if spark.catalog.tableExists(name) and not everything else spark.createDataFrame([], SUMMARY_DAYS)
    days = table_parts(job).groupBy(F.col("CreatedDate").alias("_day")).agg(F.collect_list("run_id").alias("runs"))
    new_runs = F.filter("runs", lambda run: F.col("last_run_id").isNull() | (run > F.col("last_run_id")))
    stale = (days.join(known, F.col("CreatedDate").eqNullSafe(F.col("_day")), "left").withColumn("since", F.array_min(new_runs))
             .where("since is not null").collect())  # a calendar's length at most
    if not stale:
        return 0
    # Refreshes take in all committed runs, so all rows of earlier runs are in the known counts.
    since, end = min(r["since"] for r in stale), job.next_run_id()
    counted = [r for r in stale if r["last_run_id"] is not None]
    table = curated_columns(spark.table(job.table), "run_id")
    new = table.where(F.col("run_id").between(since, end - 1))
    keys = _keys(new).distinct()
    by_kind = ("0", "count_if(NOT author)", "count_if(author)", "null")
    tallies = [new.groupBy("CreatedDate").agg(*_tally("count(1)", "0", "0", "max(run_id)")),
               keys.groupBy("CreatedDate").agg(*_tally(*by_kind))]
    if counted:
        # Literal days let the scan leave out all other partitions.
        dates = [r["_day"] for r in counted]
        dated = F.col("CreatedDate").isin([d for d in dates if d is not None])
        old = table.where((F.col("run_id") < since) & (dated | F.col("CreatedDate").isNull() if None in dates else dated))
        few = broadcast_if_small(keys, 2_000_000).toDF("_day", "_author", "_key")
        again = _keys(old).join(few, F.col("CreatedDate").eqNullSafe(F.col("_day")) & (F.col("author") == F.col("_author"))
                                & (F.col("key") == F.col("_key")), "left_semi").distinct()
        tallies += [again.groupBy("CreatedDate").agg(*_tally("0", "-count_if(NOT author)", "-count_if(author)", "null")),
                    spark.createDataFrame([(r["rows"], r["posts"], r["authors"], r["last_run_id"], r["_day"]) for r in counted], SUMMARY_DAYS)]
    summed = reduce(DataFrame.unionByName, tallies).groupBy("CreatedDate").agg(
        *_tally("sum(rows)", "sum(posts)", "sum(authors)", "max(last_run_id)")).select("rows", "posts", "authors", "last_run_id", "CreatedDate")
    write_partitioned(summed, root, ["CreatedDate"], mode="overwrite", options=DYNAMIC)
    publish_table(spark, name, root, summed.schema, ["CreatedDate"], [(r["_day"],) for r in stale])
    return len(stale)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw zone day by day, with the summary refreshed after every run."""
    job, run_dates = run_each_day(spark, data_dir, lambda job: refresh_summary(job, f"{job.first_root}-days"))
    if not spark.catalog.tableExists(f"{job.table}_days"):
        return spark.createDataFrame([], "CreatedDate date, rows bigint, posts bigint, authors bigint, last_run date")
    runs = F.broadcast(spark.createDataFrame(run_dates, "last_run_id bigint, last_run date"))
    return spark.table(f"{job.table}_days").join(runs, ["last_run_id"]).select("CreatedDate", "rows", "posts", "authors", "last_run")
