"""Audits of the raw zone: inventory, listing gaps, bookmarks and new files."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.session import read_table, scratch_path
from postlake.sources.listing import folder_date, is_data_file, latest_listing, new_files


def _tables(spark, data_dir):
    return (read_table(spark, data_dir, "raw_files"), read_table(spark, data_dir, "feed_messages"),
            read_table(spark, data_dir, "bookmarks"))


def raw_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder date: data files, bytes, their messages and unlisted messages."""
    listing, feed, _ = _tables(spark, data_dir)
    files = latest_listing(listing).select("path", "size_bytes")
    per_path = feed.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    listed = files.join(per_path, ["path"], "left").withColumn("folder_date", folder_date(F.col("path")))
    by_day = listed.where(F.col("folder_date").isNotNull()).groupBy("folder_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("messages"))
    unlisted = (per_path.join(files.select("path"), ["path"], "left_anti")
                .withColumn("folder_date", folder_date(F.col("path")))
                .groupBy("folder_date").agg(F.sum("n").alias("unlisted_messages")))
    return (by_day.join(unlisted, ["folder_date"], "left")
            .select("folder_date", "files", "bytes", "messages",
                    F.coalesce("unlisted_messages", F.lit(0)).cast("long").alias("unlisted_messages")))


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """unlisted, empty or rewritten raw files (one problem per path)."""
    listing, feed, _ = _tables(spark, data_dir)
    files = latest_listing(listing)
    with_msgs = feed.select("path").distinct()
    all_listed = listing.select("path").distinct()
    unlisted = (with_msgs.join(all_listed, ["path"], "left_anti")
                .where(is_data_file(F.col("path"))).withColumn("problem", F.lit("unlisted")))
    listed = files.join(with_msgs.withColumn("has", F.lit(True)), ["path"], "left")
    flagged = listed.select("path", F.when(F.col("mtimes") > 1, F.lit("rewritten"))
                            .when(F.col("has").isNull(), F.lit("empty")).alias("problem"))
    return unlisted.unionByName(flagged.where(F.col("problem").isNotNull()))


def bookmark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed path: commits, first commit, listed, changed after commit."""
    listing, _, bookmarks = _tables(spark, data_dir)
    files = latest_listing(listing).select("path", F.col("modified_at").alias("latest_mtime"))
    b = bookmarks.groupBy("path").agg(F.count(F.lit(1)).alias("commits"),
                                      F.min("committed_at").alias("first_committed_at"))
    j = b.join(files, ["path"], "left")
    return j.select("path", "commits", "first_committed_at",
                    F.col("latest_mtime").isNotNull().alias("listed"),
                    F.coalesce(F.col("latest_mtime") > F.col("first_committed_at"), F.lit(False))
                    .alias("changed_after_commit"))


def take_new_files(spark: SparkSession, data_dir: str, progress_root: str) -> DataFrame:
    """Listed data files that no committed run and no earlier call with the
    same ``progress_root`` returned, with their message counts.

    The rows are written under ``progress_root`` in one commit and are the
    progress themselves: a call that fails leaves nothing behind.
    """
    listing, feed, bookmarks = _tables(spark, data_dir)
    done = bookmarks.select("path")
    try:
        done = done.union(spark.read.parquet(f"{progress_root}/scan-*").select("path"))
    except AnalysisException:  # the first call
        pass
    per_path = feed.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    fresh = (new_files(listing, done).join(per_path, ["path"], "left")
             .select("path", "size_bytes", "modified_at", F.coalesce("n", F.lit(0)).cast("bigint").alias("messages")))
    scan = f"{progress_root}/scan-{uuid.uuid4().hex[:12]}"
    fresh.write.parquet(scan)
    return spark.read.schema(fresh.schema).parquet(scan)


def scan_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files the next curate run would read, under progress of their own."""
    return take_new_files(spark, data_dir, scratch_path(spark, "file-scans"))
