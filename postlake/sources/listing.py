"""Raw-zone file listings and committed progress.

A listing has one row per file seen (``path``, ``size_bytes``,
``modified_at``, ``file_id``); progress is a table of committed paths
(``run_id``, ``path``, ``committed_at``).  ``list_raw_files`` produces a
listing from a real folder without reading file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_data_file(path: Column) -> Column:
    """False for leftovers such as ``_SUCCESS`` and ``.crc`` files."""
    return ~file_name(path).rlike(r"^[_.]")


def folder_date(path: Column) -> Column:
    """The ``yyyy-MM-dd`` folder just above the file (null when absent)."""
    s = F.regexp_extract(path, r"(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$", 1)
    return F.when(s != "", F.try_to_date(s, "yyyy-MM-dd"))


def latest_listing(listing: DataFrame) -> DataFrame:
    """Data files only, one row per path from its latest listing entry
    (greatest ``modified_at``, ties to the greater ``file_id``), plus how
    many entries and distinct modification times the path had."""
    files = listing.where(is_data_file(F.col("path")))
    return files.groupBy("path").agg(
        F.max_by(F.struct("size_bytes", "modified_at", "file_id"), F.struct("modified_at", "file_id")).alias("l"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("modified_at").alias("mtimes"),
    ).select("path", "l.size_bytes", "l.modified_at", "l.file_id", "listings", "mtimes")


def new_files(listing: DataFrame, committed: DataFrame) -> DataFrame:
    """Listed data files that no committed run holds (exact path match).

    Age plays no part, so backfilled files with old timestamps are new; a
    file rewritten after its commit is not.
    """
    return latest_listing(listing).join(committed.select("path").distinct(), ["path"], "left_anti")


def path_ranges(listing: DataFrame, fresh: DataFrame, first: str, last: str, most: int = 32) -> list[tuple[str, str]]:
    """At most ``most`` ranges of paths that hold all paths of ``fresh``, which
    lie between ``first`` and ``last``, and as few other listed data files as possible.

    Neighbouring files of a folder that are all new, or all old, become one
    row first; where only few ranges are allowed, they end at the longest
    stretches of old files.
    """
    if first == last:
        return [(first, last)]
    files = (listing.where(is_data_file(F.col("path")) & F.col("path").between(first, last)).select("path").distinct()
             .join(fresh.select("path", F.lit(True).alias("new")), ["path"], "left").fillna(False, ["new"])
             .withColumn("folder", F.regexp_extract("path", r"^(.*/)?[^/]*$", 1)))
    inside = Window.partitionBy("folder").orderBy("path")
    marked = files.withColumn("turn", (F.col("new") != F.coalesce(F.lag("new").over(inside), ~F.col("new"))).cast("int"))
    parts = (marked.withColumn("stretch", F.sum("turn").over(inside)).groupBy("folder", "stretch", "new")
             .agg(F.min("path").alias("first"), F.max("path").alias("last"), F.count(F.lit(1)).alias("files")))
    order = Window.orderBy("first")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    new = (parts.withColumn("old", F.sum(F.when(F.col("new"), 0).otherwise(F.col("files"))).over(order)).where("new")
           .withColumn("end", F.max("last").over(before)).withColumn("gap", F.col("old") - F.lag("old").over(order)))
    gaps = sorted((r["end"], r["first"]) for r in
                  new.where("gap > 0 and end < first").orderBy(F.desc("gap"), "first").limit(most - 1).collect())
    return list(zip([first, *[start for _, start in gaps]], [*[end for end, _ in gaps], last]))


def list_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """List files under ``root`` at any depth without opening them."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
          .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")))
    return df.withColumn("file_id", F.xxhash64("path", "modified_at"))
