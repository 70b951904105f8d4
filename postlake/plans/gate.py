"""A quality gate between curation and publication."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.plans.curated import curated_posts
from postlake.plans.profiles import QUALITY_RULES, faults_by_day
from postlake.session import scratch_path, stored
from postlake.sinks.files import write_partitioned
from postlake.sources.tables import publish_table


def publish_good_days(curated: DataFrame, table: str, root: str, most_percent: int = 5) -> DataFrame:
    """Publish the days of which at most ``most_percent`` % of the rows break any one quality rule.

    Passing days become the SQL table ``table`` with all their rows, faulty
    ones included.  The rows of the other days go unchanged to ``<root>/held``,
    partitioned like the table, for repair.  Rows without a date are a day of
    their own.  Returns ``CreatedDate, posts, failed_rules`` for every day.
    """
    spark = curated.sparkSession
    rows = stored(curated, "unchecked")  # checked and published are the same rows
    failed = F.array_compact(F.array(*[F.when(F.col(r) * 100 > F.col("posts") * most_percent, F.lit(r)) for r in QUALITY_RULES]))
    days = stored(faults_by_day(rows).select("CreatedDate", "posts", failed.alias("failed_rules")), "checked-days")
    held = days.where(F.size("failed_rules") > 0).select(F.col("CreatedDate").alias("_day"))
    of_held_day = F.col("CreatedDate").eqNullSafe(F.col("_day"))
    write_partitioned(rows.join(held, of_held_day, "left_semi"), f"{root}/held", ["CreatedDate"])
    write_partitioned(rows.join(held, of_held_day, "left_anti"), f"{root}/published", ["CreatedDate"])
    publish_table(spark, table, f"{root}/published", rows.schema, ["CreatedDate"])
    return days


def publish_checked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated posts but for days with too many faulty ones: what SQL users see of every day, and why others are held."""
    table = f"checked_posts_{uuid.uuid4().hex[:10]}"
    days = publish_good_days(curated_posts(spark, data_dir), table, scratch_path(spark, "checked-posts"))
    seen = spark.table(table).groupBy(F.col("CreatedDate").alias("_day")).agg(F.count(F.lit(1)).alias("published"))
    return days.join(seen, F.col("CreatedDate").eqNullSafe(F.col("_day")), "left").select(
        "CreatedDate", "posts", F.coalesce("published", F.lit(0)).cast("long").alias("published"), "failed_rules")
