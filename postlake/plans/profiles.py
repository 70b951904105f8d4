"""Questions about authors and the quality of curated posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.plans.curated import curated_posts
from postlake.session import read_table


def author_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose location text changes, with the text of their first and last post.

    Post ids grow with time.  Two rounds of grouping, by author and text and
    then by author, keep a busy author from filling one task.
    """
    posts = read_table(spark, data_dir, "profile_posts")
    rows = posts.select(F.col("user.id").alias("user_id"), F.col("user.location").alias("location"), "id")
    texts = (rows.where("user_id is not null and location is not null").groupBy("user_id", "location")
             .agg(F.min("id").alias("first"), F.max("id").alias("last")))
    return (texts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("locations"),
        F.min(F.struct("first", "location"))["location"].alias("first_location"),
        F.max(F.struct("last", "location"))["location"].alias("last_location")).where("locations > 1"))


QUALITY_RULES = ("no_date", "no_author", "no_text", "repeated_id", "negative_count", "bad_point")


def check_curated_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and rule, how many curated posts there are and how many break the rule."""
    return (faults_by_day(curated_posts(spark, data_dir)).unpivot(["CreatedDate", "posts"], list(QUALITY_RULES), "rule", "broken")
            .select("CreatedDate", "rule", "posts", "broken"))


def faults_by_day(curated: DataFrame) -> DataFrame:
    """A row per ``CreatedDate``: its ``posts``, and for every quality rule how many of them break it."""
    posts = curated.select(
        "CreatedDate", "id", "text", "repost_count", "favorite_count", "coordinates", F.col("user.id").alias("user_id"),
        F.col("user.statuses_count").alias("statuses"))
    point = F.col("coordinates.lon").between(-180, 180) & F.col("coordinates.lat").between(-90, 90)
    rules = {
        "no_date": F.col("CreatedDate").isNull(),
        "no_author": F.col("user_id").isNull(),
        "no_text": F.col("text").isNull(),
        "negative_count": (F.coalesce("repost_count", F.lit(0)) < 0) | (F.coalesce("favorite_count", F.lit(0)) < 0)
        | (F.coalesce("statuses", F.lit(0)) < 0),
        "bad_point": F.col("coordinates").isNotNull() & ~F.coalesce(point, F.lit(False)),
    }
    # Rows are first counted by date and id, which also tells which ids repeat.
    by_id = posts.groupBy("CreatedDate", "id").agg(
        F.count(F.lit(1)).alias("posts"), *[F.count_if(broken).alias(rule) for rule, broken in rules.items()])
    repeated = by_id.groupBy(F.col("id").alias("again")).agg(F.sum("posts").alias("copies")).where("copies > 1")
    marked = by_id.join(repeated, F.col("id") == F.col("again"), "left").withColumn(
        "repeated_id", F.when(F.col("again").isNotNull(), F.col("posts")).otherwise(F.lit(0)))
    return marked.groupBy("CreatedDate").agg(F.sum("posts").alias("posts"), *[F.sum(n).alias(n) for n in QUALITY_RULES])
