"""Analyses over curated posts.

Curated posts are the typed posts with rows that are equal in every column
(nested fields included) kept once.  ``CreatedDate`` is the UTC date of the
post's ``created_at``.  These answer the ranking questions (top locations,
status counts, names per location) for one day or the whole history, plus
daily volume, hashtag, author and geography summaries.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.dates import created_date
from postlake.functions.text import location_norm
from postlake.operators import approx, topk
from postlake.operators.dedup import dedup_rows, dedup_with_copies
from postlake.operators.flatten import flatten_struct
from postlake.operators.nulls import drop_null_fields as _drop_null_fields
from postlake.operators.nulls import kept_leaf_names, null_field_profile as _null_field_profile
from postlake.session import file_names, files_version, read_table, scratch_path
from postlake.sinks.files import write_partitioned
from postlake.sources.tables import publish_table, scan_partition, table_location

DEFAULT_DAY = _dt.date(2024, 3, 14)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def curate(posts: DataFrame) -> DataFrame:
    """Keep each fully-equal row once."""
    return dedup_rows(posts)


def with_created_date(df: DataFrame) -> DataFrame:
    """Add ``CreatedDate`` unless the rows already carry it (curated tables do)."""
    if "CreatedDate" in df.columns:
        return df
    return df.withColumn("CreatedDate", created_date("created_at"))


def write_curated_table(spark: SparkSession, posts: DataFrame, root: str) -> str:
    """Write curated posts as Parquet partitioned by ``CreatedDate``."""
    write_partitioned(with_created_date(curate(posts)), root, ["CreatedDate"])
    return root


def curated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated posts of the table as it is now, with ``CreatedDate``.

    Nothing is kept between calls.  To ask many questions of one large
    history, write it once with ``write_curated_table`` and read that.
    """
    return with_created_date(curate(load_posts(spark, data_dir)))


def publish_posts(spark: SparkSession, data_dir: str) -> str:
    """Publish the curated posts as a SQL table partitioned by ``CreatedDate`` and return its name.

    The name tells which files the table was made from.  As long as those are
    unchanged it serves all questions; a rewritten or extended posts table
    gets a new one.
    """
    name = f"curated_posts_{files_version(spark, f'{data_dir.rstrip("/")}/posts.parquet')}"
    where = table_location(spark, name)
    if where is None or not file_names(spark, f"{where}/*"):
        posts = with_created_date(curate(load_posts(spark, data_dir)))
        root = scratch_path(spark, "curated-posts")
        write_partitioned(posts, root, ["CreatedDate"])
        publish_table(spark, name, root, posts.schema, ["CreatedDate"])
    return name


def curated_day(spark: SparkSession, data_dir: str, day: _dt.date) -> DataFrame:
    """One day of curated posts, read from its partition of the published table."""
    return spark.table(publish_posts(spark, data_dir)).where(F.col("CreatedDate") == F.lit(day))


# -- ranking questions --------------------------------------------------------

def _status_rank_order():
    return [F.desc_nulls_last("statuses_count"), F.asc_nulls_last("screen_name"), F.asc_nulls_last("id")]


def _status_posts(df: DataFrame, k: int) -> DataFrame:
    rows = df.select(F.col("user.screen_name").alias("screen_name"),
                     F.col("user.statuses_count").alias("statuses_count"), "id")
    return topk.top_rows(rows, _status_rank_order(), k)


def top_status_posts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Posts whose authors have the most statuses, ranked as posts (all days)."""
    return _status_posts(curated_posts(spark, data_dir), k)


def daily_top_status_posts(spark: SparkSession, data_dir: str, day: _dt.date = DEFAULT_DAY, k: int = 5) -> DataFrame:
    """The same ranking for one day's partition."""
    return _status_posts(curated_day(spark, data_dir, day), k)


def _location_counts(df: DataFrame, k: int) -> DataFrame:
    flat = flatten_struct(df, "user", keep=[("id", "post_id")])
    return topk.top_values(flat, "location", k, count_name="posts")


def top_locations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Locations with the most curated posts (posts, not users); ties by location."""
    return _location_counts(curated_posts(spark, data_dir), k)


def daily_top_locations(spark: SparkSession, data_dir: str, day: _dt.date = DEFAULT_DAY, k: int = 5) -> DataFrame:
    """Flagship: the five busiest user locations of one day."""
    return _location_counts(curated_day(spark, data_dir, day), k)


def _names_per_location(df: DataFrame, k: int | None) -> DataFrame:
    flat = flatten_struct(df, "user", keep=[("id", "post_id")])
    return topk.distinct_by_group(flat, "location", "name", k, count_name="names")


def names_per_location(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Distinct display names for the first ``k`` locations in code-point order."""
    return _names_per_location(curated_posts(spark, data_dir), k)


def daily_names_per_location(spark: SparkSession, data_dir: str, day: _dt.date = DEFAULT_DAY, k: int = 10) -> DataFrame:
    return _names_per_location(curated_day(spark, data_dir, day), k)


def scan_one_day(spark: SparkSession, data_dir: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    """Publish the curated table, then read one day's partition of it with
    the partition column kept."""
    root = write_curated_table(spark, load_posts(spark, data_dir), scratch_path(spark, "curated-posts"))
    df = scan_partition(spark, root, CreatedDate=day)
    return df.select("id", "CreatedDate", "created_at",
                     F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"),
                     F.col("user.statuses_count").alias("statuses_count"), "repost_count")


def preview_posts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` curated rows in a fixed order, to check a load by eye."""
    df = curated_posts(spark, data_dir).select(
        "id", "created_at", F.col("user.screen_name").alias("screen_name"),
        F.col("user.statuses_count").alias("statuses_count"), "repost_count", "favorite_count")
    order = [F.asc_nulls_last(c) for c in ("id", "statuses_count", "repost_count", "favorite_count")]
    return topk.preview(df, n, order)


# -- whole-history summaries --------------------------------------------------

def top_locations_per_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every day, the ``k`` user locations with the most curated posts."""
    df = with_created_date(curated_posts(spark, data_dir))
    counts = (df.where(F.col("CreatedDate").isNotNull() & F.col("user.location").isNotNull())
              .groupBy("CreatedDate", F.col("user.location").alias("location"))
              .agg(F.count(F.lit(1)).alias("posts")))
    ranked = topk.top_per_group(counts, ["CreatedDate"], [F.desc("posts"), F.asc("location")], k)
    return ranked.select("CreatedDate", "location", "posts", F.col("rank").cast("int").alias("rank"))


def posts_per_day_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated posts per (CreatedDate, lang); null dates and tags are groups."""
    df = with_created_date(curated_posts(spark, data_dir))
    return df.groupBy("CreatedDate", "lang").agg(F.count(F.lit(1)).alias("posts"))


def top_status_users(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Authors with the highest status count, one row per author."""
    df = curated_posts(spark, data_dir).select(
        F.col("user.id").alias("user_id"), F.col("user.statuses_count").alias("sc"),
        F.col("user.screen_name").alias("sn"))
    best = (df.where(F.col("user_id").isNotNull() & F.col("sc").isNotNull())
            .groupBy("user_id")
            .agg(F.min(F.struct((-F.col("sc")).alias("neg"), F.col("sn").isNull().alias("nul"),
                                F.col("sn").alias("sn"))).alias("b")))
    out = best.select("user_id", F.col("b.sn").alias("screen_name"), (-F.col("b.neg")).alias("statuses_count"))
    return topk.top_rows(out, [F.desc("statuses_count"), F.asc_nulls_last("screen_name"), F.asc("user_id")], k)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: curated posts, distinct post ids, highest status count, active days."""
    df = with_created_date(curated_posts(spark, data_dir)).select(
        F.col("user.id").alias("user_id"), "id", F.col("user.statuses_count").alias("sc"), "CreatedDate")
    df = df.where(F.col("user_id").isNotNull())
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("id").alias("post_ids"),
        F.max("sc").alias("max_statuses"),
        F.count_distinct("CreatedDate").alias("active_days"))


def location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of the same location: trimmed, lower-cased groups."""
    df = curated_posts(spark, data_dir).select(F.col("user.location").alias("location"))
    df = df.where(F.col("location").isNotNull()).withColumn("location_norm", location_norm(F.col("location")))
    df = df.where(F.col("location_norm") != "")
    per_text = df.groupBy("location_norm", "location").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("location_norm").agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("posts"))


def hashtags_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated posts per (CreatedDate, lower-cased hashtag); a tag counts once per post."""
    df = with_created_date(curated_posts(spark, data_dir))
    tags = F.array_distinct(F.transform(
        F.filter(F.col("entities.hashtags"), lambda h: h.isNotNull() & h["text"].isNotNull()),
        lambda h: F.lower(h["text"])))
    exploded = df.select("CreatedDate", F.explode(tags).alias("hashtag"))
    return exploded.groupBy("CreatedDate", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated posts with a point, per one-degree cell (floor of lon and lat)."""
    df = curated_posts(spark, data_dir).select(F.col("coordinates.lon").alias("lon"),
                                               F.col("coordinates.lat").alias("lat"))
    df = df.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return (df.groupBy(F.floor("lon").cast("int").alias("cell_lon"), F.floor("lat").cast("int").alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("posts")))


# -- row-level operators over posts ------------------------------------------

def derive_created_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posts row with its UTC ``CreatedDate`` (null when unreadable)."""
    return with_created_date(load_posts(spark, data_dir)).select("id", "created_at", "CreatedDate")


def flatten_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per leaf of ``user``, one row per post."""
    return flatten_struct(load_posts(spark, data_dir), "user", sep="_", keep=[("id", "post_id")])


def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts rows with how many copies each had."""
    d = dedup_with_copies(load_posts(spark, data_dir))
    return d.select("id", F.col("user.id").alias("user_id"), F.col("user.statuses_count").alias("statuses_count"),
                    "repost_count", "favorite_count", "copies")


def drop_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of posts that remain after dropping always-null fields."""
    dropped = _drop_null_fields(load_posts(spark, data_dir))
    names = kept_leaf_names(dropped)
    return spark.createDataFrame([(n,) for n in names], "field string")


def null_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every leaf of posts is filled."""
    return _null_field_profile(load_posts(spark, data_dir))


# -- approximate whole-history answers ---------------------------------------

def approx_authors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_created_date(curated_posts(spark, data_dir)).select("CreatedDate", F.col("user.id").alias("uid"))
    return approx.approx_distinct_by(df, ["CreatedDate"], "uid", "authors")


def approx_names_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    df = curated_posts(spark, data_dir).select(F.col("user.location").alias("location"),
                                               F.col("user.name").alias("name"))
    return approx.approx_distinct_by(df.where(F.col("location").isNotNull()), ["location"], "name", "names")


def approx_top_locations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    df = curated_posts(spark, data_dir).select(F.col("user.location").alias("location"))
    return approx.heavy_hitters(df, "location", k, "posts")


def approx_statuses_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_created_date(curated_posts(spark, data_dir)).select(
        "CreatedDate", F.col("user.statuses_count").alias("sc"))
    return approx.approx_quantiles_by(df, ["CreatedDate"], "sc", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of curated rows (drawn on whole rows)."""
    sampled = approx.bernoulli_sample(curated_posts(spark, data_dir), fraction, seed)
    return sampled.select("id", F.col("user.id").alias("user_id"), "created_at", "lang")
