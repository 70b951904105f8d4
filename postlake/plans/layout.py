"""Output layouts: partitioned writes, format conversion, file caps and the
published SQL table."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.plans.curated import curate, load_posts, with_created_date, write_curated_table
from postlake.session import scratch_path
from postlake.sinks.files import read_format, read_partitioned, write_format, write_partitioned
from postlake.sources.tables import publish_table, query_table, register_table

FORMAT_COLUMNS = "id bigint, created_at string, text string, lang string, screen_name string, location string"


def write_posts_partitioned(spark: SparkSession, data_dir: str, spec: str = " CreatedDate , lang ",
                            n: int = 2) -> DataFrame:
    """Append every posts row, partitioned by the caller's column list, at most
    ``n`` files per leaf folder; read back from the root."""
    df = with_created_date(load_posts(spark, data_dir))
    root = scratch_path(spark, "posts-partitioned")
    write_partitioned(df, root, spec, n=n)
    back = read_partitioned(spark, root, df.schema, spec)
    return back.select("id", "CreatedDate", "lang", F.col("user.id").alias("user_id"), "repost_count")


def write_posts_formats(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """Write posts' flat columns as json, csv or orc and read them back losslessly."""
    df = load_posts(spark, data_dir).select(
        "id", "created_at", "text", "lang", F.col("user.screen_name").alias("screen_name"),
        F.col("user.location").alias("location"))
    root = scratch_path(spark, f"posts-{fmt}")
    write_format(df, root, fmt)
    return read_format(spark, root, fmt, FORMAT_COLUMNS)


def cap_files_per_partition(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Write posts partitioned by CreatedDate with at most ``n`` files per folder;
    report files and rows per folder."""
    df = with_created_date(load_posts(spark, data_dir))
    root = scratch_path(spark, "capped")
    write_partitioned(df, root, ["CreatedDate"], n=n)
    back = spark.read.parquet(root).select("CreatedDate", F.col("_metadata.file_path").alias("f"))
    return back.groupBy("CreatedDate").agg(F.count_distinct("f").alias("files"), F.count(F.lit(1)).alias("rows"))


def _table(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def publish_curated_table(spark: SparkSession, data_dir: str, split: _dt.date = _dt.date(2024, 3, 16)) -> DataFrame:
    """Two appends into one published table: older days without ``place``,
    then everything else with all columns; the table is refreshed after each.
    The history is de-duplicated once, into a table both appends read."""
    root = scratch_path(spark, "published")
    with_created_date(curate(load_posts(spark, data_dir))).write.parquet(f"{root}-distinct")
    cur = spark.read.parquet(f"{root}-distinct")
    name = _table("posts_published")
    early = F.col("CreatedDate") < F.lit(split)
    write_partitioned(cur.where(early).drop("place"), root, ["CreatedDate"])
    register_table(spark, name, root)
    write_partitioned(cur.where(~F.coalesce(early, F.lit(False))), root, ["CreatedDate"])
    register_table(spark, name, root)
    return spark.sql(f"SELECT CreatedDate, count(*) AS posts, count(place) AS with_place "
                     f"FROM {name} GROUP BY CreatedDate")


# A user's parameterised question over the published table.
POSTS_PER_DAY_LANG_SQL = (
    "SELECT CreatedDate, lang, count(*) AS posts FROM {table} "
    "WHERE CreatedDate BETWEEN :start AND :end GROUP BY CreatedDate, lang"
)


def query_published_table(spark: SparkSession, data_dir: str, start: _dt.date = _dt.date(2024, 3, 10),
                          end: _dt.date = _dt.date(2024, 3, 16)) -> DataFrame:
    """Publish the curated posts table, then answer posts per day and language in a date range."""
    root = write_curated_table(spark, load_posts(spark, data_dir), scratch_path(spark, "published"))
    name = _table("posts_published")
    register_table(spark, name, root)
    return query_table(spark, POSTS_PER_DAY_LANG_SQL.format(table=name), start=start, end=end)
