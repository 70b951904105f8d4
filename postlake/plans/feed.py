"""Questions about the raw message feed: decoding, lateness, redeliveries,
schema drift, deletion notices and latest versions.

A message is a post when its text is one JSON object with a non-null
top-level ``id``.  Notices are objects whose only key is ``delete``,
``limit`` or ``warning``.  Anything else that parses is ``other``; what
does not parse (empty, blank, truncated, trailing text) is ``corrupt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions import messages as msg
from postlake.functions.dates import created_date, utc_date
from postlake.functions.schema import shape_leaves, variant_schema_to_type
from postlake.session import read_table, spread_for_cpu

# Post fields the feed analyses read, as (name, variant path, type).
POST_COLUMNS = (
    ("id", "$.id", "bigint"),
    ("created_at", "$.created_at", "string"),
    ("text", "$.text", "string"),
    ("lang", "$.lang", "string"),
    ("user_id", "$.user.id", "bigint"),
    ("screen_name", "$.user.screen_name", "string"),
    ("location", "$.user.location", "string"),
    ("statuses_count", "$.user.statuses_count", "bigint"),
    ("repost_count", "$.repost_count", "bigint"),
    ("favorite_count", "$.favorite_count", "bigint"),
    ("coordinates", "$.coordinates", "struct<lon double, lat double>"),
    ("place", "$.place", "struct<west double, south double, east double, north double>"),
)


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages, spread over all task slots for parsing."""
    return spread_for_cpu(read_table(spark, data_dir, "feed_messages"))


def posts_of(messages: DataFrame, columns=POST_COLUMNS) -> DataFrame:
    """Post messages with typed post columns and the parsed ``_v`` variant."""
    p = msg.posts_only(messages)
    for name, path, typ in columns:
        p = p.withColumn(name, msg.field(F.col("_v"), path, typ))
    return p


def feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_of(load_feed(spark, data_dir))


def object_schema(objects: DataFrame, variant_col: str = "_v") -> T.StructType:
    """Union schema of JSON objects, resolved from their values in one aggregate."""
    s = objects.agg(F.schema_of_variant_agg(F.col(variant_col)).alias("s")).first()["s"]
    if s is None or not s.startswith("OBJECT"):
        return T.StructType([])
    return variant_schema_to_type(s)


# -- queries -------------------------------------------------------------------

def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its kind and typed post fields (null unless a post)."""
    d = msg.decode(load_feed(spark, data_dir))
    return d.select("seq", "value", "kind", *[name for name, _, _ in msg.POST_FIELDS])


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post deliveries that arrived on a later UTC day than they were created."""
    p = feed_posts(spark, data_dir).select(
        utc_date("received_at").alias("received_date"), created_date("created_at").alias("created_date"))
    late = p.where(F.col("created_date") < F.col("received_date"))
    return (late.groupBy("received_date", "created_date").agg(F.count(F.lit(1)).alias("posts"))
            .withColumn("days_late", F.datediff("received_date", "created_date").cast("int")))


def delivery_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id: deliveries, distinct versions, first and last seq."""
    p = feed_posts(spark, data_dir)
    versions = (p.select("id", "seq", msg.version_key(F.col("_v")).alias("version"))
                .groupBy("id", "version")
                .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")))
    return versions.groupBy("id").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_seq"), F.max("hi").alias("last_seq"))


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf paths of all post messages and the type that holds the values of each.

    Posts are grouped by shape first, and only the distinct shapes are taken
    apart.  So a key that holds an object in one post and a number in another
    keeps the object's leaves beside its own.
    """
    shapes = msg.posts_only(load_feed(spark, data_dir)).select(F.schema_of_variant("_v").alias("shape")).distinct()
    leaves_of = F.udf(shape_leaves, "array<struct<field string, type string>>", useArrow=True)
    kinds = shapes.select(F.inline(leaves_of("shape"))).groupBy("field").agg(F.collect_set("type").alias("kinds"))
    numbers = F.size(F.array_except("kinds", F.array(F.lit("bigint"), F.lit("double")))) == 0
    return kinds.select("field", F.when(F.size("kinds") == 1, F.col("kinds")[0]).when(numbers, "double").otherwise("string").alias("type"))


def deletion_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct post ids that the feed's deletion notices name, as ``deleted_id``."""
    notices = msg.classify(load_feed(spark, data_dir)).where("kind = 'delete'")
    return notices.select(msg.field(F.col("_v"), "$.delete.status.id", "bigint").alias("deleted_id")).where("deleted_id is not null").distinct()


def deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids named by deletion notices, with when the first notice came.

    Posts and notices are keyed by the id they carry and aggregated in one
    pass over the feed and one shuffle.
    """
    d = msg.decode(load_feed(spark, data_dir), fields=(("id", "$.id", "bigint"),), keep_variant=True)
    is_post = F.col("kind") == "post"
    is_notice = F.col("kind") == "delete"
    keyed = d.where(is_post | is_notice).select(
        F.when(is_post, F.col("id")).otherwise(msg.field(F.col("_v"), "$.delete.status.id", "bigint")).alias("id"),
        "seq", is_post.alias("is_post"))
    agg = keyed.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.when(F.col("is_post"), 1)).alias("posts"),
        F.min(F.when(F.col("is_post"), F.col("seq"))).alias("first_post_seq"),
        F.min(F.when(~F.col("is_post"), F.col("seq"))).alias("first_notice_seq"),
        F.max(F.when(~F.col("is_post"), F.col("seq"))).alias("last_notice_seq"))
    return agg.where((F.col("posts") > 0) & F.col("first_notice_seq").isNotNull()).select(
        "id", "posts", "first_notice_seq", (F.col("last_notice_seq") > F.col("first_post_seq")).alias("notice_after_post"))


def key_presence_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file and top-level key: posts that carry it, and carry it non-null.

    Each post also yields one row without a key, which counts the file's posts
    in the same pass; a post has at least its ``id``, so no file is lost.
    """
    p = msg.posts_only(load_feed(spark, data_dir)).select("path", "value")
    given = F.map_entries(F.from_json("value", "map<string,string>"))
    # A key that a post repeats counts once, with its last value.
    keys = F.array_distinct(F.transform(given, lambda e: e["key"]))
    entries = F.transform(keys, lambda k: F.struct(k.alias("key"), F.element_at(F.filter(given, lambda e: e["key"] == k), -1)["value"].alias("val")))
    post = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("val"))
    counts = (p.select("path", F.inline(F.array_append(entries, post))).groupBy("path", "key")
              .agg(F.count(F.lit(1)).alias("present"), F.count("val").alias("non_null")))
    posts = F.max(F.when(F.col("key").isNull(), F.col("present"))).over(Window.partitionBy("path"))
    return counts.withColumn("posts", posts).where(F.col("key").isNotNull())


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank raw line: corrupt flag and typed fields of its object."""
    lines = load_feed(spark, data_dir).where(~F.coalesce(F.col("value").rlike(r"^\s*$"), F.lit(True)))
    d = msg.classify(lines)

    def fld(path, typ):
        return F.when(F.col("_obj"), msg.field(F.col("_v"), path, typ))

    return d.select("path", "line_no", (~F.col("_obj")).alias("corrupt"),
                    fld("$.id", "bigint").alias("id"), fld("$.created_at", "string").alias("created_at"),
                    fld("$.lang", "string").alias("lang"), fld("$.user.id", "bigint").alias("user_id"),
                    fld("$.user.statuses_count", "bigint").alias("statuses_count"))
