"""Questions about how posts and authors are linked by replies, reposts and mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.graph import chain_ends, connected_components, page_rank
from postlake.session import read_table, stored


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's thread: all posts joined by replies, followed either way and to any depth.

    A thread is named after its smallest id.  Replies to a post that the table
    lacks still belong together, and that post's id counts for the name.
    """
    posts = read_table(spark, data_dir, "posts").select("id", F.col("in_reply_to_status_id").alias("parent"))
    threads = connected_components(posts.where("id is not null and parent is not null"), "id", "parent")
    placed = stored(posts.select("id").distinct().join(threads, F.col("id") == F.col("node"), "left")
                    .select("id", F.coalesce("component", "id").alias("thread_id")), "threads")
    sizes = placed.groupBy("thread_id").agg(F.count(F.lit(1)).alias("thread_posts"))
    return placed.join(sizes, ["thread_id"]).select("id", "thread_id", "thread_posts")


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far posts spread: for each reposted original, its reposts at any depth and how many authors made them.

    An original reposts nothing itself, and the table may lack it.  A post
    whose versions repost different posts counts for all of them.
    """
    posts = read_table(spark, data_dir, "posts").select("id", "reposted_status_id", F.col("user.id").alias("user_id"))
    reposts = chain_ends(posts.where("reposted_status_id is not null"), "id", "reposted_status_id")
    sizes = reposts.groupBy("end").agg(F.count(F.lit(1)).alias("reposts"), F.count_if(F.col("steps") == 1).alias("direct"),
                                       F.max("steps").cast("int").alias("depth"))
    makers = posts.where("id is not null and user_id is not null").select("id", "user_id").distinct()
    authors = (reposts.join(makers, F.col("node") == F.col("id")).select("end", "user_id").distinct()
               .groupBy("end").agg(F.count(F.lit(1)).alias("authors")))
    return sizes.join(authors, ["end"], "left").select(
        F.col("end").alias("original_id"), "reposts", "direct", "depth", F.coalesce("authors", F.lit(0)).cast("long").alias("authors"))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of authors over who mentions and who answers whom, weighted by the number of posts."""
    posts = read_table(spark, data_dir, "posts").select(
        "id", F.col("user.id").alias("a"),
        F.array_append(F.coalesce("entities.user_mentions.id", F.array().cast("array<bigint>")),
                       F.col("in_reply_to_user_id")).alias("others"))
    pointed = posts.select("id", "a", F.explode("others").alias("b")).where("b is not null")
    links = stored(pointed.where("a <> b").distinct().groupBy("a", "b").agg(F.count("id").alias("w")), "attention")
    authors = stored(posts.where("a is not null").select(F.col("a").alias("node")).union(pointed.select("b")).distinct(), "authors")
    pointers = links.groupBy(F.col("b").alias("user_id")).agg(F.count(F.lit(1)).alias("pointed_by"))
    ranks = page_rank(authors, links).withColumnRenamed("node", "user_id")
    return ranks.join(pointers, ["user_id"], "left").select(
        "user_id", F.coalesce("pointed_by", F.lit(0)).cast("long").alias("pointed_by"), "rank")
