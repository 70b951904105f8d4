"""Continuous jobs over the feed: landing, filtering and running counts.

Each job reads the feed as a file stream, keeps its progress and state in
a checkpoint, and is run twice here (a run and a restart) so that the
result shows nothing was lost or repeated across the stop.  Counts have no
watermark: a post that arrives days late still updates its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions import messages as msg
from postlake.functions.dates import created_date, utc_hour
from postlake.operators import filters as flt
from postlake.plans.feed import posts_of
from postlake.plans.specs import get_spec
from postlake.session import scratch_path
from postlake.sinks.files import NO_SUCCESS_MARKER
from postlake.sinks.land import landing_rows
from postlake.streaming.source import feed_stream, run_until_caught_up, snapshot_writer


def _feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/feed_messages.parquet"


def _twice(start) -> None:
    """Run a restartable job, stop, and start it again from its checkpoint."""
    start()
    start()


# -- restartable runs: each processes what has arrived since its checkpoint ---

def run_land_raw(spark: SparkSession, feed_path: str, out: str, checkpoint: str) -> None:
    """Land new feed messages as gzip JSON lines in ``ingest_date=`` folders.

    The file sink records every committed file in its metadata log, so a
    restart neither loses nor repeats lines and readers of the folder see
    only committed files.
    """
    rows = landing_rows(feed_stream(spark, feed_path))
    w = (rows.writeStream.format("text").outputMode("append").option("path", out)
         .option("compression", "gzip").options(**NO_SUCCESS_MARKER).partitionBy("ingest_date"))
    run_until_caught_up(w, checkpoint)


def run_filter_feed(spark: SparkSession, feed_path: str, spec: flt.CaptureSpec, out: str, checkpoint: str) -> None:
    """Append the new feed posts a capture spec matches (``seq``, ``id``, ``lang``)."""
    spec.validate()
    posts = posts_of(feed_stream(spark, feed_path))
    cond = flt.spec_condition(spec, F.col("text"), F.col("coordinates"), F.col("place"), F.col("lang"))
    rows = posts.where(cond).select("seq", "id", "lang")
    run_until_caught_up(rows.writeStream.format("parquet").option("path", out), checkpoint)


def run_posts_per_day(spark: SparkSession, feed_path: str, out: str, checkpoint: str) -> None:
    """Update the post-deliveries-per-creation-day snapshot with new messages."""
    posts = posts_of(feed_stream(spark, feed_path))
    counts = posts.groupBy(created_date("created_at").alias("CreatedDate")).agg(F.count(F.lit(1)).alias("posts"))
    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out)), checkpoint)


def run_message_kinds(spark: SparkSession, feed_path: str, out: str, checkpoint: str) -> None:
    """Update the messages-per-hour-and-kind snapshot with new messages."""
    feed = msg.classify(feed_stream(spark, feed_path))
    counts = (feed.select(utc_hour("received_at").alias("hour"), "kind")
              .groupBy("hour", "kind").agg(F.count(F.lit(1)).alias("messages")))
    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out)), checkpoint)


def run_dedup_deliveries(spark: SparkSession, feed_path: str, out: str, checkpoint: str) -> None:
    """Keep, per post version, its first delivery (smallest ``seq``).

    The state holds one small row per version key.  A batch writes only the
    versions it delivered, into its own ``batch_id`` folder, which a replay
    replaces; ``read_first_deliveries`` gives one row per version.
    """
    posts = posts_of(feed_stream(spark, feed_path))
    firsts = (posts.select("seq", "id", msg.version_key(F.col("_v")).alias("k"))
              .groupBy("k").agg(F.min_by(F.struct("seq", "id"), F.col("seq")).alias("f"))
              .select("k", "f.seq", "f.id"))

    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    run_until_caught_up(firsts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """``seq`` and ``id`` of the first delivery of every post version."""
    seen = spark.read.schema("k string, seq bigint, id bigint, batch_id bigint").parquet(out)
    return (seen.groupBy("k").agg(F.min_by(F.struct("seq", "id"), F.col("seq")).alias("f"))
            .select("f.seq", "f.id"))


def run_location_counts(spark: SparkSession, feed_path: str, out: str, checkpoint: str) -> None:
    """Update distinct-post-version counts per author location."""
    posts = posts_of(feed_stream(spark, feed_path))
    versions = (posts.select("location", msg.version_key(F.col("_v")).alias("k"))
                .where(F.col("location").isNotNull()).dropDuplicates(["k"]))
    counts = versions.groupBy("location").agg(F.count(F.lit(1)).alias("posts"))
    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out)), checkpoint)


# -- the questions, each run and then restarted from its checkpoint -----------

def stream_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed continuously as gzip JSON lines by UTC ingest date."""
    root = scratch_path(spark, "stream-land")
    out, ck = f"{root}/raw", f"{root}/checkpoint"
    _twice(lambda: run_land_raw(spark, _feed_path(data_dir), out, ck))
    return spark.read.text(out).select(F.col("ingest_date").cast("date"), "value")


def stream_filter_feed(spark: SparkSession, data_dir: str, spec_id: int = 1002) -> DataFrame:
    """Continuously keep the feed posts a capture spec matches."""
    spec = get_spec(spark, data_dir, spec_id)
    root = scratch_path(spark, "stream-filter")
    out, ck = f"{root}/out", f"{root}/checkpoint"
    _twice(lambda: run_filter_feed(spark, _feed_path(data_dir), spec, out, ck))
    return spark.read.parquet(out)


def stream_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of post deliveries per creation day, late posts included."""
    root = scratch_path(spark, "stream-per-day")
    out, ck = f"{root}/snapshot", f"{root}/checkpoint"
    _twice(lambda: run_posts_per_day(spark, _feed_path(data_dir), out, ck))
    return spark.read.parquet(out)


def stream_message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC arrival hour and kind (post, notices, other, corrupt)."""
    root = scratch_path(spark, "stream-kinds")
    out, ck = f"{root}/snapshot", f"{root}/checkpoint"
    _twice(lambda: run_message_kinds(spark, _feed_path(data_dir), out, ck))
    return spark.read.parquet(out)


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated deliveries of the same post version, keeping the first arrival."""
    root = scratch_path(spark, "stream-dedup")
    out, ck = f"{root}/first", f"{root}/checkpoint"
    _twice(lambda: run_dedup_deliveries(spark, _feed_path(data_dir), out, ck))
    return read_first_deliveries(spark, out)


def stream_top_locations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top author locations over distinct post versions, kept up to date."""
    root = scratch_path(spark, "stream-top-loc")
    out, ck = f"{root}/snapshot", f"{root}/checkpoint"
    _twice(lambda: run_location_counts(spark, _feed_path(data_dir), out, ck))
    return spark.read.parquet(out).orderBy(F.desc("posts"), F.asc("location")).limit(k)


# Hash buckets of the latest-version table; a batch rewrites only the
# buckets its ids fall in.
LATEST_BUCKETS = 64


def merge_latest(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                 buckets: int = LATEST_BUCKETS) -> None:
    """Merge a batch of post versions into the latest-by-id table.

    The table lives in ``bucket=<b>/v=<batch>`` folders.  For every bucket
    the batch touches, its newest earlier version is merged with the
    batch's latest row per id (greatest ``seq``) and written as version
    ``batch_id``; untouched buckets keep their files.  Dynamic partition
    overwrite replaces exactly those folders, so a replayed batch writes
    the same version again.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    latest = (batch.groupBy("id").agg(F.max_by(F.struct(*batch.columns), F.col("seq")).alias("r"))
              .select("r.*").withColumn("bucket", bucket))
    prev = _read_versions(spark, root)
    if prev is not None:
        earlier = prev.where(F.col("v") < batch_id)
        newest = earlier.groupBy("bucket").agg(F.max("v").alias("v"))
        touched = latest.select("bucket").distinct()
        prev_rows = (earlier.join(newest, ["bucket", "v"]).join(touched, ["bucket"], "left_semi")
                     .drop("v").select(*latest.columns))
        merged = (prev_rows.unionByName(latest).groupBy("id")
                  .agg(F.max_by(F.struct(*latest.columns), F.col("seq")).alias("r")).select("r.*"))
    else:
        merged = latest
    (merged.withColumn("v", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "v").parquet(root))


def _read_versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(root)
        _ = df.columns
        return df
    except Exception as exc:  # no version has been written yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return None


def run_upsert_latest(spark: SparkSession, feed_path: str, table: str, checkpoint: str) -> None:
    """Merge each new micro-batch of feed posts into the latest-version table."""
    def handle(df: DataFrame, batch_id: int) -> None:
        posts = posts_of(df).select("id", "seq", "repost_count", "favorite_count", "statuses_count", "received_at")
        merge_latest(spark, table, posts, batch_id)

    run_until_caught_up(feed_stream(spark, feed_path).writeStream.foreachBatch(handle), checkpoint)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current latest-version table: the newest version of every bucket."""
    versions = spark.read.parquet(table)
    newest = versions.groupBy("bucket").agg(F.max("v").alias("v"))
    return versions.join(F.broadcast(newest), ["bucket", "v"]).drop("bucket", "v")


def upsert_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id holding its most recently delivered version."""
    root = scratch_path(spark, "latest-versions")
    table, ck = f"{root}/table", f"{root}/checkpoint"
    _twice(lambda: run_upsert_latest(spark, _feed_path(data_dir), table, ck))
    return read_latest(spark, table)
