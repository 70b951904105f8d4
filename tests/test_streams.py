"""Continuous jobs stopped and restarted while new feed files arrive."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlake.functions.dates import created_date, utc_date
from postlake.plans import feed
from postlake.plans.specs import get_spec
from postlake.sinks.land import one_line
from postlake.streaming import feed_jobs


@pytest.fixture(scope="module")
def split_feed(spark, sf001, tmp_path_factory):
    """The feed split by seq into four files; the first two arrive first."""
    full = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet"))
    quarter = F.ntile(4).over(Window.orderBy("seq"))
    parts = full.withColumn("q", quarter)
    staged = str(tmp_path_factory.mktemp("staged") / "parts")
    parts.repartition(1).write.partitionBy("q").parquet(staged)
    src = str(tmp_path_factory.mktemp("feed") / "feed_messages.parquet")
    os.makedirs(src)

    def arrive(q):
        for f in os.listdir(os.path.join(staged, f"q={q}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, f"q={q}", f), os.path.join(src, f"q{q}-{f}"))

    return full, src, arrive


def test_restart_picks_up_only_new_files(spark, sf001, split_feed, tmp_path):
    full, src, arrive = split_feed
    arrive(1)
    arrive(2)
    spec = get_spec(spark, sf001, 1002)
    d = str(tmp_path)
    runs = [
        lambda: feed_jobs.run_land_raw(spark, src, f"{d}/land", f"{d}/ck-land"),
        lambda: feed_jobs.run_filter_feed(spark, src, spec, f"{d}/filter", f"{d}/ck-filter"),
        lambda: feed_jobs.run_posts_per_day(spark, src, f"{d}/per-day", f"{d}/ck-day"),
        lambda: feed_jobs.run_upsert_latest(spark, src, f"{d}/latest", f"{d}/ck-latest"),
    ]
    for run in runs:
        run()
    arrive(3)
    arrive(4)
    for run in runs:
        run()
    for run in runs:  # nothing new: no change
        run()

    landed = spark.read.text(f"{d}/land").select(F.col("ingest_date").cast("date"), "value")
    want = full.select(utc_date("received_at").alias("ingest_date"), one_line(F.col("value")).alias("value"))
    assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0

    posts = feed.posts_of(full)
    from postlake.operators import filters as flt
    batch = posts.where(flt.spec_condition(spec, F.col("text"), F.col("coordinates"), F.col("place"),
                                           F.col("lang"))).select("seq", "id", "lang")
    got = spark.read.parquet(f"{d}/filter")
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0

    per_day = spark.read.parquet(f"{d}/per-day")
    want_day = posts.groupBy(created_date("created_at").alias("CreatedDate")).agg(F.count(F.lit(1)).alias("posts"))
    assert per_day.exceptAll(want_day).count() == 0 and want_day.exceptAll(per_day).count() == 0

    latest = feed_jobs.read_latest(spark, f"{d}/latest")
    w = Window.partitionBy("id").orderBy(F.desc("seq"))
    want_latest = (posts.withColumn("rn", F.row_number().over(w)).where("rn = 1")
                   .select("id", "seq", "repost_count", "favorite_count", "statuses_count", "received_at"))
    assert latest.count() == want_latest.count()
    assert latest.exceptAll(want_latest).count() == 0


def test_latest_merge_replay_and_untouched_buckets(spark, tmp_path):
    import datetime as dt

    root = str(tmp_path / "latest")
    cols = "id bigint, seq bigint, repost_count bigint, favorite_count bigint, statuses_count bigint, received_at timestamp"
    t = dt.datetime(2024, 3, 1)
    b0 = spark.createDataFrame([(i, i, 0, 0, 1, t) for i in range(100)], cols)
    b1 = spark.createDataFrame([(5, 200, 9, 9, 2, t), (5, 150, 1, 1, 1, t), (1000, 201, 0, 0, 1, t)], cols)
    feed_jobs.merge_latest(spark, root, b0, 0)
    feed_jobs.merge_latest(spark, root, b1, 1)
    first = feed_jobs.read_latest(spark, root).collect()
    feed_jobs.merge_latest(spark, root, b1, 1)  # replayed batch
    again = feed_jobs.read_latest(spark, root).collect()
    assert sorted(first) == sorted(again)
    by_id = {r["id"]: r for r in again}
    assert len(by_id) == 101 and by_id[5]["seq"] == 200 and by_id[1000]["seq"] == 201
    versions = spark.read.parquet(root).select("bucket", "v").distinct()
    assert versions.where("v = 1").count() <= 2  # only the buckets of ids 5 and 1000 were rewritten
