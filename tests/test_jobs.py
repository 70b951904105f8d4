"""Jobs: curate restart, capture budget, held-out accuracy and sketch bounds."""

import datetime as dt

from pyspark.sql import functions as F

from postlake.plans import curated, jobs, language
from postlake.plans.curate import CurateJob
from postlake.sources.listing import path_ranges
from postlake.streaming.capture import run_capture

LISTING = "path string, size_bytes bigint, modified_at timestamp, file_id bigint"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, value string")


def test_curate_restart_and_empty_runs(spark, tmp_path):
    # Made-up raw lines: two posts, a repeat, a notice and a broken line.
    lines = _lines(spark, [
        ("a.json", '{"id": 1, "created_at": "Fri May 14 10:00:00 +0000 2021", "place": null}'),
        ("a.json", '{"created_at": "Fri May 14 10:00:00 +0000 2021", "id": 1}'),
        ("a.json", '{"id": 2, "created_at": "Sat May 15 10:00:00 +0000 2021"}'),
        ("b.json", '{"delete": {"status": {"id": 1}}}'),
        ("b.json", "{bad"),
    ])
    listing = spark.createDataFrame([("a.json", 1, None, 1), ("b.json", 1, None, 2), ("_SUCCESS", 0, None, 3)], LISTING)
    root = str(tmp_path)
    job = CurateJob(spark, f"{root}/out", f"{root}/progress", "t_restart")
    try:
        job.run(lines, listing, fail_after_write=True)
        raise AssertionError("expected a failure")
    except RuntimeError:
        pass
    rep = job.run(lines, listing)
    assert (rep.read, rep.corrupt, rep.written) == (5, 1, 3)
    again = job.run(lines, listing)
    assert again.files == 0 and not again.wrote
    table = spark.table("t_restart")
    assert table.count() == 3
    assert "place" not in table.columns
    assert table.where(F.col("id").isNull()).count() == 1


def test_capture_budget_and_restart(spark, tmp_path):
    feed = spark.createDataFrame(
        [(i, dt.datetime(2024, 3, 1, 0, i), "p", i, f'{{"id": {i}}}') for i in range(5)],
        "seq bigint, received_at timestamp, path string, line_no int, value string")
    src = str(tmp_path / "feed")
    feed.write.parquet(src)
    stream = spark.readStream.schema(feed.schema).parquet(src)
    ck, log = str(tmp_path / "ck"), str(tmp_path / "log")
    taken = run_capture(spark, stream, 3, ck, log, raw_root=str(tmp_path / "raw"))
    assert sorted(r["seq"] for r in taken.collect()) == [0, 1, 2]
    stream = spark.readStream.schema(feed.schema).parquet(src)
    taken = run_capture(spark, stream, 3, ck, log)
    assert taken.count() == 3
    assert spark.read.text(str(tmp_path / "raw")).count() == 3


def test_language_model_held_out_accuracy(spark, sf001):
    rows = language.language_tag_model(spark, sf001).collect()
    assert rows
    right = sum(r["lang"] == r["predicted"] for r in rows)
    assert right / len(rows) >= 0.9


def test_approx_authors_within_bound(spark, sf001):
    est = {r["CreatedDate"]: r["authors"] for r in curated.approx_authors_per_day(spark, sf001).collect()}
    exact_df = curated.with_created_date(curated.curated_posts(spark, sf001)).groupBy("CreatedDate").agg(
        F.count_distinct("user.id").alias("n"))
    for r in exact_df.collect():
        assert abs(est[r["CreatedDate"]] - r["n"]) <= 0.05 * r["n"] + 1e-9


def test_sample_size_bound(spark, sf001):
    n = curated.curated_posts(spark, sf001).count()
    k = curated.sample_posts(spark, sf001).count()
    assert abs(k - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1


def test_stream_dedup_matches_batch_versions(spark, sf001):
    from postlake.plans import feed
    from postlake.streaming import feed_jobs

    firsts = feed_jobs.stream_dedup_deliveries(spark, sf001)
    versions = feed.delivery_duplicates(spark, sf001)
    assert firsts.count() == versions.agg(F.sum("versions")).first()[0]
    # the first delivery of every id is the first arrival of one of its versions
    got = firsts.groupBy("id").agg(F.min("seq").alias("s")).join(versions, "id")
    assert got.where(F.col("s") != F.col("first_seq")).count() == 0


def test_stage_counts_are_consistent(spark, sf001):
    from postlake.plans import feed, jobs

    row = jobs.stage_counts(spark, sf001).first()
    lines = feed.scan_raw_json(spark, sf001)
    assert row["read"] == lines.count()
    assert row["corrupt"] == lines.where("corrupt").count()
    assert row["written"] == row["deduped"] <= row["read"] - row["corrupt"]


def test_approx_names_per_location_bound(spark, sf001):
    est = {r["location"]: r["names"] for r in curated.approx_names_per_location(spark, sf001).collect()}
    exact = (curated.curated_posts(spark, sf001).where(F.col("user.location").isNotNull())
             .groupBy(F.col("user.location").alias("location")).agg(F.count_distinct("user.name").alias("n")))
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        assert abs(est[r["location"]] - r["n"]) <= 0.05 * r["n"]
        assert (est[r["location"]] == 0) == (r["n"] == 0)


def test_approx_quantiles_rank_bound(spark, sf001):
    import math

    got = {r["CreatedDate"]: r for r in curated.approx_statuses_quantiles(spark, sf001).collect()}
    df = curated.with_created_date(curated.curated_posts(spark, sf001)).select(
        "CreatedDate", F.col("user.statuses_count").alias("sc")).where(F.col("sc").isNotNull())
    by_day = df.groupBy("CreatedDate").agg(F.sort_array(F.collect_list("sc")).alias("v")).collect()
    assert len(by_day) == len(got)
    for r in by_day:
        vals, n = r["v"], len(r["v"])
        g = got[r["CreatedDate"]]
        assert g["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert g[col] in vals[lo - 1:hi]


def test_approx_top_locations_bound(spark, sf001):
    got = curated.approx_top_locations(spark, sf001).collect()
    exact = (curated.curated_posts(spark, sf001).where(F.col("user.location").isNotNull())
             .groupBy(F.col("user.location").alias("location")).count().collect())
    counts = sorted((r["count"] for r in exact), reverse=True)
    c5 = counts[min(4, len(counts) - 1)]
    by_loc = {r["location"]: r["count"] for r in exact}
    names = {r["location"] for r in got}
    assert len(got) <= 5
    assert all(loc in names for loc, c in by_loc.items() if c >= 1.05 * c5)
    assert all(by_loc[r["location"]] >= 0.95 * c5 and abs(r["posts"] - by_loc[r["location"]]) <= 0.02 * by_loc[r["location"]]
               for r in got)


def test_curate_refuses_a_type_conflict(spark, tmp_path):
    listing = spark.createDataFrame([("a.json", 1, None, 1), ("b.json", 1, None, 2)], LISTING)
    root = str(tmp_path)
    job = CurateJob(spark, f"{root}/out", f"{root}/progress", "t_conflict")
    first = _lines(spark, [("a.json", '{"id": 1, "created_at": "x", "user": {"name": "a"}}')])
    job.run(first, listing.where("path = 'a.json'"))
    # The same field arrives as text in a later run: the run fails before writing.
    second = _lines(spark, [("b.json", '{"id": 2, "created_at": "x", "user": "someone"}')])
    fresh_job = CurateJob(spark, f"{root}/out", f"{root}/progress", "t_conflict")
    try:
        fresh_job.run(second, listing)
        raise AssertionError("expected a type conflict")
    except ValueError as exc:
        assert "user" in str(exc)
    assert spark.read.parquet(f"{root}/out").count() == 1


def test_tag_untagged_covers_exactly_the_untagged_rows(spark, sf001):
    got = language.tag_untagged_posts(spark, sf001)
    want = curated.curated_posts(spark, sf001).where(F.col("lang").isNull() | (F.col("lang") == "und"))
    assert got.count() == want.count()
    assert got.select("id", "lang").exceptAll(want.select("id", "lang")).count() == 0
    assert {r["predicted"] for r in got.select("predicted").distinct().collect()} <= set(language.LANGUAGE_TAGS)


def test_write_posts_partitioned_layout(spark, sf001):
    import collections
    import os

    from postlake.plans import layout

    out = layout.write_posts_partitioned(spark, sf001)
    files = [f.replace("file:", "") for f in out.inputFiles()]
    leaves = collections.Counter(os.path.dirname(f) for f in files)
    assert leaves and max(leaves.values()) <= 2
    for leaf in leaves:
        parent, last = os.path.split(leaf)
        assert last.startswith("lang=") and os.path.basename(parent).startswith("CreatedDate=")
    root = os.path.dirname(os.path.dirname(next(iter(leaves))))
    assert not any("_SUCCESS" in names for _, _, names in os.walk(root))
    assert out.count() == spark.read.parquet(os.path.join(sf001, "posts.parquet")).count()


def test_cap_files_per_partition_bounds(spark, sf001):
    import os

    from postlake.plans import layout

    rows = layout.cap_files_per_partition(spark, sf001).collect()
    assert rows and all(1 <= r["files"] <= 3 for r in rows)
    assert sum(r["rows"] for r in rows) == spark.read.parquet(os.path.join(sf001, "posts.parquet")).count()
    assert len({r["CreatedDate"] for r in rows}) == len(rows)


def test_daily_runs_read_the_files_of_their_day_only(spark, tmp_path):
    # Made-up lines of two days, all in one file of the table.
    feed = [(f"raw/2024-03-{14 + i % 2}/a.json", f'{{"id": {i}}}') for i in range(400)]
    spark.createDataFrame(feed, "path string, value string").coalesce(1).write.parquet(f"{tmp_path}/feed_messages.parquet")
    listing = [(k, path, 9, dt.datetime(2024, 3, 16)) for k, path in enumerate(sorted({path for path, _ in feed}))]
    spark.createDataFrame(listing, "file_id bigint, path string, size_bytes bigint, modified_at timestamp").write.parquet(f"{tmp_path}/raw_files.parquet")
    lines, files, days = jobs.files_by_day(spark, str(tmp_path))
    assert days == [dt.date(2024, 3, 14), dt.date(2024, 3, 15)]
    for k, day in enumerate(days):
        today, listed = jobs.of_day(day, lines, files)
        assert sorted(map(tuple, today.collect())) == sorted(feed[k::2]) and listed.count() == 1
        read = [r[0] for r in today.select(F.input_file_name()).distinct().collect()]
        assert all(f"folder_date={day}" in f for f in read) and len(read) == spark.sparkContext.defaultParallelism
        assert "PartitionFilters: [isnotnull(folder_date" in today._jdf.queryExecution().executedPlan().toString()


def test_a_run_over_new_files_only_needs_no_path_ranges(spark, tmp_path, monkeypatch):
    from postlake.plans import curate

    asked = []
    monkeypatch.setattr(curate, "path_ranges", lambda *args: asked.append(args) or path_ranges(*args))
    lines = _lines(spark, [(f"{name}.json", f'{{"id": {k}}}') for k, name in enumerate("abc")])
    listing = spark.createDataFrame([(f"{name}.json", 1, None, k) for k, name in enumerate("abc")] + [("_SUCCESS", 0, None, 9)], LISTING)
    job = CurateJob(spark, f"{tmp_path}/out", f"{tmp_path}/progress", "t_new_only")
    assert job.run(lines, listing.where("path in ('b.json', '_SUCCESS')")).written == 1 and not asked
    assert job.run(lines, listing).written == 2 and len(asked) == 1  # b.json lies between the new files
    assert sorted(r["id"] for r in spark.table("t_new_only").collect()) == [0, 1, 2]
