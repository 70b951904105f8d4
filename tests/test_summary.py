"""The daily summary follows the curated table, on feed lines made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from postlake.plans import summary
from postlake.plans.curate import DYNAMIC, CurateJob, whole_listing
from postlake.sinks.files import write_partitioned


def _line(i, day, author=None):
    created = f'"Thu Mar {day:02d} 10:00:00 +0000 2024"' if day else "null"
    return f'{{"id": {i}, "created_at": {created}, "user": {{"id": {author or "null"}, "name": "n"}}}}'


def _days(spark, name):
    return {r["CreatedDate"] and r["CreatedDate"].day: (r["rows"], r["posts"], r["authors"], r["last_run_id"]) for r in spark.table(name).collect()}


def test_only_days_with_new_rows_are_counted(spark, tmp_path):
    job = CurateJob(spark, f"{tmp_path}/out", f"{tmp_path}/progress", "t_summary")
    root = f"{tmp_path}/days"
    assert summary.refresh_summary(job, root) == 0

    def run(name, values):
        lines = spark.createDataFrame([(name, v) for v in values], "path string, value string")
        job.run(lines, whole_listing(lines))
        return summary.refresh_summary(job, root)

    assert run("a.json", [_line(1, 1, 7), _line(2, 1, 7), _line(3, 2), _line(4, None, 8)]) == 3
    assert _days(spark, "t_summary_days") == {1: (2, 2, 1, 1), 2: (1, 1, 0, 1), None: (1, 1, 1, 1)}
    untouched = {f for f in spark.table("t_summary_days").inputFiles() if "2024-03-02" in f}
    # A late post with a known id and author, a new day, and one more post without a date.
    assert run("b.json", [_line(1, 1, 7), _line(5, 3, 9), _line(6, None, 8)]) == 3
    assert _days(spark, "t_summary_days") == {1: (3, 2, 1, 2), 2: (1, 1, 0, 1), 3: (1, 1, 1, 2), None: (2, 2, 1, 2)}
    assert untouched <= set(spark.table("t_summary_days").inputFiles())
    assert summary.refresh_summary(job, root) == 0
    assert summary.refresh_summary(job, f"{root}-anew", everything=True) == 4
    assert _days(spark, "t_summary_days") == {1: (3, 2, 1, 2), 2: (1, 1, 0, 1), 3: (1, 1, 1, 2), None: (2, 2, 1, 2)}


def test_summary_after_daily_runs(spark, tmp_path):
    feed = [("raw/2024-03-14/a.json", _line(1, 13, 7)), ("raw/2024-03-15/b.json", _line(2, 13, 7)), ("raw/2024-03-15/b.json", _line(3, 15, 8))]
    spark.createDataFrame(feed, "path string, value string").write.parquet(f"{tmp_path}/feed_messages.parquet")
    listing = whole_listing(spark.createDataFrame(feed, "path string, value string"))
    now = F.lit(dt.datetime(2024, 3, 16))
    listing.withColumns({"size_bytes": F.lit(9).cast("long"), "modified_at": now}).write.parquet(f"{tmp_path}/raw_files.parquet")
    spark.createDataFrame([], "path string").write.parquet(f"{tmp_path}/bookmarks.parquet")
    got = {tuple(r) for r in summary.refresh_daily_summary(spark, str(tmp_path)).collect()}
    assert got == {(dt.date(2024, 3, 13), 2, 2, 1, dt.date(2024, 3, 15)), (dt.date(2024, 3, 15), 1, 1, 1, dt.date(2024, 3, 15))}


def test_a_refresh_counts_new_rows_only(spark, tmp_path):
    job = CurateJob(spark, f"{tmp_path}/out", f"{tmp_path}/progress", "t_summary_new")
    for k, values in enumerate(([_line(1, 1, 7), _line(2, 1, 8), _line(3, 1)], [_line(1, 1, 7), _line(4, 1, 7)], [_line(4, 1, 9)])):
        lines = spark.createDataFrame([(f"{k}.json", v) for v in values], "path string, value string")
        job.run(lines, whole_listing(lines))
        if k != 1:  # the last refresh takes in two runs
            summary.refresh_summary(job, f"{tmp_path}/days")
        if k == 0:
            # Marks the known counts, which a count of the whole day would replace.
            marked = spark.createDataFrame([(1003, 1003, 1002, 1, dt.date(2024, 3, 1))], summary.SUMMARY_DAYS)
            write_partitioned(marked, f"{tmp_path}/days", ["CreatedDate"], mode="overwrite", options=DYNAMIC)
            spark.catalog.refreshTable("t_summary_new_days")
    assert _days(spark, "t_summary_new_days") == {1: (1006, 1004, 1003, 3)}
