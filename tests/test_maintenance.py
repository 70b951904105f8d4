"""Upkeep of curated tables, on feed messages made up for the tests."""

import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from postlake.plans import jobs, specs
from postlake.plans.curate import CurateJob, whole_listing

DAY = "Thu Mar 14 10:00:00 +0000 2024"
FEED = "seq bigint, received_at timestamp, path string, line_no int, value string"


def _feed(spark, root, values, path="raw/2024/03/14/a.json"):
    rows = [(i, dt.datetime(2024, 3, 14), path, i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{root}/feed_messages.parquet")


def _post(i, **more):
    extra = "".join(f', "{k}": {v}' for k, v in more.items())
    return f'{{"id": {i}, "created_at": "{DAY}"{extra}}}'


def test_run_numbers_and_table_folders_need_no_jobs(spark, tmp_path):
    job = CurateJob(spark, f"{tmp_path}/out", f"{tmp_path}/progress", "t_numbers")
    assert job.next_run_id() == 1
    for k in range(2):
        lines = spark.createDataFrame([(f"{k}.json", _post(k))], "path string, value string")
        job.run(lines, whole_listing(lines))
    spark.sparkContext.setJobGroup(str(tmp_path), "lookups")
    try:
        assert job.next_run_id() == 3 and job.out_root.endswith("/out")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_quarantine_report_names_the_reason(spark, tmp_path):
    _feed(spark, tmp_path, [_post(1), " ", "", "{bad", "{bad", '{"id": 1}] x', "null", "[1]", "3", '"s"', "{}", '{"a": 1, "a": 2}'])
    got = {r["reason"]: r["lines"] for r in jobs.curate_quarantine_report(spark, str(tmp_path)).collect()}
    assert got == {"not_json": 3, "not_object": 4}


def test_language_mix_adds_up_to_the_match_counts(spark, sf001):
    mix = specs.spec_language_mix(spark, sf001)
    kept = {r["spec_id"]: r["n"] for r in mix.where("kept").groupBy("spec_id").agg(F.sum("posts").alias("n")).collect()}
    counts = {r["spec_id"]: r["matches"] for r in specs.spec_match_counts(spark, sf001).collect()}
    assert kept == {k: n for k, n in counts.items() if n}
    assert mix.where("not kept").count() > 0
