"""Scheduled captures over a feed that grows between runs.  All messages are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlake.plans.captures import capture_and_curate_day, capture_run, captured
from postlake.plans.curate import CurateJob


def feed(spark, numbers, day=1):
    rows = [(i, dt.datetime(2024, 3, day, 12), f'{{"id":{i},\n"text":"word{i % 2}","lang":"en"}}') for i in numbers]
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, value string")


def test_every_run_has_its_own_budget(spark, tmp_path):
    root, numbers = str(tmp_path / "c"), [-5, *range(7, 40)]

    def take(run, upto):
        rows = capture_run(feed(spark, [i for i in numbers if i < upto]), 10, root, run, first_range=4)
        return sorted(r["seq"] for r in rows.collect())

    assert take("one", 20) == [-5, *range(7, 16)]
    assert take("one", 40) == [-5, *range(7, 16)]  # an ended run takes nothing more
    assert take("two", 20) == [16, 17, 18, 19]
    assert take("three", 40) == list(range(20, 30))
    assert captured(spark, root).count() == 24 == spark.read.text(f"{root}/raw").count()
    with pytest.raises(ValueError):
        capture_run(feed(spark, [1]), 0, root, "none")


def test_a_small_capture_reads_the_start_of_the_feed(spark, tmp_path):
    source = feed(spark, range(10**12, 10**12 + 3000))
    source.repartitionByRange(30, "seq").sortWithinPartitions("seq").write.parquet(str(tmp_path / "feed"))
    read = []

    def note(df):
        read.append(df.count())
        return df.where(F.col("seq") % 2 == 1)

    got = capture_run(spark.read.parquet(str(tmp_path / "feed")), 20, str(tmp_path / "c"), "one", note, first_range=25)
    assert sorted(r["seq"] for r in got.collect()) == [10**12 + i for i in range(1, 40, 2)]
    assert sum(read) < 200


def test_a_stopped_run_starts_again(spark, tmp_path, monkeypatch):
    from postlake.plans import captures

    root, source = str(tmp_path / "c"), feed(spark, range(30))

    def stop(value):
        raise OSError("stopped before landing")

    with monkeypatch.context() as m:
        m.setattr(captures, "one_line", stop)
        with pytest.raises(OSError):
            capture_run(source, 12, root, "one", first_range=5)
    assert captured(spark, root).count() == 0
    assert sorted(r["seq"] for r in capture_run(source, 12, root, "one", first_range=5).collect()) == list(range(12))
    assert spark.read.text(f"{root}/raw").count() == 12


def test_scheduled_days(spark, tmp_path):
    from postlake.operators.filters import valid_specs

    specs = valid_specs(spark.createDataFrame(
        [(1, "a", "word1", None, None, 3, True), (2, "b", "word0 word1", None, ["en"], 2, True)],
        "spec_id bigint, name string, terms string, boxes array<struct<west:double,south:double,east:double,north:double>>, "
        "languages array<string>, size bigint, active boolean"))
    messages = feed(spark, range(10)).union(feed(spark, range(20, 22), day=2))
    root = str(tmp_path / "s")
    job = CurateJob(spark, f"{root}/curated", f"{root}/progress", "scheduled_days")
    days = [dt.date(2024, 3, d) for d in (1, 2, 3, 1)]
    reports = [capture_and_curate_day(messages, specs, day, root, job) for day in days]
    assert [r and r.written for r in reports] == [4, 2, None, None]
    rows = spark.sql("SELECT run_id, id FROM scheduled_days ORDER BY id").collect()
    assert [tuple(r) for r in rows] == [(1, 0), (1, 1), (1, 3), (1, 5), (2, 20), (2, 21)]
