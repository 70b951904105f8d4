"""Curated tables under change: wider columns, several jobs, new files only, odd partition values.
All rows are made up for the tests."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postlake.plans import curate as cj
from postlake.plans.curate import CurateJob, RunInProgress
from postlake.session import create_new_file
from postlake.sinks.files import write_partitioned
from postlake.sources.listing import path_ranges
from postlake.sources.tables import files_table, publish_table, table_location
from tests.test_edge_rows import run_curate


def more(spark, job, k, lines, **options):
    path = f"landing/{k}.json"
    text = spark.createDataFrame([(path, v) for v in lines], "path string, value string")
    listing = spark.createDataFrame([(path, 1, k)], "path string, size_bytes bigint, file_id bigint").withColumn(
        "modified_at", F.current_timestamp())
    return job.run(text, listing, **options)


def values(spark, job, column="x"):
    return [r[0] for r in spark.sql(f"SELECT {column} FROM {job.table} ORDER BY id, {column}").collect()]


BIG = 9007199254740993


def test_whole_numbers_then_fractions(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), [f'{{"id":{BIG},"x":{BIG},"u":{{"n":[1]}}}}'])
    first_files = set(spark.table(job.table).inputFiles())
    more(spark, job, 9, [f'{{"id":{BIG + 1},"x":10.5,"u":{{"n":[2.5]}}}}', f'{{"id":{BIG + 2},"x":{BIG}}}', f'{{"id":{BIG + 2},"x":{BIG - 1}}}'])
    assert values(spark, job) == [BIG, Decimal("10.5"), BIG - 1, BIG]  # exact, and rows that differ in a large number stay apart
    assert values(spark, job, "id") == [BIG, BIG + 1, BIG + 2, BIG + 2]
    assert values(spark, job, "u.n[0]") == [1, Decimal("2.5"), None, None]
    assert first_files < set(spark.table(job.table).inputFiles())  # no file was written anew


def test_large_numbers_beside_fractions_in_one_run(spark, tmp_path):
    _, (report,) = run_curate(spark, str(tmp_path), [f'{{"id":1,"x":{BIG}}}', f'{{"id":1,"x":{BIG - 1}}}', '{"id":1,"x":0.5}', '{"x":0.50,"id":1}'])
    assert report.written == 3


def test_numbers_beyond_exact_columns(spark, tmp_path, monkeypatch):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1,"x":1}'])

    def stop(*_, **__):
        raise OSError("stopped while widening")

    with monkeypatch.context() as m:
        m.setattr(cj, "publish_table", stop)
        with pytest.raises(OSError):
            more(spark, job, 8, ['{"id":2,"x":1e300}'])
    assert values(spark, job) == [1]
    more(spark, job, 8, ['{"id":2,"x":1e300}'])
    more(spark, job, 9, ['{"id":3,"x":7}'])
    assert values(spark, job) == [1.0, 1e300, 7.0]
    with pytest.raises(ValueError, match="x"):
        more(spark, job, 10, ['{"id":4,"x":"text"}'])
    assert values(spark, job) == [1.0, 1e300, 7.0]


def test_a_new_catalog_finds_the_table(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1,"x":1}'], ['{"id":2,"x":0.5}'])
    later = CurateJob(spark, job.first_root, job.progress_root, "another_name")
    more(spark, later, 9, ['{"id":3,"x":2}'])
    assert values(spark, later) == [1, Decimal("0.5"), 2]


def test_two_jobs_take_turns(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1}'])
    other = CurateJob(spark, job.first_root, job.progress_root, job.table)
    assert [more(spark, j, k, [f'{{"id":{k},"f{k}":1}}']).run_id for k, j in enumerate((other, job, other, job), 2)] == [2, 3, 4, 5]
    assert values(spark, job, "id") == [1, 2, 3, 4, 5]
    assert job.progress().groupBy("path").count().where("count > 1").isEmpty() and job.progress().count() == 5


def test_a_run_during_another_is_refused(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1}'])
    assert create_new_file(spark, f"{job.progress_root}_claims/2-0")  # as a run that is being written leaves it
    with pytest.raises(RunInProgress):
        more(spark, job, 2, ['{"id":2}'])
    assert values(spark, job, "id") == [1]
    assert more(spark, job, 2, ['{"id":2}'], take_over=True).run_id == 2
    assert more(spark, job, 3, ['{"id":3}']).run_id == 3


def test_a_run_that_was_taken_over_cannot_commit(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1}'])
    with job._claimed(False) as (_, slow):
        more(spark, job, 2, ['{"id":2}'], take_over=True)
        assert create_new_file(spark, f"{slow[:-1]}5")
        with pytest.raises(RunInProgress):
            job._check_claim(slow)


def test_history_of_runs(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1}', '{"id": 1}', "{bad", " "], [" "])
    with pytest.raises(RuntimeError):
        more(spark, job, 5, ['{"id":2}'], fail_after_write=True)
    columns = "run_id, files, read, quarantined, deduped, written"
    assert sorted(map(tuple, spark.sql(f"SELECT {columns} FROM {job.table}_runs").collect())) == [(1, 1, 3, 1, 1, 1), (2, 1, 0, 0, 0, 0)]
    more(spark, job, 5, ['{"id":2}'])
    assert spark.sql(f"SELECT {columns} FROM {job.table}_runs WHERE run_id = 3").collect() == [(3, 1, 1, 0, 1, 1)]


def test_ranges_leave_out_committed_files(spark):
    days = [f"zone/{d:02}/{f}.json" for d in range(1, 10) for f in "abc"]
    new = [p for p in days if p[5:7] in ("02", "08", "09") or p == "zone/05/b.json"]
    listing = spark.createDataFrame([(p,) for p in [*days, "zone/03/_SUCCESS"]], "path string")
    fresh = spark.createDataFrame([(p,) for p in new], "path string")
    assert path_ranges(listing, fresh, new[0], new[-1]) == [
        ("zone/02/a.json", "zone/02/c.json"), ("zone/05/b.json", "zone/05/b.json"), ("zone/08/a.json", "zone/09/c.json")]
    assert len(path_ranges(listing, fresh, new[0], new[-1], most=2)) == 2
    assert path_ranges(fresh, fresh, new[0], new[-1]) == [(new[0], new[-1])]


def test_only_new_partitions_are_added(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1,"created_at":"Fri Mar 01 10:00:00 +0000 2024"}'])
    files = files_table(spark, job.table)
    os.makedirs(f"{tmp_path}/out/CreatedDate=2020-01-01/run_id=77")  # a listing of the folder would find it
    more(spark, job, 2, ['{"id":2,"created_at":"Sat Mar 02 10:00:00 +0000 2024"}', '{"id":3,"created_at":"?"}'])
    assert files_table(spark, job.table) == files
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {files}").collect()} == {
        "CreatedDate=2024-03-01/run_id=1", "CreatedDate=2024-03-02/run_id=2", "CreatedDate=__HIVE_DEFAULT_PARTITION__/run_id=2"}


def test_sql_finds_every_partition_value(spark, tmp_path):
    langs = ["", None, "007", "7", "es", "ES", " a/b=c% ", "it's", "back\\slash"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(langs)], "id int, lang string")
    write_partitioned(df, str(tmp_path / "t"), "lang", n=1)
    publish_table(spark, "odd_languages", str(tmp_path / "t"), df.schema, "lang")
    assert spark.table("odd_languages").columns == ["id", "lang"]
    for i, v in enumerate(langs):
        rows = spark.sql("SELECT id FROM odd_languages WHERE lang <=> :v", args={"v": v})
        assert [r[0] for r in rows.collect()] == [i], v
    plan = spark.sql("SELECT id FROM odd_languages WHERE lang = 'es'")._jdf.queryExecution().executedPlan().toString()
    assert "(lang#" in plan.split("PartitionFilters: [")[1] and "Union" not in plan
    assert table_location(spark, "odd_languages").endswith("/t")
    publish_table(spark, "odd_languages", str(tmp_path / "t"), df.schema, "lang", [["more"], [None]])


def test_one_day_questions_read_one_partition(spark, tmp_path, sf001):
    import datetime as dt

    from postlake.plans import curated

    source = spark.read.parquet(os.path.join(sf001, "posts.parquet")).limit(60)
    for place in ("Here", "There"):
        rows = source.withColumn("user", F.col("user").withField("location", F.lit(place))).withColumn(
            "created_at", F.lit("Thu Mar 14 10:00:00 +0000 2024"))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/posts.parquet")
        found = curated.daily_top_locations(spark, str(tmp_path), dt.date(2024, 3, 14))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(CreatedDate" in plan
        assert [r["location"] for r in found.collect()] == [place]  # a rewritten table has new answers
