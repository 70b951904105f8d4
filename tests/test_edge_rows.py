"""Small rows with known answers for cases that broke jobs before.  All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postlake.functions import messages as msg
from postlake.functions.csvtext import parse_csv_bodies
from postlake.functions.geo import cells_of_rect
from postlake.functions.text import split_terms, split_terms_col
from postlake.operators.topk import first_per_group
from postlake.plans import curated, feed, rawzone
from postlake.plans.curate import CurateJob
from postlake.plans.jobs import capture_days
from postlake.sinks.files import read_format, read_partitioned, write_format, write_partitioned
from postlake.streaming import feed_jobs
from postlake.streaming.capture import run_capture
from postlake.streaming.source import feed_stream


def kinds(spark, *values):
    df = msg.classify(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string"))
    return [r["kind"] for r in df.orderBy("i").collect()]


def test_trailing_text_is_corrupt_and_repeated_keys_are_not(spark):
    got = kinds(spark, '{"id":1}', '{"id":1}] xyz', '{"id":1}} xyz', '{"id":1} xyz', '{"id":1,"id":2}', '[]', '{"id":1},"w":2')
    assert got == ["post", "corrupt", "corrupt", "corrupt", "post", "other", "corrupt"]


def test_answers_follow_a_rewritten_table(spark, tmp_path, sf001):
    root, source = str(tmp_path), spark.read.parquet(os.path.join(sf001, "posts.parquet"))
    for place in ("Here", "There"):
        rows = source.limit(50).withColumn("user", F.col("user").withField("location", F.lit(place)))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/posts.parquet")
        assert [r["location"] for r in curated.top_locations(spark, root).collect()] == [place]


def run_curate(spark, root, *days):
    job = CurateJob(spark, f"{root}/out", f"{root}/progress", f"edge_{os.path.basename(root).replace('-', '_')}")
    reports = []
    for day, lines in enumerate(days):
        path = f"landing/{day}.json"
        text = spark.createDataFrame([(path, v) for v in lines], "path string, value string")
        listing = spark.createDataFrame([(path, 1, day)], "path string, size_bytes bigint, file_id bigint").withColumn(
            "modified_at", F.current_timestamp())
        reports.append(job.run(text, listing))
    return job, reports


def test_fields_inside_arrays_reach_the_sql_table(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1,"e":[{"a":1}]}'], ['{"id":2,"e":[{"a":1,"b":7}]}'])
    assert [tuple(r) for r in spark.sql(f"SELECT id, e[0].b FROM {job.table} ORDER BY id").collect()] == [(1, None), (2, 7)]


def test_whole_numbers_fit_a_decimal_column(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1,"x":10.5}'], ['{"id":2,"x":10}'])
    assert [r["x"] for r in spark.sql(f"SELECT x FROM {job.table} ORDER BY id").collect()] == [10.5, 10.0]


def test_keys_that_differ_in_case_are_two_columns(spark, tmp_path):
    job, _ = run_curate(spark, str(tmp_path), ['{"id":1,"Lang":"A","lang":"b"}'])
    row = spark.sql(f"SELECT * FROM {job.table}").first().asDict()
    assert (row["Lang"], row["lang_2"]) == ("A", "b")


def test_counts_of_a_curate_run(spark, tmp_path):
    _, (report,) = run_curate(spark, str(tmp_path), ['{"id":1}', '{"id": 1}', '{"id":2}', "{bad"])
    assert (report.read, report.corrupt, report.deduped, report.written) == (4, 1, 2, 2)


def test_csv_text_keeps_every_character(spark):
    body = '﻿id,text\r\n1,"a ""b"", c\r\nd"\r\n\r\n2,lone\rreturn\r\n3,""\r\n4,\r\n5,' + "x" * 200_000
    df = parse_csv_bodies(spark.createDataFrame([(9, body), (8, "id,text\n"), (7, None)], "file_id bigint, body string"), ["id", "text"])
    rows = [(r["record_no"], r["id"], r["text"]) for r in df.orderBy("record_no").collect()]
    assert rows == [(1, "1", 'a "b", c\r\nd'), (2, "2", "lone\rreturn"), (3, "3", ""), (4, "4", None), (5, "5", "x" * 200_000)]
    assert "Python" not in df._jdf.queryExecution().toString()


def test_second_scan_returns_nothing(spark, sf001, tmp_path):
    first = rawzone.take_new_files(spark, sf001, str(tmp_path))
    assert first.count() > 0
    assert rawzone.take_new_files(spark, sf001, str(tmp_path)).count() == 0
    assert first.count() == rawzone.scan_new_files(spark, sf001).count()


def test_place_across_the_date_line_has_cells(spark):
    row = spark.range(1).select(cells_of_rect(*[F.lit(float(x)) for x in (175, -5, -175, 5)]).alias("c")).first()
    assert {c["cx"] for c in row["c"]} >= {17, -18}


@pytest.mark.parametrize("terms", ["a　b", "a b\t c", "", "a b"])
def test_terms_split_alike_everywhere(spark, terms):
    got = spark.createDataFrame([(terms,)], "t string").select(split_terms_col(F.col("t"))).first()[0]
    assert got == split_terms(terms)


def test_csv_files_give_back_every_text(spark, tmp_path):
    rows = [(1, "\\N"), (2, None), (3, ""), (4, 'a"b, c\n d '), (5, " x ")]
    df = spark.createDataFrame(rows, "id int, text string")
    write_format(df, str(tmp_path / "csv"), "csv")
    assert sorted(map(tuple, read_format(spark, str(tmp_path / "csv"), "csv", df.schema).collect())) == rows


SAME = ['{"id":1,"x":1,"t":"a"}', '{ "t":"\\u0061", "x":1.0, "id":1, "n":null}', '{"n":null,"id":1,"x":1,"t":"a","m":null}']
OTHER = ['{"id":1,"x":"1","t":"a"}', '{"id":1,"x":1.5,"t":"a"}', '{"id":1,"x":1,"t":"a","d":{"n":null}}',
         '{"id":1,"x":1,"t":"a","d":[null]}', '{"id":1,"x":1,"t":":null,"}', '{"id":1,"x":1,"t":"\\"n\\":null,"}']


def test_version_key_tells_versions_apart(spark):
    df = spark.createDataFrame([(v,) for v in SAME + OTHER], "value string")
    keys = [r[0] for r in df.select(msg.version_key(F.try_parse_json("value"))).collect()]
    assert len(set(keys[:len(SAME)])) == 1 and len(set(keys)) == 1 + len(OTHER)


def feed_file(spark, folder, name, values, first_seq, day=1):
    """One message file with the given values, older than files named later."""
    rows = [(first_seq + i, dt.datetime(2024, 3, day), name, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq bigint, received_at timestamp, path string, line_no int, value string")
    df.coalesce(1).write.mode("append").parquet(folder)
    return df


def test_deliveries_count_versions_of_unlike_kinds(spark, tmp_path):
    feed_file(spark, str(tmp_path / "feed_messages.parquet"), "a", SAME + OTHER[:2], 10)
    assert [tuple(r) for r in feed.delivery_duplicates(spark, str(tmp_path)).collect()] == [(1, 5, 3, 10, 14)]


def test_redelivery_after_restart_with_new_types(spark, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    feed_file(spark, src, "a", ['{"id":1,"x":1}'], 0)
    feed_jobs.run_dedup_deliveries(spark, src, out, ck)
    feed_file(spark, src, "b", ['{"id":1,"x":1}', '{"id":2,"x":2.5}'], 1)
    feed_jobs.run_dedup_deliveries(spark, src, out, ck)
    assert sorted(map(tuple, feed_jobs.read_first_deliveries(spark, out).collect())) == [(0, 1), (2, 2)]


def test_curate_keeps_versions_of_unlike_kinds(spark, tmp_path):
    job, (report,) = run_curate(spark, str(tmp_path), SAME + OTHER[:1] + ['{"id":2}'])
    assert report.written == 3 and spark.table(job.table).where("id = 1").count() == 2


def test_key_presence_counts_posts_once(spark, tmp_path):
    feed_file(spark, str(tmp_path / "feed_messages.parquet"), "a", ['{"id":1,"x":null}', '{"id":2}', "[]"], 0)
    got = feed.key_presence_by_file(spark, str(tmp_path)).select("path", "key", "present", "non_null", "posts")
    assert sorted(map(tuple, got.collect())) == [("a", "id", 2, 2, 2), ("a", "x", 1, 0, 2)]


def test_key_presence_of_repeated_keys(spark, tmp_path):
    feed_file(spark, str(tmp_path / "feed_messages.parquet"), "a", ['{"id":1,"x":1,"x":null}', '{"id":2,"x":null,"x":3}'], 0)
    got = feed.key_presence_by_file(spark, str(tmp_path)).select("key", "present", "non_null", "posts")
    assert sorted(map(tuple, got.collect())) == [("id", 2, 2, 2), ("x", 2, 1, 2)]


def test_empty_partition_values_come_back(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, "en")]
    df = spark.createDataFrame(rows, "id int, lang string")
    write_partitioned(df, str(tmp_path / "out"), "lang", n=1)
    assert sorted(map(tuple, read_partitioned(spark, str(tmp_path / "out"), df.schema, "lang").collect())) == rows


def test_capture_stops_reading_when_its_budget_is_spent(spark, tmp_path):
    src = str(tmp_path / "feed")
    for k in range(6):
        feed_file(spark, src, str(k), [str(10 * k + i) for i in range(10)], 10 * k)
    for f in os.listdir(src):  # files arrive in the order of their messages
        if f.endswith(".parquet"):
            first = spark.read.parquet(f"{src}/{f}").agg(F.min("seq")).first()[0]
            os.utime(f"{src}/{f}", (1_700_000_000 + first, 1_700_000_000 + first))
    read = []

    def note(df):
        read.extend(r["seq"] for r in df.select("seq").collect())
        return df

    taken = run_capture(spark, feed_stream(spark, src, files_per_batch=1), 15, str(tmp_path / "ck"), str(tmp_path / "log"),
                        raw_root=str(tmp_path / "raw"), select=note)
    assert sorted(r["seq"] for r in taken.collect()) == list(range(15))
    assert sorted(r["value"] for r in spark.read.text(str(tmp_path / "raw")).collect()) == sorted(map(str, range(15)))
    assert sorted(read) == list(range(20))


def test_daily_capture_stopped_before_its_log_runs_again(spark, tmp_path):
    messages = feed_file(spark, str(tmp_path / "feed"), "a", list("abc"), 0).unionByName(
        feed_file(spark, str(tmp_path / "feed"), "b", list("de"), 3, day=2))
    capture_days(messages.where("seq < 3"), 2, str(tmp_path / "run"))
    os.rename(tmp_path / "run/log", tmp_path / "run/lost-log")
    for _ in range(2):
        log = capture_days(messages, 2, str(tmp_path / "run"))
    assert sorted(r["seq"] for r in log.collect()) == [0, 1, 3, 4]
    assert sorted(r["value"] for r in spark.read.text(str(tmp_path / "run/raw")).collect()) == list("abde")


def test_first_rows_of_a_hot_group(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 100 == 0, "b").otherwise("a").alias("g"), "id")
    got = first_per_group(df, ["g"], "id", 2000).groupBy("g").agg(F.count("*"), F.max("id"), F.max("position"))
    assert sorted(map(tuple, got.collect())) == [("a", 2000, 2020, 2000), ("b", 50, 4900, 50)]


def test_leaves_of_keys_that_hold_objects_and_values(spark, tmp_path):
    """Made-up posts whose keys change their kind and have unusual names."""
    posts = ['{"id":1,"x":1,"2fa":true,"n":1}', '{"id":2,"x":{"a":1,"b":[]},"a.b":"t","n":1.5,"o":{}}',
             '{"id":3,"x":[{"a":"s"},null],"m":1,"q`":null,"OBJECT":2}', '{"id":4,"m":"1","x":{"a":2.5},"q`":[[1]]}', '{"x":"no post"}', "broken"]
    rows = [(i, "p", i, v) for i, v in enumerate(posts)]
    spark.createDataFrame(rows, "seq bigint, path string, line_no bigint, value string").write.parquet(f"{tmp_path}/feed_messages.parquet")
    got = {r["field"]: r["type"] for r in feed.infer_feed_schema(spark, str(tmp_path)).collect()}
    assert got == {"id": "bigint", "x": "bigint", "2fa": "boolean", "n": "double", "x.a": "double", "x[].a": "string", "a.b": "string",
                   "m": "string", "q`[][]": "bigint", "OBJECT": "bigint"}
