"""Operators on small hand-made rows, odd cases included."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postlake.functions import messages as msg
from postlake.functions.csvtext import parse_csv_bodies
from postlake.functions.dates import created_date
from postlake.operators import filters as flt
from postlake.operators.flatten import flatten_struct
from postlake.operators.nulls import drop_null_fields, kept_leaf_names
from postlake.sinks.files import parse_partition_spec, write_partitioned


def test_created_date_rules(spark):
    cases = [
        ("Fri May 14 23:59:59 +0000 2021", dt.date(2021, 5, 14)),
        ("Sat May 15 00:00:00 +0000 2021", dt.date(2021, 5, 15)),
        ("Sat May 15 02:00:00 +0530 2021", dt.date(2021, 5, 14)),
        ("Fri May 14 20:00:00 -0700 2021", dt.date(2021, 5, 15)),
        ("Thu Feb 29 12:00:00 +0000 2024", dt.date(2024, 2, 29)),
        ("Mon May 14 10:15:00 +0000 2021", dt.date(2021, 5, 14)),
        ("Tue Feb 30 10:00:00 +0000 2021", None),
        ("2021-05-14T10:15:00Z", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "created_at string, want date")
    got = df.select("want", created_date("created_at").alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert df.select(created_date("created_at")).first()[0] == dt.date(2021, 5, 14)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_message_kinds_and_exact_ids(spark):
    # Made-up feed messages covering broken and non-post deliveries.
    values = [
        ('{"id": 1393150000000000001, "text": "a"}', "post"),
        ('{\n "id": 2,\n "text": "\\u00e9"\n}', "post"),
        ('{"id": 1} trailing', "corrupt"),
        ("{bad", "corrupt"),
        ("", "corrupt"),
        ("   ", "corrupt"),
        ("null", "other"),
        ("[]", "other"),
        ('"keep-alive"', "other"),
        ('{"id": null, "x": 1}', "other"),
        ('{"delete": {"status": {"id": 5}}}', "delete"),
        ('{"limit": {"track": 3}}', "limit"),
        ('{"warning": {"code": "X"}}', "warning"),
        ('{"notice": 1}', "other"),
    ]
    df = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(values)], "seq long, value string, want string")
    rows = msg.decode(df).orderBy("seq").collect()
    assert [r["kind"] for r in rows] == [k for _, k in values]
    assert rows[0]["id"] == 1393150000000000001
    assert rows[1]["text"] == "é"
    assert msg.posts_only(df).count() == 2


def test_drop_null_fields_any_depth(spark):
    line = '{"id":1,"n":null,"e":[],"s":"","u":{"a":0,"z":null},"o":{"z":null},"r":[{"k":1,"z":null}]}'
    schema = "id bigint, n string, e array<string>, s string, u struct<a:bigint,z:string>, " \
             "o struct<z:string>, r array<struct<k:bigint,z:string>>"
    df = spark.createDataFrame([(line,), ('{"id": 2, "u": null}',)], "value string") \
        .select(F.from_json("value", schema).alias("j")).select("j.*")
    out = drop_null_fields(df)
    assert kept_leaf_names(out) == ["id", "s", "u.a", "r[].k"]
    assert out.count() == 2
    rows = out.orderBy("id").collect()
    assert rows[0]["u"]["a"] == 0 and rows[0]["s"] == ""
    assert rows[1]["u"] is None


def test_flatten_keeps_rows_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, ("a", ("x",))), (2, None)], "id bigint, user struct<name:string, p:struct<c:string>>")
    flat = flatten_struct(df, "user", keep=[("id", "post_id")])
    assert flat.columns == ["post_id", "name", "p_c"]
    assert flat.orderBy("post_id").collect()[1]["name"] is None
    with pytest.raises(ValueError):
        flatten_struct(df, "user", keep=[("id", "name")])


def test_keyword_whole_words(spark):
    texts = ["India wins", "#INDIA!", "@india hi", "India's", "Indiana", "india_gate", None, "(india)"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, text string")
    kept = {r["id"] for r in flt.filter_keywords(df, ["#India"]).collect()}
    assert kept == {0, 1, 2, 3, 7}
    with pytest.raises(ValueError):
        flt.filter_keywords(df, [])


def test_boxes_point_then_place(spark):
    schema = "id bigint, coordinates struct<lon:double,lat:double>, " \
             "place struct<west:double,south:double,east:double,north:double>"
    rows = [
        (1, (10.0, 5.0), None),                 # on the edge: kept
        (2, None, (9.0, 4.0, 11.0, 6.0)),       # no point, overlapping place: kept
        (3, (50.0, 50.0), (9.0, 4.0, 11.0, 6.0)),  # point outside, place overlaps: dropped
        (4, None, None),                        # neither: dropped
    ]
    df = spark.createDataFrame(rows, schema)
    kept = {r["id"] for r in flt.filter_locations(df, [(0.0, 0.0, 10.0, 5.0)]).collect()}
    assert kept == {1, 2}


def test_multi_spec_matcher_equals_single_spec_filters(spark, sf001):
    from postlake.plans.feed import feed_posts
    from postlake.plans.specs import get_spec, load_specs

    posts = feed_posts(spark, sf001)
    specs = flt.valid_specs(load_specs(spark, sf001))
    joined = flt.match_specs(posts, specs, "seq")
    for spec_id in (1002, 1003, 1005):
        spec = get_spec(spark, sf001, spec_id)
        one = posts.where(flt.spec_condition(spec, F.col("text"), F.col("coordinates"), F.col("place"), F.col("lang")))
        want = {r["seq"] for r in one.select("seq").collect()}
        got = {r["seq"] for r in joined.where(F.col("spec_id") == spec_id).collect()}
        assert got == want


def test_spec_problems(spark):
    specs = spark.createDataFrame([
        (1, "a #b", None, None, None),
        (2, "  ", None, None, 10),
        (3, "port-velmora", [(0.0, 0.0, 1.0, 1.0)], ["en"], 0),
        (4, None, [(20.0, 10.0, 10.0, 12.0)], None, None),
    ], "spec_id bigint, terms string, boxes array<struct<west:double,south:double,east:double,north:double>>, "
       "languages array<string>, size bigint")
    got = {r["spec_id"]: r["problems"] for r in flt.check_specs(specs).collect()}
    assert got == {1: [], 2: ["no_filter"], 3: ["bad_size", "bad_term"], 4: ["bad_box"]}


def test_csv_bodies(spark):
    # Made-up CSV export bodies with quoting, CRLF, a byte-order mark and odd rows.
    header = "id,created_at,text,lang,screen_name,location"
    b1 = "﻿" + header + "\r\n1,c,\"a, \"\"b\"\"\nline\",en,,\"\"\r\n2,c,short\r\n3,c,t,en,s,l,extra"
    b2 = header
    df = spark.createDataFrame([(10, b1), (11, b2)], "file_id bigint, body string")
    rows = parse_csv_bodies(df, header.split(",")).orderBy("record_no").collect()
    assert [r["record_no"] for r in rows] == [1, 2, 3]
    assert rows[0]["text"] == 'a, "b"\nline' and rows[0]["screen_name"] is None and rows[0]["location"] == ""
    assert rows[1]["n_fields"] == 3 and rows[1]["lang"] is None
    assert rows[2]["n_fields"] == 7 and rows[2]["location"] == "l"


def test_partitioned_write_caps_files(spark, tmp_path):
    assert parse_partition_spec(" CreatedDate , lang ") == ["CreatedDate", "lang"]
    df = spark.range(2000).select(F.col("id"), (F.col("id") % 3).alias("k"), F.lit(None).cast("string").alias("n"))
    out = str(tmp_path / "w")
    write_partitioned(df.repartition(16), out, ["k", "n"], n=2)
    for root, _, files in os.walk(out):
        data = [f for f in files if f.endswith(".parquet")]
        assert len(data) <= 2
        assert "_SUCCESS" not in files
    assert spark.read.parquet(out).count() == 2000


def test_scan_csv_keeps_text(spark, tmp_path):
    from postlake.sources.raw import scan_csv

    # Made-up export with quoting, an empty quoted field and a missing one.
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "x.csv").write_text('id,text\n1,"a,\n ""b"" "\n2,""\n3,\n', encoding="utf-8")
    rows = scan_csv(spark, str(tmp_path)).orderBy("id").collect()
    assert [(r["id"], r["text"]) for r in rows] == [("1", 'a,\n "b" '), ("2", ""), ("3", None)]


def test_scan_incremental_offers_only_new_files(spark, tmp_path):
    from postlake.sources.raw import scan_incremental

    raw, ck = tmp_path / "raw" / "2024-03-01", str(tmp_path / "ck")
    raw.mkdir(parents=True)
    (raw / "a.json").write_text('{"id": 1}\n')
    seen = []

    def collect(df, batch_id):
        seen.extend(r["path"].rsplit("/", 1)[-1] for r in df.collect())

    scan_incremental(spark, str(tmp_path / "raw"), ck, collect)
    scan_incremental(spark, str(tmp_path / "raw"), ck, collect)
    (raw / "b.json").write_text('{"id": 2}\n')
    scan_incremental(spark, str(tmp_path / "raw"), ck, collect)
    assert seen == ["a.json", "b.json"]


def test_count_stage_is_filled_by_the_write(spark, tmp_path):
    from postlake.operators.dedup import count_stage

    df, obs = count_stage(spark.range(10).dropDuplicates(), "written")
    df.write.parquet(str(tmp_path / "o"))
    assert obs.get["rows"] == 10
