"""Trends, suggested terms and the publication gate, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from postlake.plans import gate, trends

POSTS = ("id bigint, created_at string, text string, lang string, user struct<id:bigint,statuses_count:bigint>, coordinates struct<lon:double,lat:double>, "
         "place struct<west:double,south:double,east:double,north:double>, entities struct<hashtags:array<struct<text:string>>>, "
         "repost_count bigint, favorite_count bigint")
SPECS = ("spec_id bigint, terms string, boxes array<struct<west:double,south:double,east:double,north:double>>, "
         "languages array<string>, size int, active boolean")


def _at(day):
    return f"Thu Mar {day:02d} 10:00:00 +0000 2024"


def _post(i, day=14, text="t", lang="en", author=1, lon=None, tags=(), reposts=0):
    return (i, _at(day) if day else None, text, lang, (author, 5), None if lon is None else (lon, 1.0), None,
            ([(t,) for t in tags],), reposts, 0)


def _save(spark, root, rows):
    spark.createDataFrame(rows, POSTS).write.parquet(f"{root}/posts.parquet")


def test_trends_look_back_seven_calendar_days(spark, tmp_path):
    uses = [(1, "a"), (8, "A"), (8, "a"), (9, "a"), (16, "b"), (8, "b"), (17, "c"), (16, "c"), (None, "a")]
    rows = [_post(i, day, tags=(tag, tag.lower())) for i, (day, tag) in enumerate(uses)]
    _save(spark, tmp_path, rows + rows[:3])
    got = {(r["CreatedDate"].day, r["hashtag"]): (r["posts"], r["week_before"], r["rank"]) for r in trends.trending_hashtags(spark, str(tmp_path)).collect()}
    assert got == {(1, "a"): (1, 0, 1), (8, "a"): (2, 1, 1), (8, "b"): (1, 0, 2), (9, "a"): (1, 2, 1),
                   (16, "b"): (1, 0, 1), (16, "c"): (1, 0, 2), (17, "c"): (1, 1, 1)}


def test_suggested_terms_exceed_their_share(spark, tmp_path):
    texts = ["storm wind rain", "Storm WIND wind", "storm sun", "sun rain", "sun", None]
    _save(spark, tmp_path, [_post(i, text=t) for i, t in enumerate(texts)] + [_post(0, text=texts[0]), _post(9, text="storm wind", lang="de"),
                                                                             _post(10, text="wind", lang=None)])
    spark.createDataFrame([(1, "#Storm", None, None, None, False), (2, "storm", None, ["de", "en", "en"], 5, True), (3, None, None, None, 5, True),
                           (4, "nothing", None, None, 5, True)], SPECS).write.parquet(f"{tmp_path}/capture_specs.parquet")
    got = {(r["spec_id"], r["word"]): (r["rank"], r["matched"], r["total"], round(r["surplus"], 9))
           for r in trends.suggest_spec_terms(spark, str(tmp_path)).collect()}
    # Spec 1 matches 3 of 6 English posts; spec 2 matches 4 of 7.
    assert got == {(1, "wind"): (1, 2, 2, 1.0), (2, "wind"): (1, 3, 3, round(3 - 12 / 7, 9))}


def test_days_with_too_many_faults_are_held(spark, tmp_path):
    rows = [_post(i, 1, text=None if i == 0 else "t") for i in range(20)]  # exactly 5 % without text
    rows += [_post(100 + i, 2, text=None if i == 0 else "t", reposts=-1 if i < 2 else 0) for i in range(19)]
    rows += [_post(200, None), _post(300, 3), _post(300, 3)]
    _save(spark, tmp_path, rows)
    got = {r["CreatedDate"]: (r["posts"], r["published"], r["failed_rules"]) for r in gate.publish_checked_days(spark, str(tmp_path)).collect()}
    assert got == {dt.date(2024, 3, 1): (20, 20, []), dt.date(2024, 3, 2): (19, 0, ["no_text", "negative_count"]),
                   dt.date(2024, 3, 3): (1, 1, []), None: (1, 0, ["no_date"])}


def test_held_rows_are_kept_and_all_days_may_be_held(spark, tmp_path):
    rows = spark.createDataFrame([_post(i, 2, text=None) for i in range(3)], POSTS).withColumn("CreatedDate", F.lit(dt.date(2024, 3, 2)))
    days = gate.publish_good_days(rows, "t_all_held", f"{tmp_path}/out")
    assert [tuple(r) for r in days.collect()] == [(dt.date(2024, 3, 2), 3, ["no_text"])]
    assert spark.table("t_all_held").count() == 0
    assert sorted(map(str, spark.read.schema(rows.schema).parquet(f"{tmp_path}/out/held").collect())) == sorted(map(str, rows.collect()))
