"""Author and quality questions on rows made up for the tests."""

import datetime as dt

from postlake.plans import profiles

USER = "user struct<id:bigint,location:string,statuses_count:bigint>"


def test_author_location_changes(spark, tmp_path):
    rows = [(5, (1, "B", 0)), (5, (1, "A", 0)), (9, (1, "B", 0)), (7, (1, "c", 0)), (1, (2, "x", 0)), (2, (2, "x", 1)),
            (1, (3, None, 0)), (2, (3, "", 0)), (3, (3, " ", 0)), (4, (3, "", 0)), (1, None), (1, (None, "q", 0))]
    spark.createDataFrame(rows, f"id bigint, {USER}").write.parquet(f"{tmp_path}/profile_posts.parquet")
    got = {tuple(r) for r in profiles.author_location_changes(spark, str(tmp_path)).collect()}
    assert got == {(1, 3, "A", "B"), (3, 2, "", "")}


def test_curated_quality_counts_every_rule(spark, tmp_path):
    day, good = "Thu Mar 14 10:00:00 +0000 2024", (1, "x", 5)
    rows = [(1, day, "t", 0, 0, None, good), (1, day, "t", 0, 0, None, good), (2, day, None, -1, None, (200.0, 0.0), good),
            (2, None, "t", 0, 0, (180.0, -90.0), None), (3, day, "t", 0, 0, (float("nan"), 1.0), (1, "x", -1))]
    spark.createDataFrame(rows, "id bigint, created_at string, text string, repost_count bigint, favorite_count bigint, "
                          f"coordinates struct<lon:double,lat:double>, {USER}").write.parquet(f"{tmp_path}/posts.parquet")
    got = {(r["CreatedDate"], r["rule"]): (r["posts"], r["broken"]) for r in profiles.check_curated_quality(spark, str(tmp_path)).collect()}
    d = dt.date(2024, 3, 14)
    assert {k[1]: v for k, v in got.items() if k[0] == d} == {
        "no_date": (3, 0), "no_author": (3, 0), "no_text": (3, 1), "repeated_id": (3, 1), "negative_count": (3, 2), "bad_point": (3, 2)}
    assert {k[1]: v for k, v in got.items() if k[0] is None} == {
        "no_date": (1, 1), "no_author": (1, 1), "no_text": (1, 0), "repeated_id": (1, 1), "negative_count": (1, 0), "bad_point": (1, 0)}
