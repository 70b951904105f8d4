"""Capture-spec checks and spec-driven filters over posts and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import filters as flt
from postlake.plans.curated import curated_posts
from postlake.plans.feed import feed_posts
from postlake.session import read_table


def load_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_specs")


def get_spec(spark: SparkSession, data_dir: str, spec_id: int) -> flt.CaptureSpec:
    """One spec's arguments (a single small row) as a ``CaptureSpec``."""
    rows = load_specs(spark, data_dir).where(F.col("spec_id") == spec_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"capture spec {spec_id} not found")
    return flt.CaptureSpec.from_row(rows[0])


def validate_capture_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spec with ``valid`` and its sorted problem codes."""
    return flt.check_specs(load_specs(spark, data_dir)).select("spec_id", "valid", "problems")


def filter_keywords(spark: SparkSession, data_dir: str, spec_id: int = 1002) -> DataFrame:
    spec = get_spec(spark, data_dir, spec_id)
    posts = read_table(spark, data_dir, "posts")
    return flt.filter_keywords(posts, spec.terms).select("id", "text")


def filter_locations(spark: SparkSession, data_dir: str, spec_id: int = 1003) -> DataFrame:
    spec = get_spec(spark, data_dir, spec_id)
    posts = read_table(spark, data_dir, "posts")
    return flt.filter_locations(posts, spec.boxes).select(
        "id", F.col("coordinates.lon").alias("lon"), F.col("coordinates.lat").alias("lat"))


def filter_languages(spark: SparkSession, data_dir: str, spec_id: int = 1003) -> DataFrame:
    spec = get_spec(spark, data_dir, spec_id)
    posts = read_table(spark, data_dir, "posts")
    return flt.filter_languages(posts, spec.effective_languages).select("id", "lang")


def filter_feed(spark: SparkSession, data_dir: str, spec_id: int = 1002) -> DataFrame:
    """(keyword or box) and language; a spec with neither terms nor boxes raises."""
    spec = get_spec(spark, data_dir, spec_id)
    posts = read_table(spark, data_dir, "posts")
    return flt.filter_feed(posts, spec).select("id", "lang")


def spec_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, spec_id) for every feed post message a valid spec matches, in one pass."""
    posts = feed_posts(spark, data_dir)
    return flt.match_specs(posts, flt.valid_specs(load_specs(spark, data_dir)), "seq")


def spec_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching feed post messages per valid spec, zero counts included."""
    specs = flt.valid_specs(load_specs(spark, data_dir)).select("spec_id")
    counts = spec_matches(spark, data_dir).groupBy("spec_id").agg(F.count(F.lit(1)).alias("matches"))
    return (specs.join(counts, ["spec_id"], "left")
            .select("spec_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


def spec_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid spec and language tag, the feed posts with its keywords or in its
    boxes, and whether the spec's language list keeps them."""
    specs = flt.valid_specs(load_specs(spark, data_dir))
    hits = flt.match_any_language(feed_posts(spark, data_dir), specs, "seq").distinct()
    counts = hits.groupBy("spec_id", "lang").agg(F.count(F.lit(1)).alias("posts"))
    kept = F.coalesce(F.array_contains("eff_languages", F.col("lang")), F.lit(False))
    return (counts.join(specs.select("spec_id", "eff_languages"), ["spec_id"])
            .select("spec_id", "lang", "posts", kept.alias("kept")))


def box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated posts inside each valid box of each spec, zero counts included."""
    specs = load_specs(spark, data_dir)
    boxes = flt.spec_boxes(specs)
    posts = curated_posts(spark, data_dir).withColumn("_row", F.monotonically_increasing_id())
    hits = flt.posts_in_boxes(posts, boxes, "_row")
    counts = hits.groupBy("spec_id", "box_no").agg(F.count(F.lit(1)).alias("posts"))
    return (boxes.select("spec_id", "box_no").join(counts, ["spec_id", "box_no"], "left")
            .select("spec_id", "box_no", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))
