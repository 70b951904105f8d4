"""What rises: hashtags of the week, and words that capture specs could track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.text import text_tokens
from postlake.operators import filters as flt
from postlake.operators.topk import top_per_group
from postlake.plans.curated import curated_posts, hashtags_per_day
from postlake.plans.specs import load_specs
from postlake.session import stored


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every day, the ``k`` hashtags whose posts rose most over their daily mean of the seven days before."""
    counts = hashtags_per_day(spark, data_dir).where("CreatedDate is not null")
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("CreatedDate")).rangeBetween(-7, -1)
    rises = (counts.withColumn("week_before", F.coalesce(F.sum("posts").over(week), F.lit(0)).cast("long"))
             .withColumn("rise", 7 * F.col("posts") - F.col("week_before")).where("rise > 0"))
    return top_per_group(rises, ["CreatedDate"], [F.desc("rise"), F.asc("hashtag")], k).select(
        "CreatedDate", "hashtag", "posts", "week_before", "rank")


def suggest_spec_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every valid capture spec, up to ``k`` words that the posts it matches use more than
    all posts in its languages do, and that it doesn't track yet.

    ``surplus`` is how many more matched posts have the word than would if
    they were any posts in those languages.
    """
    specs = stored(flt.valid_specs(load_specs(spark, data_dir)), "specs")
    posts = stored(curated_posts(spark, data_dir).select("text", "lang", "coordinates", "place", F.monotonically_increasing_id().alias("post")), "posts")
    hits = stored(flt.match_specs(posts, specs, "post"), "spec-hits")
    words = posts.select("post", "lang", F.explode(text_tokens(F.col("text"))).alias("word"))
    matched = (hits.join(words, ["post"]).groupBy("spec_id", "word").agg(F.count(F.lit(1)).alias("matched"))
               .join(flt.spec_terms(specs).withColumnRenamed("term", "word"), ["spec_id", "word"], "left_anti"))

    # Posts in a spec's languages are added up from counts by language.
    langs = specs.select("spec_id", F.explode(F.array_distinct("eff_languages")).alias("lang"))
    by_word = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    totals = matched.join(langs, ["spec_id"]).join(by_word, ["lang", "word"]).groupBy("spec_id", "word").agg(
        F.first("matched").alias("matched"), F.sum("n").alias("total"))
    base = langs.join(posts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), ["lang"]).groupBy("spec_id").agg(F.sum("n").alias("base"))
    sizes = base.join(hits.groupBy("spec_id").agg(F.count(F.lit(1)).alias("hits")), ["spec_id"])

    def exact(c: str):
        return F.col(c).cast("decimal(19,0)")

    surplus = (exact("matched") * exact("base") - exact("total") * exact("hits")).alias("scaled")
    rises = totals.join(sizes, ["spec_id"]).select("spec_id", "word", "matched", "total", "base", surplus).where("scaled > 0")
    return top_per_group(rises, ["spec_id"], [F.desc("scaled"), F.asc("word")], k).select(
        "spec_id", "word", "rank", "matched", "total", (F.col("scaled").cast("double") / F.col("base")).alias("surplus"))
