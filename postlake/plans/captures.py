"""Scheduled captures from a feed that is kept in order of ``seq``.

Each run has a budget of its own and goes on where the last run stopped.  It
looks at ranges of message numbers that grow until the budget is spent, so a
capture of a hundred messages reads the start of a large feed and no more.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.functions.dates import utc_date
from postlake.operators import filters as flt
from postlake.operators.topk import first_per_group, take_first
from postlake.plans.curate import CurateJob, RunReport, _read_or_none
from postlake.plans.feed import posts_of
from postlake.session import spread_for_cpu
from postlake.sinks.files import NO_SUCCESS_MARKER
from postlake.sinks.land import land_raw, one_line
from postlake.sources.listing import list_raw_files
from postlake.sources.raw import scan_raw_lines

RUNS = "run string, upto bigint, taken bigint"
TAKEN = "seq bigint, ingest_date date, value string, run string, step bigint"
DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = _read_or_none(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def captured(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The messages that committed runs took (``seq``, ``ingest_date``, ``value``, ``run``)."""
    runs = _stored(spark, f"{root}/runs", RUNS)
    runs = runs.where(F.col("run") == run) if run is not None else runs
    return _stored(spark, f"{root}/log", TAKEN).join(F.broadcast(runs.select("run")), ["run"]).select("seq", "ingest_date", "value", "run")


def _start_of_next(feed: DataFrame, after: int, width: int) -> int | None:
    """A number at most ``width`` before the first message beyond ``after``,
    found by halving; None if there is no such message."""
    some = feed.where(F.col("seq") > after).select("seq").first()
    if some is None:
        return None
    low, high = after, some["seq"]
    while high - low > width:
        middle = (low + high) // 2
        if feed.where((F.col("seq") > low) & (F.col("seq") <= middle)).isEmpty():
            low = middle
        else:
            high = middle
    return low


def capture_run(feed: DataFrame, budget: int, root: str, run: str, select: Callable[[DataFrame], DataFrame] | None = None,
                first_range: int = 10_000) -> DataFrame:
    """Take the next ``budget`` messages of ``feed`` and land them under ``root/raw``.

    ``feed`` has a unique ``seq``, ``received_at`` and ``value``; ``select`` keeps the
    messages that pass the capture's filter.  ``run`` names the run: one that
    has ended takes nothing more, one that failed can be started again.
    Returns the run's messages.
    """
    if budget < 1:
        raise ValueError("a capture must take at least one message")
    spark = feed.sparkSession
    done = _stored(spark, f"{root}/runs", RUNS).agg(F.max("upto").alias("upto"), F.max(F.col("run") == run).alias("ended")).first()
    if done["ended"]:
        return captured(spark, root, run)
    seen = after = -(2**62) if done["upto"] is None else done["upto"]
    taken, step, width = 0, 0, first_range
    while taken < budget and (start := _start_of_next(feed, after, first_range)) is not None:
        part = feed.where((F.col("seq") > start) & (F.col("seq") <= start + width))
        read, picked = Observation(), Observation()
        part = spread_for_cpu(part).observe(read, F.max("seq").alias("last"))
        rows = take_first((select(part) if select else part).select("seq", "received_at", "value"), budget - taken, [F.col("seq")])
        (rows.select("seq", utc_date("received_at").alias("ingest_date"), "value", F.lit(run).alias("run"), F.lit(step).cast("long").alias("step"))
         .observe(picked, F.count(F.lit(1)).alias("rows"), F.max("seq").alias("last"))
         .write.mode("overwrite").options(**DYNAMIC).partitionBy("run", "step").parquet(f"{root}/log"))
        taken += picked.get["rows"]
        seen = picked.get["last"] if taken == budget else read.get["last"]
        after, step, width = start + width, step + 1, 4 * width
    if taken:
        (_stored(spark, f"{root}/log", TAKEN).where((F.col("run") == run) & (F.col("step") < step))
         .select(one_line(F.col("value")).alias("value"), "ingest_date", "run")
         .write.mode("overwrite").options(**DYNAMIC).options(**NO_SUCCESS_MARKER)
         .option("compression", "gzip").partitionBy("ingest_date", "run").text(f"{root}/raw"))
    (spark.createDataFrame([(run, seen, taken)], RUNS).coalesce(1)
     .write.mode("overwrite").options(**DYNAMIC).partitionBy("run").parquet(f"{root}/runs"))
    return captured(spark, root, run)


def spec_select(spec: flt.CaptureSpec) -> Callable[[DataFrame], DataFrame]:
    """Keep the posts that match a capture spec."""
    def select(messages: DataFrame) -> DataFrame:
        posts = posts_of(messages)
        return posts.where(flt.spec_condition(spec, posts["text"], posts["coordinates"], posts["place"], posts["lang"]))
    return select


def capture_and_curate_day(feed: DataFrame, specs: DataFrame, day: _dt.date, root: str, job: CurateJob) -> RunReport | None:
    """One day of the scheduled workflow: every spec takes its share of the
    day's messages, which are landed and then curated into the job's table.

    The landed files replace what an earlier, failed attempt left for the day.
    A day whose files are committed takes nothing, and gives None.
    """
    spark = feed.sparkSession
    folder = f"{root}/raw/ingest_date={day}"
    if not job.progress().where(F.col("path").contains(f"/ingest_date={day}/")).isEmpty():
        return None
    start = _dt.datetime.combine(day, _dt.time(), _dt.timezone.utc)
    today = feed.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + _dt.timedelta(days=1))))
    hits = flt.match_specs(posts_of(spread_for_cpu(today)), specs, "seq")
    largest = int(specs.agg(F.max("eff_size")).first()[0] or 0)
    taken = (first_per_group(hits, ["spec_id"], "seq", largest).join(specs.select("spec_id", "eff_size"), ["spec_id"])
             .where(F.col("position") <= F.col("eff_size")).select("seq").distinct())
    land_raw(today.join(taken, ["seq"]), f"{root}/raw", replace_dates=True)
    if _read_or_none(spark, folder, "value string", "text") is None:
        return None  # no spec matched anything
    return job.run(scan_raw_lines(spark, folder), list_raw_files(spark, folder))
