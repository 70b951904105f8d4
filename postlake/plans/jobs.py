"""End-to-end jobs over the feed tables: curate runs, landing and captures.

The raw zone is described by three tables: its lines (``feed_messages``:
``path`` and one ``value`` per line), its listing (``raw_files``) and the
files earlier runs committed (``bookmarks``).  Real deployments get the
same shapes from ``scan_raw_lines`` and ``list_raw_files``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.dates import utc_date
from postlake.operators import filters as flt
from postlake.operators.topk import first_per_group
from postlake.plans.captures import capture_and_curate_day, capture_run, spec_select
from postlake.plans.curate import CurateJob, curated_columns, whole_listing
from postlake.plans.feed import posts_of
from postlake.plans.specs import get_spec, load_specs
from postlake.session import read_table, scratch_path, spread_for_cpu, stored, stored_by_day
from postlake.sinks.land import land_raw, one_line, read_landed
from postlake.sources.listing import folder_date, latest_listing, list_raw_files
from postlake.sources.raw import scan_raw_lines
from postlake.streaming import capture as cap

# The summary columns of curated rows.
SUMMARY = ("id bigint, user_id bigint, created_at string, CreatedDate date, "
           "repost_count bigint, favorite_count bigint, statuses_count bigint")


def _table_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}".replace("-", "_")


def new_job(spark: SparkSession, label: str, **layout) -> CurateJob:
    """A curate job with a new table and new folders; ``layout`` goes to ``CurateJob``."""
    root = scratch_path(spark, label)
    return CurateJob(spark, f"{root}/curated", f"{root}/progress", _table_name(label), **layout)


def _raw_zone(spark, data_dir):
    return (spread_for_cpu(read_table(spark, data_dir, "feed_messages")).select("path", "value"),
            read_table(spark, data_dir, "raw_files"),
            read_table(spark, data_dir, "bookmarks"))


def curate_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental run over the listed files that no bookmark holds."""
    lines, listing, bookmarks = _raw_zone(spark, data_dir)
    job = new_job(spark, "curate")
    job.run(lines, listing, committed=bookmarks)
    return curated_columns(spark.table(job.table))


def curate_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped between write and commit, restarted, then a run with nothing new."""
    lines, listing, bookmarks = _raw_zone(spark, data_dir)
    job = new_job(spark, "curate-restart")
    try:
        job.run(lines, listing, committed=bookmarks, fail_after_write=True)
    except RuntimeError:
        pass
    job.run(lines, listing, committed=bookmarks)
    again = job.run(lines, listing, committed=bookmarks)
    if again.files or again.wrote:
        raise AssertionError("a run with no new files must write nothing")
    return curated_columns(spark.table(job.table))


def run_each_day(spark: SparkSession, data_dir: str, after_run: Callable[[CurateJob], object] | None = None) -> tuple[CurateJob, list]:
    """One curate run per raw folder date, in date order; returns the job and its (run id, date) pairs.

    ``after_run`` is called with the job after every run that read files.
    """
    lines, files, days = files_by_day(spark, data_dir)
    job = new_job(spark, "curate-daily")
    run_dates = []
    for day in days:
        rep = job.run(*of_day(day, lines, files))
        if rep.files:
            run_dates.append((rep.run_id, day))
            if after_run:
                after_run(job)
    return job, run_dates


def files_by_day(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list]:
    """The raw zone's lines and its data files, both with their ``folder_date``, and the dates in order."""
    dated = [df.withColumn("folder_date", folder_date(F.col("path"))).where("folder_date is not null") for df in (
        read_table(spark, data_dir, "feed_messages").select("path", "value"), latest_listing(read_table(spark, data_dir, "raw_files")))]
    lines, files = stored_by_day(dated[0], "folder_date", "lines-by-day"), stored(dated[1], "files-by-day")
    return lines, files, [r[0] for r in files.select("folder_date").distinct().orderBy("folder_date").collect()]


def of_day(day: _dt.date, *tables: DataFrame) -> list[DataFrame]:
    """The rows of one ``folder_date`` in each of the tables."""
    return [df.where(F.col("folder_date") == F.lit(day)).drop("folder_date") for df in tables]


def curate_two_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two jobs, set up once, share a table and its progress and do the daily runs by turns."""
    lines, files, days = files_by_day(spark, data_dir)
    first = new_job(spark, "curate-shared")
    second = CurateJob(spark, first.first_root, first.progress_root, first.table)
    runs = []
    for k, day in enumerate(days):
        job = (first, second)[k % 2]
        report = job.run(*of_day(day, lines, files))
        runs.append((report.run_id, day, k % 2 + 1))
    rows = first.read_table()
    if rows is None:
        return spark.createDataFrame([], f"job int, run_date date, {SUMMARY}")
    return curated_columns(rows.join(F.broadcast(spark.createDataFrame(runs, "run_id bigint, run_date date, job int")), ["run_id"]), "job", "run_date")


def curate_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the daily runs read, quarantined, de-duplicated and wrote, from the table's SQL history."""
    job, run_dates = run_each_day(spark, data_dir)
    if not run_dates:
        return spark.createDataFrame([], "run_date date, files bigint, read bigint, quarantined bigint, deduped bigint, written bigint")
    runs = F.broadcast(spark.createDataFrame(run_dates, "run_id bigint, run_date date"))
    return spark.table(f"{job.table}_runs").join(runs, ["run_id"]).select("run_date", "files", "read", "quarantined", "deduped", "written")


def curate_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: one curate run per raw folder date, in date order."""
    job, run_dates = run_each_day(spark, data_dir)
    rows = job.read_table()
    if rows is None:
        return spark.createDataFrame([], f"run_date date, {SUMMARY}")
    runs = F.broadcast(spark.createDataFrame(run_dates, "run_id bigint, run_date date"))
    return curated_columns(spark.table(job.table).join(runs, ["run_id"]), "run_date")


def curate_everything(spark: SparkSession, data_dir: str, label: str):
    """One run over every line of the raw zone into a new table; returns the job and its report."""
    lines = spread_for_cpu(read_table(spark, data_dir, "feed_messages")).select("path", "line_no", "value")
    job = new_job(spark, label)
    return job, job.run(lines, whole_listing(lines))


def curate_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that a run over the whole raw zone set aside, by file and reason."""
    job, _ = curate_everything(spark, data_dir, "quarantine")
    return job.quarantined().groupBy("path", "reason").agg(F.count(F.lit(1)).alias("lines"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, quarantined, left after dedup and written by one curate run
    over every line of the raw zone."""
    _, rep = curate_everything(spark, data_dir, "stage-counts")
    return spark.createDataFrame([(rep.read, rep.corrupt, rep.deduped, rep.written)],
                                 "read bigint, corrupt bigint, deduped bigint, written bigint")


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every feed message as a gzip JSON line under its UTC ingest date."""
    root = scratch_path(spark, "landed")
    land_raw(read_table(spark, data_dir, "feed_messages"), root)
    return read_landed(spark, root).select(F.col("ingest_date").cast("date"), "value")


# -- captures ----------------------------------------------------------------

def capture_limit(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Take the first ``n`` feed messages in ``seq`` order, whatever they hold, then stop."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return capture_run(read_table(spark, data_dir, "feed_messages"), n, scratch_path(spark, "capture-limit"), "first").select("seq", "value")


def capture(spark: SparkSession, data_dir: str, spec: flt.CaptureSpec, root: str, run: str = "first") -> DataFrame:
    """Capture one spec's next ``size`` matching messages into ``root/raw``."""
    spec.validate()
    return capture_run(read_table(spark, data_dir, "feed_messages"), spec.effective_size, root, run, spec_select(spec))


def capture_feed_to_raw(spark: SparkSession, data_dir: str, spec_id: int = 1002) -> DataFrame:
    """Capture with one spec and land the taken messages by ingest date."""
    spec = get_spec(spark, data_dir, spec_id)
    log = capture(spark, data_dir, spec, scratch_path(spark, "capture"))
    return log.select("ingest_date", "seq", one_line(F.col("value")).alias("value"))


def feed_to_table(spark: SparkSession, data_dir: str, spec_id: int = 1002) -> DataFrame:
    """Capture one spec into the raw zone, then curate the landed files into a table."""
    spec = get_spec(spark, data_dir, spec_id)
    root = scratch_path(spark, "feed-to-table")
    if capture(spark, data_dir, spec, root).isEmpty():
        return spark.createDataFrame([], SUMMARY)
    raw = f"{root}/raw"
    job = CurateJob(spark, f"{root}/curated", f"{root}/progress", _table_name("feed_table"))
    rep = job.run(scan_raw_lines(spark, raw), list_raw_files(spark, raw))
    if not rep.wrote:
        return spark.createDataFrame([], SUMMARY)
    return curated_columns(spark.table(job.table))


def scheduled_feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day after day, every valid active spec captures its share of the day's feed,
    and what was landed is curated into one published table."""
    feed = read_table(spark, data_dir, "feed_messages")
    specs = stored(flt.valid_specs(load_specs(spark, data_dir)).where(F.col("active")), "specs")
    root = scratch_path(spark, "scheduled")
    job = CurateJob(spark, f"{root}/curated", f"{root}/progress", _table_name("scheduled"))
    by_day = stored_by_day(feed.withColumn("day", utc_date("received_at")), "day", "feed-by-day")
    days = [r[0] for r in by_day.select("day").distinct().orderBy("day").collect()]
    runs = [(report.run_id, day) for day in days
            if (report := capture_and_curate_day(by_day.where(F.col("day") == F.lit(day)).drop("day"), specs, day, root, job)) is not None and report.files]
    rows = job.read_table()
    if rows is None:
        return spark.createDataFrame([], f"run_date date, {SUMMARY}")
    return curated_columns(rows.join(F.broadcast(spark.createDataFrame(runs, "run_id bigint, run_date date")), ["run_id"]), "run_date")


def _matching_feed(spark: SparkSession, data_dir: str, spec: flt.CaptureSpec) -> DataFrame:
    posts = posts_of(spread_for_cpu(read_table(spark, data_dir, "feed_messages")))
    return posts.where(flt.spec_condition(spec, F.col("text"), F.col("coordinates"), F.col("place"), F.col("lang")))


def capture_days(matching: DataFrame, size: int, root: str) -> DataFrame:
    """Take each UTC arrival day's first ``size`` messages that ``root/log`` lacks
    a day for, land them in ``root/raw`` and return the log.

    Landing and logging both replace the day's own folder, so a run that
    stopped between the two is simply run again.
    """
    spark = matching.sparkSession
    log_root = f"{root}/log"
    done = cap.read_log(spark, log_root).select("ingest_date").distinct()
    days = matching.select("seq", "received_at", "value", utc_date("received_at").alias("ingest_date"))
    taken = first_per_group(days.join(done, ["ingest_date"], "left_anti"), ["ingest_date"], "seq", size).cache()
    try:
        land_raw(taken, f"{root}/raw", replace_dates=True)
        (taken.select("seq", "value", F.lit(0).cast("long").alias("batch_id"), "ingest_date")
         .write.mode("overwrite").options(**cap.DYNAMIC).partitionBy("ingest_date").parquet(log_root))
    finally:
        taken.unpersist()
    return cap.read_log(spark, log_root)


def daily_captures(spark: SparkSession, data_dir: str, spec_id: int = 1002) -> DataFrame:
    """One capture per UTC arrival day sharing one capture log: each day takes
    its first ``size`` matching messages; a day already in the log takes nothing."""
    spec = get_spec(spark, data_dir, spec_id)
    spec.validate()
    log = capture_days(_matching_feed(spark, data_dir, spec), spec.effective_size, scratch_path(spark, "daily-captures"))
    w = Window.partitionBy("ingest_date").orderBy("seq")
    return log.select(F.col("ingest_date").alias("capture_date"), "seq",
                      F.row_number().over(w).cast("int").alias("position"))


def capture_all_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid active spec takes its first ``size`` matching messages at once;
    each spec's messages land in their own folder by ingest date.

    Only message numbers are ranked.  The numbers taken are written first, so
    the planner knows their size when it fetches the texts from the feed.
    """
    specs = flt.valid_specs(load_specs(spark, data_dir)).where(F.col("active"))
    feed = spread_for_cpu(read_table(spark, data_dir, "feed_messages"))
    hits = flt.match_specs(posts_of(feed), specs, "seq")
    largest = int(specs.agg(F.max("eff_size")).first()[0] or 0)
    ranked = (first_per_group(hits, ["spec_id"], "seq", largest)
              .join(specs.select("spec_id", "eff_size"), ["spec_id"]).where(F.col("position") <= F.col("eff_size")))
    root = scratch_path(spark, "capture-all")
    ranked.select("spec_id", "seq", F.col("position").cast("int")).write.parquet(f"{root}/taken")
    taken = spark.read.parquet(f"{root}/taken")
    texts = read_table(spark, data_dir, "feed_messages").select("seq", "received_at", "value")
    land_raw(taken.join(texts, ["seq"]), f"{root}/raw", extra_partitions=("spec_id",))
    return taken
