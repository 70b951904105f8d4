"""Pieces shared by the corpus operators: stored intermediates, samples,
running totals and splitting of hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``.

    A local session without the setting may use Spark's warehouse folder; a
    cluster session without it is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared folder, with the given Parquet options, and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran since, not
    the whole history, and rows computed once are not computed again.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Queries that run inside hand Python workers at most ``rows`` rows at a
    time, so that long texts take less memory.  The session's own setting returns after."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), rows) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, is never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, rows: int, seed: int = 17) -> DataFrame:
    """``(doc_id, label)`` of at most ``rows`` labelled rows outside the held-out
    quarter, the same on every run: those whose id hashes lowest."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~is_held_out(F.col("doc_id")))
    return (usable.select("doc_id", F.col(label).alias("label"))
            .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "label").limit(rows).dropDuplicates(["doc_id"]))


def running_total(df: DataFrame, group: str, value: str, keys: list[str], out: str,
                  rows_per_slice: int = 5_000, seed: int = 29) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group``
    that come earlier in a random but repeatable order.

    The order is a hash of ``keys``.  Each group is cut into ranges of that
    hash, as many as its row count asks for, so no task sorts a whole hot
    group; the ranges' totals are summed up first and give each range its
    starting value.  A null group is a group of its own.
    """
    hashed = df.withColumn("_h", F.xxhash64(*keys, F.lit(seed)))
    at = F.floor((F.col("_h") / F.lit(2.0**64) + 0.5) * F.col("_slices"))
    slices = (df.groupBy(F.col(group).alias("_g"))
              .agg(F.ceil(F.count(F.lit(1)) / rows_per_slice).alias("_slices")))
    cut = (hashed.join(slices, F.col(group).eqNullSafe(F.col("_g")), "left").drop("_g")
           .withColumn("_slice", F.least(at, F.col("_slices") - 1)))
    before = Window.partitionBy("_g").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(F.col(group).alias("_g"), F.col("_slice").alias("_s")).agg(F.sum(value).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    joined = cut.join(starts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_slice") == F.col("_s")), "left")
    inside = (Window.partitionBy(group, "_slice").orderBy("_h", *keys)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (joined.withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_h", "_slices", "_slice", "_g", "_s", "_start"))


def in_tiles(df: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Deal the members of every ``key`` out to tiles of at most about
    ``2 * limit`` rows such that any two members of a key meet in a tile.

    A key of up to ``limit`` rows is one tile.  A larger one is cut into
    blocks, and each pair of blocks is a tile: ``tile_a`` and ``tile_b`` are
    its blocks and ``block`` is the row's own.  Keys with one row are left out.
    """
    sizes = (df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").withColumn("_blocks", F.ceil(F.col("_n") / limit).cast("int")))
    dealt = (df.join(sizes, F.col(key) == F.col("_k"))
             .withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (dealt.withColumn("tile_a", F.least("block", "_other"))
            .withColumn("tile_b", F.greatest("block", "_other")).drop("_k", "_n", "_blocks", "_other"))
