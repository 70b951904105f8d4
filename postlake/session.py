"""Session helpers: table access, scratch locations and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we are willing to broadcast without a second thought.
# Anything bigger is left to the planner (sort-merge or shuffled hash join).
BROADCAST_ROW_LIMIT = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, progress state and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  A local session without one
    gets a private temporary folder; a cluster session is refused, because
    its executors would each write to their own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="postlake-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    base = checkpoint_root(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back,
    so that a lost executor never repeats the work before it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    The count is one cheap action on an already-small side (specs, boxes,
    terms); if it exceeds ``max_rows`` the frame is returned unchanged and
    the planner chooses a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_for_cpu(scan: DataFrame) -> DataFrame:
    """Spread a coarse scan over every task slot before CPU-heavy parsing.

    Only for plain scans (their partition count needs no execution).  Big
    inputs already arrive in at least as many partitions as there are task
    slots and are returned unchanged; a scan of a few large row groups is
    redistributed round-robin so JSON parsing uses every core.
    """
    slots = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= slots:
        return scan
    return scan.repartition(slots)


def stored_by_day(rows: DataFrame, day: str, label: str) -> DataFrame:
    """Store ``rows`` with a folder for each value of their date column ``day`` and read them back.

    A job that goes from day to day then reads each row once and not the whole
    table every day.  The rows of a day are dealt out to as many files as there
    are task slots, because in the table they often lie side by side in one.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    parts = max(spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions())
    ordered = rows.select(*[c for c in rows.columns if c != day], day)
    # Dealt by row number: a plain repartition would sort the texts first.
    dealt = ordered.withColumn("_part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int"))
    dealt.repartitionById(parts, "_part").drop("_part").write.partitionBy(day).parquet(path)
    return spark.read.schema(ordered.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def files_version(spark: SparkSession, path: str) -> str:
    """A key that changes whenever a file of a table is added, removed or rewritten."""
    at, fs = _hadoop_path(spark, path)
    files = sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in fs.listStatus(at))
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]


def create_new_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file that must not exist yet; false if it does."""
    at, fs = _hadoop_path(spark, path)
    return fs.createNewFile(at)


def delete_file(spark: SparkSession, path: str) -> None:
    """Delete one file that this run created with ``create_new_file``."""
    at, fs = _hadoop_path(spark, path)
    fs.delete(at, False)


def file_names(spark: SparkSession, pattern: str) -> list[str]:
    """The names of the files that match a path pattern."""
    at, fs = _hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(at) or []]


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``; none if it doesn't exist."""
    at, fs = _hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(at)] if fs.exists(at) else []
