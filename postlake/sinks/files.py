"""Partitioned file sinks.

Writes append Snappy Parquet (or another format) partitioned by a
caller's column list and never leave ``_SUCCESS`` markers.  The file count
per partition folder is controlled by how rows are distributed before the
write, not by funnelling everything through a few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Options that make CSV a lossless text round trip: quotes escaped by
# doubling, no trimming, and records that may span lines.  Nulls are empty
# fields and empty strings are "".
CSV_ROUND_TRIP = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
# The reader's own null marker must differ from "", or it would read "" as null.
CSV_READ = {**CSV_ROUND_TRIP, "nullValue": "\u0001null\u0001", "emptyValue": ""}
WRITE_OPTIONS = {"parquet": {"compression": "snappy"}, "csv": CSV_ROUND_TRIP, "json": {"ignoreNullFields": "false"}}
READ_OPTIONS = {"csv": CSV_READ}


def parse_partition_spec(spec: str | list[str] | tuple[str, ...] | None) -> list[str]:
    """``" CreatedDate , lang "`` -> ``["CreatedDate", "lang"]`` (all white space removed)."""
    if spec is None:
        return []
    if isinstance(spec, (list, tuple)):
        return [c for c in spec if c]
    return [c for c in "".join(spec.split()).split(",") if c]


def repartition_output(df: DataFrame, n: int | None, partition_cols: list[str]) -> DataFrame:
    """Distribute rows so one write puts at most ``n`` files in every partition folder.

    Rows get a deterministic salt in ``[0, n)`` from a hash of their content
    and are hash-partitioned on (partition columns, salt): each folder's rows
    then live in at most ``n`` tasks, while different folders still spread
    over all tasks.  The salt is content-derived so a retried task sends
    every row to the same place.  Without ``n`` the rows are rebalanced on
    the partition columns and adaptive execution splits hot folders.
    """
    if n is None:
        return df.hint("rebalance", *partition_cols) if partition_cols else df
    if n < 1:
        raise ValueError("n must be at least 1")
    if not partition_cols:
        return df.repartition(n)
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(n))
    return (df.withColumn("_salt", salt)
            .repartition(*[F.col(f"`{c}`") for c in partition_cols], F.col("_salt"))
            .drop("_salt"))


def _flag(column: str) -> str:
    return f"{column}_is_empty"


def _mark_empty(df: DataFrame, cols: list[str]) -> DataFrame:
    """Folder names cannot tell an empty text from null: both go to the default
    partition folder, and a flag in the files keeps them apart."""
    texts = [c for c in cols if isinstance(df.schema[c].dataType, StringType)]
    return df.withColumns({_flag(c): F.coalesce(F.col(f"`{c}`") == "", F.lit(False)) for c in texts}).withColumns(
        {c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in texts}) if texts else df


def stored_schema(schema: StructType, partition_cols) -> StructType:
    """The columns of the files and folders that hold rows of ``schema``, partition columns last."""
    cols = parse_partition_spec(partition_cols)
    flags = [StructField(_flag(c), BooleanType()) for c in cols if isinstance(schema[c].dataType, StringType)]
    return StructType([f for f in schema.fields if f.name not in cols] + flags + [schema[c] for c in cols])


def read_partitioned(spark: SparkSession, path: str, schema: StructType, partition_cols, fmt: str = "parquet") -> DataFrame:
    """Read back the columns of ``schema`` as ``write_partitioned`` got them, empty partition values included."""
    texts = [c for c in parse_partition_spec(partition_cols) if isinstance(schema[c].dataType, StringType)]
    df = spark.read.format(fmt).options(**READ_OPTIONS.get(fmt, {})).schema(stored_schema(schema, partition_cols)).load(path)
    return df.withColumns({c: F.when(F.col(_flag(c)), F.lit("")).otherwise(F.col(f"`{c}`")) for c in texts}).select(
        *[F.col(f"`{c}`") for c in schema.fieldNames()])


def write_partitioned(df: DataFrame, path: str, partition_cols=None, n: int | None = None,
                      fmt: str = "parquet", mode: str = "append", options: dict | None = None) -> None:
    """Append ``df`` under ``path`` partitioned by ``partition_cols``.

    Parquet is Snappy-compressed.  Null partition values go to the default
    partition folder; empty texts do too, flagged in a column ``<name>_is_empty`` that ``read_partitioned`` resolves.  No success
    marker files are written.
    """
    cols = parse_partition_spec(partition_cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns not in the data: {missing}")
    out = repartition_output(_mark_empty(df, cols), n, cols)
    w = out.write.mode(mode).format(fmt).options(**NO_SUCCESS_MARKER)
    w = w.options(**WRITE_OPTIONS.get(fmt, {}))
    if options:
        w = w.options(**options)
    if cols:
        w = w.partitionBy(*cols)
    w.save(path)


def write_format(df: DataFrame, path: str, fmt: str, partition_cols=None, mode: str = "append") -> None:
    """Write ``df`` as json, csv, orc or parquet so a run can convert formats.

    CSV cannot hold nested values, so structs and arrays must be flattened
    or serialised by the caller first.
    """
    fmt = fmt.lower()
    if fmt not in ("json", "csv", "orc", "parquet", "text"):
        raise ValueError(f"unsupported format {fmt!r}")
    write_partitioned(df, path, partition_cols, fmt=fmt, mode=mode)


def read_format(spark, path: str, fmt: str, schema) -> DataFrame:
    """Read back what ``write_format`` wrote, with an explicit schema."""
    fmt = fmt.lower()
    return spark.read.schema(schema).format(fmt).options(**READ_OPTIONS.get(fmt, {})).load(path)
