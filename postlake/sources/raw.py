"""Raw-zone scans: JSON lines as text lines or as union-schema rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every plain or gzip file under ``root``, at any depth:
    ``path`` (the file) and ``value`` (the line)."""
    df = spark.read.option("recursiveFileLookup", "true").text(root)
    return df.select(F.col("_metadata.file_path").alias("path"), "value")


def scan_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Plain or gzip JSON lines at any folder depth; the schema is the union of
    all records (integers and floats widen to double, other conflicts become
    strings, a missing key reads as null)."""
    r = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


# CSV reader options that keep post text exactly as written: records may
# span lines, quotes are escaped by doubling, nothing is trimmed, and an
# empty unquoted field (null) stays apart from a quoted "" (empty string).
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "recursiveFileLookup": "true",
}


def scan_csv(spark: SparkSession, path: str, schema=None, columns: list[str] | None = None) -> DataFrame:
    """CSV files with a header row at any folder depth; all columns are strings
    unless a schema is given.  ``columns`` names the string columns when the
    header is to be ignored in favour of a fixed layout."""
    r = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        r = r.schema(schema)
    elif columns:
        r = r.schema(", ".join(f"`{c}` string" for c in columns))
    return r.csv(path)


def scan_incremental(spark: SparkSession, root: str, checkpoint: str, on_batch,
                     glob: str | None = None) -> None:
    """Hand ``on_batch(paths_df, batch_id)`` only the files under ``root`` that no
    earlier committed batch has seen, then stop.

    The file stream lists paths (file contents are not read here) and keeps
    the seen set in its checkpoint log; a batch commits only after
    ``on_batch`` returns, so a failed batch is offered again.  File age is
    ignored, so backfilled files with old timestamps are still new.
    """
    from postlake.streaming.source import run_until_caught_up

    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length bigint, content binary")
              .option("recursiveFileLookup", "true").option("maxFileAge", "1000000d"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    paths = reader.load(root).select("path", F.col("length").alias("size_bytes"),
                                     F.col("modificationTime").alias("modified_at"))
    run_until_caught_up(paths.writeStream.foreachBatch(on_batch), checkpoint)
