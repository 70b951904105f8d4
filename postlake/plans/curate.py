"""Incremental curation of the raw zone into a partitioned, registered table.

One run:

1. lists raw data files that no committed run holds;
2. reads their lines and quarantines (and counts) lines that are not one
   JSON object;
3. infers the union schema of the objects from their values;
4. drops fields that are null in every row, at any depth (they are VOID
   in the merged shape, so they are simply left out of the parse);
5. keeps rows equal in every remaining field once (key order, formatting
   and missing-versus-null no longer matter once typed);
6. adds ``CreatedDate``, the UTC date of ``created_at``;
7. writes Snappy Parquet partitioned by ``CreatedDate`` and ``run_id``, or
   the format and partition columns the job was given;
8. adds the partitions it wrote to the SQL table; and only then
9. commits the processed files, with its counts, to the progress table.

The trailing ``run_id`` folder level makes replays safe: the run id is the
last committed id plus one, so a run that failed after its write and
before its commit is replayed under the same id, and dynamic partition
overwrite replaces exactly the failed attempt's files.  Earlier runs'
folders are never touched.

Several jobs may share a table and its progress.  A run claims its number by
creating a file that must not exist yet, so only one of them writes at a time.

Numbers keep their value.  A column of whole numbers in which fractions appear
becomes DECIMAL(38, 18), as which Spark also reads the files written before;
only numbers beyond that turn the column into DOUBLE, which rewrites the table.

CSV sources take the same way: each file's text is split into records of
named columns instead of steps 2 to 4.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions import messages as msg
from postlake.functions.csvtext import parse_csv_bodies, typed_text
from postlake.functions.dates import created_date
from postlake.functions.schema import prune_void, variant_schema_to_type
from postlake.operators.dedup import dedup_rows
from postlake.session import create_new_file, delete_file, file_names, names_in
from postlake.sinks.files import READ_OPTIONS, parse_partition_spec, read_partitioned, write_partitioned
from postlake.sources.listing import is_data_file, new_files, path_ranges
from postlake.sources.tables import publish_table, table_location

# A row per committed file.  The counts, and where the table was with which columns, are those of its run.
PROGRESS_SCHEMA = ("run_id bigint, path string, committed_at timestamp, read bigint, quarantined bigint, "
                   "deduped bigint, written bigint, table_root string, table_schema string")
QUARANTINE_SCHEMA = "path string, line_no bigint, value string, reason string, run_id bigint"
DYNAMIC = {"partitionOverwriteMode": "dynamic"}


EXACT = T.DecimalType(38, 18)


class RunInProgress(RuntimeError):
    """Another run writes the same table, or was killed while it did."""


@dataclass
class RunReport:
    run_id: int
    files: int
    read: int
    corrupt: int
    deduped: int
    written: int
    wrote: bool


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame | None:
    try:
        r = spark.read.format(fmt).options(mergeSchema="true", **READ_OPTIONS.get(fmt, {}))
        if schema:
            r = r.schema(schema)
        df = r.load(path)
        _ = df.schema
        return df
    except AnalysisException:
        return None


def is_number(t: T.DataType) -> bool:
    return isinstance(t, (T.LongType, T.DoubleType, T.DecimalType))


def merge_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds all fields of both, inside structs and arrays too.
    Numbers of ``b`` were fitted to ``a`` and are at least as wide."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        other = {f.name: f.dataType for f in b.fields}
        merged = [T.StructField(f.name, merge_types(f.dataType, other[f.name]) if f.name in other else f.dataType, True)
                  for f in a.fields]
        return T.StructType(merged + [f for f in b.fields if f.name not in a.fieldNames()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge_types(a.elementType, b.elementType), True)
    return b if isinstance(a, T.NullType) or (is_number(a) and is_number(b)) else a


def _fit_number(new: T.DataType, table: T.DataType | None) -> T.DataType:
    exact = isinstance(new, T.LongType) or (isinstance(new, T.DecimalType) and new.scale <= 18 and new.precision - new.scale <= 20)
    if isinstance(table, (T.LongType, T.DecimalType)) and exact:
        return table if isinstance(new, T.LongType) else EXACT
    return new if table is None and isinstance(new, T.LongType) else T.DoubleType()


def fit_to_table(new: T.DataType, table: T.DataType | None) -> T.DataType:
    """``new`` with the number types that a table of type ``table`` needs to hold
    its old and new values.  Fractions are DOUBLE in columns it doesn't have yet."""
    if isinstance(new, T.StructType):
        known = {f.name: f.dataType for f in table.fields} if isinstance(table, T.StructType) else {}
        return T.StructType([T.StructField(f.name, fit_to_table(f.dataType, known.get(f.name)), True) for f in new.fields])
    if isinstance(new, T.ArrayType):
        return T.ArrayType(fit_to_table(new.elementType, table.elementType if isinstance(table, T.ArrayType) else None), True)
    return _fit_number(new, table if is_number(table) else None) if is_number(new) else new


def needs_rewrite(old: T.DataType, new: T.DataType) -> bool:
    """Whether files with columns of type ``old`` can't be read as ``new``."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        return any(needs_rewrite(f.dataType, new[f.name].dataType) for f in old.fields if f.name in new.fieldNames())
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return needs_rewrite(old.elementType, new.elementType)
    return isinstance(new, T.DoubleType) and not isinstance(old, T.DoubleType)


def cast_rows(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows with the types that ``schema`` has for their columns."""
    types = {f.name: f.dataType for f in schema.fields}
    return rows.select(*[F.col(f"`{f.name}`").cast(types[f.name]).alias(f.name) if f.name in types and types[f.name] != f.dataType
                         else F.col(f"`{f.name}`") for f in rows.schema.fields])


def distinct_names(t: T.DataType) -> T.DataType:
    """Names for SQL, which ignores case: of keys that differ only in case, the
    first in code-point order keeps its name and the others get a number."""
    if isinstance(t, T.ArrayType):
        return T.ArrayType(distinct_names(t.elementType), True)
    if not isinstance(t, T.StructType):
        return t
    taken = {f.name.lower() for f in t.fields}
    names: dict[str, str] = {}
    seen: set[str] = set()
    for name in sorted(t.fieldNames()):
        new, k = name, 2
        if name.lower() in seen:
            while (new := f"{name}_{k}").lower() in taken:
                k += 1
            taken.add(new.lower())
        seen.add(new.lower())
        names[name] = new
    return T.StructType([T.StructField(names[f.name], distinct_names(f.dataType), True) for f in t.fields])


def type_conflict(a: T.DataType, b: T.DataType, path: str = "") -> str | None:
    """The first field path whose types differ between two schemas, if any."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        bf = {f.name: f.dataType for f in b.fields}
        for f in a.fields:
            if f.name in bf:
                hit = type_conflict(f.dataType, bf[f.name], f"{path}.{f.name}" if path else f.name)
                if hit:
                    return hit
        return None
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return type_conflict(a.elementType, b.elementType, path + "[]")
    if isinstance(a, T.NullType) or isinstance(b, T.NullType) or (is_number(a) and is_number(b)):
        return None
    return None if type(a) is type(b) else path


def _distinct_objects(objects: DataFrame, shape: T.StructType, shape_text: str | None) -> DataFrame:
    """The typed objects as ``_o``, those equal in every field once.

    Fields are compared by exact value.  Where a field has conflicting kinds,
    which become text that cannot tell 1 from "1", or numbers that only DOUBLE
    holds, objects are compared by a version key that reads them as they are.
    """
    typed = F.from_json("value", shape).alias("_o")
    if not shape_text or not re.search(r"\b(VARIANT|DOUBLE|FLOAT)\b", shape_text):
        return dedup_rows(objects.select(typed))
    plain = prune_void(variant_schema_to_type(shape_text, mixed="VARIANT", decimals="VARIANT", floats="VARIANT"))
    return objects.select(typed, msg.version_key(F.from_json("value", plain)).alias("_key")).dropDuplicates(["_key"])


def whole_listing(lines: DataFrame) -> DataFrame:
    """A listing of every file that ``lines`` has, for runs over a whole zone."""
    return lines.select("path").distinct().select(
        "path", F.lit(None).cast("long").alias("size_bytes"),
        F.lit(None).cast("timestamp").alias("modified_at"), F.lit(None).cast("long").alias("file_id"))


class CurateJob:
    """Incremental curate runs sharing one output folder, table and progress store.

    ``partition_cols`` (a list or one comma-separated text) and ``write_format``
    (parquet, orc, json, or csv for flat rows) set the output's layout, and
    ``n`` the most files per leaf folder.  With ``csv_schema``, a DDL text of
    the columns to take, the sources are CSV files instead of JSON lines.
    A table that ``rewrite`` has moved is continued where it is now.
    """

    def __init__(self, spark: SparkSession, out_root: str, progress_root: str, table: str,
                 quarantine_root: str | None = None, n: int | None = None, partition_cols="CreatedDate",
                 write_format: str = "parquet", csv_schema: str | None = None):
        self.spark = spark
        self.first_root = out_root
        self.progress_root = progress_root.rstrip("/")
        self.quarantine_root = quarantine_root or f"{self.progress_root}_quarantine"
        self.table = table
        self.n = n
        self.partition_cols = [*parse_partition_spec(partition_cols), "run_id"]
        self.write_format = write_format
        self.csv_schema = csv_schema

    # -- progress -----------------------------------------------------------
    # Nothing is remembered between runs: other jobs may have committed since.
    def progress(self) -> DataFrame:
        df = _read_or_none(self.spark, self.progress_root, PROGRESS_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], PROGRESS_SCHEMA)

    def _last_commit(self):
        row = self.progress().agg(F.max("run_id").alias("run_id"), F.max_by("table_root", F.when(F.col("table_root").isNotNull(), F.col("run_id"))).alias("root"),
                                  F.max_by("table_schema", F.when(F.col("table_schema").isNotNull(), F.col("run_id"))).alias("schema")).first()
        return row

    def next_run_id(self) -> int:
        # A commit moves its run's folder into place whole, so the folder names tell which runs have committed.
        folders = (name.partition("=") for name in names_in(self.spark, self.progress_root))
        return max((int(value) for column, _, value in folders if column == "run_id"), default=0) + 1

    def history(self) -> DataFrame:
        """A row per committed run: its files and what it read, quarantined, kept after de-duplication and wrote.

        It is part of the commit itself, so a run has its row exactly when its
        files are committed.  SQL users find it as ``<table>_runs``.
        """
        return self.progress().groupBy("run_id").agg(
            F.max("committed_at").alias("committed_at"), F.count(F.lit(1)).alias("files"),
            *[F.max(c).alias(c) for c in ("read", "quarantined", "deduped", "written")])

    @property
    def out_root(self) -> str:
        """The table's folder: where the catalog has it, else where the last committed run left it."""
        return table_location(self.spark, self.table) or self._last_commit()["root"] or self.first_root

    def table_schema(self) -> T.StructType | None:
        """The table's columns (``CreatedDate`` and ``run_id`` excluded), or None before the first write."""
        if self.spark.catalog.tableExists(self.table):
            schema = self.spark.table(self.table).schema
        elif known := self._last_commit()["schema"]:
            schema = T.StructType.fromJson(json.loads(known))
        else:
            df = _read_or_none(self.spark, self.first_root, fmt=self.write_format)
            if df is None:
                return None
            flags = {f"{c}_is_empty": c for c in self.partition_cols if f"{c}_is_empty" in df.columns}
            schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in flags.values() else f.dataType, True)
                                   for f in df.schema.fields if f.name not in flags])
        return T.StructType([f for f in schema.fields if f.name not in ("CreatedDate", "run_id")])

    @staticmethod
    def _full(schema: T.StructType) -> T.StructType:
        return T.StructType(schema.fields + [T.StructField("CreatedDate", T.DateType(), True), T.StructField("run_id", T.LongType(), True)])

    def read_table(self) -> DataFrame | None:
        """The table's rows with every value as it was written, or None before the first write."""
        if self.spark.catalog.tableExists(self.table):
            return self.spark.table(self.table)
        schema = self.table_schema()
        if schema is None:
            return None
        return read_partitioned(self.spark, self.out_root, self._full(schema), self.partition_cols, self.write_format)

    def quarantined(self) -> DataFrame:
        """The lines set aside so far, with their file, line number and reason."""
        df = _read_or_none(self.spark, self.quarantine_root, QUARANTINE_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], QUARANTINE_SCHEMA)

    def rewrite(self, rows: DataFrame, out_root: str) -> None:
        """Replace the table's rows: write ``rows`` to the new folder ``out_root``, then point the table there.

        The switch is one catalog change, so a rewrite that stops midway leaves
        the table as it was.  The old files stay until you delete them.
        """
        write_partitioned(rows, out_root, self.partition_cols, n=self.n, fmt=self.write_format,
                          mode="errorifexists")
        publish_table(self.spark, self.table, out_root, rows.schema, self.partition_cols, source=self.write_format)

    # -- one run --------------------------------------------------------------
    @contextmanager
    def _claimed(self, take_over: bool) -> Iterator[tuple[int, str]]:
        """Claim the next run number, and give the claim back at the end.

        A run that takes over the number of a killed one makes a claim of a
        higher attempt; should the other still live, it can't commit any more.
        """
        folder = f"{self.progress_root}_claims"
        while True:
            run_id = self.next_run_id()
            attempts = [int(name.split("-")[1]) for name in file_names(self.spark, f"{folder}/{run_id}-*")]
            claim = f"{folder}/{run_id}-{max(attempts, default=-1) + 1}"
            if (attempts and not take_over) or not create_new_file(self.spark, claim):
                raise RunInProgress(f"run {run_id} of {self.table} is being written; if it was killed, run with take_over=True")
            if self.next_run_id() == run_id:
                break
            delete_file(self.spark, claim)  # the run before ended in between
        try:
            yield run_id, claim
        finally:
            delete_file(self.spark, claim)

    def _check_claim(self, claim: str) -> None:
        folder, own = claim.rsplit("/", 1)
        run_id, attempt = own.split("-")
        if max((int(name.split("-")[1]) for name in file_names(self.spark, f"{folder}/{run_id}-*")), default=-1) != int(attempt):
            raise RunInProgress(f"run {run_id} of {self.table} was taken over")

    def run(self, lines: DataFrame, listing: DataFrame, committed: DataFrame | None = None,
            fail_after_write: bool = False, take_over: bool = False) -> RunReport:
        """Curate the lines of listed files not yet committed.

        ``lines`` has ``path`` and ``value`` (one line of that file, or the whole
        text of a CSV file) and may have ``line_no``;
        ``listing`` has ``path``, ``size_bytes``, ``modified_at``, ``file_id``;
        ``committed`` optionally adds paths committed elsewhere.  Raises
        ``RunInProgress`` while another run writes; ``take_over`` says that it is dead.
        """
        with self._claimed(take_over) as (run_id, claim):
            return self._run(run_id, claim, lines, listing, committed, fail_after_write)

    def _run(self, run_id: int, claim: str, lines: DataFrame, listing: DataFrame, committed: DataFrame | None,
             fail_after_write: bool) -> RunReport:
        done = self.progress().select("path")
        if committed is not None:
            done = done.unionByName(committed.select("path"))
        staging = f"{self.progress_root}_staging/run_id={run_id}"
        listed, entries = Observation("curate_new_files"), Observation("curate_listed_files")
        data_files = listing.where(is_data_file(F.col("path"))).observe(entries, F.count(F.lit(1)).alias("n"))
        (new_files(data_files, done).select("path")
         .observe(listed, F.count(F.lit(1)).alias("n"), F.min("path").alias("first"), F.max("path").alias("last"))
         .write.mode("overwrite").parquet(staging))
        fresh = self.spark.read.parquet(staging)
        n_files = int(listed.get["n"])
        if n_files == 0:
            return RunReport(run_id, 0, 0, 0, 0, 0, False)

        # The ranges reach the scan, which skips the files or row groups outside them.
        # Where every entry is a new file, no old ones lie between them to be left out.
        wanted = F.lit(False)
        ends = listed.get["first"], listed.get["last"]
        for first, last in [ends] if entries.get["n"] == n_files else path_ranges(listing, fresh, *ends):
            wanted |= F.col("path").between(first, last)
        batch = lines.where(wanted).join(fresh, ["path"], "left_semi")
        n_corrupt = deduped = written = 0
        if self.csv_schema:
            rows = self._csv_rows(batch)
            n_read = rows.count()
            if n_read:
                deduped, written = self._write_rows(dedup_rows(rows), run_id)
        else:
            n_read, n_corrupt, deduped, written = self._run_json(batch, run_id)
        if fail_after_write:
            raise RuntimeError(f"curate run {run_id} stopped before its commit")
        self._check_claim(claim)
        report = RunReport(run_id, n_files, n_read, n_corrupt, deduped, written, n_read > n_corrupt)
        self._commit(fresh, report)
        return report

    def _csv_rows(self, batch: DataFrame) -> DataFrame:
        columns = T.StructType.fromDDL(self.csv_schema)
        records = parse_csv_bodies(batch, columns.fieldNames(), key="path", body="value")
        return records.select(*[typed_text(F.col(f.name), f.dataType).alias(f.name) for f in columns.fields])

    def _run_json(self, batch: DataFrame, run_id: int) -> tuple[int, int, int, int]:
        """Quarantine and write one batch of lines; returns the rows read, corrupt, left after dedup and written."""
        nonblank = F.coalesce(~F.col("value").rlike(r"^\s*$"), F.lit(False))
        classified = msg.classify(batch.where(nonblank)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One pass gives the line counts and the merged shape of the objects.
            stats = classified.agg(
                F.count(F.lit(1)).alias("read"),
                F.count(F.when(~F.col("_obj"), 1)).alias("corrupt"),
                F.schema_of_variant_agg(F.when(F.col("_obj"), F.col("_v"))).alias("shape")).first()
            n_read, n_corrupt = int(stats["read"]), int(stats["corrupt"])
            if n_corrupt:
                line_no = F.col("line_no") if "line_no" in batch.columns else F.lit(None)
                reason = F.when(F.col("kind") == msg.KIND_CORRUPT, F.lit("not_json")).otherwise(F.lit("not_object"))
                (classified.where(~F.col("_obj"))
                 .select("path", line_no.cast("long").alias("line_no"), "value", reason.alias("reason"), F.lit(run_id).alias("run_id"))
                 .write.mode("overwrite").options(**DYNAMIC).partitionBy("run_id").parquet(self.quarantine_root))
            if n_read == n_corrupt:
                return n_read, n_corrupt, 0, 0
            return n_read, n_corrupt, *self._write_objects(classified.where("_obj"), run_id, stats["shape"])
        finally:
            classified.unpersist()

    def _write_objects(self, objects: DataFrame, run_id: int, shape_text: str | None) -> tuple[int, int]:
        # The shape merged over all objects marks fields that are null in
        # every row as VOID; parsing with those parts pruned drops them at
        # any depth without a separate pass over the data.
        merged = variant_schema_to_type(shape_text, decimals="DECIMAL") if shape_text and shape_text.startswith("OBJECT") else None
        shape = (prune_void(merged) if merged is not None else None) or T.StructType([])
        fitted = fit_to_table(distinct_names(shape), self.table_schema())
        rows = _distinct_objects(objects, shape, shape_text).select(F.col("_o").cast(fitted).alias("_o"))
        return self._write_rows(rows.select("_o.*"), run_id)

    def _write_rows(self, rows: DataFrame, run_id: int) -> tuple[int, int]:
        """Write one run's distinct rows and publish them; returns how many there were and how many the table got."""
        existing = self.table_schema()
        for name in ("created_at", *self.partition_cols):
            if name not in (*rows.columns, "CreatedDate", "run_id"):
                rows = rows.withColumn(name, F.lit(None).cast("string"))
        schema = rows.schema
        if existing is not None:
            hit = type_conflict(schema, existing)
            if hit:
                raise ValueError(f"field {hit!r} has a different type in this run than in table {self.table}")
            rows = cast_rows(rows, fit_to_table(schema, existing))
            schema = merge_types(existing, rows.schema)
            if needs_rewrite(existing, schema) or (self.write_format != "parquet" and cast_rows(self.read_table(), schema).schema != self.read_table().schema):
                self.rewrite(cast_rows(self.read_table(), schema), f"{self.first_root.rstrip('/')}-{uuid.uuid4().hex[:12]}")
        out_root = self.out_root
        out = (rows.withColumn("CreatedDate", created_date("created_at"))
               .withColumn("run_id", F.lit(run_id).cast("long")))
        seen = Observation("curate_written")
        out = out.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set(F.struct(*self.partition_cols)).alias("partitions"))
        write_partitioned(out, out_root, self.partition_cols, n=self.n, fmt=self.write_format,
                          mode="overwrite", options=DYNAMIC)
        parts = {tuple(None if v == "" else v for v in p) for p in seen.get["partitions"]}
        publish_table(self.spark, self.table, out_root, self._full(schema), self.partition_cols, sorted(parts, key=str), self.write_format)
        # Counted from the table itself, not from what was handed to the writer.
        return int(seen.get["rows"]), self.spark.table(self.table).where(F.col("run_id") == run_id).count()

    def _commit(self, fresh: DataFrame, report: RunReport) -> None:
        known = self.spark.catalog.tableExists(self.table)
        counts = {"read": report.read, "quarantined": report.corrupt, "deduped": report.deduped, "written": report.written}
        rows = fresh.select(F.lit(report.run_id).cast("long").alias("run_id"), "path", F.current_timestamp().alias("committed_at"),
                            *[F.lit(n).cast("long").alias(name) for name, n in counts.items()],
                            F.lit(self.out_root if known else None).cast("string").alias("table_root"),
                            F.lit(self.spark.table(self.table).schema.json() if known else None).cast("string").alias("table_schema"))
        rows.write.mode("overwrite").options(**DYNAMIC).partitionBy("run_id").parquet(self.progress_root)
        if not self.spark.catalog.tableExists(f"{self.table}_runs"):
            self.spark.sql(f"CREATE VIEW {self.table}_runs AS SELECT run_id, max(committed_at) AS committed_at, count(*) AS files, "
                           f"max(read) AS read, max(quarantined) AS quarantined, max(deduped) AS deduped, max(written) AS written "
                           f"FROM parquet.`{self.progress_root}` GROUP BY run_id")


def field_or_null(df: DataFrame, path: str, typ: str):
    """``path`` (dotted) when the table has it, else a typed null."""
    cur: T.DataType = df.schema
    for part in path.split("."):
        if not isinstance(cur, T.StructType) or part not in cur.fieldNames():
            return F.lit(None).cast(typ)
        cur = cur[part].dataType
    return F.col(path).cast(typ)


def curated_columns(df: DataFrame, *lead: str) -> DataFrame:
    """The summary columns of curated rows: id, user_id, created_at, CreatedDate,
    repost_count, favorite_count, statuses_count (after any ``lead`` columns)."""
    return df.select(*lead, field_or_null(df, "id", "bigint").alias("id"),
                     field_or_null(df, "user.id", "bigint").alias("user_id"),
                     field_or_null(df, "created_at", "string").alias("created_at"),
                     F.col("CreatedDate").cast("date").alias("CreatedDate"),
                     field_or_null(df, "repost_count", "bigint").alias("repost_count"),
                     field_or_null(df, "favorite_count", "bigint").alias("favorite_count"),
                     field_or_null(df, "user.statuses_count", "bigint").alias("statuses_count"))
