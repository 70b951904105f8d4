"""Partition scans and SQL catalog registration."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.sinks.files import READ_OPTIONS, parse_partition_spec, stored_schema


def scan_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Read a partitioned Parquet folder with the union of all file schemas."""
    return spark.read.option("mergeSchema", "true").parquet(root)


def scan_partition(spark: SparkSession, root: str, **keys) -> DataFrame:
    """Rows of one partition, keeping the partition columns.

    The filter on partition columns becomes a ``PartitionFilters`` entry of
    the Parquet scan, so only the matching folders are listed and read.
    """
    df = scan_partitioned(spark, root)
    for k, v in keys.items():
        if isinstance(v, _dt.date):
            v = F.lit(v)
        df = df.where(F.col(k) == v)
    return df


def covers(table: T.DataType, data: T.DataType) -> bool:
    """True when every field of ``data`` exists in ``table`` with the same type."""
    if isinstance(table, T.StructType) and isinstance(data, T.StructType):
        have = {f.name: f.dataType for f in table.fields}
        return all(f.name in have and covers(have[f.name], f.dataType) for f in data.fields)
    if isinstance(table, T.ArrayType) and isinstance(data, T.ArrayType):
        return covers(table.elementType, data.elementType)
    return type(table) is type(data)


def sql_type(t: T.DataType) -> str:
    """A type as SQL text, with quoted field names."""
    if isinstance(t, T.StructType):
        return "struct<" + ", ".join(f"{quoted(f.name)}: {sql_type(f.dataType)}" for f in t.fields) + ">"
    if isinstance(t, T.ArrayType):
        return f"array<{sql_type(t.elementType)}>"
    return t.simpleString()


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, (bool, int, float)):
        return str(value).lower()
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def files_table(spark: SparkSession, name: str) -> str | None:
    """The catalog table that holds the files of a published table."""
    if not spark.catalog.tableExists(name):
        return None
    # Collected whole, because a filter would start a job for a few rows.
    return next((r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] == "files_table"), name)


def _rows_sql(table: str, columns: list[str], empty_flags: dict[str, str]) -> str:
    """SQL for the rows of ``table`` with empty partition values restored.

    Folder names keep no empty text, so those rows are a part of their own.
    A filter on the column still picks folders in the other part, and drops
    this one unless it asks for the empty text.
    """
    parts: list[tuple[dict[str, str], list[str]]] = [({}, [])]
    for column, flag in empty_flags.items():
        c, f = quoted(column), quoted(flag)
        parts = [(values, [*tests, f"({c} IS NOT NULL OR NOT {f})"]) for values, tests in parts] + [
            ({**values, column: "''"}, [*tests, f"{c} IS NULL AND {f}"]) for values, tests in parts]
    return " UNION ALL ".join(
        "SELECT " + ", ".join(f"{values[c]} AS {quoted(c)}" if c in values else quoted(c) for c in columns)
        + f" FROM {table}" + (f" WHERE {' AND '.join(tests)}" if tests else "") for values, tests in parts)


def publish_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_cols,
                  new_partitions: list | None = None, source: str = "parquet") -> None:
    """Show SQL users the files that ``write_partitioned`` put under ``path`` as table ``name``.

    The table has the columns of ``schema``, every value as it was written.
    With ``new_partitions``, rows of partition values in the order of
    ``partition_cols``, only these are added, however many there are already.
    When the columns or the folder have changed, all files are registered
    anew beside the old table and readers move over in one catalog change.
    """
    cols = parse_partition_spec(partition_cols)
    stored = stored_schema(schema, cols)
    current = files_table(spark, name)
    same = (current not in (None, name) and spark.table(current).schema.simpleString() == stored.simpleString()
            and table_location(spark, name) == table_folder(spark, path))
    if same and new_partitions is not None:
        for i in range(0, len(new_partitions), 500):
            specs = ["PARTITION (" + ", ".join(f"{quoted(c)} = {sql_literal(v)}" for c, v in zip(cols, values)) + ")"
                     for values in new_partitions[i:i + 500]]
            spark.sql(f"ALTER TABLE {current} ADD IF NOT EXISTS " + " ".join(specs))
        spark.catalog.refreshTable(current)
        return
    fresh = f"{name}_files_{uuid.uuid4().hex[:8]}"
    columns = ", ".join(f"{quoted(f.name)} {sql_type(f.dataType)}" for f in stored.fields)
    options = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in READ_OPTIONS.get(source, {}).items())
    spark.sql(f"CREATE TABLE {fresh} ({columns}) USING {source}" + (f" OPTIONS ({options})" if options else "")
              + (f" PARTITIONED BY ({', '.join(map(quoted, cols))})" if cols else "") + f" LOCATION {sql_literal(path)}")
    if cols:
        spark.catalog.recoverPartitions(fresh)
    if current == name:
        spark.sql(f"DROP TABLE {name}")
    flags = {c: flag for c in cols if (flag := f"{c}_is_empty") in stored.fieldNames()}
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('files_table' = '{fresh}') AS {_rows_sql(fresh, schema.fieldNames(), flags)}")
    if current not in (None, name):
        spark.sql(f"DROP TABLE {current}")


def table_folder(spark: SparkSession, path: str) -> str:
    """A folder the way the catalog writes it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toString()


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder of a catalog table, or None when there is no such table."""
    name = files_table(spark, name)
    if name is None:
        return None
    # The last such row: a column may have that name too.
    return next((r["data_type"] for r in reversed(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()) if r["col_name"] == "Location"), None)


def register_table(spark: SparkSession, name: str, path: str, data_schema: T.StructType | None = None,
                   table_schema: T.StructType | None = None, source: str = "parquet") -> None:
    """Create or refresh an external table over a partitioned Parquet folder.

    When the table already holds every field of the newly written data
    (``data_schema``), a refresh is enough; otherwise the external table is
    re-created (its files are kept).  The schema is ``table_schema`` when the
    writer knows it (every file's fields merged, partition columns last),
    which spares reading every file footer; else it is discovered from the
    files with ``mergeSchema``.  New partition folders are then made
    visible to SQL.
    """
    exists = spark.catalog.tableExists(name)
    if exists and data_schema is not None and covers(spark.table(name).schema, data_schema):
        spark.catalog.refreshTable(name)
    else:
        if exists:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        if table_schema is not None:
            spark.catalog.createTable(name, path=path, source=source, schema=table_schema)
        else:
            spark.catalog.createTable(name, path=path, source=source, mergeSchema="true")
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as exc:  # tables without partition columns have nothing to recover
        if "not partitioned" not in str(exc).lower() and "NOT_A_PARTITIONED_TABLE" not in str(exc):
            raise
    spark.catalog.refreshTable(name)


def query_table(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run a user's parameterised SQL (``:name`` markers) against the catalog."""
    return spark.sql(sql, args=params or None)
