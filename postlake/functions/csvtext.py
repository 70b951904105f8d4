"""Parsing CSV files held as text in a column, with SQL functions only.

A quote character opens or closes a quoted part, so in a text split at its
quotes every second piece lies outside.  Only there do commas and line
breaks separate.  The pieces are joined again with marks that start with a
quote character; no piece contains one, so no text can look like a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTE_ORDER_MARK = "\ufeff"
QUOTE, FIELD, RECORD = '"q', '"f', '"r'


def csv_lines(body: Column) -> Column:
    """The records of a CSV text, marked; blank lines are none.  Records end at
    LF or CRLF outside quotes."""
    text = F.regexp_replace(body, f"^{BYTE_ORDER_MARK}", "")
    outside = F.transform(F.split(text, '"'), lambda piece, i: F.when(
        i % 2 == 0, F.replace(F.regexp_replace(piece, "\r?\n", RECORD), F.lit(","), F.lit(FIELD))).otherwise(piece))
    return F.filter(F.split(F.array_join(outside, QUOTE), RECORD), lambda r: r != "")


def csv_fields(record: Column) -> Column:
    """The fields of a marked record: empty is null, ``""`` is the empty string,
    doubled quotes are one, and nothing is trimmed."""
    def value(field: Column) -> Column:
        bare = F.regexp_replace(field, f"^{QUOTE}|{QUOTE}$", "")
        quoted = F.replace(F.replace(bare, F.lit(QUOTE + QUOTE), F.lit('"')), F.lit(QUOTE), F.lit('"'))
        return F.when(field == "", F.lit(None)).when(field.startswith(QUOTE), quoted).otherwise(F.replace(field, F.lit(QUOTE), F.lit('"')))
    return F.transform(F.split(record, FIELD), value)


def parse_csv_bodies(df: DataFrame, columns: list[str], key: str = "file_id", body: str = "body") -> DataFrame:
    """One row per record of every body: ``key``, ``record_no`` (1-based),
    ``n_fields`` and the named ``columns`` as strings, mapped by the file's
    header row (missing trailing fields are null, extra ones ignored)."""
    lines = df.select(key, csv_lines(F.col(body)).alias("_lines"))
    records = lines.select(key, csv_fields(F.col("_lines")[0]).alias("_header"),
                           F.posexplode(F.slice("_lines", F.lit(2), F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_at", "_line"))
    parsed = records.select(key, (F.col("_at") + 1).alias("record_no"), "_header", csv_fields(F.col("_line")).alias("_fields"))

    def field(name: str) -> Column:
        at = F.array_position("_header", name)
        return F.when(at > 0, F.try_element_at("_fields", at.cast("int"))).alias(name)

    return parsed.select(key, "record_no", F.size("_fields").alias("n_fields"), *[field(c) for c in columns])


def typed_text(c: Column, kind: T.DataType) -> Column:
    """``c`` as written for text columns; a whole number (an optional minus sign
    and digits) that fits the type for integer columns, else null."""
    if isinstance(kind, T.StringType):
        return c
    if isinstance(kind, T.IntegralType):
        c = F.when(c.rlike(r"^-?[0-9]+$"), c)
    return c.try_cast(kind)
