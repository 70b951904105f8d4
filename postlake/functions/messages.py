"""Decoding feed messages: JSON validity, message kinds and post fields.

Each feed message is one string.  It is parsed once into a VARIANT with
``try_parse_json``; fields are then read from the binary variant without
re-parsing.  The variant parser stops after the first complete value, so
two more checks reject trailing text: wrapped in ``[...]`` the message must
be the only element, and wrapped in ``{"v": ...}`` the only value.  Text
that closes one of the wrappers early breaks the other.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KIND_CORRUPT = "corrupt"
KIND_POST = "post"
KIND_OTHER = "other"
# Notices that are objects with exactly one top-level key of this name.
NOTICE_KINDS = ("delete", "limit", "warning")


def parsed(value: Column) -> Column:
    """The message as a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(value)


def is_single_json_value(value: Column, v: Column) -> Column:
    """Valid JSON with nothing after the first value."""
    element = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"v":'), value, F.lit("}"))) == F.array(F.lit("v"))
    return v.isNotNull() & F.coalesce(element & member, F.lit(False))


@contextmanager
def repeated_keys_allowed(spark: SparkSession):
    """Expressions built inside read objects that repeat a key, which is valid
    JSON; the last value counts.  The session's own setting returns after."""
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def is_object(value: Column, v: Column) -> Column:
    return is_single_json_value(value, v) & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str, ddl_type: str) -> Column:
    """A typed field of a variant (``$.user.id``); null when absent or not castable."""
    return F.try_variant_get(v, path, ddl_type)


def has_non_null(v: Column, path: str) -> Column:
    x = F.try_variant_get(v, path, "variant")
    return x.isNotNull() & ~F.coalesce(F.is_variant_null(x), F.lit(True))


_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def version_key(v: Column) -> Column:
    """A fixed-size key that two messages share exactly when their objects are
    equal in every field: key order, formatting and escapes don't matter, a
    missing key equals an explicit null, 1 equals 1.0, and 1 differs from "1".

    It depends on the message alone, so jobs that run at different times agree.
    ``v`` is a variant, which prints its keys in order, or a struct.  Strings are matched whole below, so
    text that looks like JSON inside one is left alone.
    """
    text = F.regexp_replace(F.to_json(v), rf"({_JSON_STRING}(?!:null))|{_JSON_STRING}:null,?|\.0(?![0-9E])", "$1")
    text = F.regexp_replace(text, rf"({_JSON_STRING})|,(?=\}})", "$1")
    return F.sha2(text, 256)


def _kind(single: Column, keys: Column, v: Column) -> Column:
    obj = single & keys.isNotNull()
    kind = F.when(~single, F.lit(KIND_CORRUPT))
    kind = kind.when(obj & has_non_null(v, "$.id"), F.lit(KIND_POST))
    for name in NOTICE_KINDS:
        kind = kind.when(obj & (F.size(keys) == 1) & (keys[0] == F.lit(name)), F.lit(name))
    return kind.otherwise(F.lit(KIND_OTHER))


def classify(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_v`` (the parsed message), ``_obj`` and ``kind``; every row kept.

    The parse and the validity checks are computed once per message inside
    a one-row generator.  Later filters on ``kind`` or ``_obj`` cannot be
    pushed below it, so the optimizer never copies the JSON parse into
    several predicates.
    """
    value = F.col(value_col)
    with repeated_keys_allowed(df.sparkSession):
        with_v = df.withColumn("_v", parsed(value))
    flags = F.struct(is_single_json_value(value, F.col("_v")).alias("_single"),
                     F.json_object_keys(value).alias("_keys"))
    out = with_v.select("*", F.inline(F.array(flags)))
    out = out.withColumn("_obj", F.col("_single") & F.col("_keys").isNotNull())
    return out.withColumn("kind", _kind(F.col("_single"), F.col("_keys"), F.col("_v"))).drop("_single", "_keys")


# Post fields read by the decoders, as (output name, variant path, type).
POST_FIELDS = (
    ("id", "$.id", "bigint"),
    ("created_at", "$.created_at", "string"),
    ("text", "$.text", "string"),
    ("lang", "$.lang", "string"),
    ("user_id", "$.user.id", "bigint"),
    ("screen_name", "$.user.screen_name", "string"),
    ("location", "$.user.location", "string"),
)


def decode(df: DataFrame, value_col: str = "value", fields=POST_FIELDS, keep_variant: bool = False) -> DataFrame:
    """Add ``kind`` and typed post fields (null unless the message is a post).

    Keeps every input row and the raw text unchanged.
    """
    out = classify(df, value_col)
    is_post = F.col("kind") == F.lit(KIND_POST)
    out = out.select("*", *[F.when(is_post, field(F.col("_v"), path, typ)).alias(name) for name, path, typ in fields])
    out = out.drop("_obj")
    return out if keep_variant else out.drop("_v")


def posts_only(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows whose message is one JSON object with a non-null top-level id, with ``_v``."""
    return classify(df, value_col).where(F.col("kind") == F.lit(KIND_POST)).drop("_obj", "kind")
