"""Always-null fields: profile them and drop them at any depth.

Leaves are named by dotted paths; fields of structs inside arrays carry
``[]`` (``entities.urls[].expanded_url``); an array of non-structs is one
leaf.  A leaf is filled in a row when it is non-null, and for arrays when
at least one element is non-null.  All leaves are measured in a single
aggregate, never one job per field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Pred = Callable[[Column], Column]


def _has_struct(dt: T.DataType) -> bool:
    if isinstance(dt, T.StructType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_struct(dt.elementType)
    return False


def _join(prefix: str, name: str) -> str:
    return f"{prefix}.{name}" if prefix else name


def _filled(dt: T.DataType) -> Pred:
    if isinstance(dt, T.ArrayType):
        return lambda c: F.coalesce(F.exists(c, lambda e: e.isNotNull()), F.lit(False))
    if isinstance(dt, T.MapType):
        return lambda c: F.coalesce(F.size(c) > 0, F.lit(False))
    return lambda c: c.isNotNull()


def leaf_predicates(dt: T.DataType, prefix: str = "") -> list[tuple[str, Pred]]:
    """(leaf name, row -> filled?) for every leaf under ``dt``."""
    if isinstance(dt, T.StructType):
        out: list[tuple[str, Pred]] = []
        for f in dt.fields:
            for name, fn in leaf_predicates(f.dataType, _join(prefix, f.name)):
                out.append((name, (lambda fn, fname: lambda c: fn(c[fname]))(fn, f.name)))
        return out
    if isinstance(dt, T.ArrayType) and _has_struct(dt.elementType):
        out = []
        for name, fn in leaf_predicates(dt.elementType, prefix + "[]"):
            out.append((name, (lambda fn: lambda c: F.coalesce(F.exists(c, lambda e: fn(e)), F.lit(False)))(fn)))
        return out
    return [(prefix, _filled(dt))]


def leaf_counters(dt: T.DataType, prefix: str = "") -> list[tuple[str, Pred, Pred]]:
    """(leaf, rows-counter, filled-counter): counts per row, elements inside arrays."""
    if isinstance(dt, T.StructType):
        out = []
        for f in dt.fields:
            for name, rfn, nfn in leaf_counters(f.dataType, _join(prefix, f.name)):
                out.append((name,
                            (lambda rfn, fname: lambda c: rfn(c[fname]))(rfn, f.name),
                            (lambda nfn, fname: lambda c: nfn(c[fname]))(nfn, f.name)))
        return out
    if isinstance(dt, T.ArrayType) and _has_struct(dt.elementType):
        out = []
        for name, rfn, nfn in leaf_counters(dt.elementType, prefix + "[]"):
            out.append((name,
                        (lambda rfn: lambda c: F.coalesce(
                            F.aggregate(c, F.lit(0).cast("long"), lambda acc, e: acc + rfn(e)), F.lit(0).cast("long")))(rfn),
                        (lambda nfn: lambda c: F.coalesce(
                            F.aggregate(c, F.lit(0).cast("long"), lambda acc, e: acc + nfn(e)), F.lit(0).cast("long")))(nfn)))
        return out
    filled = _filled(dt)
    return [(prefix, lambda c: F.lit(1).cast("long"), lambda c: filled(c).cast("long"))]


def _top_level(df: DataFrame, build):
    """Apply a leaf walker to each top-level column: [(name, fn, column), ...]."""
    out = []
    for f in df.schema.fields:
        for item in build(f.dataType, f.name):
            out.append((*item, F.col(f"`{f.name}`")))
    return out


def filled_leaves(df: DataFrame) -> dict[str, bool]:
    """Leaf name -> whether some row has it filled (one aggregate over ``df``)."""
    preds = _top_level(df, leaf_predicates)
    if not preds:
        return {}
    row = df.agg(*[F.max(fn(c).cast("int")).alias(f"c{i}") for i, (_, fn, c) in enumerate(preds)]).first()
    return {name: bool(row[f"c{i}"]) for i, (name, _, _) in enumerate(preds)}


def _rebuild(c: Column, dt: T.DataType, prefix: str, keep: dict[str, bool]) -> Column | None:
    """Expression for ``c`` with dropped leaves removed, or None if nothing is left."""
    if isinstance(dt, T.StructType):
        parts = []
        for f in dt.fields:
            sub = _rebuild(c[f.name], f.dataType, _join(prefix, f.name), keep)
            if sub is not None:
                parts.append(sub.alias(f.name))
        if not parts:
            return None
        return F.when(c.isNotNull(), F.struct(*parts))
    if isinstance(dt, T.ArrayType) and _has_struct(dt.elementType):
        probe = _rebuild_probe(dt.elementType, prefix + "[]", keep)
        if not probe:
            return None
        return F.transform(c, lambda e: _rebuild(e, dt.elementType, prefix + "[]", keep))
    return c if keep.get(prefix, False) else None


def _rebuild_probe(dt: T.DataType, prefix: str, keep: dict[str, bool]) -> bool:
    return any(keep.get(name, False) for name, _ in leaf_predicates(dt, prefix))


def drop_null_fields(df: DataFrame, keep: dict[str, bool] | None = None) -> DataFrame:
    """Remove fields, at any depth, that are null in every row; rows are never removed.

    ``""``, ``0`` and ``false`` are values.  A struct left with no fields is
    removed; a null struct stays null.  Pass ``keep`` (from ``filled_leaves``)
    to reuse statistics already computed.
    """
    keep = filled_leaves(df) if keep is None else keep
    cols = []
    for f in df.schema.fields:
        e = _rebuild(F.col(f"`{f.name}`"), f.dataType, f.name, keep)
        if e is not None:
            cols.append(e.alias(f.name))
    return df.select(*cols)


def kept_leaf_names(df: DataFrame) -> list[str]:
    """Names of the leaves of ``df``'s schema, in schema order."""
    return [name for name, _ in leaf_predicates(df.schema)]


def null_field_profile(df: DataFrame) -> DataFrame:
    """One row per leaf: field, rows (rows or array elements) and non_null."""
    counters = _top_level(df, leaf_counters)
    spark = df.sparkSession
    if not counters:
        return spark.createDataFrame([], "field string, rows bigint, non_null bigint")
    sums = df.agg(*[F.sum(r(c)).alias(f"r{i}") for i, (_, r, _, c) in enumerate(counters)],
                  *[F.sum(n(c)).alias(f"n{i}") for i, (_, _, n, c) in enumerate(counters)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"),
                 F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("long").alias("rows"),
                 F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("non_null"))
        for i, (name, _, _, _) in enumerate(counters)]))
    return sums.select(stacked)
