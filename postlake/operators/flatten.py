"""Expand a struct column into one column per leaf, keeping every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(c: Column, dt: T.DataType, name: str, sep: str) -> list[tuple[str, Column]]:
    if isinstance(dt, T.StructType):
        out = []
        for f in dt.fields:
            out.extend(_leaves(c[f.name], f.dataType, f"{name}{sep}{f.name}" if name else f.name, sep))
        return out
    return [(name, c)]


def flatten_struct(df: DataFrame, col: str, sep: str = "_", keep: list[tuple[str, str]] | None = None) -> DataFrame:
    """Select ``keep`` columns plus one column per leaf of struct ``col``.

    Names are relative to the struct (``screen_name``, ``profile_color``);
    arrays stay whole, so the row count never changes; a null struct gives
    a row of nulls.  ``keep`` is a list of (source column, output name).
    A name collision raises ``ValueError``.
    """
    dt = df.schema[col].dataType
    if not isinstance(dt, T.StructType):
        raise ValueError(f"column {col!r} is not a struct")
    leaves = _leaves(F.col(f"`{col}`"), dt, "", sep)
    kept = [(src, out) for src, out in (keep or [])]
    names = [out for _, out in kept] + [n for n, _ in leaves]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"flattening {col!r} gives duplicate column names: {dupes}")
    return df.select(*[F.col(f"`{src}`").alias(out) for src, out in kept],
                     *[c.alias(n) for n, c in leaves])
