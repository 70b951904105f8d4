"""Rankings: top values, top rows, top-k per group and distinct counts per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_values(df: DataFrame, col: str, k: int = 5, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``; ties by value ascending.

    Partial counts are combined map-side; the final top-k is a
    ``TakeOrderedAndProject`` that never sorts the whole result.
    """
    return (df.where(F.col(col).isNotNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(col))
            .limit(k))


def top_rows(df: DataFrame, order: list[Column], k: int = 5) -> DataFrame:
    """First ``k`` rows in a total order of mixed directions."""
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows of every group.

    ``row_number() <= k`` lets Spark insert a partial window group limit
    before the shuffle, so each map task forwards at most ``k`` rows per
    group and a hot group never floods one reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def first_per_group(df: DataFrame, group: list[str], order: str, k: int, rank_name: str = "position",
                    slices: int = 64) -> DataFrame:
    """First ``k`` rows of every group by the unique column ``order``, for any ``k``.

    Spark limits groups before the shuffle only for small ``k``.  Here every
    group is first ranked in hash slices, so one task never sorts all rows of a
    hot group, and the final ranking gets at most ``slices * k`` rows of it.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(slices)))
    firsts = top_per_group(sliced, [*group, "_slice"], [F.col(order)], k, rank_name)
    return top_per_group(firsts.drop("_slice", rank_name), group, [F.col(order)], k, rank_name)


def distinct_by_group(df: DataFrame, key: str, col: str, k: int | None = 10,
                      count_name: str = "count") -> DataFrame:
    """Exact distinct non-null ``col`` values per non-null ``key``; first ``k`` keys.

    Counted as two aggregations (distinct pairs, then pairs per key) so that
    a key with very many values is spread over many tasks.
    """
    pairs = df.where(F.col(key).isNotNull()).select(key, col)
    per_key = (pairs.groupBy(key, col).agg(F.lit(1).alias("_one"))
               .groupBy(key).agg(F.count(F.col(col)).alias(count_name)))
    out = per_key.orderBy(F.asc(key))
    return out.limit(k) if k is not None else out


def preview(df: DataFrame, n: int = 5, order: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows, in a fixed order when one is given (so the result repeats)."""
    return (df.orderBy(*order) if order else df).limit(n)


def take_first(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``: the batch form of a capture's budget."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.orderBy(*order).limit(n)
