"""Row-level de-duplication over every column, nested ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (structs and arrays element by element,
    null equal to null) are kept once; versions that differ anywhere stay.

    Spark plans this as a partial hash aggregate on every map task followed
    by one shuffle on the full row, so repeated rows are collapsed before
    they cross the network.
    """
    return df.dropDuplicates()


def dedup_with_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows plus how many input rows equal each of them."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))


def count_stage(df: DataFrame, stage: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter to ``df``; the count is filled by the first action on it.

    Attach it after any earlier action on the same data (an emptiness check,
    a statistics pass), so the action that fills it is the one that matters,
    typically the write.
    """
    obs = Observation(stage)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
