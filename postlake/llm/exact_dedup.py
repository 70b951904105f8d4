"""Exact duplicates by merging sorted runs of text digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import stored

RUN = "shard string, run bigint, digest string, check bigint, keep_id bigint, group_size bigint"


def digest_text(text):
    """SHA-256 of the UTF-8 text in hexadecimal; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _merge_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent entries with the same digest and check into one that
    keeps the best id and adds up the sizes.  Holds one batch at a time."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        t = pa.table(batch) if held is None else pa.concat_tables([held.cast(batch.schema), pa.table(batch)])
        t = t.combine_chunks()
        new = np.ones(t.num_rows, bool)
        if t.num_rows > 1:
            same = None
            for name in ("run", "digest", "check"):
                c = t[name].combine_chunks()
                equal = pc.equal(c[1:], c[:-1])
                same = equal if same is None else pc.and_(same, equal)
            new[1:] = ~np.asarray(same.to_numpy(zero_copy_only=False), bool)
        first = np.flatnonzero(new)
        ids = t["keep_id"].to_numpy()
        merged = t.take(pa.array(first)).set_column(
            t.schema.get_field_index("keep_id"), "keep_id", pa.array(np.maximum.reduceat(ids, first))).set_column(
            t.schema.get_field_index("group_size"), "group_size", pa.array(np.add.reduceat(t["group_size"].to_numpy(), first)))
        held = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if held is not None:
        yield from held.to_batches()


def merge_runs(entries: DataFrame, runs: int, fan_in: int = 16) -> DataFrame:
    """Merge sorted runs of ``(shard, run, digest, check, keep_id, group_size)``
    until every digest has one entry.

    Each partition first sorts and merges its own run.  In every round the
    runs whose numbers agree but for the lowest digit, to the base
    ``fan_in``, send their entries to one of them, which merges them in
    order.  The tree exists once for each shard of the digests, so the roots
    are spread over the cluster, and as each level has merged repeats
    already, a text with millions of copies arrives at most ``fan_in`` times.
    """
    order = ["shard", "run", "digest", "check"]
    merged = entries.sortWithinPartitions(*order).mapInArrow(_merge_neighbours, RUN)
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in))
                  .repartition("shard", "run").sortWithinPartitions(*order)
                  .mapInArrow(_merge_neighbours, RUN))
    return merged


def exact_duplicates(docs: DataFrame, keep: str = "largest", shard_digits: int = 3) -> DataFrame:
    """Group documents whose texts are identical and pick the one that stays.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``, a row per input row.
    ``keep`` says whether the ``largest`` or ``smallest`` id of a group stays.

    Equality is by SHA-256, verified by a second, independent hash.  Null
    texts count as empty and form one group.  Rows that repeat id and text
    count in ``group_size`` and share one decision; rows without an id are
    dropped as copies if a row with an id has the same text, else kept.
    """
    sign = {"largest": 1, "smallest": -1}[keep]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", digest_text(F.col("text")).alias("digest"), F.xxhash64(text).alias("check")),
                  "digests")
    lowest = F.lit(-(2**63) + 1)  # any id beats none
    entries = rows.select(F.substring("digest", 1, shard_digits).alias("shard"),
                          F.spark_partition_id().cast("bigint").alias("run"), "digest", "check",
                          F.coalesce(F.col("doc_id") * sign, lowest).alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    groups = merge_runs(entries, rows.rdd.getNumPartitions()).where("group_size > 1").select(
        F.col("digest").alias("_d"), F.col("check").alias("_c"),
        F.when(F.col("keep_id") != lowest, F.col("keep_id") * sign).alias("_keep"), F.col("group_size").alias("_size"))
    out = rows.join(groups, (F.col("digest") == F.col("_d")) & (F.col("check") == F.col("_c")), "left")
    keep_id = F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_keep"))
    return out.select("doc_id", keep_id.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                      F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))
