"""Near-duplicate embeddings by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import in_tiles, stored
from postlake.operators.graph import connected_components

PROBES = 3  # buckets per table: a vector's own and its two nearest others


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def bucket_codes(unit: np.ndarray, tables: int, seed: int = 7) -> np.ndarray:
    """``(vectors, tables, PROBES)`` bucket numbers of unit vectors.

    A hash turns the vector by three rounds of random signs and a Hadamard
    transform and takes the nearest of the axes and their opposites.  Two
    hashes make a bucket.  The other probes take the second nearest axis in
    one hash or the other.
    """
    n, d = unit.shape
    width = max(2, 1 << (d - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :d] = unit
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, width))
    codes = np.empty((n, tables, PROBES), np.int64)
    rows = np.arange(n)
    for t in range(tables):
        near = []
        for h in range(2):
            x = padded
            for turn in range(3):
                x = hadamard(x * signs[t, h, turn])
            size = np.abs(x)
            first = size.argmax(axis=1)
            size[rows, first] = -1
            second = size.argmax(axis=1)
            near.append([2 * i + (x[rows, i] < 0) for i in (first, second)])
        (a, a2), (b, b2) = near
        for p, (i, j) in enumerate(((a, b), (a2, b), (a, b2))):
            codes[:, t, p] = ((t * 2 * width) + i) * 2 * width + j
    return codes


def _units(column: pa.Array) -> np.ndarray:
    """Rows as unit vectors in double precision."""
    x = np.stack([np.asarray(v, np.float64) for v in column.to_numpy(zero_copy_only=False)])
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash(tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.array([len(v) for v in batch.column(1)])
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                codes = bucket_codes(_units(part.column(1)), tables).reshape(part.num_rows, -1) * 65_537 + int(d)
                at = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * codes.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(at, pa.array(codes.ravel()))], names=[*part.schema.names, "codes"])
    return run


def _compare(least: float, tables: int, chunk: int = 1000):
    def compare(tile: pa.Table) -> pa.Table:
        """Links of one bucket: for each vector the weight of those linked to it
        that no earlier bucket has counted, and edges that join what links connect."""
        ids, weight = tile["vec_id"].to_numpy(), tile["copies"].to_numpy()
        x = _units(tile["embedding"].combine_chunks())
        codes = np.stack(tile["codes"].combine_chunks().to_numpy(zero_copy_only=False)).reshape(len(ids), tables, PROBES)
        here = int(tile["code"][0].as_py())
        block = tile["block"].to_numpy()
        across = tile["tile_a"][0].as_py() != tile["tile_b"][0].as_py()
        links = np.zeros(len(ids), np.int64)
        any_link = np.zeros(len(ids), bool)
        for lo in range(0, len(ids), chunk):
            close = x[lo:lo + chunk] @ x.T >= least
            close[np.arange(close.shape[0]), lo + np.arange(close.shape[0])] = False
            any_link[lo:lo + chunk] = close.any(axis=1)
            if across:
                close &= block[lo:lo + chunk, None] != block
            i, j = np.nonzero(close)
            i += lo
            first = np.full(len(i), np.iinfo(np.int64).max)
            for t in range(tables):
                for p in range(PROBES):
                    for q in range(PROBES):
                        a = codes[i, t, p]
                        np.minimum(first, np.where(a == codes[j, t, q], a, first), out=first)
            count = first == here  # the pair's smallest common bucket counts it
            np.add.at(links, i[count], weight[j[count]])
        edges = []
        left = np.flatnonzero(any_link)
        while len(left):
            reached, left = [left[0]], left[1:]
            root = reached[0]
            while reached and len(left):
                near = x[left] @ x[reached.pop()] >= least
                edges += [(root, v) for v in left[near]]
                reached += left[near].tolist()
                left = left[~near]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        none = np.zeros(len(a), np.int64)
        seen = np.flatnonzero(links)
        return pa.table({"a": np.concatenate((ids[a], ids[seen])), "b": np.concatenate((ids[b], ids[seen])),
                         "links": np.concatenate((none, links[seen]))})
    return compare


def _with_repeated_ids(ids: DataFrame, **options: float) -> DataFrame:
    """Link vectors some of which share an id: they are numbered in order of id, which stays the order of the groups."""
    rows = ids.where("vec_id is not null").withColumn("own", F.col("vec_id")).orderBy("own")
    numbered = stored(rows.withColumn("vec_id", F.monotonically_increasing_id()), "numbered-vectors")
    own = numbered.select("vec_id", "own")
    first = own.select(F.col("vec_id").alias("component_id"), F.col("own").alias("component"))
    linked = near_duplicate_vectors(numbered, **options).join(own, "vec_id").join(first, "component_id")
    no_id = ids.where("vec_id is null").select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return (linked.select(F.col("own").alias("vec_id"), "n_links", F.col("component").alias("component_id")).union(no_id)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9, tables: int = 8, tile_rows: int = 4000) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine`` and group what links connect.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    ``vec_id, n_links, component_id, kept``, a row per input row: how many
    others it links with, the smallest id of its group, and whether that is
    its own.  Vectors that are null, empty, zero or hold null or non-finite
    parts link with nothing, as do vectors of different lengths.  Rows that
    repeat an id are separate vectors with one id.

    Equal vectors are hashed once.  Vectors that share a bucket are compared
    exactly, in double precision; buckets of more than ``tile_rows`` are
    compared block by block.  Each link is counted in the smallest of the buckets the two share.
    """
    ids = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))
    if not ids.where("vec_id is not null").groupBy("vec_id").count().where("count > 1").isEmpty():
        return _with_repeated_ids(ids, least_cosine=least_cosine, tables=tables, tile_rows=tile_rows)
    fine = F.coalesce(
        (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    usable = ids.where(fine)
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    hashed = stored(classes.select("vec_id", "embedding", "copies").mapInArrow(
        _hash(tables), "vec_id bigint, embedding array<double>, copies bigint, codes array<bigint>"), "vectors")
    entries = hashed.select("vec_id", F.explode(F.array_distinct("codes")).alias("code"))
    tiles = in_tiles(entries, "code", "vec_id", tile_rows).join(hashed, "vec_id")
    found = stored(tiles.groupBy("code", "tile_a", "tile_b").applyInArrow(
        _compare(least_cosine, tables), "a bigint, b bigint, links bigint"), "links")
    counts = found.where("links > 0").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("a <> b")).select(F.col("node").alias("first"), "component")
    named = (hashed.select("embedding", F.col("vec_id").alias("first"), "copies").join(counts, "first", "left").join(groups, "first", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    linked = usable.join(named, "embedding").select("vec_id", "n_links", "component_id")
    alone = ids.where(~fine).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
