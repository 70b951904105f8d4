"""Near duplicates: a self-join of documents on the Jaccard similarity of
their word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import in_tiles, stored
from postlake.llm.textarrays import mix, shingle_hashes, text_blocks, word_hashes, word_spans
from postlake.operators.graph import connected_components

SIGNATURE = "doc_id bigint, n bigint, set_a bigint, set_b bigint, tile_keys array<bigint>, bits binary"
MISS = 1e-10  # chance that a linked pair of long documents meets in no tile


def keys_for(percent: int) -> int:
    """How many tile keys a long document needs so that two documents at the
    threshold share one but for a chance of ``MISS``.

    Put the shingles of both in hash order.  Each is common with probability
    ``t``, and a key is common where two neighbours are.  The chance that no
    two neighbours among the first ``k`` are common falls by a constant
    factor with every ``k``.
    """
    q = 1 - percent / 100
    factor = q / 2 + math.sqrt(q * q / 4 + q * (1 - q))
    return math.ceil(math.log(MISS) / math.log(factor))


def bit_width(n: int) -> int:
    """Bits of the signature of a set of ``n``: the power of two below, 64 at least."""
    return max(64, 1 << (max(1, int(n)).bit_length() - 1))


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bitmap whose bit ``h mod width`` flips with each shingle ``h``.  Two
    such bitmaps differ in at most as many bits as the sets differ in shingles."""
    width = bit_width(len(shingles))
    flips = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, shingles, offsets)`` for blocks of whole texts, lower-cased."""
    for first, _, data, at in text_blocks(column):
        starts, ends, first_word = word_spans(data, at)
        yield first, *shingle_hashes(word_hashes(data, starts, ends, lower=True), first_word, words)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size, set fingerprint, tile keys and bitmap of every document."""
    most = keys_for(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, at in shingle_sets(batch.column(1), words):
                n = np.diff(at)
                ids = batch.column(0).slice(first, len(n))
                padded = np.append(shingles, np.uint64(0))
                totals = [np.append(np.add.accumulate(mix(padded[:-1] ^ np.uint64(s))), np.uint64(0)) for s in (0x51, 0xA3)]
                a, b = (np.where(at[1:] > 0, t[at[1:] - 1], np.uint64(0)) - np.where(at[:-1] > 0, t[at[:-1] - 1], np.uint64(0)) for t in totals)
                kept = np.where(n == 1, 1, np.minimum(np.maximum(n - 1, 0), most))
                offsets = np.concatenate(([0], np.cumsum(kept)))
                i = np.repeat(at[:-1], kept) + np.arange(offsets[-1]) - np.repeat(offsets[:-1], kept)
                keys = mix(padded[i] + mix(np.where(np.repeat(n, kept) == 1, np.uint64(0), padded[i + 1])))
                bits = [parity_bits(shingles[x:y]) for x, y in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(n, pa.int64()), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.view(np.int64))),
                    pa.array(bits, pa.binary())], names=["doc_id", "n", "set_a", "set_b", "tile_keys", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, SIGNATURE)


def fold(bits: list[bytes]) -> np.ndarray:
    """Bitmaps of different widths as rows of the smallest: halves are xor-ed."""
    width = min(map(len, bits))
    out = np.empty((len(bits), width // 8), np.uint64)
    for i, b in enumerate(bits):
        row = np.frombuffer(b, np.uint64)
        while row.nbytes > width:
            row = row[:len(row) // 2] ^ row[len(row) // 2:]
        out[i] = row
    return out


def linked(n: np.ndarray, bits: np.ndarray, sets: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Pairs that join all members of a tile which links connect.

    Members are compared in order of set size, each only with sizes in
    reach.  The bitmaps' differing bits bound the overlap from above; pairs
    that pass are settled by intersecting the sorted shingles (``sets``), or
    count as possible links without them.  A member found to be connected is
    compared once with those not yet reached and never with the others, so a
    tile of copies takes time in proportion to its size.
    """
    left = np.argsort(n, kind="stable")
    pairs = []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            p = reached.pop()
            sizes = n[left]
            lo = np.searchsorted(sizes * 100, percent * n[p])
            hi = np.searchsorted(sizes * percent, 100 * n[p], "right")
            near = left[lo:hi]
            if not len(near):
                continue
            both = n[near] + n[p]
            differ = np.bitwise_count(bits[near] ^ bits[p]).sum(axis=1, dtype=np.int64)
            ok = (100 + percent) * (both - differ) >= 2 * percent * both
            if sets is not None and ok.any():
                tried = np.flatnonzero(ok)
                others = [sets[j] for j in near[tried]]
                flat = np.concatenate(others)
                at = np.minimum(np.searchsorted(sets[p], flat), len(sets[p]) - 1)
                begins = np.cumsum([0] + [len(o) for o in others[:-1]])
                common = np.add.reduceat((sets[p][at] == flat).astype(np.int64), begins)
                ok[tried] = (100 + percent) * common >= percent * both[tried]
            found = near[ok]
            pairs += [(p, int(j)) for j in found]
            reached += found.tolist()
            left = np.concatenate((left[:lo], near[~ok], left[hi:]))
    return pairs


def _compare(percent: int, exact: bool):
    def compare(tile: pa.Table) -> pa.Table:
        ids, n = tile["doc_id"].to_numpy(), tile["n"].to_numpy()
        sets = None
        if exact:
            column = tile["shingles"].combine_chunks()
            flat, at = np.frombuffer(column.flatten().buffers()[1], np.uint64), column.offsets.to_numpy()
            base = column.flatten().offset
            sets = [flat[base + x - at[0]:base + y - at[0]] for x, y in zip(at[:-1], at[1:])]
        pairs = np.array(linked(n, fold(tile["bits"].to_pylist()), sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return compare


def _with_shingles(docs: DataFrame, words: int) -> DataFrame:
    """The shingles themselves, for documents that have possible partners."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, at in shingle_sets(batch.column(2), words):
                count = len(at) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, count), batch.column(1).slice(first, count), pa.array(np.diff(at), pa.int64()),
                    pa.array([parity_bits(shingles[x:y]) for x, y in zip(at[:-1], at[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(shingles.view(np.int64)))],
                    names=["doc_id", "family", "n", "bits", "shingles"])
    return docs.select("doc_id", "family", "text").mapInArrow(
        build, "doc_id bigint, family bigint, n bigint, bits binary, shingles array<bigint>")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, tile_rows: int = 20_000) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more, and group what links connect.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id``, a row per input row, with the
    smallest id of its group.  Words are lower-cased (A-Z); a text with fewer
    words is one shingle.  A text without words, null included, has none
    and links with nothing, as do rows without an id.

    1. Documents with the same set are one class, compared once.
    2. A tile holds the classes of a size band that share two neighbouring
       shingles among their first in hash order.  For short documents these
       tiles catch every link; for long ones all but one in 10**10.
    3. Bitmaps, whose bit counts bound the overlap from above, leave families of possible links.
    4. Within a family, sorted shingle arrays are intersected exactly.

    Tiles and families of more than ``tile_rows`` are compared in blocks, all
    pairs of blocks, so no task holds an unbounded group.
    """
    signed = stored(signatures(docs, words, percent), "signatures")
    known = signed.where("n > 0 and doc_id is not null")
    classes = stored(known.groupBy("set_a", "set_b", "n").agg(F.min(F.struct("doc_id", "tile_keys", "bits")).alias("c"))
                     .select("set_a", "set_b", "n", "c.*"), "classes")

    # A document near the upper end of its band also visits the next one.
    band = F.floor(F.log2("n") + 1e-9).cast("int")
    bands = F.when(F.col("n") * 100 >= F.pow(F.lit(2.0), band + 1) * percent, F.array(band, band + 1)).otherwise(F.array(band))
    entries = (classes.select("doc_id", "tile_keys", F.explode(bands).alias("band"))
               .select("doc_id", "band", F.explode("tile_keys").alias("key")).select("doc_id", F.xxhash64("key", "band").alias("tile")))
    # Copies of one text family share most keys; one tile for each set of members is enough.
    members = entries.groupBy("tile").agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
    chosen = members.where("size > 1").groupBy("size", "who").agg(F.min("tile").alias("tile")).select("tile")
    tiles = in_tiles(stored(entries.join(chosen, "tile"), "tiles"), "tile", "doc_id", tile_rows)
    possible = (tiles.join(classes.select("doc_id", "n", "bits"), "doc_id").groupBy("tile", "tile_a", "tile_b")
                .applyInArrow(_compare(percent, exact=False), "a bigint, b bigint"))
    families = stored(connected_components(possible), "families")

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(
        families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id")
    blocks = in_tiles(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "family", "doc_id", tile_rows)
    exact = (_with_shingles(texts, words).dropDuplicates(["doc_id"])
             .join(blocks.select("doc_id", "tile_a", "tile_b"), "doc_id").groupBy("family", "tile_a", "tile_b")
             .applyInArrow(_compare(percent, exact=True), "a bigint, b bigint"))
    groups = connected_components(exact)

    named = (classes.select("set_a", "set_b", "n", F.col("doc_id").alias("first")).join(groups, F.col("first") == F.col("node"), "left")
             .select("set_a", "set_b", "n", F.coalesce("component", "first").alias("component_id")))
    out = signed.select("doc_id", "n", "set_a", "set_b").join(named, ["set_a", "set_b", "n"], "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"),
                      F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id"))
