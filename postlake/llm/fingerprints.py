"""Fingerprints that tell how much of two texts is the same, insertions and
deletions included, without the texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from postlake.llm.common import in_tiles, stored
from postlake.operators.graph import connected_components

DIGITS = 32  # sampled positions in each doubling of a walk
SHIFT = 9
PERIOD = 1 << SHIFT  # steps after which the coins of a walk repeat
CONTEXT = 6  # characters that decide a digit
PIECE = 2_000_000  # characters held at a time
FEW = 40  # texts that are walked one by one
SPREAD = np.uint64(0x9E3779B97F4A7C15)
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


@lru_cache(maxsize=1)
def coins(seed: int = 41) -> np.ndarray:
    """How many steps a walk stays on a character of each of 256 classes, by
    the step at which it gets there.  All texts share them."""
    heads = np.random.default_rng(seed).random((256, PERIOD)) < 0.5
    heads[:, -1] = True
    stay = np.ones((256, PERIOD), np.uint8)
    for step in range(PERIOD - 2, -1, -1):
        stay[:, step] = np.where(heads[:, step], 1, stay[:, step + 1] + 1)
    return stay


@lru_cache(maxsize=1)
def sampled_steps(seed: int = 43) -> np.ndarray:
    """The steps whose characters go into a fingerprint: the first 32, and as
    many of every doubling after that, drawn once for all texts."""
    draw = np.random.default_rng(seed)
    rows = [np.arange(DIGITS)]
    for start in (1 << k for k in range(DIGITS.bit_length() - 1, 46)):
        rows.append(np.sort(start + draw.choice(start, DIGITS, replace=False) if start < 1 << 20
                            else start + draw.integers(0, start, DIGITS)))
    return np.concatenate(rows)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * SPREAD
    return x ^ (x >> np.uint64(29))


def _walk(classes: np.ndarray, offsets: np.ndarray, step: int) -> np.ndarray:
    """The step at which the walk leaves each character of several texts.

    All texts take a character at a time together, the longest first; when
    only ``FEW`` are left, each goes on alone, which is faster then."""
    stay, wrap, left = coins(), PERIOD - 1, np.empty(len(classes), np.int64)
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], offsets[:-1][order]
    together = int(lengths[FEW]) if len(lengths) > FEW else 0
    going = np.searchsorted(-lengths, -np.arange(together), "left")
    flat, steps = stay.ravel(), np.full(len(lengths), step, np.int64)
    for i, n in enumerate(going.tolist()):
        at, now = starts[:n] + i, steps[:n]
        now += flat[(classes[at].astype(np.int64) << SHIFT) | (now & wrap)]
        left[at] = now
    rows = [row.tobytes() for row in stay]
    for start, length, now in zip(starts[:FEW].tolist(), lengths[:FEW].tolist(), steps[:FEW].tolist()):
        alone = map(rows.__getitem__, classes[start + together:start + length].tobytes())
        left[start + together:start + length] = [now := now + row[now & wrap] for row in alone]
    return left


def _digits(codes: np.ndarray, offsets: np.ndarray, step: int = 0) -> tuple[list[str], int]:
    """The digits of several texts whose walks start at ``step``, and the step
    at which the last one ends.  What follows the last offset is only looked at."""
    left = _walk(((codes[:offsets[-1]] * SPREAD) >> np.uint64(40)).astype(np.uint8), offsets, step)
    sampled, filled = sampled_steps(), np.diff(offsets) > 0
    ends = np.full(len(filled), step, np.int64)
    ends[filled] = left[offsets[1:][filled] - 1]
    first = int(np.searchsorted(sampled, step))
    counts = np.searchsorted(sampled, ends) - first
    cuts = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(counts)), counts)
    apart = int(ends.max(initial=0)) + 1  # keeps the steps of one text below those of the next
    left += np.repeat(np.arange(len(filled)), np.diff(offsets)) * apart
    at = np.searchsorted(left, sampled[first + np.arange(cuts[-1]) - cuts[text]] + text * apart, "right")
    limits = offsets[1:].copy()
    limits[-1] = len(codes)
    seen, limit = np.zeros(len(at), np.uint64), limits[text]
    for k in range(CONTEXT):
        inside = at + k < limit
        seen = _mix(seen + np.where(inside, codes[np.where(inside, at + k, 0)], 0) + np.uint64(k + 1))
    digits = HEX[(seen >> np.uint64(40)).astype(np.int64) & 15].tobytes().decode()
    return [digits[a:b] for a, b in zip(cuts, cuts[1:])], int(ends[-1])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: a hexadecimal digit for every sampled step.

    A pointer walks over the text.  At each step a coin, which depends on the
    step and the character only, says whether it moves on.  Two texts that
    differ by an insertion soon have their pointers at the same place again,
    so texts a few edits apart show the same characters at almost all steps.
    A digit stands for the few characters from the pointer on.
    """
    out: list[str] = []
    while len(out) < len(texts):
        text, size, some = texts[len(out)], 0, []
        if len(text) > PIECE:
            digits, step = "", 0
            for i in range(0, len(text), PIECE):
                codes = _codes(text[i:i + PIECE + CONTEXT - 1])
                (more,), step = _digits(codes, np.array([0, min(PIECE, len(text) - i)]), step)
                digits += more
            out.append(digits)
            continue
        for text in texts[len(out):]:
            size += len(text)
            if size > PIECE:
                break
            some.append(text)
        out += _digits(_codes("".join(some)), np.cumsum([0, *map(len, some)]))[0]
    return out


@lru_cache(maxsize=1)
def _weights() -> np.ndarray:
    """How many steps each digit stands for, summed up."""
    doubling = np.maximum(np.arange(len(sampled_steps())) // DIGITS - 1, 0)
    return np.concatenate(([0.0], np.cumsum(2.0**doubling)))


def likeness(a: str, b: str) -> float:
    """The share of two texts, from 0 to 1, that is the same by their
    fingerprints.  Texts with the same fingerprint, empty ones included, have 1.
    What one text has beyond the end of the other differs."""
    if a == b:
        return 1.0
    n = min(len(a), len(b))
    total = _weights()
    same = np.frombuffer(a.encode(), np.uint8)[:n] == np.frombuffer(b.encode(), np.uint8)[:n]
    agree = float(np.diff(total[:n + 1])[same].sum())
    by_chance = (total[n] - agree) / 15  # one in 16 different digits is equal
    return max(0.0, agree - by_chance) / total[max(len(a), len(b))]


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``texts`` maps the name of
    each text column to that of its fingerprint.  Null texts count as empty;
    other columns stay."""
    rest = [c for c in docs.columns if c not in texts]
    names = rest + list(texts.values())
    if len(set(names)) < len(names):
        raise ValueError(f"column names repeat: {names}")
    renamed = docs.select(*[F.col(f"`{c}`") for c in rest], *[F.col(f"`{c}`").cast("string").alias(name) for c, name in texts.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [pa.array(fingerprints([t or "" for t in column.to_pylist()]), pa.string()) for column in batch.columns[len(rest):]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], *done], names)

    return renamed.mapInArrow(run, renamed.schema)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``likeness`` of two columns of fingerprints; null if one is null."""
    return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype="float64")


def bands(prints: DataFrame) -> DataFrame:
    """Add ``band``, a row for each: samples of eight digits from the last two
    doublings that the walk went through in full, both neighbouring digits and
    digits four apart.

    Texts of similar length share at least one doubling, and two near copies
    have the same digits in some sample.  A text too short for that has the
    samples of its first digits.
    """
    block = F.floor(F.length("fingerprint") / DIGITS).cast("int")
    samples = F.expr(f"""flatten(transform(sequence(greatest(block - 2, 0), greatest(block - 1, 0)), b -> concat(
        transform(sequence(0, 3), i -> concat(b, ' near ', i, substring(fingerprint, {DIGITS} * b + 8 * i + 1, 8))),
        transform(sequence(0, 3), i -> concat(b, ' wide ', i, array_join(transform(sequence(0, 7),
            k -> substring(fingerprint, {DIGITS} * b + i + 4 * k + 1, 1)), ''))))))""")
    return (prints.withColumn("block", block).where("fingerprint <> ''")
            .withColumn("band", F.explode(samples)).drop("block"))


def _link_tile(least: float):
    def link(table: pa.Table) -> pa.Table:
        """Link the members of a tile whose fingerprints are alike: one link for each member of a group."""
        ids, prints = table["id"].to_numpy(), table["fingerprint"].to_pylist()
        sizes, total = np.array([len(p) for p in prints]), _weights()
        width = int(sizes.max())
        digits = np.frombuffer("".join(p.ljust(width) for p in prints).encode(), np.uint8).reshape(-1, width)
        weights = np.diff(total[:width + 1]).astype(np.float32)
        group = np.arange(len(ids))
        for i in range(len(ids) - 1):
            agree = ((digits[i + 1:] == digits[i]) & (digits[i] != 32)) @ weights
            shared, longer = total[np.minimum(sizes[i], sizes[i + 1:])], total[np.maximum(sizes[i], sizes[i + 1:])]
            near = i + 1 + np.flatnonzero(agree - (shared - agree) / 15 >= least * longer)
            if len(near):
                joined = np.unique(np.append(group[near], group[i]))
                group[np.isin(group, joined)] = joined[0]
        linked = np.flatnonzero(group != np.arange(len(ids)))
        return pa.table({"a": ids[group[linked]], "b": ids[linked]})
    return link


def near_copies(prints: DataFrame, least: float = 0.8, tile_rows: int = 1000) -> DataFrame:
    """``(doc_id, copy_of)`` for every document: the smallest ``doc_id`` that
    near copies lead to, its own if it has none.

    Takes ``doc_id`` and ``fingerprint``.  Candidates share a band; those whose
    whole fingerprints have a likeness of ``least`` or more are linked.  Equal
    fingerprints, told by a 64-bit hash, are compared once.  Large bands are compared in tiles of
    about ``2 * tile_rows``.  Empty texts form one group; rows without an id
    are compared too and get null if all their copies lack one.
    """
    texts = prints.select("doc_id", "fingerprint", F.xxhash64("fingerprint").alias("id"))
    banded = bands(texts.drop("doc_id")).select("id", F.xxhash64("band").alias("band")).distinct()
    tiles = stored(in_tiles(banded, "band", "id", tile_rows), "print-tiles")
    wanted = stored(tiles.select("id").distinct(), "print-ids")  # the planner knows its size before it moves fingerprints
    compared = texts.drop("doc_id").join(wanted, "id").dropDuplicates(["id"])
    links = (tiles.join(compared, "id").groupBy("band", "tile_a", "tile_b").applyInArrow(_link_tile(least), "a bigint, b bigint"))
    found = (texts.groupBy("id").agg(F.min("doc_id").alias("first"))
             .join(connected_components(links), F.col("id") == F.col("node"), "left")
             .select("id", "first", F.coalesce("component", "id").alias("group")))
    copy_of = found.groupBy("group").agg(F.min("first").alias("copy_of"))
    return texts.select("doc_id", "id").join(found.select("id", "group"), "id").join(copy_of, "group").select("doc_id", "copy_of")
