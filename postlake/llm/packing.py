"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.common import running_total, stored

END_OF_TEXT_ID = 1
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, per_bin bigint"
# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoder(folder: str):
    """The vocabulary ``byte_bpe_50k`` as a function from text to ids.

    The rank file gives the same ids as the ``tokenizers`` file about six
    times as fast.  A text it can't split (it refuses some runs of a million
    equal characters) goes through the slower library.
    """
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": 50256})

    @lru_cache(maxsize=1)
    def slow():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except BaseException as e:  # the Rust library's panics aren't Exceptions
            if isinstance(e, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            return np.array(slow().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def cut_lengths(tokens: int, capacity: int, slack: int) -> list[int]:
    """Lengths of the pieces of a document of ``tokens`` ids.

    Whole sequences come first.  The rest is cut where ``capacity // k``
    pieces of its length fill a sequence, until what remains wastes at most
    ``slack`` ids of its share.
    """
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        take = rest if capacity // k - rest <= slack else capacity // (k + 1)
        pieces.append(take)
        rest -= take
    return pieces


def cut_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, slack: int = 16,
                  with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with its end-of-text id and cut it.

    Returns a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    per_bin`` (how many pieces of its class fill a sequence) and, if
    ``with_ids``, the ``ids`` themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_dir)
        for batch in batches:
            rows, ids_out = [], []

            def made():
                cols = list(zip(*rows))
                arrays = [pa.array(c, pa.int64()) for c in cols]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "per_bin"]
                if with_ids:
                    arrays.append(pa.array(ids_out, pa.list_(pa.int32())))
                    names.append("ids")
                return pa.RecordBatch.from_arrays(arrays, names)

            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_OF_TEXT_ID)).astype("<u4")
                start = 0
                for length in cut_lengths(len(ids), capacity, slack):
                    part = ids[start:start + length]
                    rows.append((doc_id, start, length, zlib.crc32(part.tobytes()), len(ids), capacity // length))
                    if with_ids:
                        ids_out.append(part.astype(np.int32))
                    start += length
                if len(rows) >= 20_000:
                    yield made()
                    rows, ids_out = [], []
            if rows:
                yield made()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def fill_rest(capacity: int):
    """First-fit decreasing for the few pieces that fill no whole sequence."""
    def fill(pieces):
        pieces = pieces.sort_values(["length", "doc_id", "start", "_nth"], ascending=[False, True, True, True])
        room: list[int] = []
        bins, offsets = [], []
        for n in pieces["length"]:
            i = next((i for i, r in enumerate(room) if r >= n), len(room))
            if i == len(room):
                room.append(capacity)
            bins.append(i)
            offsets.append(capacity - room[i])
            room[i] -= n
        return pieces.assign(sequence_id=np.array(bins, np.int64) * (capacity + 1), offset=np.array(offsets, np.int64))
    return fill


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and the ``offset`` where it starts.

    Harmonic packing: pieces longer than ``capacity / (k + 1)`` and at most
    ``capacity / k`` are class ``k``, and any ``k`` of them share a sequence.
    A piece's number in its class, a running count, decides its sequence, so
    all tasks fill sequences on their own.  Each class leaves fewer than
    ``k`` pieces over.  However large the input, these are at most
    ``capacity * (1 + ln capacity)`` pieces, and one task packs them by size.
    """
    pieces = stored(pieces, "pieces").withColumn("_one", F.lit(1))
    numbered = running_total(pieces, "per_bin", "_one", ["doc_id", "start"], "_nth").drop("_one")
    numbered = stored(numbered, "numbered")
    totals = numbered.groupBy(F.col("per_bin").alias("_k")).agg(
        (F.floor(F.count(F.lit(1)) / F.col("_k")) * F.col("_k")).alias("_whole"))
    split = numbered.join(totals, F.col("per_bin") == F.col("_k"), "left").drop("_k")
    full = split.where("_nth < _whole").withColumn(
        "sequence_id", F.floor(F.col("_nth") / F.col("per_bin")) * (capacity + 1) + F.col("per_bin"))
    earlier = Window.partitionBy("sequence_id").orderBy("_nth").rowsBetween(Window.unboundedPreceding, -1)
    full = full.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    rest = split.where("_nth >= _whole")
    schema = ", ".join(f"`{n}` {t}" for n, t in rest.dtypes) + ", sequence_id bigint, offset bigint"
    tail = rest.withColumn("_tail", F.lit(0)).groupBy("_tail").applyInPandas(
        lambda rows: fill_rest(capacity)(rows.drop(columns="_tail")), schema)
    return full.unionByName(tail).drop("_nth", "_whole", "per_bin")


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens with little padding.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns a row
    per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`` (and ``ids``).  Every id of every document lies in one piece.  A
    null or empty text is its end-of-text id alone.  Rows that repeat an id
    are packed as often as they occur.
    """
    return pack_pieces(cut_documents(docs, tokenizer_dir, capacity, with_ids=with_ids), capacity)


def training_sequences(packed: DataFrame, capacity: int = 2048, pad_id: int = 0) -> DataFrame:
    """The sequences themselves, ``(sequence_id, ids, used)``, padded to
    ``capacity``, from pieces packed ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.flatten(F.transform(parts, lambda p: p["ids"]))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"), F.sum("length").alias("used")).withColumn(
        "ids", F.concat("ids", F.array_repeat(F.lit(pad_id), (F.lit(capacity) - F.col("used")).cast("int"))))
