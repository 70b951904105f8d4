"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import is_held_out, labelled_sample
from postlake.llm.textarrays import text_blocks

BUCKETS = 1 << 16
UNKNOWN = "und"
# Lower-case code points of the scripts that have case.
LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x600))], np.uint32)


def gram_counts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse counts ``(text, bucket, count)`` of the single characters, pairs
    and triples of each text, lower-cased and hashed to ``BUCKETS``."""
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[at]
    low = chars < len(LOWER)
    chars = np.where(low, LOWER[np.minimum(chars, len(LOWER) - 1)], chars)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.uint32), np.diff(ends))
    keys = []
    gram = np.zeros(len(chars), np.uint32)
    for n in range(1, 4):
        size = max(0, len(chars) - n + 1)
        gram = (gram[:size] + chars[n - 1:] * np.uint32(2 * n + 1)) * np.uint32(0x9E3779B1)
        inside = text[:size] == text[n - 1:]
        keys.append(((text[:size] << np.uint32(16)) | (gram >> np.uint32(16)))[inside])
    keys = np.sort(np.concatenate(keys))
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(keys)))
    return keys[new] >> np.uint32(16), keys[new] & np.uint32(0xFFFF), counts


def train_languages(docs: DataFrame, sample_rows: int, smoothing: float = 0.5) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log-priors and the log-probability of every bucket, from at
    most ``sample_rows`` documents outside the held-out quarter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, last, data, at in text_blocks(batch.column(1)):
                text, bucket, n = gram_counts(data, at)
                names, code = np.unique(np.array(langs[first:last], object).astype(str), return_inverse=True)
                for k, name in enumerate(names):
                    row = totals.setdefault(str(name), np.zeros(BUCKETS + 1))
                    own = code[text] == k
                    row[:-1] += np.bincount(bucket[own], n[own], BUCKETS)
                    row[-1] += (code == k).sum()
        if totals:
            flat = pa.array(np.concatenate(list(totals.values())))
            at = pa.array(np.arange(len(totals) + 1, dtype=np.int32) * (BUCKETS + 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.ListArray.from_arrays(at, flat)], names=["lang", "counts"])

    sample = labelled_sample(docs, "lang", sample_rows)
    parts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text").mapInArrow(
        count, "lang string, counts array<double>")
    # One row per task and language becomes one per language and bucket.
    summed = parts.select("lang", F.posexplode("counts").alias("bucket", "n")).where("n > 0").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = summed.toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(langs)))
    counts[rows["bucket"], np.searchsorted(langs, rows["lang"])] = rows["n"]
    grams = counts[:-1] + smoothing
    return langs, np.log(counts[-1] / max(1.0, counts[-1].sum())), np.log(grams / grams.sum(axis=0)).astype(np.float32)


def identify_languages(docs: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Predict every document's language from its whole text.

    Learns from ``text`` and non-null ``lang``; predictions use the text
    alone.  Returns ``doc_id, held_out, lang_pred, score``, a row per input
    row; ``score`` is the posterior probability of the language.  A null
    text, one without letters, or any text when nothing could be learned is ``und`` with score 0.
    """
    langs, prior, table = train_languages(docs, sample_rows)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, at in text_blocks(batch.column(1)):
                n = last - first
                own = batch.column(1).slice(first, n)
                known = np.array([bool(langs) and any(map(str.isalpha, t.as_py() or "")) for t in own])
                names, best = np.full(n, UNKNOWN, object), np.zeros(n)
                if known.any():
                    text, bucket, count = gram_counts(data, at)
                    begin, end = (np.searchsorted(text, np.flatnonzero(known), side) for side in ("left", "right"))
                    scores = np.zeros((n, len(langs)))
                    for k in range(len(langs)):
                        part = np.concatenate(([0.0], np.cumsum(table[bucket, k].astype(float) * count)))
                        scores[known, k] = part[end] - part[begin] + prior[k]
                    scores -= scores.max(axis=1, keepdims=True)
                    odds = np.exp(scores)
                    pick = odds.argmax(axis=1)
                    names[known] = np.array(langs, object)[pick[known]]
                    best[known] = (odds.max(axis=1) / odds.sum(axis=1))[known]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(names, pa.string()), pa.array(best)],
                                                 names=["doc_id", "lang_pred", "score"])

    out = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
    return out.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
