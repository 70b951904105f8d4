"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import is_held_out, labelled_sample
from postlake.llm.textarrays import text_blocks, word_hashes, word_spans

# Byte classes: 0 other, 1 lower-case or non-ASCII letter, 2 upper case, 3 digit, 4 symbol, 5 stop or comma.
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[0x21:0x7F] = 4
BYTE_CLASS[[*b".,;:?"]] = 5
BYTE_CLASS[[*range(97, 123), *range(128, 256)]] = 1
BYTE_CLASS[65:91] = 2
BYTE_CLASS[48:58] = 3
OWN_FEATURES = 10


def line_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of a block of texts, its length in bytes, and
    each text's first line.  A text of ``n`` line feeds has ``n + 1`` lines.

    A line is described by its length, the shares of its letters, capitals,
    digits, symbols and stops, its mean word length, how many of its words
    repeat the one before or stand in it already, and whether another line of the
    text equals it; then by the same of the lines before and after it.
    """
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate((breaks + 1, at[:-1])), kind="stable")
    # A break at the very end of a text opens an empty last line at the next text's start.
    text = np.searchsorted(at, breaks, "right") - 1
    per_text = np.bincount(text, minlength=len(at) - 1) + 1
    first_line = np.concatenate(([0], np.cumsum(per_text)))
    end = np.append(start[1:], len(data))
    size = end - start
    lines = len(start)
    own = np.zeros((lines, OWN_FEATURES), np.float32)
    kind = BYTE_CLASS[data]
    for c in range(1, 6):
        total = np.concatenate(([0], np.cumsum(kind == c)))
        own[:, c] = (total[end] - total[start]) / np.maximum(size, 1)
    letters = own[:, 1] + own[:, 2]
    own[:, 2] /= np.maximum(letters, 1e-3)
    own[:, 0] = np.log1p(size)
    w0, w1, first_word = word_spans(data, np.append(start, len(data)))
    words = np.diff(first_word)
    many = np.maximum(words, 1)
    own[:, 6] = np.log1p(np.add.reduceat(np.append(w1 - w0, 0), np.minimum(first_word[:-1], len(w0))) * (words > 0) / many)
    h = word_hashes(data, w0, w1, lower=True)
    line = np.repeat(np.arange(lines), words)
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (line[1:] == line[:-1])
    own[:, 7] = np.bincount(line[again], minlength=lines) / many
    order = np.argsort(h ^ (line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    seen = np.zeros(len(h), bool)
    seen[order[1:]] = (h[order[1:]] == h[order[:-1]]) & (line[order[1:]] == line[order[:-1]])
    own[:, 8] = np.bincount(line[seen], minlength=lines) / many / np.log1p(many)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(h, dtype=np.uint64)))
    whole = total[first_word[1:]] - total[first_word[:-1]]
    owner = np.repeat(np.arange(len(per_text)), per_text)
    key = whole ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    own[:, 9] = (counts[inverse] > 1) & (words > 0)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first_line[:-1]] = 0
    after[first_line[1:] - 1] = 0
    return np.hstack((own, before, after)), size, first_line


def marginals(emit: np.ndarray, first: np.ndarray, jump: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``emit`` has each line's log-score for good, ``jump[i, j]`` that of going
    from state ``i`` to ``j``.  Returns each line's probability of good and
    the expected number of each jump.  Sequences are sorted by length, so a
    step is one array operation over those that are long enough.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    weight = np.exp(np.clip(np.stack((-emit / 2, emit / 2), axis=1), -30, 30))
    move = np.exp(jump)
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    steps = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(steps), "left")  # longer than t
    for t in range(steps):
        i = begin[:alive[t]] + t
        a = weight[i] if t == 0 else (ahead[i - 1] @ move) * weight[i]
        ahead[i] = a / a.sum(axis=1, keepdims=True)
    jumps = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        i = begin[:alive[t]] + t
        b = weight[i] * back[i]
        pair = ahead[i - 1][:, :, None] * move * b[:, None, :]
        jumps += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        b = b @ move.T
        back[i - 1] = b / b.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), jumps


def document_means(good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length-weighted mean over the lines of each document."""
    w = size + 1.0
    return np.add.reduceat(good * w, first[:-1]) / np.add.reduceat(w, first[:-1])


@dataclass
class LineModel:
    """Weights of the random field and of the scale from its mean to a score."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    jump: np.ndarray
    slope: float
    shift: float

    def emit(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.spread, -6, 6)
        return z @ self.weights[:-1] + self.weights[-1]

    def means(self, x: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        return document_means(marginals(self.emit(x), first, self.jump)[0], size, first)

    def scores(self, x: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        m = np.clip(self.means(x, size, first), 1e-4, 1 - 1e-4)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(m / (1 - m)) + self.shift, -30, 30)))


def fit_lines(x: np.ndarray, size: np.ndarray, first: np.ndarray, label: np.ndarray, passes: int = 3,
              steps: int = 60, threshold: float = 0.7) -> LineModel:
    """Learn line labels from document labels.

    All lines start with their document's label.  After each pass, a line of a
    bad document is called good if the model is sure of it, unless it is the
    document's worst; good documents stay good throughout.  The last step
    places the score ``threshold`` where the error is smallest; losing a share of the good
    documents counts three times as much as keeping the same share of the bad.
    """
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    model = LineModel(centre, spread, np.zeros(x.shape[1] + 1), np.zeros((2, 2)), 1.0, 0.0)
    z = np.hstack((np.clip((x - centre) / spread, -6, 6), np.ones((len(x), 1))))
    doc = np.repeat(np.arange(len(label)), np.diff(first))
    y = label[doc].astype(float)
    share = np.clip(label.mean(), 0.01, 0.99)
    inner = np.ones(len(y), bool)
    inner[first[:-1]] = False
    inner = np.flatnonzero(inner)
    for round_ in range(passes):
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[inner - 1].astype(int), y[inner].astype(int)), 1)
        moment, scale = np.zeros(z.shape[1] + 4), np.zeros(z.shape[1] + 4)
        for step in range(1, steps + 1):
            p, jumps = marginals(z @ model.weights, first, model.jump)
            grad = np.concatenate(((z * (y - p)[:, None]).sum(axis=0) / len(y) - 1e-4 * model.weights,
                                   ((seen - jumps) / len(y) - 1e-4 * model.jump).ravel()))
            moment, scale = 0.9 * moment + 0.1 * grad, 0.99 * scale + 0.01 * grad**2
            move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
            model.weights = model.weights + move[:-4]
            model.jump = model.jump + move[-4:].reshape(2, 2)
        if round_ < passes - 1:
            p = marginals(z @ model.weights, first, model.jump)[0]
            worst = np.minimum.reduceat(p, first[:-1])
            y = np.where(label[doc] == 1, 1.0, ((p > max(0.5, share)) & (p > worst[doc])).astype(float))
    m = np.clip(model.means(x, size, first), 1e-4, 1 - 1e-4)
    odds = np.log(m / (1 - m))
    order = np.argsort(odds)
    bad_below = np.cumsum(label[order] == 0) / max(1, (label == 0).sum())
    good_below = np.cumsum(label[order] == 1) / max(1, (label == 1).sum())
    gain = np.concatenate(([0.0], bad_below - 3 * good_below))
    best = np.flatnonzero(gain >= gain.max() - 1e-9)
    edges = np.concatenate(([odds[order[0]] - 1], odds[order], [odds[order[-1]] + 1]))
    cut = (edges[best[0]] + edges[best[-1] + 1]) / 2
    model.slope = 1.0
    model.shift = np.log(threshold / (1 - threshold)) - cut
    return model


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> LineModel | None:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out
    quarter; only line features reach the driver.  None without both labels."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, at in text_blocks(batch.column(1)):
                x, size, lines = line_features(data, at)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.array([x[a:b].tobytes() for a, b in zip(lines, lines[1:])], pa.binary()),
                    pa.array([size[a:b].astype(np.int64).tobytes() for a, b in zip(lines, lines[1:])], pa.binary())],
                    names=["label", "x", "size"])

    sample = labelled_sample(labels, "quality", sample_rows)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("label").cast("int"), "text")
            .mapInArrow(features, "label int, x binary, size binary").toPandas())
    if rows["label"].nunique() < 2:
        return None
    x = np.vstack([np.frombuffer(b, np.float32).reshape(-1, 3 * OWN_FEATURES) for b in rows["x"]]).astype(float)
    size = [np.frombuffer(b, np.int64) for b in rows["size"]]
    first = np.concatenate(([0], np.cumsum([len(s) for s in size])))
    return fit_lines(x, np.concatenate(size), first, rows["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = 4000) -> DataFrame:
    """Score every document's quality from its whole text.

    Takes ``docs`` with ``doc_id`` and ``text`` and ``labels`` with ``doc_id``
    and ``quality`` (1 good, 0 bad); other columns are ignored.  Returns
    ``doc_id, held_out, score, predicted``, a row per input row; ``predicted`` is 1
    from ``threshold`` on.  Null and empty texts are one empty line and get
    the score of such.  Labels that are null, or without a document, teach nothing;
    without labels of both kinds every document scores 1.
    """
    model = train_quality(docs, labels, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, at in text_blocks(batch.column(1)):
                s = np.ones(last - first) if model is None else model.scores(*line_features(data, at))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(s, pa.float64())],
                                                 names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = 4000) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that score at least ``threshold``."""
    model = train_quality(docs, labels, sample_rows)
    if model is None:
        return docs
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.scores(*line_features(data, at)) >= threshold for _, _, data, at in text_blocks(batch.column(text))]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)
