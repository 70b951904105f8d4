"""Toxicity: a learned lexicon, matched despite misspellings and weighed by context."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import is_held_out, labelled_sample, stored
from postlake.llm.textarrays import punctuation, shingle_hashes, text_blocks, word_hashes, word_spans

WORD = re.compile(r"[^\W_]+")
STEM = "*"  # marks a lexicon entry that any ending may follow
STEM_LENGTHS = range(4, 8)
FUZZY_FROM = 5  # shorter terms must match exactly
LEAST_BYTES = 3  # of a term: three Latin letters, or one Chinese character
QUOTES = set("\"'«»„“”‘’`")
# Words that report what somebody else said, in the languages the corpus has most of.
REPORTING = {"said", "says", "called", "wrote", "quote", "quoted", "sagte", "nannte", "schrieb", "dit", "appelé", "écrit",
             "dijo", "llamó", "escribió"}


def spellings(letters: str) -> set[bytes]:
    """The letters in upper and lower case, but for A to Z, which are lower."""
    return {"".join(p).encode().lower() for p in product(*({c, c.upper()} for c in letters))}


class EditAutomaton:
    """Accepts the words within ``edits`` insertions, deletions and
    substitutions of ``word``.  A state is the set of positions reached, each
    with its fewest edits."""

    def __init__(self, word: str, edits: int = 1):
        self.word, self.edits = word, edits

    def start(self) -> tuple[tuple[int, int], ...]:
        return tuple((i, i) for i in range(min(self.edits, len(self.word)) + 1))

    def step(self, state, letter: str):
        best: dict[int, int] = {}

        def reach(at: int, cost: int):
            # Skipping letters of the word costs one edit each.
            while cost <= self.edits and at <= len(self.word) and cost < best.get(at, self.edits + 1):
                best[at] = cost
                at, cost = at + 1, cost + 1

        for at, cost in state:
            reach(at, cost + 1)
            if at < len(self.word):
                reach(at + 1, cost + (self.word[at] != letter))
        return tuple(sorted(best.items()))

    def distance(self, state) -> int | None:
        """Edits if the word ends here; None if it can't."""
        return dict(state).get(len(self.word))

    def exact_prefix(self, state) -> bool:
        """Whether the letters so far begin the word without an edit."""
        return any(cost == 0 for _, cost in state)


@dataclass
class Lexicon:
    """Terms in a trie.  ``match`` walks it along with a word's automaton."""

    terms: list[str]
    root: dict = field(default_factory=dict)
    halves: tuple[dict[int, set], dict[int, set]] = field(default_factory=lambda: ({}, {}))
    stems: dict[int, set] = field(default_factory=dict)

    def __post_init__(self):
        for term in self.terms:
            letters, half = term.rstrip(STEM), len(term) // 2
            if term.endswith(STEM):
                self.stems.setdefault(len(letters), set()).add(letters)
            else:
                for n in (len(term) - 1, len(term), len(term) + 1):
                    self.halves[0].setdefault(half, set()).add((term[:half], n))
                    self.halves[1].setdefault(len(term) - half, set()).add((term[half:], n))
            node = self.root
            for letter in term.rstrip(STEM):
                node = node.setdefault(letter, {})
            node[STEM if term.endswith(STEM) else ""] = len(term.rstrip(STEM))

    def has_part(self, word: str) -> bool:
        """Whether the word begins with a stem, or has half of a term and about
        its length.  One edit leaves one half of a term in place."""
        n = len(word)
        return (any(word[:k] in stems for k, stems in self.stems.items())
                or any((word[:k], n) in heads for k, heads in self.halves[0].items())
                or any((word[-k:], n) in tails for k, tails in self.halves[1].items()))

    def match(self, word: str) -> int | None:
        """Edits between ``word`` and the nearest term, None if none is near.
        Stems match unedited and leave the ending free."""
        if not self.has_part(word):
            return None
        automaton = EditAutomaton(word)
        best, open_ = None, [(self.root, automaton.start())]
        while open_:
            node, state = open_.pop()
            for letter, below in node.items():
                if letter == STEM:
                    if automaton.exact_prefix(state):
                        return 0
                elif letter == "":
                    edits = automaton.distance(state)
                    if edits is not None and (edits == 0 or below >= FUZZY_FROM):
                        best = edits if best is None else min(best, edits)
                elif after := automaton.step(state, letter):
                    open_.append((below, after))
        return best

    def may_match(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Words worth an automaton.  One edit leaves the first two or the last
        three bytes of a term in place."""
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        lower = np.concatenate((lower, np.zeros(3, np.uint32)))
        heads, tails = set(), set()
        for term in self.terms:
            heads |= {b[0] << 8 | b[1] for b in spellings(term[:2])}
            if not term.endswith(STEM):
                tails |= {int.from_bytes(b[-3:], "big") for b in spellings(term[-3:])}
        head = lower[start] << 8 | lower[start + 1]
        last = np.maximum(end, start + 3)
        tail = lower[last - 3] << 16 | lower[last - 2] << 8 | lower[last - 1]
        return (end - start >= LEAST_BYTES) & (np.isin(head, list(heads)) | np.isin(tail, list(tails)))


def mark_role(text: str, at: int) -> str | None:
    """Whether the quotation mark at ``at`` is ``open`` or ``close``; None for an apostrophe.

    A mark opens next to the word after it and closes next to the word before
    it, which holds for all languages' pairs.  Where spaces stand on both
    sides, as in French, the form of the mark decides.
    """
    before, after = text[at - 1:at], text[at + 1:at + 2]
    free = not before or before.isspace() or before in "([{-—–…:"
    ends = not after or after.isspace() or after in ".,;:!?)]}-—–…"
    if free != ends:
        return "open" if free else "close"
    return ("open" if text[at] in "«„“‘" else "close" if text[at] in "»”’" else None) if free else None


def is_quoted(text: str, start: int, end: int, reach: int = 60) -> bool:
    """Whether the window around a term marks it as somebody else's words: the
    nearest mark before it opens a quotation and the nearest after it closes one."""
    before = range(start - 1, max(0, start - reach) - 1, -1)
    after = range(end, min(len(text), end + reach))
    opened, closed = (next(((i, role) for i in side if text[i] in QUOTES and (role := mark_role(text, i))), (0, None)) for side in (before, after))
    if opened[1] == "open" and closed[1] == "close" and "\n" not in text[opened[0]:closed[0]]:
        return True
    return any(w.lower() in REPORTING for w in WORD.findall(text[max(0, start - reach):start])[-3:])


def find_terms(lexicon: Lexicon, data: np.ndarray, at: np.ndarray, known: dict[int, int | None]) -> tuple[np.ndarray, ...]:
    """``(text, start, end, edits)`` of every word near a term.  ``known``
    remembers the words that automata were run for, by hash."""
    start, end, first = word_spans(data, at, punctuation(data))
    worth = np.flatnonzero(lexicon.may_match(data, start, end)) if lexicon.terms and len(start) else np.zeros(0, np.int64)
    hashes = word_hashes(data, start[worth], end[worth], lower=True)
    unique, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    edits = np.full(len(unique), -1)
    if len(known) > 1_000_000:  # start afresh rather than grow without end
        known.clear()
    for i, h in enumerate(unique.tolist()):
        if h not in known:
            w = worth[where[i]]
            known[h] = lexicon.match(data[start[w]:end[w]].tobytes().decode("utf-8", "replace").lower())
        if known[h] is not None:
            edits[i] = known[h]
    hit = edits[inverse] >= 0
    worth = worth[hit]
    return np.searchsorted(first, worth, "right") - 1, start[worth], end[worth], edits[inverse][hit]


def document_evidence(lexicon: Lexicon, data: np.ndarray, at: np.ndarray, known: dict) -> np.ndarray:
    """For each text: exact and misspelled terms in abuse, terms in quotation
    (all on a log scale), whether there is any abuse, and its share of the text."""
    text, start, end, edits = find_terms(lexicon, data, at, known)
    counts = np.zeros((len(at) - 1, 3))
    for t, a, b, e in zip(text.tolist(), start.tolist(), end.tolist(), edits.tolist()):
        lo, hi = max(int(at[t]), a - 240), min(int(at[t + 1]), b + 240)
        before = data[lo:a].tobytes().decode("utf-8", "ignore")
        window = before + data[a:hi].tobytes().decode("utf-8", "ignore")
        word = len(data[a:b].tobytes().decode("utf-8", "ignore"))
        counts[t, 2 if is_quoted(window, len(before), len(before) + word) else min(e, 1)] += 1
    abuse = counts[:, 0] + counts[:, 1]
    share = np.log1p(1000 * abuse / (np.diff(at) + 100))
    return np.column_stack((np.log1p(counts), counts[:, 0] > 0, share))


def document_key(text: str) -> int:
    """The smallest hash of the text's five-word passages: the same for copies and
    mostly for near copies, different for texts written apart."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    at = np.array([0, len(data)])
    start, end, first = word_spans(data, at)
    passages, _ = shingle_hashes(word_hashes(data, start, end, lower=True), first, 5)
    return int(passages[:1].view(np.int64)[0]) if len(passages) else 0


def learn_lexicon(sample: DataFrame, least_documents: int = 5, odds: float = 20.0) -> list[str]:
    """Words and stems that mark toxic documents, from ``(label, text)`` rows.

    A term counts once in each distinct document; near copies of one text
    are one document.  Kept are all terms in ``least_documents`` toxic ones
    whose rate there is ``odds`` times that in others, and stems that several
    of them share.
    """
    def terms(text: str) -> set[str]:
        words = {w for w in WORD.findall(text.lower()) if len(w.encode()) >= LEAST_BYTES}
        return words | {w[:n] + STEM for w in words for n in STEM_LENGTHS if len(w) >= n}

    def keyed(batches):
        for batch in batches:
            keys = [document_key(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.int64())], names=["label", "text", "document"])

    def counted(batches):
        for batch in batches:
            found: dict[str, list[int]] = {}
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for term in terms(text or ""):
                    found.setdefault(term, [0, 0])[label] += 1
            clean, toxic = zip(*found.values()) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())],
                                             names=["term", "toxic", "clean"])

    distinct = stored(sample.select("label", "text").mapInArrow(keyed, "label int, text string, document bigint")
                      .groupBy("label", "document").agg(F.min("text").alias("text")).select("label", "text"), "toxicity-texts")
    total = {r["label"]: r["count"] for r in distinct.groupBy("label").count().collect()}
    if not total.get(0) or not total.get(1):
        return []
    seen = (distinct.mapInArrow(counted, "term string, toxic bigint, clean bigint").groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    rate = (F.col("toxic") / total[1]) / ((F.col("clean") + 0.5) / total[0])
    kept = seen.where((F.col("toxic") >= least_documents) & (rate >= odds))
    return choose_terms({r["term"]: r["toxic"] for r in kept.collect()})


def choose_terms(evidence: dict[str, int], share: float = 0.9) -> list[str]:
    """All full words, which also match misspelled, and one stem for each
    family of words that begin alike, for endings not seen yet.

    The stem is the longest that has ``share`` of the evidence of the
    family's shortest.  A family that is one word but for the rest needs none.
    """
    words = sorted(t for t in evidence if not t.endswith(STEM))
    in_order = sorted(evidence, key=lambda t: t.rstrip(STEM))
    letters = [t.rstrip(STEM) for t in in_order]
    stems, covered = [], None
    for i, term in enumerate(in_order):
        if not term.endswith(STEM) or covered is not None and letters[i].startswith(covered):
            continue
        covered = letters[i]
        family = in_order[bisect_left(letters, covered):bisect_left(letters, covered + chr(0x10FFFF))]
        same = [t for t in family if evidence[t] >= share * evidence[term]]
        if all(t.endswith(STEM) for t in same):
            stems.append(max(same, key=len))
    return words + stems


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the last is the constant) by Newton's method."""
    x = np.hstack((x, np.ones((len(x), 1))))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        w += np.linalg.solve(h, x.T @ (y - p) / len(x) - ridge * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = 3000) -> DataFrame:
    """Score how likely every document's whole text is toxic.

    Takes ``docs`` with ``doc_id`` and ``text`` and ``labels`` with ``doc_id``
    and ``toxic`` (0 or 1); other columns are ignored.  Learns from at most
    ``sample_rows`` toxic and twice as many other documents outside the
    held-out quarter.  Returns ``doc_id, held_out, score, predicted``, a row
    per input row.  Null and empty texts hold no term and get the lowest
    score; without labels of both kinds every document scores 0.
    """
    picked = labelled_sample(labels.where("toxic = 1"), "toxic", sample_rows).union(
        labelled_sample(labels.where("toxic = 0"), "toxic", 2 * sample_rows))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("label").cast("int"), "text"), "toxicity-sample")
    lexicon = Lexicon(learn_lexicon(sample))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int | None] = {}
        for batch in batches:
            for first, last, data, at in text_blocks(batch.column(1)):
                x = document_evidence(lexicon, data, at, known)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *[pa.array(c) for c in x.T.astype(float)]],
                                                 names=["key", "exact", "misspelled", "quoted", "any_abuse", "share"])

    columns = "exact double, misspelled double, quoted double, any_abuse double, share double"
    names = [c.split()[0] for c in columns.split(", ")]
    weights = None
    if lexicon.terms:
        rows = sample.mapInArrow(evidence, f"key int, {columns}").toPandas()
        weights = fit_logistic(rows[names].to_numpy(), rows["key"].to_numpy())
    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(evidence, f"key bigint, {columns}")
    if weights is None:
        score = F.lit(0.0)
    else:
        score = 1 / (1 + F.exp(-(sum((F.col(n) * float(w) for n, w in zip(names, weights)), F.lit(float(weights[-1]))))))
    return scored.select(F.col("key").alias("doc_id"), is_held_out(F.col("key")).alias("held_out"), score.alias("score"),
                         (score >= threshold).cast("int").alias("predicted"))
