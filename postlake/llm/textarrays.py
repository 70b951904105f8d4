"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Everything here works on whole texts; a
batch is cut between texts only to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def text_blocks(column: pa.Array, most_bytes: int = 4_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks ``(first, last, bytes, offsets)`` of whole texts: the texts
    ``first`` to ``last`` (exclusive) with their bytes and the offset of each.
    Null texts are empty.  A text larger than ``most_bytes`` is its own block."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1)
        last = min(last, n)
        yield first, last, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


@lru_cache(maxsize=1)
def _alphanumeric() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)


def punctuation(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of all characters but letters and digits, by the same
    Unicode rule as the pattern ``[^\\W_]``."""
    gap = ~_alphanumeric()[:128][np.minimum(data, 127)] & (data < 128)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        more = 1 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x3F >> more)
        for k in (1, 2, 3):
            after = data[np.minimum(lead + k, len(data) - 1)] & 0x3F
            code = np.where(more >= k, code << 6 | after, code)
        other = ~_alphanumeric()[np.minimum(code, 0x10FFFF)]
        for k in range(4):
            gap[np.minimum(lead[other & (more >= k)] + k, len(data) - 1)] = True
    return gap


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = np.arange(256)
    if lower:
        values[65:91] += 32
    return mix(values.astype(np.uint64) + np.uint64(1))


BYTE_VALUES = {True: _byte_values(True), False: _byte_values(False)}


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _powers(int(base), 1 << max(16, (n - 1).bit_length()))[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word and, for each text, the index of its
    first word (with the total at the end).  ``gaps`` marks the bytes between
    words, white space by default."""
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = SPACE[data] if gaps is None else gaps
    starts_here = ~gap[:-1]
    cut = offsets[1:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[cut] = True  # a new text starts a new word
    starts = np.flatnonzero(starts_here & (np.concatenate(([True], gap[:-2])) | edge[:-1])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(starts_here & (gap[1:] | edge[1:])) + 1 if len(data) else np.zeros(0, np.int64)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """A 64-bit hash of every word, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[lower][data] * powers(BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(BASE_INVERSE, len(data))[starts])


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct ``size``-word shingles, ascending, and
    where each text's begin.  A text with fewer words has one shingle, its
    whole word sequence; a text without words has none."""
    counts = np.diff(first_word)
    n = len(counts)
    text = np.repeat(np.arange(n), counts)
    out = np.zeros(len(words), np.uint64)
    left = first_word[1:][text] - np.arange(len(words)) if len(words) else np.zeros(0, np.int64)
    for k in range(size):
        ok = left > k
        out[ok] = mix(out[ok] + words[np.flatnonzero(ok) + k] + np.uint64(k + 1))
    whole = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole[first_word[short]] = True
    text, out = text[whole], out[whole]
    order = np.lexsort((out, text))
    text, out = text[order], out[order]
    if len(out):
        new = np.concatenate(([True], (out[1:] != out[:-1]) | (text[1:] != text[:-1])))
        text, out = text[new], out[new]
    return out, np.searchsorted(text, np.arange(n + 1))
