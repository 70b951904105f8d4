"""Secrets in text: fixed patterns, and strings that a primed compressor finds novel."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
# A named credential and its value; an access-key id; a long hexadecimal run.
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Words that make the text after them sensitive, and what a generated value looks like.
SENSITIVE = re.compile(
    r"(?ai:password|passwd|passphrase|pwd|secret|token|api[_-]?key|private[_ -]?key|access[_ -]?key|credential|"
    r"bearer|authorization|signature|session[_-]?id|client[_-]?id|connection[_-]?string)")
SHORTEST = 16
VALUE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
PART = re.compile(r"[A-Za-z0-9][A-Za-z0-9+/_-]*")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
# The body of a private key between its marker lines, and a value with any symbols right after its name.
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(.*?)(?:-----END|\Z)", re.S)
SYMBOLIC = re.compile(SENSITIVE.pattern + r"""["']?\x20*[:=]\x20*(?:"([!#-~]{12,})"|'([!-&(-~]{12,})'|([!#-&(-~]{12,}))""")
# Names that code around a credential is made of; the compressor knows them beforehand.
IDENTIFIERS = (
    "access_key access_token account admin api_key application auth authorization base64 bearer callback certificate "
    "client_id client_secret config connection_string content_type cookie credentials database default description "
    "development email endpoint environment example expires false function grant_type header hostname http https "
    "identifier import index json localhost login message method module name null object option parameter passphrase "
    "password path placeholder port private_key production profile property protocol provider public_key query "
    "redirect_uri refresh_token region request response return schema scope secret secret_key server service session_id "
    "settings signature staging string submit template test timeout timestamp token true type undefined update upload "
    "user user_id username value variable version webhook your_api_key_here your_password_here changeme 0123456789 "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 1234567890 00000000000000000000")


LETTER_PAIRS = {pair for word in re.findall("[a-z]+", IDENTIFIERS.lower()) if len(word) < 26 for pair in zip(word, word[1:])}


def looks_generated(value: str) -> bool:
    """False for words, names and paths: they have few digits between letters
    or letter pairs that no common name has."""
    if DIGIT.search(value) and LETTER.search(value):
        return True
    pairs = [pair for word in re.findall("[a-z]+", value.lower()) for pair in zip(word, word[1:])]
    return len(pairs) >= 8 and sum(pair not in LETTER_PAIRS for pair in pairs) >= 0.4 * len(pairs)


def changes_often(value: str) -> bool:
    """Whether the kind of character (lower case, upper case, digit, symbol)
    changes as often as in a generated password."""
    kinds = [(c.islower(), c.isupper(), c.isdigit()) for c in value]
    return sum(a != b for a, b in zip(kinds, kinds[1:])) >= 0.45 * len(value)


# From 64 bytes on the compressor also codes single letters, which shortens random strings; pieces stay below.
PIECE = 60


def novelty(value: str, around: str, level: int = 3) -> float:
    """Compressed bytes that ``value`` adds, per byte, for a compressor primed
    with the identifiers and the text ``around`` it.  Known or repeated
    strings come near 0, random ones of any length near 1."""
    primer = zstandard.ZstdCompressionDict((IDENTIFIERS + "\n" + around).encode("utf-8", "surrogatepass"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    squeeze = zstandard.ZstdCompressor(level=level, dict_data=primer, write_content_size=False, write_dict_id=False)
    data = value.encode()
    if len(data) <= PIECE:
        return (len(squeeze.compress(data)) - len(squeeze.compress(b""))) / len(data)
    # One stream, so a piece can also repeat earlier ones.  Each piece is a block with a header of three bytes.
    stream, count = squeeze.compressobj(size=len(data)), -(-len(data) // PIECE)
    cuts = [len(data) * i // count for i in range(count + 1)]
    added = sum(len(stream.compress(data[a:b])) + len(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)) - 3 for a, b in zip(cuts, cuts[1:]))
    return (added + len(stream.flush()) - len(squeeze.compress(b""))) / len(data)


def parts(start: int, run: str) -> Iterator[tuple[int, str]]:
    """Where values stand in a run of letters that starts at ``start``: between
    equals signs, without punctuation at the ends.  ``NAME=value`` and
    ``value`` thus share a part."""
    for m in PART.finditer(run):
        value = m[0].rstrip("/+_-")
        if len(value) >= SHORTEST and looks_generated(value):
            yield start + m.start(), value


def surroundings(text: str, start: int, end: int, window: int) -> str:
    """The text around a span without other copies of what stands in it."""
    reach = window + end - start  # a copy that crosses the window's edge is seen whole
    before, after = text[max(0, start - reach):start], text[end:end + reach]
    for value in {v for _, v in parts(0, text[start:end])} or {text[start:end]}:
        before, after = before.replace(value, " "), after.replace(value, " ")
    return before[max(0, len(before) - window):] + after[:window]


def novel_spans(text: str, known: list[tuple[int, int]], least: float, reach: int, window: int) -> list[tuple[int, int]]:
    """Spans of incompressible strings up to ``reach`` characters after a
    sensitive word, and of their copies anywhere in the text, apart from
    those that overlap ``known`` ones.

    Words and strings are read in order, so the time grows with the length
    of the text.
    """
    known = sorted(known)
    starts, ends = [a for a, _ in known], list(accumulate((b for _, b in known), max))

    def is_known(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and ends[before - 1] > start

    found, values = {}, set()
    runs = VALUE.finditer(text)
    run = next(runs, None)
    for word in SENSITIVE.finditer(text):
        while run is not None and run.start() <= word.end() + reach:
            start, end = max(run.start(), word.end()), run.end()
            value = text[start:end]
            run = next(runs, None)
            if len(value) < SHORTEST or not looks_generated(value):
                continue
            if novelty(value, surroundings(text, start, end, window)) >= least:
                values.update(v for _, v in parts(0, value))
                if not is_known(start, end):
                    found[end] = start
        if run is None:
            break
    if values:
        for run in VALUE.finditer(text):
            if run.end() not in found:
                for start, value in parts(run.start(), run[0]):
                    if value in values and not is_known(start, start + len(value)):
                        found[start + len(value)] = start
    return sorted((a, b) for b, a in found.items())


def private_keys(text: str, least: float) -> Iterator[tuple[int, int]]:
    """The whole body of every private key, from its first to its last line."""
    for m in KEY_BLOCK.finditer(text):
        first, last = VALUE.search(text, m.start(1), m.end(1)), m[1].rstrip()
        if first and novelty(text[first.start():m.end(1)][:PIECE], "") >= least:
            yield m.start(1) + len(m[1]) - len(m[1].lstrip()), m.start(1) + len(last)


def symbolic_values(text: str, least: float, window: int) -> Iterator[tuple[int, int]]:
    """Generated passwords with symbols that stand right after their name."""
    for m in SYMBOLIC.finditer(text):
        group = m.lastindex
        value = m[group].rstrip(",;)")
        start, end = m.start(group), m.start(group) + len(value)
        if not VALUE.fullmatch(value) and "://" not in value and changes_often(value) and novelty(
                value, surroundings(text, start, end, window)) >= least:
            yield start, end


# Plain searches for these tell quickly that a text needs neither slow pattern.
HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "authorization", "signature", "session",
         "client", "connection")


def text_secrets(text: str, least: float = 0.8, reach: int = 40, window: int = 2000) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every secret in a text, in order."""
    low = text.lower()
    hinted = any(h in low for h in HINTS)
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8] if hinted else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if hinted:
        whole = [*private_keys(text, least), *symbolic_values(text, least, window)]
        found += [(a, 3, b) for a, b in whole]
        found += [(a, 3, b) for a, b in novel_spans(text, [(a, b) for a, _, b in found], least, reach, window)]
    return sorted(found)


def find_secrets(docs: DataFrame, least_novelty: float = 0.8) -> DataFrame:
    """Find the secrets in every text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` in code
    points, ``end`` exclusive, ordered by start and kind.  Kinds are
    ``assign``, ``access``, ``hex`` and ``novel``: a string after a
    sensitive word that a compressor primed with the surrounding text and
    common identifiers can't shorten, and its copies elsewhere in the text.
    The body of a private key is one span.  A null or empty text has none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in text_secrets(t.as_py() or "", least_novelty)]
                     for t in batch.column(1)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, secrets array<struct<kind string, start bigint, end bigint>>")


def redact(docs: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Texts with every found span replaced by ``mask``; overlapping spans are one."""
    def cut(text, spans):
        step = F.aggregate(
            spans, F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at")),
            lambda a, s: F.struct(
                F.when(s["end"] <= a["at"], a["out"]).when(s["start"] < a["at"], a["out"])
                .otherwise(F.concat(a["out"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.lit(mask))).alias("out"),
                F.greatest(a["at"], s["end"]).alias("at")))
        return F.concat(step["out"], F.substring(text, (step["at"] + 1).cast("int"), F.lit(2**31 - 1)))

    spans = found.where(F.size("secrets") > 0).select("doc_id", "secrets").dropDuplicates(["doc_id"])
    rows = docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == spans["doc_id"], "left")
    text = F.when(F.col("secrets").isNull(), F.col("doc.text")).otherwise(cut(F.col("doc.text"), F.col("secrets")))
    return rows.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
