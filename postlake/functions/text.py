"""Text helpers for keyword matching and free-text locations."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters, marks, digits and underscores; everything else
# separates tokens.  The same class, negated, splits post text.
TOKEN_SPLIT_REGEX = r"[^\p{L}\p{M}\p{N}_]+"
TOKEN_REGEX = r"^[\p{L}\p{M}\p{N}_]+$"

# Unicode white space, which separates the terms of a capture spec.
WHITE_SPACE = "[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def text_tokens(text: Column) -> Column:
    """Distinct lower-cased tokens of a text column (null text gives null)."""
    return F.array_distinct(F.array_compact(
        F.filter(F.split(F.lower(text), TOKEN_SPLIT_REGEX), lambda t: t != F.lit(""))
    ))


def split_terms_col(terms: Column) -> Column:
    """Whitespace-separated terms of a spec, as written (empty pieces dropped)."""
    return F.filter(F.split(terms, WHITE_SPACE), lambda t: t != F.lit(""))


def normalise_term_col(term: Column) -> Column:
    """Lower-case a term and drop one leading ``#`` or ``@``."""
    return F.regexp_replace(F.lower(term), r"^[#@]", "")


def split_terms(terms: str | None) -> list[str]:
    """Python twin of ``split_terms_col`` for terms passed as an argument."""
    return [t for t in re.split(WHITE_SPACE, terms or "") if t]


def normalise_term(term: str) -> str:
    t = term.lower()
    return t[1:] if t[:1] in ("#", "@") else t


def is_single_token(term: str) -> bool:
    """True when a normalised term is one word of letters, marks, digits or ``_``."""
    return bool(term) and all(ch == "_" or ch.isalnum() or _is_mark(ch) for ch in term)


def _is_mark(ch: str) -> bool:
    import unicodedata

    return unicodedata.category(ch).startswith("M")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def location_norm(c: Column) -> Column:
    """Normal form of a free-text location: trimmed and lower-cased."""
    return F.lower(strip_ws(c))
