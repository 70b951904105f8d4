"""Post-time parsing and UTC calendar dates.

Feed posts carry ``created_at`` as ``EEE MMM dd HH:mm:ss Z yyyy`` (for
example ``Fri Mar 01 20:00:00 -0700 2024``).  Spark's parser refuses the
weekday letter ``EEE``, and the weekday must be ignored even when it is
wrong, so the first four characters (a three-letter word and a space) are
checked and skipped, and the rest is parsed with the offset applied.
All dates are computed from the epoch, so the session time zone never
changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(c: Column | str) -> Column:
    """The instant of a ``created_at`` text, or null when it does not parse.

    Unreadable text, ISO forms, impossible dates (Feb 30), empty strings
    and nulls all give null; the row itself is never dropped.
    """
    c = _col(c)
    return F.when(
        c.rlike(r"^[A-Za-z]{3} "),
        F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(CREATED_AT_PATTERN)),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    ts = _col(ts)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def created_date(c: Column | str = "created_at") -> Column:
    """``CreatedDate``: the UTC date of the post's creation instant."""
    return utc_date(parse_created_at(c))
