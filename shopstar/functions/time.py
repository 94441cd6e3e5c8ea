"""Parsing of zone-less timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one layout raw time values are written in: 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text to ``timestamp_ntz``.

    Anything else (empty text, 'n/a', slashes, February 30, month 00) becomes null, as does
    null. The layout is checked first because a plain cast would also accept other layouts;
    ``try_cast`` then rejects impossible calendar values without failing the job.
    """
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_bad_timestamp(c: str | Column) -> Column:
    """True for a non-null value that is not a valid timestamp in the raw layout."""
    return _col(c).isNotNull() & parse_timestamp(c).isNull()
