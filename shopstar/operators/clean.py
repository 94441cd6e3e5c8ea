"""Generic cleaning steps over whole DataFrames: text tidying, timestamp casting and lookup
enrichment. The retail silver jobs compose these with the key dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.text import tidy_name, trim_spaces
from shopstar.functions.time import parse_timestamp


def normalize_text(df: DataFrame, title: Sequence[str] = (), trim: Sequence[str] = ()
                   ) -> DataFrame:
    """Title-case and space-trim the ``title`` columns (names); only space-trim the ``trim``
    columns (codes keep their case)."""
    changes = {c: tidy_name(c) for c in title}
    changes.update({c: trim_spaces(c) for c in trim})
    return df.withColumns(changes) if changes else df


def cast_timestamps(df: DataFrame, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """Parse 'yyyy-MM-dd HH:mm:ss' text columns to ``timestamp_ntz`` in place; null stays null.

    Lenient (default): anything else becomes null. Strict: a non-null value that is not a
    valid timestamp in that layout fails the job, naming the value."""
    if not strict:
        return df.withColumns({c: parse_timestamp(c) for c in columns})
    checked = {}
    for c in columns:
        parsed = parse_timestamp(c)
        checked[c] = F.when(F.col(c).isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"not a timestamp in {c}: "), F.col(c))))
    return df.withColumns(checked)


def enrich_lookup(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` from ``lookup`` by an equi-join on ``on``. Every row of ``df`` is kept;
    an unmatched or null key gets nulls, and a key repeated in the lookup repeats the row
    (callers dedup afterwards when that must not add rows). The planner broadcasts the
    lookup when its estimated size is under the broadcast threshold."""
    keys = [on] if isinstance(on, str) else list(on)
    side = lookup.select(*keys, *columns)
    return df.join(side, keys, "left").select(*df.columns, *columns)
