"""Money arithmetic that does not depend on summation order.

Amounts arrive as doubles with at most four decimals. Summing them as doubles gives a result
that depends on partitioning, and rounding a double half-up is unreliable (1.005 is stored as
1.00499...). Each value is therefore cast to a decimal first, summed exactly, and rounded as a
decimal; the result is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of the exact working decimal: enough for every digit the amounts carry.
MONEY_DECIMAL = "decimal(38,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_total(c: str | Column) -> Column:
    """Exact sum of the amounts, ignoring nulls; null when none is non-null. Not rounded."""
    return F.sum(_col(c).cast(MONEY_DECIMAL)).cast("double")


def exact_sum(c: str | Column, places: int = 2) -> Column:
    """Exact sum rounded half up to ``places`` decimals, as a double; null when all are null."""
    return F.round(F.sum(_col(c).cast(MONEY_DECIMAL)), places).cast("double")


def rounded_half_up(c: str | Column, places: int = 2) -> Column:
    """Round one amount half up, through a decimal so the stored double does not bias it."""
    return F.round(_col(c).cast(MONEY_DECIMAL), places).cast("double")
