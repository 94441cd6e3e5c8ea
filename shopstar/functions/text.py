"""Text tidying for names and labels."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and inner runs stay."""
    return F.trim(_col(c))


def title_case(c: str | Column) -> Column:
    """Lower-case everything, then upper-case the first character and each one after a space.

    Only spaces start words, so ``MOGI-GUACU`` becomes ``Mogi-guacu`` and a leading tab stays.
    Null stays null.
    """
    return F.initcap(_col(c))


def tidy_name(c: str | Column) -> Column:
    """Title case of the space-trimmed value, as used for city names."""
    return title_case(trim_spaces(c))


def humanize_label(c: str | Column) -> Column:
    """``credit_card`` becomes ``Credit Card``: underscores to spaces, then title case."""
    return title_case(F.translate(_col(c), "_", " "))


def _accented() -> dict[str, str]:
    """Every letter that Unicode writes as one letter plus accents, with that letter."""
    found = {}
    for c in map(chr, range(0xC0, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", c)
        if marks and all("\u0300" <= m <= "\u036f" for m in marks):
            found[c] = base
    return found


_ACCENTED = _accented()
_MARKS = "".join(map(chr, range(0x300, 0x370)))


def plain_name(c: str | Column) -> Column:
    """The value without accents, outer white space and repeated inner white space."""
    # characters beyond the end of the replacement text are deleted
    plain = F.translate(_col(c), "".join(_ACCENTED) + _MARKS, "".join(_ACCENTED.values()))
    return F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))
