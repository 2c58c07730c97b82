"""Text cleaning and business-key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName, max_len: int | None = None) -> Column:
    """Trim spaces at both ends and cut to ``max_len`` characters; null stays null.

    Only the space character is removed, as a fixed-width text column would do;
    tabs and other whitespace are kept.
    """
    out = F.trim(_col(c))
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out


def business_key(c: ColumnOrName) -> Column:
    """Join and grouping form of a business key: trailing spaces removed, upper case.

    Leading spaces are kept, so ``" P1"`` does not match ``"P1"`` while ``"p1  "`` does.
    """
    return F.upper(F.rtrim(_col(c)))


def initial_code(c: ColumnOrName) -> Column:
    """First character of the trimmed value in upper case; blank gives '' and null stays null."""
    return F.upper(F.substring(F.trim(_col(c)), 1, 1))


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is null or only spaces."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))
