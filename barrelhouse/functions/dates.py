"""Calendar expressions for the date dimension and date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelhouse.functions.text import ColumnOrName, _col


def date_key(c: ColumnOrName) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: ColumnOrName) -> Column:
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def month_name(c: ColumnOrName) -> Column:
    """Full English month name such as ``January``."""
    return F.date_format(_col(c), "MMMM")


def day_name(c: ColumnOrName) -> Column:
    """Full English weekday name such as ``Sunday``."""
    return F.date_format(_col(c), "EEEE")


def is_weekend(c: ColumnOrName) -> Column:
    """True on Saturday and Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(_col(c)).isin(1, 7)


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    d = _col(c)
    return {
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
    }
