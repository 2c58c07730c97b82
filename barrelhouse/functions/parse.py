"""Strict and lenient parsing of raw text.

Strict parsers make the job fail on the first value they cannot read, whatever
the session's ANSI setting: each value is parsed with a ``try_`` function and a
non-null input that yields null raises an error naming the column and value.
Lenient parsers return null instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelhouse.functions.text import ColumnOrName, _col

# Day serials of sheet exports count days from this date (day 1 is 1899-12-31).
SHEET_SERIAL_EPOCH = "1899-12-30"

# Largest day serial a sheet can hold: 9999-12-31.
MAX_SHEET_SERIAL = 2958465

# A plain decimal number: digits with an optional fractional part.
PLAIN_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def fail_unless_parsed(parsed: Column, raw: Column, what: str) -> Column:
    """Return ``parsed``, raising an error for rows where ``raw`` is present but unparsed."""
    message = F.concat(F.lit(f"unreadable {what}: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def fitting(value: Column, kind: str, what: str) -> Column:
    """``value`` in another type; one that the type cannot hold unchanged fails the job."""
    cast = value.try_cast(kind)
    message = F.concat(F.lit(f"{what} does not fit {kind}: '"), value.cast("string"), F.lit("'"))
    return F.when(value.isNotNull() & (cast.isNull() | (cast != value)), F.raise_error(message)).otherwise(cast)


def reading_all(df: DataFrame, *columns: str) -> DataFrame:
    """All rows of ``df``, with the strictly parsed ``columns`` read in every one of them.

    Spark evaluates a parsed column only where it is used, which may be after a
    join or filter has dropped the row, so a bad value could vanish with its
    row. This condition is true for any row but needs every value, and as it is
    non-deterministic no later filter is moved in front of it.
    """
    return df.where(F.pmod(F.xxhash64(*columns, F.rand()), F.lit(2)) < 2)


def try_int(c: ColumnOrName) -> Column:
    """Integer text with optional surrounding spaces, else null."""
    return F.trim(_col(c)).try_cast("int")


def strict_int(c: ColumnOrName, what: str = "integer") -> Column:
    col = _col(c)
    return fail_unless_parsed(try_int(col), col, what)


def try_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Decimal text with optional surrounding spaces that fits ``decimal(precision, scale)``."""
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def strict_decimal(c: ColumnOrName, precision: int, scale: int, what: str = "decimal") -> Column:
    col = _col(c)
    return fail_unless_parsed(try_decimal(col, precision, scale), col, what)


def try_date_prefix(c: ColumnOrName, fmt: str = "yyyy-MM-dd", length: int = 10) -> Column:
    """The date in the first ``length`` characters read with ``fmt``, else null.

    Used for values such as ``2009-01-05 10:00:00`` or ``01/05/2003 12:00:00 a.m.``
    where the time part is ignored.
    """
    return F.try_to_date(F.substring(_col(c), 1, length), fmt)


def strict_date_prefix(c: ColumnOrName, fmt: str = "yyyy-MM-dd", length: int = 10,
                       what: str = "date") -> Column:
    col = _col(c)
    return fail_unless_parsed(try_date_prefix(col, fmt, length), col, what)


def lenient_date(c: ColumnOrName, formats: tuple[str, ...]) -> Column:
    """The trimmed text read with the first format that gives a real date, else null."""
    trimmed = F.trim(_col(c))
    return F.coalesce(*[F.try_to_date(trimmed, fmt) for fmt in formats])


def us_date(c: ColumnOrName) -> Column:
    """Lenient month/day/four-digit-year date, with or without zero padding."""
    return lenient_date(c, ("M/d/yyyy",))


# Birth dates of the retail customer file come in these three layouts.
CUSTOMER_BIRTH_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyyMMdd")


def customer_birth_date(c: ColumnOrName) -> Column:
    return lenient_date(c, CUSTOMER_BIRTH_DATE_FORMATS)


def is_plain_decimal(c: ColumnOrName) -> Column:
    col = F.trim(_col(c))
    return col.rlike(PLAIN_DECIMAL_PATTERN)


def serial_to_date(c: ColumnOrName) -> Column:
    """Sheet day serial (whole part counts days from 1899-12-30) to a date; other text gives null."""
    col = F.trim(_col(c))
    days = F.floor(col.try_cast("double")).try_cast("int")
    readable = is_plain_decimal(col) & days.between(0, MAX_SHEET_SERIAL)
    return F.when(readable, F.date_add(F.lit(SHEET_SERIAL_EPOCH).cast("date"), days))
