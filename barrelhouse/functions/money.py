"""Exact decimal arithmetic for prices, litres and invoice amounts.

All arithmetic stays in decimals: percentages are applied by multiplying with
the decimal literal 0.01 rather than dividing (division would cut the scale and
round twice), and each stored amount is rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelhouse.functions.parse import fitting
from barrelhouse.functions.text import ColumnOrName, _col

PRICE_TYPE = "decimal(12,4)"
PCT_TYPE = "decimal(5,2)"
GROSS_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(12,2)"
LITRES_TYPE = "decimal(12,3)"
CAPACITY_TYPE = "decimal(10,3)"


def _hundredth() -> Column:
    return F.lit("0.01").cast("decimal(3,2)")


def line_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Units times unit price, exact: ``decimal(23,4)``."""
    return _col(quantity).cast("decimal(10,0)") * _col(price).cast(PRICE_TYPE)


def litres(units: ColumnOrName, capacity: ColumnOrName) -> Column:
    """Units times capacity in litres, rounded to 3 places."""
    amount = F.round(_col(units).cast("decimal(10,0)") * _col(capacity).cast(CAPACITY_TYPE), 3)
    return fitting(amount, LITRES_TYPE, "litres")


def money(c: ColumnOrName) -> Column:
    """Round to cents and store as ``decimal(12,2)``."""
    return fitting(F.round(_col(c), 2), MONEY_TYPE, "amount")


def discount_amount(gross: ColumnOrName, pct: ColumnOrName) -> Column:
    """round(gross x pct / 100, 2)."""
    g = _col(gross).cast(GROSS_TYPE)
    return fitting(F.round(g * _col(pct).cast(PCT_TYPE) * _hundredth(), 2), MONEY_TYPE, "discount")


def net_amount(gross: ColumnOrName, pct: ColumnOrName) -> Column:
    """round(gross - gross x pct / 100, 2), rounded on its own so discount + net may differ from gross by a cent."""
    g = _col(gross).cast(GROSS_TYPE)
    return fitting(F.round(g - g * _col(pct).cast(PCT_TYPE) * _hundredth(), 2), MONEY_TYPE, "net amount")
