"""Column expressions built from Spark's own functions, so they stay inside generated code."""

from barrelhouse.functions.dates import (date_from_key, date_key, date_parts, day_name,
                                         is_weekend, month_name)
from barrelhouse.functions.money import (discount_amount, line_amount, litres, money,
                                         net_amount)
from barrelhouse.functions.parse import (customer_birth_date, fitting, is_plain_decimal, lenient_date,
                                         reading_all, serial_to_date, strict_date_prefix, strict_decimal,
                                         strict_int, try_date_prefix, try_decimal, try_int,
                                         us_date)
from barrelhouse.functions.text import business_key, clean_text, initial_code, is_blank

__all__ = [
    "business_key", "clean_text", "customer_birth_date", "date_from_key", "date_key",
    "date_parts", "day_name", "discount_amount", "fitting", "initial_code", "is_blank",
    "is_plain_decimal", "is_weekend", "lenient_date", "line_amount", "litres", "money",
    "month_name", "net_amount", "reading_all", "serial_to_date", "strict_date_prefix", "strict_decimal",
    "strict_int", "try_date_prefix", "try_decimal", "try_int", "us_date",
]
