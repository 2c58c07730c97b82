"""Landing and typing of the sales lines of both systems.

The legacy system stores typed columns, the current one text. Landing writes
both as one all-text table without judging any value; typing reads the
landed form strictly, so an unreadable date or quantity fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.functions import reading_all, strict_date_prefix, strict_int

SALES_TEXT_COLUMNS = ["billing_id", "sale_date", "customer_id", "employee_id", "product_id",
                      "quantity", "region"]


def legacy_lines_as_text(legacy: DataFrame) -> DataFrame:
    return legacy.select(
        F.col("billing_id").cast("string").alias("billing_id"),
        F.date_format("sold_at", "yyyy-MM-dd HH:mm:ss").alias("sale_date"),
        "customer_id", "employee_id", "product_id",
        F.col("quantity").cast("string").alias("quantity"),
        "region")


def stage_sales_lines(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """All lines of both systems as one all-text table; every row kept, nothing parsed."""
    return legacy_lines_as_text(legacy).unionByName(current.select(*SALES_TEXT_COLUMNS))


def typed_sales_lines(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Lines of both systems with a sale date and an integer quantity.

    Legacy lines are typed from their native columns (the date part of the
    sale timestamp), which equals parsing their landed text. Current lines are
    parsed strictly: the date in the first 10 characters as yyyy-MM-dd and the
    quantity as integer text with optional surrounding spaces.
    """
    return typed_legacy_lines(legacy).unionByName(typed_current_lines(current))


def typed_legacy_lines(legacy: DataFrame) -> DataFrame:
    return legacy.select(
        F.col("billing_id").cast("string").alias("billing_id"),
        F.to_date("sold_at").alias("sale_date"),
        "customer_id", "employee_id", "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        "region")


def typed_current_lines(current: DataFrame) -> DataFrame:
    return reading_all(current.select(
        "billing_id",
        strict_date_prefix("sale_date", "yyyy-MM-dd", what="sale_date").alias("sale_date"),
        "customer_id", "employee_id", "product_id",
        strict_int("quantity", "quantity").alias("quantity"),
        "region"), "sale_date", "quantity")


def split_current_lines(current: DataFrame, first_batch_before: str) -> tuple[DataFrame, DataFrame]:
    """Split current-system lines on the sale_date text: before the bound, and the rest."""
    early = F.col("sale_date") < F.lit(first_batch_before)
    return current.where(early), current.where(~early | F.col("sale_date").isNull())
