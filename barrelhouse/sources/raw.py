"""Declared schemas of the raw extracts and a loader for their Parquet landing copies.

Every extract is read with its declared schema: nothing is inferred, so a
postal code such as ``01234`` stays text and a changed upstream type fails
the read instead of silently shifting values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


LEGACY_LINES_SCHEMA = T.StructType([
    T.StructField("billing_id", T.LongType(), True),
    T.StructField("sold_at", T.TimestampNTZType(), True),
    *_text("customer_id", "employee_id", "product_id"),
    T.StructField("quantity", T.IntegerType(), True),
    *_text("region"),
])

CURRENT_LINES_SCHEMA = T.StructType(_text(
    "billing_id", "sale_date", "customer_id", "employee_id", "product_id",
    "quantity", "region"))

PRICE_HISTORY_SCHEMA = T.StructType(_text("product_id", "price_date", "unit_price"))

DISCOUNT_RULES_SCHEMA = T.StructType(_text(
    "valid_from", "valid_to", "min_invoice_amount", "discount_pct"))

PRODUCT_CATALOG_SCHEMA = T.StructType(_text("product_id", "detail", "package", "brand"))

EMPLOYEE_SHEET_SCHEMA = T.StructType(_text(
    "employee_id", "full_name", "gender", "category", "employment_date",
    "birth_date", "education_level"))

RETAIL_CUSTOMERS_SCHEMA = T.StructType(_text(
    "customer_id", "full_name", "birth_date", "city", "state_province", "postal_code"))

WHOLESALE_CUSTOMERS_SCHEMA = T.StructType(_text(
    "customer_id", "company_name", "city", "state_province", "postal_code"))

GEO_PLACES_SCHEMA = T.StructType(_text("city", "state", "postal_code", "sales_region"))

HOLIDAY_SHEET_SCHEMA = T.StructType(_text("holiday_date", "holiday_name"))

STOCK_MOVES_SCHEMA = T.StructType(_text("stock_date", "product_id", "variation"))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "legacy_invoice_lines": LEGACY_LINES_SCHEMA,
    "current_invoice_lines": CURRENT_LINES_SCHEMA,
    "price_history": PRICE_HISTORY_SCHEMA,
    "discount_rules": DISCOUNT_RULES_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "employee_sheet": EMPLOYEE_SHEET_SCHEMA,
    "retail_customers": RETAIL_CUSTOMERS_SCHEMA,
    "wholesale_customers": WHOLESALE_CUSTOMERS_SCHEMA,
    "geo_places": GEO_PLACES_SCHEMA,
    "holiday_sheet": HOLIDAY_SHEET_SCHEMA,
    "stock_moves": STOCK_MOVES_SCHEMA,
}


def read_raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw extract stored as ``<raw_dir>/<name>.parquet`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RawTables:
    """The eleven raw extracts of one load, as lazily read DataFrames."""

    legacy_invoice_lines: DataFrame
    current_invoice_lines: DataFrame
    price_history: DataFrame
    discount_rules: DataFrame
    product_catalog: DataFrame
    employee_sheet: DataFrame
    retail_customers: DataFrame
    wholesale_customers: DataFrame
    geo_places: DataFrame
    holiday_sheet: DataFrame
    stock_moves: DataFrame

    def replace(self, **tables: DataFrame) -> "RawTables":
        values = {name: getattr(self, name) for name in RAW_SCHEMAS}
        values.update(tables)
        return RawTables(**values)


def load_raw_tables(spark: SparkSession, raw_dir: str) -> RawTables:
    """Read all raw extracts of a load folder."""
    return RawTables(**{name: read_raw_table(spark, raw_dir, name) for name in RAW_SCHEMAS})
