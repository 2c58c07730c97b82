"""Declared columns and types of the eight warehouse tables and of the stages they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLACE = "city string, state string, postal_code string, sales_region string"

TABLE_TYPES = {
    "dim_customer_geo": f"customer_geo_key bigint, {_PLACE}",
    "dim_sale_geo": f"sale_geo_key bigint, {_PLACE}",
    "dim_customer": "customer_key bigint, customer_id string, full_name string, birth_date date, "
                    "customer_type string, customer_geo_key bigint",
    "dim_product": "product_key bigint, product_id string, detail string, category string, presentation string, "
                   "container string, is_diet boolean, capacity_litres decimal(10,3)",
    "dim_employee": "employee_key bigint, employee_id string, full_name string, gender string, category string, "
                    "hire_date date, birth_date date, education string",
    "dim_date": "date_key int, date date, year int, quarter int, month int, month_name string, day int, "
                "day_name string, is_holiday boolean, is_weekend boolean",
    "fact_sales": "sales_key bigint, date_key int, product_key bigint, customer_key bigint, employee_key bigint, "
                  "sale_geo_key bigint, invoice_id string, units int, litres decimal(12,3), unit_price decimal(12,2), "
                  "invoice_gross decimal(12,2), invoice_discount decimal(12,2), invoice_net decimal(12,2)",
    "fact_inventory": "inventory_key bigint, date_key int, product_key bigint, stock int",
}

#: Tables stored by month. A filter on year or month reads only the files of those months.
BY_MONTH = ("fact_sales", "line_sales")

_LINE = "billing_id string, sale_date {date}, customer_id string, employee_id string, product_id string, " \
        "quantity {count}, region string"
LINE_TYPES = _LINE.format(date="date", count="int")
PRICED_LINE_TYPES = f"{LINE_TYPES}, unit_price decimal(12,4), line_amount decimal(23,4)"

STAGE_TYPES = {
    "stage_sales_lines": _LINE.format(date="string", count="string"),
    "stage_priced_lines": PRICED_LINE_TYPES,
    "stage_invoices": "billing_id string, gross decimal(18,4), sale_dates array<date>, lines bigint",
    "stage_best_discount": "billing_id string, pct decimal(5,2)",
    "line_sales": f"{PRICED_LINE_TYPES}, discount decimal(32,8), net decimal(32,8)",
    "sales_cube": "year int, month int, product_id string, category string, container string, is_diet boolean, "
                  "customer_type string, region string, litres decimal(22,3), units bigint, fact_rows bigint",
}


def with_month(df: DataFrame, date: str = "sale_date") -> DataFrame:
    """Add the year and month that a table is stored by, from a date."""
    return df.withColumn("year", F.year(date)).withColumn("month", F.month(date))


def with_key_month(df: DataFrame, key: str = "date_key") -> DataFrame:
    """The same from a date key."""
    return df.withColumn("year", F.expr(f"{key} div 10000").cast("int")) \
        .withColumn("month", F.expr(f"{key} div 100 % 100").cast("int"))
