"""Fact builders: sales lines with invoice amounts, and stock snapshots.

Sales fact plan: priced lines are brought together by invoice once, where they
get the invoice's gross and best discount and the keys of their customers (see
``pricing.lines_by_invoice``). They are then joined to the product and employee
dimensions, which Spark broadcasts while they are small. Keys come from ``assign_row_ids``, which
needs no further shuffle. It leaves an invoice's rows side by side; they repeat
most values, so they take little room when shuffled by month and stored.

Lookups keep fan-out: a business key listed by two dimension rows gives two
fact rows, and invoice amounts are repeated on every line of the invoice, so
they must not be summed over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.functions import (business_key, date_key, discount_amount, litres, money,
                                   net_amount, reading_all, strict_date_prefix, strict_int)
from barrelhouse.operators import UNKNOWN_KEY, assign_row_ids, lookup, repeat_as_listed
from barrelhouse.plans.pricing import lines_by_invoice, lines_with_amounts
from barrelhouse.sources.store import SPLIT

SALES_FACT_COLUMNS = ["sales_key", "date_key", "product_key", "customer_key", "employee_key",
                      "sale_geo_key", "invoice_id", "units", "litres", "unit_price",
                      "invoice_gross", "invoice_discount", "invoice_net"]
INVENTORY_FACT_COLUMNS = ["inventory_key", "date_key", "product_key", "stock"]


def known(dim: DataFrame, key: str) -> DataFrame:
    """Dimension rows other than the unknown member."""
    return dim.where(F.col(key) != UNKNOWN_KEY)


def with_product_keys(lines: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Lines of catalogued products with product key and capacity, fan-out kept."""
    return lookup(lines, product_dim, business_key(lines["product_id"]), business_key(product_dim["product_id"]),
                  ["product_key", "capacity_litres"], required=True)


def with_dimension_keys(lines: DataFrame, product_dim: DataFrame, customer_sale_geo: DataFrame,
                        employee_dim: DataFrame) -> DataFrame:
    """Priced lines with product, customer, sale-geography and employee keys, fan-out kept."""
    with_product = with_product_keys(lines, product_dim)
    with_customer = lookup(with_product, customer_sale_geo,
                           business_key(with_product["customer_id"]),
                           business_key(customer_sale_geo["customer_id"]),
                           ["customer_key", "sale_geo_key"], required=False)
    return with_employee_keys(with_customer, employee_dim)


def with_employee_keys(lines: DataFrame, employee_dim: DataFrame) -> DataFrame:
    """Lines with the key of their employee, fan-out kept."""
    employees = known(employee_dim, "employee_key")
    return lookup(lines, employees, business_key(lines["employee_id"]), business_key(employees["employee_id"]),
                  ["employee_key"], required=False)


def line_measures(priced: DataFrame, product_dim: DataFrame, customer_sale_geo: DataFrame,
                  employee_dim: DataFrame) -> DataFrame:
    """Fact rows reduced to date key, units and litres: the additive part, no invoice amounts needed."""
    rows = report_rows(priced, product_dim, customer_sale_geo, employee_dim, customer=False, employee=False)
    return rows.select("date_key", "units", "litres")


def report_rows(priced: DataFrame, product_dim: DataFrame, customer_sale_geo: DataFrame, employee_dim: DataFrame,
                customer: bool = True, employee: bool = True) -> DataFrame:
    """The sales fact's rows as reports on litres and units read them, without row keys and invoice amounts.

    With ``customer`` they have the customer and sale-geography keys, and the
    customer's id and type as well, so that no second join is needed for these;
    with ``employee`` the employee key. Without them the rows are the same, but
    the lines are not brought together by customer or employee.
    """
    rows, columns = with_product_keys(priced, product_dim), ["product_key"]
    ref = business_key(rows["customer_id"])
    if customer:
        known_as = customer_sale_geo.withColumn("known_customer", F.col("customer_id"))
        rows = lookup(rows, known_as, ref, business_key(known_as["customer_id"]),
                      ["customer_key", "sale_geo_key", "known_customer", "customer_type"], required=False,
                      default_keys={"customer_key": UNKNOWN_KEY, "sale_geo_key": UNKNOWN_KEY})
        columns += ["customer_key", "sale_geo_key", F.col("known_customer").alias("customer_id"), "customer_type"]
    else:
        rows = repeat_as_listed(rows, customer_sale_geo, ref, business_key(customer_sale_geo["customer_id"]))
    employees, ref = known(employee_dim, "employee_key"), business_key(rows["employee_id"])
    if employee:
        rows = lookup(rows, employees, ref, business_key(employees["employee_id"]), ["employee_key"], required=False)
        columns.append("employee_key")
    else:
        rows = repeat_as_listed(rows, employees, ref, business_key(employees["employee_id"]))
    return rows.select(date_key("sale_date").alias("date_key"), *columns, F.col("billing_id").alias("invoice_id"),
                       F.col("quantity").alias("units"), litres("quantity", "capacity_litres").alias("litres"),
                       money("unit_price").alias("unit_price"))


def sales_fact_rows(priced: DataFrame, discount_rules: DataFrame, product_dim: DataFrame, customer_sale_geo: DataFrame,
                    employee_dim: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Sales fact rows, without their surrogate key, of priced lines that make whole invoices.

    ``customer_sale_geo`` maps each customer row to its sale-geography key(s)
    (``customer_sale_geography``). Priced lines that are not stored come with the
    ``lines`` they were priced from, which are cheaper to read again.
    """
    keys = F.collect_list(F.struct("customer_key", "sale_geo_key")).alias("keys")
    customers = customer_sale_geo.groupBy(business_key("customer_id").alias("customer_ref")).agg(keys)
    by_invoice = lines_by_invoice(priced, discount_rules, customers, priced if lines is None else lines)
    unknown = F.lit(UNKNOWN_KEY).cast("long")
    # A customer id held by several rows repeats the line.
    keyed = by_invoice.withColumn("customer", F.explode_outer("keys")).withColumns(
        {key: F.coalesce(f"customer.{key}", unknown) for key in ("customer_key", "sale_geo_key")}).drop("customer", "keys")
    return _fact_columns(with_employee_keys(with_product_keys(keyed, product_dim), employee_dim))


def _fact_columns(with_keys: DataFrame) -> DataFrame:
    """Fact rows of lines that have all keys and the gross and best percentage of their invoice."""
    return with_keys.select(
        date_key("sale_date").alias("date_key"),
        "product_key", "customer_key", "employee_key", "sale_geo_key",
        F.col("billing_id").alias("invoice_id"),
        F.col("quantity").alias("units"),
        litres("quantity", "capacity_litres").alias("litres"),
        money("unit_price").alias("unit_price"), money("gross").alias("invoice_gross"),
        discount_amount("gross", "pct").alias("invoice_discount"), net_amount("gross", "pct").alias("invoice_net"))


def with_sales_keys(rows: DataFrame, key_offset: int = 0) -> DataFrame:
    """Sales fact rows with their key, sorted by month, if they have one, and invoice within each task."""
    return assign_row_ids(rows, "sales_key", key_offset, first=[*(c for c in SPLIT if c in rows.columns), "invoice_id"])


def with_missing_sales_keys(rows: DataFrame, largest: int) -> DataFrame:
    """The same for rows of which some have a key, which they keep; the others get one above ``largest``."""
    return with_sales_keys(rows.withColumnRenamed("sales_key", "held_key"), largest) \
        .withColumn("sales_key", F.coalesce("held_key", "sales_key")).drop("held_key")


def sales_fact(priced: DataFrame, amounts: DataFrame, product_dim: DataFrame,
               customer_sale_geo: DataFrame, employee_dim: DataFrame, key_offset: int = 0) -> DataFrame:
    """The sales fact; ``amounts`` holds gross and best percentage per invoice (``pricing.invoice_amounts``)."""
    lines = lines_with_amounts(priced, amounts)
    return with_sales_keys(_fact_columns(with_dimension_keys(lines, product_dim, customer_sale_geo, employee_dim)), key_offset)


# --------------------------------------------------------------------------- inventory

def typed_stock_rows(stock_moves: DataFrame) -> DataFrame:
    """Stock rows with a strict day (first 10 characters as MM/dd/yyyy) and integer closing level."""
    return reading_all(stock_moves.select(
        strict_date_prefix("stock_date", "MM/dd/yyyy", what="stock_date").alias("stock_date"),
        "product_id",
        strict_int("variation", "variation").alias("stock")), "stock_date", "stock")


def inventory_fact_rows(stock_moves: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Closing stock per catalogued product and day; unknown products dropped, repeats kept."""
    return stock_of_products(typed_stock_rows(stock_moves), product_dim)


def stock_of_products(typed: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Typed stock rows of the given products, under their keys."""
    joined = lookup(typed, product_dim, business_key(typed["product_id"]),
                    business_key(product_dim["product_id"]), ["product_key"], required=True)
    return joined.select(date_key("stock_date").alias("date_key"), "product_key", "stock")


def inventory_fact(stock_moves: DataFrame, product_dim: DataFrame) -> DataFrame:
    return assign_row_ids(inventory_fact_rows(stock_moves, product_dim), "inventory_key")
