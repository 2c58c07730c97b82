"""Load checks and data-quality findings.

These answer "what will the load lose, multiply or reject, and why": lines
that find no price, customers without a place, values a strict parse would
reject, business keys that multiply fact rows, and similar. Each is a plain
aggregation or anti/semi join over the raw extracts or the warehouse, so it
runs at the same scale as the load itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.functions import (business_key, clean_text, customer_birth_date,
                                   is_blank, is_plain_decimal, serial_to_date, try_date_prefix,
                                   try_decimal, try_int, us_date)
from barrelhouse.operators import UNKNOWN_KEY
from barrelhouse.plans import pricing
from barrelhouse.plans.dimensions import CALENDAR_END, CALENDAR_START
from barrelhouse.plans.warehouse import Warehouse
from barrelhouse.sources.raw import RawTables


def unpriced_lines_share(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Lines of both systems for which no price of their product is dated on or before the sale.

    Only the first price date per product matters, so prices are reduced to
    one row per product before a (broadcast when small) left join.
    """
    first_price = (
        pricing.typed_prices(price_history).groupBy("product_id")
        .agg(F.min("price_date").alias("__first_price")))
    refs = lines.withColumn("__ref", business_key("product_id"))
    joined = refs.join(first_price, refs["__ref"] == first_price["product_id"], "left")
    priced = F.col("__first_price").isNotNull() & (F.col("__first_price") <= F.col("sale_date"))
    return (joined.agg(F.count(F.lit(1)).alias("total_lines"), F.count_if(~priced).alias("unpriced_lines"))
            .withColumn("unpriced_share", F.try_divide("unpriced_lines", "total_lines")))


def unresolved_customer_geography(wh: Warehouse) -> DataFrame:
    unplaced = (wh.dim_customer
                .where((F.col("customer_key") != UNKNOWN_KEY) & (F.col("customer_geo_key") == UNKNOWN_KEY))
                .agg(F.countDistinct("customer_id"))
                .scalar())
    rows = wh.fact_sales.agg(F.count_if(F.col("sale_geo_key") == UNKNOWN_KEY).alias("fact_rows"),
                             F.count(F.lit(1)).alias("total_rows"))
    return rows.select(unplaced.alias("customers"), "fact_rows", "total_rows",
                       F.try_divide("fact_rows", "total_rows").alias("share"))


# Strictly parsed raw columns and the rule each value must pass:
# (table, column, parser returning null for an unreadable value).
STRICT_COLUMNS = [
    ("current_invoice_lines", "sale_date", lambda c: try_date_prefix(c, "yyyy-MM-dd")),
    ("current_invoice_lines", "quantity", try_int),
    ("price_history", "price_date", lambda c: try_date_prefix(c, "yyyy-MM-dd")),
    ("price_history", "unit_price", lambda c: try_decimal(c, 12, 4)),
    ("discount_rules", "valid_from", lambda c: try_date_prefix(c, "yyyy-MM-dd")),
    ("discount_rules", "valid_to", lambda c: try_date_prefix(c, "yyyy-MM-dd")),
    ("discount_rules", "min_invoice_amount", lambda c: try_decimal(c, 12, 4)),
    ("discount_rules", "discount_pct", lambda c: try_decimal(c, 5, 2)),
    ("stock_moves", "stock_date", lambda c: try_date_prefix(c, "MM/dd/yyyy")),
    ("stock_moves", "variation", try_int),
]


def _bad(table: str, column: str, parser) -> F.Column:
    raw = F.col(column)
    return raw.isNotNull() & parser(raw).isNull()


def raw_value_validation(raw: RawTables) -> DataFrame:
    """Per strictly parsed column: rows, nulls and values a strict parse would reject.

    One aggregation per table computes the figures of all its checked
    columns in a single scan; ``stack`` then turns them into one row per column.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _ in STRICT_COLUMNS):
        checked = [(column, parser) for t, column, parser in STRICT_COLUMNS if t == table]
        metrics = [F.count(F.lit(1)).alias("rows")]
        for i, (column, parser) in enumerate(checked):
            metrics.append(F.count_if(F.col(column).isNull()).alias(f"nulls_{i}"))
            metrics.append(F.count_if(_bad(table, column, parser)).alias(f"bad_{i}"))
        stacked = ", ".join(f"'{column}', nulls_{i}, bad_{i}" for i, (column, _p) in enumerate(checked))
        parts.append(getattr(raw, table).agg(*metrics).select(
            F.lit(table).alias("table_name"), "rows",
            F.expr(f"stack({len(checked)}, {stacked}) AS (column_name, nulls, bad_values)"))
            .select("table_name", "column_name", "rows", "nulls", "bad_values"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantined_rows(raw: RawTables) -> dict[str, DataFrame]:
    """Per table, the rows holding at least one value a strict parse would reject."""
    out: dict[str, DataFrame] = {}
    for table in sorted({t for t, _, _ in STRICT_COLUMNS}):
        cond = None
        for t, column, parser in STRICT_COLUMNS:
            if t == table:
                test = _bad(t, column, parser)
                cond = test if cond is None else (cond | test)
        out[table] = getattr(raw, table).where(cond)
    return out


class UnreadableRawValues(ValueError):
    pass


def quarantine_and_validate(raw: RawTables, target: str) -> DataFrame:
    """Write per-column counts under ``target`` and, for each table holding unreadable values, its bad rows.

    Returns the stored counts. The warehouse build calls this first and stops
    (raises) when any value would fail a strict parse, before anything is
    loaded; the quarantine folder then holds every rejected row.
    """
    spark = raw.geo_places.sparkSession
    raw_value_validation(raw).write.mode("overwrite").parquet(f"{target}/counts")
    counts = spark.read.parquet(f"{target}/counts")
    dirty = {r["table_name"] for r in counts.where(F.col("bad_values") > 0).select("table_name").collect()}
    for table, rows in quarantined_rows(raw).items():
        if table in dirty:
            rows.write.mode("overwrite").parquet(f"{target}/quarantine/{table}")
    return counts


def assert_readable(counts: DataFrame, target: str) -> None:
    bad = [f"{r['table_name']}.{r['column_name']}={r['bad_values']}"
           for r in counts.where(F.col("bad_values") > 0).collect()]
    if bad:
        raise UnreadableRawValues(f"unreadable raw values ({', '.join(bad)}); rows kept in {target}/quarantine")


def duplicate_business_keys(wh: Warehouse) -> DataFrame:
    """Business keys (upper case, trailing spaces removed) held by two or more dimension rows."""
    parts = []
    for dimension, table, key_col, id_col in (("product", wh.dim_product, "product_key", "product_id"),
                                              ("employee", wh.dim_employee, "employee_key", "employee_id"),
                                              ("customer", wh.dim_customer, "customer_key", "customer_id")):
        parts.append(table.where(F.col(key_col) != UNKNOWN_KEY)
                     .groupBy(business_key(id_col).alias("business_key"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(dimension).alias("dimension"), "business_key", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def lookup_fanout_invoices(priced: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Invoices whose fact row count differs from their priced line count."""
    lines = priced.groupBy(F.col("billing_id").alias("invoice_id")).agg(F.count(F.lit(1)).alias("priced_lines"))
    rows = fact_sales.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return (lines.join(rows, "invoice_id", "left")
            .withColumn("fact_rows", F.coalesce("fact_rows", F.lit(0)).cast("long"))
            .where(F.col("priced_lines") != F.col("fact_rows"))
            .select("invoice_id", "priced_lines", "fact_rows"))


def same_day_price_ties(price_history: DataFrame) -> DataFrame:
    prices = pricing.typed_prices(price_history)
    return (prices.groupBy("product_id", "price_date")
            .agg(F.count(F.lit(1)).alias("price_rows"), F.countDistinct("unit_price").alias("distinct_prices"))
            .where(F.col("price_rows") > 1))


def invoices_in_both_systems(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Invoice numbers found in both systems, with line counts per system and the date span."""
    old = (legacy.groupBy(F.col("billing_id").cast("string").alias("billing_id"))
           .agg(F.count(F.lit(1)).alias("legacy_lines"), F.min(F.to_date("sold_at")).alias("__lo1"),
                F.max(F.to_date("sold_at")).alias("__hi1")))
    new = (current.withColumn("__date", try_date_prefix("sale_date"))
           .groupBy(F.trim("billing_id").alias("billing_id"))
           .agg(F.count(F.lit(1)).alias("current_lines"), F.min("__date").alias("__lo2"),
                F.max("__date").alias("__hi2")))
    return (old.join(new, "billing_id", "inner")
            .select("billing_id", "legacy_lines", "current_lines",
                    F.least("__lo1", "__lo2").alias("first_date"), F.greatest("__hi1", "__hi2").alias("last_date")))


# The current sales system went live on this day; earlier sale dates are late entries.
CURRENT_SYSTEM_START = "2009-01-01"


def late_current_lines(current: DataFrame, start: str = CURRENT_SYSTEM_START) -> DataFrame:
    dated = current.withColumn("__date", try_date_prefix("sale_date"))
    return (dated.where(F.col("__date") < F.lit(start).cast("date"))
            .groupBy("billing_id")
            .agg(F.count(F.lit(1)).alias("late_lines"), F.min("__date").alias("first_date"),
                 F.max("__date").alias("last_date")))


def repeated_sales_lines(staged: DataFrame) -> DataFrame:
    """Lines occurring more than once with identical text in all columns (nulls equal)."""
    cols = staged.columns
    # Few lines repeat, so counting them before the shuffle would only fill the memory of the tasks that read them.
    return (staged.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def employee_date_failures(employee_sheet: DataFrame) -> DataFrame:
    kept = employee_sheet.where(~is_blank("employee_id"))
    parts = []
    for column in ("employment_date", "birth_date"):
        parts.append(kept.where(~is_blank(column) & us_date(column).isNull())
                     .select(clean_text("employee_id").alias("employee_id"),
                             F.lit(column).alias("column_name"), F.col(column).alias("raw_value")))
    return parts[0].unionByName(parts[1])


def customer_birth_date_failures(retail: DataFrame) -> DataFrame:
    return (retail.where(~is_blank("birth_date") & customer_birth_date("birth_date").isNull())
            .select(clean_text("customer_id").alias("customer_id"), F.col("birth_date").alias("raw_value")))


def unclassified_products(product_dim: DataFrame) -> DataFrame:
    return (product_dim.where(F.col("product_key") != UNKNOWN_KEY)
            .where((F.col("category") == "Other") | (F.col("container") == "Unspecified")
                   | (F.col("capacity_litres") == 0))
            .select("product_id", "detail", "presentation", "category", "container", "capacity_litres"))


def ignored_holiday_rows(holiday_sheet: DataFrame) -> DataFrame:
    """Holiday rows that flag no calendar day, with the first reason that applies."""
    day = serial_to_date("holiday_date")
    inside = day.between(F.lit(str(CALENDAR_START)).cast("date"), F.lit(str(CALENDAR_END)).cast("date"))
    reason = (F.when(~F.coalesce(is_plain_decimal("holiday_date"), F.lit(False)), F.lit("not_numeric"))
              .when(F.col("holiday_name").isNull(), F.lit("no_name"))
              .when(~F.coalesce(inside, F.lit(False)), F.lit("outside_calendar")))
    return (holiday_sheet.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("holiday_date", "holiday_name", "reason"))


def products_without_price(product_dim: DataFrame, price_history: DataFrame) -> DataFrame:
    priced = price_history.select(business_key("product_id").alias("__ref")).distinct()
    products = product_dim.where(F.col("product_key") != UNKNOWN_KEY).select("product_id").distinct()
    return products.join(priced, business_key(products["product_id"]) == priced["__ref"], "left_anti")


def customers_without_sales(dim_customer: DataFrame, sold: DataFrame) -> DataFrame:
    """Customers that none of the ``sold`` lines names; these are the priced lines of catalogued products.

    The lines are reduced to the ids they name before these are looked up.
    """
    customers = dim_customer.where(F.col("customer_key") != UNKNOWN_KEY)
    buyers = sold.select(business_key("customer_id").alias("buyer")).distinct()
    buying_ids = customers.join(buyers, business_key(customers["customer_id"]) == buyers["buyer"], "left_semi") \
        .select("customer_id").distinct()
    return (customers.select("customer_id", "customer_type").distinct()
            .join(buying_ids, "customer_id", "left_anti"))

