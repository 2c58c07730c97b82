"""Pricing stages: price in force per line, invoice totals, discount rules and the best discount.

Plan shape at scale:

- Lines are priced by an as-of join against price validity intervals. The
  intervals are one row per price row; while they are below Spark's broadcast
  limit the lines (the largest input) are not shuffled for pricing.
- Invoice totals, distinct sale dates and line counts come from one
  aggregation by invoice; partial aggregation runs before the shuffle, so
  only about one row per invoice per task crosses the network.
- Discount rules are matched once per invoice and sale date instead of once
  per line, by an equi-join on the day (see ``operators.rules``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelhouse.functions import business_key, fitting, line_amount, reading_all, strict_date_prefix, strict_decimal
from barrelhouse.functions.money import GROSS_TYPE, PCT_TYPE, PRICE_TYPE
from barrelhouse.operators import asof_join, best_rule_by_day, rule_join, validity_intervals

INVOICE = "invoice_ref"
PRODUCT_REF = "product_ref"

PRICED_COLUMNS = ["billing_id", "sale_date", "customer_id", "employee_id", "product_id",
                  "quantity", "region", "unit_price", "line_amount"]
RULE_COLUMNS = ["valid_from", "valid_to", "min_invoice_amount", "discount_pct"]


def invoice_ref(billing_id: str = "billing_id") -> F.Column:
    """Invoice identity: the invoice number text without trailing spaces."""
    return F.rtrim(F.col(billing_id))


# --------------------------------------------------------------------------- prices

def typed_prices(price_history: DataFrame) -> DataFrame:
    """Price rows with a normalised product reference, a strict date and a strict decimal price.

    ``product_id`` keeps trailing spaces removed and is upper-cased; the date
    is the first 10 characters as yyyy-MM-dd; the price is ``decimal(12,4)``.
    Unreadable dates or prices fail the load.
    """
    return reading_all(price_history.select(
        business_key("product_id").alias("product_id"),
        strict_date_prefix("price_date", what="price_date").alias("price_date"),
        strict_decimal("unit_price", 12, 4, what="unit_price").alias("unit_price")), "price_date", "unit_price")


def price_intervals(price_history: DataFrame) -> DataFrame:
    """One row per price row with ``valid_from`` and the exclusive ``valid_to`` (null: open-ended)."""
    return (validity_intervals(typed_prices(price_history), "product_id", "price_date")
            .select("product_id", "valid_from", "valid_to", "unit_price"))


def priced_lines(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each typed sales line with every price row in force on its sale date, and its amount.

    A line matches the price rows of its product (trailing spaces removed,
    case ignored; a leading space prevents a match) with the latest date on
    or before the sale date. Two prices on that date give two rows; lines
    without a price, or without a product, are absent; prices never expire.
    """
    refs = lines.withColumn(PRODUCT_REF, business_key("product_id"))
    intervals = price_intervals(price_history).withColumnRenamed("product_id", "__price_product")
    joined = asof_join(refs, intervals, PRODUCT_REF, "sale_date", "__price_product")
    return joined.select(
        *[c for c in PRICED_COLUMNS if c not in ("unit_price", "line_amount")],
        F.col("unit_price").cast(PRICE_TYPE).alias("unit_price"),
        line_amount("quantity", "unit_price").alias("line_amount"))


# --------------------------------------------------------------------------- invoices

def invoice_summary(priced: DataFrame) -> DataFrame:
    """Per invoice: gross (exact sum of line amounts), its distinct sale dates and its priced line count."""
    return (priced.groupBy(invoice_ref().alias("billing_id"))
            .agg(fitting(F.sum("line_amount"), GROSS_TYPE, "invoice gross").alias("gross"),
                 F.collect_set("sale_date").alias("sale_dates"),
                 F.count(F.lit(1)).alias("lines")))


def invoice_totals(priced: DataFrame) -> DataFrame:
    """One row per invoice with its gross, ``decimal(18,4)``."""
    return invoice_summary(priced).select("billing_id", "gross")


# --------------------------------------------------------------------------- discounts

def typed_rules(discount_rules: DataFrame) -> DataFrame:
    """Discount rules with strict dates and decimals; a null bound stays null (and never matches)."""
    return reading_all(discount_rules.select(
        strict_date_prefix("valid_from", what="valid_from").alias("valid_from"),
        strict_date_prefix("valid_to", what="valid_to").alias("valid_to"),
        strict_decimal("min_invoice_amount", 12, 4, what="min_invoice_amount").alias("min_invoice_amount"),
        strict_decimal("discount_pct", 5, 2, what="discount_pct").alias("discount_pct")), *RULE_COLUMNS)


def matching_rules(summary: DataFrame, rules: DataFrame) -> DataFrame:
    """(invoice, distinct rule) pairs where the rule applies, with the rule's copy count."""
    distinct_rules = typed_rules(rules).groupBy(*RULE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    invoice_dates = summary.select("billing_id", "gross", F.explode("sale_dates").alias("sale_date"))
    matched = rule_join(invoice_dates, distinct_rules, "sale_date", "gross",
                        "valid_from", "valid_to", "min_invoice_amount")
    return (matched.select("billing_id", "gross", *RULE_COLUMNS, "copies")
            .dropDuplicates(["billing_id", *RULE_COLUMNS]))


def discount_rule_matches(summary: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (invoice, rule row) where the rule applies; a rule row listed twice gives two rows."""
    return (matching_rules(summary, rules)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("billing_id", "gross", *RULE_COLUMNS))


def best_discount(summary: DataFrame, rules: DataFrame) -> DataFrame:
    """Highest applying discount percentage per invoice; invoices without one are absent."""
    dated = summary.select("billing_id", "gross", F.explode("sale_dates").alias("sale_date"))
    return day_discounts(dated, rules).groupBy("billing_id").agg(F.max("pct").alias("pct"))


def day_discounts(dated: DataFrame, rules: DataFrame) -> DataFrame:
    """(billing_id, sale_date, pct): the highest percentage that an invoice's gross earns on each of its days, if any."""
    return _with_day_discount(dated, rules, dated, "inner") \
        .select("billing_id", "sale_date", F.col("value").cast(PCT_TYPE).alias("pct"))


def _with_day_discount(dated: DataFrame, rules: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Add ``value``, the highest percentage for the row's gross on its sale date; ``days`` holds all sale dates."""
    best = best_rule_by_day(typed_rules(rules), days, "sale_date", "valid_from", "valid_to",
                            "min_invoice_amount", "discount_pct")
    applies = ((dated["sale_date"] == best["rule_day"]) & (dated["gross"] >= best["amount_from"])
               & (best["amount_to"].isNull() | (dated["gross"] < best["amount_to"])))
    return dated.join(best, applies, how)


def invoice_amounts(summary: DataFrame, best: DataFrame) -> DataFrame:
    """Per invoice: gross and the best applying percentage (0 when no rule applies)."""
    return (summary.select("billing_id", "gross").join(best, "billing_id", "left")
            .withColumn("pct", F.coalesce(F.col("pct"), F.lit(0).cast(PCT_TYPE))))


def lines_with_amounts(priced: DataFrame, amounts: DataFrame) -> DataFrame:
    """Priced lines of numbered invoices with their invoice's gross and percentage, from ``invoice_amounts``."""
    of_invoice = amounts.select(F.col("billing_id").alias("__invoice"), "gross", "pct")
    return priced.withColumn("__invoice", invoice_ref()).join(of_invoice, "__invoice").drop("__invoice")


def lines_by_invoice(priced: DataFrame, rules: DataFrame, customer_keys: DataFrame, lines: DataFrame) -> DataFrame:
    """Priced lines of numbered invoices with their invoice's gross and percentage and their customer's ``keys``.

    The lines, whole invoices given, are priced once and brought together once, by
    invoice. An invoice has few customers, so these are looked up once per invoice
    and travel to its lines as rows of their own. ``customer_keys`` holds the keys
    of each ``customer_ref``. ``lines`` holds at least the invoices, customers and
    sale dates of the priced lines, and is best cheap to read.
    """
    named = lines.select(invoice_ref().alias("billing_id"), business_key("customer_id").alias("customer_ref")).distinct()
    found = named.join(customer_keys, "customer_ref").select("billing_id", F.col("customer_ref").alias("customer_id"), "keys")
    # Line amounts are worked out again afterwards, which is cheaper than moving them.
    sent = priced.where(invoice_ref().isNotNull()).drop("line_amount").withColumn("is_line", F.lit(True))
    together = sent.unionByName(found, allowMissingColumns=True).repartition(invoice_ref()) \
        .withColumn("__invoice", invoice_ref()).withColumn("__customer", business_key("customer_id"))
    with_keys = together.withColumn(
        "keys", F.first("keys", ignorenulls=True).over(Window.partitionBy("__invoice", "__customer"))).where("is_line")
    invoice = Window.partitionBy("__invoice")
    summed = with_keys.withColumn("line_amount", line_amount("quantity", "unit_price")) \
        .withColumn("gross", fitting(F.sum("line_amount").over(invoice), GROSS_TYPE, "invoice gross"))
    return _with_day_discount(summed, rules, lines, "left") \
        .withColumn("pct", F.coalesce(F.max("value").over(invoice), F.lit(0)).cast(PCT_TYPE)) \
        .select(*priced.columns, "gross", "pct", "keys")
