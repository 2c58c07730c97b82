"""Hand-computed invoices covering the as-of price, discount rules and amount rounding.

All rows here are made up for the test.
"""
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barrelhouse.plans import dimensions as dims
from barrelhouse.plans import facts, pricing, staging
from barrelhouse.sources.raw import CURRENT_LINES_SCHEMA

PRICES = [("P1", "2008-01-01", "10.00"), ("P1", "2008-06-01", "12.00"), ("P2", "2008-03-01 00:00:00", "2.01"),
          ("P3", "2008-01-01", "1.00"), ("P3", "2008-01-01", "2.00"), ("P9", "2008-01-01", "5.00")]
RULES = [("2008-06-01", "2008-06-30", "100", "5"), ("2008-06-15", "2008-07-15", "120", "8"),
         ("2008-03-01", "2008-03-31", "  10", "10"), ("2008-07-01", "9999-12-31", "1", "60"),
         ("2008-01-01", None, "0", "50")]
LINES = [("B1", "2008-06-15", "P1", "10"), ("B2", "2008-03-01", "P2", "5"),
         ("B3", "2008-02-01", "P1", "1"), ("B3", "2008-02-01", "P2", "4"),
         ("B4", "2008-06-01", "P1", "5"), ("B4", "2008-06-01", "P9", "8"),
         ("B5", "2008-02-01", "P3", "1"), ("B6", "2007-12-31", "P1", "1"),
         ("B7", "2008-06-30", "P1", "5"), ("B7", "2008-06-30 10:00:00", "p2 ", " 20 ")]
# invoice -> (gross, discount, net, fact rows)
EXPECTED = {"B1": ("120.00", "9.60", "110.40", 1), "B2": ("10.05", "1.01", "9.05", 1),
            "B3": ("10.00", "0.00", "10.00", 1), "B4": ("100.00", "5.00", "95.00", 1),
            "B5": ("3.00", "0.00", "3.00", 2), "B7": ("100.20", "5.01", "95.19", 2)}


@pytest.fixture(scope="module")
def inputs(spark):
    prices = spark.createDataFrame(PRICES, "product_id string, price_date string, unit_price string")
    rules = spark.createDataFrame(RULES, "valid_from string, valid_to string, min_invoice_amount string, "
                                         "discount_pct string")
    current = spark.createDataFrame(
        [(b, d if len(d) > 10 else d + " 09:00:00", None, None, p, q, None) for b, d, p, q in LINES],
        "billing_id string, sale_date string, customer_id string, employee_id string, product_id string, "
        "quantity string, region string")
    catalog = spark.createDataFrame([("P1", "Cola", "1 L", "b"), ("P2", "Soda", "2 L", "b"),
                                     ("P3", "Beer", "670 cc", "b")],
                                    "product_id string, detail string, package string, brand string")
    priced = pricing.priced_lines(staging.typed_current_lines(current), prices)
    return prices, rules, priced, catalog


def test_stage_counts(inputs):
    _prices, rules, priced, _catalog = inputs
    summary = pricing.invoice_summary(priced)
    assert priced.count() == 9
    assert summary.count() == 6
    assert pricing.best_discount(summary, rules).count() == 4


def test_best_discount_and_matches(inputs):
    _prices, rules, priced, _catalog = inputs
    summary = pricing.invoice_summary(priced)
    best = {r.billing_id: r.pct for r in pricing.best_discount(summary, rules).collect()}
    assert best == {"B1": Decimal("8.00"), "B2": Decimal("10.00"), "B4": Decimal("5.00"), "B7": Decimal("5.00")}
    matches = Counter(r.billing_id for r in pricing.discount_rule_matches(summary, rules).collect())
    assert matches == Counter({"B1": 2, "B2": 1, "B4": 1, "B7": 1})
    amounts = {r.billing_id: r.pct for r in pricing.invoice_amounts(summary, pricing.best_discount(summary, rules)).collect()}
    assert {k: v for k, v in amounts.items() if v != 0} == best


def test_fact_amounts(spark, inputs):
    _prices, rules, priced, catalog = inputs
    summary = pricing.invoice_summary(priced)
    product = dims.product_dimension(catalog)
    employee = dims.employee_dimension(spark.createDataFrame(
        [("E1", "Ann", "F", None, None, None, None)],
        "employee_id string, full_name string, gender string, category string, employment_date string, "
        "birth_date string, education_level string"))
    no_customers = spark.createDataFrame([], "customer_key long, customer_id string, sale_geo_key long")
    fact = facts.sales_fact(priced, pricing.invoice_amounts(summary, pricing.best_discount(summary, rules)), product, no_customers, employee)
    rows = fact.collect()
    assert len(rows) == 8
    assert len({r.sales_key for r in rows}) == 8
    per_invoice = Counter(r.invoice_id for r in rows)
    for invoice, (gross, discount, net, count) in EXPECTED.items():
        assert per_invoice[invoice] == count
        for r in (r for r in rows if r.invoice_id == invoice):
            assert (r.invoice_gross, r.invoice_discount, r.invoice_net) == \
                (Decimal(gross), Decimal(discount), Decimal(net)), invoice
            assert r.customer_key == -1 and r.sale_geo_key == -1 and r.employee_key == -1
    b7 = sorted((r.units, r.litres, r.unit_price) for r in rows if r.invoice_id == "B7")
    assert b7 == [(5, Decimal("5.000"), Decimal("12.00")), (20, Decimal("40.000"), Decimal("2.01"))]


def test_fact_rows_repeat_for_customers_listed_twice(spark, inputs):
    """Fact rows worked out in one pass: same amounts, and a row for each row of the line's customer."""
    _prices, rules, priced, catalog = inputs
    lines = priced.withColumn("customer_id", F.when(F.col("billing_id").startswith("B1"), F.lit("c1 ")).when(
        F.col("billing_id").startswith("B2"), F.lit("C2")))
    customers = spark.createDataFrame([(1, "C1", 5), (2, "c1", 6), (3, "C3", 7)],
                                      "customer_key long, customer_id string, sale_geo_key long")
    employees = spark.createDataFrame([], "employee_key long, employee_id string")
    fact = facts.sales_fact_rows(lines, rules, dims.product_dimension(catalog), customers, employees)
    rows = Counter(fact.select("invoice_id", "customer_key", "sale_geo_key", "invoice_gross", "invoice_discount", "invoice_net").collect())
    expected = Counter()
    for invoice, (gross, discount, net, count) in EXPECTED.items():
        for keys in [(1, 5), (2, 6)] if invoice.startswith("B1") else [(-1, -1)]:
            expected[(invoice, *keys, Decimal(gross), Decimal(discount), Decimal(net))] = count
    assert rows == expected


def test_fact_lines_are_moved_once(spark, inputs, capsys):
    """Large customer tables do not bring the lines together by customer as well."""
    _prices, rules, priced, _catalog = inputs
    stored = priced.localCheckpoint()
    customers = spark.createDataFrame([("C1", [(1, 5)])], "customer_ref string, keys array<struct<customer_key long, sale_geo_key long>>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pricing.lines_by_invoice(stored, rules.limit(0), customers, stored).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "hashpartitioning(__invoice" not in plan and "hashpartitioning(__customer" not in plan


def test_uncatalogued_line_counts_toward_invoice(inputs):
    _prices, _rules, priced, _catalog = inputs
    gross = {r.billing_id: r.gross for r in pricing.invoice_totals(priced).collect()}
    assert gross["B4"] == Decimal("100.0000")
    assert "B6" not in gross


@pytest.mark.parametrize("product", ["P1", "P2", "P7", None])
def test_bad_values_fail_though_their_line_is_dropped(spark, tmp_path, product):
    """P1 has a price, P2 none yet, P7 is unknown."""
    good = ("X1", "2008-02-01 10:00:00", None, None, "P1", "1", None)
    for at, value, message in ((5, "abc", "unreadable quantity"), (1, "2008-13-01", "unreadable sale_date")):
        bad = [*good[:4], product, *good[5:]]
        bad[at] = value
        path = f"{tmp_path}/{at}"
        spark.createDataFrame([good, tuple(bad)], CURRENT_LINES_SCHEMA).write.parquet(path)
        prices = spark.createDataFrame(PRICES, "product_id string, price_date string, unit_price string")
        priced = pricing.priced_lines(staging.typed_current_lines(spark.read.parquet(path)), prices)
        with pytest.raises(Exception, match=message):
            priced.select("billing_id").collect()


def test_bad_stock_of_an_unknown_product_fails(spark, tmp_path):
    spark.createDataFrame([("01/05/2003 12:00:00 a.m.", "P7", "many")],
                          "stock_date string, product_id string, variation string").write.parquet(f"{tmp_path}/stock")
    product = spark.createDataFrame([("P1", 1)], "product_id string, product_key long")
    with pytest.raises(Exception, match="unreadable variation"):
        facts.inventory_fact_rows(spark.read.parquet(f"{tmp_path}/stock"), product).collect()


def test_bad_quantity_fails_the_load(spark):
    current = spark.createDataFrame([("X1", "2008-06-01 10:00:00", None, None, "P1", "abc", None)],
                                    "billing_id string, sale_date string, customer_id string, "
                                    "employee_id string, product_id string, quantity string, region string")
    with pytest.raises(Exception, match="unreadable quantity"):
        staging.typed_current_lines(current).agg(F.sum("quantity")).collect()
