"""Approximate and model-based reports against exact brute-force answers."""
import math

import pytest
from pyspark.sql import functions as F

from barrelhouse.plans import reports
from barrelhouse.plans import warehouse as wh
from barrelhouse.sources.raw import load_raw_tables


@pytest.fixture(scope="module")
def enriched(spark, smoke_dir):
    return reports.enriched_sales(wh.warehouse_tables(load_raw_tables(spark, smoke_dir)))


def test_approx_distinct_customers_within_bounds(enriched):
    approx = {(r.region, r.year, r.month): r.customers
              for r in reports.approx_distinct_customers_by_region_month(enriched).collect()}
    exact = {(r.region, r.year, r.month): r.n for r in enriched.groupBy("region", "year", "month")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact) and min(approx.values()) >= 1


def test_approx_quantiles_rank_within_one_percent(enriched):
    invoices = reports.invoice_level_sales(enriched.select(*[c for c in enriched.columns]))
    got = {r.year: r for r in reports.approx_invoice_gross_quantiles(invoices).collect()}
    values = {}
    for r in invoices.select((F.col("first_date_key") / 10000).cast("int").alias("y"), "invoice_gross").collect():
        values.setdefault(r.y, []).append(r.invoice_gross)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[year].invoices == n
        for q, v in ((0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_trend_and_forecast_on_a_straight_line(spark):
    # Made-up monthly litres growing by exactly 10 per month from 100.
    rows = []
    for t in range(24):
        year, month = 2006 + (t // 12), t % 12 + 1
        rows.append(("Cola", year, month, year * 10000 + month * 100 + 1, 100 + 10 * t))
    enriched = spark.createDataFrame(rows, "category string, year int, month int, date_key int, litres int") \
        .withColumn("litres", F.col("litres").cast("decimal(12,3)"))
    trend = reports.category_litres_trend(enriched).first()
    assert trend.months == 24
    assert trend.slope == pytest.approx(10.0) and trend.intercept == pytest.approx(100.0)
    assert trend.next_month_litres == pytest.approx(340.0)
    forecast = sorted(reports.category_seasonal_forecast(enriched).collect(), key=lambda r: r.horizon)
    assert [r.horizon for r in forecast] == list(range(1, 13))
    assert forecast[0].year == 2008 and forecast[0].month == 1
    for r in forecast:
        assert r.seasonal_index == pytest.approx(1.0)
        assert r.forecast_litres == pytest.approx(100 + 10 * (23 + r.horizon))


def test_stock_slice_by_year_and_category(spark, smoke_dir):
    from barrelhouse.plans import dimensions as dims
    from barrelhouse.plans import facts
    raw = load_raw_tables(spark, smoke_dir)
    product = dims.product_dimension(raw.product_catalog)
    stock = reports.enriched_stock(facts.inventory_fact(raw.stock_moves, product), product)
    sliced = reports.slice_stock(stock, years=[2003], categories=["Cola", "Soda"])
    expected = stock.where((F.col("year") == 2003) & F.col("category").isin("Cola", "Soda")).count()
    assert sliced.count() == expected > 0
