"""Named jobs, one function per job, each taking ``(spark, raw_dir)``.

``raw_dir`` is a folder holding the raw extracts as ``<name>.parquet``. Jobs
that store tables keep them in one warehouse per source folder, inside the
session's shared checkpoint folder (``spark.checkpoint.dir``), where a later run
replaces them, and return what they stored, read back. Report jobs compose the whole warehouse lazily from the raw extracts
and return one plan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.plans import dimensions as dims
from barrelhouse.plans import (
    baskets, checks, customers, discounts, facts, prices, pricing, reconciliation, reports, staging)
from barrelhouse.plans import warehouse as wh
from barrelhouse.plans.tables import with_month
from barrelhouse.session import checkpoint_dir, new_work_dir
from barrelhouse.sources.raw import load_raw_tables
from barrelhouse.sources.store import SPLIT, TableStore


def _raw(spark: SparkSession, raw_dir: str):
    return load_raw_tables(spark, raw_dir)


def _warehouse(spark: SparkSession, raw_dir: str) -> TableStore:
    """The stored warehouse of a source folder; every job that stores a table replaces the earlier one there."""
    name = hashlib.sha256(raw_dir.rstrip("/").encode()).hexdigest()[:16]
    return wh.open_warehouse(spark, f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{name}")


def _store(spark: SparkSession, raw_dir: str, table: str, df: DataFrame) -> DataFrame:
    store = _warehouse(spark, raw_dir)
    stored = store.replace(table, df)
    store.publish()
    return stored


# --------------------------------------------------------------------------- landing and dimensions

def stage_sales_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return _store(spark, raw_dir, "stage_sales_lines",
                  staging.stage_sales_lines(raw.legacy_invoice_lines, raw.current_invoice_lines))


def geography_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Both geography roles are written from one stored copy; returns the rows under ``geo_key``."""
    store = _warehouse(spark, raw_dir)
    stored = wh.write_geography(_raw(spark, raw_dir).geo_places, store)
    store.publish()
    return stored["dim_customer_geo"].withColumnRenamed("customer_geo_key", "geo_key")


def date_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "dim_date", dims.date_dimension(spark, _raw(spark, raw_dir).holiday_sheet))


def product_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "dim_product", dims.product_dimension(_raw(spark, raw_dir).product_catalog))


def employee_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "dim_employee", dims.employee_dimension(_raw(spark, raw_dir).employee_sheet))


def customer_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored together with the geography tables its places are in."""
    raw, store = _raw(spark, raw_dir), _warehouse(spark, raw_dir)
    geo = wh.write_geography(raw.geo_places, store)
    stored = wh.write_customers(raw, store, geo["dim_customer_geo"])
    wh.assert_constraints({**geo, "dim_customer": stored}, ["dim_customer"], "fk_")
    store.publish()
    return stored


def unified_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return dims.unified_customers(raw.retail_customers, raw.wholesale_customers)


def typed_stock_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return facts.typed_stock_rows(raw.stock_moves)


# --------------------------------------------------------------------------- pricing stages

def priced_sales_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return _store(spark, raw_dir, "stage_priced_lines", wh.pricing_stages(raw).priced_lines)


def invoice_gross_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return _store(spark, raw_dir, "stage_invoices", wh.pricing_stages(raw).invoice_summary).select("billing_id", "gross")


def best_invoice_discount(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return _store(spark, raw_dir, "stage_best_discount", wh.pricing_stages(raw).best_discount)


def discount_rule_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return pricing.discount_rule_matches(wh.pricing_stages(raw).invoice_summary, raw.discount_rules)


def staging_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of the three stored pricing stages, the load's manual check."""
    raw = _raw(spark, raw_dir)
    store = _warehouse(spark, raw_dir)
    priced = store.replace("stage_priced_lines", wh.pricing_stages(raw).priced_lines)
    summary = store.replace("stage_invoices", pricing.invoice_summary(priced))
    best = store.replace("stage_best_discount", pricing.best_discount(summary, raw.discount_rules))
    store.publish()
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
             for name, df in (("priced_lines", priced), ("invoice_totals", summary), ("best_discount", best))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --------------------------------------------------------------------------- facts and build

def sales_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The sales fact, published with the dimensions it refers to once its keys and required columns are checked."""
    raw, store = _raw(spark, raw_dir), _warehouse(spark, raw_dir)
    dim = wh.write_dimensions(raw, store)
    fact = wh.write_sales_fact(store, wh.pricing_stages(raw), dim)
    wh.assert_constraints({**dim, "fact_sales": fact}, ["fact_sales"])
    store.publish()
    return fact.drop(*SPLIT)


def inventory_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The inventory fact, published with the calendar and products it refers to once its keys are checked."""
    raw, store = _raw(spark, raw_dir), _warehouse(spark, raw_dir)
    dim = {"dim_date": store.replace("dim_date", dims.date_dimension(spark, raw.holiday_sheet)),
           "dim_product": store.replace("dim_product", dims.product_dimension(raw.product_catalog))}
    fact = store.replace("fact_inventory", facts.inventory_fact(raw.stock_moves, dim["dim_product"]))
    wh.assert_constraints({**dim, "fact_inventory": fact}, ["fact_inventory"])
    store.publish()
    return fact


def warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    return wh.build_warehouse(_raw(spark, raw_dir), _warehouse(spark, raw_dir).root)


def warehouse_constraint_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations in tables written for the check alone; the published ones stay."""
    return wh.constraint_violations(wh.write_warehouse(_raw(spark, raw_dir), _warehouse(spark, raw_dir)))


def typed_warehouse_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the eight tables in their declared types, the sales fact by month, and report every column."""
    store = _warehouse(spark, raw_dir)
    tables = wh.write_warehouse(_raw(spark, raw_dir), store)
    store.publish()
    return wh.stored_columns(tables)


# --------------------------------------------------------------------------- reports

def _enriched(spark: SparkSession, raw_dir: str, *dims_needed: str) -> DataFrame:
    """Sales fact from the raw extracts with the named dimensions attached."""
    flags = {name: name in dims_needed for name in ("product", "customer", "employee", "region")}
    tables = wh.report_tables(_raw(spark, raw_dir), customer=flags["customer"] or flags["region"], employee=flags["employee"])
    return reports.enriched_sales(tables, **flags)


def top_products_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_products(_enriched(spark, raw_dir, "product", "region"), k=10, by_region=True)


def top_products_overall(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_products(_enriched(spark, raw_dir, "product"), k=10, by_region=False)


def monthly_consumption(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_consumption(_enriched(spark, raw_dir))


def monthly_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_seasonality(_enriched(spark, raw_dir))


def diet_mix_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.diet_mix_monthly(_enriched(spark, raw_dir, "product"))


def container_mix_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.container_mix_monthly(_enriched(spark, raw_dir, "product"))


def dashboard_sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored table that answers the dashboard's sales visuals."""
    return _store(spark, raw_dir, "sales_cube", reports.sales_cube(_enriched(spark, raw_dir, "product", "customer", "region")))


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.products_bought_together(_enriched(spark, raw_dir, "product"))


def customer_retention_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customer_retention_cohorts(_enriched(spark, raw_dir, "customer"))


def customer_place_suggestions(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return customers.customer_place_suggestions(raw.retail_customers, raw.wholesale_customers,
                                                wh.report_tables(raw, employee=False))


def customer_value_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return customers.customer_value_scores(
        wh.pricing_stages(raw).priced_lines, raw.discount_rules, wh.dimension_tables(raw)["dim_customer"])


def invoices_spanning_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return discounts.invoices_spanning_days(wh.pricing_stages(raw).priced_lines, raw.discount_rules)


def product_net_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net sales per product and month; the lines with their discounts are stored by month."""
    stages, store = wh.pricing_stages(_raw(spark, raw_dir)), _warehouse(spark, raw_dir)
    lines = store.replace("line_sales", with_month(discounts.discounted_lines(stages.priced_lines, stages.best_discount)))
    store.publish()
    return discounts.product_net_sales(lines)


def discount_rule_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return discounts.discount_rule_impact(wh.pricing_stages(raw).invoice_summary, raw.discount_rules)


def category_litres_by_region_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_litres_by_region_year(_enriched(spark, raw_dir, "product", "region"))


def customer_type_monthly_litres(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_type_monthly_litres(_enriched(spark, raw_dir, "customer"))


def employee_yearly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.employee_yearly_sales(_enriched(spark, raw_dir, "employee"))


def customer_monthly_consumption(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_monthly_consumption(_enriched(spark, raw_dir, "customer"))


def yearly_category_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.yearly_category_growth(_enriched(spark, raw_dir, "product"))


def products_first_last_sale(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.products_first_last_sale(_enriched(spark, raw_dir, "product"))


def sliced_fact_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sliced_fact_rows(_enriched(spark, raw_dir, "product", "customer", "region"))


def sliced_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sliced_top_products(_enriched(spark, raw_dir, "product", "customer", "region"))


def approx_distinct_customers_by_region_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_region_month(_enriched(spark, raw_dir, "customer", "region"))


def day_type_consumption(spark: SparkSession, raw_dir: str) -> DataFrame:
    warehouse = wh.report_tables(_raw(spark, raw_dir), customer=False, employee=False)
    enriched = reports.enriched_sales(warehouse, product=False, customer=False, employee=False, region=False)
    return reports.day_type_consumption(enriched, warehouse.dim_date)


def category_litres_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_litres_trend(_enriched(spark, raw_dir, "product"))


def category_seasonal_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_seasonal_forecast(_enriched(spark, raw_dir, "product"))


def _invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.invoice_level_sales(wh.warehouse_tables(_raw(spark, raw_dir)).fact_sales)


def invoice_level_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _invoices(spark, raw_dir)


def net_sales_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.net_sales_by_year(_invoices(spark, raw_dir))


def rounding_mismatch_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.rounding_mismatch_invoices(_invoices(spark, raw_dir))


def approx_invoice_gross_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_invoice_gross_quantiles(_invoices(spark, raw_dir))


def discount_summary_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    stages = wh.pricing_stages(raw)
    dim = wh.dimension_tables(raw)
    fact = wh.fact_tables(stages, dim, raw)["fact_sales"].withColumn("invoice_id", F.rtrim("invoice_id"))
    return reports.discount_summary_by_year(reports.invoice_level_sales(fact), stages.best_discount)


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    summary = wh.pricing_stages(_raw(spark, raw_dir)).invoice_summary
    return (summary.groupBy(F.col("lines").alias("lines"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("gross").cast("decimal(28,4)").alias("gross")))


def _stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    product = dims.product_dimension(raw.product_catalog)
    inventory = facts.inventory_fact(raw.stock_moves, product)
    return reports.enriched_stock(inventory, product)


def stock_by_category_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.stock_by_category(_stock(spark, raw_dir), "month")


def stock_by_category_yearly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.stock_by_category(_stock(spark, raw_dir), "year")


def stock_sliced_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly closing stock of bottled cola and beer in 2003 and 2004, as the dashboard's slicer shows it."""
    sliced = reports.slice_stock(_stock(spark, raw_dir), years=(2003, 2004), containers=("Bottle",), categories=("Cola", "Beer"))
    return reports.stock_by_category(sliced, "month")


def stock_closing_by_product_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.stock_closing_by_product_month(_stock(spark, raw_dir))


def stock_outs_by_product_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.stock_outs_by_product_month(_stock(spark, raw_dir))


def negative_stock_snapshots(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.negative_stock_snapshots(_stock(spark, raw_dir))


# --------------------------------------------------------------------------- checks

def unpriced_lines_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    lines = staging.typed_sales_lines(raw.legacy_invoice_lines, raw.current_invoice_lines)
    return checks.unpriced_lines_share(lines, raw.price_history)


def unpriced_lines_by_product_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    lines = staging.typed_sales_lines(raw.legacy_invoice_lines, raw.current_invoice_lines)
    return reconciliation.unpriced_lines_by_product_month(lines, raw.price_history)


def sales_load_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    dim = wh.dimension_tables(raw)
    return reconciliation.sales_load_reconciliation(raw, dim, wh.customer_sale_geography(dim))


def unmatched_business_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    lines = staging.typed_sales_lines(raw.legacy_invoice_lines, raw.current_invoice_lines)
    return reconciliation.unmatched_business_keys(lines, wh.dimension_tables(raw))


def unresolved_customer_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.unresolved_customer_geography(wh.report_tables(_raw(spark, raw_dir), employee=False))


def raw_value_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts of values a strict parse would reject; rows holding them go to a quarantine folder."""
    raw = _raw(spark, raw_dir)
    return checks.quarantine_and_validate(raw, new_work_dir(spark, "validation"))


def duplicate_business_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.duplicate_business_keys(wh.warehouse_tables(_raw(spark, raw_dir)))


def lookup_fanout_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    stages = wh.pricing_stages(raw)
    fact = wh.fact_tables(stages, wh.dimension_tables(raw), raw)["fact_sales"]
    return checks.lookup_fanout_invoices(stages.priced_lines, fact)


def same_day_price_ties(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.same_day_price_ties(_raw(spark, raw_dir).price_history)


def invoices_in_both_systems(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return checks.invoices_in_both_systems(raw.legacy_invoice_lines, raw.current_invoice_lines)


def late_current_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.late_current_lines(_raw(spark, raw_dir).current_invoice_lines)


def repeated_sales_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return checks.repeated_sales_lines(
        staging.stage_sales_lines(raw.legacy_invoice_lines, raw.current_invoice_lines))


def employee_date_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.employee_date_failures(_raw(spark, raw_dir).employee_sheet)


def customer_birth_date_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.customer_birth_date_failures(_raw(spark, raw_dir).retail_customers)


def unclassified_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.unclassified_products(dims.product_dimension(_raw(spark, raw_dir).product_catalog))


def ignored_holiday_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.ignored_holiday_rows(_raw(spark, raw_dir).holiday_sheet)


def products_without_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return checks.products_without_price(dims.product_dimension(raw.product_catalog), raw.price_history)


def customers_without_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    priced = wh.pricing_stages(raw).priced_lines.where(pricing.invoice_ref().isNotNull())
    dim = wh.dimension_tables(raw)
    return checks.customers_without_sales(dim["dim_customer"], facts.with_product_keys(priced, dim["dim_product"]))


# --------------------------------------------------------------------------- price history

# Day of the published price list job.
PRICE_LIST_DAY = "2008-06-30"


def price_validity_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pricing.price_intervals(_raw(spark, raw_dir).price_history)


def price_list_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prices.price_list_as_of(_raw(spark, raw_dir).price_history, PRICE_LIST_DAY)


def price_change_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prices.price_change_log(_raw(spark, raw_dir).price_history)


def price_change_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    lines = staging.typed_sales_lines(raw.legacy_invoice_lines, raw.current_invoice_lines)
    return prices.price_change_response(lines, raw.price_history)
