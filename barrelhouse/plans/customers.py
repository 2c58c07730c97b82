"""How customers stay, where they may live, and what they are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelhouse.functions import business_key, fitting
from barrelhouse.functions.money import GROSS_TYPE
from barrelhouse.operators import UNKNOWN_KEY, shares_below
from barrelhouse.plans import dimensions as dims
from barrelhouse.plans import pricing
from barrelhouse.plans.pricing import invoice_ref
from barrelhouse.plans.reports import SUM_LITRES_TYPE
from barrelhouse.plans.warehouse import Warehouse
from barrelhouse.session import new_work_dir
from barrelhouse.sources.sinks import refresh_stage


def customer_retention_cohorts(enriched: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again in each later month, and how much.

    Sales are first reduced to a row per customer and month, so even the busiest
    customer has no more rows than the calendar has months.
    """
    months = enriched.where(F.col("customer_key") != UNKNOWN_KEY) \
        .groupBy("customer_id", (F.col("year") * 12 + F.col("month") - 1).alias("at")).agg(F.sum("litres").alias("litres"))
    cohorts = months.withColumn("start", F.min("at").over(Window.partitionBy("customer_id"))) \
        .groupBy("start", (F.col("at") - F.col("start")).alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("litres").cast(SUM_LITRES_TYPE).alias("litres"))
    # Everyone is active in the month that begins the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("start"))
    return cohorts.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("start") / 12).cast("int"), F.col("start") % 12 + 1, F.lit(1)).alias("cohort_month"),
        F.col("months_since").cast("int"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "litres")


def customer_place_suggestions(retail: DataFrame, wholesale: DataFrame, wh: Warehouse) -> DataFrame:
    """Customers whose city is not among the places, with the places that share their postal code.

    Their sales on the unknown place, which a repair would win back, stand beside
    them. Text is shown in upper case and compared in it.
    """
    geo = wh.dim_customer_geo.withColumnRenamed("customer_geo_key", "geo_key")
    lost = dims.resolve_customer_geography(dims.unified_customers(retail, wholesale), geo) \
        .where(F.col("customer_geo_key") == UNKNOWN_KEY) \
        .select("customer_id", *[F.upper(old).alias(new) for old, new in
                                 (("city", "city"), ("state_province", "state"), ("postal_code", "postal_code"))]).distinct()
    places = geo.where((F.col("geo_key") != UNKNOWN_KEY) & (F.col("postal_code") != "")).select(
        F.upper("postal_code").alias("code"), F.upper("city").alias("place_city"), F.upper("state").alias("place_state"),
        F.upper("sales_region").alias("place_region")).distinct()
    sales = wh.fact_sales.where(F.col("sale_geo_key") == UNKNOWN_KEY).groupBy("customer_key") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("litres").alias("sum")) \
        .join(wh.dim_customer.where(F.col("customer_key") != UNKNOWN_KEY).select("customer_key", "customer_id"), "customer_key") \
        .groupBy("customer_id").agg(F.sum("n").alias("fact_rows"), F.sum("sum").cast(SUM_LITRES_TYPE).alias("litres"))
    return lost.join(places, lost["postal_code"] == places["code"], "left").join(sales, "customer_id", "left").select(
        "customer_id", "city", "state", "postal_code", "place_city", "place_state", "place_region",
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("litres", F.lit(0)).cast(SUM_LITRES_TYPE).alias("litres"))


def customer_value_scores(priced: DataFrame, discount_rules: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Known customers scored from 1 to 5 by last purchase, number of invoices and money spent after discounts.

    A score tells the fifth of all customers that do worse: 1 with less than a
    fifth below, 5 with four fifths or more. Equal values score alike.
    The lines are priced once and reduced to a stored row per customer and
    invoice, which discounts and scores are worked out from.
    """
    work = new_work_dir(priced.sparkSession, "customer-values")
    known = dim_customer.where(F.col("customer_key") != UNKNOWN_KEY).select(business_key("customer_id").alias("customer")).distinct()
    spent = refresh_stage(
        priced.groupBy(business_key("customer_id").alias("customer"), invoice_ref().alias("billing_id"))
        .agg(F.sum("line_amount").alias("gross"), F.collect_set("sale_date").alias("sale_dates")), f"{work}/invoices")
    whole = spent.groupBy("billing_id").agg(fitting(F.sum("gross"), GROSS_TYPE, "invoice gross").alias("gross"),
                                            F.flatten(F.collect_list("sale_dates")).alias("sale_dates"))
    best = pricing.best_discount(whole, discount_rules)
    invoices = spent.join(known, "customer", "left_semi").withColumn("last", F.array_max("sale_dates"))
    kept = F.lit(100).cast("decimal(3,0)") - F.coalesce("pct", F.lit(0).cast("decimal(5,2)"))
    net = F.col("gross").cast("decimal(25,4)") * kept * F.lit("0.01").cast("decimal(2,2)")
    customers = invoices.join(best, "billing_id", "left").groupBy(F.col("customer").alias("customer_id")).agg(
        F.max("last").alias("last_purchase"), F.count(F.lit(1)).alias("invoices"), F.sum(net).cast("decimal(32,8)").alias("net"))
    customers = scored = refresh_stage(customers, f"{work}/customers")
    for value, score in (("last_purchase", "recency_score"), ("invoices", "frequency_score"), ("net", "value_score")):
        scored = scored.join(shares_below(customers, value, score, parts=5), value).withColumn(score, (F.col(score) + 1).cast("int"))
    return scored.select(*customers.columns, "recency_score", "frequency_score", "value_score")
