"""Dashboard reports over the warehouse.

Every report starts from ``enriched_sales``: the sales fact with its
dimension attributes attached (each dimension key is unique, so no row is
multiplied). Year and month are read
from the date key itself, which avoids a join with the calendar. Reports then
aggregate with partial (map-side) aggregation before their single shuffle,
and top-k reports rank only the small aggregated table, where Spark's window
group limit keeps just the leading rows per group before the final sort.

Invoice amounts are repeated on every line of an invoice, so money is only
ever summed after reducing to one row per invoice (``invoice_level_sales``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelhouse.functions import date_from_key
from barrelhouse.plans.dimensions import UNKNOWN_LABEL
from barrelhouse.plans.warehouse import Warehouse

SUM_LITRES_TYPE = "decimal(22,3)"
SUM_MONEY_TYPE = "decimal(22,2)"


def year_of(key: str = "date_key") -> Column:
    return (F.col(key) / 10000).cast("int")


def month_of(key: str = "date_key") -> Column:
    return ((F.col(key) / 100).cast("int") % 100).cast("int")


def enriched_sales(wh: Warehouse, product: bool = True, customer: bool = True,
                   employee: bool = True, region: bool = True) -> DataFrame:
    """Sales fact rows with product, customer, employee and region attributes, year and month.

    Each flag adds one dimension; a report asks only for the ones it reads,
    since the optimizer cannot drop an unused outer join by itself. Rows that have
    the customer's attributes already need no join for them.
    """
    out = wh.fact_sales
    if product:
        out = out.join(wh.dim_product.select(
            "product_key", "product_id", "category", "container", "is_diet"), "product_key", "left")
    if customer:
        if "customer_type" not in out.columns:
            out = out.join(wh.dim_customer.select("customer_key", "customer_id", "customer_type"), "customer_key", "left")
        out = (out
               .withColumn("customer_id", F.coalesce("customer_id", F.lit(UNKNOWN_LABEL)))
               .withColumn("customer_type", F.coalesce("customer_type", F.lit(UNKNOWN_LABEL))))
    if employee:
        out = (out.join(wh.dim_employee.select(
            "employee_key", F.col("employee_id").alias("employee_ref")), "employee_key", "left")
               .withColumn("employee_id", F.coalesce("employee_ref", F.lit(UNKNOWN_LABEL)))
               .drop("employee_ref"))
    if region:
        out = (out.join(wh.dim_sale_geo.select(
            "sale_geo_key", F.col("sales_region").alias("region")), "sale_geo_key", "left")
               .withColumn("region", F.coalesce("region", F.lit(UNKNOWN_LABEL))))
    # A stored fact has both as the folders it is split by, which a filter can skip.
    return out if "year" in out.columns else out.withColumn("year", year_of()).withColumn("month", month_of())


def _in(col: str, values: Iterable | None) -> Column | None:
    values = list(values or [])
    return F.col(col).isin(values) if values else None


def slice_star(enriched: DataFrame, years: Iterable[int] | None = None,
               customer_types: Iterable[str] | None = None, containers: Iterable[str] | None = None,
               regions: Iterable[str] | None = None, categories: Iterable[str] | None = None,
               products: Iterable[str] | None = None) -> DataFrame:
    """Dashboard slicer: OR within each set of allowed values, AND across sets; empty means no filter.

    A year filter is also applied as a date-key range, which the Parquet
    reader can use to skip row groups of a stored fact.
    """
    conds = [c for c in (_in("year", years), _in("customer_type", customer_types),
                         _in("container", containers), _in("region", regions),
                         _in("category", categories), _in("product_id", products)) if c is not None]
    out = enriched
    year_list = sorted(set(years or []))
    if year_list and "date_key" in out.columns:
        out = out.where(F.col("date_key").between(year_list[0] * 10000, year_list[-1] * 10000 + 1231))
    for cond in conds:
        out = out.where(cond)
    return out


def _litres_sum() -> Column:
    return F.sum("litres").cast(SUM_LITRES_TYPE)


def _rank_top(aggregated: DataFrame, partition: list[str], k: int) -> DataFrame:
    order = [F.col("litres").desc(), F.col("product_id").asc()]
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return (aggregated.withColumn("rank", F.row_number().over(window).cast("int"))
            .where(F.col("rank") <= k))


def top_products(enriched: DataFrame, k: int = 10, by_region: bool = True) -> DataFrame:
    """Top ``k`` products (by product_id) by litres, per region or overall; ties on product_id."""
    keys = ["region", "product_id"] if by_region else ["product_id"]
    aggregated = enriched.groupBy(*keys).agg(_litres_sum().alias("litres"))
    if by_region:
        return _rank_top(aggregated, ["region"], k).select("region", "rank", "product_id", "litres")
    # Overall ranking: a global sort with limit (Spark plans it as a top-k per task plus a final merge).
    top = aggregated.orderBy(F.col("litres").desc(), F.col("product_id").asc()).limit(k)
    return _rank_top(top, [], k).select("rank", "product_id", "litres")


def monthly_consumption(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("year", "month")
            .agg(_litres_sum().alias("litres"), F.sum("units").cast("long").alias("units")))


#: What the dashboard's slicers select by, beside the year and month.
SLICERS = ["product_id", "category", "container", "is_diet", "customer_type", "region"]


def sales_cube(enriched: DataFrame) -> DataFrame:
    """Monthly litres and units for every combination of slicer values that has sales.

    Reports that only sum litres and units can read it in place of
    ``enriched_sales``.
    """
    return enriched.groupBy("year", "month", *SLICERS).agg(
        _litres_sum().alias("litres"), F.sum("units").cast("long").alias("units"), F.count(F.lit(1)).alias("fact_rows"))


def monthly_seasonality(enriched: DataFrame) -> DataFrame:
    """Mean litres per calendar month over the (year, month) rows, and its ratio to the mean month."""
    # The overall mean comes from a window over the months, so the sales are read once.
    monthly = monthly_consumption(enriched).select("month", F.col("litres").cast("double").alias("litres"))
    monthly = monthly.withColumn("overall", F.avg("litres").over(Window.partitionBy(F.lit(1))))
    mean = F.avg("litres")
    return monthly.groupBy("month").agg(mean.alias("mean_litres"), (mean / F.first("overall")).alias("ratio"))


def diet_mix_monthly(enriched: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(SUM_LITRES_TYPE)
    return (enriched.groupBy("year", "month").agg(
        F.coalesce(F.sum(F.when(F.col("is_diet"), F.col("litres"))).cast(SUM_LITRES_TYPE), zero).alias("diet_litres"),
        F.coalesce(F.sum(F.when(~F.col("is_diet") | F.col("is_diet").isNull(), F.col("litres")))
                   .cast(SUM_LITRES_TYPE), zero).alias("regular_litres")))


# Containers the mix report splits litres into, with the column each goes to.
CONTAINER_COLUMNS = [("Bottle", "bottle_litres"), ("Can", "can_litres"), ("Unspecified", "unspecified_litres")]


def container_mix_monthly(enriched: DataFrame) -> DataFrame:
    """Litres per month and container, pivoted over the fixed container labels."""
    values = [v for v, _ in CONTAINER_COLUMNS]
    pivoted = enriched.groupBy("year", "month").pivot("container", values).agg(_litres_sum())
    zero = F.lit(0).cast(SUM_LITRES_TYPE)
    return pivoted.select("year", "month", *[
        F.coalesce(F.col(v), zero).cast(SUM_LITRES_TYPE).alias(name) for v, name in CONTAINER_COLUMNS])


def category_litres_by_region_year(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("category", "region", "year")
            .agg(_litres_sum().alias("litres"), F.sum("units").cast("long").alias("units"),
                 F.countDistinct("invoice_id").alias("invoices")))


def customer_type_monthly_litres(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("year", "month", "customer_type")
            .agg(_litres_sum().alias("litres"), F.sum("units").cast("long").alias("units")))


def employee_yearly_sales(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("employee_id", "year")
            .agg(F.countDistinct("invoice_id").alias("invoices"), F.sum("units").cast("long").alias("units"),
                 _litres_sum().alias("litres")))


def customer_monthly_consumption(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("customer_id", "year", "month")
            .agg(_litres_sum().alias("litres"), F.sum("units").cast("long").alias("units"),
                 F.countDistinct("invoice_id").alias("invoices")))


def yearly_category_growth(enriched: DataFrame) -> DataFrame:
    yearly = enriched.groupBy("category", "year").agg(_litres_sum().alias("litres"))
    previous = yearly.select("category", (F.col("year") + 1).alias("year"),
                             F.col("litres").alias("previous_litres"))
    growth = F.when(F.col("previous_litres") != 0,
                    F.col("litres").cast("double") / F.col("previous_litres").cast("double") - 1)
    return (yearly.join(previous, ["category", "year"], "left")
            .select("category", "year", "litres", "previous_litres", growth.alias("growth")))


def products_first_last_sale(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("product_id")
            .agg(date_from_key(F.min("date_key")).alias("first_sale"),
                 date_from_key(F.max("date_key")).alias("last_sale"),
                 F.countDistinct("year", "month").alias("active_months"),
                 _litres_sum().alias("litres")))


def sliced_fact_rows(enriched: DataFrame, years=(2008, 2009), customer_types=("Wholesale",),
                     containers=("Can",), regions=("East", "South")) -> DataFrame:
    return slice_star(enriched, years=years, customer_types=customer_types, containers=containers,
                      regions=regions).select(
        "invoice_id", "date_key", "product_id", "category", "container", "customer_type", "region",
        "units", "litres")


def sliced_top_products(enriched: DataFrame, customer_types=("Retail",), years=(2008,),
                        categories=("Cola", "Soda"), k: int = 10) -> DataFrame:
    sliced = slice_star(enriched, years=years, customer_types=customer_types, categories=categories)
    return top_products(sliced, k=k, by_region=True)


# --------------------------------------------------------------------------- invoice level

def invoice_level_sales(fact_sales: DataFrame) -> DataFrame:
    """One row per invoice; invoice amounts taken once (they are equal on all its rows)."""
    return (fact_sales.groupBy("invoice_id")
            .agg(F.min("date_key").alias("first_date_key"),
                 F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("units").cast("long").alias("units"),
                 _litres_sum().alias("litres"),
                 F.max("invoice_gross").alias("invoice_gross"),
                 F.max("invoice_discount").alias("invoice_discount"),
                 F.max("invoice_net").alias("invoice_net")))


def net_sales_by_year(invoices: DataFrame) -> DataFrame:
    return (invoices.withColumn("year", year_of("first_date_key")).groupBy("year")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_if(F.col("invoice_discount") > 0).alias("discounted_invoices"),
                 F.sum("invoice_gross").cast(SUM_MONEY_TYPE).alias("gross"),
                 F.sum("invoice_discount").cast(SUM_MONEY_TYPE).alias("discount"),
                 F.sum("invoice_net").cast(SUM_MONEY_TYPE).alias("net")))


def discount_summary_by_year(invoices: DataFrame, best: DataFrame) -> DataFrame:
    """Invoices and money per year and best discount percentage (0 when none applied).

    ``invoices`` are numbered without trailing spaces, as in ``best``.
    """
    joined = invoices.join(best, invoices["invoice_id"] == best["billing_id"], "left")
    return (joined.withColumn("year", year_of("first_date_key"))
            .withColumn("pct", F.coalesce(F.col("pct"), F.lit(0)).cast("decimal(5,2)"))
            .groupBy("year", "pct")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("invoice_gross").cast(SUM_MONEY_TYPE).alias("gross"),
                 F.sum("invoice_discount").cast(SUM_MONEY_TYPE).alias("discount")))


def rounding_mismatch_invoices(invoices: DataFrame) -> DataFrame:
    diff = (F.col("invoice_discount") + F.col("invoice_net") - F.col("invoice_gross")).cast("decimal(13,2)")
    return (invoices.select("invoice_id", "invoice_gross", "invoice_discount", "invoice_net",
                            diff.alias("difference"))
            .where(F.col("difference") != 0))


def approx_invoice_gross_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of invoice gross per year (values present in the data)."""
    q = F.percentile_approx("invoice_gross", [0.5, 0.9, 0.99], accuracy)
    return (invoices.withColumn("year", year_of("first_date_key")).groupBy("year")
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("__q"))
            .select("year", "invoices",
                    *[F.col("__q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_distinct_customers_by_region_month(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per region and month (at least 1)."""
    return (enriched.groupBy("region", "year", "month")
            .agg(F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1)).cast("long").alias("customers")))


# --------------------------------------------------------------------------- calendar-based

def day_type_consumption(enriched: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean litres per calendar day by day type over the sales period (days without sales count as 0)."""
    daily = enriched.groupBy("date_key").agg(F.sum("litres").alias("day_litres"))
    day_type = (F.when(F.col("is_holiday"), F.lit("holiday"))
                .when(F.col("is_weekend"), F.lit("weekend")).otherwise(F.lit("weekday")))
    # The sales period is read off the joined calendar, a few thousand rows.
    sold = F.when(F.col("day_litres").isNotNull(), F.col("date_key"))
    calendar = Window.partitionBy(F.lit(1))
    return (dim_date.join(daily, "date_key", "left")
            .withColumn("__lo", F.min(sold).over(calendar)).withColumn("__hi", F.max(sold).over(calendar))
            .where(F.col("date_key").between(F.col("__lo"), F.col("__hi")))
            .withColumn("day_type", day_type)
            .groupBy("day_type")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.coalesce(F.sum("day_litres"), F.lit(0)).cast(SUM_LITRES_TYPE).alias("litres"))
            .withColumn("avg_litres", F.col("litres").cast("double") / F.col("days")))


def _category_months(enriched: DataFrame) -> DataFrame:
    """Per category and month index t (0 = first month of the sales period): exact litres; n months total."""
    monthly = (enriched.groupBy("category", "year", "month").agg(_litres_sum().alias("litres"))
               .withColumn("__m", F.col("year") * 12 + F.col("month") - 1))
    months = Window.partitionBy(F.lit(1))  # a row per category and month
    return (monthly
            .withColumn("__first", F.min("__m").over(months))
            .withColumn("t", (F.col("__m") - F.col("__first")).cast("long"))
            .withColumn("n", (F.max("__m").over(months) - F.col("__first") + 1).cast("long")))


def category_litres_trend(enriched: DataFrame) -> DataFrame:
    """Least-squares line through monthly litres per category, months without sales counting as 0.

    Only months with sales contribute to the sums of y and t*y; the sums of t
    and t^2 over all n months have closed forms, so no month grid is built.
    """
    return _trend(_category_months(enriched)).select("category", "months", "slope", "intercept", "next_month_litres")


def _trend(per_month: DataFrame) -> DataFrame:
    sums = per_month.groupBy("category").agg(
        F.first("n").alias("months"), F.first("__first").alias("__first"),
        F.sum(F.col("litres").cast("double")).alias("sy"),
        F.sum(F.col("t") * F.col("litres").cast("double")).alias("sty"))
    n = F.col("months").cast("double")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return (sums.withColumn("slope", slope)
            .withColumn("intercept", (F.col("sy") - F.col("slope") * st) / n)
            .select("category", "months", "slope", "intercept", "__first",
                    (F.col("intercept") + F.col("slope") * n).alias("next_month_litres")))


def category_seasonal_forecast(enriched: DataFrame, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months of litres per category: linear trend times a monthly seasonal index.

    The seasonal index of a calendar month is the mean, over the months of the
    sales period that fall in it, of actual litres divided by the fitted trend
    (months without sales count as 0 litres); it is 1 where the trend is not
    positive. Forecast = trend(t) x index(month of t).
    """
    per_month = _category_months(enriched)
    trend = _trend(per_month).withColumnRenamed("months", "n")
    grid = (trend
            .withColumn("t", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))))
    actual = per_month.select("category", "t", "litres")
    fitted = (grid.join(actual, ["category", "t"], "left")
              .withColumn("__fit", F.col("intercept") + F.col("slope") * F.col("t"))
              .withColumn("__cal_month", ((F.col("__first") + F.col("t")) % 12 + 1).cast("int"))
              .withColumn("__ratio", F.when(F.col("__fit") > 0,
                                            F.coalesce(F.col("litres").cast("double"), F.lit(0.0)) / F.col("__fit"))))
    index = fitted.groupBy("category", "__cal_month").agg(
        F.coalesce(F.avg("__ratio"), F.lit(1.0)).alias("seasonal_index"))
    future = (trend
              .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
              .withColumn("t", F.col("n") - 1 + F.col("horizon"))
              .withColumn("__abs", F.col("__first") + F.col("t"))
              .withColumn("__cal_month", (F.col("__abs") % 12 + 1).cast("int"))
              .withColumn("year", (F.floor(F.col("__abs") / 12)).cast("int"))
              .withColumn("trend_litres", F.col("intercept") + F.col("slope") * F.col("t")))
    return (future.join(index, ["category", "__cal_month"], "left")
            .withColumn("seasonal_index", F.coalesce("seasonal_index", F.lit(1.0)))
            .select("category", "horizon", "year", F.col("__cal_month").alias("month"), "trend_litres",
                    "seasonal_index",
                    F.greatest(F.col("trend_litres") * F.col("seasonal_index"), F.lit(0.0)).alias("forecast_litres")))


# --------------------------------------------------------------------------- stock

def enriched_stock(fact_inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Inventory fact rows with product id and category, year and month."""
    product = dim_product.select("product_key", "product_id", "category", "container")
    return (fact_inventory.join(product, "product_key", "left")
            .withColumn("year", year_of()).withColumn("month", month_of()))


def slice_stock(stock: DataFrame, years: Iterable[int] | None = None, categories: Iterable[str] | None = None,
                containers: Iterable[str] | None = None, products: Iterable[str] | None = None) -> DataFrame:
    """The slicer applied to stock rows. Region and customer type do not reach the inventory fact,
    so those filters have no stock counterpart; the others work as in ``slice_star``."""
    return slice_star(stock, years=years, categories=categories, containers=containers, products=products)


def stock_by_category(stock: DataFrame, grain: str = "month") -> DataFrame:
    """Each product's rows on its latest snapshot day of the period, summed per category; no carry-forward."""
    period = ["year", "month"] if grain == "month" else ["year"]
    latest = F.max("date_key").over(Window.partitionBy("product_key", *period))
    return (stock.withColumn("__last", latest).where(F.col("date_key") == F.col("__last"))
            .groupBy("category", *period).agg(F.sum("stock").cast("long").alias("stock")))


def stock_closing_by_product_month(stock: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id", "year", "month")
    return (stock.withColumn("__last", F.max("date_key").over(w))
            .groupBy("product_id", "year", "month")
            .agg(date_from_key(F.max("__last")).alias("last_date"),
                 F.sum(F.when(F.col("date_key") == F.col("__last"), F.col("stock"))).cast("long").alias("stock"),
                 F.count(F.lit(1)).alias("snapshots")))


def negative_stock_snapshots(stock: DataFrame) -> DataFrame:
    return stock.where(F.col("stock") < 0).select(
        "product_id", date_from_key("date_key").alias("stock_date"), "stock")


def stock_outs_by_product_month(stock: DataFrame) -> DataFrame:
    """Average level, lowest level and days out of stock per product and month, between snapshots too.

    A snapshot's level (all of the product's rows that day) holds until the
    product's next one, the last until the latest day in stock. These stretches
    are cut at the months' ends and weighed by their days, so no row per day is made.
    """
    last = stock.agg(date_from_key(F.max("date_key"))).scalar()
    levels = stock.groupBy("product_id", "date_key").agg(F.sum("stock").cast("long").alias("level")) \
        .select("product_id", date_from_key("date_key").alias("day"), "level")
    following = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    stretches = levels.withColumn("until", F.coalesce(following, F.date_add(last, 1)))
    parts = stretches.withColumn("start", F.explode(F.sequence(
        F.trunc("day", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month"))))
    days = F.datediff(F.least("until", F.add_months("start", 1)), F.greatest("day", "start")).cast("long")
    return parts.withColumn("days", days) \
        .groupBy("product_id", F.year("start").alias("year"), F.month("start").alias("month")).agg(
            F.sum("days").alias("days"), F.count_if(F.col("day") >= F.col("start")).alias("snapshot_days"),
            (F.sum(F.col("level") * F.col("days")) / F.sum("days")).alias("average_stock"),
            F.min("level").alias("lowest_stock"),
            F.coalesce(F.sum(F.when(F.col("level") <= 0, F.col("days"))), F.lit(0)).cast("long").alias("days_out"))
