"""Price-history views: the price list on a day, the change log, and how sales respond to changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelhouse.functions import business_key
from barrelhouse.operators import covers
from barrelhouse.plans.pricing import price_intervals, typed_prices


def price_list_as_of(price_history: DataFrame, day: dt.date | str) -> DataFrame:
    """For each product priced on or before ``day``: every price row of its latest such date."""
    d = F.lit(str(day)).cast("date")
    return (price_intervals(price_history)
            .where(covers(d, F.col("valid_from"), F.col("valid_to")))
            .select("product_id", F.col("valid_from").alias("price_date"), "unit_price"))


def price_change_log(price_history: DataFrame) -> DataFrame:
    """Distinct (product, date, price) with the highest price of the product's previous date and the change in %."""
    distinct = typed_prices(price_history).distinct()
    per_day = distinct.groupBy("product_id", "price_date").agg(F.max("unit_price").alias("__day_max"))
    previous = per_day.withColumn(
        "previous_price",
        F.lag("__day_max").over(Window.partitionBy("product_id").orderBy("price_date"))).drop("__day_max")
    change = F.when(F.col("previous_price") != 0,
                    (F.col("unit_price") - F.col("previous_price")).cast("double")
                    / F.col("previous_price").cast("double") * 100)
    return (distinct.join(previous, ["product_id", "price_date"])
            .select("product_id", "price_date", "unit_price", "previous_price", change.alias("change_pct")))


def price_change_response(lines: DataFrame, price_history: DataFrame, days: int = 28) -> DataFrame:
    """Units of a product in the ``days`` before and after each price change, beside those of all other lines.

    ``response`` is the product's change relative to the others' (1: it moved like
    the rest). The lines are read once and reduced to units per product and day
    and per day; each change then looks up the days around it.
    """
    units = lines.select(F.col("sale_date").alias("day"), business_key("product_id").alias("ref"), "quantity") \
        .rollup("day", "ref").agg(F.sum("quantity").alias("units"), F.grouping("ref").cast("int").alias("all_products")) \
        .where(F.col("day").isNotNull())
    change = ["product_id", "price_date", "previous_price", "unit_price"]
    asked = price_change_log(price_history).where(F.col("previous_price") != F.col("unit_price")).select(
        *change, F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset")) \
        .withColumn("everything", F.explode(F.array(F.lit(0), F.lit(1))))
    same = ((units["day"] == F.date_add(asked["price_date"], asked["offset"])) & (units["all_products"] == asked["everything"])
            & units["ref"].eqNullSafe(F.when(asked["everything"] == 0, asked["product_id"])))

    def total(everything: int, after: bool) -> Column:
        period = F.col("offset") >= 0 if after else F.col("offset") < 0
        return F.coalesce(F.sum(F.when((F.col("everything") == everything) & period, F.col("units"))), F.lit(0)).cast("long")

    sums = asked.join(units, same, "left").groupBy(*change).agg(
        total(0, False).alias("units_before"), total(0, True).alias("units_after"),
        total(1, False).alias("all_before"), total(1, True).alias("all_after"))
    found = sums.withColumn("others_before", F.col("all_before") - F.col("units_before")) \
        .withColumn("others_after", F.col("all_after") - F.col("units_after"))
    response = F.try_divide(F.try_divide("units_after", "units_before"), F.try_divide("others_after", "others_before"))
    return found.select(*change, "units_before", "units_after", "others_before", "others_after", response.alias("response"))
