"""Dimension builders: geography (two roles), calendar, product, employee, customer.

Each builder is a plain function from raw DataFrames to a dimension
DataFrame. Surrogate keys come from ``assign_surrogate_keys`` and are therefore
the same every time a dimension is computed from the same input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barrelhouse.functions import (clean_text, customer_birth_date, date_key,
                                   date_parts, day_name, initial_code, is_blank, is_weekend,
                                   month_name, serial_to_date, us_date)
from barrelhouse.functions.money import CAPACITY_TYPE
from barrelhouse.operators import (UNKNOWN_KEY, assign_surrogate_keys,
                                   classify, date_spine)
from barrelhouse.plans import product_rules as rules

UNKNOWN_LABEL = "Unknown"

# Calendar span of the warehouse: the sales and stock periods with margin.
CALENDAR_START = dt.date(2002, 1, 1)
CALENDAR_END = dt.date(2009, 12, 31)

GEO_COLUMNS = ["city", "state", "postal_code", "sales_region"]


def unknown_member(spark: SparkSession, values: tuple, ddl: str) -> DataFrame:
    """The unknown member's row, as a plan whose size Spark knows, so that the dimension can still be broadcast."""
    return spark.range(1).select(*[F.lit(value).cast(column.dataType).alias(column.name)
                                   for value, column in zip(values, StructType.fromDDL(ddl), strict=True)])


# --------------------------------------------------------------------------- geography

def geography_rows(geo_places: DataFrame) -> DataFrame:
    """Distinct cleaned places: rows with a null postal code dropped, text trimmed and cut.

    Rows that differ only in letter case count once; one spelling is kept.
    A blank postal code stays as ''.
    """
    cleaned = geo_places.where(F.col("postal_code").isNotNull()).select(
        clean_text("city", 100).alias("city"),
        clean_text("state", 100).alias("state"),
        clean_text("postal_code", 20).alias("postal_code"),
        clean_text("sales_region", 50).alias("sales_region"))
    spelling = F.min(F.struct(*[F.col(c) for c in GEO_COLUMNS])).alias("row")
    return (cleaned
            .groupBy(*[F.lower(F.col(c)).alias(f"__{c}") for c in GEO_COLUMNS])
            .agg(spelling)
            .select(*[F.col(f"row.{c}").alias(c) for c in GEO_COLUMNS]))


def geography_dimension(geo_places: DataFrame, key_col: str = "geo_key") -> DataFrame:
    """Geography with dense keys from 1 and the unknown member -1 ('Unknown' in every text column)."""
    keyed = assign_surrogate_keys(geography_rows(geo_places), key_col)
    unknown = unknown_member(
        geo_places.sparkSession, (UNKNOWN_KEY, UNKNOWN_LABEL, UNKNOWN_LABEL, UNKNOWN_LABEL, UNKNOWN_LABEL),
        f"{key_col} long, city string, state string, postal_code string, sales_region string")
    return keyed.unionByName(unknown)


def role_playing(geo_dim: DataFrame, key_col: str, role_key: str) -> DataFrame:
    """The same geography rows under another key name (customer and sale geography)."""
    return geo_dim.withColumnRenamed(key_col, role_key)


# --------------------------------------------------------------------------- calendar

def holiday_dates(holiday_sheet: DataFrame) -> DataFrame:
    """Distinct days flagged by the holiday sheet: numeric serial and a holiday name."""
    return (holiday_sheet
            .where(F.col("holiday_name").isNotNull())
            .select(serial_to_date("holiday_date").alias("date"))
            .where(F.col("date").isNotNull())
            .distinct())


def date_dimension(spark: SparkSession, holiday_sheet: DataFrame,
                   start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day with key, parts, English names and holiday and weekend flags.

    Two holidays on one day still give one row: holidays are reduced to
    distinct days before the join.
    """
    days = date_spine(spark, start, end)
    flagged = holiday_dates(holiday_sheet).withColumn("is_holiday", F.lit(True))
    parts = date_parts("date")
    return (days.join(flagged, "date", "left")
            .select(date_key("date").alias("date_key"),
                    F.col("date"),
                    parts["year"].alias("year"),
                    parts["quarter"].alias("quarter"),
                    parts["month"].alias("month"),
                    month_name("date").alias("month_name"),
                    parts["day"].alias("day"),
                    day_name("date").alias("day_name"),
                    F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
                    is_weekend("date").alias("is_weekend")))


# --------------------------------------------------------------------------- product

def product_attributes(detail: F.Column, package: F.Column) -> dict[str, F.Column]:
    """Category, presentation, container, diet flag and capacity from description and package."""
    presentation = classify(package, [(p, label) for p, label, _ in rules.PRESENTATION_RULES],
                            F.coalesce(clean_text(package, 50), F.lit(rules.PRESENTATION_UNSPECIFIED)))
    capacity = classify(package, [(p, litres) for p, _, litres in rules.PRESENTATION_RULES],
                        rules.UNKNOWN_CAPACITY)
    diet = None
    for pattern in rules.DIET_PATTERNS:
        test = detail.ilike(pattern)
        diet = test if diet is None else (diet | test)
    return {
        "category": classify(detail, rules.CATEGORY_RULES, rules.CATEGORY_OTHER),
        "presentation": presentation,
        "container": classify(package, rules.CONTAINER_RULES, rules.CONTAINER_UNSPECIFIED),
        "is_diet": F.coalesce(diet, F.lit(False)),
        "capacity_litres": capacity.cast(CAPACITY_TYPE),
    }


def product_rows(product_catalog: DataFrame) -> DataFrame:
    """Catalogue rows with an id, cleaned and classified; repeated ids and rows each stay."""
    attrs = product_attributes(F.col("detail"), F.col("package"))
    return (product_catalog
            .where(~is_blank("product_id"))
            .select(clean_text("product_id", 50).alias("product_id"),
                    clean_text("detail", 150).alias("detail"),
                    *[attrs[c].alias(c) for c in
                      ("category", "presentation", "container", "is_diet", "capacity_litres")]))


def product_dimension(product_catalog: DataFrame) -> DataFrame:
    return assign_surrogate_keys(product_rows(product_catalog), "product_key")


# --------------------------------------------------------------------------- employee

EMPLOYEE_COLUMNS = ["employee_key", "employee_id", "full_name", "gender", "category",
                    "hire_date", "birth_date", "education"]


def employee_rows(employee_sheet: DataFrame) -> DataFrame:
    """Sheet rows with an id, trimmed, one-letter gender, dates parsed leniently."""
    return (employee_sheet
            .where(~is_blank("employee_id"))
            .select(clean_text("employee_id", 50).alias("employee_id"),
                    clean_text("full_name", 150).alias("full_name"),
                    initial_code("gender").alias("gender"),
                    clean_text("category", 50).alias("category"),
                    us_date("employment_date").alias("hire_date"),
                    us_date("birth_date").alias("birth_date"),
                    clean_text("education_level", 50).alias("education")))


def employee_dimension(employee_sheet: DataFrame) -> DataFrame:
    keyed = assign_surrogate_keys(employee_rows(employee_sheet), "employee_key")
    unknown = unknown_member(
        employee_sheet.sparkSession, (UNKNOWN_KEY, UNKNOWN_LABEL, UNKNOWN_LABEL, None, None, None, None, None),
        "employee_key long, employee_id string, full_name string, gender string, category string, "
        "hire_date date, birth_date date, education string")
    return keyed.unionByName(unknown)


# --------------------------------------------------------------------------- customer

RETAIL = "Retail"
WHOLESALE = "Wholesale"
CUSTOMER_COLUMNS = ["customer_key", "customer_id", "full_name", "birth_date", "customer_type",
                    "customer_geo_key"]


def unified_customers(retail: DataFrame, wholesale: DataFrame) -> DataFrame:
    """Tagged union of both customer files with cleaned text and leniently parsed birth dates."""
    retail_rows = retail.select(
        clean_text("customer_id", 50).alias("customer_id"),
        clean_text("full_name", 150).alias("full_name"),
        customer_birth_date("birth_date").alias("birth_date"),
        F.lit(RETAIL).alias("customer_type"),
        clean_text("city").alias("city"),
        clean_text("state_province").alias("state_province"),
        clean_text("postal_code").alias("postal_code"))
    wholesale_rows = wholesale.select(
        clean_text("customer_id", 50).alias("customer_id"),
        clean_text("company_name", 150).alias("full_name"),
        F.lit(None).cast("date").alias("birth_date"),
        F.lit(WHOLESALE).alias("customer_type"),
        clean_text("city").alias("city"),
        clean_text("state_province").alias("state_province"),
        clean_text("postal_code").alias("postal_code"))
    return retail_rows.unionByName(wholesale_rows)


def resolve_customer_geography(customers: DataFrame, geo_dim: DataFrame,
                               geo_key: str = "geo_key",
                               out_col: str = "customer_geo_key") -> DataFrame:
    """Attach the key of every real place whose city and state equal the customer's, ignoring case.

    Postal code is not compared, so a city listed with two postal codes gives
    the customer two rows. No match gives one row with -1.
    """
    places = (
        geo_dim.where(F.col(geo_key) != UNKNOWN_KEY).select(
            F.lower("city").alias("__city"), F.lower("state").alias("__state"),
            F.col(geo_key).alias(out_col)))
    cond = ((F.lower(customers["city"]) == places["__city"])
            & (F.lower(customers["state_province"]) == places["__state"]))
    return (customers.join(places, cond, "left")
            .drop("__city", "__state")
            .withColumn(out_col, F.coalesce(F.col(out_col), F.lit(UNKNOWN_KEY).cast("long"))))


def customer_dimension(retail: DataFrame, wholesale: DataFrame, geo_dim: DataFrame,
                       geo_key: str = "geo_key") -> DataFrame:
    rows = resolve_customer_geography(unified_customers(retail, wholesale), geo_dim, geo_key)
    rows = rows.select("customer_id", "full_name", "birth_date", "customer_type", "customer_geo_key")
    keyed = assign_surrogate_keys(rows, "customer_key")
    unknown = unknown_member(
        retail.sparkSession, (UNKNOWN_KEY, UNKNOWN_LABEL, UNKNOWN_LABEL, None, UNKNOWN_LABEL, UNKNOWN_KEY),
        "customer_key long, customer_id string, full_name string, birth_date date, "
        "customer_type string, customer_geo_key long")
    return keyed.unionByName(unknown)


def customer_sale_geography(customer_dim: DataFrame, customer_geo: DataFrame, sale_geo: DataFrame,
                            customer_geo_key: str = "customer_geo_key",
                            sale_geo_key: str = "sale_geo_key") -> DataFrame:
    """Per customer row, its type and the sale-geography key(s) equal to its place in city, state and postal code.

    The sale geography is the customer's own geography in its second role;
    a place listed under two regions gives two keys. Customers without a
    place get -1. Built once at dimension size, then joined to the fact by
    customer key.
    """
    def place(df: DataFrame, key: str) -> DataFrame:
        return df.where(F.col(key) != UNKNOWN_KEY).select(
            F.col(key), F.lower("city").alias("__city"), F.lower("state").alias("__state"),
            F.lower("postal_code").alias("__postal"))

    addr = ["__city", "__state", "__postal"]
    mapping = place(customer_geo, customer_geo_key).join(place(sale_geo, sale_geo_key), addr).select(
        customer_geo_key, sale_geo_key)
    customers = customer_dim.where(F.col("customer_key") != UNKNOWN_KEY).select(
        "customer_key", "customer_id", "customer_type", customer_geo_key)
    return (customers.join(mapping, customer_geo_key, "left")
            .withColumn(sale_geo_key, F.coalesce(F.col(sale_geo_key), F.lit(UNKNOWN_KEY).cast("long")))
            .select("customer_key", "customer_id", "customer_type", sale_geo_key))
