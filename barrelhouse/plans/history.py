"""The customer file over time: every version of a record, with the days it was in force.

Each delivery holds all customers as they are on its day. Versions still in
force are stored apart from past ones, so a delivery rewrites only the former
and adds to the latter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.functions import business_key
from barrelhouse.functions.money import CAPACITY_TYPE
from barrelhouse.plans.reports import SUM_LITRES_TYPE
from barrelhouse.sources.store import TableStore

_RECORD = ("customer_id string, full_name string, birth_date date, customer_type string, "
           "city string, state_province string, postal_code string")
RECORD_COLUMNS = [part.split()[0] for part in _RECORD.split(", ")]
HISTORY_TYPES = {"versions_in_force": f"{_RECORD}, valid_from date", "past_versions": f"{_RECORD}, valid_from date, valid_to date",
                 "delivery_days": "day date"}


def open_history(spark: SparkSession, root: str) -> TableStore:
    return TableStore.open(spark, root, HISTORY_TYPES)


def add_customer_delivery(store: TableStore, records: DataFrame, day: dt.date) -> DataFrame:
    """Bring the history up to the delivery of ``day`` and return all versions.

    A record that is new or back again begins a version; one that is missing or
    changed ends its version on the day before. Records sent twice count once,
    nulls are equal, and case matters. A delivery that was added before changes
    nothing; one that is older than the latest is refused.
    """
    latest = store.read("delivery_days").agg(F.max("day")).first()[0]
    if latest == day:
        return customer_versions(store)
    if latest and latest > day:
        raise ValueError(f"the history already reaches {latest}, after the delivery of {day}")
    delivered = records.select(*RECORD_COLUMNS, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("sent"))
    # A grouping takes nulls as equal, which a join on seven columns would not.
    states = store.read("versions_in_force").withColumn("sent", F.lit(False)).unionByName(delivered) \
        .groupBy(*RECORD_COLUMNS).agg(F.max("valid_from").alias("valid_from"), F.max("sent").alias("sent"))
    ended = states.where(~F.col("sent")).select(*RECORD_COLUMNS, "valid_from", F.date_sub(F.lit(day), 1).alias("valid_to"))
    in_force = states.where("sent").select(*RECORD_COLUMNS, F.coalesce("valid_from", F.lit(day)).alias("valid_from"))
    store.add("past_versions", ended)
    store.replace("versions_in_force", in_force)
    store.add("delivery_days", store.spark.createDataFrame([(day,)], HISTORY_TYPES["delivery_days"]))
    store.publish()
    return customer_versions(store)


def customer_versions(store: TableStore) -> DataFrame:
    """All versions; ``valid_to`` is null while a version is in force."""
    return store.read("past_versions").unionByName(store.read("versions_in_force"), allowMissingColumns=True)


def litres_by_version(versions: DataFrame, priced: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each version with the litres its customer bought while it was in force; 0 without sales.

    Sales are summed per customer and day first, so a customer with very many
    lines meets the versions with one row per day.
    """
    capacity = dim_product.groupBy(business_key("product_id").alias("product")) \
        .agg(F.sum(F.col("capacity_litres").cast(CAPACITY_TYPE)).cast("decimal(14,3)").alias("capacity"))
    daily = priced.join(capacity, business_key(priced["product_id"]) == capacity["product"]) \
        .groupBy(business_key("customer_id").alias("buyer"), "sale_date") \
        .agg(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("capacity")).alias("bought"))
    bought = ((business_key(versions["customer_id"]) == daily["buyer"]) & (daily["sale_date"] >= versions["valid_from"])
              & (versions["valid_to"].isNull() | (daily["sale_date"] <= versions["valid_to"])))
    return versions.join(daily, bought, "left").groupBy(*versions.columns) \
        .agg(F.coalesce(F.sum("bought"), F.lit(0)).cast(SUM_LITRES_TYPE).alias("litres"))
