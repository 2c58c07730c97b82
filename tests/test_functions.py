import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barrelhouse.functions import (business_key, customer_birth_date, date_key, day_name,
                                   discount_amount, initial_code, is_weekend, month_name,
                                   net_amount, serial_to_date, strict_date_prefix, strict_int,
                                   try_date_prefix, us_date)


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [
    ("39814.75", dt.date(2009, 1, 1)), ("39814", dt.date(2009, 1, 1)), (" 39814 ", dt.date(2009, 1, 1)),
    ("DATE", None), ("12/25/2008", None), ("", None), (None, None), ("-5", None)])
def test_serial_dates(spark, text, expected):
    assert one(spark, serial_to_date("v"), text) == expected


def test_calendar_parts(spark):
    d = F.lit("2009-01-25").cast("date")
    row = spark.range(1).select(date_key(d).alias("k"), month_name(d).alias("m"), day_name(d).alias("n"),
                                is_weekend(d).alias("w"), F.quarter(d).alias("q")).first()
    assert (row.k, row.m, row.n, row.w, row.q) == (20090125, "January", "Sunday", True, 1)


@pytest.mark.parametrize("text,expected", [
    (" female", "F"), ("male", "M"), ("", ""), ("   ", ""), (None, None)])
def test_gender_initial(spark, text, expected):
    assert one(spark, initial_code("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("02/30/2003", None), ("04/31/2001", None), ("9/3/1988", dt.date(1988, 9, 3)),
    ("09/13/1988", dt.date(1988, 9, 13)), ("  4/5/2001 ", dt.date(2001, 4, 5)), ("4/5/01", None),
    ("unknown", None), ("", None)])
def test_lenient_us_dates(spark, text, expected):
    assert one(spark, us_date("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1960-11-13", dt.date(1960, 11, 13)), ("8/6/1946", dt.date(1946, 8, 6)),
    ("19471110", dt.date(1947, 11, 10)), (" 1974-10-30 ", dt.date(1974, 10, 30)),
    ("n/a", None), ("1960-02-30", None), (None, None)])
def test_customer_birth_dates(spark, text, expected):
    assert one(spark, customer_birth_date("v"), text) == expected


def test_stock_date_prefix(spark):
    assert one(spark, try_date_prefix("v", "MM/dd/yyyy"), "01/05/2003 12:00:00 a.m.") == dt.date(2003, 1, 5)
    assert one(spark, strict_int("v"), " -4 ") == -4


def test_strict_parsers_fail_the_job(spark):
    with pytest.raises(Exception, match="unreadable quantity"):
        spark.createDataFrame([("abc",)], "v string").select(strict_int("v", "quantity")).collect()
    with pytest.raises(Exception, match="unreadable stock_date"):
        spark.createDataFrame([("1/5/2003 1:00",)], "v string").select(
            strict_date_prefix("v", "MM/dd/yyyy", what="stock_date")).collect()


def test_business_key_keeps_leading_spaces(spark):
    assert one(spark, business_key("v"), "p1  ") == "P1"
    assert one(spark, business_key("v"), " P1") == " P1"


def test_discount_and_net_round_separately(spark):
    row = spark.range(1).select(
        discount_amount(F.lit("10.05").cast("decimal(18,4)"), F.lit("10").cast("decimal(5,2)")).alias("d"),
        net_amount(F.lit("10.05").cast("decimal(18,4)"), F.lit("10").cast("decimal(5,2)")).alias("n")).first()
    assert (row.d, row.n) == (Decimal("1.01"), Decimal("9.05"))
    # 0.0505 at 9.90% is 0.0049995: one rounding gives 0.00
    row = spark.range(1).select(discount_amount(F.lit("0.0505").cast("decimal(18,4)"),
                                                F.lit("9.90").cast("decimal(5,2)")).alias("d")).first()
    assert row.d == Decimal("0.00")
