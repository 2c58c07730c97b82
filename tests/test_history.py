"""Versions of customer records over several deliveries."""
import datetime as dt
import decimal

import pytest

from barrelhouse.plans import history
from barrelhouse.session import new_work_dir

FIRST, SECOND, THIRD = dt.date(2008, 1, 1), dt.date(2008, 6, 1), dt.date(2009, 1, 1)
RECORD = ", ".join(f"{c} {'date' if c == 'birth_date' else 'string'}" for c in history.RECORD_COLUMNS)


def customer(name, city):
    return name, None, None, "Retail", city, None, "1"


def versions(df):
    return {(r["customer_id"], r["city"], r["valid_from"], r["valid_to"]) for r in df.collect()}


@pytest.fixture(scope="module")
def store(spark):
    root = new_work_dir(spark, "customer-history")
    for day, rows in ((FIRST, [customer("a", "X"), customer("b", "X"), customer("b", "X"), customer("c", "X")]),
                      (SECOND, [customer("a", "Y"), customer("b", "X")]),
                      (THIRD, [customer("a", "X"), customer("b", "x"), customer(None, "Z")])):
        history.add_customer_delivery(history.open_history(spark, root), spark.createDataFrame(rows, RECORD), day)
    return history.open_history(spark, root)


def test_moves_returns_and_leavers(store):
    end_of_may, end_of_year = dt.date(2008, 5, 31), dt.date(2008, 12, 31)
    assert versions(history.customer_versions(store)) == {
        ("a", "X", FIRST, end_of_may), ("a", "Y", SECOND, end_of_year), ("a", "X", THIRD, None),
        ("b", "X", FIRST, end_of_year), ("b", "x", THIRD, None), ("c", "X", FIRST, end_of_may), (None, "Z", THIRD, None)}
    assert history.customer_versions(store).count() == 7


def test_a_delivery_added_again_changes_nothing_and_an_older_one_is_refused(spark, store):
    parts, rows = set(store.parts), spark.createDataFrame([customer("a", "X")], RECORD)
    history.add_customer_delivery(store, rows, THIRD)
    assert store.parts == parts
    with pytest.raises(ValueError, match="already reaches 2009-01-01"):
        history.add_customer_delivery(store, rows, SECOND)


def test_litres_go_to_the_version_in_force(spark, store):
    lines = [("A ", "p", dt.date(2008, 5, 31), 2), ("a", "P ", SECOND, 3), ("a", "p", dt.date(2009, 8, 1), 5),
             ("a", "unknown", SECOND, 7), (None, "p", THIRD, 9), ("b", "p", dt.date(2007, 1, 1), 9)]
    priced = spark.createDataFrame(lines, "customer_id string, product_id string, sale_date date, quantity int")
    products = spark.createDataFrame([("p", decimal.Decimal("0.5")), ("p", decimal.Decimal("1.25"))],
                                     "product_id string, capacity_litres decimal(10,3)")
    found = history.litres_by_version(history.customer_versions(store), priced, products).collect()
    assert len(found) == 7
    assert {(r["customer_id"], r["valid_from"]): float(r["litres"]) for r in found if r["litres"]} == {
        ("a", FIRST): 3.5, ("a", SECOND): 5.25, ("a", THIRD): 8.75}
