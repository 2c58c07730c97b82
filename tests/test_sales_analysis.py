"""Reports that answer new questions from the sales lines, against hand-made and brute-force results."""
import itertools
import random
from collections import Counter

import pytest

from barrelhouse import jobs
from barrelhouse.operators import share_below
from barrelhouse.plans import baskets, customers, reports
from tests.helpers import bag


@pytest.mark.parametrize("block", [2, 1000])
def test_pairs_of_a_large_invoice_are_all_counted(spark, block):
    rng = random.Random(4)
    rows = [(f"i{rng.randrange(9)}", f"p{rng.randrange(30)}", rng.choice([-1, 0, 1, 5])) for _ in range(400)]
    found = baskets.products_bought_together(spark.createDataFrame(rows, "invoice_id string, product_id string, units int"), block)
    held = {}
    for invoice, product, units in rows:
        if units > 0:
            held.setdefault(invoice, set()).add(product)
    both = Counter(pair for products in held.values() for pair in itertools.combinations(sorted(products), 2))
    single = Counter(p for products in held.values() for p in products)
    assert {(r["product_a"], r["product_b"]): (r["invoices_both"], r["invoices_a"], r["invoices_b"]) for r in found.collect()} \
        == {(a, b): (n, single[a], single[b]) for (a, b), n in both.items()}
    assert all(abs(r["lift"] - r["invoices_both"] * len(held) / r["invoices_a"] / r["invoices_b"]) < 1e-12 for r in found.collect())


def test_cohorts_of_three_customers(spark):
    rows = [(1, "a", 2008, 11, 2.0), (2, "a", 2008, 11, 1.0), (1, "a", 2009, 1, 4.0), (3, "b", 2008, 11, 1.0),
            (4, "c", 2009, 1, 1.0), (-1, "Unknown", 2008, 1, 9.0)]
    sales = spark.createDataFrame(rows, "customer_key int, customer_id string, year int, month int, litres double")
    found = customers.customer_retention_cohorts(sales).collect()
    assert {(str(r[0]), *r[1:5], float(r[5])) for r in found} == {
        ("2008-11-01", 0, 2, 2, 1.0, 4.0), ("2008-11-01", 2, 2, 1, 0.5, 4.0), ("2009-01-01", 0, 1, 1, 1.0, 1.0)}


def test_share_below_counts_smaller_values(spark):
    rng = random.Random(1)
    values = [rng.choice([rng.randrange(10), rng.randrange(10**12)]) for _ in range(3000)]
    ranked = share_below(spark.createDataFrame([(v,) for v in values], "v bigint"), "v", "fifth", 5).collect()
    order, total = sorted(values), len(values)
    below = {v: order.index(v) for v in set(values)}
    assert Counter((r["v"], r["fifth"]) for r in ranked) == Counter((v, 5 * below[v] // total) for v in values)


def test_cube_answers_other_reports(spark, smoke_dir):
    cube = jobs.dashboard_sales_cube(spark, smoke_dir)
    assert bag(reports.monthly_consumption(cube)) == bag(jobs.monthly_consumption(spark, smoke_dir))
    assert bag(reports.top_products(cube)) == bag(jobs.top_products_by_region(spark, smoke_dir))
    assert bag(reports.container_mix_monthly(cube)) == bag(jobs.container_mix_monthly(spark, smoke_dir))
    assert bag(reports.sliced_top_products(cube)) == bag(jobs.sliced_top_products(spark, smoke_dir))


def test_reconciliation_adds_up_to_the_fact(spark, smoke_dir):
    rows = jobs.sales_load_reconciliation(spark, smoke_dir).collect()
    assert all(r["lines"] == r["unpriced"] + r["uncatalogued"] + r["loaded"] for r in rows)
    assert sum(r["fact_rows"] for r in rows) == jobs.sales_fact(spark, smoke_dir).count()
