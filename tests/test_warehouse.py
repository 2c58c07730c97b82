"""Full build: constraints, repeatability and publishing only complete builds."""
import pytest

from barrelhouse.plans import warehouse as wh
from barrelhouse.session import new_work_dir
from barrelhouse.sources.raw import load_raw_tables
from tests.helpers import bag


@pytest.fixture(scope="module")
def built(spark, smoke_dir):
    root = new_work_dir(spark, "test-warehouse")
    counts = {r.table_name: r.row_count for r in wh.build_warehouse(load_raw_tables(spark, smoke_dir), root).collect()}
    return root, counts


def test_build_counts_and_constraints(spark, built):
    root, counts = built
    assert set(counts) == set(wh.TABLE_NAMES)
    assert counts["dim_date"] == 2922
    published = wh.read_published(spark, root)
    assert {n: df.count() for n, df in published.tables().items()} == counts
    checks = wh.constraint_violations(published.tables()).collect()
    assert len(checks) == 24 and all(r.violations == 0 for r in checks)
    assert spark.table("fact_sales").count() == counts["fact_sales"]


def test_second_build_gives_same_rows(spark, built, smoke_dir):
    root, _ = built
    first = wh.read_published(spark, root)
    wh.build_warehouse(load_raw_tables(spark, smoke_dir), root, register=False)
    second = wh.read_published(spark, root)
    for name in ("dim_customer", "dim_product", "dim_employee", "dim_date", "dim_sale_geo", "fact_inventory"):
        assert bag(getattr(first, name)) == bag(getattr(second, name)), name
    assert bag(first.fact_sales, ("sales_key",)) == bag(second.fact_sales, ("sales_key",))


def test_failed_build_keeps_previous_tables(spark, built, smoke_dir):
    root, counts = built
    raw = load_raw_tables(spark, smoke_dir)
    # A made-up product without a description, which the product table requires.
    nameless = spark.createDataFrame([("AAA1", None, "1 L", "b")], raw.product_catalog.schema)
    with pytest.raises(wh.ConstraintViolation):
        wh.build_warehouse(raw.replace(product_catalog=raw.product_catalog.unionByName(nameless)), root, register=False)
    assert wh.read_published(spark, root).fact_sales.count() == counts["fact_sales"]


def test_dimension_keys_agree_with_facts(spark, built):
    root, _ = built
    published = wh.read_published(spark, root)
    orphans = published.fact_sales.join(published.dim_product, "product_key", "left_anti").count()
    assert orphans == 0
