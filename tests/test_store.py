"""Tables stored in declared types, by month, and changed together."""
import decimal

import pytest

from barrelhouse import jobs
from barrelhouse.plans import reports
from barrelhouse.plans import warehouse as wh
from barrelhouse.session import new_work_dir
from barrelhouse.sources.store import TableStore, conformed
from tests.helpers import bag
from tests.test_plans import formatted_plan

TYPES = {"sales": "id int, amount decimal(5,2)", "names": "id int, name string"}


def opened(spark, root):
    return TableStore.open(spark, root, TYPES, ("sales",))


def test_a_month_is_replaced_alone_and_seen_when_published(spark):
    root = new_work_dir(spark, "store")
    store = opened(spark, root)
    columns = "id int, amount decimal(5,2), year int, month int"
    rows = [(1, decimal.Decimal(1), 2008, 12), (2, decimal.Decimal(2), 2009, 1), (3, decimal.Decimal(3), 2009, 2)]
    store.add("sales", spark.createDataFrame(rows, columns))
    store.add("names", spark.createDataFrame([(1, "a")], TYPES["names"]))
    assert opened(spark, root).read("sales").isEmpty()
    store.publish()
    before = set(opened(spark, root).read("sales").inputFiles())

    change = opened(spark, root)
    change.replace("sales", spark.createDataFrame([(9, decimal.Decimal(9), 2009, 1)], columns), {(2009, 1)})
    change.add("names", spark.createDataFrame([(2, "b")], TYPES["names"]))
    assert {r["id"] for r in opened(spark, root).read("sales").collect()} == {1, 2, 3}
    change.publish()
    after = opened(spark, root)
    assert {r["id"] for r in after.read("sales").collect()} == {1, 9, 3} and after.read("names").count() == 2
    files = set(after.read("sales").inputFiles())
    assert {f for f in before if "month=1/" not in f} == files & before and len(files) == 3
    assert [r["id"] for r in after.read("sales", {(2008, 12)}).collect()] == [1]


def test_values_that_do_not_fit_fail(spark):
    df = spark.createDataFrame([(1, decimal.Decimal("12.34"))], "id bigint, amount decimal(9,4)")
    assert conformed(df, TYPES["sales"]).dtypes == [("id", "int"), ("amount", "decimal(5,2)")]
    for own, amount in ((1 << 40, "1"), (1, "12.345"), (1, "12345")):
        df = spark.createDataFrame([(own, decimal.Decimal(amount))], "id bigint, amount decimal(9,4)")
        with pytest.raises(Exception, match="does not fit"):
            conformed(df, TYPES["sales"]).collect()


def test_year_filter_reads_only_that_year(spark, smoke_dir):
    columns = jobs.typed_warehouse_tables(spark, smoke_dir).collect()
    assert len(columns) == 59 and all(r["nulls"] == 0 for r in columns if r["required"])
    kinds = {(r["table_name"], r["column_name"]): r["data_type"] for r in columns}
    assert kinds["fact_sales", "litres"] == "decimal(12,3)" and kinds["dim_date", "date"] == "date"
    published = wh.read_published(spark, jobs._warehouse(spark, smoke_dir).root)
    sliced = reports.slice_star(reports.enriched_sales(published), years=[2008])
    filters = [line for line in formatted_plan(sliced).splitlines() if "PartitionFilters" in line]
    assert any("year" in line and "2008" in line for line in filters)
    assert bag(reports.monthly_consumption(reports.enriched_sales(published))) == bag(jobs.monthly_consumption(spark, smoke_dir))
