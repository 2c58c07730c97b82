"""Physical plan checks: no Python on the hot path, no cartesian products, pruned scans, broadcast lookups."""
import contextlib
import io
import os

import pytest

from barrelhouse import jobs
from barrelhouse.plans import checks
from barrelhouse.plans import warehouse as wh
from barrelhouse.plans.staging import SALES_TEXT_COLUMNS
from barrelhouse.sources.raw import load_raw_tables


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def fact_plan(spark, smoke_dir):
    return formatted_plan(wh.warehouse_tables(load_raw_tables(spark, smoke_dir)).fact_sales)


def test_no_python_or_cartesian_in_fact(fact_plan):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in fact_plan


def test_lookups_are_broadcast(fact_plan):
    assert fact_plan.count("BroadcastHashJoin") >= 4


def test_report_scan_reads_only_needed_columns(spark, smoke_dir):
    plan = formatted_plan(jobs.monthly_consumption(spark, smoke_dir))
    legacy_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "sold_at" in line]
    assert legacy_scans and all("region" not in line for line in legacy_scans)


def test_year_slice_pushes_a_date_key_range(spark, data_root):
    plan = formatted_plan(jobs.sliced_fact_rows(spark, os.path.join(data_root, "sf0.001")))
    assert "20080000" in plan and "20091231" in plan


def test_best_discount_never_tries_every_rule(spark, smoke_dir):
    raw = load_raw_tables(spark, smoke_dir)
    plan = formatted_plan(wh.pricing_stages(raw).best_discount)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_planning_a_report_runs_no_job(spark, smoke_dir):
    spark.sparkContext.setJobGroup("planning", "reports are only planned here")
    try:
        for job in (jobs.top_products_by_region, jobs.monthly_consumption, jobs.sliced_fact_rows,
                    jobs.category_seasonal_forecast, jobs.net_sales_by_year):
            job(spark, smoke_dir)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_repeated_lines_are_counted_after_the_shuffle(spark, capsys):
    """Tasks that read the lines hold none of them: nearly all differ, so counts there would grow with the files."""
    rows = [("1", "2009-01-05", "c", "e", "p", "3", None)] * 2 + [("2", "2009-01-05", "c", "e", "p", "3", "East")]
    found = checks.repeated_sales_lines(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES_TEXT_COLUMNS)))
    found.explain()
    below = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert len(below) == 2 and "Aggregate" not in below[1]
    assert [tuple(r) for r in found.collect()] == [(*rows[0], 2)]


def test_customers_without_sales_needs_no_invoice_amounts(spark, smoke_dir):
    """The lines are priced once, and only the ids they name are brought together."""
    plan = formatted_plan(jobs.customers_without_sales(spark, smoke_dir))
    assert "collect_set(sale_date" not in plan and "discount_pct" not in plan


def test_product_pairs_read_what_invoices_hold_from_storage(spark, smoke_dir):
    """Both sides of the pairs and all counts need it, so the sales are not worked out again for each."""
    assert "sold_at" not in formatted_plan(jobs.products_bought_together(spark, smoke_dir))


def test_customer_scores_read_stored_customers(spark, smoke_dir):
    """Each score ranks all customers, so these are stored once and the sales are priced only for them."""
    assert "sold_at" not in formatted_plan(jobs.customer_value_scores(spark, smoke_dir))
