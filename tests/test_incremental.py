"""Streams and merges into stored tables, and dimension keys that stay as they are."""

from barrelhouse import jobs


def test_stock_slicer_keeps_only_its_categories(spark, smoke_dir):
    rows = jobs.stock_sliced_by_category(spark, smoke_dir).collect()
    assert {r["category"] for r in rows} <= {"Cola", "Beer"} and {r["year"] for r in rows} <= {2003, 2004}
