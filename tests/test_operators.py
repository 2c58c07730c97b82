"""Operators against brute-force versions on small generated inputs."""
import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barrelhouse.operators import (asof_join, assign_row_ids, assign_surrogate_keys, lookup, repeat_as_listed,
                                   rule_join, validity_intervals)
from barrelhouse.operators.asof import by_period, history_spans

BASE = dt.date(2008, 1, 1)
days = st.integers(min_value=0, max_value=120)
keys = st.sampled_from(["A", "B", "C", None])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_asof(lines, history):
    out = Counter()
    for lk, ld, lid in lines:
        if lk is None:
            continue
        dates = [hd for hk, hd, _v in history if hk == lk and hd <= ld]
        if not dates:
            continue
        latest = max(dates)
        for hk, hd, hv in history:
            if hk == lk and hd == latest:
                out[(lid, hv)] += 1
    return out


@SETTINGS
@given(st.lists(st.tuples(keys, days), max_size=25),
       st.lists(st.tuples(keys, days, st.integers(0, 9)), max_size=12))
def test_asof_join_matches_brute_force(spark, lines, history):
    line_rows = [(k, BASE + dt.timedelta(d), i) for i, (k, d) in enumerate(lines)]
    hist_rows = [(k, BASE + dt.timedelta(d), v) for k, d, v in history]
    left = spark.createDataFrame(line_rows, "k string, d date, id int")
    hist = spark.createDataFrame(hist_rows, "hk string, hd date, v int")
    joined = asof_join(left, validity_intervals(hist, "hk", "hd"), "k", "d", "hk")
    got = Counter((r.id, r.v) for r in joined.select("id", "v").collect())
    assert got == brute_asof(line_rows, hist_rows)


def test_lines_meet_few_rows_of_a_long_history(spark):
    """50,000 prices of one product, most of them in its last years: a line is compared with only a few of them."""
    rare = spark.range(200).select((F.col("id") * 250).alias("at"))
    dense = spark.range(49_800).select((F.col("id") + 50_000).alias("at"))
    hist = rare.union(dense).select(F.lit("A").alias("hk"), F.date_add(F.lit("1850-01-01"), F.col("at").cast("int")).alias("hd"),
                                    F.col("at").alias("v")).union(spark.createDataFrame([("B", BASE, 7)], "hk string, hd date, v long"))
    intervals = validity_intervals(hist, "hk", "hd").cache()
    listed = by_period(intervals, history_spans(intervals, "hk"), "hk")
    assert listed.count() <= 2 * 50_001
    assert listed.groupBy("hk", "asof_period").count().agg(F.max("count")).first()[0] <= 4
    lines = spark.range(100_000).select(F.lit("A").alias("k"), F.date_add(F.lit("1850-01-01"), F.col("id").cast("int")).alias("d"), "id")
    wrong = F.when(F.col("id") < 50_000, F.least(F.floor(F.col("id") / 250) * 250, F.lit(49_750))) \
        .otherwise(F.least("id", F.lit(99_799))) != F.col("v")
    joined = asof_join(lines, intervals, "k", "d", "hk").agg(F.count(F.lit(1)), F.count_if(wrong)).first()
    assert tuple(joined) == (100_000, 0)
    intervals.unpersist()


@SETTINGS
@given(st.lists(st.tuples(days, st.integers(0, 300)), max_size=20),
       st.lists(st.tuples(days, st.one_of(st.none(), st.integers(0, 120)), st.integers(0, 300)), max_size=8))
def test_rule_join_matches_brute_force(spark, events, rules):
    ev = [(i, BASE + dt.timedelta(d), a) for i, (d, a) in enumerate(events)]
    ru = [(j, BASE + dt.timedelta(f), None if t is None else BASE + dt.timedelta(t), m)
          for j, (f, t, m) in enumerate(rules)]
    got = Counter((r.eid, r.rid) for r in rule_join(
        spark.createDataFrame(ev, "eid int, d date, amount int"),
        spark.createDataFrame(ru, "rid int, start date, stop date, minimum int"),
        "d", "amount", "start", "stop", "minimum").select("eid", "rid").collect())
    want = Counter((i, j) for i, d, a in ev for j, f, t, m in ru
                   if t is not None and f <= d <= t and a >= m)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 3)), min_size=1, max_size=40))
def test_surrogate_keys_dense_and_stable(spark, rows):
    df = spark.createDataFrame(rows, "a string, b int")
    first = assign_surrogate_keys(df, "k")
    again = assign_surrogate_keys(df.repartition(3), "k")
    keyed = first.collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(rows) + 1))
    assert Counter(tuple(r) for r in keyed) == Counter(tuple(r) for r in again.collect())


def test_row_ids_unique(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("v")).repartition(5)
    ids = [r.k for r in assign_row_ids(df, "k", offset=100).collect()]
    assert len(ids) == len(set(ids)) == 500 and min(ids) > 100


def test_asof_ties_error_and_lookup_duplicates_error(spark):
    import pytest

    from barrelhouse.operators import lookup
    from barrelhouse.operators.asof import AsOfTieError
    from barrelhouse.operators.lookups import DuplicateKeyError

    hist = spark.createDataFrame([("A", BASE, 1), ("A", BASE, 2)], "hk string, hd date, v int")
    lines = spark.createDataFrame([("A", BASE, 0)], "k string, d date, id int")
    intervals = validity_intervals(hist, "hk", "hd")
    assert asof_join(lines, intervals, "k", "d", "hk").count() == 2
    with pytest.raises(AsOfTieError):
        asof_join(lines, intervals, "k", "d", "hk", ties="error")
    dim = spark.createDataFrame([("A", 1), ("a ", 2)], "id string, key long")
    fact = spark.createDataFrame([("A",)], "id string")
    norm = F.upper(F.rtrim(F.col("id")))
    assert lookup(fact, dim, F.upper(F.rtrim(fact["id"])), norm, ["key"], required=True).count() == 2
    with pytest.raises(DuplicateKeyError):
        lookup(fact, dim, F.upper(F.rtrim(fact["id"])), norm, ["key"], required=True, duplicates="error")


def test_short_tables_stay_small_enough_to_broadcast(spark, smoke_dir):
    """Lines of unknown size are joined to dimensions and prices without being shuffled, before anything has run."""
    from barrelhouse.plans import facts, pricing
    from barrelhouse.plans import warehouse as wh
    from barrelhouse.sources.raw import load_raw_tables
    raw = load_raw_tables(spark, smoke_dir)
    dim = wh.dimension_tables(raw)
    lines = spark.createDataFrame([], "billing_id string, sale_date date, customer_id string, employee_id string, "
                                      "product_id string, quantity int, region string")
    priced = pricing.priced_lines(lines, raw.price_history)
    keyed = facts.with_dimension_keys(priced, dim["dim_product"], spark.range(1).selectExpr(
        "'C' as customer_id", "id as customer_key", "id as sale_geo_key"), dim["dim_employee"])
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_repeat_as_an_optional_lookup_repeats_them(spark):
    """Whatever the size of the dimension, the rows are not brought together by its key."""
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), ("C", 4), (None, 5)], "k string, id int")
    dim = spark.createDataFrame([("A", 1), ("A", 2), ("A", 3), ("B", 4), (None, 5), (None, 6)], "dk string, key long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeated = repeat_as_listed(rows, dim, rows["k"], dim["dk"])
        assert "SortMergeJoin" not in repeated._jdf.queryExecution().executedPlan().toString()
        looked_up = lookup(rows, dim, rows["k"], dim["dk"], ["key"], required=False)
        assert Counter(r.id for r in repeated.collect()) == Counter(r.id for r in looked_up.collect()) == {1: 3, 2: 3, 3: 1, 4: 1, 5: 1}
        assert repeated.columns == rows.columns
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
