"""Interval-and-threshold rule join.

Matches events (an amount and a date) against rules that hold for an inclusive
date range and from a minimum amount. There is no equality key, so a plain join
would try every rule on every event. Instead each rule is listed once per day
of its range, clipped to the days on which events happen, which turns the match
into an equi-join on the day. Where only the best value counts, each day's rules
are first reduced to steps that do not overlap, so an event meets one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rules_by_day(rules: DataFrame, events: DataFrame, event_date: str, from_col: str, to_col: str,
                 day: str = "rule_day") -> DataFrame:
    """One row per rule and day of its ``[from, to]`` range between the first and last event.

    A rule with a null bound never applies and is left out.
    """
    span = events.agg(F.struct(F.min(event_date).alias("first"), F.max(event_date).alias("last"))).scalar()
    clipped = (rules.withColumn("__first", F.greatest(from_col, span["first"]))
               .withColumn("__last", F.least(to_col, span["last"]))
               .where(F.col(from_col).isNotNull() & F.col(to_col).isNotNull() & (F.col("__first") <= F.col("__last"))))
    # The guard keeps the sequence valid wherever Spark evaluates it.
    days = F.when(F.col("__first") <= F.col("__last"), F.sequence("__first", "__last"))
    return clipped.withColumn(day, F.explode(days)).drop("__first", "__last")


def rule_join(events: DataFrame, rules: DataFrame, event_date: str, event_amount: str,
              from_col: str, to_col: str, min_col: str) -> DataFrame:
    """Rows of (event, rule) where ``from <= date <= to`` and ``amount >= minimum``.

    One output row per event row and matching rule row, with the columns of
    both sides; callers that list several dates per event deduplicate on
    (event, rule) afterwards.
    """
    daily = rules_by_day(rules, events, event_date, from_col, to_col)
    cond = (events[event_date] == daily["rule_day"]) & (events[event_amount] >= daily[min_col])
    return events.join(daily, cond, "inner").drop("rule_day")


def best_rule_by_day(rules: DataFrame, events: DataFrame, event_date: str, from_col: str, to_col: str,
                     min_col: str, value_col: str) -> DataFrame:
    """(rule_day, amount_from, amount_to, value): the highest value that applies to an amount on a day.

    The steps of a day do not overlap; ``amount_to`` is exclusive and null for the last.
    """
    daily = rules_by_day(rules, events, event_date, from_col, to_col) \
        .where(F.col(min_col).isNotNull()).groupBy("rule_day", min_col).agg(F.max(value_col).alias("value"))
    cheaper = Window.partitionBy("rule_day").orderBy(min_col)
    below = F.max("value").over(cheaper.rowsBetween(Window.unboundedPreceding, -1))
    steps = daily.withColumn("__below", below).where(F.col("__below").isNull() | (F.col("value") > F.col("__below")))
    return steps.select("rule_day", F.col(min_col).alias("amount_from"),
                        F.lead(min_col).over(cheaper).alias("amount_to"), "value")
