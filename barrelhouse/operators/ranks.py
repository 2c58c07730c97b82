"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values that are ranked on their own.
RANGES = 256


def share_below(df: DataFrame, value: str, out: str, parts: int) -> DataFrame:
    """Add the whole part of ``parts`` times the share of rows whose ``value`` is smaller; equal values get the same."""
    return df.join(shares_below(df, value, out, parts), value).select(*df.columns, out)


def shares_below(df: DataFrame, value: str, out: str, parts: int) -> DataFrame:
    """(value, out): the same for each different value.

    Values are counted, put into ranges by approximate quantiles, and ranked
    within their range, on top of the rows in all lower ones. The result is exact
    whatever the quantiles. No value may be null.
    """
    counts = df.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    order = F.col("value").cast("double") if dict(df.dtypes)[value] != "date" else F.unix_date("value").cast("double")
    edges = counts.agg(F.percentile_approx(order, [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).scalar()
    ranged = counts.withColumn("edges", edges).withColumn("range", F.size(F.filter("edges", lambda edge: edge < order)))
    # A row per range: a bounded table.
    sizes = ranged.groupBy("range").agg(F.sum("rows").alias("size"))
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("range", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("lower"),
                         F.sum("size").over(Window.partitionBy(F.lit(1))).alias("all"))
    within = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.withColumn("before", F.coalesce(F.sum("rows").over(within), F.lit(0))).join(F.broadcast(sizes), "range") \
        .select(F.col("value").alias(value), F.expr(f"{parts} * (lower + before) div all").alias(out))
