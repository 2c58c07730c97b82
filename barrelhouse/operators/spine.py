"""Row generation: one row per day of a closed date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
               col: str = "date") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, generated on the executors."""
    first = F.lit(str(start)).cast("date")
    last = F.lit(str(end)).cast("date")
    return spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias(col))
