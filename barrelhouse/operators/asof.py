"""Backward as-of join against an effective-dated history.

Spark has no as-of join, so the history is first turned into validity
intervals: each row is valid from its own date up to (not including) the next
later distinct date of the same key, or forever when there is none. A line then
matches the rows whose interval holds its date.

So that a line is not compared with the whole history of its key, the time of
each key is cut into equal periods, about as many as it has intervals. The join
is on the key and the period, and only then checks the interval. An interval is
listed in every period it touches, which at most doubles the history.

Ties are kept: two history rows on the same date share one interval and both
match, duplicating the line. Rows with a null value still match and are not
skipped in favour of an older row.

Physical plan: Spark broadcasts the periods while they are below its byte
limit, so the lines are not shuffled. Larger ones are shuffled with the lines on
key and period, which spreads a key with many lines over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(history: DataFrame, key: str, date: str,
                       from_col: str = "valid_from", to_col: str = "valid_to") -> DataFrame:
    """Add ``from_col`` (the row's date) and ``to_col`` (next later distinct date of the key, or null).

    Rows are read from the latest date back, so the window frame (all rows with
    a later date) only grows and the cost of a key is linear in its rows.
    """
    day = F.unix_date(F.col(date))
    newest_first = Window.partitionBy(key).orderBy(day.desc()).rangeBetween(Window.unboundedPreceding, -1)
    return (history
            .withColumn(to_col, F.min(F.col(date)).over(newest_first))
            .withColumn(from_col, F.col(date)))


def covers(date: Column, from_col: Column, to_col: Column) -> Column:
    """True when the interval ``[from, to)`` (open-ended when ``to`` is null) holds ``date``."""
    return (from_col <= date) & (to_col.isNull() | (date < to_col))


class AsOfTieError(ValueError):
    pass


def assert_no_ties(intervals: DataFrame, key: str, from_col: str = "valid_from") -> None:
    """Raise when two history rows of one key share a date (they would both match a line)."""
    tied = intervals.groupBy(key, from_col).count().where(F.col("count") > 1).limit(5).collect()
    if tied:
        sample = ", ".join(f"{r[key]}@{r[from_col]}" for r in tied)
        raise AsOfTieError(f"history rows share a date for: {sample}")


def history_spans(intervals: DataFrame, key: str, from_col: str = "valid_from") -> DataFrame:
    """(asof_key, first_day, last_day, period_days): when each key's intervals begin, and the length of its periods.

    There are at most as many periods as intervals. As intervals begin on whole
    days, a period holds no more different ones than it has days.
    """
    day = F.unix_date(F.col(from_col))
    return intervals.where(F.col(from_col).isNotNull()).groupBy(F.col(key).alias("asof_key")) \
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("starts")) \
        .select("asof_key", "first_day", "last_day", _period_days().alias("period_days"))


def _period_days() -> Column:
    return F.ceil((F.col("last_day") - F.col("first_day") + 1) / F.col("starts"))


def with_spans(intervals: DataFrame, key: str, from_col: str = "valid_from") -> DataFrame:
    """Each interval with the columns that ``history_spans`` gives its key.

    Spark takes the size of a join to be the product of both sides, but knows that
    a window adds no rows. So a short history is still broadcast afterwards.
    """
    day, of_key = F.unix_date(F.col(from_col)), Window.partitionBy(key)
    return intervals.where(F.col(from_col).isNotNull() & F.col(key).isNotNull()).withColumns({
        "asof_key": F.col(key), "first_day": F.min(day).over(of_key), "last_day": F.max(day).over(of_key),
        "starts": F.count(F.lit(1)).over(of_key)}).withColumn("period_days", _period_days()).drop("starts")


def period_of(day: Column) -> Column:
    """Number of the period that holds ``day``; the last period goes on for ever."""
    return F.floor((F.least(day, F.col("last_day")) - F.col("first_day")) / F.col("period_days"))


def by_period(intervals: DataFrame, spans: DataFrame | None, key: str, from_col: str = "valid_from",
              to_col: str = "valid_to") -> DataFrame:
    """Each interval once for every period it touches, with the key's spans and the number ``asof_period``.

    Without ``spans`` they are taken from the intervals themselves.
    """
    ends = F.coalesce(F.unix_date(F.col(to_col)) - 1, F.col("last_day"))
    periods = F.sequence(period_of(F.unix_date(F.col(from_col))), period_of(ends))
    spanned = with_spans(intervals, key, from_col) if spans is None else intervals.join(spans, intervals[key] == spans["asof_key"])
    return spanned \
        .where(F.col(to_col).isNull() | (F.col(from_col) < F.col(to_col))) \
        .withColumn("asof_period", F.explode(periods))


def asof_join(lines: DataFrame, intervals: DataFrame, line_key: str, line_date: str,
              interval_key: str, from_col: str = "valid_from", to_col: str = "valid_to",
              how: str = "inner", ties: str = "all") -> DataFrame:
    """Join each line to the interval rows of its key that hold its date.

    ``intervals`` comes from ``validity_intervals``. With ``how="inner"`` lines
    without a matching row are dropped; ``how="left"`` keeps them with nulls.
    Null keys and dates never match. ``ties="all"`` keeps every row of a
    shared date (the line is repeated); ``ties="error"`` refuses such a history.
    """
    if ties == "error":
        assert_no_ties(intervals, interval_key, from_col)
    elif ties != "all":
        raise ValueError(f"ties must be 'all' or 'error', not {ties!r}")
    spans = history_spans(intervals, interval_key, from_col)
    listed = by_period(intervals, None, interval_key, from_col, to_col).select(
        F.col("asof_period").alias("__listed_period"), *[F.col(c) for c in intervals.columns])
    dated = lines.join(spans, lines[line_key] == spans["asof_key"], how) \
        .withColumn("__period", period_of(F.unix_date(lines[line_date]))).select(*[lines[c] for c in lines.columns], "__period")
    same_period = (dated[line_key] == listed[interval_key]) & (dated["__period"] == listed["__listed_period"])
    return dated.join(listed, same_period & covers(dated[line_date], listed[from_col], listed[to_col]), how) \
        .drop("__period", "__listed_period")
