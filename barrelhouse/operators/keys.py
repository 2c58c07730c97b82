"""Surrogate keys that do not depend on partitioning or task order.

Parquet tables have no identity columns, and a single global ``row_number``
would run in one task. Two distributed schemes are offered:

- ``assign_surrogate_keys`` gives dense keys ``start, start+1, ...``. Rows
  are hashed on their full content into buckets, numbered within each bucket
  in content order, and shifted by the cumulative size of earlier buckets.
  The bucket sizes form a table with one row per bucket, so the only
  non-parallel step touches at most ``buckets`` rows. They are looked up as one
  value rather than joined, so that Spark still knows how small a dimension is
  and can broadcast it. The same input always
  yields the same keys, which keeps dimension keys stable when a dimension
  is computed more than once in a plan or recomputed after a lost executor.
- ``assign_row_ids`` gives unique but sparse keys without a shuffle: rows are
  sorted within their partition and numbered by partition and position.
  Suitable for fact tables whose keys nothing else references.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fixed, so that keys do not depend on the session's settings.
KEY_BUCKETS = 256
_BUCKET = "__key_bucket"
_ROW = "__key_row"
_OFFSET = "__key_offset"


def assign_surrogate_keys(df: DataFrame, key_col: str, order_cols: Sequence[str] | None = None,
                          start: int = 1, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add a dense long key column ``key_col`` numbered from ``start``, placed first."""
    cols = list(order_cols or df.columns)
    ordering = [F.col(c).asc_nulls_first() for c in cols]
    numbered = (df
                .withColumn(_BUCKET, F.pmod(F.xxhash64(*cols), F.lit(buckets)))
                .withColumn(_ROW, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*ordering))))
    # One row per non-empty bucket: a bounded table, safe to order and collect in one task.
    sizes = numbered.groupBy(_BUCKET).agg(F.max(_ROW).alias("size"))
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(F.sum("size").over(
            Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET))
    offset_of = offsets.agg(F.map_from_entries(F.collect_list(F.struct(_BUCKET, _OFFSET)))).scalar()
    key = (F.lit(start - 1) + offset_of[F.col(_BUCKET)] + F.col(_ROW)).cast("long").alias(key_col)
    return numbered.select(key, *[F.col(c) for c in df.columns])


def assign_row_ids(df: DataFrame, key_col: str, offset: int = 0, first: Sequence[str] = ()) -> DataFrame:
    """Add a unique long key ``key_col`` (> ``offset``) without a shuffle, placed first.

    Rows are sorted on their full content inside each partition first, so a
    recomputed partition numbers its rows the same way. The columns named in
    ``first`` lead the order.
    """
    cols = df.columns
    ordered = df.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in dict.fromkeys([*first, *cols])])
    key = (F.monotonically_increasing_id() + F.lit(offset + 1)).cast("long").alias(key_col)
    return ordered.select(key, *cols)
