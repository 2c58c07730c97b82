"""Dimension lookups that keep the fan-out of non-unique business keys.

Business keys in the dimensions are not unique (a product listed twice, a
customer in both customer files, a city with two postal codes), so a lookup
returns one row per matching dimension row, exactly as a relational join does.
Required lookups drop rows without a match; optional lookups keep them with
the unknown member's key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_KEY = -1
_LOOKUP = "__lookup_key"


class DuplicateKeyError(ValueError):
    pass


def lookup(df: DataFrame, dim: DataFrame, df_key: Column, dim_key: Column,
           columns: Sequence[str], required: bool, default_keys: dict[str, int] | None = None,
           duplicates: str = "keep") -> DataFrame:
    """Attach ``columns`` of every ``dim`` row whose ``dim_key`` equals ``df_key``.

    ``required=True`` is an inner join; otherwise a left join whose misses
    (including null keys) get ``default_keys`` (column -> value, -1 by
    default for every column). Rows without a key are spread over all
    tasks should the join shuffle them. Keys are text. ``duplicates="keep"``
    lets a business key held by several dimension rows multiply the row;
    ``duplicates="error"`` refuses such a dimension.
    """
    side = dim.select(dim_key.alias(_LOOKUP), *[F.col(c) for c in columns]).where(F.col(_LOOKUP).isNotNull())
    if duplicates == "error":
        repeated = side.groupBy(_LOOKUP).count().where(F.col("count") > 1).limit(5).collect()
        if repeated:
            raise DuplicateKeyError(f"business keys held by several rows: {[r[_LOOKUP] for r in repeated]}")
    elif duplicates != "keep":
        raise ValueError(f"duplicates must be 'keep' or 'error', not {duplicates!r}")
    if not required:
        # A null key would send all its rows to one task; these stand-ins, spread by
        # the first column, match nothing.
        df_key = F.coalesce(df_key, F.concat(F.lit("\0"), F.xxhash64(df.columns[0]).cast("string")))
    joined = df.join(side, df_key == side[_LOOKUP], "inner" if required else "left").drop(_LOOKUP)
    if not required:
        defaults = default_keys if default_keys is not None else {c: UNKNOWN_KEY for c in columns}
        for col, value in defaults.items():
            joined = joined.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast("long")))
    return joined


def repeat_as_listed(df: DataFrame, dim: DataFrame, df_key: Column, dim_key: Column) -> DataFrame:
    """The rows of ``df`` as often as an optional lookup in ``dim`` returns them, for callers that need none of its columns.

    Only business keys held by several dimension rows make a difference. They are
    exceptions, so they alone are broadcast, and ``df`` is neither shuffled nor sorted.
    """
    held = dim.groupBy(dim_key.alias(_LOOKUP)).agg(F.count(F.lit(1)).alias("__copies"))
    repeated = held.where(F.col(_LOOKUP).isNotNull() & (F.col("__copies") > 1)) \
        .select(_LOOKUP, F.explode(F.sequence(F.lit(1).cast("long"), "__copies")).alias("__copy"))
    return df.join(F.broadcast(repeated), df_key == repeated[_LOOKUP], "left").drop(_LOOKUP, "__copy")
