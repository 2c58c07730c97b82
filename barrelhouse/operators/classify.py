"""Ordered pattern rules: the first rule with a matching pattern gives the value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Sequence[str], object]


def classify(col: Column, rules: Sequence[Rule], default: Column | object) -> Column:
    """``CASE WHEN`` chain over case-insensitive LIKE patterns.

    Each rule is ``(patterns, value)``; patterns of one rule are ORed, rules
    are tried in order, and ``default`` (a literal or a Column) applies when
    none matches. A null input matches nothing and takes the default.
    """
    out = None
    for patterns, value in rules:
        cond = None
        for pattern in patterns:
            test = col.ilike(pattern)
            cond = test if cond is None else (cond | test)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if out is None else out.otherwise(fallback)
