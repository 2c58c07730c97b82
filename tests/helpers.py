from collections import Counter

from pyspark.sql import DataFrame


def bag(df: DataFrame, drop: tuple[str, ...] = ()) -> Counter:
    return Counter(tuple(r) for r in df.drop(*drop).collect())
