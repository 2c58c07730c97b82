"""Sinks: stage refresh, table writes and the publish log of complete builds.

A build writes every table under its own folder and becomes visible only
when one row naming it is appended to the publish log. Appends commit
atomically through the output committer, so readers always see the newest
complete build, and a build stopped part way is simply never published.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISH_LOG = "_published"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def refresh_stage(df: DataFrame, path: str) -> DataFrame:
    """Replace the stage table at ``path`` with ``df`` and return it read back.

    Reading back cuts the lineage: later steps read the stored rows instead of
    recomputing them, and a lost executor only costs re-reading files.
    """
    write_table(df, path, "overwrite")
    return df.sparkSession.read.parquet(path)


def new_build_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish_build(spark: SparkSession, root: str, build_id: str) -> None:
    """Append the build to the publish log, making it the current one."""
    entry = spark.range(1).select(
        F.lit(build_id).alias("build_id"),
        F.current_timestamp().alias("published_at"))
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{PUBLISH_LOG}")


def current_build(spark: SparkSession, root: str) -> str | None:
    """The newest published build id under ``root``, or None when nothing was published."""
    log_path = f"{root.rstrip('/')}/{PUBLISH_LOG}"
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException:
        return None
    row = log.orderBy(F.col("published_at").desc(), F.col("build_id").desc()).select("build_id").first()
    return row["build_id"] if row else None
