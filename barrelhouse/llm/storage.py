"""Reading corpus tables and storing intermediate results on shared storage."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
import time
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import barrelhouse
from barrelhouse.session import new_work_dir

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python code in tasks import this library, wherever the session was started.

    Spark hands the zipped package to every executor, once per application.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(barrelhouse.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def frugal(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], every: float = 1.0
           ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let a function over record batches hand freed memory back to the system.

    Spark keeps Python workers for later tasks, beside executors whose memory is
    shared; without this each holds on to the most it ever used. It happens at the
    end, and after a batch if ``every`` seconds have passed.
    """
    def lean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)
        last = time.monotonic()
        for made in run(batches):
            yield made
            del made
            if time.monotonic() >= last + every:
                trim(0)
                last = time.monotonic()
        pa.default_memory_pool().release_unused()
        trim(0)

    return lean


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only re-reading files, and a
    result that depends on row order is computed exactly once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
