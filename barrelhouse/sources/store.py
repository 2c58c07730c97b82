"""Typed tables under one root that change together.

A table is a set of parts, each a folder of Parquet files. Large tables are
split by year and month, so one month can be replaced while the files of all
others stay as they are. A manifest lists the parts of every table. A change
writes new parts and a new manifest and takes effect when the manifest is named
in the publish log. Readers see the tables before or after a change, never in
between, and a change that is stopped leaves them as they were. Parts that a
change replaces are not deleted, as readers may still use them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelhouse.functions.parse import fitting
from barrelhouse.sources.sinks import current_build, new_build_id, publish_build

SPLIT = ["year", "month"]
_MANIFEST = "table_name string, year int, month int, version string"

Month = tuple[int | None, int | None]


def columns_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def conformed(df: DataFrame, ddl: str) -> DataFrame:
    """The declared columns of ``df`` in their declared types; a value that does not fit fails the job."""
    kinds = {f.name: f.dataType for f in df.schema}
    return df.select(*[
        (F.col(f.name) if kinds[f.name] == f.dataType
         else fitting(F.col(f.name), f.dataType.simpleString(), f.name)).alias(f.name) for f in columns_of(ddl)])


@dataclass(frozen=True, order=True)
class Part:
    table: str
    month: Month
    version: str


@dataclass
class TableStore:
    """The tables under ``root`` as they were last published, or as an open change leaves them.

    ``types`` declares the columns of each table, and ``split`` names the tables
    stored by month, which have the additional columns year and month.
    """

    spark: SparkSession
    root: str
    types: dict[str, str]
    split: frozenset[str] = frozenset()
    parts: set[Part] = field(default_factory=set)

    @classmethod
    def open(cls, spark: SparkSession, root: str, types: dict[str, str], split: tuple[str, ...] = ()) -> TableStore:
        root = root.rstrip("/")
        published = current_build(spark, root)
        # A row per table and month.
        rows = spark.read.schema(_MANIFEST).parquet(f"{root}/manifests/{published}").collect() if published else []
        return cls(spark, root, types, frozenset(split),
                   {Part(r["table_name"], (r["year"], r["month"]), r["version"]) for r in rows})

    def __contains__(self, table: str) -> bool:
        return any(part.table == table for part in self.parts)

    def _columns(self, table: str) -> T.StructType:
        columns = columns_of(self.types[table])
        return T.StructType(columns.fields + [T.StructField(c, T.IntegerType()) for c in SPLIT]) \
            if table in self.split else columns

    def read(self, table: str, months: set[Month] | None = None) -> DataFrame:
        """The table's rows, of all months or only of the given ones; no rows if nothing is stored."""
        base = f"{self.root}/tables/{table}"
        chosen = sorted((p.version, p.month) for p in self.parts
                        if p.table == table and (months is None or p.month in months))
        columns = self._columns(table)
        if not chosen:
            return self.spark.createDataFrame([], columns)
        if table not in self.split:
            return self.spark.read.schema(columns).parquet(*[f"{base}/version={version}" for version, _ in chosen])
        paths = [f"{base}/version={version}/year={year}/month={month}" for version, (year, month) in chosen]
        return self.spark.read.schema(T.StructType([*columns.fields, T.StructField("version", T.StringType())])) \
            .option("basePath", base).parquet(*paths).drop("version")

    def add(self, table: str, df: DataFrame, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Store ``df`` beside the rows the table has, and return what was stored.

        ``finish`` adds what is left to add once the rows of a month are together,
        such as row keys, which then need not be moved.
        """
        version = new_build_id()
        path = f"{self.root}/tables/{table}/version={version}"
        if table not in self.split:
            conformed(finish(df), self.types[table]).write.parquet(path)
            self.parts.add(Part(table, (None, None), version))
            return self.spark.read.schema(self._columns(table)).parquet(path)
        # Rows of a month are brought together, a large month in several files.
        together = finish(df.hint("rebalance", *map(F.col, SPLIT)))
        conformed(together, f"{self.types[table]}, year int, month int").write.partitionBy(*SPLIT).parquet(path)
        written = {tuple(r) for r in self.spark.read.schema(self._columns(table)).parquet(path).select(*SPLIT).distinct().collect()}
        parts = {Part(table, month, version) for month in written}
        self.parts |= parts
        return TableStore(self.spark, self.root, self.types, self.split, parts).read(table)

    def replace(self, table: str, df: DataFrame, months: set[Month] | None = None,
                finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Store ``df`` instead of the table's rows, or of those in the given months only."""
        gone = {p for p in self.parts if p.table == table and (months is None or p.month in months)}
        stored = self.add(table, df, finish)
        self.parts -= gone
        return stored

    def publish(self) -> None:
        """Make all changes since the store was opened visible at once."""
        version = new_build_id()
        rows = [(p.table, *p.month, p.version) for p in sorted(self.parts, key=str)]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.parquet(f"{self.root}/manifests/{version}")
        publish_build(self.spark, self.root, version)
