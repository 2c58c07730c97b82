"""The warehouse: its eight tables, their constraints, and the full build.

``warehouse_tables`` composes the whole star schema lazily from the raw
extracts, so any report can run as one plan straight from raw data.
``build_warehouse`` is the production load: it stores the three pricing
stages, writes the dimensions, reads them back to build the facts (so facts
and dimensions agree on keys by construction), checks every key, foreign
key and required column on the written tables, and publishes the build only
when all checks pass.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.plans import dimensions as dims
from barrelhouse.plans import facts, pricing, staging
from barrelhouse.plans.tables import BY_MONTH, STAGE_TYPES, TABLE_TYPES, with_key_month
from barrelhouse.sources.raw import RawTables
from barrelhouse.sources.sinks import new_build_id, refresh_stage
from barrelhouse.sources.store import TableStore, columns_of

TABLE_NAMES = ["dim_customer_geo", "dim_sale_geo", "dim_customer", "dim_product", "dim_employee",
               "dim_date", "fact_sales", "fact_inventory"]


@dataclass
class Warehouse:
    """The eight warehouse tables as DataFrames."""

    dim_customer_geo: DataFrame
    dim_sale_geo: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_employee: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame
    fact_inventory: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


@dataclass
class PricingStages:
    """Priced lines and what follows from them; ``discount_rules`` and ``lines`` are what they were worked out from."""

    priced_lines: DataFrame
    invoice_summary: DataFrame
    best_discount: DataFrame
    discount_rules: DataFrame
    lines: DataFrame

    @property
    def invoice_totals(self) -> DataFrame:
        return self.invoice_summary.select("billing_id", "gross")


def pricing_stages(raw: RawTables) -> PricingStages:
    lines = staging.typed_sales_lines(raw.legacy_invoice_lines, raw.current_invoice_lines)
    priced = pricing.priced_lines(lines, raw.price_history)
    summary = pricing.invoice_summary(priced)
    return PricingStages(priced, summary, pricing.best_discount(summary, raw.discount_rules), raw.discount_rules, lines)


def dimension_tables(raw: RawTables) -> dict[str, DataFrame]:
    """The six dimensions as lazy plans (the build stores them; reports compose them)."""
    spark = raw.geo_places.sparkSession
    geo = dims.geography_dimension(raw.geo_places, "geo_key")
    return {
        "dim_customer_geo": dims.role_playing(geo, "geo_key", "customer_geo_key"),
        "dim_sale_geo": dims.role_playing(geo, "geo_key", "sale_geo_key"),
        "dim_customer": dims.customer_dimension(raw.retail_customers, raw.wholesale_customers, geo, "geo_key"),
        "dim_product": dims.product_dimension(raw.product_catalog),
        "dim_employee": dims.employee_dimension(raw.employee_sheet),
        "dim_date": dims.date_dimension(spark, raw.holiday_sheet),
    }


def sales_fact(stages: PricingStages, dim: dict[str, DataFrame]) -> DataFrame:
    return facts.with_sales_keys(sales_rows(stages, dim))


def sales_rows(stages: PricingStages, dim: dict[str, DataFrame]) -> DataFrame:
    """Sales fact rows without keys, from one pass over the priced lines."""
    return facts.sales_fact_rows(stages.priced_lines, stages.discount_rules, dim["dim_product"],
                                 customer_sale_geography(dim), dim["dim_employee"], stages.lines)


def write_sales_fact(store: TableStore, stages: PricingStages, dim: dict[str, DataFrame]) -> DataFrame:
    return store.replace("fact_sales", with_key_month(sales_rows(stages, dim)), finish=facts.with_sales_keys)


def stored_sales_rows(raw: RawTables, dim: dict[str, DataFrame], folder: str) -> DataFrame:
    """Sales fact rows without keys, stored under ``folder`` with the priced lines they come from, for use more than once."""
    priced = refresh_stage(pricing_stages(raw).priced_lines, f"{folder}/priced_lines")
    rows = facts.sales_fact_rows(priced, raw.discount_rules, dim["dim_product"], customer_sale_geography(dim), dim["dim_employee"])
    return refresh_stage(rows, f"{folder}/sales_rows")


def fact_tables(stages: PricingStages, dim: dict[str, DataFrame], raw: RawTables) -> dict[str, DataFrame]:
    return {"fact_sales": sales_fact(stages, dim),
            "fact_inventory": facts.inventory_fact(raw.stock_moves, dim["dim_product"])}


def warehouse_tables(raw: RawTables) -> Warehouse:
    """All eight tables composed lazily from the raw extracts (nothing is written)."""
    dim = dimension_tables(raw)
    return Warehouse(**dim, **fact_tables(pricing_stages(raw), dim, raw))


def customer_sale_geography(dim: dict[str, DataFrame]) -> DataFrame:
    return dims.customer_sale_geography(dim["dim_customer"], dim["dim_customer_geo"], dim["dim_sale_geo"])


def report_tables(raw: RawTables, customer: bool = True, employee: bool = True) -> Warehouse:
    """The tables as reports on litres and units read them: sales rows without row keys and invoice amounts.

    A report that reads nothing of customers and their places, or of employees, says so.
    """
    dim = dimension_tables(raw)
    lines = pricing_stages(raw).priced_lines.where(pricing.invoice_ref().isNotNull())
    sales = facts.report_rows(lines, dim["dim_product"], customer_sale_geography(dim), dim["dim_employee"], customer, employee)
    return Warehouse(**dim, fact_sales=sales, fact_inventory=facts.inventory_fact_rows(raw.stock_moves, dim["dim_product"]))


# --------------------------------------------------------------------------- constraints

@dataclass(frozen=True)
class TableSpec:
    key: str
    required: tuple[str, ...]
    foreign_keys: tuple[tuple[str, str, str], ...] = ()   # (column, table, key column)


TABLE_SPECS: dict[str, TableSpec] = {
    "dim_customer_geo": TableSpec("customer_geo_key",
                                  ("customer_geo_key", "city", "state", "postal_code", "sales_region")),
    "dim_sale_geo": TableSpec("sale_geo_key",
                              ("sale_geo_key", "city", "state", "postal_code", "sales_region")),
    "dim_customer": TableSpec("customer_key",
                              ("customer_key", "customer_id", "full_name", "customer_type", "customer_geo_key"),
                              (("customer_geo_key", "dim_customer_geo", "customer_geo_key"),)),
    "dim_product": TableSpec("product_key",
                             ("product_key", "product_id", "detail", "category", "presentation",
                              "container", "is_diet", "capacity_litres")),
    "dim_employee": TableSpec("employee_key", ("employee_key", "employee_id", "full_name")),
    "dim_date": TableSpec("date_key",
                          ("date_key", "date", "year", "quarter", "month", "month_name", "day",
                           "day_name", "is_holiday", "is_weekend")),
    "fact_sales": TableSpec("sales_key", tuple(facts.SALES_FACT_COLUMNS), (
        ("date_key", "dim_date", "date_key"),
        ("product_key", "dim_product", "product_key"),
        ("customer_key", "dim_customer", "customer_key"),
        ("employee_key", "dim_employee", "employee_key"),
        ("sale_geo_key", "dim_sale_geo", "sale_geo_key"))),
    "fact_inventory": TableSpec("inventory_key", tuple(facts.INVENTORY_FACT_COLUMNS), (
        ("date_key", "dim_date", "date_key"),
        ("product_key", "dim_product", "product_key"))),
}


def constraint_violations(tables: dict[str, DataFrame], checked: Iterable[str] = tuple(TABLE_SPECS)) -> DataFrame:
    """Rows (table_name, check, violations) for primary keys, required columns and foreign keys of the ``checked`` tables.

    Primary key: rows whose key is null or shared with another row. Required:
    rows with a null in any required column. Foreign key: rows whose value
    has no row in the referenced table. A table's rows are counted by value first,
    so that only its different values are joined to the referenced keys.
    """
    parts = []
    for table in checked:
        df, spec = tables[table], TABLE_SPECS[table]
        counts = df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(F.sum(F.when(F.col(spec.key).isNull() | (F.col("n") > 1), F.col("n"))).alias("violations"))
                     .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("check"), "violations"))
        missing = F.greatest(*[F.col(c).isNull() for c in spec.required])
        parts.append(df.agg(F.count_if(missing).alias("violations"))
                     .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("check"), "violations"))
        for col, ref_table, ref_key in spec.foreign_keys:
            held = tables[ref_table].select(F.col(ref_key).alias(col))
            unknown = df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).join(held, col, "left_anti")
            parts.append(unknown.agg(F.sum("n").alias("violations"))
                         .select(F.lit(table).alias("table_name"), F.lit(f"fk_{col}").alias("check"), "violations"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn("violations", F.coalesce("violations", F.lit(0)).cast("long"))


class ConstraintViolation(RuntimeError):
    pass


def assert_constraints(tables: dict[str, DataFrame], checked: Iterable[str] = tuple(TABLE_SPECS),
                       kind: str = "") -> DataFrame:
    """Collect the (bounded, 24-row) check result and raise if any count of a check that begins with ``kind`` is not 0."""
    counts = constraint_violations(tables, checked)
    failed = [r for r in counts.collect() if r["violations"] and r["check"].startswith(kind)]
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['check']}={r['violations']}" for r in failed)
        raise ConstraintViolation(f"warehouse constraints violated: {detail}")
    return counts


# --------------------------------------------------------------------------- build

def open_warehouse(spark: SparkSession, root: str) -> TableStore:
    """The stored tables and stages of full builds under ``root``."""
    return TableStore.open(spark, root, TABLE_TYPES | STAGE_TYPES, BY_MONTH)


def write_warehouse(raw: RawTables, store: TableStore) -> dict[str, DataFrame]:
    """Replace stages and tables of ``store`` in dependency order; returns the tables as stored.

    Nothing is published yet. Facts are built from the stored dimensions, so that
    their keys agree.
    """
    priced = store.replace("stage_priced_lines", pricing_stages(raw).priced_lines)
    summary = store.replace("stage_invoices", pricing.invoice_summary(priced))
    best = store.replace("stage_best_discount", pricing.best_discount(summary, raw.discount_rules))
    dim = write_dimensions(raw, store)
    return dim | {"fact_sales": write_sales_fact(store, PricingStages(priced, summary, best, raw.discount_rules, priced), dim),
                  "fact_inventory": store.replace("fact_inventory", facts.inventory_fact(raw.stock_moves, dim["dim_product"]))}


def write_geography(geo_places: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Both geography tables from one computation: written once, renamed for the second role."""
    customer_geo = store.replace("dim_customer_geo", dims.geography_dimension(geo_places, "customer_geo_key"))
    return {"dim_customer_geo": customer_geo,
            "dim_sale_geo": store.replace("dim_sale_geo", customer_geo.withColumnRenamed("customer_geo_key", "sale_geo_key"))}


def write_customers(raw: RawTables, store: TableStore, customer_geo: DataFrame) -> DataFrame:
    """The customer table, with the keys of the stored places."""
    return store.replace("dim_customer", dims.customer_dimension(
        raw.retail_customers, raw.wholesale_customers, customer_geo.withColumnRenamed("customer_geo_key", "geo_key")))


def write_dimensions(raw: RawTables, store: TableStore) -> dict[str, DataFrame]:
    geo = write_geography(raw.geo_places, store)
    return {
        **geo,
        "dim_customer": write_customers(raw, store, geo["dim_customer_geo"]),
        "dim_product": store.replace("dim_product", dims.product_dimension(raw.product_catalog)),
        "dim_employee": store.replace("dim_employee", dims.employee_dimension(raw.employee_sheet)),
        "dim_date": store.replace("dim_date", dims.date_dimension(store.spark, raw.holiday_sheet)),
    }


def build_warehouse(raw: RawTables, root: str, register: bool = True) -> DataFrame:
    """Full load of the eight tables under ``root``; returns (table_name, row_count).

    Raw values that a strict parse would reject stop the load before anything
    is written (their rows are kept in a quarantine folder). The tables replace the
    earlier ones all at once, and only after the constraint check passes, so
    readers keep seeing the previous complete build until then, and a rerun
    after a stop simply completes a new build.
    """
    from barrelhouse.plans.checks import assert_readable, quarantine_and_validate

    spark = raw.geo_places.sparkSession
    validation = f"{root.rstrip('/')}/validation/{new_build_id()}"
    assert_readable(quarantine_and_validate(raw, validation), validation)
    store = open_warehouse(spark, root)
    tables = write_warehouse(raw, store)
    assert_constraints(tables)
    store.publish()
    if register:
        register_views(tables)
    return row_counts(tables)


def stored_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type, required, row_count, nulls) of every declared column of stored tables."""
    parts = []
    for name, df in tables.items():
        kinds = dict(df.dtypes)
        columns = [F.struct(F.lit(c).alias("column_name"), F.lit(kinds[c]).alias("data_type"),
                            F.lit(c in TABLE_SPECS[name].required).alias("required"), F.count(F.lit(1)).alias("row_count"),
                            F.count_if(F.col(c).isNull()).alias("nulls")) for c in columns_of(TABLE_TYPES[name]).names]
        parts.append(df.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def read_published(spark: SparkSession, root: str) -> Warehouse:
    """The tables of the newest published build under ``root``; the sales fact also has the year and month it is stored by."""
    store = open_warehouse(spark, root)
    if any(name not in store for name in TABLE_NAMES):
        raise FileNotFoundError(f"no published warehouse build under {root}")
    return Warehouse(**{name: store.read(name) for name in TABLE_NAMES})


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables by name so SQL can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sales_context(raw: RawTables, dim: dict[str, DataFrame] | None = None):
    """What an incremental or streaming sales-fact job reads besides new lines.

    Jobs that add to a fact of an earlier run pass its stored dimensions as
    ``dim`` (see ``incremental.refresh_dimensions``).
    """
    from barrelhouse.plans.incremental import SalesContext

    dim = dim or dimension_tables(raw)
    customer_sale_geo = customer_sale_geography(dim)
    return SalesContext(raw.price_history, raw.discount_rules, dim["dim_product"], customer_sale_geo,
                        dim["dim_employee"])


def stored_sales_context(raw: RawTables, folder: str):
    """The same with its dimensions stored under ``folder``, for jobs that read them once per batch."""
    ctx = sales_context(raw)
    return replace(ctx, **{name: refresh_stage(getattr(ctx, name), f"{folder}/{name}")
                           for name in ("product_dim", "customer_sale_geo", "employee_dim")})
