"""Sale lines as the reports count them.

A sale_id stored on several rows is one sale (the rows are identical copies
of a replayed delivery), so reports see each sale_id once. Filters are
applied before the collapse: they read only columns that copies share, and
applying them first lets them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.sources.schemas import MONEY
from storeledger.sources.tables import RetailTables

# Folder column of the month layout for each table's day.
MONTH_COLUMNS = {"sale_dt": "sale_month", "snapshot_dt": "snapshot_month"}


def sale_lines(tables: RetailTables, columns: list[str], where: Column | None = None,
               together: list[str] | None = None) -> DataFrame:
    """Distinct sale lines restricted to ``columns`` (plus sale_id).

    Rows sharing a sale_id are identical, so removing repeated rows over the
    projected columns keeps exactly one row per sale_id. The shuffle is keyed
    by the row, which includes sale_id, so it spreads evenly over tasks
    however skewed stores, products or dates are, and needs no per-column
    aggregation buffers. ``together`` names columns to deal lines by instead,
    where groups of them are small; an aggregate by these columns then moves
    no line again. Copies are then found by sorting, which takes less memory
    than hash tables of all lines and leaves them in order for a join.
    """
    cols = ["sale_id"] + [c for c in columns if c != "sale_id"]
    df = tables.sales
    if where is not None:
        df = df.filter(where)
    df = df.select(*cols)
    if tables.sales_ids_unique:
        return df
    if not together:
        return df.distinct()
    copies = Window.partitionBy(*together, *[c for c in cols if c not in together]).orderBy("sale_id")
    return df.repartition(*together).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def on_days(table: DataFrame, day: str, first, last) -> Column:
    """Rows of ``table`` whose ``day`` lies from ``first`` to ``last``, both included.

    A table stored by month has a column for it. The condition then names the
    months too, so that Spark opens only their folders.
    """
    where = F.col(day).between(F.lit(first), F.lit(last))
    month = MONTH_COLUMNS[day]
    if month in table.columns:
        where &= F.col(month).between(*[F.trunc(F.lit(d).cast("date"), "month") for d in (first, last)])
    return where


def id_totals(tables: RetailTables, keys: list[str], where: Column | None = None) -> DataFrame:
    """Totals of distinct sale lines per combination of ids, before any dimension is joined.

    Lines shrink to one row per key, and the key is the whole shuffle key, so
    a best-selling product or a flagship store is summed inside each task first.
    ``revenue_units`` are the units of lines that have a price: a product's
    gross profit is revenue less its unit cost for each of them.
    """
    # One product in one store has few lines, so these can be dealt by the key at once.
    together = keys if {"store_id", "product_id"} <= set(keys) else None
    lines = sale_lines(tables, [*keys, "qty", "sale_price"], where, together)
    revenue = F.col("qty") * F.col("sale_price")
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"),
        F.sum(revenue).cast(MONEY).alias("revenue"), F.count(revenue).alias("revenue_lines"),
        F.sum(F.when(F.col("sale_price").isNotNull(), F.col("qty"))).alias("revenue_units"))


def stores_of(tables: RetailTables, *columns: str) -> DataFrame:
    return tables.stores.select("store_id", *columns)


def products_of(tables: RetailTables, *columns: str) -> DataFrame:
    return tables.products.select("product_id", *columns)


def none_if_any_null(df: DataFrame, *params) -> DataFrame:
    """An empty result when any parameter is None, as a SQL call with a null argument."""
    if any(p is None for p in params):
        return df.filter(F.lit(False))
    return df
