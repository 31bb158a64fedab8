"""Sales views, table functions and store/product/category reports.

Every report follows one shape: distinct sale lines, joined to the
dimensions it needs (inner joins: a line whose store or product is unknown
drops out), aggregated with partial aggregation before the shuffle, and
labelled with dimension text after the aggregate where the label does not
change the grouping. Dimension joins are left to Spark, which broadcasts a
dimension only when its measured size is under the broadcast threshold and
falls back to a sort-merge join (with adaptive skew splitting) above it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.measures import (
    exact_mean, line_profit, line_revenue, money_sum, percentage, units_sum,
)
from storeledger.operators.lines import (
    id_totals, none_if_any_null, on_days, products_of, sale_lines, stores_of,
)
from storeledger.sources.schemas import MONEY
from storeledger.sources.tables import RetailTables

DEFAULT_RANGE = (dt.date(2026, 1, 1), dt.date(2026, 1, 31))
DEFAULT_STORE_RANGE = (dt.date(2026, 1, 1), dt.date(2026, 3, 31))


def _qty_revenue_profit():
    return [
        units_sum("qty").alias("total_qty"),
        money_sum(line_revenue()).alias("revenue"),
        money_sum(line_profit()).alias("gross_profit"),
    ]


def _profit():
    """Gross profit of one product's totals; null without a unit cost."""
    return F.col("revenue") - F.col("cost_price") * F.col("revenue_units")


def _costed_lines(tables: RetailTables, columns: list[str], where=None) -> DataFrame:
    """Distinct lines of known products, with the product's unit cost."""
    lines = sale_lines(tables, columns + ["product_id", "qty", "sale_price"], where)
    return lines.join(products_of(tables, "cost_price"), "product_id")


def daily_store_totals(tables: RetailTables) -> DataFrame:
    """Units, revenue and gross profit per sale day and store.

    Lines of unknown stores or products are left out; a null sale_dt forms
    its own day. The rows are in no order.
    """
    agg = (_costed_lines(tables, ["sale_dt", "store_id"])
           .groupBy("sale_dt", "store_id").agg(*_qty_revenue_profit()))
    return (agg.join(stores_of(tables, "store_name", "city"), "store_id")
            .select("sale_dt", "store_id", "store_name", "city",
                    "total_qty", "revenue", "gross_profit"))


def daily_store_sales(tables: RetailTables) -> DataFrame:
    """``daily_store_totals`` by day (nulls last), then store."""
    return daily_store_totals(tables).orderBy(F.asc_nulls_last("sale_dt"), "store_id")


def monthly_totals(tables: RetailTables) -> DataFrame:
    """Units, revenue and gross profit per calendar month, store and product, in no order.

    month_dt is the first day of the month. This is also the content of the
    stored monthly summary.
    """
    sold = tables.sales.withColumn("sale_dt", F.trunc("sale_dt", "month"))
    months = id_totals(tables.with_sales(sold, tables.sales_ids_unique), ["sale_dt", "store_id", "product_id"])
    return (months.join(products_of(tables, "product_name", "category", "cost_price"), "product_id")
            .join(stores_of(tables, "city"), "store_id")
            .select(F.col("sale_dt").alias("month_dt"), "store_id", "city", "product_id",
                    "product_name", "category", F.col("units").cast("bigint").alias("total_qty"),
                    "revenue", _profit().cast(MONEY).alias("gross_profit")))


def monthly_sales(tables: RetailTables) -> DataFrame:
    """``monthly_totals`` by month, city and product name."""
    return monthly_totals(tables).orderBy(
        F.asc_nulls_last("month_dt"), F.asc_nulls_last("city"),
        F.asc_nulls_last("product_name"), "store_id", "product_id")


def store_revenue(tables: RetailTables, store_id: int | None = 1,
                  date_from: dt.date | None = DEFAULT_STORE_RANGE[0],
                  date_to: dt.date | None = DEFAULT_STORE_RANGE[1]) -> DataFrame:
    """One store's revenue per day over an inclusive date range.

    Counts the store's lines whether or not their product is known. Days
    without sales are absent; a null argument or a reversed range gives no
    rows.
    """
    where = (F.col("store_id") == F.lit(store_id)) & on_days(tables.sales, "sale_dt", date_from, date_to)
    lines = none_if_any_null(
        sale_lines(tables, ["sale_dt", "store_id", "qty", "sale_price"], where),
        store_id, date_from, date_to)
    return (lines.groupBy("sale_dt").agg(money_sum(line_revenue()).alias("revenue"))
            .orderBy("sale_dt"))


def revenue_per_store_day(lines: DataFrame) -> DataFrame:
    """Revenue of distinct sale lines per store and day."""
    return lines.groupBy("store_id", "sale_dt").agg(money_sum(line_revenue()).alias("revenue"))


def store_revenue_all_stores(tables: RetailTables,
                             date_from: dt.date | None = DEFAULT_STORE_RANGE[0],
                             date_to: dt.date | None = DEFAULT_STORE_RANGE[1]) -> DataFrame:
    """store_revenue for every store at once: revenue per store and day."""
    where = on_days(tables.sales, "sale_dt", date_from, date_to)
    lines = none_if_any_null(
        sale_lines(tables, ["sale_dt", "store_id", "qty", "sale_price"], where),
        date_from, date_to)
    return revenue_per_store_day(lines).orderBy("store_id", "sale_dt")


def store_category_profit(tables: RetailTables,
                          date_from: dt.date | None = DEFAULT_RANGE[0],
                          date_to: dt.date | None = DEFAULT_RANGE[1]) -> DataFrame:
    """Units, revenue and gross profit per store and category over a date range."""
    where = on_days(tables.sales, "sale_dt", date_from, date_to)
    lines = none_if_any_null(
        sale_lines(tables, ["sale_dt", "store_id", "product_id", "qty", "sale_price"], where),
        date_from, date_to)
    agg = (lines.join(products_of(tables, "cost_price", "category"), "product_id")
           .groupBy("store_id", "category").agg(*_qty_revenue_profit()))
    return (agg.join(stores_of(tables, "city"), "store_id")
            .select("store_id", "city", "category", "total_qty", "revenue", "gross_profit")
            .orderBy(F.desc_nulls_first("revenue"), "store_id", "category"))


def monthly_store_category_profit(tables: RetailTables) -> DataFrame:
    """store_category_profit for every calendar month in one pass.

    Lines without a sale date are left out.
    """
    lines = sale_lines(tables, ["sale_dt", "store_id", "product_id", "qty", "sale_price"],
                       F.col("sale_dt").isNotNull())
    agg = (lines.join(products_of(tables, "cost_price", "category"), "product_id")
           .withColumn("month_dt", F.trunc("sale_dt", "month"))
           .groupBy("month_dt", "store_id", "category").agg(*_qty_revenue_profit()))
    return (agg.join(stores_of(tables, "city"), "store_id")
            .select("month_dt", "store_id", "city", "category",
                    "total_qty", "revenue", "gross_profit")
            .orderBy("month_dt", F.desc_nulls_first("revenue"), "store_id", "category"))


def category_revenue_share(tables: RetailTables) -> DataFrame:
    """Each category's revenue and its share of the total, in percent.

    The total is a one-value subquery over the same category revenues, so no
    join or single-task window is needed to attach it.
    """
    per_category = (id_totals(tables, ["product_id"]).join(products_of(tables, "category"), "product_id")
                    .groupBy("category").agg(money_sum(F.col("revenue")).alias("revenue")))
    total = per_category.select(F.sum("revenue").cast("decimal(38,2)")).scalar()
    return (per_category.withColumn("_total", total)
            .select("category", "revenue",
                    percentage("revenue", "_total").alias("revenue_share_pct"))
            .orderBy(F.desc_nulls_first("revenue"), "category"))


def product_margin(tables: RetailTables) -> DataFrame:
    """Revenue, cost, gross profit and margin percentage per SKU.

    Products sharing SKU, name and category merge; unsold products are absent.
    """
    agg = (id_totals(tables, ["product_id"])
           .join(products_of(tables, "sku", "product_name", "category", "cost_price"), "product_id")
           .groupBy("sku", "product_name", "category")
           .agg(money_sum(F.col("revenue")).alias("revenue"),
                money_sum(F.col("units") * F.col("cost_price")).alias("cost_total"),
                money_sum(_profit()).alias("gross_profit")))
    return (agg.withColumn("margin_pct", percentage("gross_profit", "revenue"))
            .orderBy(F.desc_nulls_first("gross_profit"), "sku", "product_name", "category"))


def avg_receipt_by_city(tables: RetailTables) -> DataFrame:
    """Line count, revenue and mean line value per city."""
    agg = (id_totals(tables, ["store_id"]).join(stores_of(tables, "city"), "store_id")
           .groupBy("city")
           .agg(F.sum("lines").alias("sales_rows"),
                money_sum(F.col("revenue")).alias("revenue"),
                F.sum("revenue_lines").alias("_n")))
    return (agg.select("city", "sales_rows", "revenue",
                       exact_mean("revenue", "_n").alias("avg_receipt"))
            .orderBy(F.desc_nulls_first("revenue"), "city"))
