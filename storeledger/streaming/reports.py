"""Reports kept current while sale lines and stock counts arrive.

Each function takes the arriving stream(s) and the static dimensions and
returns how to sum it by group plus the function that turns the groups into
the finished report; ``core.drain`` runs them. The final report equals the
batch report over the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.measures import (
    exact_mean, line_revenue, money_sum, units_sum,
)
from storeledger.operators.rankings import rank_top_per_city, with_running_revenue
from storeledger.sources.schemas import MONEY, NO_PROMO
from storeledger.sources.tables import RetailTables
from storeledger.streaming.core import KeptReport, SummedReport


def distinct_lines(sales: DataFrame, *columns: str) -> DataFrame:
    """Each sale_id once, however many times it is delivered; with ``columns`` alone, if given."""
    if columns:
        sales = sales.select("sale_id", *columns)
    return sales.dropDuplicates(["sale_id"])


def _priced_units() -> Column:
    return F.when(F.col("sale_price").isNotNull(), F.col("qty"))


def _profit_by_id() -> Column:
    """Gross profit of a product's summed lines, whose unit cost is the same."""
    return F.col("revenue") - F.col("cost_price") * F.col("revenue_units")


def _product_sums() -> tuple[Column, ...]:
    return (units_sum("qty").alias("total_qty"), money_sum(line_revenue()).alias("revenue"),
            units_sum(_priced_units()).alias("revenue_units"))


def daily_store_sales(sales: DataFrame, dims: RetailTables) -> SummedReport:
    """Totals per (day, store, product), stored by id; unit costs and labels join when publishing.

    A best seller's lines are thus summed before they meet its product row.
    ``revenue_units`` are the units of lines that have a price.
    """
    key = ("sale_dt", "store_id", "product_id")
    costs = dims.products.select("product_id", "cost_price")
    stores = dims.stores.select("store_id", "store_name", "city")

    def finish(df: DataFrame) -> DataFrame:
        daily = df.join(costs, "product_id").groupBy("sale_dt", "store_id").agg(
            units_sum("total_qty").alias("total_qty"), money_sum(F.col("revenue")).alias("revenue"),
            money_sum(_profit_by_id()).alias("gross_profit"))
        return (daily.join(stores, "store_id")
                .select("sale_dt", "store_id", "store_name", "city",
                        "total_qty", "revenue", "gross_profit"))
    return SummedReport(distinct_lines(sales, *key, "qty", "sale_price"), key, _product_sums(), finish)


def monthly_sales(sales: DataFrame, dims: RetailTables) -> SummedReport:
    """Totals per (month, store, product), stored by id; labels and unit costs join at the end.

    ``revenue_units`` are the units of lines that have a price.
    """
    key = ("month_dt", "store_id", "product_id")
    lines = distinct_lines(sales.withColumn("month_dt", F.trunc("sale_dt", "month")), *key, "qty", "sale_price")
    stores = dims.stores.select("store_id", "city")
    products = dims.products.select("product_id", "product_name", "category", "cost_price")

    def finish(df: DataFrame) -> DataFrame:
        return (df.join(stores, "store_id").join(products, "product_id")
                .select("month_dt", "store_id", "city", "product_id", "product_name",
                        "category", "total_qty", "revenue", _profit_by_id().cast(MONEY).alias("gross_profit")))
    return SummedReport(lines, key, _product_sums(), finish)


def promo_effectiveness(sales: DataFrame, dims: RetailTables, no_promo: str = NO_PROMO) -> KeptReport:
    """Totals per promotion id kept in state; names join, and ids of one name meet, when publishing."""
    agg = (distinct_lines(sales).groupBy("promo_id")
           .agg(F.count(F.lit(1)).alias("sales_rows"),
                units_sum("qty").alias("units_sold"),
                money_sum(line_revenue()).alias("revenue"),
                F.sum("sale_price").alias("price_sum"),
                F.count("sale_price").alias("prices")))
    promos = dims.promotions.select("promo_id", "promo_name")

    def finish(df: DataFrame) -> DataFrame:
        return (df.join(promos, "promo_id", "left")
                .groupBy(F.coalesce("promo_name", F.lit(no_promo)).alias("promo_name"))
                .agg(F.sum("sales_rows").alias("sales_rows"), units_sum("units_sold").alias("units_sold"),
                     money_sum(F.col("revenue")).alias("revenue"),
                     exact_mean(F.sum("price_sum"), F.sum("prices")).alias("avg_sale_price")))
    return KeptReport(agg, finish)


def running_revenue(sales: DataFrame, dims: RetailTables) -> SummedReport:
    """Daily revenue per store; cities and running totals are worked out when publishing."""
    key = ("sale_dt", "store_id")
    lines = distinct_lines(sales, *key, "qty", "sale_price")
    stores = dims.stores.select("store_id", "city")

    def finish(df: DataFrame) -> DataFrame:
        return with_running_revenue(df.join(stores, "store_id").groupBy("sale_dt", "city").agg(
            money_sum(F.col("revenue")).alias("daily_revenue")))
    return SummedReport(lines, key, (money_sum(line_revenue()).alias("revenue"),), finish)


def avg_receipt_by_city(sales: DataFrame, dims: RetailTables) -> KeptReport:
    """Totals per store kept in state; stores of one city meet when publishing."""
    rev = line_revenue()
    agg = (distinct_lines(sales).groupBy("store_id")
           .agg(F.count(F.lit(1)).alias("sales_rows"), money_sum(rev).alias("revenue"),
                F.count(rev).alias("receipts")))
    stores = dims.stores.select("store_id", "city")

    def finish(df: DataFrame) -> DataFrame:
        return (df.join(stores, "store_id").groupBy("city")
                .agg(F.sum("sales_rows").alias("sales_rows"), money_sum(F.col("revenue")).alias("revenue"),
                     exact_mean(F.sum("revenue"), F.sum("receipts")).alias("avg_receipt")))
    return KeptReport(agg, finish)


def top_products_by_city(sales: DataFrame, dims: RetailTables, n: int = 3) -> SummedReport:
    """Revenue per store and product, stored by id; labels join and the top-n is cut when publishing."""
    key = ("store_id", "product_id")
    lines = distinct_lines(sales, *key, "qty", "sale_price")
    stores = dims.stores.select("store_id", "city")
    products = dims.products.select("product_id", "product_name", "category")

    def finish(df: DataFrame) -> DataFrame:
        per_name = (df.join(stores, "store_id").join(products, "product_id")
                    .groupBy("city", "product_name", "category")
                    .agg(money_sum(F.col("revenue")).alias("revenue")))
        return rank_top_per_city(per_name, n)
    return SummedReport(lines, key, (money_sum(line_revenue()).alias("revenue"),), finish)


def duplicate_sales(sales: DataFrame) -> SummedReport:
    """Business keys on several sale_ids, which may arrive in different micro-batches."""
    key = ("sale_dt", "store_id", "product_id", "sale_price", "promo_id")
    return SummedReport(distinct_lines(sales, *key), key, (F.count(F.lit(1)).alias("cnt"),),
                        lambda df: df.filter(F.col("cnt") > 1))


def _lines_and_counts(sales: DataFrame, counts: DataFrame) -> DataFrame:
    """Sale lines and stock counts as one stream, so that arrival order does not matter."""
    key = ("sale_dt", "store_id", "product_id")
    lines = distinct_lines(sales.filter(F.col("sale_dt").isNotNull()), *key, "qty").select(
        *key, "qty", F.lit(None).cast("int").alias("stock_qty"), F.lit(True).alias("is_line"))
    return lines.unionByName(counts.select(
        F.col("snapshot_dt").alias("sale_dt"), "store_id", "product_id",
        F.lit(None).cast("int").alias("qty"), "stock_qty", F.lit(False).alias("is_line")))


def oversold_stock(sales: DataFrame, counts: DataFrame) -> SummedReport:
    """Units sold and stock counts per (day, store, product), in whichever order they arrive.

    A key is oversold while units x number of counts exceeds the largest count.
    """
    key = ("sale_dt", "store_id", "product_id")
    sums = (units_sum("qty").alias("units"), F.count_if(~F.col("is_line")).alias("n_counts"),
            F.max("stock_qty").alias("max_stock"))

    def finish(df: DataFrame) -> DataFrame:
        sold = F.col("units") * F.col("n_counts")
        return (df.filter(sold > F.col("max_stock"))
                .select(*key, sold.cast("bigint").alias("sold_qty"),
                        F.col("max_stock").alias("stock_qty")))
    return SummedReport(_lines_and_counts(sales, counts), key, sums, finish, largest=("max_stock",))


def stock_position(sales: DataFrame, counts: DataFrame) -> SummedReport:
    """Stock on hand per store and product: the latest count less the units sold since.

    A count is taken before its day's sales; the largest of one day counts. Both
    streams may be late and out of order, so units and counts are stored per day.
    """
    key, pair = ("sale_dt", "store_id", "product_id"), ("store_id", "product_id")
    sums = (units_sum("qty").alias("units"), F.max("stock_qty").alias("stock"))

    def finish(df: DataFrame) -> DataFrame:
        counted = F.when(F.col("stock").isNotNull(), F.col("sale_dt"))
        days = df.withColumn("count_dt", F.max(counted).over(Window.partitionBy(*pair)))
        sold_since = F.coalesce(F.sum("units"), F.lit(0))
        return (days.filter(F.col("sale_dt") >= F.col("count_dt")).groupBy(*pair, "count_dt")
                .agg(F.max("stock").alias("counted_stock"), sold_since.alias("sold_since"))
                .withColumn("on_hand", F.col("counted_stock") - F.col("sold_since")))
    return SummedReport(_lines_and_counts(sales, counts), key, sums, finish, largest=("stock",))


def low_stock_alerts(counts: DataFrame, dims: RetailTables, threshold: int = 10) -> DataFrame:
    """One alert row per arriving count at or below the threshold (stateless)."""
    return (counts.filter(F.col("stock_qty") <= F.lit(threshold))
            .join(dims.stores.select("store_id", "city"), "store_id")
            .join(dims.products.select("product_id", "sku", "product_name", "category"),
                  "product_id")
            .select("snapshot_dt", "city", "sku", "product_name", "category", "stock_qty"))

