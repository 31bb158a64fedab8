"""Run each report over a folder of raw tables with its default parameters.

Each function takes a session and the folder holding ``stores.parquet``,
``products.parquet``, ``promotions.parquet``, ``retail_sales.parquet`` and
``inventory_snapshots.parquet`` and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import (
    approx, assortment, forecast, growth, inventory, promotions, quality, rankings, reconciliation, sales,
    stock_flow,
)
from storeledger.plans import intake as intake_jobs
from storeledger.session import checkpoint_root
from storeledger.sources.tables import read_intake, read_tables


def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and gross profit per sale day and store."""
    return sales.daily_store_sales(read_tables(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and gross profit per calendar month, store and product."""
    return sales.monthly_sales(read_tables(spark, tables_dir))


def store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One store's revenue per day over an inclusive date range."""
    return sales.store_revenue(read_tables(spark, tables_dir))


def store_revenue_all_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """store_revenue for every store at once: revenue per store and day."""
    return sales.store_revenue_all_stores(read_tables(spark, tables_dir))


def store_category_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and gross profit per store and category over a date range."""
    return sales.store_category_profit(read_tables(spark, tables_dir))


def monthly_store_category_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """store_category_profit for every calendar month in one pass."""
    return sales.monthly_store_category_profit(read_tables(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's revenue and its share of the total, in percent."""
    return sales.category_revenue_share(read_tables(spark, tables_dir))


def product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost, gross profit and margin percentage per SKU."""
    return sales.product_margin(read_tables(spark, tables_dir))


def avg_receipt_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count, revenue and mean line value per city."""
    return sales.avg_receipt_by_city(read_tables(spark, tables_dir))


def promo_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count, units, revenue and mean unit price per promotion name."""
    return promotions.promo_effectiveness(read_tables(spark, tables_dir))


def promo_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """promo_effectiveness without the mean price."""
    return promotions.promo_revenue(read_tables(spark, tables_dir))


def city_promo_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue for every (city, promotion name) pair that has sales."""
    return promotions.city_promo_revenue(read_tables(spark, tables_dir))


def top_products_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-n product names by revenue in each city; ties can add rows."""
    return rankings.top_products_by_city(read_tables(spark, tables_dir))


def product_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of product names by revenue within each category."""
    return rankings.product_rank_in_category(read_tables(spark, tables_dir))


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per city and its running total over time."""
    return rankings.running_revenue(read_tables(spark, tables_dir))


def revenue_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's daily revenue against its previous sale date."""
    return rankings.revenue_delta(read_tables(spark, tables_dir))


def low_stock_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock count at or below the threshold, with city and product details."""
    return inventory.low_stock_products(read_tables(spark, tables_dir))


def low_stock_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock counts at or below the threshold on one date, with store and product."""
    return inventory.low_stock_on_date(read_tables(spark, tables_dir))


def low_stock_high_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and product pairs that sold many units on days with low stock."""
    return inventory.low_stock_high_sales(read_tables(spark, tables_dir))


def oversold_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, store and product where units sold exceed that day's stock count."""
    return inventory.oversold_stock(read_tables(spark, tables_dir))


def duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys (day, store, product, price, promotion) on two or more sale_ids."""
    return quality.duplicate_sales(read_tables(spark, tables_dir))


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sale_ids whose store or product is missing from the dimensions."""
    return quality.orphan_sales(read_tables(spark, tables_dir))


def invalid_promo_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotions that end before they start (one-day promotions are valid)."""
    return quality.invalid_promo_dates(read_tables(spark, tables_dir))


def invalid_sale_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines with qty <= 0 or a negative price; nulls never qualify."""
    return quality.invalid_sale_values(read_tables(spark, tables_dir))


def duplicate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, store, product) counted on two or more snapshot rows."""
    return quality.duplicate_snapshots(read_tables(spark, tables_dir))


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in required columns: rule ``not_null_<column>``."""
    return quality.null_violations(read_tables(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows sharing a primary key (``primary_key``) or a declared unique key."""
    return quality.key_violations(read_tables(spark, tables_dir))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null references without a parent row: rule ``fk_<column>``."""
    return quality.foreign_key_violations(read_tables(spark, tables_dir))


def check_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking one of the six declared value checks."""
    return quality.check_violations(read_tables(spark, tables_dir))


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text longer than its declared limit: rule ``max_length_<column>``."""
    return quality.length_violations(read_tables(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(report_name, total_revenue) for seven reports, from one pass over the lines."""
    return reconciliation.revenue_reconciliation(read_tables(spark, tables_dir))


def approx_distinct_products_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct products each city sold."""
    return approx.approx_distinct_products_by_city(read_tables(spark, tables_dir))


def approx_category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of revenue per category, in percent."""
    return approx.approx_category_revenue_share(read_tables(spark, tables_dir))


def approx_top_products_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated top-n product names by revenue per city, from a sale_id sample."""
    return approx.approx_top_products_by_city(read_tables(spark, tables_dir))


def sales_without_stock_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, store, product) with sales but no same-day stock count."""
    return quality.sales_without_stock_count(read_tables(spark, tables_dir))


def promo_outside_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines credited to a promotion (by id) on a day outside its dates."""
    return quality.promo_outside_dates(read_tables(spark, tables_dir))


def stock_cover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of stock on hand per store and product at its latest count."""
    return inventory.stock_cover_days(read_tables(spark, tables_dir))


def intake_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: batches received, accepted, rejected and re-sent."""
    return intake_jobs.intake_batch_summary(
        read_intake(spark, os.path.join(tables_dir, "sales_intake.parquet")),
        read_tables(spark, tables_dir))


def store_sell_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sell-through per month, store and category: sold / (sold + month-end stock)."""
    return inventory.store_sell_through(read_tables(spark, tables_dir))


def promo_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per promoted line against a like-for-like unpromoted baseline."""
    return promotions.promo_uplift(read_tables(spark, tables_dir))


def reconcile_stock_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock count against the one before and the units sold between them."""
    return stock_flow.reconcile_stock_counts(read_tables(spark, tables_dir))


def abc_product_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's revenue and its class by share of the total."""
    checkpoint_root(spark)
    return assortment.abc_product_classes(read_tables(spark, tables_dir))


def promo_discount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The discount each promotion gave at the till beside the declared one."""
    return promotions.promo_discount_audit(read_tables(spark, tables_dir))


def forecast_store_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units each store will sell on each of the 28 days after 3 December 2026."""
    return forecast.forecast_store_units(read_tables(spark, tables_dir))


def like_for_like_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per city against a year earlier, over stores trading in both months."""
    return growth.like_for_like_revenue(read_tables(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's revenue change over a year, split into price, volume and range."""
    return growth.revenue_change_drivers(read_tables(spark, tables_dir))
