"""Run each load, publishing and cleaning job over a folder of raw tables.

Each function takes a session and the raw-table folder, writes into a new
folder under the session's shared checkpoint root, and returns what it
stored, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storeledger.plans import intake as intake_jobs
from storeledger.plans import intake_repairs
from storeledger.plans import warehouse as wh
from storeledger.session import checkpoint_root, new_run_dir
from storeledger.sources.intake import conform_intake
from storeledger.sources.tables import read_intake, read_tables


def _intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_intake(spark, os.path.join(tables_dir, "sales_intake.parquet"))


def load_retail_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the five model tables into a new warehouse; rows written per table."""
    return wh.load_retail_tables(spark, tables_dir, new_run_dir(spark, "load_retail_tables"))


def conform_sales_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert raw intake text to typed sale fields, flagging lines that do not convert."""
    return conform_intake(_intake(spark, tables_dir))


def assign_sale_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number distinct intake lines after the largest stored sale_id, in arrival order."""
    checkpoint_root(spark)
    tables = read_tables(spark, tables_dir)
    return intake_jobs.assign_sale_ids(_intake(spark, tables_dir), tables.sales)


def append_sales_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw sales as the base load, then append the intake batches."""
    warehouse = new_run_dir(spark, "append_sales_batches")
    tables = read_tables(spark, tables_dir)
    intake_jobs.store_base_sales(tables.sales, warehouse)
    return intake_jobs.append_sales_batches(spark, tables, _intake(spark, tables_dir), warehouse)


def write_clustered_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store sales by month, ordered by store, product and day; read them back."""
    path = wh.write_clustered_sales(read_tables(spark, tables_dir),
                                    new_run_dir(spark, "write_clustered_sales"))
    return wh.read_clustered_sales(spark, path)


def refresh_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly summary in a new folder and read it back."""
    path = os.path.join(new_run_dir(spark, "refresh_monthly_sales"), "monthly_sales")
    wh.refresh_monthly_sales(read_tables(spark, tables_dir), path)
    return wh.read_monthly_sales(spark, path)


def register_sql_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the tables, views, summary and table functions for SQL."""
    tables = read_tables(spark, tables_dir)
    path = os.path.join(new_run_dir(spark, "register_sql_names"), "monthly_sales")
    wh.refresh_monthly_sales(tables, path)
    return wh.register_sql_names(spark, tables, path)


def quarantine_invalid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split sales into clean and quarantined lines; return the quarantined ones."""
    path = os.path.join(new_run_dir(spark, "quarantine_invalid_sales"), "sales_checked")
    wh.quarantine_invalid_sales(read_tables(spark, tables_dir), path)
    return wh.read_quarantined_sales(spark, path)


def dedupe_replayed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store sales with one row per sale_id and read them back."""
    path = os.path.join(new_run_dir(spark, "dedupe_replayed_sales"), "sales")
    wh.dedupe_replayed_sales(read_tables(spark, tables_dir), path)
    return spark.read.parquet(path)


def data_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every declared-rule violation in one table and read it back."""
    path = os.path.join(new_run_dir(spark, "data_quality_audit"), "violations")
    wh.data_quality_audit(read_tables(spark, tables_dir), path)
    return spark.read.parquet(path)


def publish_report_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the seventeen reports; rows written per report."""
    return wh.publish_report_pack(spark, read_tables(spark, tables_dir),
                                  new_run_dir(spark, "publish_report_pack"))


def nightly_sales_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw tables into a new warehouse, then run the nightly refresh."""
    warehouse = new_run_dir(spark, "nightly_sales_refresh")
    wh.load_retail_tables(spark, tables_dir, warehouse)
    return wh.nightly_sales_refresh(spark, _intake(spark, tables_dir), warehouse)


def publish_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store monthly sales at every level of place and assortment; read them back."""
    path = os.path.join(new_run_dir(spark, "publish_sales_cube"), "sales_cube")
    wh.publish_sales_cube(read_tables(spark, tables_dir), path)
    return wh.read_sales_cube(spark, path)


def standardize_dimension_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store stores, products and promotions with one spelling per name; every value with its clean one."""
    return wh.standardize_dimension_names(read_tables(spark, tables_dir),
                                          new_run_dir(spark, "standardize_dimension_names"))


def _warehouse_with_intake(spark: SparkSession, tables_dir: str, job: str) -> str:
    warehouse = new_run_dir(spark, job)
    tables = read_tables(spark, tables_dir)
    intake_jobs.store_base_sales(tables.sales, warehouse)
    intake_jobs.append_sales_batches(spark, tables, _intake(spark, tables_dir), warehouse)
    return warehouse


def repair_rejected_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the intake, then the rejected batches that another notation kept out."""
    warehouse = _warehouse_with_intake(spark, tables_dir, "repair_rejected_batches")
    return intake_repairs.repair_rejected_batches(spark, read_tables(spark, tables_dir), warehouse)


def withdraw_resent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the intake, then take back the batches that were sent twice."""
    warehouse = _warehouse_with_intake(spark, tables_dir, "withdraw_resent_batches")
    return intake_repairs.withdraw_resent_batches(spark, warehouse)
