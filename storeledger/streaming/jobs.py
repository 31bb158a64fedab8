"""Run each streaming job over a folder of raw tables until the input is drained.

``retail_sales``, ``inventory_snapshots`` and ``sales_intake`` are read as
file streams, each stored as one file or as a folder of files; dimensions are
read whole. Output and checkpoints go to a new
folder under the session's shared checkpoint root, and each function returns
the stored result once the stream has caught up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storeledger.plans import intake as intake_jobs
from storeledger.session import new_run_dir
from storeledger.sources import schemas as S
from storeledger.sources.tables import read_tables
from storeledger.streaming import checks, core
from storeledger.streaming import reports as sr


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.read_stream(spark, f"{tables_dir}/retail_sales.parquet", S.SALES)


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.read_stream(spark, f"{tables_dir}/inventory_snapshots.parquet", S.INVENTORY_SNAPSHOTS)


def _publish(spark: SparkSession, name: str, report: core.KeptReport) -> DataFrame:
    return core.drain(report, new_run_dir(spark, name))


def stream_daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep daily store sales current as sale lines arrive, late days included."""
    plan = sr.daily_store_sales(_sales(spark, tables_dir), read_tables(spark, tables_dir))
    return _publish(spark, "stream_daily_store_sales", plan)


def stream_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the monthly summary incrementally from arriving sale lines."""
    plan = sr.monthly_sales(_sales(spark, tables_dir), read_tables(spark, tables_dir))
    return _publish(spark, "stream_monthly_sales", plan)


def stream_promo_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep promotion figures, mean unit price included, current as lines arrive."""
    plan = sr.promo_effectiveness(_sales(spark, tables_dir), read_tables(spark, tables_dir))
    return _publish(spark, "stream_promo_effectiveness", plan)


def stream_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each city's daily and running revenue current as lines arrive."""
    plan = sr.running_revenue(_sales(spark, tables_dir), read_tables(spark, tables_dir))
    return _publish(spark, "stream_running_revenue", plan)


def stream_avg_receipt_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each city's line count, revenue and mean line value current."""
    plan = sr.avg_receipt_by_city(_sales(spark, tables_dir), read_tables(spark, tables_dir))
    return _publish(spark, "stream_avg_receipt_by_city", plan)


def stream_top_products_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each city's top product names by revenue current."""
    plan = sr.top_products_by_city(_sales(spark, tables_dir), read_tables(spark, tables_dir))
    return _publish(spark, "stream_top_products_by_city", plan)


def stream_duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect repeated sale business keys as lines arrive."""
    return _publish(spark, "stream_duplicate_sales", sr.duplicate_sales(_sales(spark, tables_dir)))


def stream_oversold_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag oversold days as sales and stock counts arrive in any order."""
    plan = sr.oversold_stock(_sales(spark, tables_dir), _counts(spark, tables_dir))
    return _publish(spark, "stream_oversold_stock", plan)


def stream_stock_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the stock on hand of every store and product current between counts."""
    plan = sr.stock_position(_sales(spark, tables_dir), _counts(spark, tables_dir))
    return _publish(spark, "stream_stock_position", plan)


def stream_low_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit one alert per arriving stock count at or below the threshold."""
    run = new_run_dir(spark, "stream_low_stock_alerts")
    out = os.path.join(run, "out")
    alerts = sr.low_stock_alerts(_counts(spark, tables_dir), read_tables(spark, tables_dir))
    core.run_to_end(core.append_files(alerts, out, os.path.join(run, "checkpoint")))
    return spark.read.schema(alerts.schema).parquet(out)


def stream_sales_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record declared-rule violations of arriving sale lines."""
    run = new_run_dir(spark, "stream_sales_violations")
    dims = read_tables(spark, tables_dir)
    rows_out = os.path.join(run, "row_rules")
    ids_out = os.path.join(run, "primary_key")
    core.run_to_end(core.append_files(checks.row_violations(_sales(spark, tables_dir), dims),
                                      rows_out, os.path.join(run, "checkpoint_rows")))
    core.run_to_end(checks.publish_repeated_ids(checks.repeated_ids(_sales(spark, tables_dir)),
                                                ids_out, os.path.join(run, "checkpoint_ids")))
    schema = "table_name string, rule string, row_id bigint"
    found = spark.read.schema(schema).parquet(rows_out)
    repeated = intake_jobs.read_if_present(spark, ids_out)
    if repeated is not None:
        found = found.unionByName(repeated.select("table_name", "rule", "row_id"))
    return found.distinct()


def stream_ingest_sales_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a warehouse from the raw sales, then ingest the intake as a stream."""
    run = new_run_dir(spark, "stream_ingest_sales_intake")
    warehouse = os.path.join(run, "warehouse")
    tables = read_tables(spark, tables_dir)
    intake_jobs.store_base_sales(tables.sales, warehouse)
    intake = core.read_stream(spark, f"{tables_dir}/sales_intake.parquet", S.SALES_INTAKE)
    checks.ingest_intake_batches(intake, tables, warehouse, os.path.join(run, "checkpoint"))
    return checks.accepted_intake(spark, warehouse)
