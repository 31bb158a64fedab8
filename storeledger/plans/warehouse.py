"""Stored tables: full reload, clustered layout, published reports and summaries.

Parquet has no transactions, so each job writes a folder in one Spark job
(files become visible when the job commits) and assumes a single writer per
folder. A job never overwrites a folder its own plan is reading.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from storeledger.operators import cube, inventory, naming, promotions, quality, rankings, sales
from storeledger.operators.lines import sale_lines
from storeledger.plans import intake as intake_jobs
from storeledger.sources import schemas as S
from storeledger.sources.tables import RAW_FILE_NAMES, RetailTables, conform_table, read_table

DIMENSIONS = ["stores", "products", "promotions"]
FACTS = ["sales", "inventory_snapshots"]


# ------------------------------------------------------------------ reload


def load_retail_tables(spark: SparkSession, raw_dir: str, warehouse: str) -> DataFrame:
    """Replace the five stored tables with the raw files, dimensions first.

    Rows are kept as they are (dirty rows included, for the validation jobs).
    The record of intake loads is emptied, since no intake batch has been
    applied to the new contents. Returns (table_name, rows_written).
    """
    written = []
    for table in DIMENSIONS + FACTS:
        raw_path = os.path.join(raw_dir, f"{RAW_FILE_NAMES[table]}.parquet")
        df = read_table(spark, raw_path, table)
        target = os.path.join(warehouse, table)
        df.write.mode("overwrite").parquet(target)
        written.append((table, spark.read.parquet(target).count()))
    intake_jobs.reset_intake_record(spark, warehouse)
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def read_stored_tables(spark: SparkSession, warehouse: str) -> RetailTables:
    """The model as stored by ``load_retail_tables`` and later intake loads."""
    frames = {t: spark.read.schema(S.SCHEMAS[t]).parquet(os.path.join(warehouse, t))
              for t in DIMENSIONS + ["inventory_snapshots"]}
    frames["sales"] = intake_jobs.read_stored_sales(spark, warehouse)
    return RetailTables(**frames)


def append_rows(spark: SparkSession, tables: RetailTables, table: str, batch: DataFrame,
                path: str) -> DataFrame:
    """Append ``batch`` to the stored ``table`` at ``path`` only if it breaks no rule.

    The batch is cast to the declared schema, then checked for nulls, value
    checks, text limits and missing parents, and for keys repeated within the
    batch or already stored (``tables`` holds the stored rows). Returns the
    batch's violations; when there are any, nothing is written, as a failed
    bulk insert writes nothing.
    """
    rows = conform_table(batch, table).checkpoint(eager=True)
    pk = S.PRIMARY_KEYS[table]
    # Stored rows can only clash with the batch through a shared key, so only
    # those are read into the key checks (semi joins on the batch's keys).
    stored = tables.table(table)
    keys = [[pk]] + [list(cols) for t, cols in S.UNIQUE_KEYS.values() if t == table]
    related = reduce(DataFrame.unionByName,
                     [stored.join(rows.select(*k).distinct(), k, "left_semi") for k in keys])
    target = rows.unionByName(related.distinct())
    checked = RetailTables(**{
        name: (target if name == table else tables.table(name)) for name in S.SCHEMAS})
    names = {name: name for name in S.SCHEMAS}
    found = quality.all_violations(checked, names).filter(F.col("table_name") == table)
    # Only rows of the batch can fail: stored rows were checked when written.
    batch_ids = rows.select(F.col(pk).cast("bigint").alias("row_id")).distinct()
    violations = found.join(batch_ids, "row_id", "left_semi").select(*quality.VIOLATION_COLUMNS)
    violations = violations.checkpoint(eager=True)
    if violations.isEmpty():
        rows.write.mode("append").parquet(path)
    return violations


# --------------------------------------------------------- clustered layout


def write_clustered(df: DataFrame, path: str, partition_col: str, sort_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_col`` and sorted by ``sort_cols`` in files.

    Range partitioning on (partition_col, *sort_cols) gives each task a
    contiguous key range, so a large month is spread over many tasks and each
    file covers a narrow store/product range whose min/max statistics let
    readers skip row groups.
    """
    keys = [partition_col] + sort_cols
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def write_clustered_sales(tables: RetailTables, warehouse: str) -> str:
    """Lay out sales and stock counts by month, then store, product and day.

    Products are written ordered by category and brand. Returns the path of
    the clustered sales table.
    """
    sales_path = os.path.join(warehouse, "sales_by_month")
    write_clustered(tables.sales.withColumn("sale_month", F.trunc("sale_dt", "month")),
                    sales_path, "sale_month", ["store_id", "product_id", "sale_dt"])
    write_clustered(tables.inventory_snapshots.withColumn(
        "snapshot_month", F.trunc("snapshot_dt", "month")),
        os.path.join(warehouse, "inventory_snapshots_by_month"),
        "snapshot_month", ["store_id", "product_id", "snapshot_dt"])
    (tables.products.repartitionByRange("category", "brand")
     .sortWithinPartitions("category", "brand", "product_id")
     .write.mode("overwrite").parquet(os.path.join(warehouse, "products_by_category")))
    return sales_path


def _read_by_month(spark: SparkSession, path: str, table: str, month: str) -> DataFrame:
    schema = StructType([*S.SCHEMAS[table].fields, StructField(month, DateType())])
    return spark.read.schema(schema).parquet(path)


def read_clustered_sales(spark: SparkSession, path: str) -> DataFrame:
    """The clustered sales table; a filter on sale_month prunes whole folders."""
    return _read_by_month(spark, path, "sales", "sale_month")


def with_clustered_facts(spark: SparkSession, tables: RetailTables, warehouse: str) -> RetailTables:
    """``tables`` with sales and stock counts read from what ``write_clustered_sales`` stored.

    Reports over a range of dates then open the folders of its months alone.
    """
    return replace(
        tables, sales=read_clustered_sales(spark, os.path.join(warehouse, "sales_by_month")),
        inventory_snapshots=_read_by_month(
            spark, os.path.join(warehouse, "inventory_snapshots_by_month"),
            "inventory_snapshots", "snapshot_month"))


# ----------------------------------------------------- monthly summary


MONTHLY_COLUMNS = ["month_dt", "store_id", "city", "product_id", "product_name", "category",
                   "total_qty", "revenue", "gross_profit"]


def refresh_monthly_sales(tables: RetailTables, path: str) -> None:
    """Recompute the stored monthly summary in full, partitioned by month.

    The whole folder is replaced, so months that lost all their sales
    disappear; readers see the previous contents until the next refresh. Rows
    have no order within a month: sorting them all would sum the lines twice, once
    to find the bounds of the sorted ranges.
    """
    (sales.monthly_totals(tables).write.mode("overwrite")
     .partitionBy("month_dt").parquet(path))


def read_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(F.col("month_dt").cast("date").alias("month_dt"),
                     *[c for c in MONTHLY_COLUMNS if c != "month_dt"])


# ------------------------------------------------- sales cube, clean names


def publish_sales_cube(tables: RetailTables, path: str) -> None:
    """Store the sales cube in place of the previous one, with a folder per pair of levels.

    A dashboard that shows one pair of levels reads only its folder. Each pair
    is summed from a finer one that is stored already.
    """
    spark = tables.sales.sparkSession

    def folder(place: int, product: int) -> str:
        return os.path.join(path, f"place_level={cube.PLACE_LEVELS[place]}",
                            f"product_level={cube.PRODUCT_LEVELS[product]}")

    for place in reversed(range(len(cube.PLACE_LEVELS))):
        for product in reversed(range(len(cube.PRODUCT_LEVELS))):
            if product < len(cube.PRODUCT):
                level = cube.coarser_level(spark.read.parquet(folder(place, product + 1)), place, product)
            elif place < len(cube.PLACE):
                level = cube.coarser_level(spark.read.parquet(folder(place + 1, product)), place, product)
            else:
                level = cube.finest_level(tables)
            cube.level_columns(level).write.mode("overwrite").parquet(folder(place, product))


def read_sales_cube(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*cube.CUBE_COLUMNS)


def standardize_dimension_names(tables: RetailTables, out_dir: str) -> DataFrame:
    """Store the three dimensions with clean names under ``out_dir``, and the list of spellings.

    ``out_dir`` must not hold the tables that are read. Returns the stored list.
    """
    spark = tables.stores.sparkSession
    path = os.path.join(out_dir, "name_spellings")
    naming.name_spellings(tables).write.mode("overwrite").parquet(path)
    spellings = spark.read.parquet(path)
    for table in DIMENSIONS:
        clean = naming.with_clean_names(tables, spellings, table)
        clean.write.mode("overwrite").parquet(os.path.join(out_dir, table))
    return spellings


# ------------------------------------------------------------- SQL names


def register_sql_names(spark: SparkSession, tables: RetailTables,
                       monthly_path: str) -> DataFrame:
    """Register tables, views, the stored summary and two table functions for SQL.

    Re-registering replaces every name. Returns (name, kind).
    """
    registered = []
    for name in ["stores", "products", "promotions", "sales", "inventory_snapshots"]:
        tables.table(name).createOrReplaceTempView(name)
        registered.append((name, "table"))
    views = {
        "vw_daily_store_sales": sales.daily_store_sales(tables),
        "vw_promo_effectiveness": promotions.promo_effectiveness(tables),
        "vw_low_stock_products": inventory.low_stock_products(tables),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        registered.append((name, "view"))
    read_monthly_sales(spark, monthly_path).createOrReplaceTempView("mv_monthly_sales")
    registered.append(("mv_monthly_sales", "materialized"))
    _register_table_functions(spark, tables)
    registered.append(("get_store_revenue", "function"))
    registered.append(("get_low_stock_products", "function"))
    return spark.createDataFrame(registered, "name string, kind string")


def _register_table_functions(spark: SparkSession, tables: RetailTables) -> None:
    """Functions that filter two views, which the operators build for all stores, days and counts."""
    lines = sale_lines(tables, ["store_id", "sale_dt", "qty", "sale_price"])
    sales.revenue_per_store_day(lines).createOrReplaceTempView("store_daily_revenue")
    inventory.labelled_counts(tables.inventory_snapshots, tables).createOrReplaceTempView(
        "labelled_stock_counts")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION get_store_revenue(store BIGINT, first_day DATE, last_day DATE)
        RETURNS TABLE (sale_dt DATE, revenue DECIMAL(30,2))
        RETURN SELECT sale_dt, revenue FROM store_daily_revenue
               WHERE store_id = store AND sale_dt BETWEEN first_day AND last_day ORDER BY sale_dt
    """)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION get_low_stock_products(threshold INT, day DATE)
        RETURNS TABLE (snapshot_dt DATE, store_name STRING, city STRING, sku STRING,
                       product_name STRING, stock_qty INT)
        RETURN SELECT * FROM labelled_stock_counts WHERE snapshot_dt = day AND stock_qty <= threshold
               ORDER BY stock_qty NULLS LAST, city NULLS LAST, product_name NULLS LAST, sku
    """)


# ------------------------------------------------------------ report pack

# Reports published by the report pack, with their default parameters. Those with about as
# many rows as there are lines or counts are stored unsorted; a reader sorts what it shows.
REPORT_PACK = {
    "daily_store_sales": sales.daily_store_totals,
    "promo_effectiveness": promotions.promo_effectiveness,
    "low_stock_products": inventory.low_stock_counts,
    "monthly_sales": sales.monthly_totals,
    "store_revenue": sales.store_revenue,
    "low_stock_on_date": inventory.low_stock_on_date,
    "store_category_profit": sales.store_category_profit,
    "low_stock_high_sales": inventory.low_stock_high_sales,
    "promo_revenue": promotions.promo_revenue,
    "top_products_by_city": rankings.top_products_by_city,
    "category_revenue_share": sales.category_revenue_share,
    "running_revenue": rankings.running_revenue,
    "revenue_delta": rankings.revenue_delta,
    "product_rank_in_category": rankings.product_rank_in_category,
    "city_promo_revenue": promotions.city_promo_revenue,
    "product_margin": sales.product_margin,
    "avg_receipt_by_city": sales.avg_receipt_by_city,
}


def sales_in_ranges(tables: RetailTables) -> DataFrame:
    """Distinct sale lines, each partition with a range of stores and products.

    A large store spreads over several partitions, while all lines of one product
    in one store are in the same.
    """
    dealt = tables.sales.repartitionByRange("store_id", "product_id")
    return dealt if tables.sales_ids_unique else dealt.distinct()


def publish_report_pack(spark: SparkSession, tables: RetailTables, out_dir: str,
                        parallel_reports: int = 4) -> DataFrame:
    """Store every report under ``out_dir/<name>``, replacing the previous run.

    Sale lines are dealt once into ranges of stores and products, where replayed
    sale_ids are collapsed, and stay on the executors' disks until all reports are
    stored. Totals per store and product then move no line again, and those per store
    or day shrink inside each range first. Reports are written by a few concurrent
    Spark jobs, which keeps the cluster busy while small reports finish. Returns
    (report_name, rows_written), counted from the stored files.
    """
    lines = sales_in_ranges(tables).persist(StorageLevel.DISK_ONLY)
    lines.count()  # once, before reports that run at the same time ask for it
    tables = tables.with_sales(lines, ids_unique=True)

    def publish(item):
        name, report = item
        target = os.path.join(out_dir, name)
        report(tables).write.mode("overwrite").parquet(target)
        return name, spark.read.parquet(target).count()

    try:
        with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
            counts = list(pool.map(publish, REPORT_PACK.items()))
    finally:
        lines.unpersist()
    return spark.createDataFrame(counts, "report_name string, rows_written bigint")


# ------------------------------------------------------- cleaning jobs


def dedupe_replayed_sales(tables: RetailTables, path: str) -> None:
    """Store sales with one row per sale_id (copies of a replayed delivery removed).

    Lines repeating another line's values under a new sale_id are kept.
    Reports over the result can skip their own collapse
    (``RetailTables.with_sales(..., ids_unique=True)``).
    """
    # Rows sharing a sale_id are identical, so removing repeated rows keeps
    # exactly one per sale_id, with a partial aggregate in every map task.
    tables.sales.distinct().write.mode("overwrite").parquet(path)


def quarantine_invalid_sales(tables: RetailTables, path: str) -> None:
    """Split distinct sale lines into clean and quarantined ones, in one pass.

    Both land in one table partitioned by ``status``, so every line is in
    exactly one of ``status=clean`` and ``status=quarantined``; ``rules``
    lists each broken rule.
    """
    classified = quality.classify_sales(tables)
    status = F.when(F.size("rules") > 0, F.lit("quarantined")).otherwise(F.lit("clean"))
    (classified.withColumn("status", status)
     .write.mode("overwrite").partitionBy("status").parquet(path))


def read_clean_sales(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.parquet(path).filter(F.col("status") == "clean")
            .select(*[F.col(f.name).cast(f.dataType) for f in S.SALES.fields]))


def read_quarantined_sales(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.parquet(path).filter(F.col("status") == "quarantined")
            .select("sale_id", "rules"))


def data_quality_audit(tables: RetailTables, path: str) -> None:
    """Store every declared-rule violation of the five tables in one table."""
    quality.all_violations(tables).write.mode("overwrite").parquet(path)


# ------------------------------------------------------------ nightly run


def nightly_sales_refresh(spark: SparkSession, intake: DataFrame, warehouse: str) -> DataFrame:
    """Append valid intake batches, then refresh the stored monthly summary.

    Safe to rerun after a stop at any point: judged batches are skipped and
    the summary is recomputed from what is stored.
    """
    stored = read_stored_tables(spark, warehouse)
    intake_jobs.append_sales_batches(spark, stored, intake, warehouse)
    summary = os.path.join(warehouse, "monthly_sales")
    refresh_monthly_sales(read_stored_tables(spark, warehouse), summary)
    return read_monthly_sales(spark, summary)


# Independent statements of the jobs above in DuckDB SQL, over views named
# after the raw tables. Used to test the Spark plans.
LOAD_RETAIL_TABLES_SQL = """
select 'stores' as table_name, count(*) as rows_written from stores
union all select 'products', count(*) from products
union all select 'promotions', count(*) from promotions
union all select 'sales', count(*) from retail_sales
union all select 'inventory_snapshots', count(*) from inventory_snapshots
"""

WRITE_CLUSTERED_SALES_SQL = """
select *, cast(date_trunc('month', sale_dt) as date) as sale_month from retail_sales
"""

REGISTER_SQL_NAMES_SQL = """
select * from (values
  ('stores', 'table'), ('products', 'table'), ('promotions', 'table'), ('sales', 'table'),
  ('inventory_snapshots', 'table'), ('vw_daily_store_sales', 'view'),
  ('vw_promo_effectiveness', 'view'), ('vw_low_stock_products', 'view'),
  ('mv_monthly_sales', 'materialized'), ('get_store_revenue', 'function'),
  ('get_low_stock_products', 'function')) as t(name, kind)
"""

DEDUPE_REPLAYED_SALES_SQL = """
select distinct * from retail_sales
"""

QUARANTINE_INVALID_SALES_SQL = """
with s as (select distinct * from retail_sales),
r as (
  select sale_id,
         list_filter([
           case when sale_dt is null or qty is null or sale_price is null
                then 'null_required' end,
           case when qty <= 0 then 'bad_qty' end,
           case when sale_price < 0 then 'bad_price' end,
           case when store_id not in (select store_id from stores) then 'unknown_store' end,
           case when product_id not in (select product_id from products)
                then 'unknown_product' end,
           case when promo_id is not null and promo_id not in (select promo_id from promotions)
                then 'unknown_promo' end], lambda x: x is not null) as rules
  from s)
select sale_id, rules from r where len(rules) > 0
"""

DATA_QUALITY_AUDIT_SQL = f"""
select distinct * from (
  {quality.NULL_VIOLATIONS_SQL}
  union all {quality.KEY_VIOLATIONS_SQL}
  union all {quality.FOREIGN_KEY_VIOLATIONS_SQL}
  union all {quality.CHECK_VIOLATIONS_SQL}
  union all {quality.LENGTH_VIOLATIONS_SQL}
)
"""
