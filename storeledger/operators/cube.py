"""Monthly sales at every level of place and assortment.

Places nest as region, city and store, products as category and brand, and each
has the level ``all``. Sale lines are summed once, to the finest level. Every other
level is summed from the next finer one, so rows get fewer from level to level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.measures import money_sum, units_sum
from storeledger.operators.lines import id_totals, products_of, stores_of
from storeledger.sources.tables import RetailTables

PLACE = ["region", "city", "store_id"]
PRODUCT = ["category", "brand"]
# Name of the level that is grouped by the first 0, 1, 2... of these columns.
PLACE_LEVELS = ["all", "region", "city", "store"]
PRODUCT_LEVELS = ["all", "category", "brand"]
CUBE_COLUMNS = ["month_dt", "place_level", *PLACE, "product_level", *PRODUCT,
                "sales_rows", "total_qty", "revenue", "gross_profit"]


def _sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("sales_rows").alias("sales_rows"), units_sum("total_qty").alias("total_qty"),
        money_sum(F.col("revenue")).alias("_revenue"), money_sum(F.col("gross_profit")).alias("gross_profit"),
    ).withColumnRenamed("_revenue", "revenue")


def finest_level(tables: RetailTables) -> DataFrame:
    """Lines, units, revenue and gross profit per month, store, category and brand.

    Lines of unknown stores or products are left out. Stores are labelled after
    the sums, so that their texts are not moved with every line.
    """
    months = tables.with_sales(tables.sales.withColumn("month_dt", F.trunc("sale_dt", "month")),
                               tables.sales_ids_unique)
    totals = (id_totals(months, ["month_dt", "store_id", "product_id"])
              .join(products_of(tables, *PRODUCT, "cost_price"), "product_id")
              .select("month_dt", "store_id", *PRODUCT, F.col("lines").alias("sales_rows"),
                      F.col("units").alias("total_qty"), "revenue",
                      (F.col("revenue") - F.col("cost_price") * F.col("revenue_units")).alias("gross_profit")))
    return (_sums(totals, ["month_dt", "store_id", *PRODUCT])
            .join(stores_of(tables, "region", "city"), "store_id"))


def coarser_level(finer: DataFrame, places: int, products: int) -> DataFrame:
    """Sums of a finer level by the first ``places`` columns of place and ``products`` of assortment."""
    return _sums(finer, ["month_dt", *PLACE[:places], *PRODUCT[:products]])


def level_columns(level: DataFrame) -> DataFrame:
    """A level with all columns of the cube but the names of levels; those below it are null."""
    kinds = {"store_id": "bigint"}
    return level.select(*[
        F.col(c) if c in level.columns else F.lit(None).cast(kinds.get(c, "string")).alias(c)
        for c in CUBE_COLUMNS if c not in ("place_level", "product_level")])


# Independent statement of the cube in DuckDB SQL, over views named after the
# raw tables. Used to test the Spark plan.
SALES_CUBE_SQL = """
with s as (
  select cast(date_trunc('month', sale_dt) as date) as month_dt, region, city, l.store_id, category,
         brand, qty, qty * sale_price as revenue, qty * (sale_price - cost_price) as profit
  from (select distinct * from retail_sales) l
  join stores t on t.store_id = l.store_id join products p on p.product_id = l.product_id)
select month_dt,
       case when grouping(store_id) = 0 then 'store' when grouping(city) = 0 then 'city'
            when grouping(region) = 0 then 'region' else 'all' end as place_level,
       region, city, store_id,
       case when grouping(brand) = 0 then 'brand' when grouping(category) = 0 then 'category'
            else 'all' end as product_level,
       category, brand, count(*) as sales_rows, cast(sum(qty) as bigint) as total_qty,
       cast(sum(revenue) as decimal(30,2)) as revenue,
       cast(sum(profit) as decimal(30,2)) as gross_profit
from s
group by month_dt, rollup (region, city, store_id), rollup (category, brand)
"""
