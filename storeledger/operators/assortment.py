"""Which products carry the revenue: ABC classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.running import with_total_before
from storeledger.operators.lines import id_totals
from storeledger.sources.tables import RetailTables


def abc_product_classes(tables: RetailTables, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Every product with its revenue and its class A, B or C.

    A product is A while the products with strictly higher revenue hold less than
    ``a_percent`` of all positive revenue, B while they hold less than
    ``b_percent``, else C. Products without positive revenue are C. Classes fall
    with revenue, so each has a least revenue, and only these two values are
    joined back to the products.
    """
    revenue = id_totals(tables, ["product_id"]).select("product_id", "revenue")
    products = (tables.products.select("product_id", "sku", "product_name", "category")
                .join(revenue, "product_id", "left"))
    # One row per amount keeps products of equal revenue together.
    amounts = (products.filter(F.col("revenue") > 0).groupBy("revenue")
               .agg(F.sum("revenue").alias("held")))
    ranked = with_total_before(amounts, F.desc("revenue"), "held", "higher")
    total = ranked.agg(F.sum("held")).scalar()

    def least(percent: int):
        above = F.col("higher") * 100 < total * percent
        return ranked.filter(above).agg(F.min("revenue")).scalar()

    abc_class = (F.when(F.col("revenue") >= least(a_percent), "A")
                 .when(F.col("revenue") >= least(b_percent), "B").otherwise("C"))
    return products.withColumn("abc_class", abc_class)


# Independent statement of the classes in DuckDB SQL, over views named after the
# raw tables. Used to test the Spark plan.
ABC_PRODUCT_CLASSES_SQL = """
with s as (select distinct * from retail_sales),
r as (select product_id, cast(sum(qty * sale_price) as decimal(30,2)) as revenue from s group by 1),
p as (select p.product_id, sku, product_name, category, revenue
      from products p left join r on r.product_id = p.product_id),
t as (select *, sum(revenue) filter (where revenue > 0) over () as total,
             coalesce(sum(revenue) filter (where revenue > 0) over (
               order by revenue desc nulls last
               range between unbounded preceding and current row exclude group), 0) as higher
      from p)
select product_id, sku, product_name, category, revenue,
       case when revenue is null or revenue <= 0 then 'C' when higher * 100 < total * 80 then 'A'
            when higher * 100 < total * 95 then 'B' else 'C' end as abc_class
from t
"""
