"""What happened to the stock between two counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.lines import sale_lines
from storeledger.sources.tables import RetailTables

PAIR = ["store_id", "product_id"]


def reconcile_stock_counts(tables: RetailTables) -> DataFrame:
    """Each stock count against the one before, with the units sold between them.

    ``net_movement`` is what sales do not explain: goods received if positive,
    lost if negative. A count is taken before its day's sales. Several counts of
    one day are one count, the largest; counts without a stock are left out.

    Counts and sales are first brought to one row per day, then put into one
    sequence of days per store and product. Units sold before each count are a
    running total over it, and two neighbouring counts differ by what was sold
    between them, so sales are never joined to a range of days. A sequence is as
    long as the history has days, however well a product sells.
    """
    counts = (tables.inventory_snapshots.filter(F.col("stock_qty").isNotNull())
              .groupBy(*PAIR, F.col("snapshot_dt").alias("day"))
              .agg(F.max("stock_qty").alias("stock"))
              .withColumn("sold", F.lit(None).cast("bigint")))
    sold = (sale_lines(tables, [*PAIR, "sale_dt", "qty"],
                       F.col("sale_dt").isNotNull() & F.col("qty").isNotNull())
            .groupBy(*PAIR, F.col("sale_dt").alias("day")).agg(F.sum("qty").alias("sold"))
            .withColumn("stock", F.lit(None).cast("int")))
    in_order = Window.partitionBy(*PAIR).orderBy("day", F.col("stock").isNull())
    days = (counts.unionByName(sold)
            .withColumn("sold_before", F.coalesce(F.sum("sold").over(in_order), F.lit(0)))
            .filter(F.col("stock").isNotNull()))
    previous = F.lag(F.struct("day", "stock", "sold_before")).over(
        Window.partitionBy(*PAIR).orderBy("day"))
    sold_qty = F.col("sold_before") - F.col("previous.sold_before")
    return (days.withColumn("previous", previous).filter(F.col("previous").isNotNull())
            .select(*PAIR, F.col("previous.day").alias("from_dt"), F.col("day").alias("to_dt"),
                    F.col("previous.stock").alias("opening_stock"),
                    F.col("stock").alias("closing_stock"), sold_qty.alias("sold_qty"),
                    (F.col("stock").cast("bigint") - F.col("previous.stock") + sold_qty)
                    .alias("net_movement")))


# Independent statements of the stock reports in DuckDB SQL, over views named
# after the raw tables. Used to test the Spark plans.
RECONCILE_STOCK_COUNTS_SQL = """
with c as (select store_id, product_id, snapshot_dt as to_dt, max(stock_qty) as closing_stock
           from inventory_snapshots where stock_qty is not null group by all),
i as (select *, lag(to_dt) over w as from_dt, lag(closing_stock) over w as opening_stock
      from c window w as (partition by store_id, product_id order by to_dt)),
s as (select distinct * from retail_sales),
q as (select i.store_id, i.product_id, from_dt, to_dt, opening_stock, closing_stock,
             cast(coalesce(sum(qty), 0) as bigint) as sold_qty
      from i left join s on s.store_id = i.store_id and s.product_id = i.product_id
                        and s.sale_dt >= from_dt and s.sale_dt < to_dt
      where from_dt is not null group by all)
select *, closing_stock - opening_stock + sold_qty as net_movement from q
"""

STOCK_POSITION_SQL = """
with c as (select store_id, product_id, max(snapshot_dt) as count_dt
           from inventory_snapshots where stock_qty is not null group by all),
k as (select c.*, max(stock_qty) as counted_stock from c join inventory_snapshots i
        on i.store_id = c.store_id and i.product_id = c.product_id and i.snapshot_dt = c.count_dt
      group by all),
s as (select distinct * from retail_sales),
q as (select k.*, cast(coalesce(sum(qty), 0) as bigint) as sold_since
      from k left join s on s.store_id = k.store_id and s.product_id = k.product_id
                        and s.sale_dt >= count_dt
      group by all)
select *, counted_stock - sold_since as on_hand from q
"""
