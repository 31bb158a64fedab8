"""Revenue against the same month a year earlier: comparable stores, and what moved a category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.measures import percentage, rounded_quotient
from storeledger.operators.lines import id_totals, products_of, sale_lines, stores_of
from storeledger.sources.schemas import MONEY
from storeledger.sources.tables import RetailTables


def month_and_year_before(tables: RetailTables, key: str, where: Column) -> DataFrame:
    """Totals per month and ``key``, beside those of the same month a year earlier.

    Each month's totals are listed twice, for their own month and as the past of
    the month a year later, and meet in one aggregate instead of a self-join.
    ``lines`` or ``prior_lines`` is null where one of the two months has no line.
    """
    sold = sale_lines(tables, ["sale_dt", key, "qty", "sale_price"], where).withColumn(
        "sale_dt", F.trunc("sale_dt", "month"))
    totals = id_totals(tables.with_sales(sold, ids_unique=True), ["sale_dt", key])
    values = ["lines", "units", "revenue"]
    both = totals.select("sale_dt", key, *values, F.explode(F.array(F.lit(0), F.lit(12))).alias("later"))
    return both.groupBy(F.add_months("sale_dt", F.col("later")).alias("month_dt"), key).agg(
        *[F.max(F.when(F.col("later") == months, F.col(v))).alias(name + v)
          for months, name in ((0, ""), (12, "prior_")) for v in values])


def like_for_like_revenue(tables: RetailTables) -> DataFrame:
    """Monthly revenue per city and its growth over a year, over stores trading in both months.

    Stores that opened or closed in between count in neither figure. Growth is
    null where the earlier revenue is not positive.
    """
    months = month_and_year_before(tables, "store_id", F.col("sale_dt").isNotNull())
    cities = (months.filter("lines > 0 and prior_lines > 0").join(stores_of(tables, "city"), "store_id")
              .groupBy("month_dt", "city").agg(
                  F.count(F.lit(1)).alias("stores"), F.sum("revenue").cast(MONEY).alias("revenue"),
                  F.sum("prior_revenue").cast(MONEY).alias("prior_revenue")))
    growth = percentage(F.col("revenue") - F.col("prior_revenue"), "prior_revenue")
    return cities.withColumn("growth_pct", F.when(F.col("prior_revenue") > 0, growth))


def revenue_change_drivers(tables: RetailTables) -> DataFrame:
    """Each category's revenue change over a year, split into price, volume and range.

    A product with units in both months changes revenue by its price (this
    month's units at the new price instead of the old mean price) and by its
    volume (more or fewer units at the old price). All that other products add
    or take away, such as new and dropped ones, is the range. The three effects
    add up to the whole change.
    """
    valued = F.col("sale_dt").isNotNull() & F.col("qty").isNotNull() & F.col("sale_price").isNotNull()
    products = month_and_year_before(tables, "product_id", valued).fillna(
        0, ["lines", "prior_lines", "units", "prior_units"]).withColumns({
            name: F.coalesce(name, F.lit(0).cast(MONEY)) for name in ("revenue", "prior_revenue")})
    at_old_price = (F.col("units").cast("decimal(16,0)") * rounded_quotient("prior_revenue", "prior_units")).cast(MONEY)
    in_both = (F.col("units") > 0) & (F.col("prior_units") > 0)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)

    return (products.withColumn("at_old_price", F.when(in_both, at_old_price))
            .join(products_of(tables, "category"), "product_id").groupBy("month_dt", "category").agg(
                total(F.col("revenue")).alias("revenue"), total(F.col("prior_revenue")).alias("prior_revenue"),
                total(F.col("revenue") - F.col("at_old_price")).alias("price_effect"),
                total(F.col("at_old_price") - F.col("prior_revenue")).alias("volume_effect"),
                total(F.when(~in_both, F.col("revenue") - F.col("prior_revenue"))).alias("range_effect"),
                F.sum("lines").alias("lines"), F.sum("prior_lines").alias("prior_lines"))
            .filter("lines > 0 and prior_lines > 0").drop("lines", "prior_lines"))


# Independent statements in DuckDB SQL, over views named after the raw tables.
# Used to test the Spark plans. Quotients are taken in whole hundredths.
LIKE_FOR_LIKE_REVENUE_SQL = """
with s as (select distinct * from retail_sales where sale_dt is not null),
m as (select cast(date_trunc('month', sale_dt) as date) as month_dt, store_id,
             cast(sum(qty * sale_price) as decimal(20,2)) as revenue from s group by 1, 2),
c as (select a.month_dt, city, count(*) as stores, cast(sum(a.revenue) as decimal(20,2)) as revenue,
             cast(sum(b.revenue) as decimal(20,2)) as prior_revenue
      from m a join m b on b.store_id = a.store_id and b.month_dt = a.month_dt - interval 1 year
      join stores on stores.store_id = a.store_id group by 1, 2),
h as (select *, cast((revenue - prior_revenue) * 100 as hugeint) as change, cast(prior_revenue * 100 as hugeint) as prior
      from c)
select month_dt, city, stores, revenue, prior_revenue, case when prior > 0 then
  cast(sign(change) * ((20000 * abs(change) + prior) // (2 * prior)) as decimal(18,0)) * 0.01 end as growth_pct
from h
"""

REVENUE_CHANGE_DRIVERS_SQL = """
with s as (select distinct * from retail_sales where sale_dt is not null and qty is not null and sale_price is not null),
m as (select cast(date_trunc('month', sale_dt) as date) as month_dt, product_id, sum(qty) as units,
             cast(sum(qty * sale_price) as decimal(20,2)) as revenue from s group by 1, 2),
y as (select cast(month_dt + interval 1 year as date) as month_dt, product_id, units, revenue from m),
p as (select month_dt, product_id, m.units is not null as sold, y.units is not null as sold_before,
             coalesce(m.units, 0) as u1, coalesce(y.units, 0) as u0,
             coalesce(m.revenue, 0) as r1, coalesce(y.revenue, 0) as r0
      from m full join y using (month_dt, product_id)),
q as (select *, case when u1 > 0 and u0 > 0 then cast(u1 * sign(r0) *
               ((2 * cast(abs(r0) * 100 as hugeint) + u0) // (2 * u0)) as decimal(18,0)) * 0.01 end as old
      from p)
select month_dt, category, sum(r1) as revenue, sum(r0) as prior_revenue,
       coalesce(sum(r1 - old), 0) as price_effect, coalesce(sum(old - r0), 0) as volume_effect,
       coalesce(sum(r1 - r0) filter (where old is null), 0) as range_effect
from q join products using (product_id) group by 1, 2 having bool_or(sold) and bool_or(sold_before)
"""
