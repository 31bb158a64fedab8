"""Raw intake lines: text fields converted to the declared sale types.

Intake arrives in delivery batches of text lines without sale ids. A line
converts when, after trimming surrounding spaces, its date is a real
calendar date written YYYY-MM-DD, its ids and quantity are base-10 integers
and its price uses '.' with at most two decimals and fits decimal(12,2). A
field that does not convert becomes null; ``conform_ok`` records whether the
whole line converted and carries every required field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.sources.schemas import PRICE

LINE_KEY = ["batch_id", "line_no"]
TEXT_FIELDS = ["sale_dt", "store_id", "product_id", "qty", "sale_price", "promo_id"]

# Accepted text shapes (after trimming spaces).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"


def _text(name: str) -> Column:
    """Trimmed field; empty text counts as absent."""
    t = F.trim(F.col(name))
    return F.when(t != "", t)


def conform_intake(intake: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per distinct (batch_id, line_no) with typed fields and ``conform_ok``.

    Repeated deliveries of a line are identical, so they collapse to one row
    keyed by (batch_id, line_no). With ``keep_text``, a column ``text`` holds the
    fields as delivered for lines that do not convert, and null for the others.
    """
    return convert_fields(intake.dropDuplicates(LINE_KEY), keep_text)


def convert_fields(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """``conform_intake`` for lines that are distinct already."""
    texts = lines.select(
        "batch_id", "line_no", "received_at",
        F.struct(*TEXT_FIELDS).alias("text"), *[_text(c).alias(f"_{c}") for c in TEXT_FIELDS])

    def integer(c: str, type_name: str) -> Column:
        t = F.col(f"_{c}")
        return F.when(t.rlike(INTEGER_PATTERN), F.expr(f"try_cast(_{c} as {type_name})"))

    converted = texts.select(
        "batch_id", "line_no", "received_at",
        F.when(F.col("_sale_dt").rlike(DATE_PATTERN),
               F.try_to_date(F.col("_sale_dt"), "yyyy-MM-dd")).alias("sale_dt"),
        integer("store_id", "bigint").alias("store_id"),
        integer("product_id", "bigint").alias("product_id"),
        integer("qty", "int").alias("qty"),
        F.when(F.col("_sale_price").rlike(PRICE_PATTERN),
               F.expr(f"try_cast(_sale_price as {PRICE.simpleString()})")).alias("sale_price"),
        integer("promo_id", "bigint").alias("promo_id"),
        F.col("_promo_id"), "text")
    required = ["sale_dt", "store_id", "product_id", "qty", "sale_price"]
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    ok = ok & (F.col("_promo_id").isNull() | F.col("promo_id").isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    text = [F.when(~ok, F.col("text")).alias("text")] if keep_text else []
    return converted.select("batch_id", "line_no", "received_at", *required, "promo_id",
                            ok.alias("conform_ok"), *text)


# Independent statement of the conversion in DuckDB SQL, over a view named
# sales_intake. Used to test the Spark plan.
CONFORM_SALES_INTAKE_SQL = r"""
with l as (select distinct * from sales_intake),
t as (
  select batch_id, line_no, received_at,
         nullif(trim(sale_dt), '') as d, nullif(trim(store_id), '') as st,
         nullif(trim(product_id), '') as pr, nullif(trim(qty), '') as q,
         nullif(trim(sale_price), '') as p, nullif(trim(promo_id), '') as pm
  from l),
c as (
  select batch_id, line_no, received_at,
         case when regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then cast(try_strptime(d, '%Y-%m-%d') as date) end as sale_dt,
         case when regexp_full_match(st, '[+-]?[0-9]+') then try_cast(st as bigint) end
           as store_id,
         case when regexp_full_match(pr, '[+-]?[0-9]+') then try_cast(pr as bigint) end
           as product_id,
         case when regexp_full_match(q, '[+-]?[0-9]+') then try_cast(q as integer) end as qty,
         case when regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
              then try_cast(p as decimal(12,2)) end as sale_price,
         case when regexp_full_match(pm, '[+-]?[0-9]+') then try_cast(pm as bigint) end
           as promo_id,
         pm
  from t)
select batch_id, line_no, received_at, sale_dt, store_id, product_id, qty, sale_price, promo_id,
       coalesce(sale_dt is not null and store_id is not null and product_id is not null
                and qty is not null and sale_price is not null
                and (pm is null or promo_id is not null), false) as conform_ok
from c
"""
