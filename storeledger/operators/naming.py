"""One spelling for names that differ only in case, outer spaces or Unicode form."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.sources.tables import RetailTables

NAME_COLUMNS = [("stores", "city"), ("products", "category"), ("products", "brand"),
                ("promotions", "promo_name")]


def _composed(text: str) -> str:
    return unicodedata.normalize("NFC", text).strip()


@F.pandas_udf(T.StructType([T.StructField(n, T.StringType()) for n in ("spelling", "name_key")]))
def name_forms(values: pd.Series) -> pd.DataFrame:
    """The composed, trimmed spelling of each value and what it shares with its variants."""
    spellings = values.map(_composed)
    return pd.DataFrame({"spelling": spellings,
                         "name_key": spellings.map(lambda text: _composed(text.lower()))})


def name_spellings(tables: RetailTables) -> DataFrame:
    """Every stored value of the name columns with its clean value and its number of rows.

    Of the variants of one name, the spelling on most rows is the clean one, on a
    tie the smallest by code point. Nulls are left out. Rows are counted per value
    before Python sees the values, so each is composed once.
    """
    counted = [
        tables.table(table).filter(F.col(column).isNotNull())
        .groupBy(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 F.col(column).alias("stored_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        for table, column in NAME_COLUMNS]
    values = (reduce(DataFrame.unionByName, counted)
              .withColumn("forms", name_forms("stored_value"))
              .select("table_name", "column_name", "stored_value", "row_count", "forms.*"))
    name = ["table_name", "column_name", "name_key"]
    clean = (values.groupBy(*name, "spelling").agg(F.sum("row_count").alias("rows"))
             .groupBy(*name).agg(F.min(F.struct(-F.col("rows"), "spelling")).alias("best"))
             .select(*name, F.col("best.spelling").alias("clean_value")))
    return (values.join(clean, name)
            .select("table_name", "column_name", "stored_value", "clean_value", "row_count"))


def with_clean_names(tables: RetailTables, spellings: DataFrame, table: str) -> DataFrame:
    """``table`` with the clean value in each of its name columns; rows and other columns stay."""
    df = tables.table(table)
    for column in [c for t, c in NAME_COLUMNS if t == table]:
        clean = (spellings.filter((F.col("table_name") == table) & (F.col("column_name") == column))
                 .select(F.col("stored_value").alias(column), "clean_value"))
        df = df.join(clean, column, "left").withColumn(column, F.col("clean_value")).drop("clean_value")
    return df.select(*tables.table(table).columns)


# Independent statement of the spellings in DuckDB SQL, over views named after
# the raw tables. Used to test the Spark plan.
NAME_SPELLINGS_SQL = """
with v as (
  select 'stores' as table_name, 'city' as column_name, city as stored_value from stores
  union all select 'products', 'category', category from products
  union all select 'products', 'brand', brand from products
  union all select 'promotions', 'promo_name', promo_name from promotions),
c as (select *, count(*) as row_count, trim(nfc_normalize(stored_value)) as spelling
      from v where stored_value is not null group by all),
k as (select *, lower(spelling) as name_key from c),
s as (select table_name, column_name, name_key, spelling, sum(row_count) as n from k group by all),
b as (select *, row_number() over (partition by table_name, column_name, name_key
                                   order by n desc, spelling) as place from s)
select k.table_name, k.column_name, stored_value, b.spelling as clean_value, row_count
from k join b on b.table_name = k.table_name and b.column_name = k.column_name
             and b.name_key = k.name_key and place = 1
"""
