"""Second looks at the intake: repair rejected batches, take back batches sent twice.

Both work on the stored record of the intake loads (``plans.intake``) and add a
load to it. What they change counts once that load is finished, whole, and a
repeated run finds nothing left to do.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.measures import line_revenue, money_sum
from storeledger.plans import intake as intake_jobs
from storeledger.sources.intake import LINE_KEY, TEXT_FIELDS, convert_fields
from storeledger.sources.tables import RetailTables

# Notations that a repair reads, after trimming spaces.
DOTTED_DATE = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$"
COMMA_PRICE = r"^[+-]?([0-9]+,[0-9]{0,2}|,[0-9]{1,2})$"


def to_correct_path(warehouse: str) -> str:
    return os.path.join(warehouse, "intake_to_correct")


def read_again(held: DataFrame) -> DataFrame:
    """Quarantined lines, with dotted dates and comma prices read as what they mean.

    ``repaired`` marks lines where a field converts that did not before. Lines
    that had converted, and all other fields, stay as they are.
    """
    converted = held.filter(F.col("text").isNull()).withColumn("repaired", F.lit(False))
    broken = held.filter(F.col("text").isNotNull())
    texts = broken.select(*LINE_KEY, "received_at", "text.*")
    date, price = F.trim("sale_dt"), F.trim("sale_price")
    texts = (texts.withColumn("sale_dt", F.regexp_replace(date, DOTTED_DATE, "$3-$2-$1"))
             .withColumn("sale_price", F.when(price.rlike(COMMA_PRICE), F.replace(price, F.lit(","), F.lit(".")))
                         .otherwise(price)))
    before = broken.select(*LINE_KEY, "text", F.col("sale_dt").alias("_day"), F.col("sale_price").alias("_price"))
    again = (convert_fields(texts).join(before, LINE_KEY)
             .withColumn("repaired", (F.col("_day").isNull() & F.col("sale_dt").isNotNull())
                         | (F.col("_price").isNull() & F.col("sale_price").isNotNull()))
             .drop("_day", "_price"))
    return converted.unionByName(again)


def repair_rejected_batches(spark: SparkSession, tables: RetailTables, warehouse: str) -> DataFrame:
    """Load the rejected batches whose faulty lines are only written in another notation.

    Each batch that stands rejected is judged again on all its lines, after
    ``read_again``. Those that pass are loaded whole under new sale_ids. Of the
    others nothing is loaded, and their failing lines are stored, as delivered and
    with the rules they break, at ``to_correct_path``. Returns one row per batch.
    """
    held = intake_jobs.committed_quarantine(spark, warehouse)
    schema = "batch_id bigint, lines bigint, repaired_lines bigint, failing_lines bigint, loaded boolean"
    if held is None:
        return spark.createDataFrame([], schema)
    lines = read_again(held.drop("load", "rules", "line_ok"))
    judged = intake_jobs.judge_lines(lines, tables).checkpoint(eager=True)
    failing = F.count_if(~F.col("line_ok"))
    batches = judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("repaired").alias("repaired_lines"),
        failing.alias("failing_lines"), (failing == 0).alias("loaded")).checkpoint(eager=True)
    left = judged.filter(~F.col("line_ok")).select(*LINE_KEY, "received_at", *TEXT_FIELDS, "text", "rules")
    left.write.mode("overwrite").parquet(to_correct_path(warehouse))
    passing = judged.join(batches.filter("loaded").select("batch_id"), "batch_id", "left_semi")
    intake_jobs.store_judged(spark, warehouse, passing.drop("repaired"))
    return batches


def withdraw_resent_batches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Take the lines of batches that repeat an earlier batch out of the stored sales.

    Accepted batches are one delivery if they hold the same line numbers with the
    same converted values. The one received first stays, on a tie the smallest
    batch_id. Batches are compared by their number of lines and two sums of 64-bit
    line hashes, which no order of lines changes. Later loads still know the withdrawn
    lines, so the same intake does not bring them back. Returns one row per batch
    that stood accepted, with the batch that stays, if another.
    """
    accepted = intake_jobs.committed_accepted(spark, warehouse)
    schema = "batch_id bigint, lines bigint, revenue decimal(30,2), original_batch_id bigint"
    if accepted is None:
        return spark.createDataFrame([], schema)

    def total(salt: str):
        return F.sum(F.xxhash64(F.lit(salt), "line_no", *TEXT_FIELDS).cast("decimal(38,0)"))

    same = ["lines", "_sum1", "_sum2"]
    batches = accepted.groupBy("batch_id", "load").agg(
        F.count(F.lit(1)).alias("lines"), money_sum(line_revenue()).alias("revenue"),
        F.min("received_at").alias("received_at"), total("a").alias("_sum1"), total("b").alias("_sum2"))
    first = batches.groupBy(*same).agg(F.min(F.struct("received_at", "batch_id")).alias("_first"))
    original = F.col("_first.batch_id")
    found = (batches.join(first, same)
             .select("batch_id", "load", "lines", "revenue",
                     F.when(original != F.col("batch_id"), original).alias("original_batch_id"))
             .checkpoint(eager=True))
    resent = found.filter(F.col("original_batch_id").isNotNull())
    span = resent.agg(F.min("batch_id"), F.max("batch_id"), F.count(F.lit(1)),
                      F.bit_xor(F.xxhash64("batch_id", "load"))).first()
    if span[2]:
        load = f"withdraw-{span[0]}-{span[1]}-{span[2]}-{span[3] & 0xFFFFFFFF:08x}"
        intake_jobs.replace_batches(warehouse, load, resent)
        intake_jobs.finish_load(spark, warehouse, load)
    return found.drop("load")


# Independent statements of both jobs in DuckDB SQL, over views named after the
# raw tables. Used to test the Spark plans.
REPAIRED_INTAKE_SQL = r"""
select batch_id, line_no, received_at,
       regexp_replace(trim(sale_dt), '^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$', '\3-\2-\1') as sale_dt,
       store_id, product_id, qty,
       case when regexp_full_match(trim(sale_price), '[+-]?[0-9]*,[0-9]*')
            then replace(sale_price, ',', '.') else sale_price end as sale_price, promo_id
from sales_intake
"""

REPAIR_REJECTED_BATCHES_SQL = f"""
with before as ({intake_jobs.JUDGED_INTAKE_LINES_SQL}),
after as ({intake_jobs.JUDGED_INTAKE_LINES_SQL.replace("from sales_intake", f"from ({REPAIRED_INTAKE_SQL})")}),
r as (select batch_id from before group by 1 having not bool_and(line_ok))
select a.batch_id, count(*) as lines,
       count(*) filter (where (b.sale_dt is null and a.sale_dt is not null)
                           or (b.sale_price is null and a.sale_price is not null)) as repaired_lines,
       count(*) filter (where not a.line_ok) as failing_lines, bool_and(a.line_ok) as loaded
from after a join before b on b.batch_id = a.batch_id and b.line_no = a.line_no
where a.batch_id in (select batch_id from r) group by 1
"""

WITHDRAW_RESENT_BATCHES_SQL = f"""
with j as ({intake_jobs.JUDGED_INTAKE_LINES_SQL}),
b as (select batch_id, count(*) as lines, cast(sum(qty * sale_price) as decimal(30,2)) as revenue,
             min(received_at) as received_at,
             list((line_no, sale_dt, store_id, product_id, qty, sale_price, promo_id) order by line_no) as content
      from j group by 1 having bool_and(line_ok)),
o as (select *, first(batch_id) over (partition by content order by received_at, batch_id) as original from b)
select batch_id, lines, revenue, nullif(original, batch_id) as original_batch_id from o
"""
