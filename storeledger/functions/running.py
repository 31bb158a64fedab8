"""Running totals over a whole table, without a window that puts all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(df: DataFrame, order: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come earlier in ``order``.

    The order must be strict, so that equal rows are merged beforehand. Rows are
    dealt into ranges, which are checkpointed so that their bounds cannot move if
    a task runs again. Each row adds up its own range, and the totals of the earlier
    ranges, one row each, are joined to it. Zero for the first row.
    """
    ranges = (df.orderBy(order).withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy("_range").agg(F.sum(value).alias("_total"))
               .select("_range", F.sum("_total").over(earlier_ranges).alias("_offset")))
    earlier_rows = (Window.partitionBy("_range").orderBy(order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0)
    return (ranges.withColumn("_inside", F.sum(value).over(earlier_rows))
            .join(offsets, "_range")
            .withColumn(name, F.coalesce("_offset", zero) + F.coalesce("_inside", zero))
            .drop("_range", "_inside", "_offset"))
