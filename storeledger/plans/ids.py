"""Consecutive surrogate keys for rows that arrive without one.

A global ``row_number`` would sort every row in one task. Instead the rows
are range-partitioned on a total order, the partitions are checkpointed so
their boundaries cannot move if a task is retried, and each row's id is its
position inside its partition plus the number of rows in all earlier
partitions. The offset table has one row per partition, so broadcasting it
is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def assign_ids(df: DataFrame, order_by: list[str], id_col: str,
               start: Column | int = 1) -> DataFrame:
    """Add ``id_col`` numbering rows ``start``, ``start + 1``, ... in ``order_by`` order.

    ``order_by`` must be a total order (unique over the rows) so the numbering
    is deterministic. ``start`` may be a one-value subquery column.
    """
    ordered = df.orderBy(*order_by).withColumn("_pos", F.monotonically_increasing_id())
    staged = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    row_in_part = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = (staged.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(id_col, (start_col + F.col("_offset") + row_in_part).cast("bigint")))
    return numbered.drop("_part", "_offset", "_pos")


def next_id_after(df: DataFrame, id_col: str) -> Column:
    """Largest ``id_col`` in ``df`` plus one (1 when empty), as a one-value subquery."""
    return df.select((F.coalesce(F.max(id_col), F.lit(0)) + 1).alias("_next")).scalar()
