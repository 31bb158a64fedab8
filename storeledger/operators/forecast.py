"""Daily units per store for the coming four weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.lines import sale_lines
from storeledger.sources.tables import RetailTables

BLOCK_DAYS = 28  # four of each weekday
YEAR_BLOCKS = 13  # 364 days, so the same weekdays a year earlier
HISTORY_BLOCKS = 3 * YEAR_BLOCKS


def _units_by_block(tables: RetailTables, cutoff: dt.date) -> DataFrame:
    """Units per store, four-week block before the cutoff (0 is the latest) and weekday."""
    first = cutoff - dt.timedelta(days=BLOCK_DAYS * HISTORY_BLOCKS - 1)
    # Dealt by sale_id before copies are looked for, so that no scan task holds its lines in memory.
    lines = sale_lines(tables, ["sale_dt", "store_id", "qty"], F.col("sale_dt").between(first, cutoff), ["sale_id"])
    block = F.floor(F.date_diff(F.lit(cutoff), "sale_dt") / BLOCK_DAYS).cast("int")
    return (lines.groupBy("store_id", "sale_dt").agg(F.sum("qty").alias("units"))
            .groupBy("store_id", block.alias("block"), F.weekday("sale_dt").alias("weekday"))
            .agg(F.sum("units").alias("units")))


def _season(chain: DataFrame) -> DataFrame:
    """Per block, how the chain's units changed into the next four weeks one and two years before.

    1 where the history does not reach back a year. The oldest block may be
    covered in part and is left out.
    """
    in_time = Window.orderBy(F.desc("block"))  # one row per block, at most HISTORY_BLOCKS
    full = chain.filter(F.col("block") < chain.agg(F.max("block")).scalar())

    def years_back(shift: int) -> list[Column]:
        year_before = F.lag("units", shift * YEAR_BLOCKS).over(in_time)
        after_it = F.lag("units", shift * YEAR_BLOCKS - 1).over(in_time)
        return [F.when(year_before.isNotNull(), after_it), year_before]

    (after1, before1), (after2, before2) = years_back(1), years_back(2)
    zero = F.lit(0)
    ratio = ((F.coalesce(after1, zero) + F.coalesce(after2, zero))
             / F.nullif(F.coalesce(before1, zero) + F.coalesce(before2, zero), zero))
    return full.select("block", F.coalesce(ratio, F.lit(1.0)).alias("season"))


def forecast_store_units(tables: RetailTables, cutoff: dt.date = dt.date(2026, 12, 3),
                         horizon: int = BLOCK_DAYS) -> DataFrame:
    """Forecast units per store and day for ``horizon`` days, 28 at most, after ``cutoff``.

    The plain forecast is a store's mean daily units of the last 28 days. The
    fitted one takes the store's share of the chain over a year, which varies less,
    halfway with that mean, and multiplies it by how the chain sold at that time in
    earlier years and on that weekday. How far to move from the plain forecast to
    the fitted one is set by least squares on the twelve four-week blocks before
    the last, each forecast from the sales before it. Every known store gets all days, also
    one that never sold. Later or undated lines are never read.
    """
    if not 1 <= horizon <= BLOCK_DAYS:
        raise ValueError(f"horizon must be 1 to {BLOCK_DAYS} days")
    units = _units_by_block(tables, cutoff).checkpoint(eager=True)
    chain = units.groupBy("block").agg(F.sum("units").alias("units"))
    weekday = units.groupBy("weekday").agg(F.sum("units").alias("units"))
    weekday = weekday.select("weekday", (7 * F.col("units") / weekday.agg(F.sum("units")).scalar())
                             .alias("weekday_factor"))
    by_block = units.groupBy("store_id", "block").agg(F.sum("units").alias("units"))
    grid = tables.stores.select(
        "store_id", F.explode(F.sequence(F.lit(0), F.lit(2 * YEAR_BLOCKS))).alias("block"))
    year = Window.partitionBy("store_id").orderBy("block").rowsBetween(0, YEAR_BLOCKS - 1)
    chain_year = Window.orderBy("block").rowsBetween(0, YEAR_BLOCKS - 1)
    totals = (chain.withColumn("year_units", F.sum("units").over(chain_year))
              .join(_season(chain), "block")
              .select("block", (F.col("units") / F.nullif("year_units", F.lit(0))).alias("block_part"),
                      "season"))
    levels = (grid.join(by_block, ["store_id", "block"], "left").fillna(0, ["units"])
              .withColumn("steady", F.sum("units").over(year))
              .filter(F.col("block") < YEAR_BLOCKS).join(totals, "block", "left")
              .select("store_id", "block", (F.col("units") / BLOCK_DAYS).alias("plain"),
                      (F.coalesce((F.col("units") + F.col("steady") * F.col("block_part")) / 2, "units")
                       / BLOCK_DAYS * F.coalesce("season", F.lit(1.0))).alias("level")))
    weekdays = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
    daily = (levels.select("*", weekdays).join(weekday, "weekday", "left")
             .withColumn("fitted", F.col("level") * F.coalesce("weekday_factor", F.lit(1.0))))

    step = F.col("fitted") - F.col("plain")
    actual = units.select("store_id", (F.col("block") + 1).alias("block"), "weekday", "units")
    past = (daily.filter(F.col("block") > 0).join(actual, ["store_id", "block", "weekday"], "left")
            .withColumn("missed", F.coalesce("units", F.lit(0)) / (BLOCK_DAYS / 7) - F.col("plain")))
    weight = past.agg(F.coalesce(F.sum(F.col("missed") * step) / F.nullif(F.sum(step * step), F.lit(0.0)),
                                 F.lit(0.0))).scalar()
    weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), weight))
    days = F.explode(F.sequence(F.lit(cutoff + dt.timedelta(days=1)),
                                F.lit(cutoff + dt.timedelta(days=horizon)))).alias("sale_dt")
    return (tables.stores.select("store_id", days).withColumn("weekday", F.weekday("sale_dt"))
            .join(daily.filter(F.col("block") == 0), ["store_id", "weekday"])
            .select("store_id", "sale_dt",
                    F.greatest(F.lit(0.0), F.col("plain") + weight * step).alias("forecast_qty")))
