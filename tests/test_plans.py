"""Physical plans: push-down, pruning, no Python evaluation, no fact-sized single task."""

import datetime as dt
import inspect
import os

import pytest

from storeledger.operators import forecast
from storeledger.operators.lines import id_totals
from storeledger.plans import reports
from storeledger.plans import warehouse as wh
from storeledger.sources.tables import read_tables
from tests.conftest import data_root

REPORTS = [n for n, fn in vars(reports).items()
           if inspect.isfunction(fn) and fn.__module__ == reports.__name__]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, name):
    plan = getattr(reports, name)(spark, folder())._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_date_range_reaches_the_scan(spark):
    plan = executed_plan(reports.store_category_profit(spark, folder()))
    assert "PushedFilters: [IsNotNull(sale_dt), GreaterThanOrEqual(sale_dt,2026-01-01)" in plan
    assert "LessThanOrEqual(sale_dt,2026-01-31)" in plan


def test_store_filter_reaches_the_scan(spark):
    plan = executed_plan(reports.store_revenue(spark, folder()))
    assert "EqualTo(store_id,1)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = executed_plan(reports.avg_receipt_by_city(spark, folder()))
    assert "ReadSchema: struct<sale_id:bigint,store_id:bigint,qty:int,sale_price:decimal(12,2)>" \
        in plan


@pytest.mark.parametrize("name", ["running_revenue", "revenue_delta", "top_products_by_city",
                                  "product_rank_in_category", "category_revenue_share"])
def test_windows_and_totals_run_over_aggregates(spark, name):
    df = getattr(reports, name)(spark, folder())
    plan = executed_plan(df)
    # A single-partition exchange may only carry a global total of aggregated rows.
    for line in plan.splitlines():
        if "Exchange SinglePartition" in line:
            assert name == "category_revenue_share"


def test_fact_to_fact_join_is_between_aggregates(spark):
    plan = executed_plan(reports.oversold_stock(spark, folder()))
    lines = plan.splitlines()
    join = next(i for i, ln in enumerate(lines) if "Join [sale_dt" in ln)
    below = "\n".join(lines[join:])
    # Sales reduced to units per (day, store, product); counts to n and max stock.
    assert "HashAggregate(keys=[sale_dt" in below and "functions=[sum(qty" in below
    assert "HashAggregate(keys=[snapshot_dt" in below and "max(stock_qty" in below


def test_lines_of_a_product_in_a_store_move_once(spark):
    """Copies of a line are dropped, and the others summed, where the first shuffle put them."""
    plan = executed_plan(id_totals(read_tables(spark, folder()), ["store_id", "product_id"]))
    assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_forecast_scans_hold_no_lines_in_memory(spark):
    """Copies are looked for after lines are dealt by sale_id, not in a hash table per scan task."""
    units = forecast._units_by_block(read_tables(spark, folder()), dt.date(2026, 12, 3))
    plan = executed_plan(units).split("== Initial Plan ==")[0]
    assert "HashAggregate(keys=[sale_id" not in plan


def test_cube_levels_are_summed_from_stored_ones(spark, scratch, monkeypatch):
    """Rows are not repeated for every pair of levels: each pair reads the next finer one."""
    read, coarser = [], wh.cube.coarser_level
    monkeypatch.setattr(wh.cube, "coarser_level", lambda finer, *at: read.append(finer.inputFiles()) or coarser(finer, *at))
    wh.publish_sales_cube(read_tables(spark, folder()), os.path.join(scratch, "cube"))
    assert len(read) == 11 and all("place_level=" in file for files in read for file in files)


def test_distinct_products_shuffle_one_row_per_city_and_task(spark):
    plan = executed_plan(reports.approx_distinct_products_by_city(spark, folder()))
    assert "hashpartitioning(city" in plan
    assert "hashpartitioning(store_id" not in plan


def test_stock_cover_moves_sale_lines_once(spark):
    plan = executed_plan(reports.stock_cover_days(spark, folder()))
    moves = [line for line in plan.split("== Initial Plan ==")[0].splitlines() if "Exchange hashpartitioning" in line]
    assert len([line for line in moves if "store_id" in line or "_store" in line]) == 2  # lines, and stock counts
