"""Stock reconciliation, ABC classes, discount audit, cube, forecast, clean names and intake repairs.

All rows are made up for the tests and worked out by hand.
"""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storeledger.functions.running import with_total_before
from storeledger.operators import assortment, cube, forecast, growth, naming, stock_flow
from storeledger.plans import warehouse as wh
from storeledger.sources import schemas as S
from storeledger.streaming import core
from storeledger.streaming import reports as sr
from tests.test_edge_cases import model, rows

d = dt.date


def line(sale_id, day, store, product, qty, price="1", promo=None):
    return sale_id, day, store, product, qty, price, promo, None


def test_stock_between_counts(spark):
    lines = [line(1, d(2026, 1, 1), 1, 1, 2), line(1, d(2026, 1, 1), 1, 1, 2), line(2, d(2026, 1, 2), 1, 1, None),
             line(3, d(2026, 1, 4), 1, 1, 3), line(4, None, 1, 1, 50), line(5, d(2026, 1, 9), 1, 1, 1),
             line(6, d(2026, 1, 3), 77, 1, 4)]
    counts = [(1, d(2026, 1, 1), 1, 1, 9), (2, d(2026, 1, 1), 1, 1, 10), (3, d(2026, 1, 3), 1, 1, None),
              (4, d(2026, 1, 4), 1, 1, 8), (5, d(2026, 1, 9), 1, 1, 20), (6, d(2026, 1, 1), 2, 1, 5),
              (7, d(2026, 1, 1), 77, 1, 5), (8, d(2026, 1, 5), 77, 1, 0)]
    found = stock_flow.reconcile_stock_counts(model(spark, lines, counts=counts))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, d(2026, 1, 1), d(2026, 1, 4), 10, 8, 2, 0), (1, 1, d(2026, 1, 4), d(2026, 1, 9), 8, 20, 3, 15),
        (77, 1, d(2026, 1, 1), d(2026, 1, 5), 5, 0, 4, -1)]


def test_product_classes_keep_ties_together(spark):
    # Revenue 60, 20, 20 and 0 of 100: both of 20 start below 80 percent.
    day = d(2026, 1, 1)
    lines = [line(1, day, 1, 1, 6, "10"), line(2, day, 1, 2, 2, "10"), line(3, day, 99, 3, 1, "20"),
             line(4, day, 1, 4, 1, "0")]
    found = assortment.abc_product_classes(model(spark, lines))
    assert sorted(rows(found, "product_id", "abc_class")) == [(1, "A"), (2, "A"), (3, "A"), (4, "C")]
    # 80, 15, 5: each starts exactly at a limit, and so belongs below it.
    lines = [line(1, day, 1, 1, 80), line(2, day, 1, 2, 15), line(3, day, 1, 3, 5)]
    found = assortment.abc_product_classes(model(spark, lines))
    assert sorted(rows(found, "product_id", "abc_class")) == [(1, "A"), (2, "B"), (3, "C"), (4, "C")]
    unsold = assortment.abc_product_classes(model(spark, []))
    assert {r["abc_class"] for r in unsold.collect()} == {"C"}


def test_growth_counts_stores_trading_in_both_years(spark):
    old, new = d(2025, 1, 31), d(2026, 1, 2)
    lines = [line(1, old, 1, 1, 10, "10"), line(2, old, 3, 1, None), line(3, d(2025, 3, 1), 2, 1, 1),
             line(4, new, 1, 1, 3, "50"), line(4, new, 1, 1, 3, "50"), line(5, new, 2, 1, 999),
             line(6, new, 3, 1, 1, "5"), line(7, None, 1, 1, 7)]
    found = growth.like_for_like_revenue(model(spark, lines))
    assert sorted(map(tuple, found.collect())) == [
        (d(2026, 1, 1), "Сочи", 1, D("5.00"), None, None),
        (d(2026, 1, 1), "Тверь", 1, D("150.00"), D("100.00"), D("50.00"))]


def test_revenue_change_by_price_volume_and_range(spark):
    # Product 1 cost 10 / 3 = 3.33 a unit, and 4 units make 13.32 at that price. Product 2 was dropped.
    old, new = d(2025, 1, 31), d(2026, 1, 2)
    lines = [line(1, old, 1, 1, 1, "4"), line(2, old, 9, 1, 2, "3"), line(3, old, 1, 2, 1, "7"),
             line(4, new, 1, 1, 4, "5"), line(4, new, 1, 1, 4, "5"), line(5, new, 1, 3, 1, "50"),
             line(6, new, 1, 1, None, "9")]
    found = growth.revenue_change_drivers(model(spark, lines))
    assert list(map(tuple, found.collect())) == [
        (d(2026, 1, 1), "Аксессуары", D("20.00"), D("17.00"), D("6.68"), D("3.32"), D("-7.00"))]


def test_total_before_over_many_ranges(spark):
    numbers = spark.range(1, 1001).repartition(7)
    found = with_total_before(numbers, F.desc("id"), "id", "before")
    assert all(r["before"] == sum(range(r["id"] + 1, 1001)) for r in found.collect())


def test_cube_tells_stored_nulls_from_all(spark, scratch):
    stores = [(1, "a", "Тверь", None, "mall"), (2, "b", "Сочи", "Юг", "mall")]
    products = [(1, "p", "Шарф", "Верх", None, D("4"))]
    lines = [line(1, d(2026, 1, 5), 1, 1, 2, "10"), line(2, d(2026, 1, 6), 2, 1, 1, "10"), line(3, None, 1, 1, None),
             line(4, d(2026, 1, 6), 404, 1, 1, "10")]
    path = os.path.join(scratch, "cube")
    for _ in range(2):  # the second run replaces the first
        wh.publish_sales_cube(model(spark, lines, stores, products), path)
    found = wh.read_sales_cube(spark, path)
    assert found.columns == cube.CUBE_COLUMNS
    january = found.filter("month_dt = '2026-01-01'")
    assert sorted(rows(january.filter("product_level = 'all'"), "place_level", "store_id", "revenue", "gross_profit"),
                  key=str) == [
        ("all", None, D("30.00"), D("18.00")), ("city", None, D("10.00"), D("6.00")),
        ("city", None, D("20.00"), D("12.00")), ("region", None, D("10.00"), D("6.00")),
        ("region", None, D("20.00"), D("12.00")), ("store", 1, D("20.00"), D("12.00")),
        ("store", 2, D("10.00"), D("6.00"))]
    brands = january.filter("place_level = 'all' and product_level = 'brand'")
    assert rows(brands, "category", "brand", "sales_rows") == [("Верх", None, 2)]
    undated = found.filter("month_dt is null and place_level = 'all' and product_level = 'all'")
    assert rows(undated, "sales_rows", "total_qty", "revenue") == [(1, None, None)]


def test_forecast_beats_the_plain_mean_on_held_out_days(spark):
    """Two years of invented sales with busy weekends and Decembers; the last December is held out."""
    cutoff, days = d(2025, 12, 3), 728
    history = [cutoff + dt.timedelta(days=i - days + 29) for i in range(days)]

    def units(store, day):
        return store * 4 * (2 if day.weekday() > 4 else 1) * (2 if day.month == 12 else 1)

    lines = [line(1000 * i + store, day, store, 1, units(store, day))
             for i, day in enumerate(history) for store in (1, 2)]
    found = forecast.forecast_store_units(model(spark, lines), cutoff)
    got = {(r["store_id"], r["sale_dt"]): r["forecast_qty"] for r in found.collect()}
    coming = [cutoff + dt.timedelta(days=i) for i in range(1, 29)]
    assert set(got) == {(store, day) for store in (1, 2, 3) for day in coming}
    assert all(got[3, day] == 0 for day in coming)
    last = [cutoff - dt.timedelta(days=i) for i in range(28)]
    missed = plain = 0
    for store in (1, 2):
        mean = sum(units(store, day) for day in last) / 28
        missed += sum((got[store, day] - units(store, day)) ** 2 for day in coming)
        plain += sum((mean - units(store, day)) ** 2 for day in coming)
    assert missed < plain / 4
    # Later lines are never read, and without any sales everything is 0.
    earlier = [row for row in lines if row[1] <= cutoff]
    again = forecast.forecast_store_units(model(spark, earlier), cutoff).collect()
    assert {(r["store_id"], r["sale_dt"]): r["forecast_qty"] for r in again} == pytest.approx(got)
    assert {r["forecast_qty"] for r in forecast.forecast_store_units(model(spark, []), cutoff).collect()} == {0.0}


def test_names_get_their_most_frequent_spelling(spark, scratch):
    cities = ["Йошкар-Ола", " ЙОШКАР-ОЛА", "Йошкар-Ола ", "Сочи", "СОЧИ", "Йошкар-Ола"]
    stores = [(i, "s", city, None, None) for i, city in enumerate(cities)]
    tables = model(spark, stores=stores)
    found = wh.standardize_dimension_names(tables, scratch)
    city = found.filter("column_name = 'city'")
    clean = dict(rows(city, "stored_value", "clean_value"))
    # Three rows spell it this way once composed; of the tie, the smaller by code point stays.
    assert clean == {c: "СОЧИ" if c.upper() == "СОЧИ" else "Йошкар-Ола" for c in cities}
    stored = tables.__class__(**{**{n: tables.table(n) for n in S.SCHEMAS},
                                 **{n: spark.read.parquet(os.path.join(scratch, n)) for n in wh.DIMENSIONS}})
    assert {n: stored.table(n).count() for n in wh.DIMENSIONS} == {n: tables.table(n).count() for n in wh.DIMENSIONS}
    again = naming.name_spellings(stored)
    assert again.filter("stored_value != clean_value").isEmpty()


def intake_lines(spark, *lines):
    """Intake lines of (batch_id, line_no, hour received, day, qty, price); store 1, product 1."""
    return spark.createDataFrame(
        [(b, n, dt.datetime(2026, 5, 1, hour), day, "1", "1", qty, price, None) for b, n, hour, day, qty, price in lines],
        S.SALES_INTAKE)


def test_stock_position_with_late_counts_and_sales(spark, scratch):
    """Sales before any count, a late older count, a later count that resets, and a replayed line."""
    sales_in, counts_in = os.path.join(scratch, "sales"), os.path.join(scratch, "counts")
    steps = [
        ([line(1, d(2026, 1, 5), 1, 1, 2), line(2, d(2026, 1, 1), 1, 1, 7), line(3, d(2026, 1, 5), 9, 1, 1)], [], []),
        ([], [(1, d(2026, 1, 3), 1, 1, 10)], [(1, 1, d(2026, 1, 3), 10, 2, 8)]),
        ([line(1, d(2026, 1, 5), 1, 1, 2), line(4, d(2026, 1, 2), 1, 1, 5), line(5, d(2026, 1, 8), 1, 1, 20)],
         [(2, d(2026, 1, 1), 1, 1, 99)], [(1, 1, d(2026, 1, 3), 10, 22, -12)]),
        ([line(6, d(2026, 1, 8), 1, 1, None)], [(3, d(2026, 1, 8), 1, 1, 30), (4, d(2026, 1, 8), 1, 1, 31), (5, d(2026, 1, 9), 1, 1, None)],
         [(1, 1, d(2026, 1, 8), 31, 20, 11)])]
    for lines, counts, wanted in steps:
        arrived = model(spark, lines, counts=counts)
        arrived.sales.write.mode("append").parquet(sales_in)
        arrived.inventory_snapshots.write.mode("append").parquet(counts_in)
        found = core.drain(sr.stock_position(core.read_stream(spark, sales_in, S.SALES),
                                             core.read_stream(spark, counts_in, S.INVENTORY_SNAPSHOTS)),
                           os.path.join(scratch, "run"))
        assert sorted(map(tuple, found.collect())) == wanted
