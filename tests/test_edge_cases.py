"""Hand-built tables: a small worked example and the traps of each report.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storeledger.functions.measures import exact_mean, percentage
from storeledger.operators import sales
from storeledger.sources import schemas as S
from storeledger.sources.tables import RetailTables

d = dt.date

STORES = [(1, "Север", "Тверь", "Запад", "mall"), (2, "Юг", "Тверь", "Запад", "kiosk"),
          (3, "Порт", "Сочи", "Юг", "street")]
# Two products share a name, and one has no cost.
PRODUCTS = [(1, "A-1", "Шарф", "Аксессуары", "Ладья", D("4")), (2, "A-2", "Шарф", "Аксессуары", "Ладья", D("5")),
            (3, "B-1", "Плащ", "Верх", "Ладья", D("30")), (4, "B-2", "Зонт", "Верх", "Ладья", None)]
# Two promotions share a name.
PROMOS = [(1, "Скидка дня", d(2026, 1, 5), d(2026, 1, 5), D("20")),
          (2, "Скидка дня", d(2026, 1, 6), d(2026, 1, 6), D("20")),
          (3, "Финал", d(2026, 1, 15), d(2026, 1, 31), D("10"))]
# (id, day, store, product, qty, price, promo, same-day stock)
LINES = [(1, d(2026, 1, 5), 1, 1, 2, "10", 1, 3), (2, d(2026, 1, 5), 2, 2, 1, "10", 2, 20),
         (3, d(2026, 1, 5), 1, 3, 1, "50", None, 1), (4, d(2026, 1, 20), 3, 3, 3, "45", 3, 2),
         (5, d(2026, 2, 3), 3, 4, 2, "8", None, 9), (6, d(2026, 2, 3), 1, 1, 4, "10", None, 4)]


def model(spark, lines=LINES, stores=STORES, products=PRODUCTS, promos=PROMOS, counts=None):
    sales_rows = [(i, day, st, pr, q, D(p), pm) for i, day, st, pr, q, p, pm, _ in lines]
    if counts is None:
        counts = [(i, day, st, pr, stock) for i, day, st, pr, _, _, _, stock in lines]
    return RetailTables(
        stores=spark.createDataFrame(stores, S.STORES),
        products=spark.createDataFrame(products, S.PRODUCTS),
        promotions=spark.createDataFrame(promos, S.PROMOTIONS),
        sales=spark.createDataFrame(sales_rows, S.SALES),
        inventory_snapshots=spark.createDataFrame(counts, S.INVENTORY_SNAPSHOTS))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_category_share_and_margin(spark):
    m = model(spark)
    assert rows(sales.category_revenue_share(m), "category", "revenue_share_pct") == [
        ("Верх", D("74.17")), ("Аксессуары", D("25.83"))]
    assert rows(sales.product_margin(m), "sku", "cost_total", "gross_profit", "margin_pct") == [
        ("B-2", None, None, None), ("B-1", D("120.00"), D("65.00"), D("35.14")),
        ("A-1", D("24.00"), D("36.00"), D("60.00")), ("A-2", D("5.00"), D("5.00"), D("50.00"))]


def test_store_category_profit(spark):
    assert rows(sales.store_category_profit(model(spark)), "store_id", "category", "total_qty", "revenue",
                "gross_profit") == [(3, "Верх", 3, D("135.00"), D("45.00")), (1, "Верх", 1, D("50.00"), D("20.00")),
                                    (1, "Аксессуары", 2, D("20.00"), D("12.00")),
                                    (2, "Аксессуары", 1, D("10.00"), D("5.00"))]


def test_monthly_profit_with_null_price_cost_and_qty(spark):
    day = d(2026, 1, 5)
    lines = spark.createDataFrame([(1, day, 1, 1, 2, D("10"), None), (2, day, 1, 1, 7, None, None),
                                   (3, day, 1, 1, None, D("3"), None), (4, day, 1, 4, 1, D("8"), None)], S.SALES)
    got = rows(sales.monthly_sales(model(spark).with_sales(lines)), "product_id", "total_qty", "revenue",
               "gross_profit")
    # The seven units without a price earn nothing and cost nothing.
    assert sorted(got) == [(1, 9, D("20.00"), D("12.00")), (4, 1, D("8.00"), None)]


def test_store_revenue_range_ends_and_null_argument(spark):
    m = model(spark)
    assert rows(sales.store_revenue(m, 1, d(2026, 1, 5), d(2026, 2, 3)), "sale_dt", "revenue") == [
        (d(2026, 1, 5), D("70.00")), (d(2026, 2, 3), D("40.00"))]
    assert sales.store_revenue(m, 1, d(2026, 1, 6), d(2026, 2, 2)).count() == 0
    assert sales.store_revenue(m, None).count() == 0
    assert sales.store_revenue(m, 1, d(2026, 3, 1), d(2026, 1, 1)).count() == 0


def test_exact_rounding_where_double_rounding_fails(spark):
    # 20,001 prices summing to 100.00: mean 0.0049998 rounds to 0.00.
    df = spark.createDataFrame([(D("100.00"), 20001, D("1234499.99"), D("10000000.00"))],
                               "s decimal(30,2), n bigint, a decimal(30,2), b decimal(30,2)")
    got = df.select(exact_mean("s", "n").alias("m"), percentage("a", "b").alias("p")).first()
    assert (got["m"], got["p"]) == (D("0.00"), D("12.34"))
    halves = spark.createDataFrame([(D("0.03"), 2, D("-0.03"), 2)],
                                   "a decimal(30,2), n bigint, b decimal(30,2), m bigint")
    got = halves.select(exact_mean("a", "n").alias("x"), exact_mean("b", "m").alias("y")).first()
    assert (got["x"], got["y"]) == (D("0.02"), D("-0.02"))


@pytest.mark.parametrize("price,expected", [("0", None), ("200.00", D("-0.01"))])
def test_margin_edge_values(spark, price, expected):
    products = [(1, "S1", "P1", "C", "B", D("200.01"))]
    lines = [(1, d(2026, 1, 1), 1, 1, 1, price, None, 0)]
    got = sales.product_margin(model(spark, lines=lines, products=products)).first()
    if expected is None:
        assert got["margin_pct"] is None
    else:
        assert got["gross_profit"] == expected and got["margin_pct"] == D("-0.01")


def test_null_sale_date_forms_its_own_group(spark):
    lines = LINES + [(50, None, 1, 1, 2, "10", None, 0)]
    m = model(spark, lines=lines, counts=[])
    df = sales.daily_store_sales(m)
    assert df.filter(F.col("sale_dt").isNull()).count() == 1
    assert rows(df, "sale_dt")[-1] == (None,)


def test_conform_table_casts_text_and_rejects_bad_values(spark):
    from pyspark.errors import PySparkException
    from storeledger.sources.tables import conform_table
    text = "promo_id string, promo_name string, start_dt string, end_dt string, " \
           "discount_pct string, extra string"
    ok = spark.createDataFrame([("1", "Финал", "2026-01-15", "2026-01-31", "10", "x")], text)
    row = conform_table(ok, "promotions").first()
    assert row == (1, "Финал", d(2026, 1, 15), d(2026, 1, 31), D("10.00"))
    assert conform_table(ok, "promotions").schema == S.PROMOTIONS
    bad = spark.createDataFrame([("2", "Bad", "2026-02-30", "2026-03-01", "5", "x")], text)
    with pytest.raises(PySparkException):
        conform_table(bad, "promotions").collect()
