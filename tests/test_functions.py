"""Exact rounding, intake text conversion and consecutive ids."""

import datetime as dt
from decimal import Decimal as D
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeledger.functions.measures import rounded_quotient
from storeledger.plans.ids import assign_ids
from storeledger.sources.intake import conform_intake
from storeledger.sources.schemas import SALES_INTAKE


def exact_round(n: Fraction) -> D:
    """Round half away from zero to hundredths, with exact fractions."""
    scaled = abs(n) * 100
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    value = D(whole).scaleb(-2)
    return -value if n < 0 else value


money = st.decimals(min_value=D("-99999999.99"), max_value=D("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(money, money, st.sampled_from([1, 100])), min_size=1, max_size=40))
def test_rounded_quotient_is_exact(spark, cases):
    df = spark.createDataFrame([(n, d, s) for n, d, s in cases],
                               "n decimal(30,2), d decimal(30,2), s int")
    got = df.select(
        F.when(F.col("s") == 1, rounded_quotient("n", "d"))
        .otherwise(rounded_quotient("n", "d", scale=100)).alias("q")).collect()
    for (n, d, s), row in zip(cases, got):
        if d == 0:
            assert row["q"] is None
        else:
            assert row["q"] == exact_round(Fraction(n) * s / Fraction(d)), (n, d, s)


def test_intake_conversion_of_odd_text(spark):
    # Made-up intake lines with the faults raw deliveries carry.
    ts = dt.datetime(2026, 1, 5, 12, 0)
    rows = [
        (1, 1, ts, " 2026-01-04 ", " 12 ", "7", " 3 ", " 199.90 ", " "),
        (1, 2, ts, "2026-02-30", "12", "7", "3", "10", None),
        (1, 3, ts, "04.01.2026", "12", "7", "3", "10", ""),
        (1, 4, ts, "2026-01-04", "12", "7", "abc", "10", None),
        (1, 5, ts, "2026-01-04", "12", "7", "-2", "1,50", None),
        (1, 6, ts, "2026-01-04", "12", "7", "2", "10.123", "x"),
        (1, 7, ts, None, "12", "7", "2", "-5.5", "44"),
        (1, 1, ts, " 2026-01-04 ", " 12 ", "7", " 3 ", " 199.90 ", " "),
    ]
    got = {r["line_no"]: r for r in conform_intake(
        spark.createDataFrame(rows, SALES_INTAKE)).collect()}
    assert len(got) == 7
    one = got[1]
    assert (one["sale_dt"], one["store_id"], one["qty"], one["sale_price"], one["promo_id"],
            one["conform_ok"]) == (dt.date(2026, 1, 4), 12, 3, D("199.90"), None, True)
    assert got[2]["sale_dt"] is None and not got[2]["conform_ok"]
    assert got[3]["sale_dt"] is None and not got[3]["conform_ok"]
    assert got[4]["qty"] is None and not got[4]["conform_ok"]
    assert got[5]["qty"] == -2 and got[5]["sale_price"] is None and not got[5]["conform_ok"]
    assert got[6]["sale_price"] is None and got[6]["promo_id"] is None
    assert not got[6]["conform_ok"]
    assert got[7]["sale_price"] == D("-5.50") and got[7]["promo_id"] == 44
    assert not got[7]["conform_ok"]


def test_assign_ids_consecutive_across_partitions(spark):
    n = 50_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"),
                               (F.col("id") % 3).alias("g")).repartition(13)
    numbered = assign_ids(df, ["k"], "new_id", start=1001)
    rows = numbered.select("k", "new_id").collect()
    assert len(rows) == n
    by_key = sorted(rows, key=lambda r: r["k"])
    assert [r["new_id"] for r in by_key] == list(range(1001, 1001 + n))
