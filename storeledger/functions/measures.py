"""Money measures and exact rounding.

Revenue, cost and profit are sums of exact decimals, so they need no
rounding. Means and percentages are quotients; Spark rounds a decimal
quotient to a fixed number of places before any later ``round``, and rounding
twice can move a value by a cent. ``rounded_quotient`` therefore computes the
quotient in whole hundredths with integral division, which is exact, and
rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.sources.schemas import MONEY, RATIO


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(qty: Column | str = "qty", price: Column | str = "sale_price") -> Column:
    """qty x unit price of one line; null when either factor is null."""
    return col(qty) * col(price)


def line_profit(qty: Column | str = "qty", price: Column | str = "sale_price",
                cost: Column | str = "cost_price") -> Column:
    """qty x (price - cost); null when any factor is null."""
    return col(qty) * (col(price) - col(cost))


def money_sum(expr: Column) -> Column:
    """Exact sum as decimal(30,2); null over no non-null values."""
    return F.sum(expr).cast(MONEY)


def units_sum(expr: Column | str = "qty") -> Column:
    return F.sum(col(expr)).cast("bigint")


def rounded_quotient(numerator: Column | str, denominator: Column | str,
                     scale: int = 1) -> Column:
    """round(scale x numerator / denominator, 2), half away from zero, exact.

    Null when the denominator is zero or either side is null. Both sides must
    be exact (decimal or integer); ``scale`` is an integer such as 100 for a
    percentage.
    """
    n = col(numerator).cast("decimal(34,2)")
    d = col(denominator).cast("decimal(34,2)")
    if scale != 1:
        n = n * F.lit(scale).cast("decimal(5,0)")
    # (200|n| + |d|) div (2|d|) = floor(100|n|/|d| + 1/2), the rounded
    # quotient in hundredths.
    hundredths = F.call_function(
        "div",
        F.lit(200).cast("decimal(3,0)") * F.abs(n) + F.abs(d),
        F.lit(2).cast("decimal(1,0)") * F.abs(F.nullif(d, F.lit(0))),
    )
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(38,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(RATIO)


def exact_mean(sum_col: Column | str, count_col: Column | str) -> Column:
    """Mean rounded half away from zero to 2 places; null when the count is 0."""
    return rounded_quotient(sum_col, count_col)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole, rounded half away from zero to 2 places."""
    return rounded_quotient(part, whole, scale=100)
