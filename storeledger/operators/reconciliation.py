"""Cross-check of revenue totals between reports that should agree.

Reports keep different lines: those of known stores, of known products, of
both, or all. On clean tables their totals are equal, so a difference shows
what unknown stores and products hide, or that a report is wrong.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators import promotions, sales
from storeledger.session import checkpoint_root
from storeledger.sources.schemas import MONEY
from storeledger.sources.tables import RetailTables

REPORTS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "daily_store_sales": sales.daily_store_sales,
    "promo_effectiveness": promotions.promo_effectiveness,
    "monthly_sales": sales.monthly_sales,
    "category_revenue_share": sales.category_revenue_share,
    "city_promo_revenue": promotions.city_promo_revenue,
    "product_margin": sales.product_margin,
    "avg_receipt_by_city": sales.avg_receipt_by_city,
}


def revenue_reconciliation(tables: RetailTables,
                           reports: dict[str, Callable[[RetailTables], DataFrame]] = REPORTS
                           ) -> DataFrame:
    """(report_name, total_revenue): the sum of each report's revenue column.

    The reports run over one stored table of distinct sales, so replayed
    sale_ids are collapsed once.
    """
    if not tables.sales_ids_unique:
        checkpoint_root(tables.sales.sparkSession)
        tables = tables.with_sales(tables.sales.distinct().checkpoint(), ids_unique=True)
    totals = [report(tables).agg(F.sum("revenue").cast(MONEY).alias("total_revenue")).select(
        F.lit(name).alias("report_name"), "total_revenue") for name, report in reports.items()]
    return reduce(DataFrame.unionByName, totals)
