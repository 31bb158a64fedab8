"""Estimates against exact results, within their stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from storeledger.operators import approx, sales
from storeledger.sources.tables import read_tables
from tests.conftest import data_root

FOLDERS = pytest.mark.parametrize("folder", ["sf0.1", "odd"])


def tables(spark, folder):
    return read_tables(spark, os.path.join(data_root(), folder))


@FOLDERS
def test_distinct_products_are_exact(spark, folder):
    t = tables(spark, folder)
    exact = {r["city"]: r["n"] for r in (
        t.sales.join(t.stores, "store_id").groupBy("city")
        .agg(F.countDistinct("product_id").alias("n")).collect())}
    found = approx.approx_distinct_products_by_city(t).collect()
    assert {r["city"]: r["approx_distinct_products"] for r in found} == exact


@FOLDERS
def test_category_shares_are_within_bounds(spark, folder):
    t = tables(spark, folder)
    exact = {r["category"]: float(r["revenue_share_pct"]) for r in sales.category_revenue_share(t).collect()}
    found = {r["category"]: r["revenue_share_pct"] for r in approx.approx_category_revenue_share(t).collect()}
    assert found.keys() == exact.keys()
    for category, share in exact.items():
        assert abs(found[category] - share) <= max(0.05, 0.05 * share)
