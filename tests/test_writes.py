"""Stored tables: staleness, all-or-nothing batches, reruns and layouts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from storeledger.operators import  sales
from storeledger.plans import warehouse as wh
from storeledger.sources.tables import read_intake, read_tables
from tests.conftest import data_root
from tests.oracle import assert_same_frames, spark_rows


def small(spark):
    return read_tables(spark, os.path.join(data_root(), "odd"))


def small_intake(spark):
    return read_intake(spark, os.path.join(data_root(), "odd", "sales_intake.parquet"))


def test_monthly_summary_is_stale_until_refreshed(spark, scratch):
    t = small(spark)
    path = os.path.join(scratch, "monthly")
    wh.refresh_monthly_sales(t, path)
    before = spark_rows(wh.read_monthly_sales(spark, path))
    # The source loses every sale after 2024: stored months stay until refresh.
    shrunk = t.with_sales(t.sales.filter(F.col("sale_dt") < dt.date(2025, 1, 1)))
    assert sorted(map(repr, spark_rows(wh.read_monthly_sales(spark, path)))) == \
        sorted(map(repr, before))
    wh.refresh_monthly_sales(shrunk, path)
    after = wh.read_monthly_sales(spark, path)
    assert_same_frames(after, sales.monthly_sales(shrunk))
    assert after.filter(F.col("month_dt") >= dt.date(2025, 1, 1)).count() == 0


def test_monthly_summary_is_stored_without_sorting_it_whole(spark, scratch, monkeypatch):
    t = small(spark)
    wanted = spark_rows(sales.monthly_sales(t))
    sorts, order_by = [], type(t.sales).orderBy
    monkeypatch.setattr(type(t.sales), "orderBy", lambda df, *by: sorts.append(by) or order_by(df, *by))
    wh.refresh_monthly_sales(t, os.path.join(scratch, "monthly"))
    assert not sorts
    stored = spark_rows(wh.read_monthly_sales(spark, os.path.join(scratch, "monthly")))
    assert sorted(map(repr, stored)) == sorted(map(repr, wanted))


def test_nightly_refresh_rerun_gives_same_summary(spark, scratch):
    raw = os.path.join(data_root(), "odd")
    wh.load_retail_tables(spark, raw, scratch)
    first = wh.nightly_sales_refresh(spark, small_intake(spark), scratch)
    rows = spark_rows(first)
    second = wh.nightly_sales_refresh(spark, small_intake(spark), scratch)
    assert sorted(map(repr, spark_rows(second))) == sorted(map(repr, rows))


def test_reload_twice_gives_same_rows(spark, scratch):
    raw = os.path.join(data_root(), "odd")
    wh.load_retail_tables(spark, raw, scratch)
    first = wh.read_stored_tables(spark, scratch)
    snapshot = {n: sorted(map(repr, spark_rows(first.table(n))))
                for n in ["stores", "products", "promotions", "sales", "inventory_snapshots"]}
    wh.load_retail_tables(spark, raw, scratch)
    second = wh.read_stored_tables(spark, scratch)
    for name, rows in snapshot.items():
        assert sorted(map(repr, spark_rows(second.table(name)))) == rows


def test_clustered_month_reads_only_its_rows(spark, scratch):
    t = small(spark)
    path = wh.write_clustered_sales(t, scratch)
    month = dt.date(2025, 3, 1)
    one = wh.read_clustered_sales(spark, path).filter(F.col("sale_month") == month)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan
    expected = t.sales.filter(F.trunc("sale_dt", "month") == month)
    assert_same_frames(one.drop("sale_month"), expected)


def test_quarantine_puts_each_line_in_one_output(spark, scratch):
    t = small(spark)
    wh.quarantine_invalid_sales(t, scratch)
    clean = wh.read_clean_sales(spark, scratch).select("sale_id")
    bad = wh.read_quarantined_sales(spark, scratch).select("sale_id")
    distinct_ids = t.sales.select("sale_id").distinct()
    assert clean.intersect(bad).count() == 0
    assert clean.union(bad).count() == distinct_ids.count()


def test_append_rows_writes_clean_batch_and_rejects_bad_one(spark, scratch):
    from pyspark.sql import types as T
    from storeledger.sources import schemas as S
    t = small(spark)
    path = os.path.join(scratch, "stores")
    t.stores.write.parquet(path)
    stored = t.with_sales(t.sales)
    top = t.stores.agg(F.max("store_id")).first()[0]
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in S.STORES.fields])
    # Made-up stores for the test.
    good = spark.createDataFrame([(str(top + 1), "Новый", "Город", "Регион", "mall")], text)
    bad = spark.createDataFrame([(str(top + 2), "Ещё", None, "Регион", "mall"),
                                 ("1", "Дубль", "Город", "Регион", "x" * 31)], text)
    assert wh.append_rows(spark, stored, "stores", good, path).count() == 0
    assert spark.read.parquet(path).count() == t.stores.count() + 1
    reloaded = stored.__class__(**{**{n: stored.table(n) for n in
                                      ["products", "promotions", "sales", "inventory_snapshots"]},
                                   "stores": spark.read.parquet(path)})
    found = {(r["rule"], r["row_id"]) for r in
             wh.append_rows(spark, reloaded, "stores", bad, path).collect()}
    assert found == {("not_null_city", top + 2), ("primary_key", 1), ("max_length_format", 1)}
    assert spark.read.parquet(path).count() == t.stores.count() + 1


def test_clustered_files_are_sorted_by_store_product_day(spark, scratch):
    import glob

    import pyarrow.parquet as pq
    t = small(spark)
    path = wh.write_clustered_sales(t, scratch).replace("file:", "")
    files = glob.glob(os.path.join(path, "sale_month=*", "*.parquet"))
    assert files
    for f in files:
        rows = pq.ParquetFile(f).read(columns=["store_id", "product_id", "sale_dt"]).to_pylist()
        keys = [(r["store_id"], r["product_id"], r["sale_dt"] or dt.date.min) for r in rows]
        assert keys == sorted(keys), f


def raw_lines(spark, *lines):
    """Made-up intake lines: (batch_id, line_no, day, qty, price); store 1, product 1, no promotion."""
    at = dt.datetime(2026, 5, 1, 8)
    return spark.createDataFrame(
        [(b, n, at, day, "1", "1", qty, price, None) for b, n, day, qty, price in lines],
        "batch_id bigint, line_no int, received_at timestamp, sale_dt string, store_id string, "
        "product_id string, qty string, sale_price string, promo_id string")


def test_report_pack_moves_no_line_again_for_monthly_sales(spark):
    t = small(spark)
    dealt = t.with_sales(wh.sales_in_ranges(t), ids_unique=True)
    stored = wh.REPORT_PACK["monthly_sales"](dealt)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in plan
    assert_same_frames(stored, sales.monthly_sales(t))
