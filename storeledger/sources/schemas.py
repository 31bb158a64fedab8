"""Declared schemas and rules of the five model tables and the intake feed.

Spark does not enforce nullability, keys, references or value checks on
Parquet, so the rules are data here and the quality operators apply them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(30, 2)        # sums of money
RATIO = T.DecimalType(20, 2)        # rounded means and percentages
PRICE = T.DecimalType(12, 2)        # unit prices and costs as stored
PERCENT = T.DecimalType(5, 2)       # promotion discount

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("format", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("cost_price", PRICE),
])

PROMOTIONS = T.StructType([
    T.StructField("promo_id", T.LongType()),
    T.StructField("promo_name", T.StringType()),
    T.StructField("start_dt", T.DateType()),
    T.StructField("end_dt", T.DateType()),
    T.StructField("discount_pct", PERCENT),
])

SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("sale_dt", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("sale_price", PRICE),
    T.StructField("promo_id", T.LongType()),
])

INVENTORY_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("snapshot_dt", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("stock_qty", T.IntegerType()),
])

SALES_INTAKE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sale_dt", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("sale_price", T.StringType()),
    T.StructField("promo_id", T.StringType()),
])

# Stored table name -> declared schema.
SCHEMAS = {
    "stores": STORES,
    "products": PRODUCTS,
    "promotions": PROMOTIONS,
    "sales": SALES,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
}

# Stored table name -> primary key column.
PRIMARY_KEYS = {
    "stores": "store_id",
    "products": "product_id",
    "promotions": "promo_id",
    "sales": "sale_id",
    "inventory_snapshots": "snapshot_id",
}

# Columns allowed to be null; every other declared column is required.
NULLABLE = {("sales", "promo_id")}

# Unique keys besides the primary keys: rule name -> (table, columns).
UNIQUE_KEYS = {
    "unique_sku": ("products", ("sku",)),
    "unique_snapshot_key": ("inventory_snapshots", ("snapshot_dt", "store_id", "product_id")),
}

# Foreign keys: (child table, column) -> (parent table, parent column).
FOREIGN_KEYS = [
    ("sales", "store_id", "stores", "store_id"),
    ("sales", "product_id", "products", "product_id"),
    ("sales", "promo_id", "promotions", "promo_id"),
    ("inventory_snapshots", "store_id", "stores", "store_id"),
    ("inventory_snapshots", "product_id", "products", "product_id"),
]

# Character limits of the bounded text columns: (table, column, limit).
TEXT_LIMITS = [
    ("stores", "store_name", 100),
    ("stores", "city", 80),
    ("stores", "region", 80),
    ("stores", "format", 30),
    ("products", "sku", 40),
    ("products", "product_name", 120),
    ("products", "category", 60),
    ("products", "brand", 60),
    ("promotions", "promo_name", 120),
]

# Label given to sales without a known promotion.
NO_PROMO = "Без промо"
