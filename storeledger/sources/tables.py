"""The five-table retail model and how to read it."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources import schemas as S

# File stem of each model table in a folder of raw Parquet files.
RAW_FILE_NAMES = {
    "stores": "stores",
    "products": "products",
    "promotions": "promotions",
    "sales": "retail_sales",
    "inventory_snapshots": "inventory_snapshots",
}


@dataclass(frozen=True)
class RetailTables:
    """The model: three dimensions and two facts.

    ``sales_ids_unique`` says that no sale_id occurs twice in ``sales`` (for
    example because the table was written by the dedupe job). When it is
    false, every report first collapses rows that repeat a sale_id, which
    costs one shuffle of the sale lines keyed by sale_id.
    """

    stores: DataFrame
    products: DataFrame
    promotions: DataFrame
    sales: DataFrame
    inventory_snapshots: DataFrame
    sales_ids_unique: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_sales(self, sales: DataFrame, ids_unique: bool = False) -> "RetailTables":
        return replace(self, sales=sales, sales_ids_unique=ids_unique)


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared schema of ``table``.

    Columns are matched by name. Casts follow ANSI rules, so text that is not
    a valid date or number, and values that overflow, raise an error instead
    of becoming null.
    """
    schema = S.SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(S.SCHEMAS[table]).parquet(path)


def read_tables(spark: SparkSession, tables_dir: str,
                file_names: dict[str, str] | None = None) -> RetailTables:
    """Read the model from ``tables_dir``, one ``<name>.parquet`` per table.

    ``file_names`` maps a model table to its file stem; by default the raw
    layout (sales stored as ``retail_sales``) is expected.
    """
    names = dict(RAW_FILE_NAMES)
    names.update(file_names or {})
    frames = {
        table: read_table(spark, os.path.join(tables_dir, f"{stem}.parquet"), table)
        for table, stem in names.items()
    }
    return RetailTables(**frames)


def read_intake(spark: SparkSession, path: str) -> DataFrame:
    """Read raw intake lines (all business fields as text)."""
    return spark.read.schema(S.SALES_INTAKE).parquet(path)
