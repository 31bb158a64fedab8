"""Reading the tables of a folder."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    # Python workers must find this package also where it runs from a checkout that is not installed.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
