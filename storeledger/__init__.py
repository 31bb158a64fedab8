"""storeledger: retail sales and inventory analytics on Spark.

The library computes revenue, margin, promotion effectiveness, product
rankings, running totals, low-stock reports and data-quality checks over a
clothing chain's stores, products, promotions, sale lines and stock counts.
Every operator is a function from DataFrames to DataFrames; write jobs take
explicit paths.
"""

from storeledger.sources.tables import RetailTables, read_tables

__all__ = ["RetailTables", "read_tables"]
