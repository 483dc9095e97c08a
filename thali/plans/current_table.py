"""A stored current-orders table kept up to date by merging batches of landed rows.

A merge appends the latest version of each order in its batch and touches
nothing stored before, so its work follows the batch. Reading settles the
versions: the latest ``ingested_at`` of an order wins, so older or equal
arrivals change nothing and a batch merged twice gives the same table. Replaced
versions are left behind; ``compact_current_table`` writes a table without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali import schema as S
from thali.operators.current import current_orders


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per order: its latest merged version."""
    return current_orders(spark.read.schema(S.FACT_ORDERS).parquet(table_path))


def upsert_current_orders(batch: DataFrame, table_path: str) -> None:
    """Merge ``batch`` into the current-orders table at ``table_path``; latest ``ingested_at`` wins."""
    current_orders(batch.select(*S.FACT_ORDERS.fieldNames())).write.mode("append").option("compression", "zstd").parquet(table_path)


def compact_current_table(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the table at ``table_path`` to the new folder ``new_path`` with one row per order."""
    read_current_table(spark, table_path).write.parquet(new_path)
