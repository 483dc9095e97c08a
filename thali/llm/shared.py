"""Reading documents and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali.operators.persist import shared_folder, shared_table

__all__ = ["read_table", "shared_folder", "shared_table"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
