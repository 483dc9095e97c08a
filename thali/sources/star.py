"""Loading the order star from Parquet with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from thali import schema as S


def read_table(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    """Read one table of the star or beside it from ``<star_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema skips footer inference and makes a type drift in the
    landed files fail at read time instead of deep inside a report.
    """
    return spark.read.schema((S.STAR_TABLES | S.SIDE_TABLES)[name]).parquet(os.path.join(star_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class Star:
    """The five star tables as lazy DataFrames."""

    fact_orders: DataFrame
    dim_date: DataFrame
    dim_restaurants: DataFrame
    dim_locations: DataFrame
    dim_dish: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in S.STAR_TABLES}

    def with_fact(self, fact: DataFrame) -> "Star":
        return Star(fact, self.dim_date, self.dim_restaurants, self.dim_locations, self.dim_dish)

    def register_views(self) -> None:
        """Register each table as a temporary view under its own name, for SQL users."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def load_star(spark: SparkSession, star_dir: str) -> Star:
    """Lazily read the five star tables held in ``star_dir``."""
    return Star(**{name: read_table(spark, star_dir, name) for name in S.STAR_TABLES})
