"""Keeping the daily sales mart up to date as late and corrected orders land, without building it anew.

The mart lies in one folder a day. Beside it the current version of every order
is kept, also by day. A refresh finds the days whose orders changed, works out
their rows from those days' orders alone, and replaces the days whose rows
differ; the files of all other days stay as they are.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.operators.current import current_orders
from thali.operators.dates import date_lookup
from thali.operators.persist import shared_table
from thali.plans.markets import mart_rows
from thali.sources.star import Star

ORDERS = ("order_id long, ingested_at timestamp, location_id long, food_id long, price decimal(18,2), rating decimal(2,1), "
          "order_date date")
MART = ("order_date date, state string, city string, category string, total_orders long, n_priced long, total_revenue decimal(28,2), "
        "n_rated long, rating_sum decimal(28,1), min_price decimal(18,2), max_price decimal(18,2)")
KEY = ("order_date", "state", "city", "category")
CHANGES = ("order_date", "n_changed_rows", "orders_before", "orders_after", "revenue_before", "revenue_after")


def _replace_days(rows: DataFrame, days: list[dt.date | None], path: str) -> None:
    """Replace the stored rows of ``days`` by ``rows``, all of which fall on these days.

    Each day also gets a row without values, which readers skip: a day left
    without rows is thereby replaced too.
    """
    marks = rows.sparkSession.createDataFrame([(day,) for day in days], "order_date date")
    (rows.unionByName(marks, allowMissingColumns=True).hint("rebalance", "order_date")
     .write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(path))


def _read_days(spark: SparkSession, path: str, schema: str, filled: str) -> DataFrame:
    columns = [part.split()[0] for part in schema.split(", ")]
    return spark.read.schema(schema).parquet(path).where(F.col(filled).isNotNull()).select(*columns)


def _on(days: list[dt.date | None]) -> Column:
    """Whether a row falls on one of ``days``, so that only their folders are read."""
    known = F.col("order_date").isin([day for day in days if day])
    return known | F.col("order_date").isNull() if None in days else known


def _days_of(rows: DataFrame) -> list[dt.date | None]:
    return [row[0] for row in rows.select("order_date").distinct().collect()]


def _latest(landed: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The latest of the landed rows of each order, with its day."""
    dates = date_lookup(dim_date).select("date_id", "order_date")
    return (current_orders(landed).join(dates, "date_id", "left")
            .select("order_id", "ingested_at", "location_id", "food_id", "price", "rating", "order_date"))


def read_refreshed_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The mart as last built or refreshed; a filter on ``order_date`` reads only those days."""
    return _read_days(spark, os.path.join(mart_dir, "mart"), MART, "total_orders")


def build_refreshable_mart(landed: DataFrame, star: Star, mart_dir: str) -> DataFrame:
    """Build the mart from the ``landed`` order rows into ``mart_dir``, so that later rows can be worked in; returns it."""
    spark = landed.sparkSession
    orders, mart = os.path.join(mart_dir, "orders"), os.path.join(mart_dir, "mart")
    first = shared_table(_latest(landed, star.dim_date), "orders")
    days = _days_of(first)
    _replace_days(first, days, orders)
    _replace_days(mart_rows(first, star.dim_locations, star.dim_dish), days, mart)
    return read_refreshed_mart(spark, mart_dir)


def refresh_mart(landed: DataFrame, star: Star, mart_dir: str) -> DataFrame:
    """Work newly ``landed`` order rows into the mart in ``mart_dir``; returns one row for each day whose mart rows changed.

    ``n_changed_rows`` counts mart rows that were added, removed or changed;
    the other columns are the day's orders and revenue before and after. Rows
    that were worked in before, repeats, and versions older than the one known
    change nothing, so ``landed`` may overlap with earlier loads and a refresh
    that stopped halfway is simply run again: the orders, from which changes are
    told, are replaced last. The names of places and dishes must be those the
    mart was built with; build it anew if they change.
    """
    spark = landed.sparkSession
    path = os.path.join(mart_dir, "orders")
    stored = _read_days(spark, path, ORDERS, "order_id")
    new = shared_table(_latest(landed, star.dim_date), "landed")
    # Of the orders stored for other days only the id, version and day are read.
    known = (stored.select("order_id", F.col("ingested_at").alias("known_at"), F.col("order_date").alias("known_day"))
             .join(new.select("order_id"), "order_id"))
    newer = shared_table(new.join(known, "order_id", "left").where("known_at is null or ingested_at > known_at"), "newer")
    days = _days_of(newer.select("order_date").union(newer.where("known_at is not null").select("known_day")))
    before = stored.where(_on(days))
    fresh = newer.drop("known_at", "known_day").distinct()
    after = shared_table(before.join(fresh, "order_id", "left_anti").unionByName(fresh), "orders")
    changes = shared_table(_compare(*(mart_rows(orders, star.dim_locations, star.dim_dish) for orders in (before, after))), "changes")
    changed = _days_of(changes)
    _replace_days(mart_rows(after.where(_on(changed)), star.dim_locations, star.dim_dish), changed, os.path.join(mart_dir, "mart"))
    _replace_days(after, days, path)
    return changes


def _compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days on which two states of the mart differ, with the number of rows that do and both sums."""
    values = [c for c in before.columns if c not in KEY]
    sides = [mart.select(*KEY, F.lit(after_it).alias("is_after"), F.struct(*values).alias("row")) for after_it, mart in ((False, before), (True, after))]
    old, new = (F.max(F.when(F.col("is_after") == side, F.col("row"))) for side in (False, True))
    rows = sides[0].union(sides[1]).groupBy(*KEY).agg(old.alias("old"), new.alias("new"))

    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    return rows.groupBy("order_date").agg(
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed_rows"),
        total("old.total_orders", "long").alias("orders_before"), total("new.total_orders", "long").alias("orders_after"),
        total("old.total_revenue", "decimal(28,2)").alias("revenue_before"),
        total("new.total_revenue", "decimal(28,2)").alias("revenue_after")).where("n_changed_rows > 0").select(*CHANGES)
