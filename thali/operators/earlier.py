"""Each row's last earlier value within its group, also where one group holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.operators.persist import shared_table


def with_earlier_value(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the last non-null ``value`` of the same group among rows that come before in ``order``.

    The rows of a group have to differ in ``order``; missing keys form a group.
    A window over whole groups would put a large one into a single task. Here
    rows are dealt into ranges of group and order, so that a large group spreads
    over many, and each range starts with the last value of the ranges before.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = shared_table(df.repartitionByRange(parts, *by, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn(name, F.last(value, ignorenulls=True).over(before))
    # One row for each range that a group reaches.
    last = ranged.groupBy("_range", *by).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    ranges_before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(F.col("_range").alias("_at"), *(F.col(c).alias(f"_{c}") for c in by),
                          F.last("_last", ignorenulls=True).over(ranges_before).alias("_carried"))
    same = [F.col("_range") == F.col("_at"), *(F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by)]
    return (within.join(carried.where("_carried is not null"), same, "left")
            .select(*df.columns, F.coalesce(name, "_carried").alias(name)))
