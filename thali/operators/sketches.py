"""Approximate aggregates with stated error bounds, built on Spark's mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# log2 of the HLL sketch size: 2^14 buckets give about 0.8% standard error.
HLL_LG_K = 14


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``*by, n, q`` where ``q`` holds one observed value per probability, rank error ``n / accuracy``.

    Each task keeps a bounded summary per group and only the summaries are shuffled.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col(value), list(probs), accuracy).alias("q")))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows, with their counts.

    Counts are exact: a hash aggregate with map-side combine keeps one row per
    key per task, so even a key with a third of all rows costs one row per task.
    """
    rows = df.where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_orders"))
    total = F.broadcast(rows.agg(F.count(F.lit(1)).alias("_n")))  # one row
    return (counts.crossJoin(total).where(F.col("n_orders") >= F.lit(min_share) * F.col("_n"))
            .select(key, "n_orders"))


def distinct_sketch(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per key: the row count and a mergeable HLL sketch of the distinct non-null ``value``s."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))
