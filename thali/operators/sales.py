"""Additive sales measures, pre-aggregated before any dimension join.

Every sales report sums the same few additive partials over orders: the order
count, the price total and count, and the rating total and count. Aggregating
the fact by its foreign key first lets the map-side partial aggregate absorb a
hot key (one restaurant can hold a tenth of all orders), so the shuffle carries
at most one row per key per task, and the join to the dimension is then only
as large as the dimension. Means, shares and roundings are computed after the
final merge, on exact totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from thali.functions.rounding import round_money, round_ratio
from thali.schema import MONEY

PARTIALS = ("n_orders", "revenue", "n_price", "rating_sum", "n_rating")


def partial_measures() -> list[Column]:
    """Additive partial aggregates over order rows."""
    return [
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("price").alias("revenue"),
        F.count("price").alias("n_price"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("n_rating"),
    ]


def merged_measures() -> list[Column]:
    """Merge partial aggregates produced by :func:`partial_measures`."""
    return [
        F.sum("n_orders").alias("n_orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("n_price").alias("n_price"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("n_rating").alias("n_rating"),
    ]


def measures_by(orders: DataFrame, keys: Sequence) -> DataFrame:
    """Partial measures of ``orders`` per key (columns or named expressions).

    ``orders`` may hold partial measures by finer keys instead of single orders,
    so reports that need the same keys can share one pass over the orders.
    """
    if "n_orders" not in orders.columns:
        return orders.groupBy(*keys).agg(*partial_measures())
    return orders.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in PARTIALS if c in orders.columns))


def merge_by(partials: DataFrame, keys: Sequence) -> DataFrame:
    """Merge partial measures to coarser keys."""
    return partials.groupBy(*keys).agg(*merged_measures())


def measures_by_calendar(orders: DataFrame, fact_key: str, dates: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Partial measures per ``fact_key`` and calendar attributes ``parts`` (a month, a weekday).

    The dates are joined before the sum: a dish or restaurant has few orders a
    day, so sums per day would shuffle nearly as many rows as there are orders.
    """
    dated = orders.where(F.col(fact_key).isNotNull()).join(dates.select("date_id", *parts), "date_id")
    return measures_by(dated, [fact_key, *parts])


def sales_through(orders: DataFrame, fact_key: str, mapping: DataFrame, map_key: str,
                  group: Sequence[str], extra_keys: Sequence = ()) -> DataFrame:
    """Measures grouped by attributes of a dimension, aggregating the fact by id first.

    ``mapping`` maps ``map_key`` to the ``group`` columns (one row per key).
    Orders whose key is NULL or matches nothing drop out, as in an inner join.
    ``extra_keys`` are fact-side grouping columns kept through the join.
    """
    per_key = measures_by(orders.where(F.col(fact_key).isNotNull()),
                          [F.col(fact_key).alias(map_key), *extra_keys])
    extra_names = [c for c in per_key.columns if c != map_key and c not in PARTIALS]
    return merge_by(per_key.join(mapping, map_key), [*group, *extra_names])


def mean(total: str = "revenue", count: str = "n_price") -> Column:
    """Unrounded mean of an exact total over a count, as a double."""
    return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))


def mean_2dp(total: str = "revenue", count: str = "n_price", scale: int = 2) -> Column:
    """Mean rounded to 2 places, halves away from zero, computed exactly."""
    return round_ratio(total, count, 2, num_scale=scale)


def avg_rating_2dp() -> Column:
    return round_ratio("rating_sum", "n_rating", 2, num_scale=1)


def revenue_rounded(places: int = 0) -> Column:
    return round_money("revenue", places)


def share_2dp(part: str, whole: str) -> Column:
    """``100 * part / whole`` for counts, rounded to 2 places half away from zero."""
    return round_ratio(F.col(part) * 100, whole, 2, num_scale=0)


def with_total(df: DataFrame, col: str, name: str, partition: Sequence[str] = ()) -> DataFrame:
    """Attach the total of ``col`` over ``partition`` (or the whole frame) to every row.

    Used only on small report-level aggregates (bands, months, states), where a
    window without keys runs in one task over a handful of rows.
    """
    return df.withColumn(name, F.sum(col).over(Window.partitionBy(*partition)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def previous_present(df: DataFrame, value: str, order: Sequence[str],
                     partition: Sequence[str] = ()) -> Column:
    """``value`` of the previous row present in ``order`` within ``partition`` (NULL first)."""
    return F.lag(value).over(Window.partitionBy(*partition).orderBy(*order))


def growth_2dp(current: str, previous: str) -> Column:
    """``100 * (current - previous) / previous`` rounded to 2 places; NULL for NULL or zero previous."""
    return round_ratio((F.col(current) - F.col(previous)) * 100, previous, 2, num_scale=2, den_scale=2)
