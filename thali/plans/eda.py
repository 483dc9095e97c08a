"""Exploratory sales analyses over current orders.

Unlike the business reports, these group names exactly as stored (case and
spaces matter), leave out orders whose key matches nothing or whose name is
NULL, and report unrounded means and exact decimal revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.bands import whole_star_band
from thali.functions.rounding import percent, ratio_key, round_ratio_half_even
from thali.operators.dates import date_lookup
from thali.operators.persist import materialize
from thali.operators.quantiles import box_stats, descending_rank, exact_quantiles, upper_fence
from thali.operators.sales import mean, measures_by, sales_through, top_k
from thali.schema import MONEY


def _named(dim: DataFrame, key: str, name: str, fact_key: str | None = None) -> DataFrame:
    return dim.where(F.col(name).isNotNull()).select(F.col(key).alias(fact_key or key), name)


def restaurant_sales_top(orders: DataFrame, dim_restaurants: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` restaurant names (exact spelling) by revenue, with mean order and order count."""
    g = sales_through(orders, "restaurant_id", _named(dim_restaurants, "restaurant_id", "restaurant_name"),
                      "restaurant_id", ["restaurant_name"])
    g = g.select("restaurant_name", F.col("revenue").cast(MONEY).alias("total_revenue"),
                 mean().alias("avg_order"), F.col("n_orders").alias("order_count"))
    return top_k(g, [F.desc("total_revenue"), F.asc("restaurant_name")], k)


def dish_sales(orders: DataFrame, dim_dish: DataFrame) -> DataFrame:
    """Revenue, mean price and orders for every dish name across all its ids and categories."""
    g = sales_through(orders, "food_id", _named(dim_dish, "dish_id", "dish_name", "food_id"),
                      "food_id", ["dish_name"])
    return g.select("dish_name", F.col("revenue").cast(MONEY).alias("total_revenue"),
                    mean().alias("avg_orders"), F.col("n_orders").alias("total_orders"))


def dish_sales_top(orders: DataFrame, dim_dish: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dish names with the highest revenue."""
    return top_k(dish_sales(orders, dim_dish), [F.desc("total_revenue"), F.asc("dish_name")], k)


def category_sales_top(orders: DataFrame, dim_dish: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` menu categories with the highest revenue."""
    g = sales_through(orders, "food_id", _named(dim_dish, "dish_id", "category", "food_id"),
                      "food_id", ["category"])
    g = g.select("category", F.col("revenue").cast(MONEY).alias("total_revenue"),
                 mean().alias("avg_order_value"), F.col("n_orders").alias("total_orders"))
    return top_k(g, [F.desc("total_revenue"), F.asc("category")], k)


def rank_by_mean(groups: DataFrame, min_orders: int, highest: str, lowest: str | None = None) -> DataFrame:
    """Groups with enough orders and a price, with the rank of their mean price from the top and, if named, from the bottom.

    Means are compared exactly, so only equal ones share a rank.
    """
    ranked = groups.where((F.col("n_orders") >= min_orders) & (F.col("n_price") > 0)).withColumn("_mean", ratio_key("revenue", "n_price"))
    ranked = descending_rank(ranked, "_mean", name=highest)
    if lowest:
        reverse = F.translate("_mean", "0123456789", "9876543210")
        ranked = descending_rank(ranked.withColumn("_reverse", reverse), "_reverse", name=lowest)
    return ranked


def restaurant_aov_ranking(orders: DataFrame, dim_restaurants: DataFrame, min_orders: int = 500) -> DataFrame:
    """Restaurant names (exact spelling) with at least ``min_orders`` orders, ranked by mean order value."""
    g = sales_through(orders, "restaurant_id", _named(dim_restaurants, "restaurant_id", "restaurant_name"),
                      "restaurant_id", ["restaurant_name"])
    return rank_by_mean(g, min_orders, "aov_rank").select(
        "restaurant_name", F.col("n_orders").alias("order_count"), F.col("revenue").cast(MONEY).alias("total_revenue"),
        mean().alias("avg_order"), "aov_rank").orderBy("aov_rank", "restaurant_name")


def category_aov_ranking(orders: DataFrame, dim_dish: DataFrame, min_orders: int = 500) -> DataFrame:
    """Menu categories with at least ``min_orders`` orders, ranked by mean order value from both ends."""
    g = sales_through(orders, "food_id", _named(dim_dish, "dish_id", "category", "food_id"), "food_id", ["category"])
    return rank_by_mean(g, min_orders, "highest_rank", "lowest_rank").select(
        "category", F.col("n_orders").alias("total_orders"), F.col("revenue").cast(MONEY).alias("total_revenue"),
        mean().alias("avg_order_value"), "highest_rank", "lowest_rank").orderBy("highest_rank", "category")


def monthly_sales(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, mean order value and orders per calendar month, in calendar order."""
    g = sales_through(orders, "date_id", date_lookup(dim_date), "date_id", ["year", "month", "month_name"])
    return (g.select("year", "month", "month_name", F.col("revenue").cast(MONEY).alias("total_revenue"),
                     mean().alias("avg_order_value"), F.col("n_orders").alias("total_orders"))
            .orderBy("year", "month"))


def weekend_sales(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, mean order value and orders by the weekend flag."""
    g = sales_through(orders, "date_id", date_lookup(dim_date), "date_id", ["is_weekend"])
    return g.select("is_weekend", F.col("revenue").cast(MONEY).alias("total_revenue"),
                    mean().alias("average_order_value"), F.col("n_orders").alias("total_orders"))


def weekday_order_share(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekday and weekend order counts and the weekday share as a whole percentage (halves to even)."""
    per_date = measures_by(orders.where(F.col("date_id").isNotNull()), ["date_id"]).select("date_id", F.col("n_orders").alias("n"))
    joined = per_date.join(date_lookup(dim_date), "date_id")
    counts = joined.agg(
        F.coalesce(F.sum(F.when(~F.col("is_weekend"), F.col("n"))), F.lit(0)).cast("long").alias("weekday_orders"),
        F.coalesce(F.sum(F.when(F.col("is_weekend"), F.col("n"))), F.lit(0)).cast("long").alias("weekend_orders"))
    total = F.col("weekday_orders") + F.col("weekend_orders")
    return counts.withColumn("pct_weekday", round_ratio_half_even(F.col("weekday_orders") * 100, total))


def city_sales(orders: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Revenue, orders and mean order value per city name exactly as stored."""
    g = sales_through(orders, "location_id", _named(dim_locations, "location_id", "city"),
                      "location_id", ["city"])
    return g.select("city", F.col("revenue").cast(MONEY).alias("total_revenue"),
                    F.col("n_orders").alias("total_orders"), mean().alias("avg_order_value"))


def city_sales_top_revenue(orders: DataFrame, dim_locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest revenue."""
    return top_k(city_sales(orders, dim_locations), [F.desc("total_revenue"), F.asc("city")], k)


def city_sales_top_aov(orders: DataFrame, dim_locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest mean order value, chosen from all cities."""
    return top_k(city_sales(orders, dim_locations), [F.desc_nulls_last("avg_order_value"), F.asc("city")], k)


def price_counts(orders: DataFrame) -> DataFrame:
    """Orders per distinct price (NULL price included), checkpointed.

    Every price statistic of the whole table (mean, quantiles, fences, counts
    above a fence) is a function of these counts, so reports that need several
    of them read the orders once. Prices are money with two decimals, so the
    distinct values stay far fewer than the orders.
    """
    return materialize(measures_by(orders, ["price"]).select("price", F.col("n_orders").alias("_w")))


def order_value_distribution(orders: DataFrame, whis: float = 1.5) -> DataFrame:
    """Mean, maximum and box-plot statistics of order price."""
    counts = price_counts(orders)
    priced = F.when(F.col("price").isNotNull(), F.col("_w"))
    moments = counts.agg(
        F.try_divide(F.sum(F.col("price") * F.col("_w")).cast("double"), F.sum(priced).cast("double")).alias("mean"),
        F.max("price").cast("double").alias("max"))
    box = box_stats(counts, "price", whis=whis, weight="_w")
    return moments.join(box, how="left").select(
        "mean", "max", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce(F.col("n_fliers"), F.lit(0)).cast("long").alias("n_fliers"))


def price_fences(orders: DataFrame, k: float = 1.5, weight: str | None = None) -> DataFrame:
    """One row: quartiles of price and the upper fence ``q3 + k * (q3 - q1)``.

    With ``weight``, ``orders`` holds prices already counted (see :func:`price_counts`).
    """
    q = exact_quantiles(orders, "price", [0.25, 0.75], ["q1", "q3"], weight=weight)
    return q.withColumn("upper_limit", upper_fence(k=k))


def iqr_outlier_rows(orders: DataFrame, k: float = 1.5) -> DataFrame:
    """Current orders priced strictly above the upper interquartile fence."""
    fence = F.broadcast(price_fences(orders, k).select("upper_limit"))  # one row
    return (orders.crossJoin(fence).where(F.col("price").cast("double") > F.col("upper_limit"))
            .select(*orders.columns))


def iqr_outlier_summary(orders: DataFrame, k: float = 1.5) -> DataFrame:
    """The upper fence, and the number and percentage of orders above it."""
    counts = price_counts(orders)
    fence = F.broadcast(price_fences(counts, k, weight="_w").select("upper_limit"))  # one row
    n_all = counts.agg(F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("_n"))
    above = counts.crossJoin(fence).agg(F.coalesce(
        F.sum(F.when(F.col("price").cast("double") > F.col("upper_limit"), F.col("_w"))), F.lit(0))
        .cast("long").alias("n_outliers"))
    return (n_all.join(fence, how="left").crossJoin(above)
            .select("upper_limit", "n_outliers", percent("n_outliers", "_n").alias("pct_outliers")))


def threshold_share(orders: DataFrame, threshold: float = 614) -> DataFrame:
    """Complete orders priced above ``threshold`` as a percentage of all orders."""
    complete = None
    for c in orders.columns:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    counts = orders.agg(
        F.count_if(complete & (F.col("price") > F.lit(threshold))).alias("n_above"),
        F.count("order_id").alias("n_orders"))
    return counts.withColumn("pct_above", percent("n_above", "n_orders"))


def price_by_rating_band(orders: DataFrame, whis: float = 1.5) -> DataFrame:
    """Box-plot statistics of price per whole-star rating band (halves to even)."""
    banded = orders.where(F.col("rating").isNotNull()).select(
        whole_star_band("rating").alias("rating_band"), "price")
    b = box_stats(banded, "price", by=["rating_band"], whis=whis)
    return b.select("rating_band", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers")


def correlation(x, y) -> "F.Column":
    """Pearson correlation that is NULL, not an error, for fewer than two rows or a constant column."""
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    # Merged variances of equal values can be a little above zero, so constancy is tested on the values.
    return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), r)


def price_rating_correlation(orders: DataFrame) -> DataFrame:
    """Pearson correlation of price and rating over orders where both are present."""
    both = orders.where(F.col("price").isNotNull() & F.col("rating").isNotNull()).select(
        F.col("price").cast("double").alias("x"), F.col("rating").cast("double").alias("y"))
    r = correlation("x", "y")
    return both.agg(F.count(F.lit(1)).alias("n"), F.when(F.count(F.lit(1)) >= 2, r).alias("r"))


def city_locality_counts(dim_locations: DataFrame) -> DataFrame:
    """Distinct localities and location ids per city name exactly as stored."""
    return dim_locations.groupBy("city").agg(
        F.count_distinct("location").alias("n_localities"),
        F.count(F.lit(1)).alias("n_location_ids"))


def drop_low_price_orders(orders: DataFrame, min_price: float = 10) -> DataFrame:
    """Orders priced at least ``min_price``; NULL prices are removed too."""
    return orders.where(F.col("price") >= F.lit(min_price))


def price_quantiles(orders: DataFrame) -> DataFrame:
    """Exact interpolated quartiles and interquartile range of price; one row even with no prices."""
    counts = price_counts(orders)
    q = exact_quantiles(counts, "price", [0.25, 0.5, 0.75], ["q1", "median", "q3"], weight="_w").drop("n")
    n = counts.agg(F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("_w"))), F.lit(0))
                   .cast("long").alias("n"))
    return n.join(q, how="left").select("n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
