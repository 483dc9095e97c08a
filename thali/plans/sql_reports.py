"""The twelve business reports over current orders.

Each report takes current orders (see :func:`thali.operators.current.current_orders`)
and the dimensions it needs. Restaurants, cities and states are grouped by
name ignoring case and trailing spaces and shown under their canonical label.
Roundings are half away from zero on exact values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.functions.bands import PRICE_BAND_EDGES, PRICE_BAND_LABELS, half_star_band, price_band
from thali.functions.rounding import round_money, round_ratio
from thali.operators.dates import date_lookup
from thali.operators.labels import city_labels, location_labels, restaurant_labels, state_labels
from thali.operators.persist import materialize
from thali.operators.quantiles import quantiles_from_ranked, rank_values
from thali.operators.sales import (avg_rating_2dp, mean_2dp, measures_by, merge_by,
                                   previous_present, growth_2dp, revenue_rounded,
                                   sales_through, share_2dp, top_k, with_total)
from thali.schema import MONEY


def kpi_summary(orders: DataFrame) -> DataFrame:
    """Headline figures: orders, revenue, mean order value and rating, cheapest and dearest order."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        round_money(F.sum("price"), 0).alias("total_revenue"),
        round_ratio(F.sum("price"), F.count("price"), 2).alias("average_order_value"),
        round_ratio(F.sum("rating"), F.count("rating"), 2, num_scale=1).alias("average_rating"),
        F.min("price").cast("double").alias("min_order_price"),
        F.max("price").cast("double").alias("max_order_price"),
    )


def price_bands(orders: DataFrame, edges=PRICE_BAND_EDGES, labels=PRICE_BAND_LABELS) -> DataFrame:
    """Orders, revenue and share of orders per price band, by revenue descending."""
    bands = orders.groupBy(price_band("price", edges, labels).alias("price_band")).agg(
        F.count(F.lit(1)).alias("order_counts"),
        F.sum("price").cast(MONEY).alias("band_revenue"))
    return (with_total(bands, "order_counts", "_all")
            .select("price_band", "order_counts", "band_revenue",
                    share_2dp("order_counts", "_all").alias("pct_orders"))
            .orderBy(F.desc("band_revenue"), "price_band"))


def rating_bands(orders: DataFrame) -> DataFrame:
    """Orders, mean price and share of orders per half-star band, highest band first."""
    bands = orders.groupBy(half_star_band("rating").alias("rating_band")).agg(
        F.count(F.lit(1)).alias("order_counts"),
        F.sum("price").alias("revenue"), F.count("price").alias("n_price"))
    return (with_total(bands, "order_counts", "_all")
            .select("rating_band", "order_counts",
                    mean_2dp().alias("avg_price_at_ratings"),
                    share_2dp("order_counts", "_all").alias("order_pct"))
            .orderBy(F.desc("rating_band")))


def restaurant_groups(orders: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """Merged measures per canonical restaurant name (inner join on restaurant_id)."""
    return sales_through(orders, "restaurant_id", restaurant_labels(dim_restaurants),
                         "restaurant_id", ["restaurant_name"])


def top_restaurants(orders: DataFrame, dim_restaurants: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` restaurant names with the highest revenue."""
    g = restaurant_groups(orders, dim_restaurants).select(
        "restaurant_name",
        F.col("n_orders").alias("total_orders"),
        round_money("revenue", 2).alias("total_revenue"),
        mean_2dp().alias("avg_order_value"),
        avg_rating_2dp().alias("avg_rating"))
    return top_k(g, [F.desc("total_revenue"), F.asc("restaurant_name")], k)


def high_rating_low_volume(orders: DataFrame, dim_restaurants: DataFrame,
                           min_rating: float = 4.5, max_orders: int = 500) -> DataFrame:
    """Restaurant names whose exact mean rating is at least ``min_rating`` with fewer than ``max_orders`` orders."""
    g = restaurant_groups(orders, dim_restaurants)
    # Compare the exact mean without dividing: rating_sum >= min_rating * n_rating.
    kept = g.where((F.col("n_rating") > 0)
                   & (F.col("rating_sum") >= F.lit(min_rating).cast("decimal(10,4)") * F.col("n_rating"))
                   & (F.col("n_orders") < max_orders))
    return (kept.select("restaurant_name", F.col("n_orders").alias("total_orders"),
                        mean_2dp().alias("avg_order_value"), avg_rating_2dp().alias("avg_rating"))
            .orderBy(F.desc("avg_rating"), F.asc("restaurant_name")))


def classify_quadrants(groups: DataFrame, revenue: str, orders: str,
                       rank_by: str | None = None, rank_name: str = "rank") -> DataFrame:
    """Attach ``quadrant`` against the interpolated medians of ``revenue`` and ``orders`` over all rows.

    Star: both at or above; Volume Leader: orders only; Premium: revenue only;
    otherwise (also a NULL revenue) Laggard. ``groups`` is materialised once so
    the medians and the classification read the same rows.

    With ``rank_by``, ``rank_name`` also holds 1 + the number of rows with a
    strictly greater ``rank_by`` (ties share a rank, NULLs rank last). All
    measures are stacked into one long table as exact decimals, so a single
    distributed ranking gives both medians and the rank.
    """
    groups = materialize(groups)
    measures = {"revenue": revenue, "orders": orders}
    if rank_by:
        measures["rank"] = rank_by
    scale = max([f.dataType.scale for f in groups.schema.fields
                 if f.name in measures.values() and isinstance(f.dataType, T.DecimalType)] or [0])
    exact = T.DecimalType(38, scale)
    stacked = groups.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).cast(exact).alias("value")) for m, c in measures.items()])))
    ranked = rank_values(stacked, "value", ["measure"])
    med = quantiles_from_ranked(ranked.where(F.col("measure") != "rank"), "value", [0.5], ["median"], ["measure"])
    # One row holding both medians, so the cross join only widens every group row.
    medians = F.broadcast(med.agg(
        F.max(F.when(F.col("measure") == "revenue", F.col("median"))).alias("med_revenue"),
        F.max(F.when(F.col("measure") == "orders", F.col("median"))).alias("med_orders")))
    r, o = F.col(revenue), F.col(orders)
    mr, mo = F.col("med_revenue"), F.col("med_orders")
    quadrant = (F.when((r >= mr) & (o >= mo), "Star")
                .when((r < mr) & (o >= mo), "Volume Leader")
                .when((r >= mr) & (o < mo), "Premium")
                .otherwise("Laggard"))
    out = groups.crossJoin(medians).withColumn("quadrant", quadrant).drop("med_revenue", "med_orders")
    if not rank_by:
        return out
    by_value = ranked.where(F.col("measure") == "rank").select(
        F.col("value").alias("_rank_value"),
        (F.col("n") - F.col("before") - F.col("count") + 1).alias("_rank"))
    # One row: the number of non-NULL values, so NULLs rank after all of them.
    present = F.broadcast(ranked.where(F.col("measure") == "rank").agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("_present")))
    out = out.join(by_value, out[rank_by].cast(exact) == by_value["_rank_value"], "left").crossJoin(present)
    return out.withColumn(rank_name, F.coalesce(F.col("_rank"), F.col("_present") + 1).cast("int")).drop(
        "_rank_value", "_rank", "_present")


def restaurant_quadrants(orders: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """Every restaurant name classified against the median revenue and median order count."""
    g = restaurant_groups(orders, dim_restaurants).select(
        "restaurant_name", revenue_rounded(0).alias("total_revenue"),
        F.col("n_orders").alias("total_orders"), mean_2dp().alias("avg_order_value"))
    return (classify_quadrants(g, "total_revenue", "total_orders")
            .orderBy(F.desc("total_revenue"), F.asc("restaurant_name")))


def _by_date_attrs(orders: DataFrame, dim_date: DataFrame, attrs: list[str],
                   extra_keys: list[str] = ()) -> DataFrame:
    """Merged measures per calendar attributes; the fact is aggregated by date_id first."""
    return sales_through(orders, "date_id", date_lookup(dim_date), "date_id", attrs, list(extra_keys))


def monthly_growth(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly orders, revenue and mean order value with growth over the previous month present."""
    m = _by_date_attrs(orders, dim_date, ["year", "month", "month_name"])
    # One row per month of a fixed calendar span: the keyless window is tiny.
    m = m.withColumn("pre_month_revenue", previous_present(m, "revenue", ["year", "month"]))
    return (m.select("year", "month", "month_name",
                     F.col("n_orders").alias("total_orders"),
                     mean_2dp().alias("aov"),
                     F.col("revenue").cast(MONEY).alias("total_revenue"),
                     F.col("pre_month_revenue").cast(MONEY).alias("pre_month_revenue"),
                     growth_2dp("revenue", "pre_month_revenue").alias("mom_percentage"))
            .orderBy("year", "month"))


def day_of_week(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per weekday."""
    d = _by_date_attrs(orders, dim_date, ["day_of_week", "is_weekend"])
    return d.select("day_of_week", "is_weekend", F.col("n_orders").alias("total_orders"),
                    revenue_rounded(0).alias("total_revenue"), mean_2dp().alias("aov"))


def weekend_comparison(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekend against weekday: orders, revenue, mean order value and share of orders."""
    day_type = F.when(F.col("is_weekend"), "weekend").otherwise("weekday")
    per_date = measures_by(orders.where(F.col("date_id").isNotNull()), ["date_id"])
    joined = per_date.join(date_lookup(dim_date), "date_id").withColumn("day_type", day_type)
    d = with_total(merge_by(joined, ["day_type"]), "n_orders", "overall_orders")
    return d.select("day_type", F.col("n_orders").alias("total_orders"),
                    revenue_rounded(0).alias("total_revenue"), mean_2dp().alias("aov"),
                    F.col("overall_orders").cast("long").alias("overall_orders"),
                    share_2dp("n_orders", "overall_orders").alias("percentage_of_orders"))


def state_ranking(orders: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """All states numbered 1..n by revenue (rounded to units) descending, ties by name."""
    s = sales_through(orders, "location_id", state_labels(dim_locations), "location_id", ["state"])
    s = s.select("state", F.col("n_orders").alias("total_orders"),
                 revenue_rounded(0).alias("total_revenue"), mean_2dp().alias("aov_state_wise"))
    # States are a fixed administrative list: numbering them in one task is cheap.
    order = Window.orderBy(F.desc("total_revenue"), F.asc("state"))
    return (s.withColumn("revenue_rnk", F.row_number().over(order).cast("int"))
            .orderBy("revenue_rnk"))


def top_cities(orders: DataFrame, dim_locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (city, state) pairs with the highest revenue."""
    c = sales_through(orders, "location_id", location_labels(dim_locations), "location_id",
                      ["city", "state"])
    c = c.select("city", "state", F.col("n_orders").alias("total_orders"),
                 revenue_rounded(0).alias("total_revenue"), mean_2dp().alias("avg_order_value"),
                 avg_rating_2dp().alias("avg_rating"))
    return top_k(c, [F.desc("total_revenue"), F.asc("city"), F.asc("state")], k)


def city_restaurant_sales(orders: DataFrame, dim_locations: DataFrame,
                          dim_restaurants: DataFrame) -> DataFrame:
    """Merged measures per (canonical city, canonical restaurant name).

    Localities turn into cities before the sum: pairs of locality and restaurant
    are nearly as many as orders, pairs of city and restaurant far fewer.
    """
    placed = orders.where(F.col("restaurant_id").isNotNull()).join(city_labels(dim_locations), "location_id")
    joined = measures_by(placed, ["city", "restaurant_id"]).join(restaurant_labels(dim_restaurants), "restaurant_id")
    return merge_by(joined, ["city", "restaurant_name"])


def city_leaders(orders: DataFrame, dim_locations: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """The highest-revenue restaurant name in each city; tied leaders all kept."""
    g = city_restaurant_sales(orders, dim_locations, dim_restaurants)
    best = g.groupBy("city").agg(F.max("revenue").alias("_best"))
    leaders = g.join(best, (g["city"] == best["city"]) & (g["revenue"] == best["_best"])).drop(best["city"])
    return (leaders.select("city", "restaurant_name", revenue_rounded(0).alias("total_revenue"),
                           F.col("n_orders").alias("total_orders"))
            .orderBy(F.desc("total_revenue"), "city", "restaurant_name"))
