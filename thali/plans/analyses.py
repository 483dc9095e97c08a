"""Further analyses of restaurants, cities, categories and months over current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.bands import half_star_band, price_band
from thali.functions.rounding import percent, round_money, round_ratio
from thali.operators.dates import date_lookup
from thali.operators.labels import city_labels, location_labels, restaurant_labels
from thali.operators.persist import materialize
from thali.operators.quantiles import quantiles_from_ranked, rank_values, upper_fence
from thali.operators.sales import (avg_rating_2dp, growth_2dp, mean_2dp, measures_by, measures_by_calendar, merge_by,
                                   previous_present, sales_through, share_2dp)
from thali.plans.eda import price_fences
from thali.plans.sql_reports import classify_quadrants, restaurant_groups
from thali.schema import MONEY


def restaurant_scorecard(orders: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """One row per canonical restaurant name: orders, revenue, means, share, rank and quadrant."""
    g = materialize(restaurant_groups(orders, dim_restaurants))  # read for the total and for the rows
    total = g.agg(F.sum("revenue").alias("_all"))  # one row
    g = g.crossJoin(F.broadcast(total))
    g = g.select(
        "restaurant_name", "revenue",
        F.col("n_orders").alias("total_orders"),
        round_money("revenue", 2).alias("total_revenue"),
        mean_2dp().alias("avg_order_value"),
        avg_rating_2dp().alias("avg_rating"),
        round_ratio(F.col("revenue") * 100, "_all", 2, num_scale=2, den_scale=2).alias("revenue_share"),
        round_money("revenue", 0).alias("_revenue_0"))
    g = classify_quadrants(g, "_revenue_0", "total_orders", rank_by="revenue", rank_name="revenue_rank")
    return g.select("restaurant_name", "total_orders", "total_revenue", "avg_order_value", "avg_rating",
                    "revenue_share", "revenue_rank", "quadrant")


def _monthly_growth_by(orders: DataFrame, fact_key: str, mapping: DataFrame, label: str,
                       dim_date: DataFrame) -> DataFrame:
    """Monthly measures per label with growth over the label's previous month present.

    The fact is aggregated per (key, month); the lag window is partitioned by
    the label and holds one row per month of the fixed calendar span.
    """
    per = measures_by_calendar(orders, fact_key, date_lookup(dim_date), ["year", "month"])
    m = merge_by(per.join(mapping, fact_key), [label, "year", "month"])
    m = m.withColumn("pre_month_revenue", previous_present(m, "revenue", ["year", "month"], [label]))
    return m.select(label, "year", "month", F.col("n_orders").alias("total_orders"),
                    F.col("revenue").cast(MONEY).alias("total_revenue"),
                    F.col("pre_month_revenue").cast(MONEY).alias("pre_month_revenue"),
                    growth_2dp("revenue", "pre_month_revenue").alias("mom_percentage"))


def city_monthly_growth(orders: DataFrame, dim_locations: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly orders and revenue per canonical city with growth inside each city."""
    cities = city_labels(dim_locations)
    return _monthly_growth_by(orders, "location_id", cities, "city", dim_date)


def restaurant_monthly_growth(orders: DataFrame, dim_restaurants: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly revenue per canonical restaurant name with growth inside each restaurant."""
    return _monthly_growth_by(orders, "restaurant_id", restaurant_labels(dim_restaurants),
                              "restaurant_name", dim_date)


def category_monthly_trend(orders: DataFrame, dim_dish: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly orders, revenue and share of the month's revenue per menu category."""
    per = measures_by_calendar(orders, "food_id", date_lookup(dim_date), ["year", "month"])
    cats = dim_dish.where(F.col("category").isNotNull()).select(F.col("dish_id").alias("food_id"), "category")
    m = merge_by(per.join(cats, "food_id"), ["category", "year", "month"])
    m = m.withColumn("_month", F.sum("revenue").over(Window.partitionBy("year", "month")))  # one row per category
    return m.select("category", "year", "month", F.col("n_orders").alias("total_orders"),
                    F.col("revenue").cast(MONEY).alias("total_revenue"),
                    percent("revenue", "_month").alias("revenue_share"))


def state_city_rollup(orders: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Orders and revenue per (state, city), per state, and overall, on canonical names."""
    per = measures_by(orders.where(F.col("location_id").isNotNull()), ["location_id"])
    joined = per.join(location_labels(dim_locations), "location_id")
    r = joined.rollup("state", "city").agg(
        F.sum("n_orders").alias("total_orders"), F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").otherwise("all")
    return r.select(level.alias("level"), "state", "city", "total_orders", "total_revenue")


def restaurant_rank_in_city(orders: DataFrame, dim_locations: DataFrame, dim_restaurants: DataFrame,
                            top: int = 3) -> DataFrame:
    """The ``top`` highest-revenue canonical restaurant names per canonical city, ties kept.

    The rank filter lets Spark keep only each task's leading rows per city
    before the shuffle, so a city's window never holds all its restaurants.
    """
    from thali.plans.sql_reports import city_restaurant_sales
    g = city_restaurant_sales(orders, dim_locations, dim_restaurants)
    w = Window.partitionBy("city").orderBy(F.desc("revenue"))
    return (g.withColumn("city_rank", F.rank().over(w).cast("int"))
            .where(F.col("city_rank") <= top)
            .select("city", "restaurant_name", F.col("revenue").cast(MONEY).alias("total_revenue"),
                    F.col("n_orders").alias("total_orders"), "city_rank"))


def top_dishes_per_category(orders: DataFrame, dim_dish: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-revenue dish names per menu category (exact names, ties by name)."""
    per = measures_by(orders.where(F.col("food_id").isNotNull()), ["food_id"])
    dishes = dim_dish.where(F.col("category").isNotNull() & F.col("dish_name").isNotNull()).select(
        F.col("dish_id").alias("food_id"), "category", "dish_name")
    g = merge_by(per.join(dishes, "food_id"), ["category", "dish_name"])
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("dish_name"))
    return (g.withColumn("dish_rank", F.row_number().over(w).cast("int"))
            .where(F.col("dish_rank") <= top)
            .select("category", "dish_name", F.col("revenue").cast(MONEY).alias("total_revenue"),
                    F.col("n_orders").alias("total_orders"), "dish_rank"))


def city_weekend_comparison(orders: DataFrame, dim_locations: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekday against weekend orders and revenue per canonical city, with the weekend share."""
    per = measures_by_calendar(orders, "location_id", date_lookup(dim_date), ["is_weekend"])
    joined = per.join(city_labels(dim_locations), "location_id")
    wk = F.col("is_weekend")
    zero = F.lit(0).cast(MONEY)
    g = joined.groupBy("city").agg(
        F.sum(F.when(~wk, F.col("n_orders")).otherwise(0)).alias("weekday_orders"),
        F.sum(F.when(wk, F.col("n_orders")).otherwise(0)).alias("weekend_orders"),
        F.coalesce(F.sum(F.when(~wk, F.col("revenue"))), zero).cast(MONEY).alias("weekday_revenue"),
        F.coalesce(F.sum(F.when(wk, F.col("revenue"))), zero).cast(MONEY).alias("weekend_revenue"))
    return g.withColumn("weekend_order_pct",
                        percent("weekend_orders", F.col("weekday_orders") + F.col("weekend_orders")))


def category_price_outliers(orders: DataFrame, dim_dish: DataFrame, k: float = 1.5) -> DataFrame:
    """Per menu category: quartiles of price, the upper fence and the orders above it."""
    cats = dim_dish.where(F.col("category").isNotNull()).select(F.col("dish_id").alias("food_id"), "category")
    priced = orders.where(F.col("price").isNotNull() & F.col("food_id").isNotNull()).select("food_id", "price")
    counted = priced.groupBy("food_id", "price").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_values(counted.join(cats, "food_id"), "price", ["category"], weight="n")
    q = quantiles_from_ranked(ranked, "price", [0.25, 0.75], ["q1", "q3"], ["category"])
    q = q.withColumn("upper_limit", upper_fence(k=k))
    above = (ranked.join(q.select("category", "upper_limit"), "category")
             .groupBy("category").agg(F.sum(F.when(F.col("price").cast("double") > F.col("upper_limit"),
                                                     F.col("count")).otherwise(0)).alias("n_outliers")))
    return q.join(above, "category").select(
        "category", "n", "q1", "q3", "upper_limit", F.col("n_outliers").cast("long").alias("n_outliers"),
        percent("n_outliers", "n").alias("pct_outliers"))


def price_band_by_city(orders: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Orders, revenue and share of the city's orders per price band and canonical city."""
    per = measures_by(orders.where(F.col("location_id").isNotNull()),
                      ["location_id", price_band("price").alias("price_band")])
    cities = city_labels(dim_locations)
    g = merge_by(per.join(cities, "location_id"), ["city", "price_band"])
    g = g.withColumn("_city", F.sum("n_orders").over(Window.partitionBy("city")))
    return g.select("city", "price_band", F.col("n_orders").alias("order_counts"),
                    F.col("revenue").cast(MONEY).alias("band_revenue"),
                    share_2dp("n_orders", "_city").alias("pct_orders"))


def rating_band_by_month(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Half-star rating bands per month: orders, mean price and share of the month's orders."""
    g = sales_through(orders, "date_id", date_lookup(dim_date), "date_id", ["year", "month"],
                      [half_star_band("rating").alias("rating_band")])
    g = g.withColumn("_month", F.sum("n_orders").over(Window.partitionBy("year", "month")))
    return g.select("year", "month", "rating_band", F.col("n_orders").alias("order_counts"),
                    mean_2dp().alias("avg_price"), share_2dp("n_orders", "_month").alias("order_pct"))


def restaurant_high_value_orders(orders: DataFrame, dim_restaurants: DataFrame, k: float = 1.5) -> DataFrame:
    """Per canonical restaurant name, orders above the overall upper interquartile price fence."""
    fence = F.broadcast(price_fences(orders, k).select("upper_limit"))  # one row
    high = F.col("price").cast("double") > F.col("upper_limit")
    per = (orders.where(F.col("restaurant_id").isNotNull()).join(fence, how="left")
           .groupBy("restaurant_id").agg(
               F.count(F.lit(1)).alias("n_orders"),
               F.count_if(high).alias("n_high"),
               F.sum(F.when(high, F.col("price"))).alias("high_revenue")))
    g = per.join(restaurant_labels(dim_restaurants), "restaurant_id").groupBy("restaurant_name").agg(
        F.sum("n_orders").alias("total_orders"), F.sum("n_high").alias("n_high"),
        F.coalesce(F.sum("high_revenue"), F.lit(0)).cast(MONEY).alias("high_revenue"))
    return g.select("restaurant_name", "total_orders", "n_high",
                    percent("n_high", "total_orders").alias("pct_high"), "high_revenue")


def dish_price_dispersion(orders: DataFrame, dim_dish: DataFrame) -> DataFrame:
    """Spread of order prices per dish name: count, min, max, mean, sample deviation, max/min.

    Partial sums of prices and squared prices are exact decimals, merged per
    dish name after the join, so the deviation is exact up to the final division.
    """
    priced = orders.where(F.col("price").isNotNull() & F.col("food_id").isNotNull())
    per = priced.groupBy("food_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi"),
        F.sum("price").alias("s"), F.sum(F.col("price") * F.col("price")).alias("ss"))
    dishes = dim_dish.where(F.col("dish_name").isNotNull()).select(F.col("dish_id").alias("food_id"), "dish_name")
    g = per.join(dishes, "food_id").groupBy("dish_name").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    # n * sum(x^2) - (sum x)^2 on integer cents is exact.
    cents = (F.col("s") * 100).cast("decimal(38,0)")
    cents_sq = (F.col("ss") * 10000).cast("decimal(38,0)")
    spread = (F.col("n").cast("decimal(38,0)") * cents_sq - cents * cents).cast("double")
    var = F.try_divide(spread, (F.col("n") * (F.col("n") - 1)).cast("double") * 10000.0)
    return g.select(
        "dish_name", "n", F.col("lo").cast("double").alias("min_price"),
        F.col("hi").cast("double").alias("max_price"),
        F.try_divide(F.col("s").cast("double"), F.col("n").cast("double")).alias("mean_price"),
        F.when(F.col("n") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std_price"),
        F.try_divide(F.col("hi").cast("double"), F.col("lo").cast("double")).alias("spread_ratio"))


def category_city_mix(orders: DataFrame, dim_dish: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Share of each canonical city's orders falling in each menu category (NULL category kept)."""
    placed = orders.where(F.col("food_id").isNotNull()).join(city_labels(dim_locations), "location_id")
    cats = dim_dish.select(F.col("dish_id").alias("food_id"), "category")
    g = merge_by(measures_by(placed, ["city", "food_id"]).join(cats, "food_id"), ["city", "category"])
    g = g.withColumn("_city", F.sum("n_orders").over(Window.partitionBy("city")))
    return g.select("city", "category", "n_orders", F.col("revenue").cast(MONEY).alias("revenue"),
                    percent("n_orders", "_city").alias("order_share"))


def low_price_orders_by_restaurant(orders: DataFrame, dim_restaurants: DataFrame,
                                   min_price: float = 10) -> DataFrame:
    """Restaurant ids (NULL kept) with orders priced under ``min_price``, to flag for review."""
    low = F.col("price") < F.lit(min_price)
    per = orders.groupBy("restaurant_id").agg(
        F.count_if(low).alias("n_low"), F.count(F.lit(1)).alias("n_orders"),
        F.min("price").alias("min_price_seen"))
    names = dim_restaurants.select("restaurant_id", "restaurant_name")
    return (per.where(F.col("n_low") > 0).join(names, "restaurant_id", "left")
            .select("restaurant_id", "restaurant_name", "n_low", "n_orders", "min_price_seen"))


def weekday_monthly_matrix(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, revenue, mean order value and contributing days per weekday within each month."""
    per = measures_by(orders.where(F.col("date_id").isNotNull()), ["date_id"])
    joined = per.join(date_lookup(dim_date), "date_id")
    g = joined.groupBy("year", "month", "day_of_week").agg(
        F.sum("n_orders").alias("n_orders"), F.sum("revenue").alias("revenue"),
        F.sum("n_price").alias("n_price"), F.count_distinct("order_date").alias("n_days"))
    return g.select("year", "month", "day_of_week", F.col("n_orders").alias("total_orders"),
                    F.col("revenue").cast(MONEY).alias("total_revenue"), mean_2dp().alias("aov"), "n_days")


def city_rating_distribution(orders: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Half-star rating bands per canonical city: orders, mean price and share of the city's orders.

    Orders without a rating form their own band (NULL), so the shares of a
    city add up to 100.
    """
    per = measures_by(orders.where(F.col("location_id").isNotNull()),
                      ["location_id", half_star_band("rating").alias("rating_band")])
    cities = city_labels(dim_locations)
    g = merge_by(per.join(cities, "location_id"), ["city", "rating_band"])
    g = g.withColumn("_city", F.sum("n_orders").over(Window.partitionBy("city")))
    return g.select("city", "rating_band", F.col("n_orders").alias("order_counts"),
                    mean_2dp().alias("avg_price"), share_2dp("n_orders", "_city").alias("pct_orders"))


def category_price_bands(orders: DataFrame, dim_dish: DataFrame) -> DataFrame:
    """Orders, revenue and share of the category's orders per menu category and price band.

    Shows which categories carry the premium bands. Orders are first summed per
    dish and band on the fact side, so the dish join moves one row per pair.
    """
    per = measures_by(orders.where(F.col("food_id").isNotNull()),
                      ["food_id", price_band("price").alias("price_band")])
    cats = dim_dish.where(F.col("category").isNotNull()).select(F.col("dish_id").alias("food_id"), "category")
    g = merge_by(per.join(cats, "food_id"), ["category", "price_band"])
    g = g.withColumn("_category", F.sum("n_orders").over(Window.partitionBy("category")))
    return g.select("category", "price_band", F.col("n_orders").alias("order_counts"),
                    F.col("revenue").cast(MONEY).alias("band_revenue"),
                    share_2dp("n_orders", "_category").alias("pct_orders"))


def restaurant_retention_by_month(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar month: restaurants with orders, how many also have orders the next month, and the share.

    Restaurants are counted by id. For the last month with orders the next
    month is not observed, so its retained count and share are NULL rather
    than zero. Work is one aggregate to (restaurant, month) pairs, which stays
    far smaller than the fact, and an equi-join of those pairs with themselves
    shifted by one month.
    """
    months = date_lookup(dim_date).select("date_id", (F.col("year") * 12 + F.col("month") - 1).alias("mi"))
    active = (orders.where(F.col("restaurant_id").isNotNull()).join(months, "date_id")
              .select("restaurant_id", "mi").distinct())
    later = active.select("restaurant_id", (F.col("mi") - 1).alias("mi"), F.lit(True).alias("_next"))
    flagged = active.join(later, ["restaurant_id", "mi"], "left")
    per_month = flagged.groupBy("mi").agg(F.count(F.lit(1)).alias("active_restaurants"),
                                          F.count_if(F.col("_next")).alias("_retained"))
    observed = per_month.select((F.col("mi") - 1).alias("mi"), F.lit(True).alias("_has_next"))
    out = per_month.join(observed, "mi", "left")  # both sides hold one row per month
    retained = F.when(F.col("_has_next"), F.col("_retained"))
    return out.select(
        (F.floor(F.col("mi") / 12)).cast("int").alias("year"), (F.col("mi") % 12 + 1).cast("int").alias("month"),
        "active_restaurants", retained.alias("retained_next_month"),
        F.when(F.col("_has_next"), share_2dp("_retained", "active_restaurants")).alias("retention_pct"))


def restaurant_weekday_profile(orders: DataFrame, dim_restaurants: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per canonical restaurant name and weekday: orders, the restaurant's share, the overall share and the gap.

    ``pct_of_restaurant`` is the weekday's share of the restaurant's orders,
    ``pct_overall`` the weekday's share of all orders, and ``lift_pct`` their
    difference in points: restaurants whose demand peaks on other days than
    the market stand out. The fact is summed per (restaurant, weekday) first;
    each restaurant then holds at most seven rows, and the overall weekday
    totals are seven rows.
    """
    per = measures_by_calendar(orders, "restaurant_id", date_lookup(dim_date), ["day_of_week"])
    g = merge_by(per.join(restaurant_labels(dim_restaurants), "restaurant_id"),
                 ["restaurant_name", "day_of_week"])
    overall = F.broadcast(g.groupBy("day_of_week").agg(F.sum("n_orders").alias("_day"))
                          .withColumn("_all", F.sum("_day").over(Window.partitionBy())))  # seven rows
    g = g.withColumn("_restaurant", F.sum("n_orders").over(Window.partitionBy("restaurant_name"))).join(
        overall, "day_of_week")
    n, mine, day, all_ = (F.col(c).cast("decimal(19,0)") for c in ("n_orders", "_restaurant", "_day", "_all"))
    gap = round_ratio((n * all_ - day * mine) * 100, mine * all_, 2, num_scale=0)  # exact, rounded once
    return g.select("restaurant_name", "day_of_week", F.col("n_orders").alias("order_counts"),
                    share_2dp("n_orders", "_restaurant").alias("pct_of_restaurant"),
                    share_2dp("_day", "_all").alias("pct_overall"), gap.alias("lift_pct"))


def dish_rating_trend(orders: DataFrame, dim_dish: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per dish and calendar month with rated orders: mean rating and its change from the month before.

    ``rating_change`` is the exact difference of the two means rounded to two
    places, NULL when the dish had no rated order in the previous calendar
    month. Dishes whose ratings slip show a negative change. The fact is summed
    per (dish, month) first; the previous month is found by an equi-join of the
    (dish, month) rows with themselves shifted by one month, not by a window.
    """
    months = date_lookup(dim_date).select("date_id", (F.col("year") * 12 + F.col("month") - 1).alias("mi"))
    m = (measures_by_calendar(orders, "food_id", months, ["mi"]).withColumnRenamed("food_id", "dish_id")
         .where(F.col("n_rating") > 0).select("dish_id", "mi", "rating_sum", "n_rating"))
    before = m.select("dish_id", (F.col("mi") + 1).alias("mi"),
                      F.col("rating_sum").alias("_prev_sum"), F.col("n_rating").alias("_prev_n"))
    dishes = dim_dish.select("dish_id", "dish_name", "category")
    t = m.join(before, ["dish_id", "mi"], "left").join(dishes, "dish_id")
    change = round_ratio(F.col("rating_sum") * F.col("_prev_n") - F.col("_prev_sum") * F.col("n_rating"),
                         F.col("n_rating") * F.col("_prev_n"), 2, num_scale=1)
    return t.select(
        "dish_id", "dish_name", "category",
        F.floor(F.col("mi") / 12).cast("int").alias("year"), (F.col("mi") % 12 + 1).cast("int").alias("month"),
        F.col("n_rating").alias("rated_orders"), avg_rating_2dp().alias("avg_rating"),
        round_ratio("_prev_sum", "_prev_n", 2, num_scale=1).alias("prev_avg_rating"),
        change.alias("rating_change"))
