"""Months, cities and categories explained: restated months, revenue drivers, local demand and its forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.rounding import round_ratio
from thali.operators.dates import date_lookup
from thali.operators.labels import city_labels, location_labels, restaurant_labels
from thali.operators.persist import materialize
from thali.operators.sales import mean, measures_by, measures_by_calendar, merge_by, share_2dp
from thali.schema import MONEY

DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
_WHOLE = "decimal(19,0)"


def _months(dim_date: DataFrame) -> DataFrame:
    """``date_id`` and its calendar month as one running number."""
    return date_lookup(dim_date).select("date_id", (F.col("year") * 12 + F.col("month") - 1).alias("mi"))


def _year_month() -> list[Column]:
    return [F.floor(F.col("mi") / 12).cast("int").alias("year"), (F.col("mi") % 12 + 1).cast("int").alias("month")]


def _categories(dim_dish: DataFrame) -> DataFrame:
    return dim_dish.where("category is not null").select(F.col("dish_id").alias("food_id"), "category")


def category_rating_trend(orders: DataFrame, dim_dish: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per menu category and month with rated orders: the mean over orders and its change from the month before."""
    per = measures_by_calendar(orders.where("rating is not null"), "food_id", _months(dim_date), ["mi"])
    g = merge_by(per.join(_categories(dim_dish), "food_id"), ["category", "mi"])
    by_month = Window.partitionBy("category").orderBy("mi")  # a row a month
    follows = F.lag("mi").over(by_month) == F.col("mi") - 1
    g = g.withColumns({"n": F.col("n_rating").cast(_WHOLE), "n0": F.when(follows, F.lag("n_rating").over(by_month)).cast(_WHOLE),
                       "sum0": F.when(follows, F.lag("rating_sum").over(by_month))})
    change = round_ratio(F.col("rating_sum") * F.col("n0") - F.col("sum0") * F.col("n"), F.col("n") * F.col("n0"), 4, num_scale=1)
    return g.select("category", *_year_month(), F.col("n_rating").alias("rated_orders"),
                    mean("rating_sum", "n_rating").alias("avg_rating"), change.alias("rating_change"))


def monthly_close_restatement(fact: DataFrame, dim_date: DataFrame, close_days: int = 3) -> DataFrame:
    """Each month's figures as known when it was closed, beside today's.

    ``fact`` holds all landed versions. A month closes ``close_days`` days after
    it ends, at midnight UTC. A version stood at the close if it had arrived and
    the order's next version hadn't; it stands today if there is no next one.
    Of repeated rows only the last copy can do either.
    """
    later = F.lead("ingested_at").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    versions = fact.select("order_id", "ingested_at", "date_id", "price", "rating", later.alias("replaced_at"))
    closes = (F.unix_date(F.last_day("order_date")).cast("long") + 1 + close_days) * 86_400_000_000
    dates = F.broadcast(date_lookup(dim_date).select("date_id", "year", "month", closes.alias("closes")))
    arrived, replaced = F.unix_micros("ingested_at") < F.col("closes"), F.unix_micros("replaced_at") < F.col("closes")
    states = {"at_close": F.col("closed"), "final": F.col("replaced_at").isNull()}
    seen = (versions.join(dates, "date_id").withColumn("closed", arrived & ~F.coalesce(replaced, F.lit(False)))
            .where(F.col("closed") | F.col("replaced_at").isNull()))
    g = seen.groupBy("year", "month").agg(
        *[F.count_if(held).alias(f"orders_{s}") for s, held in states.items()],
        *[F.coalesce(F.sum(F.when(held, F.col("price"))), F.lit(0)).cast(MONEY).alias(f"revenue_{s}") for s, held in states.items()],
        *[F.sum(F.when(held, F.col("rating"))).alias(f"stars_{s}") for s, held in states.items()],
        *[F.count(F.when(held, F.col("rating"))).alias(f"rated_{s}") for s, held in states.items()])
    return g.select(
        "year", "month", "orders_at_close", "orders_final", "revenue_at_close", "revenue_final",
        *[mean(f"stars_{s}", f"rated_{s}").alias(f"rating_{s}") for s in states],
        round_ratio((F.col("revenue_final") - F.col("revenue_at_close")) * 100, "revenue_at_close", 2, num_scale=2, den_scale=2)
        .alias("revenue_change_pct"))


def monthly_revenue_drivers(orders: DataFrame, dim_locations: DataFrame, dim_dish: DataFrame, dim_date: DataFrame) -> DataFrame:
    """What moved each month's revenue: the month's length, the number of orders, or their value.

    For all orders, each city and each menu category. The three effects add up
    to the change from the calendar month before.
    """
    placed = (orders.join(_months(dim_date), "date_id").join(city_labels(dim_locations), "location_id", "left")
              .join(_categories(dim_dish), "food_id", "left"))
    cells = materialize(measures_by(placed, ["mi", "city", "category"]))
    segments = F.array(*[F.struct(F.lit(level).alias("level"), segment.alias("segment")) for level, segment in (
        ("all", F.lit(None).cast("string")), ("city", F.col("city")), ("category", F.col("category")))])
    g = merge_by(cells.select("*", F.inline(segments)).where("level = 'all' or segment is not null"), ["level", "segment", "mi"])
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    none, no_money = F.lit(0).cast("long"), F.lit(0).cast(MONEY)
    # Each month's figures count once for the month itself and once as those before the next.
    both = g.select("level", "segment", F.inline(F.array(
        F.struct(F.col("mi"), F.col("n_orders").alias("n"), revenue.alias("r"), none.alias("n0"), no_money.alias("r0")),
        F.struct((F.col("mi") + 1).alias("mi"), none.alias("n"), no_money.alias("r"), F.col("n_orders").alias("n0"), revenue.alias("r0")))))
    span = F.broadcast(cells.agg(F.min("mi").alias("first"), F.max("mi").alias("last")))  # one row
    pairs = (both.groupBy("level", "segment", "mi").agg(*[F.sum(c).cast(MONEY if c[0] == "r" else _WHOLE).alias(c) for c in ("n", "r", "n0", "r0")])
             .crossJoin(span).where("mi > first and mi <= last"))

    def days(number: Column) -> Column:
        return F.day(F.last_day(F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)))).cast(_WHOLE)

    pairs = pairs.withColumns({"d": days(F.col("mi")), "d0": days(F.col("mi") - 1)})
    n, r, n0, r0, d, d0 = (F.col(c) for c in ("n", "r", "n0", "r0", "d", "d0"))
    new = n0 == 0
    zero = F.lit(0.0)
    return pairs.select(
        "level", "segment", *_year_month(), (r - r0).cast(MONEY).alias("revenue_change"),
        F.when(new, zero).otherwise(round_ratio(r0 * (d - d0), d0, 2)).alias("calendar_effect"),
        F.when(new, r.cast("double")).otherwise(round_ratio(r0 * (n * d0 - d * n0), n0 * d0, 2)).alias("volume_effect"),
        F.when(new, zero).otherwise(round_ratio(r * n0 - n * r0, n0, 2)).alias("value_effect"))


def sales_mart(orders: DataFrame, dim_locations: DataFrame, dim_dish: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Additive daily sales by date, state, city and menu category; unknown keys keep their orders under NULL."""
    return mart_rows(orders.join(date_lookup(dim_date).select("date_id", "order_date"), "date_id", "left"), dim_locations, dim_dish)


def mart_rows(dated: DataFrame, dim_locations: DataFrame, dim_dish: DataFrame) -> DataFrame:
    """The rows of :func:`sales_mart` for orders that already have their ``order_date``."""
    placed = dated.join(location_labels(dim_locations), "location_id", "left").join(_categories(dim_dish), "food_id", "left")
    g = placed.groupBy("order_date", "state", "city", "category").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count("price").alias("n_priced"), F.sum("price").alias("revenue"),
        F.count("rating").alias("n_rated"), F.sum("rating").alias("stars"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return g.select("order_date", "state", "city", "category", "total_orders", "n_priced",
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("total_revenue"), "n_rated",
                    F.coalesce("stars", F.lit(0)).cast("decimal(28,1)").alias("rating_sum"), "min_price", "max_price")


def _by_weekday(partials: DataFrame, key: str, name: str) -> DataFrame:
    """One row per ``key`` with its orders on each day of the week, Monday first."""
    return partials.groupBy(key).agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("day_of_week") == day, F.col("n_orders"))), F.lit(0).cast("long")) for day in DAYS]).alias(name))


def restaurant_weekday_vs_city(orders: DataFrame, dim_restaurants: DataFrame, dim_locations: DataFrame,
                               dim_date: DataFrame, restaurant_outlets: DataFrame) -> DataFrame:
    """Weekday shares of each restaurant whose outlets stand in one city, against all orders delivered there."""
    names, cities, dates = restaurant_labels(dim_restaurants), city_labels(dim_locations), date_lookup(dim_date)
    homes = (restaurant_outlets.join(names, "restaurant_id").join(cities, "location_id")
             .groupBy(F.col("restaurant_name").alias("home_name")).agg(F.min("city").alias("city"), F.max("city").alias("other"))
             .where("city = other").drop("other"))
    own = _by_weekday(measures_by_calendar(orders, "restaurant_id", dates, ["day_of_week"]).join(names, "restaurant_id"),
                      "restaurant_name", "own")
    local = _by_weekday(measures_by_calendar(orders, "location_id", dates, ["day_of_week"]).join(cities, "location_id"), "city", "local")
    # Restaurants without a name are one group, as in the other reports.
    rows = own.join(homes, own["restaurant_name"].eqNullSafe(homes["home_name"])).join(local, "city", "left")

    def total(counts: str) -> Column:
        return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b).cast(_WHOLE)

    week = F.arrays_zip(F.array(*map(F.lit, DAYS)).alias("day_of_week"), F.col("own").alias("n_orders"), F.col("local").alias("n_city"))
    empty = F.array(*[F.lit(None).cast("long")] * len(DAYS))
    rows = (rows.withColumns({"all_own": total("own"), "all_local": total("local")}).withColumn("local", F.coalesce("local", empty))
            .select("restaurant_name", "city", "all_own", "all_local", F.inline(week)))
    n, n_city, all_own, all_local = (F.col(c).cast(_WHOLE) for c in ("n_orders", "n_city", "all_own", "all_local"))
    return rows.select("restaurant_name", "city", "day_of_week", "n_orders", share_2dp("n_orders", "all_own").alias("order_share"),
                       share_2dp("n_city", "all_local").alias("city_share"),
                       round_ratio((n * all_local - n_city * all_own) * 100, all_own * all_local, 2, num_scale=0).alias("gap"))


def city_demand_forecast(orders: DataFrame, dim_locations: DataFrame, dim_date: DataFrame,
                         tested_days: int = 28, future_days: int = 14) -> DataFrame:
    """Daily orders forecast per city: the mean of the same weekday over the last four weeks known.

    The last ``tested_days`` days are forecast from the weeks before them, so
    their error tells how far to trust the ``future_days`` after. With fewer than
    eight weeks of orders there are only future days; in the first week, when a
    weekday may not have come yet, its forecast is the mean of all days.
    """
    per = measures_by_calendar(orders, "location_id", date_lookup(dim_date), ["order_date"])
    daily = materialize(per.join(city_labels(dim_locations), "location_id")
                        .groupBy("city", "order_date").agg(F.sum("n_orders").alias("n")))
    span = F.broadcast(daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))  # one row
    recent = F.when(F.col("order_date") > F.date_sub("last", tested_days + 28), F.struct("order_date", "n"))
    # At most eight weeks of days a city.
    cities = daily.crossJoin(span).groupBy("city", "first", "last").agg(F.map_from_entries(F.collect_list(recent)).alias("known"))
    tested = F.when(F.datediff("last", "first") + 1 >= tested_days + 28, F.transform(
        F.sequence(F.lit(1), F.lit(tested_days)), lambda i: F.struct(F.lit(False).alias("is_future"), i.alias("ahead"),
                                                                     F.date_sub("last", tested_days).alias("cutoff"))))
    future = F.transform(F.sequence(F.lit(1), F.lit(future_days)), lambda i: F.struct(
        F.lit(True).alias("is_future"), i.alias("ahead"), F.col("last").alias("cutoff")))
    days = cities.select("city", "first", "known", F.inline(F.concat(F.coalesce(tested, F.array().cast(
        "array<struct<is_future:boolean,ahead:int,cutoff:date>>")), future)))
    days = days.withColumn("order_date", F.date_add("cutoff", F.col("ahead")))

    def orders_on(day: Column) -> Column:
        return F.coalesce(F.try_element_at("known", day), F.lit(0).cast("long"))

    def mean_of(dates: Column) -> Column:
        return F.try_divide(F.aggregate(dates, F.lit(0).cast("long"), lambda s, day: s + orders_on(day)).cast("double"), F.size(dates))

    latest = F.date_sub("order_date", (F.ceil(F.col("ahead") / 7) * 7).cast("int"))
    weekdays = F.filter(F.array(*[F.date_sub(latest, 7 * k) for k in range(4)]), lambda day: day >= F.col("first"))
    all_days = F.sequence(F.greatest("first", F.date_sub("cutoff", 27)), F.col("cutoff"))
    return days.select("city", "order_date", "is_future",
                       F.when(~F.col("is_future"), orders_on(F.col("order_date"))).alias("actual_orders"),
                       F.coalesce(mean_of(weekdays), mean_of(all_days)).alias("forecast_orders"))
