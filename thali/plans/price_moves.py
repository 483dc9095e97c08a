"""How prices and sales move: each price against the dish's last one, level changes, inflation of the same dishes, unusual days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thali.operators.dates import date_lookup
from thali.operators.earlier import with_earlier_value
from thali.operators.labels import city_labels
from thali.operators.persist import shared_table
from thali.operators.quantiles import upper_fence
from thali.operators.sales import measures_by, measures_by_calendar, merge_by
from thali.schema import MONEY, PRICE


def _days(dim_date: DataFrame) -> DataFrame:
    return date_lookup(dim_date).select("date_id", "order_date")


def dish_price_before_order(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every priced order with the price that the same dish had in the order before it.

    Orders follow by day, then by id. The first order of a dish has no earlier price.
    """
    priced = (orders.where("price is not null and food_id is not null").join(_days(dim_date), "date_id")
              .select("order_id", F.col("food_id").alias("dish_id"), "order_date", "price"))
    found = with_earlier_value(priced, ["dish_id"], ["order_date", "order_id"], "price", "earlier_price")
    return found.withColumn("price_change", (F.col("price") - F.col("earlier_price")).cast(PRICE))


def dish_price_change_points(orders: DataFrame, dim_date: DataFrame, least_score: float = 20.0, least_orders: int = 5) -> DataFrame:
    """The days on which a dish's price level moved, with its orders and typical price on both sides.

    Prices are summed by dish and day, as logarithms, since levels move by a
    factor. The best day to cut a dish's history in two is the one at which two
    levels explain the prices best; running sums give every day's score, an F
    statistic. Where it reaches ``least_score``, both halves are searched again.
    """
    log = F.ln(F.greatest(F.col("price").cast("double"), F.lit(0.01)))
    daily = (orders.where("price is not null and food_id is not null").join(_days(dim_date), "date_id")
             .groupBy(F.col("food_id").alias("dish_id"), "order_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(log).alias("s"), F.sum(log * log).alias("q")))
    level = ["dish_id", "level_start"]
    searched = shared_table(daily.withColumn("level_start", F.lit(None).cast("date")), "levels")
    settled = []
    while True:
        whole, before = Window.partitionBy(*level), Window.partitionBy(*level).orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
        sums = searched.select(*level, "order_date", *(F.sum(c).over(whole).alias(c) for c in ("n", "s", "q")),
                               *(F.sum(c).over(before).alias(f"{c}1") for c in ("n", "s")))
        n, s, q, n1, s1 = (F.col(c) for c in ("n", "s", "q", "n1", "s1"))
        gain = s1 * s1 / n1 + (s - s1) * (s - s1) / (n - n1) - s * s / n
        # Prices are whole hundredths, so their logarithms always spread a little.
        rest = F.greatest(q - s * s / n - gain, 1e-8 * n)
        scored = sums.where((n1 >= least_orders) & (n - n1 >= least_orders)).withColumn("score", gain * (n - 2) / rest)
        cuts = shared_table(scored.groupBy(*level).agg(F.max(F.struct("score", "order_date")).alias("best"))
                            .where(F.col("best.score") >= least_score)
                            .select(F.col("dish_id").alias("cut_dish"), F.col("level_start").alias("cut_level"), F.col("best.order_date").alias("cut")), "cuts")
        same = [F.col("dish_id") == F.col("cut_dish"), F.col("level_start").eqNullSafe(F.col("cut_level"))]
        settled.append(searched.join(cuts, same, "left_anti"))
        if cuts.isEmpty():
            break
        start = F.when(F.col("order_date") >= F.col("cut"), F.col("cut")).otherwise(F.col("level_start")).alias("level_start")
        searched = shared_table(searched.join(cuts, same).select("dish_id", "order_date", "n", "s", "q", start), "levels")
    levels = reduce(DataFrame.union, settled).groupBy(*level).agg(F.sum("n").alias("n_orders"), F.exp(F.sum("s") / F.sum("n")).alias("price"))
    by_start = Window.partitionBy("dish_id").orderBy("level_start")  # the first level has none, which sorts first
    moved = levels.select("dish_id", F.col("level_start").alias("changed_on"), F.lag("n_orders").over(by_start).alias("orders_before"),
                          F.col("n_orders").alias("orders_after"), F.lag("price").over(by_start).alias("price_before"), F.col("price").alias("price_after"))
    return moved.where("changed_on is not null").withColumn("change_pct", 100 * (F.col("price_after") / F.col("price_before") - 1))


def menu_price_inflation(orders: DataFrame, dim_dish: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each month's price change of the dishes ordered in both months, beside the change in average order value.

    For all orders and each menu category; 100 means unchanged. The dishes of
    the month before are priced at their mean price of this month, so a changed
    choice of dishes moves only the second figure.
    """
    month = date_lookup(dim_date).select("date_id", (F.col("year") * 12 + F.col("month") - 1).alias("mi"))
    per = measures_by_calendar(orders.where("price is not null"), "food_id", month, ["mi"])
    none = F.lit(None)
    columns = {"n": none.cast("long"), "r": none.cast(MONEY), "n0": none.cast("long"), "r0": none.cast(MONEY)}

    def month_of(number: Column, **figures: Column) -> Column:
        return F.struct(number.alias("mi"), *(value.alias(name) for name, value in (columns | figures).items()))

    # Each month's figures count once for the month itself and once as those before the next.
    n, revenue = F.col("n_orders"), F.col("revenue")
    both = per.select("food_id", F.inline(F.array(month_of(F.col("mi"), n=n, r=revenue), month_of(F.col("mi") + 1, n0=n, r0=revenue))))
    dishes = both.groupBy("food_id", "mi").agg(*(F.max(c).alias(c) for c in ("n", "r", "n0", "r0")))
    placed = dishes.join(dim_dish.select(F.col("dish_id").alias("food_id"), "category"), "food_id")
    segments = F.array(F.struct(F.lit("all").alias("level"), none.cast("string").alias("segment")),
                       F.struct(F.lit("category").alias("level"), F.col("category").alias("segment")))
    shared = F.col("n").isNotNull() & F.col("n0").isNotNull()
    totals = placed.select("*", F.inline(segments)).where("level = 'all' or segment is not null").groupBy("level", "segment", "mi").agg(
        F.count_if(shared).alias("n_same_dishes"), F.sum(F.when(shared, F.col("r0"))).cast("double").alias("was"),
        F.sum(F.when(shared, F.col("n0") * F.col("r").cast("double") / F.col("n"))).alias("would_be"),
        *(F.sum(c).cast("double").alias(c) for c in ("n", "r", "n0", "r0")))
    return totals.where("n > 0 and n0 > 0").select(
        "level", "segment", F.floor(F.col("mi") / 12).cast("int").alias("year"), (F.col("mi") % 12 + 1).cast("int").alias("month"),
        "n_same_dishes", (100 * F.try_divide("would_be", "was")).alias("price_index"),
        (100 * F.try_divide(F.col("r") / F.col("n"), F.col("r0") / F.col("n0"))).alias("aov_index"))


def daily_sales_anomalies(orders: DataFrame, dim_locations: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Days whose orders or revenue lie outside the usual range of their weekday, overall and per city.

    The range reaches one and a half interquartile ranges beyond the quartiles of
    the same weekday's values. Days without orders count as 0.
    """
    per = measures_by(orders.join(_days(dim_date), "date_id"), ["order_date", "location_id"])
    cities = merge_by(per.join(city_labels(dim_locations), "location_id"), ["city", "order_date"])
    every = merge_by(per, ["order_date"])
    rows = shared_table(every.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("segment"), "order_date", "n_orders", "revenue").union(
        cities.select(F.lit("city"), "city", "order_date", "n_orders", "revenue")), "daily-sales")
    span = F.broadcast(rows.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))  # one row
    grid = rows.select("level", "segment").distinct().crossJoin(span).select(
        F.col("level").alias("l"), F.col("segment").alias("s"), F.explode(F.sequence("first", "last")).alias("day"))
    full = grid.join(rows, (F.col("l") == F.col("level")) & F.col("s").eqNullSafe(F.col("segment")) & (F.col("day") == F.col("order_date")), "left")
    values = full.select(F.col("l").alias("level"), F.col("s").alias("segment"), F.col("day").alias("order_date"), F.inline(F.array(*(
        F.struct(F.lit(name).alias("measure"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value"))
        for name, c in (("orders", "n_orders"), ("revenue", "revenue"))))))
    same_weekday = Window.partitionBy("level", "segment", "measure", F.weekday("order_date"))  # a row a week
    ranged = values.withColumns({name: F.percentile("value", p).over(same_weekday) for name, p in (("q1", 0.25), ("usual_value", 0.5), ("q3", 0.75))})
    limits = ranged.withColumns({"lower_limit": upper_fence("q3", "q1"), "upper_limit": upper_fence("q1", "q3")})
    return limits.where("value < lower_limit or value > upper_limit").select(
        "level", "segment", "order_date", "measure", "value", "usual_value", "lower_limit", "upper_limit")
