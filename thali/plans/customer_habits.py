"""What customers order together and next, and how soon and how steadily they come back.

All analyses reduce the orders to one row per customer and day, week or menu
category first, so an account that orders all the time is no larger than the
calendar or the menu.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thali.operators.earlier import with_earlier_value
from thali.operators.labels import city_labels
from thali.operators.persist import shared_table
from thali.operators.quantiles import rank_values
from thali.plans.customers import customer_orders, spread_by_customer_day
from thali.schema import MONEY


def _categories(dim_dish: DataFrame) -> DataFrame:
    return dim_dish.where("category is not null").select(F.col("dish_id").alias("food_id"), "category")


def category_affinity(orders: DataFrame, order_customers: DataFrame, dim_dish: DataFrame) -> DataFrame:
    """For each ordered pair of menu categories that a customer has both ordered: how many did, and how that compares with chance.

    Customers with the same set of categories are counted before their pairs
    are listed, so the number of pairs follows that of different sets.
    """
    bought = orders.join(order_customers.where("customer_id is not null"), "order_id").join(_categories(dim_dish), "food_id")
    sets = bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    sets = shared_table(sets.groupBy("categories").agg(F.count(F.lit(1)).alias("n")), "category-sets")
    one = sets.select(F.explode("categories").alias("category"), "categories", "n")
    pairs = (one.select("category", F.explode("categories").alias("other_category"), "n").where("category <> other_category")
             .groupBy("category", "other_category").agg(F.sum("n").alias("n_both")))
    sizes = one.groupBy("category").agg(F.sum("n").alias("n_customers"))
    others = sizes.select(F.col("category").alias("other_category"), F.col("n_customers").alias("n_others"))
    everyone = F.broadcast(sets.agg(F.sum("n").alias("n_all")))  # one row
    n, m, both, everybody = (F.col(c).cast("double") for c in ("n_customers", "n_others", "n_both", "n_all"))
    return pairs.join(sizes, "category").join(others, "other_category").crossJoin(everyone).select(
        "category", "other_category", "n_customers", "n_both", (100 * both / n).alias("both_pct"), (both * everybody / (n * m)).alias("lift"))


def customer_return_curve(orders: DataFrame, order_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """How many new customers have ordered again after each number of days since their first order.

    A customer who hasn't come back counts as waiting for as long as is known,
    and then leaves the count without having returned.
    """
    placed = customer_orders(orders, order_customers, dim_date).select("customer_id", "order_date")
    daily = spread_by_customer_day(placed).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    days = daily.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("order_date", "n"))).alias("days"))
    first, second = F.get("days", F.lit(0)), F.get("days", F.lit(1))
    known = shared_table(days.select(first["order_date"].alias("first"), F.when(first["n"] > 1, 0).otherwise(
        F.datediff(second["order_date"], first["order_date"])).alias("wait"), F.get("days", F.size("days") - 1)["order_date"].alias("latest"))
        .groupBy("first", "wait").agg(F.count(F.lit(1)).alias("n"), F.max("latest").alias("latest")), "waits")
    last = F.broadcast(known.agg(F.max("latest").alias("last")))  # one row
    waits = (known.crossJoin(last).select(F.coalesce("wait", F.datediff("last", "first")).alias("days_since_first"), "n",
                                          F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0).alias("back"))
             .groupBy("days_since_first").agg(F.sum("n").alias("n"), F.sum("back").alias("back")))
    span = waits.agg(F.max("days_since_first").alias("longest")).where("longest is not null")
    # From here on there is a row a day.
    grid = span.select(F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("days_since_first")).join(waits, "days_since_first", "left")
    day = Window.orderBy("days_since_first")
    counts = grid.select("days_since_first", F.coalesce("back", F.lit(0)).alias("n_returned"),
                         F.sum(F.coalesce("n", F.lit(0))).over(day.rowsBetween(0, Window.unboundedFollowing)).alias("n_waiting"))
    still = F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(day.rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("days_since_first", "n_waiting", "n_returned", (100 * (1 - still)).alias("returned_pct"))


def customer_value_segments(orders: DataFrame, order_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every customer's last order, orders and revenue, each scored from 1 to 5, and whether to win them back.

    A score is one more than the number of fifths of all customers with a lower
    value. Only the values at which the score rises are looked for, and every
    customer is compared with those.
    """
    customers = shared_table(customer_orders(orders, order_customers, dim_date).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("total_revenue")), "customers")
    measures = {"recency": F.unix_date("last_order_date"), "frequency": F.col("total_orders"), "value": F.col("total_revenue")}
    stacked = customers.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("measure"), value.cast(MONEY).alias("score_value")) for name, value in measures.items()))))
    ranked = rank_values(stacked, "score_value", ["measure"])
    steps = F.broadcast(ranked.agg(  # one row
        F.max(F.when(F.col("measure") == "recency", F.col("score_value"))).alias("newest"),
        *(F.min(F.when((F.col("measure") == name) & (5 * F.col("before") >= k * F.col("n")), F.col("score_value"))).alias(f"{name}_{k}")
          for name in measures for k in range(1, 5))))

    def score(name: str) -> Column:
        above = [F.when(measures[name].cast(MONEY) >= F.col(f"{name}_{k}"), 1).otherwise(0) for k in range(1, 5)]
        return (1 + above[0] + above[1] + above[2] + above[3]).alias(f"{name}_score")

    scored = customers.crossJoin(steps).select(
        "customer_id", "last_order_date", (F.col("newest") - F.unix_date("last_order_date")).cast("int").alias("days_since_last"),
        "total_orders", "total_revenue", *(score(name) for name in measures))
    return scored.withColumn("win_back", (F.col("recency_score") <= 2) & (F.col("frequency_score") >= 4) & (F.col("value_score") >= 4))


def returning_customers_rolling(orders: DataFrame, order_customers: DataFrame, dim_locations: DataFrame, dim_date: DataFrame,
                                window_days: int = 28) -> DataFrame:
    """Per city and day: customers with an order in the last ``window_days`` days, and those of them who also had one in as many days before.

    Each order keeps its customer active from its day on, so counts follow from
    when customers begin and cease to be active. Customers active in both of two
    adjoining windows are those of the first and those of the second, less those
    of the two taken as one.
    """
    seen = shared_table(customer_orders(orders, order_customers, dim_date).join(city_labels(dim_locations), "location_id")
                        .select("city", "customer_id", "order_date").distinct(), "order-days")
    widths = {"recent": window_days, "both": 2 * window_days}

    def change(day: Column, name: str, by: int) -> Column:
        return F.struct(day.alias("order_date"), *(F.lit(by if n == name else 0).alias(n) for n in widths))

    earlier = F.lag("order_date").over(Window.partitionBy("city", "customer_id").orderBy("order_date"))  # a row a day
    changes = seen.withColumn("earlier", earlier).select("city", F.inline(F.array(*(
        change(day, name, by) for name, width in widths.items() for day, by in (
            (F.greatest("order_date", F.date_add("earlier", width)), 1), (F.date_add("order_date", width), -1))))))
    daily = changes.groupBy("city", "order_date").agg(*(F.sum(n).alias(n) for n in widths))
    span = F.broadcast(seen.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))  # one row
    grid = (seen.select("city").distinct().crossJoin(span)
            .select("city", "first", F.explode(F.sequence("first", "last")).alias("order_date")))
    by_day = Window.partitionBy("city").orderBy("order_date")  # a row a day
    active = grid.join(daily, ["city", "order_date"], "left").select(
        "city", "order_date", (F.datediff("order_date", "first") + 1).alias("day"),
        *(F.coalesce(F.sum(n).over(by_day), F.lit(0)).alias(n) for n in widths))
    before = F.when(F.col("day") >= 2 * window_days, F.lag("recent", window_days).over(by_day))
    found = active.withColumn("before", before).withColumn("returning", F.col("recent") + F.col("before") - F.col("both"))
    return found.where(F.col("day") >= window_days).select(
        "city", "order_date", F.col("recent").alias("active_customers"), F.col("returning").alias("returning_customers"),
        F.try_divide(100 * F.col("returning").cast("double"), F.col("before").cast("double")).alias("return_pct"))


def customer_order_streaks(orders: DataFrame, order_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every customer's longest run of weeks with an order in each, the latest of equally long ones.

    ``active_weeks`` counts all weeks with orders, and ``is_running`` says that
    the run reaches the last week in which anyone ordered. Weeks begin on Monday.
    """
    monday = F.trunc("order_date", "week")
    placed = customer_orders(orders, order_customers, dim_date).select("customer_id", monday.alias("week"))
    by_week = Window.partitionBy("customer_id").orderBy("week")
    # One sort tells further orders of a week and where runs begin, so no hash table of weeks or runs is needed.
    weeks = placed.withColumn("earlier", F.lag("week").over(by_week)).where("not week <=> earlier")
    begins = F.when(F.col("earlier").isNull() | (F.datediff("week", "earlier") > 7), F.col("week"))
    first = F.last(begins, ignorenulls=True).over(by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = weeks.select("customer_id", F.col("week").alias("last_week"), first.alias("first_week")).withColumn(
        "streak_weeks", F.expr("datediff(last_week, first_week) div 7 + 1"))  # up to each week
    best = shared_table(runs.groupBy("customer_id").agg(
        F.max(F.struct("streak_weeks", "last_week", "first_week")).alias("best"), F.count(F.lit(1)).alias("active_weeks"),
        F.max("last_week").alias("latest_week")), "streaks")
    newest = F.broadcast(best.agg(F.max("latest_week").alias("latest")))  # one row
    return best.crossJoin(newest).select("customer_id", "active_weeks", "best.streak_weeks", "best.first_week", "best.last_week",
                                         (F.col("best.last_week") == F.col("latest")).alias("is_running"))


def category_next_order(orders: DataFrame, order_customers: DataFrame, dim_dish: DataFrame, dim_date: DataFrame,
                        tolerance: float = 1e-7) -> DataFrame:
    """For each menu category, which category the same customer's next order was from, and where such steps lead in the long run.

    Orders of one day follow by order id. ``long_run_pct`` is the share of
    orders that ``next_category`` has after so many steps that another changes
    no share by more than ``tolerance``. A category after which nobody has
    ordered yet leads where orders lead on the whole.
    """
    bought = customer_orders(orders, order_customers, dim_date).join(_categories(dim_dish), "food_id")
    placed = bought.select("customer_id", "order_date", "order_id", "category")
    steps = with_earlier_value(placed, ["customer_id"], ["order_date", "order_id"], "category", "earlier")
    # From here on there is a row for each pair of categories at most.
    counts = shared_table(steps.groupBy("earlier", "category").agg(F.count(F.lit(1)).alias("n")), "steps")
    known = counts.where("earlier is not null")
    left = known.groupBy("earlier").agg(F.sum("n").alias("n_left"))
    shares = known.join(left, "earlier").select("earlier", "category", "n", (F.col("n") / F.col("n_left")).alias("share"))
    overall = known.groupBy("category").agg(F.sum("n").alias("n")).withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
    ends = counts.select("category").distinct().join(left, F.col("category") == F.col("earlier"), "left_anti")
    # Staying put now and then keeps two categories that only lead to each other from taking turns for ever.
    stay = 0.1
    moves = shared_table(
        shares.select("earlier", "category", ((1 - stay) * F.col("share")).alias("share"))
        .union(ends.select(F.col("category").alias("earlier")).crossJoin(overall.select("category", (1 - stay) * F.col("share"))))
        .union(counts.select("category").distinct().select("category", "category", F.lit(stay))), "moves")
    now = shared_table(overall.select("category", "share"), "shares")
    change = 1.0
    while change > tolerance:
        after = moves.join(now.select(F.col("category").alias("earlier"), F.col("share").alias("held")), "earlier")
        after = shared_table(after.groupBy("category").agg(F.sum(F.col("share") * F.col("held")).alias("share")), "shares")
        change = (after.join(now.withColumnRenamed("share", "held"), "category", "left")
                  .agg(F.max(F.abs(F.col("share") - F.coalesce("held", F.lit(0.0))))).first()[0] or 0.0)
        now = after
    return shares.join(now.select("category", (100 * F.col("share")).alias("long_run_pct")), "category").select(
        F.col("earlier").alias("category"), F.col("category").alias("next_category"), F.col("n").alias("n_orders"),
        (100 * F.col("share")).alias("next_pct"), "long_run_pct")
