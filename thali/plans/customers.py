"""Who comes back: customers by the month of their first order, and by menu category.

Orders are matched with ``order_customers`` on the order id, by which current
orders are already spread. Guest orders have no customer and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.operators.dates import date_lookup
from thali.operators.persist import materialize
from thali.operators.sales import share_2dp
from thali.schema import MONEY


def customer_orders(orders: DataFrame, order_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Current orders with a known day and customer, and the ``order_date`` and ``customer_id`` they have."""
    buyers = order_customers.where("customer_id is not null")
    return orders.join(buyers, "order_id").join(date_lookup(dim_date).select("date_id", "order_date"), "date_id")


def spread_by_customer_day(placed: DataFrame) -> DataFrame:
    """Rows of orders dealt over all shuffle partitions by ``customer_id`` and ``order_date``.

    Nearly every row is a group of its own when orders are counted per customer,
    so a hash table is as large as its task's input. All partitions are used, as
    joined ones would make few and large tasks, and a very busy customer's days
    go to many tasks.
    """
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "customer_id", "order_date")


def customer_cohort_retention(orders: DataFrame, order_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per month of first order and each month since: customers who ordered, their share, orders and revenue.

    Orders are first summed per customer and month. Months in which nobody of a
    cohort ordered have a row too, up to the last month with orders.
    """
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    monthly = (customer_orders(orders, order_customers, dim_date).groupBy("customer_id", month)
               .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))  # a customer has a row a month
    cohorts = materialize(monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("n").alias("n"), F.sum("revenue").alias("revenue")))
    last = F.broadcast(cohorts.agg(F.max("month").alias("last")))  # one row
    grid = (cohorts.where("cohort = month").select("cohort", F.col("active").alias("size")).crossJoin(last)
            .select("cohort", "size", F.explode(F.sequence("cohort", "last")).alias("month")))
    zero = F.lit(0).cast("long")
    full = grid.join(cohorts, ["cohort", "month"], "left").withColumn("active", F.coalesce("active", zero))
    return full.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), F.col("size").alias("cohort_size"),
        F.col("active").alias("active_customers"), share_2dp("active", "size").alias("retention_pct"),
        F.coalesce("n", zero).alias("total_orders"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("total_revenue"))


def category_repeat_customers(orders: DataFrame, order_customers: DataFrame, dim_date: DataFrame,
                              dim_dish: DataFrame) -> DataFrame:
    """Per menu category: customers, those who ordered in it twice or more, and orders that were a customer's first.

    A customer's first order is the earliest over all categories, the smallest
    order id among those of one day.
    """
    placed = materialize(customer_orders(orders, order_customers, dim_date)
                         .select("customer_id", "order_date", "order_id", "food_id"))
    dishes = dim_dish.where("category is not null").select(F.col("dish_id").alias("food_id"), "category")
    bought = spread_by_customer_day(placed.join(dishes, "food_id").select("category", "customer_id", "order_date"))
    per_customer = bought.groupBy("category", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_customer.groupBy("category").agg(
        F.sum("n").alias("total_orders"), F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("n") >= 2).alias("n_repeat_customers"))
    first = placed.groupBy("customer_id").agg(F.min(F.struct("order_date", "order_id", "food_id")).alias("first"))
    firsts = (first.select("first.food_id").join(dishes, "food_id")
              .groupBy("category").agg(F.count(F.lit(1)).alias("n_first")))
    out = totals.join(firsts, "category", "left").withColumn("n_first_orders", F.coalesce("n_first", F.lit(0).cast("long")))
    return out.select("category", "total_orders", "n_customers", "n_repeat_customers",
                      share_2dp("n_repeat_customers", "n_customers").alias("repeat_pct"), "n_first_orders",
                      share_2dp("n_first_orders", "total_orders").alias("first_order_pct"))
