"""Declared schemas of the order star as it lands."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)
RATING = T.DecimalType(2, 1)
# Wide enough for any sum of prices, so money totals never overflow.
MONEY = T.DecimalType(28, 2)

FACT_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("food_id", T.LongType()),
    T.StructField("price", PRICE),
    T.StructField("rating", RATING),
    T.StructField("rating_count", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
])

DIM_RESTAURANTS = T.StructType([
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("restaurant_name", T.StringType()),
])

DIM_LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StringType()),
])

DIM_DISH = T.StructType([
    T.StructField("dish_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("dish_name", T.StringType()),
])

# The five star tables in load order, with their declared schemas.
STAR_TABLES = {
    "fact_orders": FACT_ORDERS,
    "dim_date": DIM_DATE,
    "dim_restaurants": DIM_RESTAURANTS,
    "dim_locations": DIM_LOCATIONS,
    "dim_dish": DIM_DISH,
}

RESTAURANT_OUTLETS = T.StructType([
    T.StructField("outlet_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
])

ORDER_CUSTOMERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
])

# Tables beside the star: where restaurants stand, and who placed an order.
SIDE_TABLES = {"restaurant_outlets": RESTAURANT_OUTLETS, "order_customers": ORDER_CUSTOMERS}

# The fact's foreign keys: fact column -> (dimension table, dimension key).
FOREIGN_KEYS = {
    "date_id": ("dim_date", "date_id"),
    "location_id": ("dim_locations", "location_id"),
    "restaurant_id": ("dim_restaurants", "restaurant_id"),
    "food_id": ("dim_dish", "dish_id"),
}
