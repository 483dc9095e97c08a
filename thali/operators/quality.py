"""Key and value checks of current orders against the dimensions.

Orphan detection works on distinct key values, not on order rows: the orders
are counted per key value (a hash aggregate), the counts are joined with the
dimensions' keys, and only the small set of unmatched values ever meets
the order rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.operators.persist import materialize
from thali.schema import FOREIGN_KEYS
from thali.sources.star import Star

# Valid price range, exclusive of the lower bound: 0 < price <= 8000.
MAX_PRICE = 8000
RATING_RANGE = (1.0, 5.0)

# Reasons in the order they are tested; the first that applies is reported.
REASONS = ("missing_key", "orphan_date", "orphan_location", "orphan_restaurant", "orphan_dish",
           "missing_price", "bad_price", "bad_rating")
ORPHAN_REASON = {"date_id": "orphan_date", "location_id": "orphan_location",
                 "restaurant_id": "orphan_restaurant", "food_id": "orphan_dish"}


def key_value_counts(orders: DataFrame, star: Star) -> DataFrame:
    """Orders per foreign key and value, and whether a dimension row has it: ``key_column, value, n, known``.

    All keys are counted in one pass over the orders.
    """
    pairs = orders.select(F.inline(F.array(*[
        F.struct(F.lit(key).alias("key_column"), F.col(key).alias("value")) for key in FOREIGN_KEYS])))
    counts = pairs.groupBy("key_column", "value").agg(F.count(F.lit(1)).alias("n"))
    tables = star.tables()
    known = reduce(DataFrame.unionByName, [
        tables[table].select(F.lit(key).alias("key_column"), F.col(dim_key).alias("value"))
        for key, (table, dim_key) in FOREIGN_KEYS.items()]).distinct().withColumn("known", F.lit(True))
    return counts.join(known, ["key_column", "value"], "left")


def orphan_key_report(orders: DataFrame, star: Star) -> DataFrame:
    """Per foreign key: NULL keys, orphan orders, distinct orphan values and all orders."""
    counts = key_value_counts(orders, star)
    null = F.col("value").isNull()
    orphan = ~null & F.col("known").isNull()
    found = counts.groupBy("key_column").agg(
        F.sum(F.when(null, F.col("n"))).alias("n_null"), F.sum(F.when(orphan, F.col("n"))).alias("n_orphan"),
        F.count_if(orphan).alias("n_distinct_orphan"), F.sum("n").alias("n_orders"))
    keys = orders.sparkSession.createDataFrame([(key,) for key in FOREIGN_KEYS], "key_column string")
    return keys.join(found, "key_column", "left").select(
        "key_column", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_null", "n_orphan", "n_distinct_orphan", "n_orders")])


def quarantine_reason(orders: DataFrame, star: Star) -> DataFrame:
    """Current orders with a ``reason`` column: the first failed check, or NULL when valid."""
    orphans = materialize(key_value_counts(orders, star).where("value is not null and known is null")
                          .select("key_column", "value"))
    flagged = orders
    for key in FOREIGN_KEYS:
        bad = orphans.where(F.col("key_column") == key).select(
            F.col("value").alias(key), F.lit(True).alias(f"_orphan_{key}"))
        flagged = flagged.join(bad, key, "left")
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in FOREIGN_KEYS])
    lo, hi = RATING_RANGE
    reason = F.when(missing, "missing_key")
    for key in FOREIGN_KEYS:
        reason = reason.when(F.col(f"_orphan_{key}").isNotNull(), ORPHAN_REASON[key])
    reason = (reason.when(F.col("price").isNull(), "missing_price")
              .when((F.col("price") <= 0) | (F.col("price") > MAX_PRICE), "bad_price")
              .when(F.col("rating").isNotNull() & ((F.col("rating") < lo) | (F.col("rating") > hi)), "bad_rating"))
    return flagged.withColumn("reason", reason).select(*orders.columns, "reason")


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid orders, quarantine)`` of checked orders; the quarantine holds order_id, ingested_at and reason."""
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    return valid, checked.where(F.col("reason").isNotNull()).select("order_id", "ingested_at", "reason")
