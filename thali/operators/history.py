"""Reports on how landed order rows arrive: repeats, corrections and lateness.

The reports on versions shuffle the fact once by order_id and tell an order's
figures from its rows in the order of arrival. Sorted rows take far less memory
than hash tables of orders and versions, and can move to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.rounding import round_ratio
from thali.operators.dates import date_lookup

MICROS_PER_DAY = 86_400_000_000


def landed_orders(fact: DataFrame) -> DataFrame:
    """One row per order: its latest version, with how its rows arrived.

    ``n_rows`` counts all its rows and ``n_versions`` those that aren't copies;
    the ``first_`` columns are those of its first version. Rows equal in
    order_id and ingested_at are copies.
    """
    arrival = Window.partitionBy("order_id").orderBy("ingested_at")  # an order has a handful of rows
    so_far = arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (fact.withColumns({
        "n_rows": F.row_number().over(arrival), "n_versions": F.dense_rank().over(arrival),
        **{f"first_{c}": F.first(c).over(so_far) for c in ("ingested_at", "rating", "rating_count")},
        "has_next": F.lead(F.lit(True)).over(arrival)})
        .where("has_next is null").drop("has_next"))


def order_id_value_counts(fact: DataFrame) -> DataFrame:
    """How many landed rows carry each order_id."""
    return fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))


def row_value_counts(fact: DataFrame) -> DataFrame:
    """Frequency of each complete landed row; rows holding any NULL are left out."""
    return fact.dropna(how="any").groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("n"))


def head_rows(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` landed rows by order_id, then ingested_at."""
    return fact.orderBy("order_id", "ingested_at").limit(n)


def order_dedup_report(fact: DataFrame) -> DataFrame:
    """One row: rows, exact repeats, orders, corrected orders and superseded versions."""
    t = landed_orders(fact).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("n_versions"), F.lit(0)).alias("_distinct"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("n_versions") > 1).alias("n_corrected_orders"))
    return t.select(F.col("n_rows").cast("long"), (F.col("n_rows") - F.col("_distinct")).cast("long").alias("n_exact_repeats"),
                    "n_orders", "n_corrected_orders",
                    (F.col("_distinct") - F.col("n_orders")).cast("long").alias("n_superseded_rows"))


def corrections_audit(fact: DataFrame) -> DataFrame:
    """First and final version of every order that was corrected after landing."""
    return landed_orders(fact).where("n_versions > 1").select(
        "order_id", "first_ingested_at", F.col("ingested_at").alias("last_ingested_at"), F.col("n_versions").cast("long").alias("n_versions"),
        "first_rating", F.col("rating").alias("last_rating"), "first_rating_count", F.col("rating_count").alias("last_rating_count"))


def late_arrival_report(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders by whole days from the start of the order day (UTC) to their first arrival."""
    dated = landed_orders(fact).where(F.col("date_id").isNotNull()).join(
        date_lookup(dim_date).select("date_id", "order_date"), "date_id")
    day_start = F.unix_date("order_date").cast("long") * F.lit(MICROS_PER_DAY)
    lag = F.floor((F.unix_micros("first_ingested_at") - day_start) / F.lit(MICROS_PER_DAY)).cast("int")
    return dated.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("n_versions") > 1).alias("n_corrected"),
        F.sum("n_rows").cast("long").alias("n_rows"))


def correction_rate_by_day(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per order day: orders, orders that landed in more than one version, and their share.

    An order's day is that of its current version; exact repeats of a row are
    not corrections. Watches the quality of the landing feed over time.
    """
    dated = landed_orders(fact).where(F.col("date_id").isNotNull()).join(
        date_lookup(dim_date).select("date_id", "order_date"), "date_id")
    g = dated.groupBy("order_date").agg(F.count(F.lit(1)).alias("n_orders"),
                                        F.count_if(F.col("n_versions") > 1).alias("n_corrected"))
    return g.select("order_date", "n_orders", "n_corrected",
                    round_ratio(F.col("n_corrected") * 100, "n_orders", 2, num_scale=0).alias("pct_corrected"))
