"""Figures kept up to date from the order stream.

For each order that a micro-batch touches, the stream tells which version
counted before the batch and which counts now, so a figure changes by the
difference: the replaced version is subtracted and the new one added.

The headline figures keep every order's versions as keyed state in the
checkpoint. The daily figures store the versions as a table that is bucketed by
order id: a batch is dealt into the same buckets and finds its orders' earlier
versions by one scan of two to four columns, which costs far less than reading
and writing keyed state order by order, and shuffles nothing that came before.

Every batch writes to a folder of its own, named by its number. A batch that is
replayed after a failure starts from the same state and the same earlier
totals, and overwrites what it wrote.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.functions.rounding import round_money, round_ratio
from thali.operators.dates import date_lookup
from thali.schema import MONEY
from thali.streaming.history import MICROS_PER_DAY, read_stream, run_to_end, stored_table

CLOSE_AFTER_DAYS = 3
# State lies on the executors' disks, not on the heap. A batch adds its own changes to the checkpoint
# instead of whole files of state, and only what a restart after the last batches needs is kept.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.minBatchesToRetain": "2",
}
# The stored versions of orders lie in as many buckets; a table that was begun keeps its number.
BUCKETS = 64
PRICE_TOTALS = "price decimal(18,2), n_orders long, rating_sum decimal(28,1), n_rating long"
DAY_TOTALS = "date_id long, n_orders long, revenue decimal(28,2)"
DAY_COUNTS = "order_date date, restaurant_id long, n_orders long"
LATE_ORDERS = "order_id long, first_arrival timestamp, order_date date, restaurant_id long, change int"


def order_versions(orders: DataFrame, *values: str) -> DataFrame:
    """``order_id, versions``: the versions of an order so far, with their ``values`` and the batch that brought them.

    A batch is marked by its start time, which the checkpoint records, so a
    replayed batch bears the same mark.
    """
    version = F.struct("ingested_at", "batch_time", *values)
    return (orders.withColumn("batch_time", F.current_timestamp())
            .groupBy("order_id").agg(F.collect_set(version).alias("versions")))


def version_changes(touched: DataFrame, choose: Callable[[Column], Column]) -> DataFrame:
    """What the newest batch changes: versions that now count (``change`` 1) and those they replace (-1).

    ``choose`` picks the version of an order that counts: ``array_max`` its latest
    arrival, ``array_min`` its first. Orders whose choice stays make no rows.
    """
    marked = touched.withColumn("newest", F.array_max(F.transform("versions", lambda v: v["batch_time"])))
    chosen = marked.select(
        "order_id", choose(F.col("versions")).alias("now"),
        choose(F.filter("versions", lambda v: v["batch_time"] < F.col("newest"))).alias("before"))
    return signed_versions(chosen.where(~F.col("now.ingested_at").eqNullSafe(F.col("before.ingested_at"))))


def signed_versions(moved: DataFrame) -> DataFrame:
    """A row that adds the version ``now`` of each order, and one that takes away the version ``before``, if any."""
    signed = F.array(F.struct(F.lit(1).alias("change"), F.col("now").alias("version")),
                     F.struct(F.lit(-1).alias("change"), F.col("before").alias("version")))
    return moved.select("order_id", F.inline(signed)).where("version is not null").select("order_id", "change", "version.*")


def stored_changes(batch: DataFrame, earlier: DataFrame, values: Sequence[str], latest: bool) -> DataFrame:
    """What ``batch`` changes against the ``earlier`` versions: rows as those of :func:`version_changes`.

    An order's ``latest`` version counts, or else its first. Only the batch's
    orders are held in hash tables; the earlier versions stream past them.
    """
    end, pick = (F.max, F.max_by) if latest else (F.min, F.min_by)

    def chosen(versions: DataFrame, name: str) -> DataFrame:
        figures = [end("ingested_at").alias("ingested_at"), *(pick(v, "ingested_at").alias(v) for v in values)]
        return versions.groupBy("order_id").agg(*figures).select("order_id", F.struct("ingested_at", *values).alias(name))

    known = earlier.join(batch.select("order_id").hint("shuffle_hash"), "order_id", "left_semi")
    found = chosen(batch, "now").join(chosen(known, "before").hint("shuffle_hash"), "order_id", "left")
    later, sooner = ("now", "before") if latest else ("before", "now")
    return signed_versions(found.where(F.col("before").isNull() | (F.col(f"{later}.ingested_at") > F.col(f"{sooner}.ingested_at"))))


def carry_totals(spark: SparkSession, changes: DataFrame, key: str, schema: str, path: str, batch_id: int) -> DataFrame:
    """Add a batch's ``changes`` to the totals that the batch before it wrote, and write them as this batch's."""
    before = (spark.read.schema(schema).parquet(os.path.join(path, f"batch={batch_id - 1}")) if batch_id
              else spark.createDataFrame([], schema))
    kinds = {f.name: f.dataType for f in before.schema}
    totals = (before.unionByName(changes).groupBy(key)
              .agg(*[F.sum(c).cast(kind).alias(c) for c, kind in kinds.items() if c != key])
              .where("n_orders > 0"))
    own = os.path.join(path, f"batch={batch_id}")
    totals.write.mode("overwrite").parquet(own)
    return spark.read.schema(schema).parquet(own)


def kpis_from_prices(totals: DataFrame) -> DataFrame:
    """The headline figures from orders counted per price (no price: NULL)."""
    orders, revenue = F.sum("n_orders"), F.sum(F.col("price") * F.col("n_orders")).cast(MONEY)
    return totals.agg(
        F.coalesce(orders, F.lit(0)).alias("total_orders"),
        round_money(revenue, 0).alias("total_revenue"),
        round_ratio(revenue, F.sum(F.when(F.col("price").isNotNull(), F.col("n_orders"))), 2).alias("average_order_value"),
        round_ratio(F.sum("rating_sum"), F.sum("n_rating"), 2, num_scale=1).alias("average_rating"),
        F.min("price").cast("double").alias("min_order_price"),
        F.max("price").cast("double").alias("max_order_price"))


def sales_by_day(totals: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders and exact revenue per order day from totals per ``date_id``."""
    return (totals.join(date_lookup(dim_date).select("date_id", "order_date"), "date_id")
            .groupBy("order_date").agg(F.sum("n_orders").alias("total_orders"),
                                       F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue")))


def _run(spark: SparkSession, source: str, checkpoint: str, values: Sequence[str], handle, max_files_per_trigger: int | None) -> None:
    """Feed ``handle`` the touched orders of every micro-batch, with the ``values`` of their versions, until all that landed is read."""
    versions = order_versions(read_stream(spark, source, max_files_per_trigger), *values)
    earlier = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (versions.writeStream.outputMode("update").foreachBatch(handle)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    run_to_end(query)


def _run_stored(spark: SparkSession, source: str, checkpoint: str, versions_path: str, values: Sequence[str], latest: bool,
                handle: Callable[[DataFrame, int], None], max_files_per_trigger: int | None) -> None:
    """Feed ``handle`` the changes of every micro-batch, and store its versions in ``versions_path`` for those to come.

    A replayed batch looks only at versions of the batches before it. It may store
    its own a second time, which changes no order's first or latest version.
    The checkpoint and ``versions_path`` belong together: begin both anew, or neither.
    """
    rows = read_stream(spark, source, max_files_per_trigger).select("order_id", "ingested_at", *values)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    quoted = versions_path.replace("\\", "\\\\").replace("'", "\\'")
    table = f"order_versions_{uuid.uuid4().hex}"  # names the stored files for this run only
    spark.sql(f"CREATE TABLE {table} ({kinds}, batch_id bigint) USING parquet "
              f"CLUSTERED BY (order_id) INTO {BUCKETS} BUCKETS LOCATION '{quoted}'")

    def work(batch: DataFrame, batch_id: int) -> None:
        dealt = batch.repartition(BUCKETS, "order_id").persist()
        earlier = batch.sparkSession.table(table).where(F.col("batch_id") < batch_id)
        handle(stored_changes(dealt, earlier, values, latest), batch_id)
        dealt.withColumn("batch_id", F.lit(batch_id).cast("long")).write.insertInto(table)
        dealt.unpersist()

    try:
        run_to_end(rows.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.sql(f"DROP TABLE {table}")  # the files stay


def stream_kpi_totals(spark: SparkSession, source: str, totals_path: str, kpi_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Headline KPIs over current orders, rewritten after every micro-batch.

    Orders are counted per price, so that the cheapest and dearest order stay
    right when a correction takes one away; the counts follow the number of
    different prices, not of orders.
    """
    def handle(touched: DataFrame, batch_id: int) -> None:
        changes = version_changes(touched, F.array_max).groupBy("price").agg(
            F.sum("change").alias("n_orders"),
            F.coalesce(F.sum(F.col("rating") * F.col("change")), F.lit(0)).alias("rating_sum"),
            F.coalesce(F.sum(F.when(F.col("rating").isNotNull(), F.col("change"))), F.lit(0)).alias("n_rating"))
        totals = carry_totals(spark, changes, "price", PRICE_TOTALS, totals_path, batch_id)
        kpis_from_prices(totals).write.mode("overwrite").parquet(kpi_path)

    _run(spark, source, checkpoint, ["price", "rating"], handle, max_files_per_trigger)
    written = stored_table(spark, kpi_path)
    return kpis_from_prices(spark.createDataFrame([], PRICE_TOTALS)) if written is None else written


def stream_daily_sales(spark: SparkSession, source: str, dim_date: DataFrame, totals_path: str,
                       daily_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily orders and revenue over current orders, rewritten after every micro-batch."""
    def handle(changed: DataFrame, batch_id: int) -> None:
        changes = changed.where("date_id is not null").groupBy("date_id").agg(
            F.sum("change").alias("n_orders"), F.sum(F.col("price") * F.col("change")).alias("revenue"))
        totals = carry_totals(spark, changes, "date_id", DAY_TOTALS, totals_path, batch_id)
        sales_by_day(totals, dim_date).write.mode("overwrite").parquet(daily_path)

    _run_stored(spark, source, checkpoint, f"{totals_path}-versions", ["date_id", "price"], True, handle, max_files_per_trigger)
    written = stored_table(spark, daily_path)
    return sales_by_day(spark.createDataFrame([], DAY_TOTALS), dim_date) if written is None else written


def _deadline_micros(order_date: str = "order_date"):
    """Midnight UTC starting the fourth day after the order day, in microseconds."""
    return (F.unix_date(order_date).cast("long") + CLOSE_AFTER_DAYS + 1) * F.lit(MICROS_PER_DAY)


def placed_orders(changes: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Changed first arrivals with their order day and whether they came ``on_time``.

    Orders without a known day or a restaurant are left out.
    """
    return (changes.where("restaurant_id is not null")
            .join(date_lookup(dim_date).select("date_id", "order_date"), "date_id")
            .select("order_id", F.col("ingested_at").alias("first_arrival"), "order_date", "restaurant_id", "change",
                    (F.unix_micros("ingested_at") < _deadline_micros()).alias("on_time")))


def late_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Orders whose first arrival came after their day had closed, so they aren't counted."""
    written = spark.read.schema(LATE_ORDERS).parquet(os.path.join(state_dir, "late"))
    keys = ["order_id", "first_arrival", "order_date", "restaurant_id"]
    return written.groupBy(*keys).agg(F.sum("change").alias("change")).where("change > 0").select(*keys)


def stream_restaurant_orders(spark: SparkSession, source: str, dim_date: DataFrame, state_dir: str,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders per restaurant and order day, each day closing three days after it ends.

    Only an order's first arrival counts: it counts on its order day when it
    comes before midnight UTC starting the fourth day after that day. Files may
    land in any order: an earlier arrival that lands later takes the place of
    the one counted or found late before. Each batch appends its changes of the
    counts to ``<state_dir>/counts`` and its late orders to ``<state_dir>/late``.
    """
    counts_path, late_path = os.path.join(state_dir, "counts"), os.path.join(state_dir, "late")

    def handle(changed: DataFrame, batch_id: int) -> None:
        placed = placed_orders(changed, dim_date).persist()
        (placed.where("on_time").groupBy("order_date", "restaurant_id").agg(F.sum("change").alias("n_orders"))
         .write.mode("overwrite").parquet(os.path.join(counts_path, f"batch={batch_id}")))
        placed.where("not on_time").drop("on_time").write.mode("overwrite").parquet(os.path.join(late_path, f"batch={batch_id}"))
        placed.unpersist()

    _run_stored(spark, source, checkpoint, os.path.join(state_dir, "versions"), ["date_id", "restaurant_id"], False, handle, max_files_per_trigger)
    written = stored_table(spark, counts_path)
    if written is None:
        return spark.createDataFrame([], DAY_COUNTS)
    return (written.groupBy("order_date", "restaurant_id").agg(F.sum("n_orders").alias("n_orders"))
            .where("n_orders > 0"))
