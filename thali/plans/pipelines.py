"""End-to-end pipelines that write tables: cleaning, CSV exchange, report batches and upserts.

Each takes its input and output folders as arguments and replaces earlier
output in place. Report batches reduce the landed orders to current orders
once, write that table, and run every report over the written copy, so the
order-id shuffle happens once per batch rather than once per report.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali import schema as S
from thali.operators.current import current_orders
from thali.operators.dates import enrich_dates
from thali.operators.profiling import table_quality
from thali.operators.sales import measures_by
from thali.plans.markets import sales_mart
from thali.operators.quality import quarantine_reason, split_valid
from thali.plans import eda as E
from thali.plans import sql_reports as R
from thali.sources import csv as C
from thali.sources.star import Star, load_star


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def _row_counts(spark: SparkSession, paths: Mapping[str, str], label: str, reader=None) -> DataFrame:
    """One row per written table: its name and the number of rows read back from disk."""
    read = reader or (lambda name, p: spark.read.parquet(p))
    return reduce(lambda a, b: a.unionByName(b), [
        read(name, p).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias(label), "n_rows")
        for name, p in paths.items()])


def clean_star_tables(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Profile the five raw tables, enrich the date dimension and write the cleaned star.

    Returns one quality row per table measured on the raw tables. No rows are
    removed; text is written unchanged. The date dimension is parsed strictly
    and gains the calendar columns, so an unparsable date stops the job.
    """
    raw = load_star(spark, raw_dir).tables()
    report = table_quality(raw)
    report_path = os.path.join(out_dir, "_quality")
    _write(report, report_path)
    for name, df in raw.items():
        _write(enrich_dates(df) if name == "dim_date" else df, os.path.join(out_dir, name))
    return spark.read.parquet(report_path)


def star_csv_export(spark: SparkSession, star_dir: str, out_dir: str) -> DataFrame:
    """Write the five star tables as headed CSV folders; return rows written, counted on read-back."""
    tables = load_star(spark, star_dir).tables()
    C.export_star(tables, out_dir)
    paths = {name: os.path.join(out_dir, name) for name in tables}
    return _row_counts(spark, paths, "table",
                       reader=lambda name, p: C.read_csv(spark, p, S.STAR_TABLES[name]))


def star_csv_import(spark: SparkSession, csv_dir: str) -> Star:
    """The five star tables read back from headed CSV folders with declared schemas."""
    return Star(**C.import_star(spark, csv_dir))


SQL_REPORTS: dict[str, Callable[[DataFrame, Star], DataFrame]] = {
    "q01_kpi_summary": lambda o, s: R.kpi_summary(o),
    "q02_price_bands": lambda o, s: R.price_bands(o),
    "q03_rating_bands": lambda o, s: R.rating_bands(o),
    "q04_top_restaurants": lambda o, s: R.top_restaurants(o, s.dim_restaurants),
    "q05_high_rating_low_volume": lambda o, s: R.high_rating_low_volume(o, s.dim_restaurants),
    "q06_restaurant_quadrants": lambda o, s: R.restaurant_quadrants(o, s.dim_restaurants),
    "q07_monthly_growth": lambda o, s: R.monthly_growth(o, s.dim_date),
    "q08_day_of_week": lambda o, s: R.day_of_week(o, s.dim_date),
    "q09_weekend_comparison": lambda o, s: R.weekend_comparison(o, s.dim_date),
    "q10_state_ranking": lambda o, s: R.state_ranking(o, s.dim_locations),
    "q11_top_cities": lambda o, s: R.top_cities(o, s.dim_locations),
    "q12_city_leaders": lambda o, s: R.city_leaders(o, s.dim_locations, s.dim_restaurants),
}

EDA_REPORTS: dict[str, Callable[[DataFrame, Star], DataFrame]] = {
    "order_value_distribution": lambda o, s: E.order_value_distribution(o),
    "iqr_outlier_summary": lambda o, s: E.iqr_outlier_summary(o),
    "threshold_share": lambda o, s: E.threshold_share(o),
    "restaurant_sales_top": lambda o, s: E.restaurant_sales_top(o, s.dim_restaurants),
    "dish_sales_top": lambda o, s: E.dish_sales_top(o, s.dim_dish),
    "category_sales_top": lambda o, s: E.category_sales_top(o, s.dim_dish),
    "monthly_sales": lambda o, s: E.monthly_sales(o, s.dim_date),
    "weekend_sales": lambda o, s: E.weekend_sales(o, s.dim_date),
    "weekday_order_share": lambda o, s: E.weekday_order_share(o, s.dim_date),
    "city_sales_top_revenue": lambda o, s: E.city_sales_top_revenue(o, s.dim_locations),
    "city_sales_top_aov": lambda o, s: E.city_sales_top_aov(o, s.dim_locations),
    "price_by_rating_band": lambda o, s: E.price_by_rating_band(o),
    "price_rating_correlation": lambda o, s: E.price_rating_correlation(o),
}

_PRICE, _DISH, _DATE, _PLACE, _RESTAURANT = ("price",), ("food_id",), ("date_id",), ("location_id",), ("restaurant_id",)
# Reports that only need measures by these columns; those with equal columns share one pass over the orders.
SUMMED_BY: dict[str, tuple[str, ...]] = {
    "order_value_distribution": _PRICE, "iqr_outlier_summary": _PRICE,
    "dish_sales_top": _DISH, "category_sales_top": _DISH,
    "monthly_sales": _DATE, "weekend_sales": _DATE, "weekday_order_share": _DATE,
    "city_sales_top_revenue": _PLACE, "city_sales_top_aov": _PLACE,
    "q04_top_restaurants": _RESTAURANT, "q05_high_rating_low_volume": _RESTAURANT, "q06_restaurant_quadrants": _RESTAURANT,
    "q07_monthly_growth": _DATE, "q08_day_of_week": _DATE, "q09_weekend_comparison": _DATE,
    "q10_state_ranking": _PLACE, "q11_top_cities": _PLACE,
}


def run_report_batch(spark: SparkSession, star_dir: str, out_dir: str,
                     reports: Mapping[str, Callable[[DataFrame, Star], DataFrame]]) -> DataFrame:
    """Reduce to current orders once, then write every report to ``<out_dir>/<name>``.

    Measures that several reports need are written once and read by each of them.
    Returns one row per report with the rows written, counted on the written tables.
    """
    star = load_star(spark, star_dir)
    current_path = os.path.join(out_dir, "_current_orders")
    _write(current_orders(star.fact_orders), current_path)
    orders = spark.read.schema(S.FACT_ORDERS).parquet(current_path)
    sources, paths = {None: orders}, {}
    for name, build in reports.items():
        keys = SUMMED_BY.get(name)
        if keys not in sources:
            sums = measures_by(orders, keys)
            if keys == _PRICE:  # only counted, never summed
                sums = sums.select(*keys, "n_orders")
            sums_path = os.path.join(out_dir, "_orders_by_" + "_".join(keys))
            _write(sums, sums_path)
            sources[keys] = spark.read.schema(sums.schema).parquet(sums_path)
        paths[name] = os.path.join(out_dir, name)
        _write(build(sources[keys], star), paths[name])
    return _row_counts(spark, paths, "report")


def sql_reports_batch(spark: SparkSession, star_dir: str, out_dir: str) -> DataFrame:
    """The twelve business reports in one job, each written to its own table."""
    return run_report_batch(spark, star_dir, out_dir, SQL_REPORTS)


def eda_reports_batch(spark: SparkSession, star_dir: str, out_dir: str) -> DataFrame:
    """The exploratory analyses behind every chart in one job, each written to its own table."""
    return run_report_batch(spark, star_dir, out_dir, EDA_REPORTS)


def validate_orders(spark: SparkSession, star_dir: str, out_dir: str) -> DataFrame:
    """Write valid current orders to ``fact_orders_clean`` and failures to ``quarantine``.

    Returns the quarantine table: order_id, ingested_at and the first failed check.
    """
    star = load_star(spark, star_dir)
    current_path = os.path.join(out_dir, "_current_orders")
    _write(current_orders(star.fact_orders), current_path)
    orders = spark.read.schema(S.FACT_ORDERS).parquet(current_path)
    checked = quarantine_reason(orders, star)
    checked_path = os.path.join(out_dir, "_checked_orders")
    _write(checked, checked_path)
    valid, bad = split_valid(spark.read.schema(checked.schema).parquet(checked_path))
    _write(valid, os.path.join(out_dir, "fact_orders_clean"))
    _write(bad, os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


def write_sales_mart(spark: SparkSession, star_dir: str, mart_path: str) -> DataFrame:
    """Write the daily sales mart to ``mart_path``, replacing what an earlier run wrote there, and return it.

    Rows lie in date order, so a dashboard that filters by date reads few of them.
    """
    star = load_star(spark, star_dir)
    mart = sales_mart(current_orders(star.fact_orders), star.dim_locations, star.dim_dish, star.dim_date)
    _write(mart.sort("order_date"), mart_path)
    return spark.read.schema(mart.schema).parquet(mart_path)
