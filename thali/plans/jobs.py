"""Job entry points: each reads the order star from a folder and returns its report.

Every function here takes ``(spark, star_dir)``, where ``star_dir`` holds the
five star tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali.operators import history as H
from thali.operators import profiling as P
from thali.operators import quality as Q
from thali.operators.current import current_orders
from thali.operators.dates import enrich_dates
from thali.operators.labels import canonical_names, name_clusters
from thali.operators.near_names import near_restaurant_names
from thali.plans import analyses as A
from thali.plans import customer_habits as B
from thali.plans import customers as C
from thali.plans import eda as E
from thali.plans import markets as M
from thali.plans import order_reports as O
from thali.plans import price_moves as V
from thali.plans import sql_reports as R
from thali.sources.star import Star, load_star, read_table


def _star(spark: SparkSession, star_dir: str) -> tuple[Star, DataFrame]:
    star = load_star(spark, star_dir)
    return star, current_orders(star.fact_orders)


def kpi_summary(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.kpi_summary(orders)


def price_bands(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.price_bands(orders)


def rating_bands(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.rating_bands(orders)


def top_restaurants(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.top_restaurants(orders, star.dim_restaurants)


def high_rating_low_volume(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.high_rating_low_volume(orders, star.dim_restaurants)


def restaurant_quadrants(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.restaurant_quadrants(orders, star.dim_restaurants)


def monthly_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.monthly_growth(orders, star.dim_date)


def day_of_week(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.day_of_week(orders, star.dim_date)


def weekend_comparison(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.weekend_comparison(orders, star.dim_date)


def state_ranking(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.state_ranking(orders, star.dim_locations)


def top_cities(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.top_cities(orders, star.dim_locations)


def city_leaders(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return R.city_leaders(orders, star.dim_locations, star.dim_restaurants)


# Exploratory analyses ------------------------------------------------------


def restaurant_sales_top(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.restaurant_sales_top(orders, star.dim_restaurants)


def restaurant_aov_ranking(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.restaurant_aov_ranking(orders, star.dim_restaurants)


def category_aov_ranking(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.category_aov_ranking(orders, star.dim_dish)


def dish_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.dish_sales(orders, star.dim_dish)


def dish_sales_top(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.dish_sales_top(orders, star.dim_dish)


def category_sales_top(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.category_sales_top(orders, star.dim_dish)


def monthly_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.monthly_sales(orders, star.dim_date)


def weekend_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.weekend_sales(orders, star.dim_date)


def weekday_order_share(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.weekday_order_share(orders, star.dim_date)


def city_sales_top_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.city_sales_top_revenue(orders, star.dim_locations)


def city_sales_top_aov(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.city_sales_top_aov(orders, star.dim_locations)


def order_value_distribution(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.order_value_distribution(orders)


def iqr_outlier_rows(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.iqr_outlier_rows(orders)


def iqr_outlier_summary(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.iqr_outlier_summary(orders)


def threshold_share(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.threshold_share(orders)


def price_by_rating_band(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.price_by_rating_band(orders)


def price_rating_correlation(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.price_rating_correlation(orders)


def city_locality_counts(spark: SparkSession, star_dir: str) -> DataFrame:
    return E.city_locality_counts(load_star(spark, star_dir).dim_locations)


def drop_low_price_orders(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.drop_low_price_orders(orders)


def price_quantiles(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return E.price_quantiles(orders)


# Further analyses ----------------------------------------------------------

def restaurant_scorecard(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.restaurant_scorecard(orders, star.dim_restaurants)


def city_monthly_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.city_monthly_growth(orders, star.dim_locations, star.dim_date)


def category_monthly_trend(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.category_monthly_trend(orders, star.dim_dish, star.dim_date)


def state_city_rollup(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.state_city_rollup(orders, star.dim_locations)


def restaurant_rank_in_city(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.restaurant_rank_in_city(orders, star.dim_locations, star.dim_restaurants)


def category_price_outliers(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.category_price_outliers(orders, star.dim_dish)


def restaurant_monthly_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.restaurant_monthly_growth(orders, star.dim_restaurants, star.dim_date)


def top_dishes_per_category(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.top_dishes_per_category(orders, star.dim_dish)


def city_weekend_comparison(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.city_weekend_comparison(orders, star.dim_locations, star.dim_date)


def price_band_by_city(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.price_band_by_city(orders, star.dim_locations)


def rating_band_by_month(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.rating_band_by_month(orders, star.dim_date)


def restaurant_high_value_orders(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.restaurant_high_value_orders(orders, star.dim_restaurants)


def dish_price_dispersion(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.dish_price_dispersion(orders, star.dim_dish)


def category_city_mix(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.category_city_mix(orders, star.dim_dish, star.dim_locations)


def low_price_orders_by_restaurant(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.low_price_orders_by_restaurant(orders, star.dim_restaurants)


def weekday_monthly_matrix(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.weekday_monthly_matrix(orders, star.dim_date)


# Landed rows, profiles and data quality ------------------------------------

def profile_shape(spark: SparkSession, star_dir: str) -> DataFrame:
    return P.profile_shape(load_star(spark, star_dir).tables())


def profile_columns(spark: SparkSession, star_dir: str) -> DataFrame:
    return P.profile_columns(load_star(spark, star_dir).tables())


def profile_nulls(spark: SparkSession, star_dir: str) -> DataFrame:
    return P.profile_nulls(load_star(spark, star_dir).tables())


def profile_duplicates(spark: SparkSession, star_dir: str) -> DataFrame:
    return P.profile_duplicates(load_star(spark, star_dir).tables())


def profile_describe(spark: SparkSession, star_dir: str) -> DataFrame:
    return P.profile_describe(load_star(spark, star_dir).tables())


def order_id_value_counts(spark: SparkSession, star_dir: str) -> DataFrame:
    return H.order_id_value_counts(load_star(spark, star_dir).fact_orders)


def row_value_counts(spark: SparkSession, star_dir: str) -> DataFrame:
    return H.row_value_counts(load_star(spark, star_dir).fact_orders)


def head_rows(spark: SparkSession, star_dir: str) -> DataFrame:
    return H.head_rows(load_star(spark, star_dir).fact_orders)


def order_dedup_report(spark: SparkSession, star_dir: str) -> DataFrame:
    return H.order_dedup_report(load_star(spark, star_dir).fact_orders)


def corrections_audit(spark: SparkSession, star_dir: str) -> DataFrame:
    return H.corrections_audit(load_star(spark, star_dir).fact_orders)


def late_arrival_report(spark: SparkSession, star_dir: str) -> DataFrame:
    star = load_star(spark, star_dir)
    return H.late_arrival_report(star.fact_orders, star.dim_date)


def orphan_key_report(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return Q.orphan_key_report(orders, star)


def validation_quarantine(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return Q.split_valid(Q.quarantine_reason(orders, star))[1]


def current_orders_table(spark: SparkSession, star_dir: str) -> DataFrame:
    return current_orders(load_star(spark, star_dir).fact_orders)


def restaurant_canonical_names(spark: SparkSession, star_dir: str) -> DataFrame:
    return canonical_names(load_star(spark, star_dir).dim_restaurants)


def restaurant_name_clusters(spark: SparkSession, star_dir: str) -> DataFrame:
    return name_clusters(load_star(spark, star_dir).dim_restaurants)


def date_dimension_enrich(spark: SparkSession, star_dir: str) -> DataFrame:
    return enrich_dates(load_star(spark, star_dir).dim_date)


def star_denormalize(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return O.star_denormalize(orders, star.dim_date, star.dim_locations, star.dim_restaurants, star.dim_dish)


# Approximations and fits ---------------------------------------------------

def approx_price_quantiles(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return O.approx_price_quantiles(orders)


def approx_distinct_dishes_per_city(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return O.approx_distinct_dishes_per_city(orders, star.dim_locations)


def approx_top_restaurants(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return O.approx_top_restaurants(orders)


def approx_median_price_per_city(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return O.approx_median_price_per_city(orders, star.dim_locations)


def price_rating_regression(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return O.price_rating_regression(orders)


def monthly_revenue_trend_fit(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return O.monthly_revenue_trend_fit(orders, star.dim_date)


def restaurant_kmeans_segments(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return O.restaurant_kmeans_segments(orders, star.dim_restaurants)


def city_rating_distribution(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.city_rating_distribution(orders, star.dim_locations)


def category_price_bands(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.category_price_bands(orders, star.dim_dish)


def restaurant_retention_by_month(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.restaurant_retention_by_month(orders, star.dim_date)


def correction_rate_by_day(spark: SparkSession, star_dir: str) -> DataFrame:
    star = load_star(spark, star_dir)
    return H.correction_rate_by_day(star.fact_orders, star.dim_date)


def restaurant_weekday_profile(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.restaurant_weekday_profile(orders, star.dim_restaurants, star.dim_date)


def dish_rating_trend(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return A.dish_rating_trend(orders, star.dim_dish, star.dim_date)


def customer_cohort_retention(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return C.customer_cohort_retention(orders, read_table(spark, star_dir, "order_customers"), star.dim_date)


def category_repeat_customers(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return C.category_repeat_customers(orders, read_table(spark, star_dir, "order_customers"), star.dim_date, star.dim_dish)


def category_rating_trend(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return M.category_rating_trend(orders, star.dim_dish, star.dim_date)


def monthly_close_restatement(spark: SparkSession, star_dir: str) -> DataFrame:
    star = load_star(spark, star_dir)
    return M.monthly_close_restatement(star.fact_orders, star.dim_date)


def monthly_revenue_drivers(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return M.monthly_revenue_drivers(orders, star.dim_locations, star.dim_dish, star.dim_date)


def sales_mart(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return M.sales_mart(orders, star.dim_locations, star.dim_dish, star.dim_date)


def restaurant_weekday_vs_city(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return M.restaurant_weekday_vs_city(orders, star.dim_restaurants, star.dim_locations, star.dim_date,
                                        read_table(spark, star_dir, "restaurant_outlets"))


def city_demand_forecast(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return M.city_demand_forecast(orders, star.dim_locations, star.dim_date)


def _customer_star(spark: SparkSession, star_dir: str) -> tuple[Star, DataFrame, DataFrame]:
    return *_star(spark, star_dir), read_table(spark, star_dir, "order_customers")


def category_affinity(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders, buyers = _customer_star(spark, star_dir)
    return B.category_affinity(orders, buyers, star.dim_dish)


def customer_return_curve(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders, buyers = _customer_star(spark, star_dir)
    return B.customer_return_curve(orders, buyers, star.dim_date)


def customer_value_segments(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders, buyers = _customer_star(spark, star_dir)
    return B.customer_value_segments(orders, buyers, star.dim_date)


def returning_customers_rolling(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders, buyers = _customer_star(spark, star_dir)
    return B.returning_customers_rolling(orders, buyers, star.dim_locations, star.dim_date)


def customer_order_streaks(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders, buyers = _customer_star(spark, star_dir)
    return B.customer_order_streaks(orders, buyers, star.dim_date)


def category_next_order(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders, buyers = _customer_star(spark, star_dir)
    return B.category_next_order(orders, buyers, star.dim_dish, star.dim_date)


def dish_price_before_order(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return V.dish_price_before_order(orders, star.dim_date)


def dish_price_change_points(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return V.dish_price_change_points(orders, star.dim_date)


def menu_price_inflation(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return V.menu_price_inflation(orders, star.dim_dish, star.dim_date)


def daily_sales_anomalies(spark: SparkSession, star_dir: str) -> DataFrame:
    star, orders = _star(spark, star_dir)
    return V.daily_sales_anomalies(orders, star.dim_locations, star.dim_date)


def restaurant_name_near_matches(spark: SparkSession, star_dir: str) -> DataFrame:
    return near_restaurant_names(load_star(spark, star_dir).dim_restaurants)
