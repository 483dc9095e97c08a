"""City forecasts on small built tables with a known weekly pattern."""

from __future__ import annotations

import datetime as dt

from thali import schema as S
from thali.plans.markets import city_demand_forecast


def forecast(spark, daily):
    """Forecasts for one city with ``daily`` orders on each day from 2025-01-01."""
    first = dt.date(2025, 1, 1)
    dates = spark.createDataFrame([(d, str(first + dt.timedelta(days=d))) for d in range(len(daily))], S.DIM_DATE)
    days = [d for d, n in enumerate(daily) for _ in range(n)]
    orders = spark.createDataFrame([(i, d, 1, 1, 1, None, None, None, dt.datetime(2025, 1, 1)) for i, d in enumerate(days)], S.FACT_ORDERS)
    places = spark.createDataFrame([(1, "s", "Made-up City", "l")], S.DIM_LOCATIONS)
    return {(r.order_date - first).days: r for r in city_demand_forecast(orders, places, dates).collect()}


def test_a_weekly_pattern_is_forecast_without_the_days_tested(spark):
    week = [1, 2, 3, 4, 5, 0, 7]
    # The last four weeks double: their own forecasts can't know it, those of the future do.
    got = forecast(spark, week * 4 + [2 * n for n in week] * 4)
    assert sorted(got) == list(range(28, 70))
    for day, row in got.items():
        assert row.is_future == (day >= 56)
        assert row.forecast_orders == week[day % 7] * (2 if row.is_future else 1)
        assert row.actual_orders == (None if row.is_future else 2 * week[day % 7])


def test_a_short_span_has_future_days_only(spark):
    got = forecast(spark, [2, 4, 6])
    assert sorted(got) == list(range(3, 17))
    assert [got[d].forecast_orders for d in (3, 6, 7, 8, 9)] == [4.0, 4.0, 2.0, 4.0, 6.0]
