"""Figures kept from a stream whose files land in any order, with corrections, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from thali import schema as S
from thali.operators.current import current_orders
from thali.plans.sql_reports import kpi_summary
from thali.streaming import figures

DAY = dt.datetime(2025, 1, 1)


def order(number, day, price, rating="4.0", date_id=1):
    """A made-up order row that arrived ``day`` days after the first of January."""
    return (number, date_id, 1, 1, 1, price and Decimal(price), rating and Decimal(rating), 1, DAY + dt.timedelta(days=day))


BATCHES = [
    [order(1, 5, "900.00"), order(2, 1, "10.00"), order(3, 1, None, None)],
    # The dearest order was corrected, an older version of it lands late, and one row is repeated.
    [order(1, 9, "20.00", None, 2), order(1, 2, "5000.00"), order(2, 1, "10.00")],
    [order(2, 70, None, "1.0", None), order(4, 3, "15.50", "2.5", 2)],
]


@pytest.fixture()
def landing(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landing")

    def land(rows):
        spark.createDataFrame(rows, S.FACT_ORDERS).coalesce(1).write.mode("append").parquet(source)
        return source
    return land


def test_totals_follow_corrections_after_every_batch(spark, scratch_dir, landing):
    dates = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02")], S.DIM_DATE)
    at = {name: os.path.join(scratch_dir, name) for name in ("prices", "kpi", "kpi-cp", "days", "daily", "daily-cp")}
    seen = []
    for rows in BATCHES:
        source, seen = landing(rows), seen + rows
        current = current_orders(spark.createDataFrame(seen, S.FACT_ORDERS))
        kpi = figures.stream_kpi_totals(spark, source, at["prices"], at["kpi"], at["kpi-cp"])
        assert kpi.collect() == kpi_summary(current).collect()
        daily = figures.stream_daily_sales(spark, source, dates, at["days"], at["daily"], at["daily-cp"])
        want = (current.join(dates, "date_id").groupBy(F.to_date("order_date"))
                .agg(F.count("*"), F.coalesce(F.sum("price"), F.lit(0)).cast(S.MONEY)))
        assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, want.collect()))


def test_late_orders_are_listed_until_an_earlier_arrival_lands(spark, scratch_dir, landing):
    dates = spark.createDataFrame([(1, "2025-01-01")], S.DIM_DATE)
    state, checkpoint = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "cp")

    def run(*rows):
        counted = figures.stream_restaurant_orders(spark, landing(rows), dates, state, checkpoint)
        return [r.n_orders for r in counted.collect()], sorted(r.order_id for r in figures.late_orders(spark, state).collect())

    assert run(order(1, 4, "5.00"), order(2, 9, "5.00")) == ([], [1, 2])
    assert run(order(1, 3, "5.00"), order(3, 2, "5.00")) == ([2], [2])
    assert run(order(3, 60, "5.00"), order(2, 9, "5.00")) == ([2], [2])


def test_checkpoint_holds_the_last_changes_not_whole_states(spark, scratch_dir, landing):
    at = {name: os.path.join(scratch_dir, name) for name in ("prices", "kpi", "cp")}
    for rows in [*BATCHES, *BATCHES]:
        figures.stream_kpi_totals(spark, landing(rows), at["prices"], at["kpi"], at["cp"])
    stored = [name for _, _, names in os.walk(os.path.join(at["cp"], "state")) for name in names]
    assert any(name.endswith(".changelog") for name in stored)
    assert not any(name.endswith(".sst") for name in stored)
    assert len([name for name in os.listdir(os.path.join(at["cp"], "commits")) if name.isdigit()]) <= 3


@pytest.mark.parametrize("daily", [False, True])
def test_earlier_versions_are_looked_up_without_shuffling_them(spark, scratch_dir, landing, monkeypatch, daily):
    plans, find = [], figures.stored_changes

    def watched(*given):
        changes = find(*given)
        plans.append(changes._jdf.queryExecution().executedPlan().toString())
        return changes

    monkeypatch.setattr(figures, "stored_changes", watched)
    dates = spark.createDataFrame([(1, "2025-01-01")], S.DIM_DATE)
    at = [os.path.join(scratch_dir, name) for name in (["totals", "daily", "cp"] if daily else ["state", "cp"])]
    run = figures.stream_daily_sales if daily else figures.stream_restaurant_orders
    for rows in BATCHES[:2]:
        run(spark, landing(rows), dates, *at)
    assert len(plans) == 2 and all("Bucketed: true" in plan and "StateStore" not in plan for plan in plans)
