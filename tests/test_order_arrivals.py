"""Reports on how order rows arrive hold no table of all orders in memory."""

from __future__ import annotations

import os
import re

import pytest

from thali.operators.current import current_orders
from thali.plans import customer_habits, jobs, pipelines
from thali.sources.star import load_star


@pytest.mark.parametrize("report", ["correction_rate_by_day", "late_arrival_report", "order_dedup_report", "corrections_audit"])
def test_orders_are_sorted_not_hashed(spark, sf001_dir, report):
    plan = getattr(jobs, report)(spark, sf001_dir)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[order_id" not in plan
    assert "Sort [order_id" in plan


def test_current_orders_are_sorted_not_hashed(spark, sf001_dir):
    plan = current_orders(load_star(spark, sf001_dir).fact_orders)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Sort [order_id" in plan


def test_rows_are_widened_by_the_largest_dimension_first(spark, sf001_dir):
    plan = jobs.star_denormalize(spark, sf001_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Join LeftOuter, \((\w+)#", plan) == ["date_id", "location_id", "restaurant_id", "food_id"]


def test_streaks_need_no_hash_table_of_weeks(spark, sf001_dir, monkeypatch):
    monkeypatch.setattr(customer_habits, "shared_table", lambda df, name: df)
    plan = jobs.customer_order_streaks(spark, sf001_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"HashAggregate\(keys=\[customer_id#\w+, ", plan)


def test_validated_orders_are_written_densely(spark, sf001_dir, scratch_dir):
    pipelines.validate_orders(spark, sf001_dir, scratch_dir)
    files = [name for _, _, names in os.walk(scratch_dir) for name in names if name.endswith(".parquet")]
    assert files and all(".zstd." in name for name in files)
