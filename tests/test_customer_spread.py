"""Orders are counted per customer in many small tasks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thali.plans import jobs
from thali.plans.customers import spread_by_customer_day


def test_a_busy_customer_goes_to_many_tasks(spark):
    placed = spark.range(400).select(F.lit(7).alias("customer_id"), F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 100).cast("int")).alias("order_date"))
    tasks = spread_by_customer_day(placed).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in tasks) == 400


@pytest.mark.parametrize("report", ["category_repeat_customers", "customer_return_curve"])
def test_small_partitions_are_not_joined(spark, sf001_dir, report, monkeypatch):
    plans = []
    write = type(spark.range(0)).write
    monkeypatch.setattr(type(spark.range(0)), "write", property(lambda df: plans.append(df) or write.fget(df)))
    plans.append(getattr(jobs, report)(spark, sf001_dir))
    assert any("REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString() for df in plans)
