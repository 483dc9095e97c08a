"""Price fences, constant columns, strict CSV, empty tables and first arrivals on small built tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from thali import schema as S
from thali.operators.dates import enrich_dates
from thali.operators.profiling import profile_columns, profile_describe
from thali.plans import analyses as A
from thali.plans import eda as E
from thali.plans.pipelines import clean_star_tables
from thali.sources import csv
from thali.sources.csv import read_csv, write_csv
from thali.sources.star import load_star
from thali.streaming.figures import stream_restaurant_orders


def priced(spark, prices):
    rows = [(i, 1, 1, 1, 1, Decimal(p), Decimal("4.0"), 1, dt.datetime(2025, 1, 2)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, S.FACT_ORDERS)


def test_a_price_equal_to_the_fence_is_no_outlier(spark):
    # Quartiles 79.42 and 84.60 put the fence at exactly 92.37.
    orders = priced(spark, ["79.42", "79.42", "80.00", "84.60", "92.37"])
    dish = spark.createDataFrame([(1, "c", "d")], S.STAR_TABLES["dim_dish"])
    names = spark.createDataFrame([(1, "r")], S.STAR_TABLES["dim_restaurants"])
    assert E.iqr_outlier_rows(orders).count() == 0
    assert E.iqr_outlier_summary(orders).first()[:2] == (92.37, 0)
    box = E.order_value_distribution(orders).first()
    assert (box.n_fliers, box.whisker_high) == (0, 92.37)
    assert E.price_by_rating_band(orders).first().n_fliers == 0
    assert A.category_price_outliers(orders, dish).first().n_outliers == 0
    assert A.restaurant_high_value_orders(orders, names).where("n_high > 0").count() == 0


def test_groups_of_any_size_rank_by_their_exact_mean(spark):
    n = 10 ** 13
    sums = {"a": ("30000000000000.00", n), "b": ("3.00", 1), "c": ("30000000000000.01", n), "d": ("29999999999999.99", n), "e": ("-1.00", 1),
            "f": ("1.00", 3), "g": ("3333333333333.33", n), "few": ("9.00", 0)}
    rows = [(name, max(n, 500), Decimal(total), n) for name, (total, n) in sums.items()]
    groups = spark.createDataFrame(rows, "name string, n_orders long, revenue decimal(28,2), n_price long")
    ranks = {r["name"]: (r["high"], r["low"]) for r in E.rank_by_mean(groups, 500, "high", "low").collect()}
    assert ranks == {"c": (1, 7), "a": (2, 5), "b": (2, 5), "d": (4, 4), "f": (5, 3), "g": (6, 2), "e": (7, 1)}


def test_an_empty_table_keeps_its_numeric_columns(spark):
    rows = profile_describe({"fact_orders": spark.createDataFrame([], S.FACT_ORDERS)}).collect()
    assert len(rows) == 8 and {(r.n, r.mean, r.p50) for r in rows} == {(0, None, None)}


def test_csv_lines_and_headers_must_fit_the_schema(spark, scratch_dir):
    schema = S.STAR_TABLES["dim_dish"]
    good = spark.createDataFrame([(1, "a", "b")], schema)
    write_csv(good.select(F.lit("not a number").alias("dish_id"), "category", "dish_name"), f"{scratch_dir}/bad")
    write_csv(good.select("dish_id", "dish_name", "category"), f"{scratch_dir}/swapped")
    write_csv(good, f"{scratch_dir}/good")
    assert read_csv(spark, f"{scratch_dir}/good", schema).collect() == good.collect()
    for name in ("bad", "swapped"):
        with pytest.raises(Exception):
            read_csv(spark, f"{scratch_dir}/{name}", schema).count()


def test_csv_fields_may_hold_line_breaks(spark, scratch_dir, monkeypatch):
    texts = ["a\nb", "a\rb", "a\r\nb", "\n", "\r", "\r\n", ' q"\n"q ', "", None, "plain", " sp ", "a,b", "\\", "'"]
    schema = S.STAR_TABLES["dim_dish"]
    table = spark.createDataFrame([(i, t, f"d{i}") for i, t in enumerate(texts)], schema).coalesce(1)
    monkeypatch.setitem(csv.WRITE_OPTIONS, "maxRecordsPerFile", 5)
    for number, line_sep in enumerate(("\n", "\r\n")):
        path = os.path.join(scratch_dir, str(number))
        write_csv(table, path, line_sep)
        assert sorted(read_csv(spark, path, schema).collect()) == sorted(table.collect())
        assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 3


def test_a_bad_date_stops_the_job_in_any_mode(spark):
    dates = spark.createDataFrame([(1, "2025-01-01"), (2, None), (3, "2025-02-30")], S.STAR_TABLES["dim_date"])
    earlier = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [r.order_date for r in enrich_dates(dates.where("date_id < 3")).collect()] == [dt.date(2025, 1, 1), None]
            with pytest.raises(Exception):
                enrich_dates(dates).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", earlier)


def test_quartiles_of_a_long_column_are_exact(spark):
    n = 60_000
    table = spark.range(n, numPartitions=7).select((F.col("id") * 7919 % n).alias("even"), F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id")).alias("tied"),
                                                   F.when(F.col("id") < 10, F.col("id") * 0.5).alias("few"), F.lit(None).cast("double").alias("none"))
    values = table.toPandas()
    rows = {r["column"]: r for r in profile_describe({"t": table}).collect()}
    for name in ("even", "tied", "few"):
        own = values[name].dropna().astype(float)
        assert [rows[name][p] for p in ("p25", "p50", "p75")] == pytest.approx(np.percentile(own, [25, 50, 75]).tolist(), abs=1e-9)
        assert (rows[name]["n"], rows[name]["min"], rows[name]["max"]) == (len(own), own.min(), own.max())
        assert rows[name]["std"] == pytest.approx(own.std())
    assert tuple(rows["none"])[2:] == (0, *[None] * 7)


def test_columns_are_profiled_by_name_place_type_and_count(spark):
    tables = {"a": spark.createDataFrame([(1, None), (None, None), (2, Decimal("1.00"))], "x long, `odd name` decimal(5,2)"),
              "b": spark.createDataFrame([], "t string")}
    assert [tuple(r) for r in profile_columns(tables).collect()] == [
        ("a", "x", 0, "bigint", 2), ("a", "odd name", 1, "decimal(5,2)", 1), ("b", "t", 0, "string", 0)]


def test_cleaned_tables_hold_what_was_read(spark, scratch_dir, sf001_dir):
    raw = load_star(spark, sf001_dir).tables()
    clean_star_tables(spark, sf001_dir, scratch_dir)
    for name, table in raw.items():
        written, expected = spark.read.parquet(os.path.join(scratch_dir, name)), enrich_dates(table) if name == "dim_date" else table
        assert written.columns == expected.columns and written.count() == expected.count()
        assert written.exceptAll(expected).count() == 0


def test_the_first_arrival_decides_in_whatever_order_files_land(spark, scratch_dir):
    dates = spark.createDataFrame([(1, "2025-01-01")], S.STAR_TABLES["dim_date"])
    source = os.path.join(scratch_dir, "landing")

    def land(*rows):
        made = [(o, 1, 1, r, 1, Decimal("5.00"), None, None, dt.datetime(2025, 1, 1) + dt.timedelta(days=d)) for o, r, d in rows]
        spark.createDataFrame(made, S.FACT_ORDERS).coalesce(1).write.mode("append").parquet(source)

    def run():
        out = stream_restaurant_orders(spark, source, dates, os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "cp"), 1)
        return {(r.restaurant_id, r.n_orders) for r in out.collect()}

    land((1, 7, 30), (2, 7, 9))
    assert run() == set()
    land((1, 7, 1), (3, 8, 3))
    assert run() == {(7, 1), (8, 1)}
    land((3, 8, 63))
    assert run() == {(7, 1), (8, 1)}
