"""Operators without reference SQL, checked on small tables built here against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from thali import schema as S
from thali.operators.current import current_orders
from thali.operators.labels import name_clusters
from thali.operators.quantiles import box_stats, descending_rank, exact_quantiles
from thali.operators.sketches import approx_quantiles, distinct_sketch, heavy_hitters

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)


def _fact_rows(n_orders: int = 300, seed: int = 3) -> list[tuple]:
    """Made-up order rows: repeats, later corrections, null measures and one hot restaurant."""
    rnd = random.Random(seed)
    rows = []
    for oid in range(1, n_orders + 1):
        versions = rnd.choice([1, 1, 1, 2, 3])
        for v in range(versions):
            price = None if rnd.random() < 0.05 else Decimal(rnd.randint(50, 120000)) / 100
            rating = None if rnd.random() < 0.05 else Decimal(rnd.randint(10, 50)) / 10
            restaurant = 1 if rnd.random() < 0.34 else rnd.randint(2, 40)
            row = (oid, rnd.randint(1, 30), rnd.randint(1, 9), restaurant, rnd.randint(1, 60),
                   price, rating, rnd.randint(0, 900), T0 + dt.timedelta(hours=oid % 50 + 24 * v))
            rows.append(row)
            if rnd.random() < 0.2:
                rows.append(row)  # an exact copy, as a re-sent file would carry
    return rows


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(_fact_rows(), S.FACT_ORDERS)


def _pandas(df) -> pd.DataFrame:
    return df.toPandas()


def test_current_orders_keeps_latest_version(fact):
    got = _pandas(current_orders(fact)).sort_values("order_id").reset_index(drop=True)
    raw = pd.DataFrame(_fact_rows(), columns=S.FACT_ORDERS.fieldNames())
    want = (raw.sort_values(["order_id", "ingested_at"]).groupby("order_id").tail(1)
            .sort_values("order_id").reset_index(drop=True))
    assert len(got) == raw["order_id"].nunique()
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_heavy_hitters_match_exact_counts(fact):
    orders = current_orders(fact)
    got = {r["restaurant_id"]: r["n_orders"] for r in heavy_hitters(orders, "restaurant_id", 0.05).collect()}
    pdf = _pandas(orders)
    counts = pdf["restaurant_id"].dropna().value_counts()
    want = {int(k): int(v) for k, v in counts.items() if v >= 0.05 * counts.sum()}
    assert got == want
    assert 1 in got  # the hot restaurant with about a third of all rows


def test_approx_quantiles_within_rank_error(fact):
    orders = current_orders(fact)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    row = approx_quantiles(orders, "price", probs, accuracy=100).collect()[0]
    values = np.sort(_pandas(orders)["price"].dropna().astype(float).to_numpy())
    n = len(values)
    assert row["n"] == n
    for p, q in zip(probs, row["q"]):
        lo = np.searchsorted(values, float(q), "left")
        hi = np.searchsorted(values, float(q), "right")
        target = p * n
        assert lo - n / 100 - 1 <= target <= hi + n / 100 + 1


def test_distinct_sketch_estimate_close_to_exact(fact):
    orders = current_orders(fact)
    est = (distinct_sketch(orders, ["location_id"], "food_id")
           .select("location_id", F.hll_sketch_estimate("sketch").alias("est")))
    got = {r["location_id"]: r["est"] for r in est.collect()}
    want = _pandas(orders).groupby("location_id")["food_id"].nunique().to_dict()
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= max(2, 0.05 * v)


@pytest.mark.parametrize("by", [(), ("restaurant_id",)])
def test_exact_quantiles_match_numpy(fact, by):
    orders = current_orders(fact)
    got = _pandas(exact_quantiles(orders, "price", [0.0, 0.25, 0.5, 0.75, 1.0],
                                  ["p0", "p25", "p50", "p75", "p100"], by=by))
    pdf = _pandas(orders)
    pdf = pdf[pdf["price"].notna()]
    groups = pdf.groupby(list(by)) if by else [((), pdf)]
    assert len(got) == (pdf.groupby(list(by)).ngroups if by else 1)
    for key, g in groups:
        v = g["price"].astype(float).to_numpy()
        row = got
        for c, k in zip(by, key if isinstance(key, tuple) else (key,)):
            row = row[row[c] == k]
        row = row.iloc[0]
        assert row["n"] == len(v)
        for name, p in [("p0", 0), ("p25", 25), ("p50", 50), ("p75", 75), ("p100", 100)]:
            assert row[name] == pytest.approx(np.percentile(v, p), abs=1e-9)


def test_box_stats_whiskers_and_fliers(spark):
    values = [1.0] * 40 + [2.0, 3.0, 4.0, 5.0] * 10 + [100.0, 250.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = box_stats(df, "x").collect()[0]
    v = np.array([x for x in values if x is not None])
    q1, q3 = np.percentile(v, 25), np.percentile(v, 75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert row["n"] == len(v)
    assert row["whisker_low"] == v[v >= lo].min() and row["whisker_high"] == v[v <= hi].max()
    assert row["n_fliers"] == int(((v < lo) | (v > hi)).sum())


def test_descending_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("a", 3.0), ("a", None), ("b", 1.0)], "g string, v double")
    def key(t):
        return (t[0], t[1] is None, t[1] or 0, t[2])

    got = sorted(((r["g"], r["v"], r["rank"]) for r in descending_rank(df, "v", ["g"]).collect()), key=key)
    assert got == sorted([("a", 5.0, 1), ("a", 5.0, 1), ("a", 3.0, 3), ("a", None, 4), ("b", 1.0, 1)], key=key)


def test_name_clusters_ignore_case_accents_punctuation_and_space(spark):
    # Made-up restaurant names for the test.
    names = [(1, "Café Coffee Day"), (2, "CAFE COFFEE-DAY "), (3, "cafe  coffee day"),
             (4, "Domino's"), (5, "Dominos"), (6, None), (7, "!!!"), (8, "Burger Hut")]
    df = spark.createDataFrame(names, S.DIM_RESTAURANTS)
    got = {r["restaurant_id"]: (r["cluster_id"], r["cluster_size"]) for r in name_clusters(df).collect()}
    assert got[1] == got[2] == got[3] == (1, 3)
    assert got[4] == got[5] == (4, 2)
    assert got[6] == (6, 1) and got[7] == (7, 1) and got[8] == (8, 1)


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    from thali.sources.csv import read_csv, write_csv

    # Made-up rows with awkward text: empty string, spaces, quotes, commas and non-ASCII.
    rows = [(1, "", "2025-01-01"), (2, None, None), (3, '  say "hi", then  ', "2025-02-28"),
            (4, "Café, naïve — ok", "2025-03-31"), (5, "line", "")]
    df = spark.createDataFrame(rows, "date_id long, restaurant_name string, order_date string")
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    fact = spark.createDataFrame(_fact_rows(40), S.FACT_ORDERS)
    fpath = os.path.join(scratch_dir, "fact")
    write_csv(fact, fpath, line_sep="\r\n")
    back = read_csv(spark, fpath, S.FACT_ORDERS)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_upsert_current_orders_matches_batch_reduction(spark, scratch_dir):
    from thali.plans.current_table import compact_current_table, read_current_table, upsert_current_orders

    rows = _fact_rows(120, seed=9)
    rows.sort(key=lambda r: r[-1])
    half = len(rows) // 2
    table = os.path.join(scratch_dir, "current")
    first = spark.createDataFrame(rows[:half], S.FACT_ORDERS)
    second = spark.createDataFrame(rows[half:], S.FACT_ORDERS)
    upsert_current_orders(second, table)
    upsert_current_orders(first, table)  # older rows change nothing
    upsert_current_orders(second, table)  # nor does a batch merged again
    compact_current_table(spark, table, table + "-compact")
    want = current_orders(spark.createDataFrame(rows, S.FACT_ORDERS))
    for got in (read_current_table(spark, table), spark.read.parquet(table + "-compact")):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dish_rating_trend_rounds_exact_change_half_away_from_zero(spark):
    from thali.plans.analyses import dish_rating_trend

    # Made-up orders of one dish: January means 4.05, February 3.075, so the change is exactly -0.975.
    # March has only an unrated order and April follows a month without ratings.
    ratings = [(1, "4.0"), (1, "4.1"), (2, "3.0"), (2, "3.1"), (2, "3.1"), (2, "3.1"), (3, None), (4, "5.0")]
    rows = [(i, m, 1, 1, 7, Decimal("100.00"), None if r is None else Decimal(r), 1, T0)
            for i, (m, r) in enumerate(ratings)]
    orders = spark.createDataFrame(rows, S.FACT_ORDERS)
    dim_date = spark.createDataFrame([(m, f"2025-{m:02d}-15") for m in range(1, 5)], S.DIM_DATE)
    dim_dish = spark.createDataFrame([(7, "Made-up Dish", "Mains")], S.DIM_DISH)
    got = {r["month"]: (r["rated_orders"], r["avg_rating"], r["prev_avg_rating"], r["rating_change"])
           for r in dish_rating_trend(orders, dim_dish, dim_date).collect()}
    assert got == {1: (2, 4.05, None, None), 2: (4, 3.08, 4.05, -0.98), 4: (1, 5.0, None, None)}


def test_weighted_quantiles_and_box_equal_expanded_rows(spark):
    rnd = random.Random(21)
    counts = [(float(v), rnd.randint(1, 9)) for v in rnd.sample(range(1, 400), 60)] + [(None, 5), (7.5, 0)]
    expanded = [v for v, w in counts if v is not None for _ in range(w)]
    df = spark.createDataFrame(counts, "price double, w long")
    got = exact_quantiles(df, "price", [0.1, 0.5, 0.9], ["a", "b", "c"], weight="w").collect()[0]
    want = np.percentile(np.array(expanded), [10, 50, 90])
    assert got["n"] == len(expanded)
    assert np.allclose([got["a"], got["b"], got["c"]], want)
    box = box_stats(df, "price", weight="w").collect()[0]
    flat = box_stats(spark.createDataFrame([(v,) for v in expanded], "price double"), "price").collect()[0]
    assert box.asDict() == flat.asDict()
