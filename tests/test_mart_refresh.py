"""The refreshed sales mart against one built anew, on small built tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest

from thali import schema as S
from thali.operators.current import current_orders
from thali.plans.markets import sales_mart
from thali.plans.mart_refresh import build_refreshable_mart, read_refreshed_mart, refresh_mart
from thali.sources.star import Star

DAY = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def dims(spark):
    tables = S.STAR_TABLES
    return {
        "dim_date": spark.createDataFrame([(i, str(DAY + dt.timedelta(days=i - 1))) for i in range(1, 9)], tables["dim_date"]),
        "dim_restaurants": spark.createDataFrame([], tables["dim_restaurants"]),
        "dim_locations": spark.createDataFrame([(1, "S", "A", None), (2, "s ", "B", "x"), (3, "T", "a ", "x")], tables["dim_locations"]),
        "dim_dish": spark.createDataFrame([(1, "c", "d"), (2, "e", "d"), (3, None, None)], tables["dim_dish"])}


def order(order_id, version, day, place=1, dish=1, price="5.00", rating="4.0"):
    return (order_id, day, place, 1, dish, price and Decimal(price), rating and Decimal(rating), 1, dt.datetime(2025, 2, 1) + dt.timedelta(hours=version))


def files(folder: str) -> dict[str, set]:
    found: dict[str, set] = {}
    for path in Path(folder, "mart").rglob("*.parquet"):
        found.setdefault(path.parent.name, set()).add(path.name)
    return found


def by_key(mart) -> dict[tuple, tuple]:
    return {tuple(r)[:4]: tuple(r)[4:] for r in mart.collect()}


def expected_changes(old: dict, new: dict) -> set[tuple]:
    out = set()
    for day in {key[0] for key in old | new}:
        keys = {key for key in old | new if key[0] == day}
        changed = sum(old.get(k) != new.get(k) for k in keys)
        sums = [sum(m[k][i] for k in keys if k in m) for i in (0, 2) for m in (old, new)]
        if changed:
            out.add((day, changed, *sums))
    return out


def run(spark, dims, loads, folder):
    """Build from the first load and refresh with the others, comparing every state with a mart built anew."""
    landed, state = [], None
    for rows in loads:
        landed += rows
        table = lambda r: spark.createDataFrame(r, S.FACT_ORDERS)
        star = Star(table(landed), **dims)
        before = files(folder)
        if state is None:
            build_refreshable_mart(star.fact_orders, star, folder)
            changes = None
        else:
            changes = refresh_mart(table(rows), star, folder)
        new = by_key(sales_mart(current_orders(star.fact_orders), star.dim_locations, star.dim_dish, star.dim_date))
        assert by_key(read_refreshed_mart(spark, folder)) == new
        if changes is not None:
            found = {tuple(r) for r in changes.collect()}
            assert found == expected_changes(state, new)
            days = {f"order_date={row[0] or '__HIVE_DEFAULT_PARTITION__'}" for row in found}
            after = files(folder)
            assert {name for name in before | after if before.get(name) != after.get(name)} == days
        state = new


def test_corrected_moved_late_and_repeated_orders(spark, dims, scratch_dir):
    first = [order(1, 0, 1), order(2, 0, 1, 2), order(3, 0, 2), order(4, 5, 3, price=None), order(5, 0, None), order(6, 0, 4, 3, 3), order(9, 0, 5)]
    run(spark, dims, [
        first,
        # A revised rating, an order that leaves its day empty, an older version that arrives late, and a repeat.
        [order(1, 1, 1, rating=None), order(3, 2, 4), order(4, 1, 2), order(9, 0, 5), order(7, 0, 6), order(7, 1, 7, 9, 9)],
        # Nothing new; then a correction that changes no figure, and a version between it and the first.
        [order(3, 2, 4), order(4, 1, 2)],
        [order(9, 4, 5)], [order(9, 3, 8, price="1.00")],
        [order(5, 3, 2), order(6, 3, None)],
    ], scratch_dir)


def test_random_loads(spark, dims, scratch_dir):
    rng = random.Random(4)
    rows = [order(rng.randrange(25), v, rng.choice([None, 1, 2, 3, 8, 77]), rng.choice([None, 1, 2, 3]), rng.choice([1, 2, 3]), rng.choice(["1.00", "2.50", None]))
            for v in range(70)]
    rng.shuffle(rows)
    run(spark, dims, [rows[:40], rows[40:55], rows[50:]], scratch_dir)


def test_a_mart_without_orders_can_be_refreshed(spark, dims, scratch_dir):
    run(spark, dims, [[], [order(1, 0, 1)], []], scratch_dir)
