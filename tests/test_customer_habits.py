"""Earlier values in large groups and steps from category to category, on small built tables against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np

from thali import schema as S
from thali.operators.earlier import with_earlier_value
from thali.plans.customer_habits import category_next_order


def test_earlier_values_of_a_group_that_holds_most_rows(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i, rng.choice([None, None, i * 10])) for i in range(400)] + [(9, 1, None), (9, 2, 5), (9, 3, None)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "k long, t long, v long").repartition(5)
    last, expected = {}, set()
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        expected.add((k, t, v, last.get(k)))
        last[k] = last.get(k) if v is None else v
    found = with_earlier_value(table, ["k"], ["t"], "v", "earlier")
    assert found.columns == ["k", "t", "v", "earlier"]
    assert {tuple(r) for r in found.collect()} == expected
    assert with_earlier_value(table.limit(0), ["k"], ["t"], "v", "earlier").count() == 0


def test_steps_between_categories_and_where_they_lead(spark):
    rng, tables = random.Random(2), S.STAR_TABLES | S.SIDE_TABLES
    dishes = [(i, c, "d") for i, c in enumerate(["a", "b", "c", "rare", None])]
    orders = [(i, rng.randrange(1, 9), 1, 1, rng.choice([0, 0, 1, 2, 4]), None, None, None, dt.datetime(2025, 1, 1)) for i in range(300)]
    orders.append((999, 8, 1, 1, 3, None, None, None, dt.datetime(2025, 1, 1)))  # nobody orders after this one
    buyers = [(i, rng.choice([1, 1, 1, *range(2, 40), None])) for i in range(300)] + [(999, 77)]
    days = [(i, f"2025-01-0{i}") for i in range(1, 9)]
    made = [spark.createDataFrame(rows, tables[name]) for name, rows in (
        ("fact_orders", orders), ("order_customers", buyers), ("dim_dish", dishes), ("dim_date", days))]
    found = {(r["category"], r["next_category"]): r for r in category_next_order(*made).collect()}

    customer, steps, last = dict(buyers), Counter(), {}
    for row in sorted(orders, key=lambda r: (r[1], r[0])):
        who, category = customer[row[0]], dishes[row[4]][1]
        if who and category:
            if who in last:
                steps[last[who], category] += 1
            last[who] = category
    assert {pair: r["n_orders"] for pair, r in found.items()} == dict(steps)
    names = ["a", "b", "c"]
    matrix = np.array([[steps[x, y] for y in names] for x in names], dtype=float)
    matrix /= matrix.sum(axis=1, keepdims=True)
    share = np.linalg.matrix_power(matrix, 200)[0]
    for (x, y), r in found.items():
        assert np.isclose(r["next_pct"], 100 * matrix[names.index(x), names.index(y)])
        assert np.isclose(r["long_run_pct"], 100 * share[names.index(y)], atol=1e-3)
    assert category_next_order(made[0].limit(0), *made[1:]).count() == 0
