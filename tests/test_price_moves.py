"""Price level changes and near names on small built tables, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from thali import schema as S
from thali.operators.near_names import near_pairs, near_restaurant_names
from thali.plans.price_moves import dish_price_change_points


def plain_cuts(days: dict[int, list[float]], least: float, few: int) -> set[int]:
    """First days of new levels, found by trying every day of a history and then both halves."""
    values = [v for day in days.values() for v in day]
    spread = lambda xs: sum((x - sum(xs) / len(xs)) ** 2 for x in xs)
    best = (0, -1)
    for day in sorted(days)[1:]:
        old, new = ([v for d, vs in days.items() if (d >= day) == after for v in vs] for after in (False, True))
        if min(len(old), len(new)) >= few:
            rest = spread(old) + spread(new)
            score = (spread(values) - rest) * (len(values) - 2) / max(rest, 1e-8 * len(values))
            best = max(best, (score, day))
    if best[0] < least:
        return set()
    halves = ({d: v for d, v in days.items() if (d >= best[1]) == after} for after in (False, True))
    return {best[1]}.union(*(plain_cuts(half, least, few) for half in halves))


def test_price_levels_are_found_as_by_trying_every_day(spark):
    rng = random.Random(5)
    days = [(i, str(dt.date(2025, 1, 1) + dt.timedelta(days=i))) for i in range(60)]
    levels = {1: lambda d: 100 if d < 20 else 150 if d < 45 else 90, 2: lambda d: 200, 3: lambda d: 50 if d < 30 else 51, 4: lambda d: 80}
    rows, history = [], {dish: {} for dish in levels}
    for i in range(600):
        dish, day = rng.choice([1, 1, 2, 3]), rng.randrange(60)
        price = round(levels[dish](day) * (1 if dish == 3 else rng.uniform(0.8, 1.25)), 2)
        rows.append((i, day, 1, 1, dish, Decimal(str(price)), None, None, dt.datetime(2025, 1, 1)))
        history[dish].setdefault(day, []).append(math.log(price))
    rows += [(900, 3, 1, 1, 4, Decimal("80.00"), None, None, dt.datetime(2025, 1, 1)), (901, None, 1, 1, 4, None, None, None, dt.datetime(2025, 1, 1))]
    made = [spark.createDataFrame(r, S.STAR_TABLES[name]) for name, r in (("fact_orders", rows), ("dim_date", days))]
    found = dish_price_change_points(*made).collect()
    first = dt.date(2025, 1, 1)
    expected = {(dish, first + dt.timedelta(days=day)) for dish, own in history.items() if own for day in plain_cuts(own, 20.0, 5)}
    assert {(r.dish_id, r.changed_on) for r in found} == expected and {d for d, _ in expected} == {1, 3}
    up = next(r for r in found if r.dish_id == 3)
    assert (round(up.price_before, 6), round(up.price_after, 6), round(up.change_pct, 6)) == (50, 51, 2)
    assert up.orders_before + up.orders_after == sum(map(len, history[3].values()))
    assert dish_price_change_points(made[0].limit(0), made[1]).count() == 0


def one_slip(a: str, b: str) -> bool:
    shorter = lambda s: {s} | {s[:i] + s[i + 1:] for i in range(len(s))}
    return a != b and bool(shorter(a) & shorter(b))


def test_near_names_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("abc", k=rng.choice([1, 4, 5, 6]))) for _ in range(120)} | {"x" * 300, "x" * 299 + "y"}
    found = near_pairs(spark.createDataFrame([(n,) for n in names], "name string"))
    assert {tuple(r) for r in found.collect()} == {(a, b) for a in names for b in names if a < b and one_slip(a, b)}


def test_the_rarer_of_two_near_names_is_the_slip(spark):
    names = ["Spice Garden", "SPICE garden", "Spise Garden", "Spice Gardens!", "Café One", "Cafe Noe", "ab", "ac", None]
    table = spark.createDataFrame(list(enumerate(names)), S.STAR_TABLES["dim_restaurants"])
    assert {tuple(r) for r in near_restaurant_names(table).collect()} == {
        ("Spise Garden", "SPICE garden", 1, 2), ("Spice Gardens!", "SPICE garden", 1, 2), ("Café One", "Cafe Noe", 1, 1)}
