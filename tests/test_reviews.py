"""Order checks, lost ids, price history, suspected stock-outs, the replayed reorder rule and the two-week outlook.

All sales are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from demandkit.operators import audits, outlook, stock
from demandkit.operators.cleaning import clean_order_lines
from tests.builders import demand, pos_lines


def store_demand(spark, rows):
    """Rows of (date text, item, store, units)."""
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), i, p, q) for d, i, p, q in rows], "date date, item_id bigint, place_id bigint, quantity bigint"
    )


def test_order_totals_are_checked_against_lines(spark):
    line = {"order_id": 1, "id_item": 1, "quantity": "2", "price": "45.50", "total_amount": "150"}
    rows = [
        line,
        line,
        line | {"id_item": 2, "quantity": "1", "price": "30", "item_id": "junk"},
        {"order_id": 2, "quantity": "1.5", "price": "10", "total_amount": "15"},
        {"order_id": 3, "price": "NaN", "total_amount": "15"},
        {"order_id": 4, "total_amount": None},
        {"order_id": 5, "quantity": "-1", "total_amount": "-12"},
        {"order_id": 6, "status_order": "Pending"},
        {"order_id": 7, "created_order": "31/02/2022 14:17"},
    ]
    got = {r.order_id: tuple(r)[1:] for r in audits.reconcile_orders(pos_lines(spark, rows)).collect()}
    assert got == {
        1: (2, 121.0, 150.0, 29.0, "over"),
        2: (1, 15.0, 15.0, 0.0, "matched"),
        3: (1, None, 15.0, None, "unpriced"),
        4: (1, 10.0, None, None, "no_total"),
        5: (1, -10.0, -12.0, -2.0, "under"),
    }


def test_titles_recover_lost_item_ids(spark):
    rows = [
        {"item_id": "7", "title": "Smørrebrød  med Æg"},
        {"item_id": "7", "title": "SMØRREBRØD MED ÆG "},
        {"item_id": "5", "title": "smørrebrød\nmed æg"},
        {"item_id": "9", "title": "Tie"},
        {"item_id": "8", "title": "tie"},
        {"item_id": "6", "title": " "},
        {"id_item": 1, "item_id": "N/A", "title": "\tSmørrebrød med\r\næg", "quantity": "2.0"},
        {"id_item": 2, "item_id": None, "title": "TIE"},
        {"id_item": 3, "item_id": "", "title": "  "},
        {"id_item": 4, "item_id": "x", "title": None},
        {"id_item": 5, "item_id": "x", "title": "never sold"},
        {"id_item": 5, "item_id": "x", "title": "never sold"},
        {"id_item": 6, "item_id": "x", "title": "Tie", "status_order": "Refunded"},
    ]
    got = sorted(map(tuple, audits.recover_item_ids(audits.titled_lines(pos_lines(spark, rows))).collect()), key=lambda r: r[0])
    assert got == [
        (1, "\tSmørrebrød med\r\næg", 2, 7, pytest.approx(2 / 3)),
        (2, "TIE", 1, 8, 0.5),
        (3, "  ", 1, None, None),
        (4, None, 1, None, None),
        (5, "never sold", 1, None, None),
        (5, "never sold", 1, None, None),
    ]


def test_long_gaps_on_open_days_are_suspected(spark):
    days = [f"2024-01-{d:02d}" for d in range(1, 21)]
    rows = [(d, 1, 1, 1) for d in days if not "2024-01-11" <= d <= "2024-01-15"] + [(d, 2, 1, 1) for d in days]
    rows += [(d, 1, 2, 1) for d in days if not "2024-01-11" <= d <= "2024-01-15"]  # This store was closed on those days.
    got = [tuple(r) for r in stock.suspected_stockouts(store_demand(spark, rows)).collect()]
    assert got == [(1, 1, dt.date(2024, 1, 11), dt.date(2024, 1, 15), 5, 0.0009765625, 3.75)]


def replayed(rows, lead=3):
    """The reorder rule day by day, for one item of one store with rows of (day, units)."""
    import math

    def target(day):
        known = [q for d, q in rows if d <= day][-14:]
        mean = round(sum(known) / len(known), 2)
        return math.ceil(mean * lead + 0.5 * mean * lead) if mean > 0 else 0

    units, on_order = dict(rows), {}
    stock_left, lost, short, total = target(rows[0][0]), 0, 0, 0
    for day in range(rows[0][0] + 1, rows[-1][0] + 1):
        stock_left += on_order.pop(day, 0)
        wanted = max(0, units.get(day, 0))
        missing = max(0, wanted - stock_left)
        stock_left, lost, short = stock_left - wanted + missing, lost + missing, short + (missing > 0)
        more = target(day) - stock_left - sum(on_order.values())
        if more > 0:
            on_order[day + lead] = more
        total += stock_left
    days = rows[-1][0] - rows[0][0]
    return days, sum(max(0, q) for _, q in rows[1:]), lost, short, total / days


def test_reorder_rule_is_replayed_day_by_day(spark):
    first, chance = dt.date(2024, 1, 1), random.Random(5)
    series = {1: [(0, 2), (2, 12), (4, 4)], 2: [(3, 5)]}
    for item in range(3, 30):
        days = sorted(chance.sample(range(120), chance.randint(2, 60)))
        series[item] = [(d, chance.choice([-2, 0, 1, 2, 5, 30])) for d in days]
    rows = [(str(first + dt.timedelta(d)), item, 1, q) for item, own in series.items() for d, q in own]
    got = {r.item_id: tuple(r)[2:] for r in stock.replay_reorder_policy(store_demand(spark, rows)).collect()}
    assert got[1] == (4, 16, 7, 2, 2.25)
    assert got == {item: pytest.approx(replayed(own)) for item, own in series.items() if len(own) > 1}


def expected_units(values, weekday_of_first):
    """The best pair of rates for one item's daily values, and its next 14 days."""
    best = None
    for a in outlook.LEVEL_RATES:
        for g in outlook.WEEKDAY_RATES:
            level, effects, squares = sum(values) / len(values), [0.0] * 7, 0.0
            for t, value in enumerate(values):
                day = (weekday_of_first + t) % 7
                error = value - level - effects[day]
                level, effects[day], squares = level + a * error, effects[day] + g * error, squares + error**2
            if best is None or squares < best[0]:
                best = squares, [max(0.0, level + effects[(weekday_of_first + len(values) + k) % 7]) for k in range(14)]
    return best[1]


def test_outlook_follows_level_and_weekdays(spark):
    first, chance = dt.date(2024, 1, 1), random.Random(3)
    series = {1: [2] * 60, 2: [0] * 59 + [4], 3: [9 if d % 7 > 4 else 1 for d in range(60)]}
    for item in range(4, 12):
        series[item] = [0] * chance.randint(0, 30) + [5]
        series[item] += [chance.choice([0, 0, 1, 3, item]) for _ in range(60 - len(series[item]))]
    rows = [(str(first + dt.timedelta(d)), item, q) for item, own in series.items() for d, q in enumerate(own) if q]
    got = {}
    for r in outlook.forecast_next_days(demand(spark, rows)).orderBy("date").collect():
        got.setdefault(r.item_id, []).append((r.date, r.units))
    ahead = [first + dt.timedelta(60 + k) for k in range(14)]
    for item, own in series.items():
        start = next(d for d, q in enumerate(own) if q)
        assert [d for d, _ in got[item]] == ahead
        assert [u for _, u in got[item]] == pytest.approx(expected_units(own[start:], start))
    assert [u for _, u in got[1]] == [2.0] * 14


def test_no_sales_give_no_rows(spark):
    none = demand(spark, [])
    assert outlook.forecast_next_days(none).count() == 0
    assert stock.replay_reorder_policy(store_demand(spark, [])).count() == 0
    assert stock.suspected_stockouts(store_demand(spark, [])).count() == 0
