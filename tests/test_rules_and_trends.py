"""Association rules, large orders, weekend uplift, bundle profit and back-tests, worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from demandkit.operators import baskets as bk
from demandkit.operators import models as mdl
from demandkit.operators import pnl, rules
from demandkit.operators.features import FEATURE_COLUMNS
from demandkit.plans import analytics, clearance, common, forecasting, reports
from demandkit.sources import tables
from tests.builders import demand


def _edges(spark, orders: dict[int, set[int]]):
    return spark.createDataFrame([(o, i) for o, items in orders.items() for i in items], "order_id long, item_id long").repartition(3)


def _plain_rules(orders: dict[int, set[int]], support: float, confidence: float) -> dict:
    held = Counter(s for items in orders.values() for k in range(1, len(items) + 1) for s in itertools.combinations(sorted(items), k))
    total, out = len(orders), {}
    for whole, n in held.items():
        for item in whole if len(whole) > 1 else ():
            before = tuple(x for x in whole if x != item)
            if n / total >= support and n / held[before] >= confidence:
                out[before, item] = (n, n / total, n / held[before], n / held[before] / (held[item,] / total))
    return out


@pytest.mark.parametrize("support,confidence", [(0.05, 0.3), (0.01, 0.0), (0.125, 0.5)])
def test_rules_equal_a_count_of_all_item_sets(spark, support, confidence):
    draw = random.Random(6)
    orders = {o: {min(int(draw.expovariate(0.3)), 9) for _ in range(draw.randint(1, 7))} for o in range(200)}
    found = {
        (tuple(r.antecedent), r.consequent): (r.orders_together, r.support, r.confidence, r.lift)
        for r in rules.association_rules(_edges(spark, orders), support, confidence).collect()
    }
    expected = _plain_rules(orders, support, confidence)
    assert max(len(before) for before, _ in expected) > 1
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_rules_of_few_baskets(spark):
    assert rules.association_rules(_edges(spark, {1: {1}}).limit(0)).count() == 0
    assert rules.association_rules(_edges(spark, {1: {1}, 2: {2}})).count() == 0
    assert [rules.least_count(0.003, n) for n in (1, 1000, 1001, 2000)] == [1, 3, 4, 6]


def test_large_orders_are_paired_in_tiles(spark):
    draw = random.Random(8)
    orders = {o: set(draw.sample(range(60), n)) for o, n in enumerate([1, 2, 7, 40, 41, 60, 3])}
    expected = Counter(p for items in orders.values() for p in itertools.combinations(sorted(items), 2))
    for large in (5, 2_000):
        found = bk.copurchase_counts(_edges(spark, orders), large).collect()
        assert {(r.item_id_a, r.item_id_b): r.orders_together for r in found} == expected


def test_a_very_large_order_is_spread_over_many_tasks(spark):
    edges = spark.range(20_000).select(F.lit(1).cast("long").alias("order_id"), F.col("id").alias("item_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = bk._pairs(edges).filter("item_id_b < 3000").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["count"] for t in tasks) == 3000 * 2999 // 2 and len(tasks) > 4


def test_stored_baskets_are_paired_without_a_shuffle(spark, capsys):
    stored = bk.store_baskets(_edges(spark, {o: {o % 3, 5 + o % 4, 11} for o in range(300)}), 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        usual = stored.filter("order_items <= 2000").select("order_id", F.col("item_id").alias("a"))
        usual.join(stored.select("order_id", F.col("item_id").alias("b")), "order_id").explain()
        assert "Exchange" not in capsys.readouterr().out
        assert bk.copurchase_counts(stored).agg(F.sum("orders_together")).first()[0] == 900
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bundle_profit(spark, sf0001):
    lines = spark.createDataFrame(
        [(1, 1, 10, "a", 20.0, 1), (2, 1, 10, None, 60.0, 1), (3, 2, 20, "b", 60.0, 3), (4, 2, 30, "c", 10.0, -1), (5, 3, 40, "d", None, 2)],
        "id_item long, order_id long, item_id long, title string, price double, quantity long",
    )
    pairs = [(7, "B001", 10, 20), (7, "B002", 10, 30), (None, "B001", 99, 20), (None, "B002", 40, 40)]
    bundles = spark.createDataFrame([(*p, 15) for p in pairs], "list_id long, bundle_id string, clear_item_id long, seller_item_id long, discount_pct int")
    found = {(r.list_id, r.bundle_id): tuple(r)[4:] for r in pnl.bundle_profit(bundles, pnl.unit_values(pnl.line_pnl(lines))).collect()}
    # Item 10: 80 for 2 units, at cost 20 * 0.7 + 60 * 0.6 = 50. Item 20: 60 and 36 a unit.
    assert found[7, "B001"] == pytest.approx((100.0, 85.0, 61.0, 24.0, 24 / 85 * 100))
    assert found[7, "B002"] == found[None, "B001"] == (None,) * 5
    assert found[None, "B002"] == (0.0, 0.0, 0.0, 0.0, None)
    assert clearance.bundle_profit(spark, sf0001).count() == clearance.smart_bundles(spark, sf0001).count()


SMALL = (mdl.ForestParams(num_trees=4, max_depth=3), mdl.BoostParams(rounds=3, max_depth=2))


def test_backtest_measures_each_method(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(16)]
    history = demand(spark, [(d, 1, 10) for d in days[:14]] + [(days[14], 1, 24), (days[15], 1, 8)])
    scores = spark.createDataFrame(
        [(days[14], 1, 24, 20.0, 24.0, 0.0, 44 / 3), (days[15], 1, 8, 8.0, 4.0, 9.0, 7.0)],
        "date string, item_id long, quantity long, linear_regression double, random_forest double, gradient_boosting double, ensemble double",
    ).withColumn("date", F.to_date("date"))
    row = mdl.backtest(scores, history).first()
    # The average of the last day covers 13 days of 10 units and the one of 24.
    assert (row.test_days, row.actual_units, row.best_method) == (2, 32, "linear_regression")
    assert (row.mae_linear_regression, row.mae_random_forest, row.mae_gradient_boosting) == (2.0, 2.0, 12.5)
    assert row.mae_moving_average == pytest.approx((14 + 3) / 2)


def test_later_days_change_no_fit(spark):
    draw = random.Random(3)
    columns = ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i % 21), i, draw.randint(0, 9), *[draw.random() for _ in FEATURE_COLUMNS]) for i in range(420)]
    matrix = spark.createDataFrame(rows, f"date date, item_id long, quantity long, {columns}")
    split = mdl.split_by_date(matrix)
    assert {r.date for r in split.filter("is_test").select("date").distinct().collect()} == {dt.date(2024, 1, d) for d in (18, 19, 20, 21)}
    late = F.col("date") > F.lit(dt.date(2024, 1, 17))
    changed = matrix.withColumns({c: F.when(late, F.col(c) * 100 + 7).otherwise(F.col(c)) for c in ("quantity", *FEATURE_COLUMNS)})
    changed = changed.withColumn("quantity", F.col("quantity").cast("long"))
    results = []
    for table in (matrix, changed):
        model, features = forecasting.fit_on(mdl.split_by_date(table).filter("not is_test").orderBy("item_id").coalesce(1), *SMALL)
        results.append((features, mdl.score(model, matrix, features).orderBy("item_id").collect()))
    assert results[0] == results[1]


def test_backtest_of_all_items(spark, sf0001):
    rows = forecasting.forecast_backtest(spark, sf0001, *SMALL).collect()
    assert rows
    for r in rows:
        assert r.mae_ensemble <= (r.mae_linear_regression + r.mae_random_forest + r.mae_gradient_boosting) / 3 + 1e-9
        assert r[f"mae_{r.best_method}"] == min(v for k, v in r.asDict().items() if k.startswith("mae_"))


ONE_PASS = [
    analytics.headline_facts, analytics.waste_risk, analytics.waste_avoided, analytics.revenue_impact, analytics.inventory_alerts,
    reports.resample_demand, reports.demand_history, clearance.frequent_pairs, clearance.clearance_candidates, clearance.smart_bundles,
    clearance.bundle_strength, clearance.bundle_profit, clearance.association_rules,
]


@pytest.mark.parametrize("job", ONE_PASS, ids=[j.__name__ for j in ONE_PASS])
def test_raw_lines_are_read_once(spark, sf0001, monkeypatch, job):
    lines = tables.read_pos_lines(spark, sf0001)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    watched = lines.mapInArrow(counted, lines.schema)
    monkeypatch.setattr(common, "read_pos_lines", lambda *_: watched)
    job(spark, sf0001).collect()
    assert read.value == lines.count()
