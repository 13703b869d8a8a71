"""Bundles, surprise bags, features and moving-average replenishment on small inputs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from demandkit.operators import baskets as bk
from demandkit.operators import features as ft
from demandkit.operators import rankings
from demandkit.operators.catalog import catalog_names
from demandkit.sources.tables import type_item_catalog
from tests.builders import catalog, demand


def _breads(spark):
    """A loaf that sells 6 a day on average, and a bun that sells 2."""
    loaf = [("2024-03-04", 31, 6), ("2024-03-05", 31, 9), ("2024-03-06", 31, 2), ("2024-03-07", 31, 7)]
    dd = demand(spark, [*loaf, ("2024-03-05", 58, 3), ("2024-03-07", 58, 1)])
    return dd, type_item_catalog(catalog(spark, [("31", "Rye loaf", 640), ("58", "Seed bun", 75)]))


def test_next_day_features(spark):
    dd, cat = _breads(spark)
    rows = {r.item_id: r for r in ft.next_day_features(dd, cat).collect()}
    a, b = rows[31], rows[58]
    assert a.target_date == dt.date(2024, 3, 8) and a.day_of_week == 4.0
    assert (a.lag_1, a.lag_2, a.lag_3, a.lag_7, a.lag_14) == (7.0, 2.0, 9.0, 0.0, 0.0)
    assert a.rolling_mean_7 == 6.0 and math.isclose(a.rolling_std_7, math.sqrt(26 / 3))
    assert b.target_date == dt.date(2024, 3, 8) and (b.lag_1, b.lag_2) == (1.0, 3.0)
    assert math.isclose(b.rolling_std_7, math.sqrt(2)) and a.order_count == 640.0


def test_lags_count_rows_not_days(spark):
    dd = demand(spark, [("2024-01-07", 9, 4), ("2024-01-15", 9, 6)])
    lag = ft.lag_features(dd).orderBy("date").collect()
    assert lag[1].lag_1 == 4.0 and lag[0].lag_1 is None
    roll = ft.rolling_features(dd).orderBy("date").collect()
    assert roll[0].rolling_mean_7 is None and roll[0].rolling_std_7 == 0.0 and roll[1].rolling_mean_7 == 4.0


def test_next_day_equals_window_features_on_held_out_row(spark):
    rows = [((dt.date(2024, 1, 1) + dt.timedelta(days=2 * i)).isoformat(), 5, (i * 7) % 11 + 1) for i in range(25)]
    dd = demand(spark, rows)
    cat = type_item_catalog(catalog(spark, [("5", "x", 3)]))
    last = max(r[0] for r in rows)
    history = dd.filter(F.col("date") < F.lit(last).cast("date"))
    nd = ft.next_day_features(history, cat).first()
    mm = ft.model_matrix(dd, cat).filter(F.col("date") == F.lit(last).cast("date")).first()
    for c in ("lag_1", "lag_2", "lag_3", "lag_7", "lag_14", "rolling_mean_7", "rolling_std_7", "order_count"):
        assert math.isclose(nd[c], mm[c]), c


def test_bundles_and_bags(spark):
    dd = demand(spark, [("2024-01-01", 1, 500), ("2024-01-01", 2, 300), ("2024-01-01", 9, 1)])
    cat = type_item_catalog(catalog(spark, [("1", "one", 1), ("2", "two", 1), ("9", "nine", 1)]))
    names = catalog_names(cat)
    sellers = rankings.best_sellers(dd, names, 2)
    baskets = spark.createDataFrame([(1, 2), (1, 9), (2, 1)], "order_id long, item_id long")
    watch = spark.createDataFrame(
        [(77, 1, 9, dt.datetime(2024, 1, 2)), (77, 2, 1, dt.datetime(2024, 1, 2))],
        "list_id long, position int, item_id long, flagged_at timestamp_ntz",
    )
    slow = rankings.slow_movers(dd, names, 20, 1.0)
    cands = bk.clearance_candidates(watch, slow, sellers, names)
    pool = {(r.list_id, r.position): r.in_bundle_pool for r in cands.collect()}
    assert pool[(77, 1)] is True and pool[(77, 2)] is False
    bundles = bk.smart_bundles(cands, sellers, baskets).filter(F.col("list_id") == 77).orderBy("bundle_id").collect()
    assert [(b.bundle_id, b.seller_item_id, b.pairing_score) for b in bundles] == [("B001", 2, 13.0), ("B002", 1, 5.0)]
    strength = {r.bundle_id: r.strength for r in bk.bundle_strength(bk.smart_bundles(cands, sellers, baskets)).filter("list_id = 77").collect()}
    assert strength == {"B001": "Good", "B002": "Strategic"}


def test_bag_plan_by_pool_size(spark):
    rows = []
    for list_id, size in ((1, 2), (2, 4), (3, 5), (4, 30)):
        rows += [(list_id, p, 100 + p, "x", "near_expiry", True) for p in range(1, size + 1)]
    cands = spark.createDataFrame(rows, "list_id long, position int, item_id long, item_name string, reason string, in_bundle_pool boolean")
    plan = {(r.list_id, r.bag_id): r.bags_available for r in bk.surprise_bag_plan(cands).collect()}
    assert plan == {(2, "SB-S01"): 1, (3, "SB-S01"): 1, (3, "SB-M02"): 0, (4, "SB-S01"): 10, (4, "SB-M02"): 5, (4, "SB-L03"): 3}
    summary = {r.list_id: r.recommend_bags for r in bk.clearance_summary(cands).collect()}
    assert summary == {1: False, 2: False, 3: True, 4: True}
    contents = bk.surprise_bag_contents(bk.surprise_bag_plan(cands), cands)
    assert contents.filter("list_id = 4 AND bag_id = 'SB-L03'").count() == 12
    assert contents.filter("list_id = 2").count() == 4


def test_frequent_pairs_pruning_is_lossless(spark):
    baskets = spark.createDataFrame(
        [(o, i) for o in range(1, 6) for i in (1, 2)] + [(o, 3) for o in range(1, 3)] + [(9, 4), (9, 5)],
        "order_id long, item_id long",
    )
    names = spark.createDataFrame([], "item_id long, item_name string")
    top = bk.frequent_pairs(baskets, names, 2, 10).collect()
    full = {(r.item_id_a, r.item_id_b): r.orders_together for r in bk.copurchase_counts(baskets).collect() if r.orders_together >= 2}
    assert {(r.item_id_a, r.item_id_b): r.orders_together for r in top} == full
    assert top[0].item_name_a == "1"
