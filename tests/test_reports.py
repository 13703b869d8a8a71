"""Demand, ranking, sales, profit and KPI operators on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from demandkit.operators import demand as dm
from demandkit.operators import kpis, pnl, rankings
from demandkit.operators.catalog import catalog_names
from demandkit.operators.cleaning import clean_order_lines
from demandkit.sources.tables import type_item_catalog
from tests.builders import catalog, day_first, demand, pos_lines


@pytest.fixture(scope="module")
def item_demand(spark):
    """Three breads over four days in March."""
    loaf = [("2024-03-04", 31, 6), ("2024-03-05", 31, 9), ("2024-03-06", 31, 2), ("2024-03-07", 31, 7)]
    return demand(spark, [*loaf, ("2024-03-05", 58, 4), ("2024-03-07", 58, 1), ("2024-03-04", 77, 3)])


@pytest.fixture(scope="module")
def names(spark):
    return catalog_names(type_item_catalog(catalog(spark, [("31", "Rye loaf", 640), ("58", "Seed bun", 75)])))


def test_summary_and_history(item_demand):
    s = dm.demand_summary(item_demand).first()
    assert (s.total_quantity, s.unique_items) == (32, 3)
    assert [r.quantity for r in dm.demand_history(item_demand).orderBy("rank").collect()] == [9, 13, 2, 8]
    assert [r.quantity for r in dm.demand_history(item_demand, 1).orderBy("rank").collect()] == [2, 8]
    assert dm.demand_summary(item_demand, item_id=404).first().total_quantity == 0
    assert dm.demand_summary(item_demand, last_n_days=1).first().first_date == dt.date(2024, 3, 6)


def test_weekly_resample_fills_gaps(spark):
    raw = pos_lines(
        spark,
        [{"created_order": day_first("2024-01-07"), "quantity": "4"}, {"created_order": day_first("2024-01-15"), "quantity": "6"}],
    )
    lines = clean_order_lines(raw)
    filled = [(r.period_end, r.quantity) for r in dm.resample_demand(lines, "W").orderBy("period_end").collect()]
    assert filled == [(dt.date(2024, 1, 7), 4), (dt.date(2024, 1, 14), 0), (dt.date(2024, 1, 21), 6)]
    observed = dm.resample_demand_by_group(lines, "W").count()
    assert observed == 2
    months = [r.period_end for r in dm.resample_demand(lines, "M").collect()]
    assert months == [dt.date(2024, 1, 31)]


def test_best_sellers_share_and_slow_movers(spark, item_demand, names):
    top = rankings.best_sellers(item_demand, names, 20).orderBy("rank").collect()
    assert [(r.item_id, r.item_name, r.total_quantity) for r in top] == [(31, "Rye loaf", 24), (58, "Seed bun", 5), (77, "77", 3)]
    share = rankings.best_seller_share(rankings.best_sellers(item_demand, names, 20)).collect()
    assert math.isclose(sum(r.share_pct for r in share), 100.0)
    gap = demand(spark, [("2024-05-02", 9, 5), ("2024-05-12", 9, 3)])
    slow = rankings.slow_movers(gap, names, 50, 2.0).first()
    assert slow.avg_daily_demand == round(8 / 11, 3) and slow.item_name == "9"
    assert rankings.slow_movers(item_demand, names).count() == 0


def test_profit_fixture(spark):
    raw = pos_lines(
        spark,
        [
            {"item_id": "510", "title": "Soup", "price": "25", "quantity": "10"},
            {"item_id": "510", "title": "Soup", "price": "25", "quantity": "5"},
            {"item_id": "620", "title": "Roast", "price": "100", "quantity": "3"},
            {"item_id": "620", "title": "Roast", "price": "100", "quantity": "2"},
            {"item_id": "730", "title": "Platter", "price": "250", "quantity": "1"},
        ],
    )
    lp = pnl.line_pnl(clean_order_lines(raw))
    o = pnl.pnl_overall(lp).first()
    assert (o.total_revenue, o.total_cost, o.total_profit) == (1125.0, 687.5, 437.5)
    assert round(o.profit_margin_pct, 2) == 38.89 and o.avg_margin_pct == 38.0
    ip = pnl.item_pnl(lp)
    assert [r.item_id for r in pnl.top_profit_items(ip).orderBy("rank").collect()] == [620, 730, 510]
    assert [r.item_id for r in pnl.low_margin_items(ip).collect()] == [510]
    assert pnl.loss_making_items(ip).count() == 0
    dist = {r.band: r.item_count for r in pnl.margin_distribution(ip).collect()}
    assert dist == {"20-30%": 1, "30-50%": 2}
    assert pnl.pricing_alerts(pnl.margin_distribution(ip)).count() == 0


def test_waste_and_revenue_of_a_fish_counter(spark):
    """Four items sell 8, 20, 40 and 96 units, so the quarter and the half of the items lie at 17 and 30 units."""
    week = ["2023-06-05", "2023-06-06", "2023-06-07", "2023-06-08"]
    sold = {"herring": (61, [3, 1, 4]), "cod": (62, [6, 4, 5, 5]), "plaice": (63, [11, 9, 13, 7]), "shrimp": (64, [20, 31, 18, 27])}
    dd = demand(spark, [(day, item, n) for item, units in sold.values() for day, n in zip(week, units)])
    tiers = kpis.waste_risk_tiers(dd)
    assert {r.item_id: r.tier for r in tiers.collect()} == {61: "critical", 62: "moderate", 63: "healthy", 64: "healthy"}
    assert {(r.p25, r.p50) for r in tiers.collect()} == {(17.0, 30.0)}
    priced = [("61", "12.50", "1"), ("61", "17.50", "1"), ("62", "8", "5"), ("63", "22.00", "10"), ("64", None, "7")]
    lines = clean_order_lines(pos_lines(spark, [{"item_id": i, "price": p, "quantity": q} for i, p, q in priced]))
    risk = kpis.waste_risk(tiers, lines)
    avoided = kpis.waste_avoided(risk)
    # Two of 8 herrings and three of 20 cods go to waste; a herring line costs 15 on average.
    assert (risk.first().waste_units, risk.first().revenue_at_risk) == (5, 30.0)
    assert (avoided.first().units_saved, avoided.first().revenue_protected) == (3, 18.0)
    counter = kpis.inventory_efficiency(tiers).first()
    assert (counter.efficiency_pct, counter.total_at_risk) == (50.0, 2)
    impact = kpis.revenue_impact(lines, avoided).first()
    assert impact.total_revenue_base == 290.0 and impact.potential_additional_revenue == pytest.approx(5.4)
    assert impact.protected_pct == pytest.approx(18 / 2.9)


def test_stockout_cv_edge_cases(spark):
    dd = demand(spark, [("2024-01-01", 1, 5), ("2024-01-01", 2, 0), ("2024-01-02", 2, 0), ("2024-01-01", 3, -2), ("2024-01-02", 3, 2), ("2024-01-01", 4, 1), ("2024-01-02", 4, 9)])
    r = kpis.stockout_risk(dd, 1.0).first()
    # item 3 has mean 0 and spread (infinite variation); item 4 has cv 1.41
    assert r.high_variance_items == 2 and r.stockouts_prevented == 1


def test_stockout_limit_is_exclusive_at_exact_ratio(spark):
    # Units 1, 1, 1 and 5: mean 2 and sample deviation exactly 2, a ratio of exactly 1.
    dd = demand(spark, [("2024-01-01", 7, 1), ("2024-01-02", 7, 1), ("2024-01-03", 7, 1), ("2024-01-04", 7, 5)])
    assert kpis.stockout_risk(dd, 1.0).first().high_variance_items == 0
    assert kpis.stockout_risk(dd, 0.999).first().high_variance_items == 1


def test_summary_for_one_store(spark, sf0001):
    from demandkit.plans import reports

    whole = reports.demand_summary(spark, sf0001).first()
    some_store = reports.daily_demand_by_place(spark, sf0001).select("place_id").first().place_id
    one = reports.demand_summary(spark, sf0001, place_id=some_store, last_n_days=30).first()
    assert 0 < one.total_quantity <= whole.total_quantity and one.last_date <= whole.last_date
