"""Store-level forecasts, recommendations and requests with models, on stores whose demand is known."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from demandkit.operators import models as mdl
from demandkit.plans import analytics, forecasting
from demandkit.sources.versions import current_version
from tests.builders import catalog, day_first, pos_lines

FIRST = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Forty days: item 1 sells 4 a day in store 7 and 10 a day in store 8; item 2 sold once, in store 8."""
    root = tmp_path_factory.mktemp("stores")
    rows = []
    for day in range(40):
        when = day_first((FIRST + dt.timedelta(days=day)).isoformat())
        rows += [{"order_id": 2 * day, "item_id": "1", "quantity": "4", "place_id": "7", "created_order": when}]
        rows += [{"order_id": 2 * day + 1, "item_id": "1", "quantity": "10", "place_id": "8", "created_order": when}]
    rows.append({"order_id": 99, "item_id": "2", "quantity": "3", "place_id": "8", "created_order": day_first("2024-02-09")})
    pos_lines(spark, rows).write.parquet(f"{root}/pos_lines.parquet")
    catalog(spark, [("1", "Porridge", 80), ("2", "Rusk", 1)]).write.parquet(f"{root}/item_catalog.parquet")
    requests = [(1, dt.datetime(2024, 3, 1), 1, "weekly", 7, 2), (2, dt.datetime(2024, 3, 1), 1, "daily", None, None), (3, dt.datetime(2024, 3, 1), 5, "daily", None, None)]
    schema = "request_id long, requested_at timestamp_ntz, item_id long, period string, place_id long, lead_time_days int"
    spark.createDataFrame(requests, schema).write.parquet(f"{root}/forecast_requests.parquet")
    return str(root)


@pytest.fixture(autouse=True)
def small_models(monkeypatch):
    """Constant demand needs no deep trees."""
    monkeypatch.setattr(forecasting.fit, "__defaults__", (mdl.ForestParams(3, 2), mdl.BoostParams(2, 2), *forecasting.fit.__defaults__[2:]))


def test_stores_are_forecast_apart(spark, folder):
    rows = {(r.item_id, r.place_id): r for r in forecasting.demand_forecast_by_place(spark, folder).collect()}
    assert set(rows) == {(1, 7), (1, 8), (2, 8)}
    assert (rows[1, 7].moving_average, rows[1, 8].moving_average, rows[2, 8].moving_average) == (4.0, 10.0, 3.0)
    for r in rows.values():
        assert r.ensemble == pytest.approx((r.linear_regression + r.random_forest + r.gradient_boosting) / 3, abs=0.02)


def test_each_store_prepares_its_own_quantity(spark, folder):
    daily = {(r.item_id, r.place_id): r.ensemble for r in forecasting.demand_forecast_by_place(spark, folder).collect()}
    for r in forecasting.prep_suggestions_by_place(spark, folder).collect():
        assert r.suggested_prep_quantity == max(1, math.ceil(daily[r.item_id, r.place_id] * 1.2))


def test_weekly_change_of_each_store(spark, folder):
    rows = [r for r in analytics.weekly_percent_change_by_place(spark, folder).collect() if r.item_id == 1]
    assert {(r.place_id, r.week_end): r.quantity for r in rows}[7, dt.date(2024, 1, 14)] == 28
    assert {r.pct_change for r in rows if dt.date(2024, 1, 7) < r.week_end <= dt.date(2024, 2, 4)} == {0.0}


def test_recommendations_flag_thin_history(spark, folder):
    rows = {r.item_id: r for r in forecasting.item_recommendations(spark, folder).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].sparse_history, rows[2].sparse_history) == (False, True)
    assert rows[1].weekly_forecast == pytest.approx(7 * rows[1].daily_forecast) and rows[1].reorder_point == math.ceil(4.5 * rows[1].daily_forecast)


def test_requests_are_answered_by_the_models(spark, folder):
    rows = {r.request_id: r for r in forecasting.serve_forecast_requests(spark, folder).collect()}
    assert rows[1].moving_average == 28.0 and rows[2].moving_average == 14.0 and rows[3].method_used == "no_data"
    assert rows[2].ensemble == pytest.approx(14.0, abs=0.5)
    points = {r.request_id: r.reorder_point for r in forecasting.serve_reorder_requests(spark, folder).collect()}
    assert points[2] in (63, 64) and points[3] == 0


def test_trained_forecaster_is_published_with_its_metrics(spark, folder, tmp_path):
    rows = forecasting.train_forecaster(spark, folder, str(tmp_path)).collect()
    assert {r.model for r in rows} == set(mdl.ALL_MODELS) and {r.train_rows + r.test_rows for r in rows} == {26}
    model, features = forecasting.load_forecaster(spark, str(tmp_path))
    assert len(features) == 10 and len(model.stages) > 3 and current_version(spark, str(tmp_path)) != str(tmp_path)
