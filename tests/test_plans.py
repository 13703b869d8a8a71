"""Plan checks: every report stays inside the JVM and reads only the columns it needs."""

from __future__ import annotations

import pytest

from demandkit.plans import analytics, clearance, forecasting, reports

JOBS = [
    reports.daily_demand,
    reports.best_sellers,
    reports.slow_movers,
    reports.demand_history,
    analytics.channel_mix,
    analytics.mix_shares,
    analytics.item_pnl,
    analytics.waste_risk,
    analytics.headline_facts,
    analytics.percent_change,
    clearance.copurchase_counts,
    clearance.frequent_pairs,
    clearance.smart_bundles,
    clearance.surprise_bag_contents,
    forecasting.model_matrix,
    forecasting.next_day_features,
    forecasting.moving_average_forecast,
]


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_pruned_scans(spark, sf0001, capsys, job):
    plan = _plan(job(spark, sf0001), capsys)
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    for line in plan.splitlines():
        if line.startswith("ReadSchema") and "created_order" in line:
            # Raw line scans read the few columns a report needs, never the whole export.
            assert "exported_at" not in line
    assert "CartesianProduct" not in plan


def test_daily_demand_aggregates_before_the_shuffle(spark, sf0001, capsys):
    plan = _plan(reports.daily_demand(spark, sf0001), capsys)
    assert "partial_sum" in plan


def test_command_line_lists_every_job():
    from demandkit.__main__ import jobs

    names = set(jobs())
    for name in ("best_sellers", "publish_marts", "train_forecaster", "smart_bundles", "serve_forecast_requests"):
        assert name in names
    assert not any(n.startswith("_") for n in names)


def test_date_range_reaches_the_parquet_scan(spark, sf0001, capsys, tmp_path):
    from demandkit.operators.cleaning import clean_order_lines, filter_date_range
    from demandkit.sources.tables import read_pos_lines

    path = str(tmp_path / "clean")
    clean_order_lines(read_pos_lines(spark, sf0001)).write.parquet(path)
    stored = spark.read.parquet(path)
    plan = _plan(filter_date_range(stored, "2022-01-01", "2022-03-31"), capsys)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "order_date" in pushed and "GreaterThanOrEqual" in pushed and "LessThan" in pushed
