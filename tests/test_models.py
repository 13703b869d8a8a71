"""Forecaster mechanics on a synthetic series with a known linear signal."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.operators import models as mdl
from demandkit.operators.features import FEATURE_COLUMNS
from demandkit.plans.forecasting import Forecaster, load_forecaster, save_forecaster

SMALL_FOREST = mdl.ForestParams(num_trees=8, max_depth=4)
SMALL_BOOST = mdl.BoostParams(rounds=6, max_depth=3, learning_rate=0.1)


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(3000):
        feats = rng.normal(size=len(FEATURE_COLUMNS))
        feats[2] = float(i % 2)
        q = int(round(max(0.0, 5 + 2.0 * feats[5] - 1.5 * feats[0] + rng.normal() * 0.5)))
        rows.append((i % 50, i, q, *[float(x) for x in feats]))
    cols = ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    df = spark.createDataFrame(rows, f"item_id long, day long, quantity long, {cols}")
    return df.withColumn("date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day").cast("int"))).drop("day")


def test_split_is_reproducible_and_near_share(matrix):
    a = mdl.train_test_split(matrix).select("item_id", "date", "is_test")
    b = mdl.train_test_split(matrix.repartition(7)).select("item_id", "date", "is_test")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter("is_test").count() / a.count()
    assert abs(share - 0.2) < 0.03


def test_feature_scores(matrix, spark):
    split = mdl.train_test_split(matrix)
    scores = mdl.feature_scores(split.filter(~F.col("is_test")), 10).collect()
    assert [r.position for r in scores] == list(range(1, 13))
    assert sum(r.selected for r in scores) == 10
    best = max(scores, key=lambda r: r.f_score)
    assert best.feature == FEATURE_COLUMNS[5]
    const = spark.createDataFrame([(1.0, 3), (1.0, 4), (1.0, 5)], "x double, quantity long")
    assert mdl.feature_scores(const, 1, ("x",)).first().f_score == 0.0


def test_linear_matches_least_squares_and_ensemble_is_mean(matrix, tmp_path_factory):
    split = mdl.train_test_split(matrix).cache()
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    features = [r.feature for r in mdl.feature_scores(train).filter("selected").orderBy("position").collect()]
    scale = [(r.feature, r.mean, r.std) for r in mdl.scale_parameters(train, features).collect()]
    model = mdl.fit_forecaster(train, features, scale, SMALL_FOREST, SMALL_BOOST)
    scores = mdl.score(model, test, features).orderBy("item_id", "date").toPandas()

    tr = train.toPandas()
    te = test.orderBy("item_id", "date").toPandas()
    x = np.column_stack([np.ones(len(tr)), tr[features].to_numpy()])
    coef, *_ = np.linalg.lstsq(x, tr["quantity"].to_numpy(dtype=float), rcond=None)
    want = np.maximum(0.0, np.column_stack([np.ones(len(te)), te[features].to_numpy()]) @ coef)
    assert np.allclose(scores["linear_regression"].to_numpy(), want, rtol=1e-6, atol=1e-6)

    for c in mdl.ALL_MODELS:
        assert (scores[c] >= 0).all()
    mean = (scores["linear_regression"] + scores["random_forest"] + scores["gradient_boosting"]) / 3
    assert np.allclose(scores["ensemble"], mean, rtol=0, atol=1e-12)

    metrics = {r.model: r for r in mdl.forecast_metrics(mdl.score(model, test, features)).collect()}
    y = te["quantity"].to_numpy(dtype=float)
    p = scores["linear_regression"].to_numpy()
    assert math.isclose(metrics["linear_regression"].mae, float(np.mean(np.abs(y - p))), rel_tol=1e-9)
    r2 = 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2)
    assert math.isclose(metrics["linear_regression"].r2, float(r2), rel_tol=1e-9)
    board = {r.criterion: r.model for r in mdl.model_leaderboard(mdl.forecast_metrics(mdl.score(model, test, features))).collect()}
    assert set(board) == {"mae", "r2"}

    path = str(tmp_path_factory.mktemp("forecaster"))
    save_forecaster(Forecaster(model, features, scale, split), mdl.forecast_metrics(mdl.score(model, test, features)), path)
    loaded, loaded_features = load_forecaster(split.sparkSession, path)
    assert loaded_features == features
    again = mdl.score(loaded, test, loaded_features).orderBy("item_id", "date").toPandas()
    assert (again[list(mdl.ALL_MODELS)].to_numpy() == scores[list(mdl.ALL_MODELS)].to_numpy()).all()


def test_loading_a_missing_model_fails(spark):
    with pytest.raises(Exception):
        load_forecaster(spark, tempfile.mkdtemp(prefix="no-model-"))


def test_a_forest_leaves_memory_to_the_other_tasks_of_an_executor(spark):
    forest = mdl.forecaster_pipeline(["a"], [], models=["random_forest"]).getStages()[-1]
    assert forest.getMaxMemoryInMB() <= 256
