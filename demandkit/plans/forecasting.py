"""Feature, training, scoring and replenishment jobs over a folder of tables.

Training is the expensive step, so fitted models are kept for the life of the Spark application, for
as long as the input files stay the same; jobs that need a model reuse it, and a job that needs one
model trains only that one. The split model matrix is written once to the shared work folder and
read back, which cuts its lineage and lets lost executors recompute from files instead of from the
raw lines.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import catalog as cat
from demandkit.operators import features as ft
from demandkit.operators import models as mdl
from demandkit.operators import rankings
from demandkit.operators import replenishment as rp
from demandkit.operators.forecast import moving_average_forecast as _moving_average
from demandkit.plans import common
from demandkit.sources.tables import fresh_path, output_path, stored, table_path
from demandkit.sources.versions import current_version, fingerprint, make_current, new_version


@dataclass
class Forecaster:
    model: PipelineModel
    features: list[str]
    scale: list[tuple[str, float, float]]
    split: DataFrame
    split_path: str = ""

    @property
    def train(self) -> DataFrame:
        return self.split.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("is_test"))


#: Split rows, features and scaling of each input, and each single model fitted to them.
_PREPARED: dict[tuple, tuple[str, list[str], list[tuple[str, float, float]]]] = {}
_FITTED: dict[tuple, PipelineModel] = {}
_LOCK = threading.Lock()


def split_matrix(spark: SparkSession, folder: str, test_share: float = mdl.TEST_SHARE, seed: int = mdl.SEED) -> DataFrame:
    """The model matrix with ``is_test``, written to the work folder and read back."""
    return spark.read.parquet(_write_split(spark, folder, test_share, seed))


def _write_split(spark: SparkSession, folder: str, test_share: float, seed: int) -> str:
    matrix = ft.model_matrix(common.demand(spark, folder), common.catalog(spark, folder))
    path = fresh_path(spark, "model-matrix")
    mdl.train_test_split(matrix, test_share, seed).write.mode("overwrite").parquet(path)
    return path


def selected_features(scores: DataFrame) -> list[str]:
    """Names of the selected features in their original order (twelve rows at most)."""
    return [r["feature"] for r in scores.filter("selected").orderBy("position").select("feature").collect()]


def fit(
    spark: SparkSession,
    folder: str,
    forest: mdl.ForestParams = mdl.ForestParams(),
    boost: mdl.BoostParams = mdl.BoostParams(),
    seed: int = mdl.SEED,
    test_share: float = mdl.TEST_SHARE,
    k: int = mdl.SELECT_K,
    models: Sequence[str] = mdl.MODEL_NAMES,
    anew: bool = False,
) -> Forecaster:
    """The named models, fitted to the tables in ``folder``.

    Earlier fits are reused while the input files are unchanged, unless ``anew`` is set.
    """
    files = fingerprint(spark, table_path(folder, "pos_lines"), table_path(folder, "item_catalog"))
    matrix = (spark.sparkContext.applicationId, folder, files, seed, test_share, k)
    with _LOCK:
        if anew or matrix not in _PREPARED:
            split_path = _write_split(spark, folder, test_share, seed)
            train = spark.read.parquet(split_path).filter(~F.col("is_test"))
            features = selected_features(mdl.feature_scores(train, k))
            scale = [(r["feature"], r["mean"], r["std"]) for r in mdl.scale_parameters(train, features).collect()]
            _PREPARED[matrix] = split_path, features, scale
        split_path, features, scale = _PREPARED[matrix]
        split = spark.read.parquet(split_path)
        stages = []
        for name in models:
            key = (*matrix, forest, boost, name)
            if anew or key not in _FITTED:
                train = split.filter(~F.col("is_test"))
                _FITTED[key] = mdl.fit_forecaster(train, features, scale, forest, boost, seed, [name])
            stages += _FITTED[key].stages
        return Forecaster(PipelineModel(stages), features, scale, split, split_path)


# Features -------------------------------------------------------------------------------------

def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.calendar_features(common.demand(spark, folder), common.catalog(spark, folder))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.lag_features(common.demand(spark, folder))


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.rolling_features(common.demand(spark, folder))


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ft.model_matrix(common.demand(spark, folder), common.catalog(spark, folder))


def next_day_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.next_day_features(common.demand(spark, folder), common.catalog(spark, folder))


# Training and evaluation ----------------------------------------------------------------------

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    matrix = ft.model_matrix(common.demand(spark, folder), common.catalog(spark, folder))
    return mdl.train_test_split(matrix).select("date", "item_id", "is_test")


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    split = split_matrix(spark, folder)
    return mdl.feature_scores(split.filter(~F.col("is_test")))


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    split = split_matrix(spark, folder)
    train = split.filter(~F.col("is_test"))
    return mdl.scale_parameters(train, selected_features(mdl.feature_scores(train)))


def ensemble_scores(spark: SparkSession, folder: str) -> DataFrame:
    f = fit(spark, folder)
    return mdl.score(f.model, f.test, f.features)


def _one_model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    f = fit(spark, folder, models=[name])
    return mdl.single_model(mdl.score(f.model, f.test, f.features, models=[name]), name)


def linear_model(spark: SparkSession, folder: str) -> DataFrame:
    return _one_model(spark, folder, "linear_regression")


def forest_model(spark: SparkSession, folder: str) -> DataFrame:
    return _one_model(spark, folder, "random_forest")


def boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    return _one_model(spark, folder, "gradient_boosting")


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.forecast_metrics(ensemble_scores(spark, folder))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.model_leaderboard(forecast_metrics(spark, folder))


def forecast_backtest(
    spark: SparkSession, folder: str, forest: mdl.ForestParams = mdl.ForestParams(), boost: mdl.BoostParams = mdl.BoostParams()
) -> DataFrame:
    """Every forecast method's error per item on the latest fifth of the days, learned from the days before."""
    demand = stored(common.demand(spark, folder), "daily-demand")
    split = stored(mdl.split_by_date(stored(ft.model_matrix(demand, common.catalog(spark, folder)), "model-matrix")), "dated-split")
    model, features = fit_on(split.filter(~F.col("is_test")), forest, boost)
    return mdl.backtest(mdl.score(model, split.filter("is_test"), features), demand)


def fit_on(train: DataFrame, forest: mdl.ForestParams, boost: mdl.BoostParams) -> tuple[PipelineModel, list[str]]:
    """The three models and their features, all chosen, scaled and fitted on ``train`` alone."""
    features = selected_features(mdl.feature_scores(train))
    scale = [(r["feature"], r["mean"], r["std"]) for r in mdl.scale_parameters(train, features).collect()]
    return mdl.fit_forecaster(train, features, scale, forest, boost), features


def save_forecaster(f: Forecaster, metrics: DataFrame, path: str) -> None:
    """Write the pipeline (scaler and three models), the feature list and the metrics under ``path``."""
    spark = metrics.sparkSession
    f.model.write().overwrite().save(f"{path}/pipeline")
    spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(f.features)], "position int, feature string"
    ).write.mode("overwrite").parquet(f"{path}/features")
    spark.createDataFrame(f.scale, "feature string, mean double, std double").write.mode("overwrite").parquet(
        f"{path}/scaler"
    )
    metrics.write.mode("overwrite").parquet(f"{path}/metrics")


def load_forecaster(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """Read a saved forecaster; a part that is missing, unreadable or unlike the others raises."""
    path = current_version(spark, path)
    model = PipelineModel.load(f"{path}/pipeline")
    features = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    scaled = {r["feature"] for r in spark.read.parquet(f"{path}/scaler").collect()}
    measured = {r["model"] for r in spark.read.parquet(f"{path}/metrics").collect()}
    inputs = [s.getInputCols() for s in model.stages if isinstance(s, VectorAssembler)]
    expected = [[f"z_{f}" for f in features], features, features]
    if not features or inputs != expected or scaled != set(features) or measured != set(mdl.ALL_MODELS):
        raise ValueError(f"the parts of the forecaster at {path} do not belong together")
    return model, features


def save_load_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the fitted forecaster, load it in a new session and score the test rows again."""
    f = fit(spark, folder)
    target = out or output_path(spark, "forecaster")
    _publish(spark, f, mdl.forecast_metrics(mdl.score(f.model, f.test, f.features)), target)
    other = spark.newSession()
    model, features = load_forecaster(other, target)
    test = other.read.parquet(f.split_path).filter(F.col("is_test"))
    return mdl.score(model, test, features)


def _publish(spark: SparkSession, f: Forecaster, metrics: DataFrame, target: str) -> None:
    path = new_version(target)
    save_forecaster(f, metrics, path)
    make_current(spark, target, path)


def train_forecaster(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train end to end and report test metrics per model with the split sizes.

    The models replace those in ``out``, by default the work folder's ``published/forecaster``,
    where :func:`load_forecaster` finds them.
    """
    f = fit(spark, folder, anew=True)
    metrics = mdl.forecast_metrics(mdl.score(f.model, f.test, f.features))
    _publish(spark, f, metrics, out or output_path(spark, "forecaster"))
    sizes = f.split.agg(
        F.struct(
            F.count_if(~F.col("is_test")).cast("bigint").alias("train_rows"),
            F.count_if(F.col("is_test")).cast("bigint").alias("test_rows"),
        )
    ).scalar()
    return metrics.withColumn("train_rows", sizes["train_rows"]).withColumn("test_rows", sizes["test_rows"])


# Forecasts and replenishment ------------------------------------------------------------------

def moving_average_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _moving_average(common.demand(spark, folder))


def moving_average_forecast_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return _moving_average(common.demand_by_place(spark, folder), ("item_id", "place_id"))


def _components(spark: SparkSession, folder: str, use_models: bool = True) -> DataFrame:
    model = features = None
    if use_models:
        f = fit(spark, folder)
        model, features = f.model, f.features
    return rp.forecast_components(common.demand(spark, folder), common.catalog(spark, folder), model, features)


def demand_forecast(spark: SparkSession, folder: str, period: str = "daily") -> DataFrame:
    return rp.demand_forecast(_components(spark, folder), period)


def demand_forecast_by_place(spark: SparkSession, folder: str, period: str = "daily") -> DataFrame:
    """Forecast of every item in every store, by the chain-wide models."""
    return _forecast_by_place(spark, folder, common.demand_by_place(spark, folder), period)


def _forecast_by_place(spark: SparkSession, folder: str, demand: DataFrame, period: str) -> DataFrame:
    f, keys = fit(spark, folder), ("item_id", "place_id")
    return rp.demand_forecast(rp.forecast_components(demand, common.catalog(spark, folder), f.model, f.features, keys), period, keys)


def prep_suggestions_by_place(spark: SparkSession, folder: str, n: int = 20, safety_factor: float = 1.2) -> DataFrame:
    """What each store should prepare of its top-n sellers, for all stores at once."""
    forecast = _forecast_by_place(spark, folder, common.demand_by_place(spark, folder), "daily")
    return rp.prep_suggestions_by_place(forecast, common.names(spark, folder), n, safety_factor)


def reorder_points(spark: SparkSession, folder: str, lead_time_days: int = 3) -> DataFrame:
    return rp.reorder_points(demand_forecast(spark, folder, "daily"), lead_time_days)


def prep_suggestions(
    spark: SparkSession,
    folder: str,
    n: int = 20,
    safety_factor: float = 1.2,
    place_id: int | None = None,
    use_models: bool = True,
) -> DataFrame:
    """Preparation quantities for the top-n sellers; with ``place_id``, ranking and forecast use
    that store's demand only. Without models the daily forecast is the moving average."""
    if place_id is None:
        demand = common.demand(spark, folder)
    else:
        demand = common.demand_by_place(spark, folder).filter(F.col("place_id") == F.lit(place_id)).drop("place_id")
    model = features = None
    if use_models:
        f = fit(spark, folder)
        model, features = f.model, f.features
    comp = rp.forecast_components(demand, common.catalog(spark, folder), model, features)
    daily = rp.demand_forecast(comp, "daily")
    sellers = rankings.best_sellers(demand, common.names(spark, folder), n)
    return rp.prep_suggestions(sellers, daily, safety_factor)


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    names = cat.attach_item_names(common.demand(spark, folder), common.catalog(spark, folder))
    return rp.item_recommendations(_components(spark, folder), names)


def _request_components(spark: SparkSession, folder: str) -> DataFrame:
    f = fit(spark, folder)
    return rp.request_components(
        common.requests(spark, folder),
        common.demand(spark, folder),
        common.demand_by_place(spark, folder),
        common.catalog(spark, folder),
        f.model,
        f.features,
    )


def serve_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    return rp.serve_forecast_requests(_request_components(spark, folder))


def serve_reorder_requests(spark: SparkSession, folder: str) -> DataFrame:
    return rp.serve_reorder_requests(_request_components(spark, folder))
