"""The global daily-demand forecaster: split, feature selection, scaling, three MLlib regressors,
scoring and evaluation.

Everything that touches rows runs as Spark jobs. Only model metadata reaches the driver: the
twelve feature scores and the scaling constants of the chosen features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.features import FEATURE_COLUMNS

MODEL_NAMES = ("linear_regression", "random_forest", "gradient_boosting")
ALL_MODELS = MODEL_NAMES + ("ensemble",)
TEST_SHARE = 0.2
SEED = 42
SELECT_K = 10
#: Memory that each task may take for node statistics while a random forest grows.
FOREST_TASK_MB = 256
_HASH_BUCKETS = 1_000_000


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 100
    max_depth: int = 12


@dataclass(frozen=True)
class BoostParams:
    rounds: int = 100
    max_depth: int = 8
    learning_rate: float = 0.1
    # Fewest training rows per leaf: the usual gradient-boosting default of 20, which keeps deep
    # trees from fitting single noisy days.
    min_rows_per_leaf: int = 20


def train_test_split(matrix: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``is_test`` from a seeded hash of (item_id, date): reproducible and independent of
    partitioning or row order."""
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), "item_id", "date"), F.lit(_HASH_BUCKETS))
    return matrix.withColumn("is_test", bucket < F.lit(int(round(test_share * _HASH_BUCKETS))))


def split_by_date(matrix: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Adds ``is_test``: true on the latest ``test_share`` of the dates (rounded down), so tests lie in the future."""
    dates = matrix.select("date").distinct()
    latest = int(dates.count() * test_share + 1e-9)
    if not latest:
        return matrix.withColumn("is_test", F.lit(False))
    first = dates.orderBy(F.desc("date")).limit(latest).agg(F.min("date")).first()[0]
    return matrix.withColumn("is_test", F.col("date") >= F.lit(first))


def _zero_filled(df: DataFrame, features) -> DataFrame:
    return df.fillna(0.0, subset=list(features))


def feature_scores(train: DataFrame, k: int = SELECT_K, features=FEATURE_COLUMNS) -> DataFrame:
    """Univariate regression F score of each feature against quantity on training rows, in one
    aggregate pass; ``selected`` marks the k best (ties by position), all when there are <= k."""
    train = _zero_filled(train, features)
    y = F.col("quantity").cast("double")
    # Pearson r as covariance over the product of deviations; a constant feature has zero
    # deviation and gets no r (score 0) instead of a division by zero.
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.try_divide(F.covar_pop(F.col(f), y), F.stddev_pop(F.col(f)) * F.stddev_pop(y)).alias(f"r_{i}")
            for i, f in enumerate(features)
        ],
    )
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"), F.col(f"r_{i}").alias("r"))
            for i, f in enumerate(features)
        ]
    )
    per = stats.select("n", F.explode(rows).alias("x")).select("n", "x.*")
    r2 = F.col("r") * F.col("r")
    f_score = (
        F.when(F.col("r").isNull() | F.isnan("r"), F.lit(0.0))
        .when(r2 >= 1.0, F.lit(float("inf")))
        .otherwise(r2 / (F.lit(1.0) - r2) * (F.col("n") - 2))
    )
    scored = per.select(F.col("position").cast("int"), "feature", f_score.alias("f_score"))
    pick = F.row_number().over(Window.orderBy(F.desc("f_score"), "position"))
    selected = F.lit(True) if len(features) <= k else (pick <= k)
    return scored.withColumn("selected", selected).orderBy("position")


def scale_parameters(train: DataFrame, features) -> DataFrame:
    """Training mean and population standard deviation of each feature."""
    train = _zero_filled(train, features)
    agg = train.agg(
        *[F.avg(F.col(f)).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.col(f)).alias(f"s_{i}") for i, f in enumerate(features)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f"m_{i}").alias("mean"), F.col(f"s_{i}").alias("std"))
            for i, f in enumerate(features)
        ]
    )
    return agg.select(F.explode(rows).alias("x")).select("x.*")


def _scaler_stage(params: list[tuple[str, float, float]]) -> SQLTransformer:
    cols = []
    for name, mean, std in params:
        if std and std > 0:
            cols.append(f"(`{name}` - {mean!r}) / {std!r} AS `z_{name}`")
        else:
            cols.append(f"(`{name}` - {mean!r}) AS `z_{name}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")


def forecaster_pipeline(
    features: list[str],
    scale: list[tuple[str, float, float]],
    forest: ForestParams = ForestParams(),
    boost: BoostParams = BoostParams(),
    seed: int = SEED,
    models: Sequence[str] = MODEL_NAMES,
) -> Pipeline:
    """A pipeline of the named regressors: z-scored least squares, and a random forest and
    gradient-boosted trees on the unscaled features."""
    stages = {
        "linear_regression": [
            _scaler_stage(scale),
            VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="_zfeatures"),
            LinearRegression(
                featuresCol="_zfeatures",
                labelCol="quantity",
                predictionCol="_linear_regression",
                regParam=0.0,
                elasticNetParam=0.0,
                solver="normal",
                standardization=False,
            ),
        ],
        "random_forest": [
            VectorAssembler(inputCols=list(features), outputCol="_forest_features"),
            RandomForestRegressor(
                featuresCol="_forest_features",
                labelCol="quantity",
                predictionCol="_random_forest",
                numTrees=forest.num_trees,
                maxDepth=forest.max_depth,
                featureSubsetStrategy="all",
                seed=seed,
                # Every task of an executor keeps statistics of its own for a batch of tree nodes, up
                # to this size and outside the memory that Spark manages. The size only decides how
                # many passes over the data a level takes: the trees are the same.
                maxMemoryInMB=FOREST_TASK_MB,
                cacheNodeIds=True,
            ),
        ],
        "gradient_boosting": [
            VectorAssembler(inputCols=list(features), outputCol="_boosting_features"),
            GBTRegressor(
                featuresCol="_boosting_features",
                labelCol="quantity",
                predictionCol="_gradient_boosting",
                maxIter=boost.rounds,
                maxDepth=boost.max_depth,
                stepSize=boost.learning_rate,
                minInstancesPerNode=boost.min_rows_per_leaf,
                lossType="squared",
                seed=seed,
            ),
        ],
    }
    return Pipeline(stages=[stage for name in models for stage in stages[name]])


def fit_forecaster(
    train: DataFrame, features: list[str], scale, forest=ForestParams(), boost=BoostParams(), seed=SEED, models=MODEL_NAMES
) -> PipelineModel:
    data = _zero_filled(train, features).withColumn("quantity", F.col("quantity").cast("double"))
    return forecaster_pipeline(features, scale, forest, boost, seed, models).fit(data)


def score(
    model: PipelineModel, rows: DataFrame, features: list[str], keep=("date", "item_id", "quantity"), models=MODEL_NAMES
) -> DataFrame:
    """The floored predictions of the named models and their mean for each row; missing features are 0."""
    data = rows
    for f in features:
        if f not in data.columns:
            data = data.withColumn(f, F.lit(0.0))
    out = model.transform(_zero_filled(data, features))
    scored = out.select(*keep, *[F.greatest(F.col(f"_{m}"), F.lit(0.0)).alias(m) for m in models])
    total = reduce(lambda left, right: left + right, [F.col(m) for m in models])
    return scored.withColumn("ensemble", total / float(len(models)))


def single_model(scores: DataFrame, name: str) -> DataFrame:
    return scores.select("date", "item_id", "quantity", F.col(name).alias("prediction"))


def forecast_metrics(scores: DataFrame, models=ALL_MODELS) -> DataFrame:
    """Test MAE, RMSE and R-squared (1 - SSE / SST about the test mean) per model."""
    long = scores.select(
        F.col("quantity").cast("double").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("p")) for m in models])).alias("x"),
    ).select("y", "x.model", "x.p")
    mean_y = scores.agg(F.avg(F.col("quantity").cast("double"))).scalar()
    err = long.withColumn("mean_y", mean_y)
    agg = err.groupBy("model").agg(
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"),
        F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
        F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"),
        F.sum((F.col("y") - F.col("mean_y")) ** 2).alias("sst"),
    )
    r2 = F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).otherwise(F.lit(0.0))
    return agg.select("model", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def backtest(scores: DataFrame, demand: DataFrame, window: int = 14) -> DataFrame:
    """Mean absolute error of every method on each item's scored rows, and the method with the smallest.

    ``scores`` holds predictions for days that no model has seen. The moving average of a day is the mean of the
    item's ``window`` demand rows before it. Ties go to the first method in the order of the columns.
    """
    before = Window.partitionBy("item_id").orderBy("date").rowsBetween(-window, -1)
    average = demand.select("date", "item_id", F.avg(F.col("quantity").cast("double")).over(before).alias("moving_average"))
    methods = (*ALL_MODELS, "moving_average")
    errors = scores.join(average, ["date", "item_id"]).groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_days"),
        F.sum("quantity").cast("bigint").alias("actual_units"),
        *[F.avg(F.abs(F.col("quantity") - F.col(m))).alias(f"mae_{m}") for m in methods],
    )
    ranked = F.array(*[F.struct(F.col(f"mae_{m}").alias("mae"), F.lit(i).alias("place"), F.lit(m).alias("name")) for i, m in enumerate(methods)])
    return errors.withColumn("best_method", F.array_min(ranked).getField("name"))


def model_leaderboard(metrics: DataFrame) -> DataFrame:
    """Best model by lowest MAE and by highest R-squared, values rounded half-even to 4 decimals."""
    by_mae = metrics.orderBy("mae", "model").limit(1).select(
        F.lit("mae").alias("criterion"), "model", F.bround("mae", 4).alias("value")
    )
    by_r2 = metrics.orderBy(F.desc("r2"), "model").limit(1).select(
        F.lit("r2").alias("criterion"), "model", F.bround("r2", 4).alias("value")
    )
    return by_mae.unionByName(by_r2)
