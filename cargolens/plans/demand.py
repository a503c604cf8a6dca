"""Demand forecasting jobs over a tables folder.

The training frame (one row per series and day) is checkpointed to the
shared folder once per job: it feeds the fit, the hold-out scoring and the
forecast seed, and it is small (series x days), so materialising it is cheap
and keeps the plans short.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import evaluation, forecast, series
from cargolens.operators.delivery import GBT_PARAMS, feature_importance
from cargolens.operators.series import DEMAND_FEATURES
from cargolens.plans.models import fit_or_load, model_key, store_table
from cargolens.plans.tables import clean_lines, raw_feed

DEFAULT_HORIZON = 90


def daily_demand(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    return series.daily_demand(clean_lines(spark, tables_dir), category)


def demand_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.demand_lags(daily_demand(spark, tables_dir))


def demand_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.demand_rolling(daily_demand(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.calendar_features(daily_demand(spark, tables_dir))


def cyclical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.cyclical_features(daily_demand(spark, tables_dir))


def demand_training_frame(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    return series.demand_training_frame(daily_demand(spark, tables_dir, category))


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.chronological_split(demand_training_frame(spark, tables_dir))


def forecast_seed(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    return series.forecast_seed(demand_training_frame(spark, tables_dir), horizon)


def _frame(spark: SparkSession, tables_dir: str, category: str | None) -> tuple[DataFrame, DataFrame]:
    frame = demand_training_frame(spark, tables_dir, category).checkpoint(eager=True)
    return frame, series.chronological_split(frame)


def _model_key(spark: SparkSession, tables_dir: str, category: str | None, params: dict | None) -> str:
    settings = {"category": category, **GBT_PARAMS, **(params or {}), "features": DEMAND_FEATURES}
    return model_key("demand", raw_feed(spark, tables_dir), settings)


def demand_model(
    spark: SparkSession, tables_dir: str, category: str | None = None, params: dict | None = None
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The fitted demand model (stored and reused), with the frame and split it used."""
    frame, split = _frame(spark, tables_dir, category)
    key = _model_key(spark, tables_dir, category, params)
    model = fit_or_load(spark, key, lambda: forecast.train_demand_model(frame, split, category, params))
    return model, frame, split


def train_demand_model(spark: SparkSession, tables_dir: str, category: str | None = None, params: dict | None = None) -> DataFrame:
    """Hold-out (series, order_date, label, prediction) of the fitted demand model."""
    model, frame, split = demand_model(spark, tables_dir, category, params)
    return forecast.demand_predictions(model, frame, split, category)


def demand_model_evaluation(spark: SparkSession, tables_dir: str, category: str | None = None, params: dict | None = None) -> DataFrame:
    """Per series hold-out MAE, RMSE, R squared and MAPE of the demand model.

    Same-day measures and rolling windows include the labelled day, so these
    scores overstate true forecast skill.
    """
    return evaluation.regression_metrics(train_demand_model(spark, tables_dir, category, params))


def demand_feature_importance(spark: SparkSession, tables_dir: str, n: int = 15, params: dict | None = None) -> DataFrame:
    """The demand model's top n features; importances are normalised over the 29 demand features."""
    model, _, _ = demand_model(spark, tables_dir, None, params)
    return feature_importance(model, DEMAND_FEATURES, spark, n)


def _store_scores(spark: SparkSession, tables_dir: str, category: str | None, params: dict | None, predictions: DataFrame) -> DataFrame:
    return store_table(evaluation.regression_metrics(predictions), f"{_model_key(spark, tables_dir, category, params)}-scores")


def forecast_scores(spark: SparkSession, tables_dir: str, category: str | None = None, params: dict | None = None) -> DataFrame:
    """Per series hold-out errors of the model behind :func:`demand_forecast`, as that job stored them."""
    return _store_scores(spark, tables_dir, category, params, train_demand_model(spark, tables_dir, category, params))


def demand_forecast(
    spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON, category: str | None = None, params: dict | None = None
) -> DataFrame:
    """(series, date, predicted_demand) for the H days after each series' last day.

    The model is the one fitted on the first 80% of each series. Its scores on
    the remaining days are computed and kept with it: :func:`forecast_scores`.
    """
    model, frame, split = demand_model(spark, tables_dir, category, params)
    _store_scores(spark, tables_dir, category, params, forecast.demand_predictions(model, frame, split, category))
    return forecast.model_forecast(series.forecast_seed(frame, horizon), model)


def forecast_backtest(
    spark: SparkSession, tables_dir: str, days_back: Sequence[int] = (90, 60, 30), horizon: int = 30, params: dict | None = None
) -> DataFrame:
    """How good forecasts made at past dates were, beside a naive forecast of last week's demand.

    For each cutoff a model is fitted on the rows up to it and forecasts the days after it. Every
    feature looks back, so the rows of one training frame serve all cutoffs. The fits run at the
    same time; each is stored, so a restarted job only repeats those that are missing.
    """
    daily = daily_demand(spark, tables_dir).checkpoint(eager=True)
    frame = series.demand_training_frame(daily).checkpoint(eager=True)
    first, last = frame.agg(F.min("order_date")).first()[0], daily.agg(F.max("order_date")).first()[0]
    cutoffs = [last - timedelta(days=days) for days in days_back] if first else []
    cutoffs = [cutoff for cutoff in cutoffs if cutoff >= first]
    key = _model_key(spark, tables_dir, None, params)

    def forecasts(cutoff: date) -> DataFrame:
        past = frame.where(F.col("order_date") <= F.lit(cutoff))
        model = fit_or_load(spark, f"{key}-to-{cutoff}", lambda: forecast.fit_demand_model(past, params=params))
        seed = series.forecast_seed(past, horizon, after=cutoff)
        naive = forecast.recursive_forecast(seed, forecast.last_week).withColumnRenamed("predicted_demand", "naive_demand")
        return forecast.model_forecast(seed, model).join(naive, ["series", "date"]).withColumn("cutoff", F.lit(cutoff))

    with ThreadPoolExecutor(max(len(cutoffs), 1)) as at_once:
        made = list(at_once.map(forecasts, cutoffs))
    none = spark.createDataFrame([], "series string, date date, predicted_demand double, naive_demand double, cutoff date")
    return forecast.forecast_skill(reduce(DataFrame.unionByName, made, none), daily)


def category_forecast_report(spark: SparkSession, tables_dir: str, horizon_days: int = 30, rounds: int = GBT_PARAMS["maxIter"]) -> DataFrame:
    """Outlook and hold-out errors of every category, each from a model of its own.

    The last fifth of a series' days is held out of its fit and scored. Unlike the pooled model of
    :func:`demand_forecast`, no category's lines can change another's forecast.
    """
    frame, split = _frame(spark, tables_dir, None)
    seed = series.forecast_seed(frame, horizon_days)
    made = forecast.separate_forecasts(frame, split, seed, rounds).checkpoint(eager=True)
    scores = evaluation.regression_metrics(made.where("label is not null"))
    ahead = made.where("label is null").select("series", "date", F.col("prediction").alias("predicted_demand"))
    outlook = forecast.forecast_summary(ahead, scores).drop("mae", "rmse", "r2")
    return outlook.join(scores, "series").select(
        "series",
        F.lit(horizon_days).cast("int").alias("horizon_days"),
        *["n_test", "mae", "rmse", "r2", "mape"],
        *["avg_predicted_demand", "total_predicted_demand", "peak_demand", "peak_date"],
    )
