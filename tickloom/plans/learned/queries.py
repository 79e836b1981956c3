"""Named queries that fit and save a model, then run inference with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import regimes
from tickloom.models.forecasts import (
    DirectionForecaster,
    Forecast,
    VolatilityForecaster,
    WaitTimeForecaster,
)
from tickloom.operators.archive import get_latest_date
from tickloom.sources.storage import materialize, scratch_folder
from tickloom.sources.tables import Tables


def _predict_latest_date(forecast: Forecast, ticks: DataFrame) -> DataFrame:
    """Train on ticks before the latest date and return predictions for that date."""
    latest_date = get_latest_date(ticks)
    model_path = scratch_folder(ticks.sparkSession)
    examples = materialize(forecast.examples(ticks))
    forecast.fit(examples, latest_date, model_path)
    return forecast.predict(examples, latest_date, model_path)


def direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of an up move for each tick on the latest date whose next move is up or down."""
    return _predict_latest_date(DirectionForecaster(), Tables(spark, folder).ticks())


def wait_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted seconds until the next price move for each tick on the latest date."""
    return _predict_latest_date(WaitTimeForecaster(), Tables(spark, folder).ticks())


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and forecast volatility level for each 30-second bar on the latest date."""
    return _predict_latest_date(VolatilityForecaster(), Tables(spark, folder).ticks())


def zscore_regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each timestamp with a complete set of scores to one of five market regimes."""
    features = materialize(
        regimes.build_regime_features(Tables(spark, folder).scores())
    )
    model_path = scratch_folder(spark)
    regimes.fit_regimes(features, model_path)
    return regimes.assign_regimes(features, model_path)
