"""Batch jobs for model training and inference."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.times import timestamp_literal, date_to_epoch_micros
from tickloom.models import regimes
from tickloom.models.forecasts import Forecast
from tickloom.sources.storage import materialize, write_table
from tickloom.sources.tables import read_scores, read_ticks


def fit_forecast(
    spark: SparkSession, forecast: Forecast, archive: str, model: str, before: date
) -> None:
    """Fit a forecaster on archived ticks before a UTC date and save the model."""
    ticks = read_ticks(spark, archive).filter(
        col("event_time") < timestamp_literal(date_to_epoch_micros(before))
    )
    forecast.fit(materialize(forecast.examples(ticks)), before, model)


def apply_forecast(
    spark: SparkSession,
    forecast: Forecast,
    archive: str,
    model: str,
    since: date,
    output: str,
) -> DataFrame:
    """Write a saved model's predictions for archived ticks on or after a UTC date."""
    lookback_start = timestamp_literal(
        date_to_epoch_micros(since) - forecast.history.longest
    )
    ticks = read_ticks(spark, archive).filter(col("event_time") >= lookback_start)
    return write_table(forecast.predict(forecast.examples(ticks), since, model), output)


def fit_regimes(spark: SparkSession, scores: str, model: str, count: int = 5) -> None:
    """Cluster stored scores into market regimes and save the centroids."""
    regimes.fit_regimes(
        materialize(regimes.build_regime_features(read_scores(spark, scores))),
        model,
        count,
    )


def assign_regimes(
    spark: SparkSession, scores: str, model: str, output: str
) -> DataFrame:
    """Assign each scored timestamp to the nearest saved regime centroid and write the result."""
    return write_table(
        regimes.assign_regimes(
            regimes.build_regime_features(read_scores(spark, scores)), model
        ),
        output,
    )
