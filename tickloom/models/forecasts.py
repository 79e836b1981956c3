"""Forecast next-move direction, wait time and bar volatility from trailing windows.

All three are linear models on a few scale-invariant features, so one model serves every symbol and
training takes only a few passes over the examples.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from tickloom.durations import HORIZON, SECOND, Ladder
from tickloom.functions.prices import clamp, is_constant, stable_stddev_samp
from tickloom.functions.times import (
    floor_time,
    timestamp_literal,
    shift_time,
    date_to_epoch_micros,
)
from tickloom.models.saved import ModelStore
from tickloom.operators.crossings import find_first_crossings
from tickloom.operators.measures import Crossing, Moments, Span, trailing_spans
from tickloom.operators.moves import first_move_direction
from tickloom.operators.scores import zscore_for_span
from tickloom.operators.slices import TimeSlices, measure_ticks
from tickloom.sources.storage import materialize


class Forecast(ABC):
    """Base class for models that predict one target from a tick archive."""

    history: Ladder
    kind: type[Model]

    @abstractmethod
    def examples(self, ticks: DataFrame) -> DataFrame:
        """Build examples with :meth:`features` as of ``event_time`` and a ``label`` available at ``known_at``."""

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return feature expressions by name, derived from the moments of the ``history`` windows."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return the estimator to fit."""

    @abstractmethod
    def report(self, df: DataFrame, *, is_fitted: bool) -> DataFrame:
        """Select the output columns from the examples, which include model predictions if ``is_fitted``."""

    def can_learn_from(self, examples: DataFrame) -> bool:
        return not examples.isEmpty()

    def fit(self, examples: DataFrame, cutoff_date: date, path: str) -> None:
        """Train and save a model using only data available before the start of ``cutoff_date``."""
        train_df = examples.filter(
            col("known_at") < timestamp_literal(date_to_epoch_micros(cutoff_date))
        )
        self._saved(path).fit(
            self.estimator(), train_df, is_learnable=self.can_learn_from(train_df)
        )

    def predict(self, examples: DataFrame, start_date: date, path: str) -> DataFrame:
        """Apply the saved model to the examples on or after ``start_date``."""
        inference_df = examples.filter(
            col("event_time") >= timestamp_literal(date_to_epoch_micros(start_date))
        )
        predictions = self._saved(path).transform(inference_df)
        return self.report(
            inference_df if predictions is None else predictions,
            is_fitted=predictions is not None,
        )

    def _saved(self, path: str) -> ModelStore:
        return ModelStore(path, self.kind, list(self.features()))

    def _feature_columns(self) -> list[Column]:
        return [
            value.cast("double").alias(name) for name, value in self.features().items()
        ]


class _NextMoveForecaster(Forecast):
    """Base class for predicting a property of each tick's first move from windows ending at that tick."""

    history = Ladder.parse("1s,5s,30s,5m")

    @abstractmethod
    def label(self) -> Column:
        """Return the label derived from ``higher_wait`` and ``lower_wait``, null where it is undefined."""

    def examples(self, ticks: DataFrame) -> DataFrame:
        trailing_moments = Moments(
            [Span.up_to(name, length) for name, length in self.history.lengths.items()]
        )
        slices = TimeSlices(
            ticks, [trailing_moments, Crossing([Span.after("wait", HORIZON)])]
        )
        if slices.is_dense():
            measured = measure_ticks(
                materialize(find_first_crossings(ticks, HORIZON)), [trailing_moments]
            )
        else:
            measured = slices.measure()
        known_at = shift_time("event_time", self._first_wait()).alias("known_at")
        return measured.select(
            "tick_id",
            "event_time",
            known_at,
            self.label().alias("label"),
            *self._feature_columns(),
        ).filter(isnotnull("label"))

    @staticmethod
    def _first_wait() -> Column:
        return least("higher_wait", "lower_wait", lit(HORIZON))


class DirectionForecaster(_NextMoveForecaster):
    """Predicts the probability that a tick's next move is up from its price z-scores."""

    kind = LogisticRegressionModel

    def label(self) -> Column:
        return when(first_move_direction() == "up", 1).when(
            first_move_direction() == "down", 0
        )

    def features(self) -> dict[str, Column]:
        scores = {
            f"z_{name}": coalesce(zscore_for_span(name), lit(0.0))
            for name in self.history.names
        }
        return {name: clamp(score, -4.0, 4.0) for name, score in scores.items()}

    def can_learn_from(self, examples: DataFrame) -> bool:
        return bool(examples.select(~is_constant("label")).first()[0])

    def estimator(self) -> Estimator:
        return LogisticRegression(regParam=0.001, tol=1e-5)

    def report(self, df: DataFrame, *, is_fitted: bool) -> DataFrame:
        probability = vector_to_array(col("probability"))[1] if is_fitted else lit(0.5)
        return df.select("tick_id", "label", probability.alias("p_higher"))


class WaitTimeForecaster(_NextMoveForecaster):
    """Predicts the seconds until the next price move from tick counts and whether the price has been flat."""

    kind = LinearRegressionModel

    def label(self) -> Column:
        return self._first_wait() / SECOND

    def features(self) -> dict[str, Column]:
        features = {}
        for name in self.history.names:
            activity = log(f"count_{name}")
            is_flat = (coalesce(f"std_{name}", lit(0.0)) == 0).cast("double")
            features |= {
                f"activity_{name}": activity,
                f"flat_{name}": is_flat,
                f"frozen_{name}": is_flat * activity,
            }
        return features

    def estimator(self) -> Estimator:
        return LinearRegression(solver="normal", regParam=0.05)

    def report(self, df: DataFrame, *, is_fitted: bool) -> DataFrame:
        max_seconds = HORIZON / SECOND
        seconds = (
            clamp(col("prediction"), 0.0, max_seconds)
            if is_fitted
            else lit(max_seconds)
        )
        return df.select(
            "tick_id", col("label").alias("wait_s"), seconds.alias("predicted_s")
        )


class VolatilityForecaster(Forecast):
    """Predicts a bar's volatility level, ``ln(1 + stddev in basis points)``, from the levels of earlier bars.

    Spikes make the distribution long-tailed, so the label is log-transformed again. On that scale,
    least squares approximates the median, which keeps the absolute error low.
    """

    history = Ladder.parse("30s,150s,15m,1h")
    kind = LinearRegressionModel

    _LEVEL_UNIT = 0.2
    # Corresponds to a level of 30, which no bar can reach. The cap keeps the inverse transform finite.
    _GREATEST_LABEL = 5.0

    def examples(self, ticks: DataFrame) -> DataFrame:
        bar_length = self.history.shortest
        bars = (
            ticks.groupBy(
                "symbol", floor_time("event_time", bar_length).alias("event_time")
            )
            .agg(
                log1p(10_000 * stable_stddev_samp("price") / avg("price")).alias(
                    "actual"
                )
            )
            .filter(isnotnull("actual"))
            .withColumn(
                "price",
                least(
                    log1p(col("actual") / self._LEVEL_UNIT), lit(self._GREATEST_LABEL)
                ),
            )
        )
        return measure_ticks(
            materialize(bars), [Moments(trailing_spans(self.history))]
        ).select(
            "symbol",
            "event_time",
            shift_time("event_time", bar_length - 1).alias("known_at"),
            "actual",
            col("price").alias("label"),
            *self._feature_columns(),
        )

    def features(self) -> dict[str, Column]:
        features = {}
        for name in self.history.names:
            # Means over few bars are less reliable, so shrink them toward the intercept.
            weight = col(f"count_{name}") / (col(f"count_{name}") + 2)
            features |= {
                f"trust_{name}": weight,
                f"level_{name}": weight * coalesce(f"avg_{name}", lit(0.0)),
            }
        return features

    def estimator(self) -> Estimator:
        return LinearRegression(solver="normal", regParam=0.005)

    def report(self, df: DataFrame, *, is_fitted: bool) -> DataFrame:
        label = (
            clamp(col("prediction"), 0.0, self._GREATEST_LABEL)
            if is_fitted
            else lit(0.0)
        )
        level = expm1(label) * self._LEVEL_UNIT
        return df.select(
            "symbol",
            col("event_time").alias("bar_start"),
            "actual",
            level.alias("forecast"),
        )


FORECASTERS: dict[str, Forecast] = {
    "direction": DirectionForecaster(),
    "wait-time": WaitTimeForecaster(),
    "volatility": VolatilityForecaster(),
}
