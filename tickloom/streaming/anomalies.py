"""Online multivariate anomaly detection on each symbol's z-scores.

A single z-score measures how unusual a price is. This model measures how unusual the *combination*
of scores at one event time is for that symbol, such as a high short-window score with low
long-window scores. It keeps an exponentially weighted mean and covariance of the score vector and
computes each observation's Mahalanobis distance using only strictly earlier observations.

Real scores have heavier tails than a normal distribution, so the model also fits the tail of each
symbol's distances (peaks over threshold): the exceedance rate and mean excess over a fixed threshold.
Excesses are modeled as exponential, since a power-law tail becomes exponential on a log scale.
"""

from __future__ import annotations

from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    log1p,
    signum,
    timestamp_micros,
    unix_micros,
)

from tickloom.durations import DAY, DEFAULT_WINDOWS, Ladder, Micros
from tickloom.functions.prices import is_finite
from tickloom.functions.reshape import filter_window_entries
from tickloom.streaming.folds import (
    StatefulFold,
    FoldResult,
    aggregate,
    find_time_group_starts,
)

# Weight of the prior, in pseudo-observations of independent standard scores.
_PRIOR_INSTANTS = 5.0
_INSTANTS_PER_STEP = 512
# The tail threshold is the distance exceeded by this fraction of normally distributed vectors.
# The tail prior is weighted as _PRIOR_EXCESSES such exceedances.
_TAIL_FRACTION = 0.05
_PRIOR_EXCESSES = 2.0
# Cap each excess so that a few true anomalies can't mask later ones.
_MAX_EXCESS = 8.0


def detect_anomalies(
    messages: DataFrame,
    ladder: Ladder = DEFAULT_WINDOWS,
    false_alarm_rate: float = 1e-4,
    half_life_instants: int = 5_000,
    warm_up_instants: int = 20,
    max_idle: Micros = 7 * DAY,
) -> DataFrame:
    """Evaluate watermarked score messages at each event time that has a finite score for every window.

    ``distance`` is the Mahalanobis distance under the symbol's model of ``instants_learned`` earlier
    observations, and ``odd_window`` is the window least explained by the others. ``distance_limit`` is the
    threshold that the symbol's typical observations exceed at about ``false_alarm_rate``, and is never
    lower than for normally distributed scores. After warm-up, ``is_anomaly`` flags distances above it.
    A symbol's model is reset after ``max_idle`` without a complete observation.
    """

    def log_scaled_score(name: str) -> Column:
        max_score = array_max(
            F.filter(
                filter_window_entries("zscores", name)["zscore_price"],
                lambda score: is_finite(score),
            )
        )
        # Use a log scale so that one extreme score can't dominate the model.
        return (signum(max_score) * log1p(F.abs(max_score))).alias(f"z_{name}")

    vectors = messages.select(
        "symbol",
        unix_micros("event_time").alias("due"),
        *map(log_scaled_score, ladder.names),
        "received_at",
    )
    exceeds_limit = col("distance") > col("distance_limit")
    return (
        _AnomalyModel(ladder, false_alarm_rate, half_life_instants, max_idle)
        .apply(vectors)
        .withColumns(
            {
                "event_time": timestamp_micros("event_time"),
                "is_anomaly": exceeds_limit
                & (col("instants_learned") >= warm_up_instants),
            }
        )
    )


def _chi_quantile(dimensions: int, probability: float) -> float:
    """Approximate a quantile of the norm of a standard normal vector (Wilson-Hilferty)."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions
        * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3
    ) ** 0.5


class _AnomalyModel(StatefulFold):
    output = {
        "event_time": "bigint",
        "instants_learned": "bigint",
        "distance": "double",
        "distance_limit": "double",
        "odd_window": "string",
    }

    def __init__(
        self,
        ladder: Ladder,
        false_alarm_rate: float,
        half_life_instants: int,
        max_idle: Micros,
    ) -> None:
        self._false_alarm_rate = false_alarm_rate
        self._tail_start = _chi_quantile(len(ladder.names), 1 - _TAIL_FRACTION)
        self._normal_limit = _chi_quantile(len(ladder.names), 1 - false_alarm_rate)
        self._normal_excess = (
            _chi_quantile(len(ladder.names), 1 - _TAIL_FRACTION / np.e)
            - self._tail_start
        )
        self._max_idle = max_idle
        self._windows = np.array(ladder.names)
        self._coordinates = [f"z_{name}" for name in ladder.names]
        self._fading = 0.5 ** (1 / half_life_instants)
        self.record = np.dtype(
            [("due", "<i8"), *((name, "<f8") for name in self._coordinates)]
        )
        # ``products`` sums the outer products of (1, scores): total weight, sums and second moments in one matrix.
        size = len(ladder.names) + 1
        # ``tail`` accumulates the observation count, exceedance count and total excess.
        sum_fields = [("products", "<f8", (size, size)), ("tail", "<f8", (3,))]
        self.memory = np.dtype([("expires", "<i8"), ("learned", "<i8"), *sum_fields])

    def condense(self, rows: pa.Table) -> pa.Table:
        return aggregate(
            rows,
            ["symbol", "due"],
            **{name: (name, "max") for name in self._coordinates},
        )

    def advance(
        self, finalized: np.ndarray, state: np.ndarray, since: int, until: int
    ) -> FoldResult:
        starts = find_time_group_starts(finalized)
        vectors = np.column_stack(
            [np.fmax.reduceat(finalized[name], starts) for name in self._coordinates]
        )
        is_complete = ~np.isnan(vectors).any(axis=1)
        times = finalized["due"][starts][is_complete]
        vectors = vectors[is_complete]
        model = state.copy() if len(state) else np.zeros(1, self.memory)
        expiries = np.append(
            model["expires"] if len(state) else since, times + self._max_idle
        )
        needs_reset = times > expiries[:-1]
        step_starts = np.flatnonzero(
            needs_reset | (np.arange(len(times)) % _INSTANTS_PER_STEP == 0)
        )
        results = []
        for start, end in pairwise([*step_starts, len(times)]):
            if needs_reset[start]:
                model = np.zeros(1, self.memory)
            results.append(
                {
                    "event_time": times[start:end],
                    **self._judge_and_learn(model[0], vectors[start:end]),
                }
            )
        model["expires"] = expiries[-1]
        return FoldResult(results, model[model["expires"] > until], expiries[-1])

    def _judge_and_learn(
        self, model: np.void, vectors: np.ndarray
    ) -> dict[str, np.ndarray]:
        augmented = np.column_stack([np.ones(len(vectors)), vectors])
        products = self._fading_sums(
            model["products"], np.einsum("ni,nj->nij", augmented, augmented)
        )
        observation_counts = model["learned"] + np.arange(len(vectors))
        model["learned"], model["products"] = observation_counts[-1] + 1, products[-1]

        prev_moments = products[:-1] + _PRIOR_INSTANTS * np.eye(augmented.shape[1])
        prev_moments /= prev_moments[:, :1, :1]
        mean = prev_moments[:, 0, 1:]
        precision = np.linalg.inv(
            prev_moments[:, 1:, 1:] - np.einsum("ni,nj->nij", mean, mean)
        )
        weighted_residuals = np.einsum("nij,nj->ni", precision, vectors - mean)
        distances = np.sqrt(np.einsum("ni,ni->n", weighted_residuals, vectors - mean))
        return {
            "instants_learned": observation_counts,
            "distance": distances,
            "distance_limit": self._limit_and_learn(model, distances),
            "odd_window": self._windows[
                np.argmax(
                    weighted_residuals**2 / np.einsum("nii->ni", precision), axis=1
                )
            ],
        }

    def _limit_and_learn(self, model: np.void, distances: np.ndarray) -> np.ndarray:
        """Compute each distance's limit from strictly earlier distances, and update the tail statistics."""
        excesses = np.clip(distances - self._tail_start, 0, _MAX_EXCESS)
        sums = self._fading_sums(
            model["tail"],
            np.column_stack([np.ones(len(excesses)), excesses > 0, excesses]),
        )
        model["tail"] = sums[-1]
        prior = _PRIOR_EXCESSES * np.array([1 / _TAIL_FRACTION, 1, self._normal_excess])
        total_count, tail_count, excess_sum = (sums[:-1] + prior).T
        fitted_limit = self._tail_start + excess_sum / tail_count * np.log(
            tail_count / total_count / self._false_alarm_rate
        )
        return np.maximum(fitted_limit, self._normal_limit)

    def _fading_sums(self, initial: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return ``initial`` followed by the exponentially decayed running sum after each term."""
        decay = (self._fading ** np.arange(len(terms) + 1)).reshape(
            -1, *[1] * initial.ndim
        )
        return np.cumsum(np.concatenate([[initial], terms]) / decay, axis=0) * decay
