"""Market regime detection using k-means clustering of per-timestamp z-score vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.durations import DEFAULT_WINDOWS, Ladder
from tickloom.functions.prices import clamp
from tickloom.models.saved import ModelStore
from tickloom.operators.stored_scores import INSTANT_KEYS, build_score_vectors


def build_regime_features(
    scores: DataFrame, windows: Ladder = DEFAULT_WINDOWS, max_zscore: float = 5.0
) -> DataFrame:
    """Return the vectors with a z-score for every window, clamped so that spikes do not form their own cluster."""
    clamped_scores = {
        f"z_{name}": clamp(col(f"z_{name}"), -max_zscore, max_zscore)
        for name in windows.names
    }
    return build_score_vectors(scores, windows).dropna().withColumns(clamped_scores)


def fit_regimes(features: DataFrame, path: str, num_regimes: int = 5) -> None:
    """Fit and save a k-means model with ``num_regimes`` clusters."""
    _saved(features, path).fit(
        KMeans(k=num_regimes, seed=1, maxIter=50, tol=0.01),
        features,
        is_learnable=not features.isEmpty(),
    )


def assign_regimes(features: DataFrame, path: str) -> DataFrame:
    """Add ``regime``, the index of the nearest centroid in the saved model."""
    predictions = _saved(features, path).transform(features)
    if predictions is None:
        return features.withColumn("regime", lit(0))
    return predictions.select(*features.columns, col("prediction").alias("regime"))


def _saved(features: DataFrame, path: str) -> ModelStore:
    return ModelStore(path, KMeansModel, features.drop(*INSTANT_KEYS).columns)
