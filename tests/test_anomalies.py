"""Test online anomaly detection on z-scores using a reference implementation and injected anomalies."""

from functools import partial

import numpy as np
import pytest

from tests.tables import (
    WINDOWS,
    timestamp_at,
    build_message_rows,
    micros_at,
    collect_sorted_rows,
    build_score_message,
    write_tables,
)
from tickloom.plans.live.queries import stream_anomaly_model
from tickloom.sources.tables import Tables
from tickloom.streaming.jobs import record_anomalies
from tickloom.streaming.replay import replay

INSTANTS, PLANTED_AT = 700, 600


@pytest.fixture(scope="module")
def scores():
    """Generate six correlated score series in which the 5-minute score diverges at one timestamp."""
    rng = np.random.default_rng(5)
    scores = rng.normal(size=(INSTANTS, 1)) + rng.normal(scale=0.1, size=(INSTANTS, 6))
    scores[PLANTED_AT] = [1.5, 1.5, -1.5, 1.5, 1.5, 1.5]
    return scores


@pytest.fixture(scope="module")
def folder(scores, tmp_path_factory):
    out_of_order = [
        build_score_message("A", n, zip(WINDOWS, row), 20 + n * 7 % 9)
        for n, row in enumerate(scores.tolist())
    ]
    # Synthetic messages that must not update the model: malformed, late, incomplete and missing a symbol.
    ignored = [
        (5, "{"),
        build_score_message("A", 3.5, zip(WINDOWS, [9.0] * 6), delay=31),
        build_score_message("A", 4.5, zip(WINDOWS, [9.0] * 5 + [None])),
        build_score_message(None, 5, zip(WINDOWS, [9.0] * 6)),
    ]
    messages = build_message_rows(out_of_order + out_of_order[:10] + ignored)
    return write_tables(tmp_path_factory.mktemp("patterns"), zscore_messages=messages)


def compute_reference_distances(scores):
    points = np.sign(scores) * np.log1p(np.abs(scores))
    for i, point in enumerate(points):
        weights = 0.5 ** (np.arange(i)[::-1] / 5_000)
        total_weight = weights.sum() + 5
        mean = weights @ points[:i] / total_weight
        covariance = (
            points[:i].T * weights @ points[:i] + 5 * np.eye(6)
        ) / total_weight - np.outer(mean, mean)
        yield np.sqrt((point - mean) @ np.linalg.solve(covariance, point - mean))


def test_flags_only_injected_anomaly_despite_no_extreme_score(spark, folder):
    predictions_df = stream_anomaly_model(spark, folder)
    assert collect_sorted_rows(
        predictions_df.filter("is_anomaly"), "symbol", "event_time", "odd_window"
    ) == [("A", timestamp_at(PLANTED_AT), "5m")]


def test_distances_match_reference_across_restarts(spark, folder, scores, tmp_path):
    job = partial(record_anomalies, table=str(tmp_path))
    replay(
        spark,
        job,
        Tables(spark, folder).score_topic,
        cuts=[micros_at(60), micros_at(100)],
    )
    predictions = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "event_time", "instants_learned", "distance"
    )
    assert predictions == [
        (timestamp_at(n), n, pytest.approx(distance))
        for n, distance in enumerate(compute_reference_distances(scores))
    ]


@pytest.mark.parametrize("cuts", [[], [micros_at(9 * 86_400)]])
def test_state_resets_after_symbol_is_idle_for_a_week(spark, tmp_path, cuts):
    observations = [("A", 0), ("A", 1), ("B", 8.5), ("A", 10), ("A", 11)]
    messages = [
        build_score_message(symbol, day * 86_400, zip(WINDOWS, [1.0] * 6))
        for symbol, day in observations
    ]
    topic = Tables(
        spark, write_tables(tmp_path, zscore_messages=build_message_rows(messages))
    ).score_topic
    output_path = tmp_path / "verdicts"
    replay(spark, partial(record_anomalies, table=str(output_path)), topic, cuts=cuts)
    predictions = collect_sorted_rows(
        spark.read.parquet(str(output_path)), "event_time", "instants_learned"
    )
    assert [samples_seen for _, samples_seen in predictions] == [0, 1, 0, 0, 1]


def test_high_recall_and_low_false_positive_rate_on_heavy_tailed_scores(
    spark, tmp_path
):
    rng, count = np.random.default_rng(8), 12_000
    gaussian_scores = rng.normal(size=(count, 1)) + rng.normal(
        scale=0.1, size=(count, 6)
    )
    scores = gaussian_scores / np.sqrt(rng.chisquare(3, (count, 1)) / 3)
    anomaly_indices = np.arange(1_000, count, 500)
    scores[anomaly_indices] = 1.5
    scores[anomaly_indices, rng.integers(6, size=len(anomaly_indices))] = -1.5
    messages = [
        build_score_message("A", n, zip(WINDOWS, row))
        for n, row in enumerate(scores.tolist())
    ]
    predictions_df = stream_anomaly_model(
        spark, write_tables(tmp_path, zscore_messages=build_message_rows(messages))
    )
    flagged_indices = {
        i
        for (i,) in collect_sorted_rows(
            predictions_df.filter("is_anomaly"), "instants_learned"
        )
    }
    assert len(flagged_indices.intersection(anomaly_indices)) >= 0.95 * len(
        anomaly_indices
    )
    assert len(flagged_indices.difference(anomaly_indices)) <= 0.001 * count
