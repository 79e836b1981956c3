"""Tests for fitted models: holdout accuracy, absence of look-ahead bias, and defaults without training data."""

import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.tables import (
    BASE_TIME,
    WINDOWS,
    build_archive_rows,
    timestamp_at,
    collect_sorted_rows,
    write_tables,
)
from tickloom.models.forecasts import FORECASTERS
from tickloom.plans.learned import jobs, queries
from tickloom.plans.statements import prepend_shared_ctes
from tickloom.sources.tables import Tables

IS_HELD_OUT = "(SELECT date_trunc('day', max(event_time)) FROM ticks) AS is_held_out"
DIRECTION_LABELS_SQL = f"""-- uses: tick_moves
    SELECT tick_id, (coalesce(higher_us, 1e9) < coalesce(lower_us, 1e9))::INTEGER AS label, event_time >= {IS_HELD_OUT}
    FROM tick_moves WHERE higher_us IS DISTINCT FROM lower_us
"""
WAIT_LABELS_SQL = f"""-- uses: tick_moves
    SELECT tick_id, least(higher_us, lower_us, 20000000) / 1e6 AS wait_s, event_time >= {IS_HELD_OUT} FROM tick_moves
"""
LEVEL_LABELS_SQL = f"""-- uses: ticks
    SELECT *, bar_start >= {IS_HELD_OUT}
    FROM (
        SELECT symbol, time_bucket(INTERVAL 30 SECOND, event_time) AS bar_start,
               if(min(price) = max(price), 0, ln(1 + 10000 * stddev_samp(price) / avg(price))) AS actual
        FROM ticks GROUP BY ALL HAVING count(*) > 1
    )
"""
ZSCORE_COLUMNS = [f"z_{window}" for window in WINDOWS]


def get_checked_predictions_and_history(query, labels_sql, spark, tables_dir):
    """Return predictions and training examples, asserting that predicted rows and labels match the holdout set."""
    predictions_df = query(spark, str(tables_dir))
    examples = run_sql(prepend_shared_ctes(labels_sql), tables_dir)
    holdout = examples.filter(examples["is_held_out"]).drop_columns("is_held_out")
    assert_same_rows(predictions_df.select(holdout.column_names), holdout)
    return predictions_df.toArrow().to_pandas(), examples.to_pandas().query(
        "not is_held_out"
    )


def test_direction_model_auc_beats_chance_on_holdout(spark, data_dir):
    predictions, _ = get_checked_predictions_and_history(
        queries.direction_model, DIRECTION_LABELS_SQL, spark, data_dir / "sf0.01"
    )
    num_positives = (predictions.label == 1).sum()
    num_negatives = (predictions.label == 0).sum()
    auc = (
        predictions.p_higher.rank()[predictions.label == 1].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    assert predictions.p_higher.between(0, 1).all()
    assert auc >= 0.53


def test_wait_time_model_beats_mean_baseline_on_holdout(spark, data_dir):
    predictions, history = get_checked_predictions_and_history(
        queries.wait_time_model, WAIT_LABELS_SQL, spark, data_dir / "sf0.01"
    )
    model_mse, baseline_mse = (
        ((predictions.wait_s - estimate) ** 2).mean()
        for estimate in (predictions.predicted_s, history.wait_s.mean())
    )
    assert predictions.predicted_s.between(0, 20).all()
    assert model_mse <= 0.95 * baseline_mse


def test_volatility_forecast_beats_median_baseline_on_holdout(spark, data_dir):
    predictions, history = get_checked_predictions_and_history(
        queries.volatility_forecast, LEVEL_LABELS_SQL, spark, data_dir / "sf0.1"
    )
    model_mae, baseline_mae = (
        (predictions.actual - estimate).abs().mean()
        for estimate in (predictions.forecast, history.actual.median())
    )
    assert np.isfinite(predictions.forecast).all() and (predictions.forecast >= 0).all()
    assert model_mae < baseline_mae


@pytest.mark.parametrize(
    "query, labels",
    [
        (queries.direction_model, DIRECTION_LABELS_SQL),
        (queries.wait_time_model, WAIT_LABELS_SQL),
        (queries.volatility_forecast, LEVEL_LABELS_SQL),
    ],
    ids=list(FORECASTERS),
)
def test_edge_case_ticks_get_correct_labels_and_finite_predictions(
    spark, awkward_dir, query, labels
):
    predictions, _ = get_checked_predictions_and_history(
        query, labels, spark, awkward_dir
    )
    assert np.isfinite(predictions.iloc[:, -1]).all()


def generate_random_ticks(seconds, seed):
    rng = random.Random(seed)
    return [
        ("A", second + rng.random(), 50 + rng.randint(0, 3) / 10) for second in seconds
    ]


@pytest.mark.parametrize(
    "query, default",
    [
        (queries.direction_model, 0.5),
        (queries.wait_time_model, 20.0),
        (queries.volatility_forecast, 0.0),
    ],
)
def test_predicts_default_without_training_data(spark, tmp_path, query, default):
    predictions_df = query(
        spark,
        write_tables(
            tmp_path,
            price_ticks=build_archive_rows(generate_random_ticks(range(60), seed=1)),
        ),
    )
    assert {row[-1] for row in collect_sorted_rows(predictions_df)} == {default}


@pytest.mark.parametrize("name", FORECASTERS)
def test_fit_and_predict_have_no_look_ahead_bias(spark, tmp_path, name):
    past_ticks = generate_random_ticks(range(-900, 90), seed=1)

    def predict_up_to_cutoff(seed):
        tables_dir = write_tables(
            tmp_path / str(seed),
            price_ticks=build_archive_rows(
                past_ticks + generate_random_ticks(range(90, 200), seed)
            ),
        )
        archive = Tables(spark, tables_dir).archive
        model_path = f"{tables_dir}/model"
        jobs.fit_forecast(
            spark, FORECASTERS[name], archive, model_path, BASE_TIME.date()
        )
        rows = collect_sorted_rows(
            jobs.apply_forecast(
                spark,
                FORECASTERS[name],
                archive,
                model_path,
                BASE_TIME.date(),
                f"{tables_dir}/out",
            )
        )
        if name == "volatility":
            return {
                bar_start: forecast
                for _, bar_start, _, forecast in rows
                if bar_start <= timestamp_at(90)
            }
        return {
            tick_id: prediction
            for tick_id, _, prediction in rows
            if tick_id < len(past_ticks)
        }

    reference_predictions = predict_up_to_cutoff(seed=2)
    assert len(set(reference_predictions.values())) > 1
    assert predict_up_to_cutoff(seed=3) == pytest.approx(
        reference_predictions, abs=1e-9
    )


def test_regime_clusters_are_compact_and_saved_centroids_reproduce_assignments(
    spark, data_dir, tmp_path
):
    score_table = Tables(spark, str(data_dir / "sf0.01")).score_table
    model_path = str(tmp_path / "model")
    clustered_df = queries.zscore_regime_clusters(spark, str(data_dir / "sf0.01"))
    clustered_pdf = clustered_df.toArrow().to_pandas()
    features = clustered_pdf[ZSCORE_COLUMNS].to_numpy()
    centroids = clustered_pdf.groupby("regime")[ZSCORE_COLUMNS].mean()
    squared_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clustered_pdf.regime).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clustered_pdf)), clustered_pdf.regime].sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )

    jobs.fit_regimes(spark, score_table, model_path)
    assert collect_sorted_rows(
        jobs.assign_regimes(spark, score_table, model_path, str(tmp_path / "out"))
    ) == collect_sorted_rows(clustered_df)


def test_regime_features_require_all_windows_and_clip_zscores(spark, awkward_dir):
    feature_exprs = (
        f"greatest(-5, least(5, max(zscore_price) FILTER (window_name = '{w}'))) AS z_{w}"
        for w in WINDOWS
    )
    features_sql = f"""-- uses: finite_scores
        SELECT symbol, event_time, {", ".join(feature_exprs)}
        FROM finite_scores WHERE window_name IN {WINDOWS} GROUP BY ALL HAVING count(DISTINCT window_name) = 6
    """
    clustered_df = queries.zscore_regime_clusters(spark, awkward_dir)
    assert_same_rows(
        clustered_df.drop("regime"),
        run_sql(prepend_shared_ctes(features_sql), awkward_dir),
    )
