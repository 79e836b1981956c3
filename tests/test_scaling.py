"""Scalability tests for the operators: physical plan shape and maximum group size under skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_micros, unix_micros, when

from tickloom.durations import GRID_INTERVAL
from tickloom.operators import slices
from tickloom.operators.moves import next_moves
from tickloom.operators.ordering import RANGE_BUCKET, with_bounded_buckets
from tickloom.operators.scores import score_ticks
from tickloom.operators.skew import MAX_GROUP_ROWS_SETTING
from tickloom.plans.catalog import QUERIES
from tickloom.session import settings
from tickloom.sources.tables import Tables

ROWS, GROUP_LIMIT = 60_000, 3_000


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def hot_ticks(spark):
    """Skewed ticks: one symbol in one partition, where a third of the rows are exact duplicates."""
    skewed_id = when(col("id") % 3 == 0, 5_000).otherwise(col("id"))
    with settings(spark, {MAX_GROUP_ROWS_SETTING: str(GROUP_LIMIT)}):
        yield spark.range(ROWS, numPartitions=1).select(
            lit("HOT").alias("symbol"),
            (skewed_id % 7 + 1.0).alias("price"),
            timestamp_micros(floor(skewed_id / 20) * GRID_INTERVAL).alias("event_time"),
        )


@pytest.mark.parametrize("operator", [score_ticks, next_moves])
def test_skewed_symbol_groups_stay_within_row_limit(hot_ticks, monkeypatch, operator):
    group_sizes, map_groups = [], slices.map_groups

    def map_groups_spy(df, keys, *args):
        group_sizes.extend(row["count"] for row in df.groupBy(*keys).count().collect())
        return map_groups(df, keys, *args)

    monkeypatch.setattr(slices, "map_groups", map_groups_spy)
    after_first_slot = unix_micros("event_time") > 0
    assert (
        operator(hot_ticks).filter(after_first_slot).count()
        == hot_ticks.filter(after_first_slot).count()
    )
    assert max(group_sizes) <= GROUP_LIMIT
    assert sum(group_sizes) <= 2 * ROWS


def test_skewed_timestamp_buckets_stay_within_row_limit(hot_ticks):
    bucket_counts = (
        with_bounded_buckets(hot_ticks, ["symbol"], ["event_time", "price"])
        .groupBy(RANGE_BUCKET)
        .count()
    )
    max_rows, total_rows = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    assert max_rows <= GROUP_LIMIT and total_rows == ROWS


@pytest.mark.parametrize("operator", [score_ticks, next_moves])
def test_all_windows_use_one_scan_one_shuffle_and_no_join(
    spark, awkward_dir, explain, operator
):
    plan = explain(operator(Tables(spark, awkward_dir).ticks()))
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1
    assert "Join" not in plan
    assert "GreaterThan(price,0.0)" in plan and "received_at" not in plan


@pytest.mark.parametrize(
    "name", ["tick_grid_conflation", "price_bars", "feed_gaps", "zscore_window_summary"]
)
def test_summaries_use_partial_hash_aggregation_in_jvm(
    spark, awkward_dir, explain, name
):
    plan = explain(QUERIES[name](spark, awkward_dir))
    assert "partial_" in plan
    assert not any(node in plan for node in ("SortAggregate", "Python", "MapInArrow"))


def test_filters_on_decoded_fields_do_not_reparse_json(spark, awkward_dir, explain):
    plan = explain(Tables(spark, awkward_dir).published_ticks())
    # One parse for every payload, plus a conditional strict parse for ambiguous payloads.
    assert plan.count("from_json(") - 1 == plan.count("THEN from_json(") == 1
