"""Tests for the physical plan used to append scores to the store's collections."""

from pyspark.sql.functions import col, lit

from tests.tables import timestamp_at, collect_sorted_rows
from tickloom.durations import DEFAULT_WINDOWS
from tickloom.functions.reshape import explode_by_window
from tickloom.sources.score_store import ParquetScoreStore


def test_single_task_writes_all_collections_without_sorting(spark, tmp_path):
    scores = explode_by_window(
        DEFAULT_WINDOWS, lambda _: {"zscore_price": col("id") / 2}
    )
    scores_df = spark.range(100, numPartitions=1).select(
        lit("A").alias("symbol"), scores
    )
    store = ParquetScoreStore(str(tmp_path / "store"))
    store.append_batch(
        scores_df.withColumn("event_time", lit(timestamp_at(0))),
        "first",
        DEFAULT_WINDOWS,
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan
    assert "Sort" not in plan
    assert collect_sorted_rows(store.read(spark).groupBy("window_name").count()) == [
        (name, 100) for name in sorted(DEFAULT_WINDOWS.names)
    ]
