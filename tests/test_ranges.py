"""Tests for executor-side array helpers, checked against brute-force results."""

import statistics
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.functions.ranges import RangeMaximum, RangeMoments
from tickloom.operators.groups import sort_and_group_batch

PRICES = st.sampled_from([7e-8, 0.1, 0.3, 83_012.45, 83_012.46, 1e12, 1e200])


def all_ranges(size):
    return np.array(list(combinations(range(size + 1), 2))).T


@settings(deadline=None)
@given(st.lists(st.tuples(PRICES, st.integers(1, 3)), min_size=1, max_size=18))
def test_range_moments_match_exact_arithmetic(panes):
    prices, counts = map(np.array, zip(*panes))
    starts, stops = all_ranges(len(panes))
    results = RangeMoments(counts, prices, np.zeros(len(panes))).over(starts, stops)
    for start, stop, count, mean, stddev in zip(starts, stops, *results):
        tick_prices = np.repeat(prices[start:stop], counts[start:stop]).tolist()
        assert count == len(tick_prices)
        assert mean == pytest.approx(statistics.mean(tick_prices), rel=1e-12, abs=0)
        if count > 1:
            assert stddev == pytest.approx(
                statistics.stdev(tick_prices), rel=1e-9, abs=0
            )


@settings(deadline=None)
@given(st.lists(PRICES, min_size=1, max_size=40), PRICES)
def test_range_maximum_and_first_above_match_brute_force(values, threshold):
    starts, stops = all_ranges(len(values))
    range_max = RangeMaximum(np.array(values), len(values))
    match_indices = range_max.first_above(starts, np.full(len(starts), threshold))
    for start, stop, max_value, match_index in zip(
        starts, stops, range_max.over(starts, stops), match_indices
    ):
        assert max_value == max(values[start:stop])
        assert min(match_index, stop) == next(
            (index for index in range(start, stop) if values[index] > threshold), stop
        )


def test_interleaved_rows_are_grouped_by_key_and_sorted():
    batch = pa.record_batch(
        {"symbol": ["A", None, "A", "a", None, "A"], "slice": [1, 1, 2, 1, 1, 1]}
    )
    batch = batch.append_column("time", pa.array([9, 8, 7, 6, 5, 4]))
    sorted_batch, group_ids = sort_and_group_batch(batch, ["symbol", "slice"], "time")
    groups = [
        sorted_batch["time"].filter(group_ids == group_id).to_pylist()
        for group_id in range(group_ids.max() + 1)
    ]
    assert sorted(groups) == [[4, 9], [5, 8], [6], [7]]
    assert list(group_ids) == sorted(group_ids)
