"""Compare streaming moving statistics over immutable chunks with naive windows, using random batch boundaries."""

import numpy as np
import pytest

from tickloom.durations import GRID_INTERVAL, SECOND, Ladder
from tickloom.operators.moving import Ends
from tickloom.streaming.moving import _MovingWindowFold


class InMemoryWindows(_MovingWindowFold):
    def __init__(self, ladder, end_mode):
        super().__init__(ladder, GRID_INTERVAL, end_mode)
        self.shelf = {}

    def shelve(self, chunk_id, chunk):
        assert chunk_id not in self.shelf
        self.shelf[chunk_id] = chunk.copy()

    def fetch(self, chunk_id):
        return self.shelf[chunk_id]

    def discard(self, chunk_id):
        del self.shelf[chunk_id]


def collect_published_windows(fold, panes, batch_boundaries):
    """Yield each window end and its moments, advancing the fold only on new panes or an expired timer."""
    state = panes[:0]
    since = -(10**15)
    timer_expiry = None
    for until in batch_boundaries:
        due_panes = panes[(panes["due"] > since) & (panes["due"] <= until)]
        if len(due_panes) or (timer_expiry is not None and timer_expiry <= until):
            (output, state, timer_expiry), since = (
                fold.advance(due_panes, state, since, until),
                until,
            )
            for columns in output:
                for first, last, *moments in zip(*columns.values()):
                    yield from (
                        (end, moments) for end in range(first, last + 1, GRID_INTERVAL)
                    )


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("ends", [Ends.SHORTEST_FILLED, Ends.AT_TICKS])
@pytest.mark.parametrize("windows", ["100ms", "300ms,2s,15s", "5s,6s"])
def test_windows_are_independent_of_batching_and_all_chunks_are_evicted(
    windows, ends, seed
):
    rng = np.random.default_rng(seed)
    window_set = Ladder.parse(windows)
    slots = (
        np.cumsum(rng.choice([0, 1, 2, 30, 200], 300, p=[0.2, 0.6, 0.17, 0.02, 0.01]))
        - 300
    )
    times = slots * GRID_INTERVAL
    prices = rng.integers(1, 9, len(slots)).astype(float)
    fold = InMemoryWindows(window_set, ends)
    panes = np.zeros(len(slots), fold.record)
    panes["due"], panes["count"], panes["mean"] = times + GRID_INTERVAL, 1, prices
    batch_boundaries = rng.integers(slots[0] * 2, slots[-1] * 2, 3**seed) * (
        GRID_INTERVAL // 2
    )
    published = list(
        collect_published_windows(
            fold, panes, [*np.sort(batch_boundaries), times[-1] + 100 * SECOND]
        )
    )

    offsets = (
        [0]
        if ends is Ends.AT_TICKS
        else range(GRID_INTERVAL, window_set.shortest + 1, GRID_INTERVAL)
    )
    assert [end for end, _ in published] == sorted(
        {time + offset for time in times for offset in offsets}
    )
    for end, moments in published:
        for length, (count, mean, stddev) in zip(
            window_set.lengths.values(), np.reshape(moments, (-1, 3))
        ):
            window_prices = prices[(times >= end - length) & (times < end)]
            assert count == len(window_prices)
            assert count < 2 or (mean, stddev) == pytest.approx(
                (window_prices.mean(), window_prices.std(ddof=1))
            )
    assert not fold.shelf
