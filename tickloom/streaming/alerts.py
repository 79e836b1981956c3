"""Streaming alerts on extreme z-scores, with a cooldown after each alert."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from tickloom.durations import DEFAULT_WINDOWS, MINUTE, Ladder, Micros
from tickloom.functions.prices import is_finite
from tickloom.streaming.folds import StatefulFold, FoldResult, aggregate


def throttle_alerts(
    entries: DataFrame,
    window_set: Ladder = DEFAULT_WINDOWS,
    threshold: float = 3.0,
    cooldown: Micros = MINUTE,
) -> DataFrame:
    """Emit alerts, at least ``cooldown`` apart, when the peak absolute z-score reaches ``threshold``.

    Expects watermarked score entries. The cooldown applies per symbol and window, and suppressed alerts don't extend it.
    """
    candidates = entries.select(
        "symbol",
        "window_name",
        unix_micros("event_time").alias("due"),
        F.abs("zscore_price").alias("peak"),
        "received_at",
    ).filter(
        col("window_name").isin(*window_set.names)
        & is_finite("peak")
        & (col("peak") >= threshold)
    )
    alerts = _AlertThrottler(cooldown).apply(candidates)
    return alerts.select(
        "symbol", "window_name", timestamp_micros("due").alias("event_time"), "peak"
    )


class _AlertThrottler(StatefulFold):
    keys = {"symbol": "string", "window_name": "string"}
    record = np.dtype([("due", "<i8"), ("peak", "<f8")])
    memory = np.dtype([("quiet_until", "<i8")])
    output = {"due": "bigint", "peak": "double"}

    def __init__(self, cooldown: Micros) -> None:
        self._pause = cooldown

    def condense(self, table: pa.Table) -> pa.Table:
        return aggregate(table, [*self.keys, "due"], peak=("peak", "max"))

    def advance(
        self, finalized: np.ndarray, state: np.ndarray, since: int, until: int
    ) -> FoldResult:
        # Among records with the same timestamp, the highest peak sorts first and suppresses the others.
        records = finalized[np.lexsort((-finalized["peak"], finalized["due"]))]
        times = records["due"].copy()
        cooldown_end = max(state["quiet_until"], default=since)
        alert_indices = []
        while (index := np.searchsorted(times, cooldown_end)) < len(times):
            alert_indices.append(index)
            cooldown_end = times[index] + self._pause
        alerts = {name: records[name][alert_indices] for name in self.output}
        if cooldown_end <= until:
            return FoldResult([alerts], state[:0])
        return FoldResult([alerts], np.array([cooldown_end], self.memory), cooldown_end)
