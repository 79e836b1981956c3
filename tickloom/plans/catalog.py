"""Registry of named queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.health import queries as health
from tickloom.plans.ingest import queries as ingest
from tickloom.plans.learned import queries as learned
from tickloom.plans.live import queries as live
from tickloom.plans.moves import queries as moves
from tickloom.plans.moving import queries as moving
from tickloom.plans.scoring import queries as scoring
from tickloom.plans.store import queries as store

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, moving, scoring, store, moves, health, live, learned)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
