"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tickloom.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the minimum reachable id. Component roots are omitted.

    ``edges`` has two id columns. Each edge is directed from a child to a parent with a smaller id. Every
    iteration hooks a child's other parents to its minimum parent, then redirects each edge to the parent's own
    minimum parent (pointer jumping), halving all path lengths. The edge count never grows. Both sides of each
    join are materialized, so Spark can split the skewed partition of a high-degree vertex, and losing an
    executor costs at most one iteration.
    """
    child = col("child")
    parent = col("parent")
    min_parent = col("least")
    edges = edges.select(
        greatest(*edges.columns).alias("child"), least(*edges.columns).alias("parent")
    )
    edges = materialize(edges.filter(child != parent))
    while True:
        min_parents = materialize(
            edges.groupBy("child").agg(F.min("parent").alias("least"))
        )
        hooked = edges.join(min_parents, "child").select(
            when(parent == min_parent, child).otherwise(parent).alias("child"),
            min_parent.alias("parent"),
            (parent != min_parent).alias("moved"),
        )
        with_grandparents = hooked.join(
            min_parents.toDF("parent", "least"), "parent", "left"
        )
        compressed = with_grandparents.groupBy(
            "child", coalesce(min_parent, parent).alias("parent")
        )
        edges = materialize(
            compressed.agg(
                bool_or(col("moved") | min_parent.isNotNull()).alias("moved")
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.select(child.alias("doc_id"), parent.alias("component_id"))
