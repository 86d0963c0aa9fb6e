"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config


def _to_least(arcs: DataFrame) -> DataFrame:
    """Adds to each arc the least end among all arcs of its node ``u``."""
    least = arcs.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("least"))
    return arcs.join(least, F.col("u") == F.col("hub")).select("u", "v", "least")


def components(edges: DataFrame) -> DataFrame:
    """Labels each node of the edges (a, b) with the least node it can reach.

    Returns node and root. Alternates two rewirings until nothing changes:
    first every node passes its larger neighbours to its least one, then its
    smaller ones. Both keep the graph connected, and it ends as stars around
    the least nodes after a number of steps that grows with the logarithm of
    the size. Each step is written to the shared folder.
    """
    arcs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    arcs = config.materialize(arcs, "links")
    before = None
    while True:
        state = arcs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return arcs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                arcs.select("v", "v").distinct()
            )
        before = state
        both = arcs.union(arcs.select("v", "u"))
        larger = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v"))
        starred = _to_least(larger.distinct())
        smaller = starred.select("u", F.col("least").alias("v")).union(
            starred.where("v != least").select(F.col("v"), F.col("least"))
        )
        arcs = config.materialize(smaller.distinct(), "links")
