"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.workspace import Workspace


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the lowest node of its component) for each node of an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Alternates
    two steps that link neighbours to the lowest node next to them, until all
    edges point to their component's lowest node; the number of rounds grows
    with the logarithm of the component size. Hubs are only ever joined to
    one row each, so their edges can be split over tasks. Edges with a null
    end are ignored.
    """
    space = Workspace(edges.sparkSession, "components")
    known = space.write(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    state, turn = _state(known), 0
    while True:
        turn += 1
        known = space.write(_to_lower(_to_higher(known)), str(turn))
        after = _state(known)
        if after == state:
            return known.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                known.select("b", "b").distinct()
            )
        state = after
        space.drop(str(turn - 1))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_higher(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_lower(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of these."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()
