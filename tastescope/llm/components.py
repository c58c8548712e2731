"""Connected components by randomised contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.operators.joins import LookupTable
from tastescope.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected ``(node, other)`` edges.

    Each iteration relabels every node with the id of the node with the lowest random priority among
    itself and its neighbours, then drops self-loops. This shrinks any graph, including long paths,
    by a constant factor in expectation. The component id is the id of an arbitrary member node.
    """
    edges = materialize(_deduplicate_edges(edges))
    labels = (
        _add_reverse_edges(edges)
        .select(F.col("node").alias("member"), "node")
        .distinct()
    )
    for iteration in count():
        if edges.isEmpty():
            break
        min_priority = F.min(
            F.least(_priority("node", iteration), _priority("other", iteration))
        )
        leaders = LookupTable(
            _add_reverse_edges(edges)
            .groupBy("node")
            .agg(min_priority["id"].alias("leader")),
            "node",
        )
        labels = leaders.attach(labels, "left").select(
            "member", F.coalesce("leader", "node").alias("node")
        )
        for _ in ("one end", "the other end"):
            edges = leaders.attach(edges).selectExpr("other AS node", "leader AS other")
        edges = materialize(_deduplicate_edges(edges.filter("node != other")))
    return materialize(labels.selectExpr("member AS node", "node AS component"))


def _priority(node_col: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(iteration)).alias("priority"),
        F.col(node_col).alias("id"),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return canonical_edges.distinct()


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))
