"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import keeping_result, materialize


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Pick each node's leader: itself or a neighbour, whichever hashes lowest in this iteration."""
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if((xxhash64({iteration}, a), a) < (xxhash64({iteration}, b), b), a, b) AS offer",
    )
    leader = F.expr(f"min_by(offer, (xxhash64({iteration}, offer), offer)) AS leader")
    return endpoints.groupBy("node").agg(leader)


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without one unchanged."""
    joined = lookup_join(df, leaders.toDF(column, "_leader"), [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return (node, leader), where all nodes in a component share the same leader."""
    leader_mappings: list[DataFrame] = []
    while True:
        edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(edges.distinct())
        if leader_mappings and edges.isEmpty():
            break
        leaders = materialize(_elect_leaders(edges, len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = _relabel(_relabel(edges, "a", leaders), "b", leaders)

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        roots = _relabel(leaders, "leader", roots)
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for each node that has an edge to another node.

    `edges` has two columns of the same type. A component is identified by its smallest node. Each
    iteration merges every node into its leader, removing a constant fraction of the nodes on average
    regardless of graph shape. Any path therefore takes a logarithmic number of progressively smaller
    iterations, and a high-degree node's edges are never collected in a single task.
    """
    with keeping_result(edges.sparkSession) as keep_result:
        roots = materialize(_find_roots(edges.toDF("a", "b")))
        components = roots.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return keep_result(
            lookup_join(roots, components, ["leader"], "inner").drop("leader")
        )
