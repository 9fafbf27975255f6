"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, xxhash64

from riskframe.session import checkpoint


def _assign_leaders(edges: DataFrame, level: int) -> DataFrame:
    """Assign each node the lowest-hash node within two hops as ``leader``, seeded by ``level``."""
    adjacency = edges.selectExpr(
        "inline(array(struct(a AS node, b AS near), (b AS node, a AS near)))"
    )
    with_self_loops = adjacency.select(
        "node", explode(array("node", "near")).alias("near")
    )

    def select_leader(candidates: DataFrame, column_name: str) -> DataFrame:
        leader = min_by(column_name, xxhash64(lit(level), column_name))
        return checkpoint(candidates.groupBy("node").agg(leader.alias("leader")))

    one_hop_leaders = select_leader(with_self_loops, "near").withColumnRenamed(
        "node", "near"
    )
    return select_leader(with_self_loops.join(one_hop_leaders, "near"), "leader")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"new_{endpoint}"), endpoint)
    cross_edges = edges.filter("new_a != new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given long endpoints ``a`` and ``b``.

    Each level merges nodes into a random nearby leader, so even a path graph is fully contracted
    in a logarithmic number of levels. Levels are checkpointed. High-degree nodes are reduced by
    map-side aggregation, and both sides of each join are plain shuffles, so adaptive query
    execution can split skewed partitions.
    """
    levels = []
    edges = checkpoint(edges.select("a", "b").distinct())
    while not levels or not edges.isEmpty():
        levels.append(_assign_leaders(edges, len(levels)))
        edges = checkpoint(_contract_edges(edges, levels[-1]).distinct())

    roots = levels.pop().toDF("node", "root")
    for leaders in reversed(levels):
        joined = leaders.join(roots.toDF("leader", "root"), "leader", "left")
        roots = joined.select("node", coalesce("root", "leader").alias("root"))
    return roots
