"""Connected components and PageRank on edge tables, robust to skew from high-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import skew_join, join_pair_endpoints, repeated_lookup

_ITERATIONS_PER_PLAN = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's endpoints ``a, b`` with ``node, neighbour``, once in each direction."""
    endpoints = expr("stack(2, a, b, b, a) AS (node, neighbour)")
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ("a", "b"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the edges ``a, b``. A component's id is one of its nodes.

    Uses randomized contraction: each pass merges every node into the lowest-hashing node among
    itself and its neighbours. Each new hash seed shrinks the graph by a constant factor, regardless
    of its diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE
    2020). Each seed is used for two passes: a hub adopts the lowest-hashing id in its neighbourhood
    in the first, and absorbs all its spokes in the second.
    """
    remaining = stage(edges.select("a", "b"))
    components = (
        symmetrize_edges(remaining.frame)
        .selectExpr("node", "node AS component")
        .distinct()
    )
    n_passes = 0
    while remaining.n_rows:
        seed, n_passes = n_passes // 2, n_passes + 1
        node_key, neighbour_key = (
            struct(
                xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node")
            )
            for endpoint in ("node", "neighbour")
        )
        leader = F.min(least(node_key, neighbour_key))["node"].alias("leader")
        leaders = stage(symmetrize_edges(remaining.frame).groupBy("node").agg(leader))

        cross_edges = join_pair_endpoints(remaining.frame, leaders, "node").where(
            "leader_a != leader_b"
        )
        endpoints = (
            "least(leader_a, leader_b) AS a",
            "greatest(leader_a, leader_b) AS b",
        )
        remaining = stage(cross_edges.selectExpr(*endpoints).distinct())
        components = skew_join(
            components, leaders.renamed(node="component"), ["component"], "left"
        )
        components = components.selectExpr(
            "node", "coalesce(leader, component) AS component"
        )
    return components


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank on the undirected edges ``a, b, weight`` and return ``node, n_neighbours, score``."""
    edges = stage(edges).frame
    strength = F.sum("weight").alias("strength")
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("n_neighbours"), strength)
    )
    # The loop joins on numeric ids instead of names. Staging keeps the generated ids stable.
    nodes = stage(degrees.withColumn("number", monotonically_increasing_id()))
    indexed_edges = join_pair_endpoints(edges, nodes.select("node", "number"), "node")
    links = stage(
        symmetrize_edges(
            indexed_edges.selectExpr("number_a AS a", "number_b AS b", "weight")
        )
    )

    uniform_score = 1 / max(nodes.n_rows, 1)
    incoming_score = F.sum(col("per_weight") * col("weight"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    scores = nodes.frame.select("number", "strength", lit(uniform_score).alias("score"))
    with repeated_lookup(links, ["node"]) as join_links:
        for iteration in range(1, iterations + 1):
            contributions = scores.selectExpr(
                "number AS node", "score / strength AS per_weight"
            )
            by_destination = join_links(contributions).groupBy(
                col("neighbour").alias("number")
            )
            # Links are symmetric, so a node's total incoming weight equals its own strength.
            scores = by_destination.agg(strength, new_score)
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = stage(scores).frame
    return nodes.frame.join(scores, "number").select("node", "n_neighbours", "score")
