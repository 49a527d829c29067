"""Graph algorithms implemented as joins over an edge table with ``source`` and ``target`` columns.

Each loop checkpoints its state to shared scratch storage to keep query plans short and limit recomputation after
executor loss to one step. Each checkpoint is released as soon as the next one is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from aerostrata.operators.joins import prepare_lookup
from aerostrata.operators.numbering import with_dense_ids
from aerostrata.scratch import materialize, materialized, release

_STEPS_PER_CHECKPOINT = 4


def _explode_endpoints(edges: DataFrame, *columns: str) -> DataFrame:
    return edges.selectExpr(*columns, "explode(array(source, target)) AS node")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over distinct edges with a ``weight``, returning ``node``, ``out_weight`` and ``score``.

    Teleportation and dangling-node mass is collected in a virtual node with a null ID and redistributed evenly
    to all nodes, so an iteration does not need a total computed outside its query plan.
    """
    edges = materialize(edges)
    out_weights = edges.selectExpr(
        "stack(2, source, weight, target, 0L) AS (node, weight)"
    )
    nodes = materialize(
        out_weights.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    uniform_prob = 1 / max(nodes.count(), 1)

    edge_transitions = edges.join(nodes, expr("source = node")).selectExpr(
        "node", "target", f"{damping}D * weight / out_weight AS share"
    )
    teleports = nodes.selectExpr(
        "node", "NULL AS target", f"IF(out_weight > 0, 1 - {damping}D, 1D) AS share"
    )
    outflows = materialize(edge_transitions.unionByName(teleports))
    inflows = nodes.selectExpr(
        "node", f"stack(2, node, 1D, NULL, {uniform_prob!r}D) AS (holder, share)"
    )

    scores = nodes.select("node", lit(uniform_prob).alias("score"))
    checkpoint = None
    for iteration in range(1, iterations + 1):
        contributions = (
            scores.join(outflows, "node")
            .groupBy("target")
            .agg(expr("sum(score * share) AS score"))
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0 and iteration < iterations:
            contributions = checkpoint = materialize(
                contributions, replacing=checkpoint
            )
        scores = contributions.join(inflows, expr("target <=> holder")).selectExpr(
            "node", "score * share AS score"
        )
    return nodes.join(scores.groupBy("node").agg(F.sum("score").alias("score")), "node")


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from each ``source`` to every other reachable ``target``.

    Runs a multi-source breadth-first search from all nodes. Sources are packed into 64-bit bitmasks, which
    reduces the number of rows propagated along each edge by a factor of 64.
    """
    edges = materialize(edges.select("source", "target").distinct())
    indexed_nodes = with_dense_ids(
        _explode_endpoints(edges).distinct(), ["node"], "number"
    )
    sources = materialize(
        indexed_nodes.selectExpr(
            "node", "number DIV 64 AS block", "CAST(number % 64 AS INT) AS bit"
        )
    )

    visited = sources.selectExpr(
        "node", "block", "shiftleft(1L, bit) AS seen", "shiftleft(1L, bit) AS fresh"
    )
    levels = []
    for hops in count(1):
        frontier_edges = visited.filter("fresh <> 0").join(edges, expr("node = source"))
        visited = materialize(
            frontier_edges.selectExpr("target AS node", "block", "0L AS seen", "fresh")
            .unionByName(visited.withColumn("fresh", lit(0)))
            .groupBy("node", "block")
            .agg(
                expr("bit_or(seen | fresh) AS seen"),
                expr("bit_or(fresh) & ~bit_or(seen) AS fresh"),
            ),
            replacing=visited,
        )
        levels.append(
            materialize(
                visited.filter("fresh <> 0").drop("seen").withColumn("hops", lit(hops))
            )
        )
        if levels[-1].isEmpty():
            break
    release(visited, edges)
    return (
        reduce(DataFrame.unionByName, levels)
        .selectExpr(
            "node AS target",
            "block",
            "fresh",
            "hops",
            "explode(sequence(0, 63)) AS bit",
        )
        .filter("getbit(fresh, bit) = 1")
        .join(sources, ["block", "bit"])
        .selectExpr("node AS source", "target", "hops")
    )


def _link_to_min_neighbour(
    links: DataFrame, graph_key: Sequence[str], nodes_expr: str
) -> DataFrame:
    """For each edge, link the nodes in ``nodes_expr`` to the minimum of its source and that source's neighbours."""
    min_neighbours = links.groupBy(*graph_key, "source").agg(
        expr("least(source, min(target)) AS least")
    )
    return (
        links.join(prepare_lookup(min_neighbours), [*graph_key, "source"])
        .selectExpr(*graph_key, f"explode({nodes_expr}) AS source", "least AS target")
        .filter("source <> target")
        .distinct()
    )


def connected_components(edges: DataFrame, graph_key: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with the minimum node in its ``component``, using one undirected graph per ``graph_key``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. Long paths converge in a logarithmic number of steps.
    """
    links = materialize(
        edges.filter("source <> target")
        .selectExpr(
            *graph_key,
            "greatest(source, target) AS source",
            "least(source, target) AS target",
        )
        .distinct()
    )
    while True:
        symmetric_links = links.selectExpr(
            *graph_key, "stack(2, source, target, target, source) AS (source, target)"
        )
        # Convergence check: in a star, a node with a smaller neighbour has no other neighbours.
        not_converged = expr("count(*) > 1 AND min(target) < source AS unsettled")
        if (
            symmetric_links.groupBy(*graph_key, "source")
            .agg(not_converged)
            .filter("unsettled")
            .isEmpty()
        ):
            return _explode_endpoints(
                links, *graph_key, "target AS component"
            ).distinct()
        with materialized(
            _link_to_min_neighbour(
                symmetric_links,
                graph_key,
                "IF(target > source, array(target), array())",
            )
        ) as large_star:
            links = materialize(
                _link_to_min_neighbour(large_star, graph_key, "array(source, target)"),
                replacing=links,
            )
