"""Resolve chains and connected components in a number of iterations logarithmic in their size.

Each iteration is materialized to shared scratch storage, so query plans stay short and losing an executor only
reruns its tasks.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.joins import join_lookup
from rowtide.scratch import materialize, temporary_tables


def follow_chains(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``successor`` to the end of its chain, which must be acyclic.

    ``end_value`` is taken from the chain's last node, and ``hops`` counts the nodes from this one to the last.
    Other columns are preserved. Each iteration uses pointer jumping: an unresolved node advances to its
    successor's successor, doubling the distance covered. Resolved nodes are not rewritten. The result is materialized.
    """
    with temporary_tables(links.sparkSession) as checkpoint:
        resolved_dfs = []
        current = checkpoint(links.withColumn("hops", F.lit(1).cast("bigint")))
        node_count = current.count()
        while True:
            resolved_dfs.append(current.filter("successor IS NULL"))
            unresolved = current.filter("successor IS NOT NULL")
            if unresolved.isEmpty():
                return materialize(
                    reduce(DataFrame.union, resolved_dfs).drop("successor")
                )
            current = checkpoint(
                _jump_pointers(
                    unresolved,
                    reduce(DataFrame.union, resolved_dfs, unresolved),
                    node_count,
                )
            )


def _jump_pointers(
    unresolved: DataFrame, all_nodes: DataFrame, node_count: int
) -> DataFrame:
    successors = all_nodes.selectExpr(
        "node AS successor", "struct(successor, end_value, hops) AS ahead"
    )
    updated_columns = {
        "successor": F.col("ahead.successor"),
        "end_value": F.col("ahead.end_value"),
        "hops": F.col("hops") + F.col("ahead.hops"),
    }
    joined = join_lookup(unresolved, successors, ["successor"], lookup_size=node_count)
    return joined.withColumns(updated_columns).select(*unresolved.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected ``edges`` (columns ``a`` and ``b``) with one node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each iteration merges every node into the neighbour with the lowest hash. The graph never grows, and
    loses a constant fraction of its nodes per iteration, whether it is a star or a long path. The result is
    materialized.
    """
    with temporary_tables(edges.sparkSession) as checkpoint:
        return materialize(
            _label_components(checkpoint(edges.select("a", "b")), checkpoint, depth=0)[
                0
            ]
        )


def _label_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame], depth: int
) -> tuple[DataFrame, int]:
    """Label a materialized graph by recursive contraction. Return the labels and an upper bound on their row count."""
    max_nodes = 2 * edges.count()
    if max_nodes == 0:
        return edges.toDF("node", "component"), 0
    representatives = checkpoint(_choose_representatives(edges, seed=depth))
    labels, max_labels = _label_components(
        checkpoint(_contract_graph(edges, representatives, max_nodes)),
        checkpoint,
        depth + 1,
    )
    relabelled = join_lookup(
        representatives,
        labels.toDF("component", "label"),
        ["component"],
        "left",
        max_labels,
    )
    return (
        relabelled.selectExpr("node", "ifnull(label, component) AS component"),
        max_nodes,
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"least(struct(xxhash64({seed}, a), a AS node), struct(xxhash64({seed}, b), b AS node))"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS candidate"
        )
        .groupBy("node")
        .agg(F.expr("min(candidate).node AS component"))
    )


def _contract_graph(
    edges: DataFrame, representatives: DataFrame, max_nodes: int
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges,
            representatives.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            lookup_size=max_nodes,
        )
    cross_group_edges = edges.filter("new_a != new_b")
    return cross_group_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
