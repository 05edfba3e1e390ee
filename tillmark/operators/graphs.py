"""Hierarchies and connected components of any depth, in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one
iteration. High-degree nodes are salted before joins to avoid skew.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr

from tillmark.operators.joins import fits_broadcast, skew_join
from tillmark.sources.scratch import drop_scratch_tables, materialize


def find_roots(df: DataFrame, node: str, parent: str) -> DataFrame:
    """Resolve each node's root by pointer jumping; return ``node``, ``root_id`` and ``depth``.

    A root has a null or unknown parent. Both results are null for nodes in or leading into a cycle.
    Each node points to an ancestor, and each iteration advances it along that ancestor's pointer.
    """
    pointers = materialize(
        _nullify_unknown_parents(df, node, parent).selectExpr(
            "node",
            "coalesce(parent, node) AS target",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS at_root",
        )
    )
    jump_size = 1
    # Depths are contiguous, so if no node is at the maximum depth resolved so far, none is deeper.
    while (
        jump_size == 1
        or not pointers.where(f"at_root AND depth = {jump_size - 1}").isEmpty()
    ):
        lookup = pointers.toDF("target", "next_target", "next_depth", "at_root")
        unresolved = pointers.where("NOT at_root")
        # Broadcast joins need no shuffle, so extra hops are cheap and save iterations.
        hops = 3 if fits_broadcast(lookup) else 1
        for _ in range(hops):
            unresolved = skew_join(
                unresolved.drop("at_root"), lookup, ["target"]
            ).selectExpr(
                "node",
                "next_target AS target",
                "depth + next_depth AS depth",
                "at_root",
            )
        pointers = _replace(pointers, pointers.where("at_root").unionByName(unresolved))
        jump_size *= hops + 1
    return pointers.select(
        col("node").alias(node),
        expr("if(at_root, target, NULL) AS root_id"),
        expr("if(at_root, depth, NULL) AS depth"),
    )


def build_closure_table(df: DataFrame, node: str, parent: str) -> DataFrame:
    """Return ``node``, ``ancestor_id`` and ``distance`` for each node and ancestor, including self.

    This is the hierarchy's bridge table, with one row per node and level. A null or unknown
    parent ends a path, and cycles are traversed once.
    """
    self_link = "named_struct('ancestor', node, 'distance', 0L)"
    parent_link = "named_struct('ancestor', nullif(parent, node), 'distance', 1L)"
    edges = _nullify_unknown_parents(df, node, parent)
    paths = materialize(
        edges.selectExpr("node", f"inline(array({self_link}, {parent_link}))").dropna()
    )
    jump_size = 1
    while not (frontier := paths.where(col("distance") == jump_size)).isEmpty():
        prefixes = frontier.selectExpr("node", "ancestor AS via")
        extended = skew_join(
            prefixes, paths.withColumnRenamed("node", "via"), ["via"]
        ).selectExpr("node", "ancestor", f"distance + {jump_size} AS distance")
        grouped = paths.unionByName(extended).groupBy("node", "ancestor")
        paths = _replace(paths, grouped.agg(F.min("distance").alias("distance")))
        jump_size *= 2
    return paths.toDF(node, "ancestor_id", "distance")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    """Add ``component`` to ``nodes``, labelling each connected component with one member's id.

    ``edges`` has two columns of integer ids. Each iteration contracts every node into a nearby
    representative and keeps only the edges between different representatives. The graph shrinks by
    a constant factor each time, so the total work is linear in the number of edges.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = _choose_representatives(edges)
        mappings.append(mapping)
        low_mapped = skew_join(edges, mapping.toDF("low", "a"), ["low"])
        both_mapped = skew_join(
            low_mapped, mapping.toDF("high", "b"), ["high"], like=edges
        )
        edges = _replace(edges, _deduplicate_edges(both_mapped.select("a", "b")))
    if not mappings:
        return nodes.withColumn("component", col(node))

    # Compose the mappings in reverse order, because the later ones are smaller.
    labels = mappings[-1]
    for later, earlier in pairwise(reversed(mappings)):
        lookup = labels.toDF("leader", "last")
        labels = skew_join(
            earlier, lookup, ["leader"], "left", right_bound=later
        ).selectExpr("node", "coalesce(last, leader) AS leader")
    labelled = nodes.join(labels.toDF(node, "component"), node, "left")
    return labelled.withColumn("component", coalesce("component", node))


def _replace(old: DataFrame, new: DataFrame) -> DataFrame:
    materialized = materialize(new)
    drop_scratch_tables(old)
    return materialized


def _nullify_unknown_parents(df: DataFrame, node: str, parent: str) -> DataFrame:
    """Return ``node`` and ``parent``, with null for a parent that is not itself a node."""
    edges = df.select(node, parent).toDF("node", "named")
    known_nodes = df.select(node, node).toDF("named", "parent")
    return skew_join(edges, known_nodes, ["named"], "left").drop("named")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    no_self_loops = edges.toDF("a", "b").where("a <> b")
    return no_self_loops.selectExpr(
        "least(a, b) AS low", "greatest(a, b) AS high"
    ).distinct()


def _choose_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to a representative by taking two hops to the lowest-hash neighbour or itself.

    Ordering by hash rather than id prevents a chain of consecutive ids from shrinking by only one
    node per iteration. ``xxhash64`` has no collisions on 64-bit integers, so there are no ties.
    """
    min_endpoint = expr("if(xxhash64(low) < xxhash64(high), low, high) AS best")
    pointers = materialize(
        edges.select(explode(array("low", "high")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(expr("min_by(best, xxhash64(best)) AS via"))
    )
    representatives = skew_join(pointers, pointers.toDF("via", "leader"), ["via"])
    return _replace(pointers, representatives.select("node", "leader"))
