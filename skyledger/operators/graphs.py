"""Connected components and shortest paths over edge DataFrames."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import pin, pin_as_table, materialize_with_count
from skyledger.operators.joins import lookup
from skyledger.session import rows_per_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for an undirected graph given as ``(a, b)`` edges of bigint ids.

    A component is labelled with the id of one of its nodes. Nodes with no edge to another node are omitted.

    Each iteration contracts every node into the neighbour with the lowest hash, which removes a constant fraction of
    the nodes regardless of topology (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Once the remaining edges fit in a single task, they are labelled with union-find.
    """
    spark = edges.sparkSession
    edges, edge_count = materialize_with_count(_simplify_edges(edges))
    contractions = []
    while edge_count > rows_per_task(spark):
        mapping = pin_as_table(_lowest_neighbours(edges, seed=len(contractions)))
        contractions.append(mapping)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                "inner",
                ["a", "b"],
            )
        edges, edge_count = materialize_with_count(
            _simplify_edges(edges.selectExpr("new_a AS a", "new_b AS b"))
        )

    labels = _label_with_union_find(edges)
    for mapping in reversed(contractions):
        joined = lookup(
            mapping,
            pin_as_table(labels).withColumnRenamed("node", "into"),
            ["into"],
            "left",
            ["node"],
        )
        # A contraction target with no remaining edges has no label to propagate, so its id becomes the label.
        labels = joined.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def components_by_shared_value(node_values: DataFrame) -> DataFrame:
    """Find the :func:`connected_components` of nodes that share a value, given materialised ``(node, value)`` pairs.

    Each node is linked only to the lowest node with the same value, so a frequent value adds a star, not a clique.
    """
    min_node_per_value = node_values.groupBy("value").agg(F.min("node").alias("b"))
    edges = lookup(
        node_values, min_node_per_value, ["value"], "inner", ["node"], large=True
    )
    return connected_components(edges.withColumnRenamed("node", "a"))


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length, ``hops``, for each reachable ``(origin, destination)`` pair of a directed graph.

    Runs a breadth-first search from all nodes at once. Each iteration extends only the paths found by the previous one.
    """
    edges = pin(
        edges.where("origin <> destination").select("origin", "destination").distinct()
    )
    next_hops = edges.toDF("via", "next")
    if edges.count() <= rows_per_task(edges.sparkSession):
        next_hops = F.broadcast(next_hops)

    paths = edges.selectExpr("*", "1 AS hops", "true AS is_new")
    while not paths.where("is_new").isEmpty():
        extended = (
            paths.where("is_new")
            .withColumnRenamed("destination", "via")
            .join(next_hops, "via")
        )
        candidates = extended.where("origin <> next").selectExpr(
            "origin", "next", "hops + 1", "true"
        )
        pairs = (
            paths.withColumn("is_new", F.lit(False))
            .union(candidates)
            .groupBy("origin", "destination")
        )
        paths = pin(
            pairs.agg(F.min("hops").alias("hops"), F.bool_and("is_new").alias("is_new"))
        )
    return paths.drop("is_new")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``into``, the node with the lowest hash among itself and its neighbours."""
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("into"))


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The caller must ensure that the edges fit in a single task."""

    def label_partition(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        yield pd.DataFrame(
            [(node, find_root(node)) for node in parent],
            columns=["node", "component"],
            dtype="int64",
        )

    return edges.coalesce(1).mapInPandas(
        label_partition, "node bigint, component bigint"
    )
