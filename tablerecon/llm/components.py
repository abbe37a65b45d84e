"""Cluster near duplicates into connected components without materializing all matching pairs.

Records with identical content are deduplicated into one *node*. The similarity search compares
nodes in *tiles* of bounded size, and each tile emits only a spanning forest of its verified links
and a link count per node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablerecon.llm.frames import stored
from tablerecon.operators.skew import (
    find_hot_groups_from_counts,
    exceeds_skew_threshold,
    salted_join,
)


def deduplicate_by_content(records: DataFrame, *payload_columns: str) -> DataFrame:
    """Return one row per ``content`` digest with its ``node``, ``copies`` and payload columns.

    Nodes sort by the smallest ``id`` among their duplicates. Null ``content`` rows are dropped.
    """
    agg_exprs = [F.min(_node_struct()).alias("node"), F.count("*").alias("copies")]
    grouped = records.filter(F.isnotnull("content")).groupBy("content")
    return stored(
        grouped.agg(
            *agg_exprs, *(F.first(name).alias(name) for name in payload_columns)
        ),
        "nodes",
    )


def forest_schema(nodes: DataFrame) -> StructType:
    """Return the output schema of :func:`build_spanning_forest`."""
    node_type = nodes.schema["node"].dataType
    return (
        StructType()
        .add("node", node_type)
        .add("root", node_type)
        .add("n_links", "long")
    )


def build_spanning_forest(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce the links between a tile's rows to a ``root`` and ``n_links`` per linked ``node``."""
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = np.arange(len(tile))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    linked = np.flatnonzero(n_links)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )


def assign_components(
    records: DataFrame, nodes: DataFrame, forests: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to each record from the per-tile forests.

    ``records`` must have a materialized ``serial`` row id. It salts the join, spreading duplicates
    across tasks even if they share an id.
    """
    forests = stored(forests, "forests")
    degrees = forests.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = (
        nodes.join(degrees, "node", "left")
        .join(connected_components(forests.select("node", "root")), "node", "left")
        .select(
            "content",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    hot_keys = find_hot_groups_from_counts(nodes, ["content"], "copies")
    comparable_df = records.filter(F.isnotnull("content"))
    assigned_df = salted_join(
        comparable_df, components, ["content"], "serial", hot_keys
    )
    singletons_df = records.filter(F.isnull("content")).withColumns(
        {"n_links": F.lit(0), "root": _node_struct()}
    )
    labels = {
        "component_id": F.col("root.id"),
        "kept": F.col("root").eqNullSafe(_node_struct()),
    }
    return (
        assigned_df.unionByName(singletons_df)
        .withColumns(labels)
        .drop("content", "serial", "root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its component's minimum, ``root``.

    In each iteration, every node takes its smallest neighbour as its parent. The parent edge is
    shortcut to the grandparent, and all other edges are rewired to the parents of their endpoints
    (Liu and Tarjan, 2019). Path lengths halve per iteration and the edge count never grows.
    """
    edges = stored(
        _orient_edges(edges, *map(F.col, edges.columns), F.lit(True)), "edges"
    )
    while not edges.filter("moved").isEmpty():
        edges_with_parents = _with_parents(edges)
        is_parent_edge = F.col("root") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        changed = ~is_parent_edge | F.isnotnull("beyond")
        edges = stored(
            _orient_edges(
                edges_with_parents, new_src, F.coalesce("beyond", "root"), changed
            ),
            "edges",
        )
    return edges.drop("moved")


def _with_parents(edges: DataFrame) -> DataFrame:
    """Add the parent of each edge's node as ``parent`` and that of its root, if any, as ``beyond``.

    A single partial aggregation finds both the parents and the high-degree nodes, whose edges are
    salted across tasks.
    """
    endpoints = edges.select("node", "root").union(edges.select("root", F.lit(None)))
    agg_exprs = [F.min("root").alias("parent"), F.count("*").alias("degree")]
    nodes = stored(endpoints.groupBy("node").agg(*agg_exprs), "parents")
    is_skewed = not nodes.filter(exceeds_skew_threshold(F.col("degree"))).isEmpty()
    for join_key, salt_column, parent_column in [
        ("node", "root", "parent"),
        ("root", "node", "beyond"),
    ]:
        parents = nodes.toDF(join_key, parent_column, "degree")
        hot_keys = (
            find_hot_groups_from_counts(parents, [join_key], "degree")
            if is_skewed
            else None
        )
        edges = salted_join(
            edges,
            parents.drop("degree").dropna(),
            [join_key],
            salt_column,
            hot_keys,
            "left",
        )
    return edges


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger endpoint to the smaller, dropping self-loops and duplicates."""
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]
    return (
        edges.filter(src != dst)
        .select(*endpoints, changed.alias("moved"))
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )


def _node_struct() -> Column:
    return F.struct(F.isnull("id").alias("has_no_id"), "id", "content")
