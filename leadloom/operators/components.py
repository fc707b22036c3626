"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join, salted_join
from leadloom.operators.skew import find_hot_keys_per_table, rows_per_task
from leadloom.workspace import materialize


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` ID of each row's node. Isolated nodes use their own ID."""
    labels = connected_components(edges).toDF(node_col, "component")
    return lookup_join(df, labels, node_col).withColumn(
        "component", F.coalesce("component", node_col)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for a two-column DataFrame of undirected edges.

    Each component is labeled with its minimum node ID. Edges with a null endpoint are ignored,
    and nodes with no edge to another node are omitted.

    The graph is contracted until its edges fit in one task. Each iteration maps every node to
    the node with the lowest hash among itself and its neighbours. This removes a constant
    fraction of the nodes on average, so even a long chain needs only O(log n) iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    max_edges = rows_per_task(edges.sparkSession)
    edges = _normalize_edges(edges.toDF("a", "b"))
    mappings = []
    while edges.count() > max_edges:
        mapping, edges = _contract_graph(edges, seed=len(mappings))
        mappings.append(mapping)
    labels = _label_small_graph(edges)
    for mapping in reversed(mappings):
        labels = materialize(_propagate_labels(mapping, labels))
    return _relabel_by_min_node(labels) if mappings else labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once and return the `(node, target)` mapping and remaining edges."""
    target_expr = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS target"
    mapping = materialize(
        edges.selectExpr("explode(array(a, b)) AS node", target_expr)
        .groupBy("node")
        .agg(F.expr(f"min_by(target, xxhash64({seed}, target)) AS target"))
    )
    remapped = edges
    for endpoint, skewed_keys in zip(
        "ab", find_hot_keys_per_table((edges, "a"), (edges, "b"))
    ):
        remapped = salted_join(
            remapped,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            left_hot=skewed_keys,
        )
    return mapping, _normalize_edges(remapped.selectExpr("new_a AS a", "new_b AS b"))


def _propagate_labels(mapping: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each node in `mapping` the component of its contraction target."""
    joined = lookup_join(mapping, labels.toDF("target", "component"), "target")
    return joined.selectExpr("node", "coalesce(component, target) AS component")


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Replace the hash-dependent contraction labels with each component's minimum node ID."""
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return lookup_join(labels, min_nodes, "component").selectExpr(
        "node", "least AS component"
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The caller must check that the edges fit in one task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            columns = [list(parent), [find_root(node) for node in parent]]
            yield pa.record_batch(columns, batch.schema).rename_columns(
                ["node", "component"]
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_partition, f"node {node_type}, component {node_type}"
    )
