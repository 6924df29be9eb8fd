"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a new random priority, merges it into the locally reachable node with
the lowest priority value and relabels the edges. A constant fraction of the nodes is eliminated each
time, so even a long chain converges in a logarithmic number of iterations, and no iteration has to
collect a whole component or all of a node's edges in one task.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.grouping import aggregate_by
from rentroll.sources.scratch import materialize, materialize_result, release

_BATCHES_IN_MEMORY = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for undirected edges between string or integer nodes ``a`` and ``b``.

    A component's id is its smallest node. Isolated nodes are excluded.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_graph(edges))


def label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component, given edges ``a`` to ``b``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges = _canonicalize_edges(edges)
    merge_history = []
    while not edges.isEmpty():
        merge_labels = _compute_merge_labels(edges, seed=len(merge_history))
        merge_history.append(merge_labels)
        relabelled = previous_edges = edges
        for endpoint in ("a", "b"):
            relabelled = (
                relabelled.join(merge_labels.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = _canonicalize_edges(relabelled)
        release(previous_edges)
    if not merge_history:
        return edges.selectExpr("a AS node", "a AS component", "0L AS size")

    # Later iterations have fewer rows, so resolve the labels in reverse order.
    labels = merge_history.pop()
    for merge_labels in reversed(merge_history):
        joined = merge_labels.join(labels.toDF("label", "final"), "label", "left")
        previous_labels = labels
        labels = materialize(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
        release(merge_labels, previous_labels)
    components = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    return labels.join(components, "label").drop("label")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_merge_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``label`` of the node it merges into."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {
            f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    candidates = ranked.mapInPandas(
        _find_local_representatives,
        f"node {node_type}, priority bigint, label {node_type}",
    )
    return materialize(
        aggregate_by(
            candidates,
            ["node"],
            F.min(F.struct("priority", "label"))["label"].alias("label"),
        )
    )


def _find_local_representatives(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Label each node with the connected node that has the lowest priority value, within each chunk of edges.

    Searching beyond direct neighbours needs no shuffle and avoids most of the small final iterations.
    """
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        edges = pd.concat(chunk)
        endpoints = [
            edges[[endpoint, f"{endpoint}_priority"]].set_axis(
                ["node", "priority"], axis=1
            )
            for endpoint in ("a", "b")
        ]
        nodes = (
            pd.concat(endpoints)
            .drop_duplicates("node")
            .sort_values(["priority", "node"], ignore_index=True)
        )
        index = pd.Index(nodes["node"])
        root = label_components(
            index.get_indexer(edges["a"]), index.get_indexer(edges["b"]), len(nodes)
        )
        yield nodes.assign(
            priority=nodes["priority"].to_numpy()[root],
            label=nodes["node"].to_numpy()[root],
        )
