"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.operators.joins import join_lookup
from standin.shipping import ship_package
from standin.sources.scratch import materialize

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node of ``edges_df(a, b)``. A component's id is its smallest node.

    Each round merges nodes that select the same neighbour, which shrinks the graph by a constant factor
    regardless of topology. Once at most ``max_edges_per_task`` edges remain, a single task processes them.
    """
    return _compute_components(edges_df.select("a", "b"), max_edges_per_task, depth=0)


def _compute_components(
    edges_df: DataFrame, max_edges_per_task: int, depth: int
) -> DataFrame:
    edges_df = materialize(edges_df, "edges")
    if edges_df.count() <= max_edges_per_task:
        ship_package(edges_df.sparkSession)
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _label_partition_components, "node long, component long"
            ),
            "components",
        )

    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.array("a", "b").alias("ends")
    )
    neighbours_df = endpoints_df.select("node", F.explode("ends").alias("other"))
    assignments_df = neighbours_df.groupBy("node").agg(
        F.min_by("other", F.xxhash64(F.lit(depth), "other")).alias("group")
    )
    groups_df = materialize(assignments_df, "groups")
    for endpoint in ("a", "b"):
        edges_df = join_lookup(
            edges_df, groups_df.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges_df = edges_df.drop(endpoint).withColumnRenamed("group", endpoint)
    cross_edges_df = edges_df.where(F.col("a") != F.col("b"))
    contracted_df = cross_edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()

    group_labels_df = _compute_components(
        contracted_df, max_edges_per_task, depth + 1
    ).toDF("group", "label")
    labelled_df = join_lookup(groups_df, group_labels_df, ["group"]).select(
        "node", F.coalesce("label", "group").alias("label")
    )
    labelled_df = materialize(labelled_df, "labels")
    component_ids_df = labelled_df.groupBy("label").agg(
        F.min("node").alias("component")
    )
    return materialize(
        join_lookup(labelled_df, component_ids_df, ["label"], "inner").select(
            "node", "component"
        ),
        "components",
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest connected node for each node in ``range(n_nodes)``, given undirected edges ``(src, dst)``."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_partition_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1).astype(np.int64), return_inverse=True
    )
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[
                local_connected_components(len(nodes), *node_indices.reshape(2, -1))
            ],
        }
    )
