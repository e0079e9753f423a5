"""Distributed connected components over an edge list of any size."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.frames import fan_out, aggregate_by
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.sources.scratch import materialise

# Number of Arrow batches a task holds in memory at once: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def find_local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in the connected component of each node ``0 .. num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_edges(
    salt: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract the components in each chunk of edges, rooting each at its node of lowest pseudo-random priority."""
    multiplier = np.random.default_rng(salt).integers(2**62) * 2 + 1
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate(
            [edges["left"].to_numpy(), edges["right"].to_numpy()]
        )
        priorities, first_seen, local_ids = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_seen]
        roots = find_local_roots(*local_ids.reshape(2, -1), len(priorities))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
        )


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` (a member's id) for every endpoint of the ``(left, right)`` edges.

    Each task first contracts its own edges into stars. These are rebalanced by node, which spreads a high-degree node
    over multiple tasks, and contracted again. A node that appears in several tasks connects their local components,
    giving a much smaller graph that is solved recursively. The number of rounds is logarithmic in the length of the
    longest path, and each round is materialised to scratch storage.
    """
    prepare_workers(edges.sparkSession)

    def contract(pairs: DataFrame) -> DataFrame:
        return pairs.mapInArrow(
            partial(_contract_edges, depth), "node long, root long, priority long"
        )

    symmetric_edges = contract(edges).selectExpr(
        fan_out("left, right", ["node", "root"], ["root", "node"])
    )
    # Sort on both columns so that a retried task contracts the same chunks.
    merged = contract(
        symmetric_edges.hint("rebalance", "left").sortWithinPartitions("left", "right")
    )
    with_labels = merged.selectExpr(
        "node", "root", "min_by(root, priority) OVER (PARTITION BY node) AS label"
    )
    node_roots = materialise(with_labels.distinct(), "roots")
    labelled = node_roots.filter("root = label").select("node", "label")
    cross_edges = node_roots.filter("root != label").selectExpr(
        "root AS left", "label AS right"
    )
    if cross_edges.isEmpty():
        return labelled.withColumnRenamed("label", "component")
    label_components = connected_components(cross_edges, depth + 1).withColumnRenamed(
        "node", "label"
    )
    resolved = salted_lookup(labelled, label_components, "label", "node")
    return resolved.selectExpr("node", "coalesce(component, label) AS component")


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add ``smallest``, the minimum ``value_col`` in each node's component. Isolated nodes get their own value."""
    members = materialise(
        connected_components(edges).join(nodes.select("node", value_col), "node"),
        "members",
    )
    component_mins = aggregate_by(members, "component", f"min({value_col}) AS reached")
    node_mins = salted_lookup(
        members.drop(value_col), component_mins, "component", "node"
    ).drop("component")
    return nodes.join(node_mins, "node", "left").selectExpr(
        *nodes.columns, f"coalesce(reached, {value_col}) AS smallest"
    )
