"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from debutcast.operators.joins import lookup
from debutcast.session import materialize

# Maximum number of Arrow batches a task holds in memory: one million edges at the default batch size.
BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, component) row for each node in a two-column edge list.

    In each iteration, tasks find local components within bounded chunks of edges, and each node
    is assigned a leader: the first node of its local components in a new pseudo-random order. This
    shrinks any graph by a constant factor on average, so even a long chain needs only O(log n)
    iterations. Adjacency lists are never collected, so high-degree nodes are not a bottleneck.
    """
    edges = edges.toDF("node", "neighbour")
    leaders_by_iteration = []
    for seed in count():
        leaders = materialize(_assign_leaders(edges, seed))
        leaders_by_iteration.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
        if edges.isEmpty():
            break

    components = leaders_by_iteration.pop().toDF("node", "component")
    for leaders in reversed(leaders_by_iteration):
        joined = lookup(
            leaders, components.toDF("leader", "component"), "leader", "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            endpoints = pa.table(pc.list_flatten(pa.Table.from_batches(chunk)["ends"]))
            nodes = pc.unique(endpoints.sort_by("place")["node"])
            labels = min_component_labels(
                *pc.index_in(endpoints["node"], nodes).to_numpy().reshape(-1, 2).T,
                len(nodes),
            )
            yield pa.record_batch({"node": nodes, "offer": nodes.take(labels)})

    endpoints = array(
        *(
            struct(col(name).alias("node"), hash_node(name).alias("place"))
            for name in edges.columns
        )
    )
    node_type = edges.schema["node"].dataType.simpleString()
    local_leaders = edges.select(endpoints.alias("ends")).mapInArrow(
        find_local_leaders, f"node {node_type}, offer {node_type}"
    )
    return local_leaders.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_edges = lookup(
        lookup(edges, leaders.toDF("node", "a"), "node"),
        leaders.toDF("neighbour", "b"),
        "neighbour",
    )
    non_loop_edges = leader_edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("node"), greatest("a", "b").alias("neighbour")
    ).distinct()
