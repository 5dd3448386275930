"""Distributed connected components using star contraction."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.scratch import ScratchStorage
from tradeloom.operators.joins import Lookup, join_lookups

LINK_SCHEMA = "node bigint, other bigint"

# Approximate number of edges that each task contracts in memory.
LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Map each `node` to the minimum node of its component, returned as `other`.

    `edges` holds undirected (`node`, `other`) pairs and may contain duplicates. Component roots
    get no output row. Each iteration contracts components within each partition, then runs one
    large-star and one small-star step (Kiveris et al., 2014). The edge count never increases, and
    the number of iterations is logarithmic in the component size.
    """
    while True:
        edges = scratch.store(edges)
        num_partitions = ceil(edges.count() / LINKS_PER_TASK)
        if not num_partitions:
            return edges
        edges = scratch.store(
            edges.coalesce(num_partitions).mapInArrow(
                _contract_local_components, LINK_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(scratch.store(_large_star(edges, scratch)), scratch)


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to its local component's minimum."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while np.not_equal(*(roots := parent[endpoints])).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_non_root = nodes != nodes[parent]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[parent][is_non_root]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.max("is_larger").alias("leaf")
    )
    return degrees.filter("leaf = 1 AND links > 1").count() == 0


def _with_min_neighbour(
    edges: DataFrame, end: str, scratch: ScratchStorage
) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("node").alias(end)).agg(
        F.min("other").alias("smallest")
    )
    return join_lookups(
        edges, Lookup(scratch.store(min_neighbours), [end], grows=True), is_scan=True
    )


def _large_star(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = _with_min_neighbour(edges, "other", scratch)
    return joined.select(
        "node", F.coalesce("smallest", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = _with_min_neighbour(edges, "node", scratch)
    return joined.select(
        node.alias("node"), F.col("smallest").alias("other")
    ).distinct()
