"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.staging import stage

EDGE_SCHEMA = "a long, b long"

# Approximate maximum number of edges a task buffers before compacting them.
MAX_EDGES_IN_MEMORY = 1_000_000


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for each node in the edge list ``a, b``, with one label per connected component.

    Each iteration contracts the graph by relabelling every node with the smallest id in its
    neighbourhood, until no edges remain. If node ids are randomly ordered, as hashes are, the number
    of iterations is logarithmic. Every iteration is staged, so losing an executor only requires
    rerunning its own tasks.
    """
    edges, mappings = stage(edges, "links"), []
    while not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node", "least(a, b) AS label"
        )
        mapping = LookupTable.measure(
            stage(
                endpoints.groupBy("node").agg(F.min("label").alias("label")), "renaming"
            )
        )
        relabelled = look_up(edges, {"new_a": ("a", mapping), "new_b": ("b", mapping)})
        remaining_edges = relabelled.where("new_a != new_b").selectExpr(
            "new_a AS a", "new_b AS b"
        )
        edges = stage(remaining_edges.mapInArrow(_compact_edges, EDGE_SCHEMA), "links")
        mappings.append(mapping)

    labels = mappings[0].entries if mappings else edges.toDF("node", "label")
    for mapping in mappings[1:]:
        labels = look_up(labels, {"newer": ("label", mapping)}).selectExpr(
            "node", "coalesce(newer, label) AS label"
        )
    return labels


def to_star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge list with the same components, linking each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_child], "b": nodes[parent[is_child]]})


def _compact_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compact(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return to_star_edges(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield compact(buffer)
            buffer = []
    if buffer:
        yield compact(buffer)
