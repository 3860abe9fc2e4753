"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import map_partitions
from paysieve.operators.skew import salted_join
from paysieve.sources.workspace import landed

EDGES_SCHEMA = "node long, parent long"
# Number of edges a task buffers before contracting them.
EDGES_PER_BATCH = 2**19

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``parent``) edges to one row per node, with its component's minimum node as ``parent``.

    The minimum node itself has no row. The number of iterations is logarithmic in the size of the largest component.
    """
    edges = _contract_partitions(edges.select("node", "parent"))
    while not _is_star_forest(edges):
        edges = _contract_partitions(
            _small_stars(_contract_partitions(_large_stars(edges)))
        )
    return edges


def contract_edges(chunks: Iterable[Edges]) -> Iterator[Edges]:
    """Contract bounded batches of edges into stars rooted at their minimum nodes, preserving connectivity."""
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk[0])
        if size >= EDGES_PER_BATCH:
            yield _to_star_edges(np.concatenate(pending, axis=1))
            pending, size = [], 0
    if size:
        yield _to_star_edges(np.concatenate(pending, axis=1))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return landed(map_partitions(edges.distinct(), _contract_batches, EDGES_SCHEMA))


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Edges]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _to_star_edges(edges: np.ndarray) -> Edges:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _with_min_parent(edges: DataFrame, center_col: str) -> DataFrame:
    """Add ``least``, the minimum of the center node and its parents. Salting handles skew from high-degree nodes."""
    min_parents = edges.groupBy(F.col("node").alias(center_col)).agg(
        F.min("parent").alias("least")
    )
    joined = salted_join(edges, min_parents, center_col, ["node", "parent"], "left")
    return joined.withColumn("least", F.coalesce("least", center_col))


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    return _with_min_parent(edges, "parent").select(
        "node", F.col("least").alias("parent")
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _with_min_parent(edges, "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).count() == 0
