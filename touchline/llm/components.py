"""Distributed connected components for graphs too large for one machine.

Large-star and small-star steps (Kiveris et al., 2014) alternate until every node points at the
minimum node of its component. They use only min aggregations and joins, so a high-degree node is
pre-aggregated or split like any hot key. Between iterations, each task also contracts the edges in
its own partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import written
from touchline.operators.joins import lookup

EDGE_SCHEMA = "node long, root long"
_MAX_EDGES_PER_BATCH = 1 << 20


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component, given edges as two long columns.

    Root nodes get no row of their own.
    """
    stars = written(_contract_partitions(edges.toDF("node", "root")))
    while not _has_converged(stars):
        stars = written(_contract_partitions(_small_star(_large_star(stars))))
    return stars


def contract_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into star graphs with the same connectivity, in bounded batches."""
    buffer, edge_count = [], 0
    for endpoints in edge_batches:
        buffer.append(np.stack(endpoints))
        edge_count += len(endpoints[0])
        if edge_count >= _MAX_EDGES_PER_BATCH:
            yield _union_find(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _union_find(np.hstack(buffer))


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Run union-find by hooking roots to smaller roots and pointer jumping."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[root[non_roots]]})


def _contract_partitions(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
        )

    return edges.distinct().mapInArrow(contract_partition, EDGE_SCHEMA)


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy(F.col("node").alias("end"))
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("end", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges, "root"), ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _find_min_neighbours(edges, "node"), ["node"])
    return joined.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    return (
        roles.groupBy("node")
        .agg((F.sum("has_root") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
