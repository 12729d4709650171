"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Vectors are clustered into k-means cells, and each query probes only its nearest cells. The probe
depth is calibrated by an exhaustive search on a sample, which shows how many cells it takes to
reach the true neighbours. Reported similarities are always exact.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from touchline.operators.ranking import top_k_per_group
from touchline.sources.storage import materialize

log = logging.getLogger(__name__)

BLOCK_SIZE = 2048
_SEED = 42


def find_nearest_neighbours(
    vectors: DataFrame, size: int, recall: float = 0.98, sample_size: int = 2048
) -> DataFrame:
    """Find the ``size`` most similar other ids for each ``id`` with a unit-length ``vector``.

    Returns ``id``, ``rank_no``, ``neighbour`` and ``similarity``, breaking ties by the smaller
    neighbour id. ``recall`` is the target fraction of true neighbours found; at 1 the search is exact.
    The number of cells is the square root of the vector count, with no upper limit. A sample of
    ``sample_size`` vectors is used to estimate the probe depth needed for the target recall.
    """
    vectors = materialize(vectors.select("id", "vector"))
    num_vectors = vectors.count()
    centroids = _fit_centroids(vectors, num_vectors)
    # Ties are broken by id, so only the smallest ids among duplicate vectors can be neighbours.
    candidates = top_k_per_group(vectors, ["vector"], ["id"], size + 1).drop("rank_no")
    members = materialize(_assign_nearest_cells(candidates, centroids, 1).drop("depth"))
    cell_sizes = [row["count"] for row in members.groupBy("cell").count().collect()]
    probe_depth = len(centroids)
    if recall < 1 and probe_depth > 1:
        sample = vectors.orderBy(F.xxhash64("id")).limit(sample_size)
        min_depth = _compute_min_probe_depth(size + 1, cell_sizes, len(centroids))
        probe_depth = max(
            min_depth, _estimate_probe_depth(sample, members, centroids, size, recall)
        )
    log.info(
        "searching %d of %d cells for each of %d vectors",
        probe_depth,
        len(centroids),
        num_vectors,
    )
    neighbours = _search(
        _assign_nearest_cells(vectors, centroids, probe_depth), members, size
    )
    return neighbours.select("id", "rank_no", "neighbour", "similarity")


def _fit_centroids(vectors: DataFrame, num_vectors: int) -> np.ndarray:
    if not num_vectors:
        return np.zeros((1, 0))
    features = (
        vectors.select("vector")
        .distinct()
        .select(array_to_vector("vector").alias("features"))
    )
    kmeans = KMeans(
        k=max(math.isqrt(num_vectors), 2), initMode="random", maxIter=5, seed=_SEED
    )
    return np.array(kmeans.fit(features).clusterCenters())


def _compute_min_probe_depth(count: int, cell_sizes: list[int], num_cells: int) -> int:
    """Return the worst-case number of cells that must be probed to cover ``count`` members."""
    cumulative_sizes = np.cumsum(
        [0] * (num_cells - len(cell_sizes)) + sorted(cell_sizes)
    )
    return min(num_cells, int(np.searchsorted(cumulative_sizes, count)) + 1)


def _estimate_probe_depth(
    sample: DataFrame,
    members: DataFrame,
    centroids: np.ndarray,
    size: int,
    recall: float,
) -> int:
    exact_neighbours = _search(
        _assign_nearest_cells(sample, centroids, len(centroids)), members, size
    )
    return math.ceil(exact_neighbours.agg(F.percentile("depth", recall)).first()[0]) + 1


def _to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assign_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> DataFrame:
    """Explode each vector into rows for its ``count`` nearest cells; ``depth`` is the cell's 0-based rank."""

    @F.arrow_udf("array<int>")
    def find_nearest_cells(batch: pa.Array) -> pa.Array:
        ranked_cells = []
        for chunk in np.array_split(
            _to_numpy_matrix(batch),
            math.ceil(len(batch) * len(centroids) / BLOCK_SIZE**2),
        ):
            distances = (centroids**2).sum(axis=1) - 2 * chunk @ centroids.T
            ranked_cells.extend(
                np.argsort(distances, axis=1)[:, :count].astype(np.int32)
            )
        return pa.array(ranked_cells)

    cells = find_nearest_cells("vector") if len(centroids) > 1 else F.array(F.lit(0))
    return vectors.select("id", "vector", F.posexplode(cells).alias("depth", "cell"))


def _search(probes: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """Find the top members for each query. Large cells are split into blocks, one matrix product per task."""

    def top_k_in_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return schema.empty_table()
        candidates = candidates.sort_by("id")
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        dot_products = (
            _to_numpy_matrix(queries["vector"].combine_chunks())
            @ _to_numpy_matrix(candidates["vector"].combine_chunks()).T
        )
        scores = np.where(
            query_ids[:, None] == candidate_ids, -np.inf, dot_products.round(12)
        )
        rows, results = np.arange(len(query_ids)), []
        for _ in range(size):
            best = scores.argmax(axis=1)
            result = pa.table(
                [query_ids, queries["depth"], candidate_ids[best], scores[rows, best]],
                schema=schema,
            )
            results.append(result.filter(np.isfinite(scores[rows, best])))
            scores[rows, best] = -np.inf
        return pa.concat_tables(results)

    schema = pa.schema(
        {"id": "int64", "depth": "int32", "neighbour": "int64", "similarity": "float64"}
    )
    blocks = materialize(
        probes.select("cell", F.lit(True).alias("asks"))
        .unionByName(members.select("cell", F.lit(False).alias("asks")))
        .groupBy("cell")
        .agg(
            F.expr(f"ceil(count_if(asks) / {BLOCK_SIZE}) AS probe_blocks"),
            F.expr(f"ceil(count_if(NOT asks) / {BLOCK_SIZE}) AS member_blocks"),
        )
        .filter("probe_blocks > 0 AND member_blocks > 0")
    )
    block_neighbours = (
        _group_by_block_pair(probes, blocks, "probe", "member")
        .cogroup(_group_by_block_pair(members, blocks, "member", "probe"))
        .applyInArrow(
            top_k_in_block, "id bigint, depth int, neighbour bigint, similarity double"
        )
    )
    return top_k_per_group(
        block_neighbours, ["id"], [F.desc("similarity"), "neighbour"], size
    )


def _group_by_block_pair(
    df: DataFrame, blocks: DataFrame, side: str, other_side: str
) -> GroupedData:
    """Hash each row to one block of ``side`` and replicate it across all blocks of ``other_side``."""
    return (
        df.join(blocks, "cell")
        .selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        .groupBy("cell", "probe_block", "member_block")
    )
