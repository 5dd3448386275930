"""Cosine nearest-neighbour search using query-aware LSH collision counting (Huang et al., 2015).

The index holds one sorted array per random projection. A query defines a window centred on its own
projected value in each array, and a vector's collision count is the number of windows containing
it. Widening the windows replaces rehashing at a larger radius. Only vectors with enough collisions
are scored exactly, and the search stops once the radius covers the k-th nearest candidate.

Vectors are partitioned into blocks and queries into batches, so task memory is bounded regardless
of table size. Every (block, batch) pair is searched and returns k rows per query. Each vector is
shuffled once per batch, so the batch count is kept as low as memory and parallelism allow.
"""

from dataclasses import dataclass
from math import ceil, floor, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import column

# Windows are aligned to pages of a sorted array, so a vector's position fits in one byte.
_PAGES = 256
_PROJECTIONS_PER_BATCH = 16
_CANDIDATES_PER_NEIGHBOUR = 6

# Below this many queries, shuffling a block to another core and indexing it is not worth the cost.
_QUERIES_PER_CORE = 256

_RESULT_TYPES = {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Index and search parameters.

    At search radius R (a distance between unit vectors), each window has half-width `window` * R.
    R starts at `first_radius` and grows by at most a factor of `growth` per round. A vector within
    R misses the collision threshold with probability of about `miss_rate`. Each task holds about
    `block_rows` vectors and up to about `batch_queries` queries; the latter never affects results.
    """

    projections: int = 128
    window: float = 1.5
    first_radius: float = 0.125
    growth: float = 4.0
    miss_rate: float = 0.02
    block_rows: int = 16_384
    batch_queries: int = 16_384
    seed: int = 0

    def __post_init__(self):
        sizes = (self.projections, self.window, self.first_radius, self.block_rows)
        if (
            min(*sizes, self.batch_queries) <= 0
            or self.growth <= 1
            or not 0 < self.miss_rate < 0.5
        ):
            raise ValueError(
                "sizes must be positive, growth above 1 and miss_rate below 0.5"
            )

    @property
    def threshold(self) -> int:
        """Return the minimum collision count for a vector to be scored exactly."""
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(self.window) - 1
        stddev = sqrt(self.projections * collision_prob * (1 - collision_prob))
        return floor(
            self.projections * collision_prob + normal.inv_cdf(self.miss_rate) * stddev
        )

    def batches(self, queries: int, blocks: int, cores: int) -> int:
        """Return the smallest batch count that fits in task memory and makes good use of cores."""
        batches_for_parallelism = min(
            ceil(cores / blocks), ceil(queries / _QUERIES_PER_CORE)
        )
        return max(ceil(queries / self.batch_queries), batches_for_parallelism, 1)


class BlockIndex:
    """In-memory index of sorted random projections for one block of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionCountingConfig
    ):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._norms = np.sqrt(np.einsum("vd,vd->v", vectors, vectors))
        shape = (settings.projections, vectors.shape[1])
        self._directions = np.random.RandomState(settings.seed).standard_normal(shape)
        projected = self._directions @ (vectors / self._norms[:, None]).T
        order = projected.argsort(axis=1)

        # For each sorted array, store only each vector's page number and each page's upper bound.
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._pages, order, np.arange(len(ids)) * _PAGES // len(ids), axis=1
        )
        page_end_indices = (np.arange(1, _PAGES) * len(ids) - 1) // _PAGES
        page_ends = np.take_along_axis(projected, order[:, page_end_indices], axis=1)

        # Offset the arrays into disjoint ranges and concatenate, so one search finds all windows.
        self._reach = 2 * np.linalg.norm(self._directions, axis=1).max() + 1
        self._lanes = 3 * self._reach * np.arange(settings.projections)
        self._page_ends = (page_ends + self._lanes[:, None]).ravel()

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine scores of the k nearest vectors found, excluding `query_id`.

        The few vectors with the most collisions are scored even if below the threshold. This
        gives an early upper bound on the radius, which allows it to grow in large steps.
        """
        settings = self._settings
        norm = sqrt(np.einsum("d,d->", query, query))
        centres = self._directions @ (query / norm) + self._lanes
        ids = self._ids[:0]
        scores = np.empty(0)
        is_pending = self._ids != query_id
        radius = settings.first_radius
        kth_distance = np.inf
        kth_score = -np.inf
        while is_pending.any():
            collisions = self._collisions(
                centres, min(settings.window * radius, self._reach)
            )
            min_collisions = settings.threshold
            if radius < kth_distance:
                tail_counts = np.bincount(collisions[is_pending])[::-1].cumsum()
                min_collisions = min(
                    min_collisions,
                    np.count_nonzero(tail_counts >= _CANDIDATES_PER_NEIGHBOUR * k),
                )
            candidates = np.flatnonzero(is_pending & (collisions >= min_collisions))
            is_pending[candidates] = False

            dot_products = np.einsum(
                "vd,d->v", self._vectors.take(candidates, axis=0), query
            )
            cosines = dot_products / (self._norms[candidates] * norm)
            candidates = candidates[cosines >= kth_score]
            cosines = cosines[cosines >= kth_score]
            ids, scores = _top_k_distinct(
                np.append(ids, self._ids[candidates]), np.append(scores, cosines), k
            )
            kth_score = scores[-1] if len(ids) == k else kth_score
            kth_distance = sqrt(max(2 - 2 * kth_score, 0))
            if kth_distance <= radius:
                break
            radius = min(radius * settings.growth, kth_distance)
        return ids, scores

    def _collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count how many of the windows around `centres` contain each vector."""
        first = np.searchsorted(self._page_ends, centres - half_width, "left")
        last = np.searchsorted(self._page_ends, centres + half_width, "right")
        first_page = (first - (_PAGES - 1) * np.arange(len(centres))).astype(np.uint8)[
            :, None
        ]
        page_span = (last - first).astype(np.uint8)[:, None]
        collisions = np.zeros(len(self._ids), np.min_scalar_type(len(centres)))
        for start in range(0, len(centres), _PROJECTIONS_PER_BATCH):
            chunk = slice(start, start + _PROJECTIONS_PER_BATCH)
            # Pages before the window underflow to a large uint8, so one comparison is enough.
            in_window = self._pages[chunk] - first_page[chunk] <= page_span[chunk]
            collisions += in_window.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return collisions


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: CollisionCountingConfig = CollisionCountingConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's k nearest vectors.

    The score is the exact cosine similarity in double precision, with ties broken by smaller id.
    A query never matches its own id and is compared only with vectors of the same dimension; if
    there are fewer than k, all are returned. Rows are skipped if the id is null, or the vector is
    null, empty, all zeros or has a null or non-finite component. Duplicate ids are deduplicated
    by best score. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks = max(ceil(vectors.count() / settings.block_rows), 1)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_batches = settings.batches(queries.count(), num_blocks, num_cores)
    vector_blocks = _select_valid_vectors(vectors, id_column, vector_column).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    query_batches = _select_valid_vectors(queries, id_column, vector_column).withColumn(
        "batch", _hash_partition_id(num_batches)
    )

    def search_block(block: pa.Table, batch: pa.Table) -> pa.Table:
        results = {name: [] for name in _RESULT_TYPES}
        if block.num_rows and batch.num_rows:
            index = BlockIndex(
                block["id"].to_numpy(), _to_scaled_matrix(block), settings
            )
            for query_id, query in zip(
                batch["id"].to_pylist(), _to_scaled_matrix(batch)
            ):
                ids, scores = index.search(query_id, query, k)
                results["query_id"] += [query_id] * len(ids)
                results["id"] += ids.tolist()
                results["score"] += scores.tolist()
        return pa.table(results, pa.schema(_RESULT_TYPES))

    cogroup_keys = ["block", "batch", "length"]
    vector_blocks = vector_blocks.withColumn(
        "batch", _explode_partition_ids(num_batches)
    ).groupBy(cogroup_keys)
    query_batches = query_batches.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).groupBy(cogroup_keys)
    matches_df = vector_blocks.cogroup(query_batches).applyInArrow(
        search_block, "query_id bigint, id bigint, score double"
    )
    matches_df = matches_df.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = matches_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias("vec_id"), "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select distinct ids with finite, non-zero vectors. Floats are upcast only inside the task."""
    is_float32 = df.select(column(vector_column)).dtypes[0][1] == "array<float>"
    vector = column(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    df = df.select(column(id_column).cast("bigint").alias("id"), vector.alias("vector"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return df.distinct().withColumn("length", F.size("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Stack vectors, scaling each by a power of two to avoid overflow without rounding error."""
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(float)
        .reshape(table.num_rows, -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _top_k_distinct(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k distinct ids and their scores, sorted by descending score."""
    order = np.lexsort((ids, -scores))
    first_indices = np.sort(np.unique(ids[order], return_index=True)[1])
    return ids[order[first_indices[:k]]], scores[order[first_indices[:k]]]
