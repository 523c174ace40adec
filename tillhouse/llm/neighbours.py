"""Approximate maximum inner product search (MIPS) using LSH collision counting.

Implements query-aware LSH (Huang, Feng, Zhang, Fang and Ng, VLDB 2015). An index stores one sorted
array per random projection. A query centres a window on its own projection in each array and widens
all windows iteratively, which emulates rehashing at a larger radius (virtual rehashing). A vector
that falls in enough windows becomes a candidate and is verified by its exact inner product.

Spark hash-partitions the vectors into shards (the ``shelf`` column) and the queries into batches,
both of bounded size. Partitioning is by id, so duplicate vectors cause no skew. Each task searches
one shard for one batch, and Spark merges the top-k results. A task indexes its shard block by
block, in descending norm order. A query's current top k bounds its search radius in later blocks
and prunes blocks whose norms are too small to improve the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil, inf, isfinite, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tillhouse.storage.scratch import materialize

# Window half-width as a multiple of the search radius, which is a distance on the unit sphere.
BUCKET_HALF_WIDTH = 1.15
INITIAL_RADIUS = 0.3
RADIUS_GROWTH = 1.3
# Number of pages per sorted array. Arrays are always read in whole pages.
NUM_PAGES = 255
# Number of a block's own vectors used as trial queries to calibrate the starting radius.
TRIAL_QUERIES = 16
MIN_GRID_SIDE = 4
MAX_TASKS = 100_000


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    projections: int = 96,
    miss_rate: float = 0.05,
    block_rows: int = 32_768,
    shelf_values: int = 1 << 24,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact inner product in
    double precision, ties go to the smaller id, and a query never matches its own id. A vector as
    close as the k-th result is missed with a probability of about ``miss_rate``, and closer ones
    far less often. If there are fewer than ``k`` candidates, all are returned.

    Task memory is bounded regardless of dimension: a vector shard, and a query batch with its
    results, each hold about ``shelf_values`` values. An index has at most ``block_rows`` vectors.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Vectors of
    different dimensions are never compared. Other columns are ignored; empty input returns no rows.
    """
    if min(k, block_rows, shelf_values) < 1:
        raise ValueError("k, block_rows and shelf_values must be positive")
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    num_shards = _count_partitions(vectors, col("length") + 1, shelf_values)
    num_batches = _count_partitions(queries, col("length") + 4 * k, shelf_values)
    num_tasks = min(num_shards * num_batches, MAX_TASKS)

    def group_by_cell(df: DataFrame, shard_id: Column, batch_id: Column):
        assigned_df = df.withColumn("shelf", shard_id).withColumn("batch", batch_id)
        cell_id = col("shelf").cast("bigint") * num_batches + col("batch")
        assigned_df = assigned_df.withColumn("task", (cell_id % num_tasks).cast("int"))
        return assigned_df.repartitionById(num_tasks, "task").groupBy(
            "task", "shelf", "batch", "length"
        )

    def search(shard: pa.Table, batch: pa.Table) -> pa.Table:
        build_index = partial(
            CollisionIndex, projections=projections, miss_rate=miss_rate, seed=seed
        )
        return _search_cell(shard, batch, k, block_rows, build_index)

    vector_groups = group_by_cell(
        vectors, _hash_partition_id(num_shards), _explode_partition_ids(num_batches)
    )
    query_groups = group_by_cell(
        queries, _explode_partition_ids(num_shards), _hash_partition_id(num_batches)
    )
    matches_df = vector_groups.cogroup(query_groups).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = matches_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.where(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id. Float32 is upcast only in tasks, after shuffling."""
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    return (
        df.select(col("vec_id").cast("bigint"), embedding)
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("length", size("embedding"))
    )


def _count_partitions(
    df: DataFrame, values_per_row: Column, values_per_partition: int
) -> int:
    (total_values,) = df.agg(F.sum(values_per_row)).first()
    return max(MIN_GRID_SIDE, ceil((total_values or 0) / values_per_partition))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_cell(
    shard: pa.Table,
    batch: pa.Table,
    k: int,
    block_rows: int,
    build_index: Callable[[np.ndarray, np.ndarray], CollisionIndex],
) -> pa.Table:
    best_ids = np.zeros((batch.num_rows, k), np.int64)
    best_scores = np.full((batch.num_rows, k), -inf)
    counts = np.zeros(batch.num_rows, np.int64)
    if shard.num_rows and batch.num_rows:
        (vector_ids, vectors), (query_ids, queries) = _to_numpy_arrays(
            shard
        ), _to_numpy_arrays(batch)
        for block in _split_blocks_by_norm(vector_ids, vectors, block_rows):
            index = build_index(vector_ids[block], vectors[block])
            for row, (query_id, query) in enumerate(zip(query_ids, queries)):
                ids, scores = index.search(
                    query, k, query_id, floor=best_scores[row, -1]
                )
                if len(ids):
                    ids = np.append(best_ids[row, : counts[row]], ids)
                    scores = np.append(best_scores[row, : counts[row]], scores)
                    top = np.lexsort((ids, -scores))[:k]
                    counts[row] = len(top)
                    best_ids[row, : len(top)], best_scores[row, : len(top)] = (
                        ids[top],
                        scores[top],
                    )
    is_filled = np.arange(k) < counts[:, None]
    result_query_ids = np.repeat(batch["vec_id"].to_numpy(), counts)
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": best_ids[is_filled],
            "score": best_scores[is_filled],
        }
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(table.num_rows, -1)


def _split_blocks_by_norm(
    ids: np.ndarray, vectors: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Split row indices into blocks by descending norm, sorting each block by id."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    blocks = np.array_split(
        np.lexsort((ids, -squared_norms)), ceil(len(ids) / block_rows)
    )
    return [block[np.argsort(ids[block])] for block in blocks]


class CollisionIndex:
    """LSH index of sorted projections for one block of vectors, with ``ids`` in ascending order.

    Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate.
    This reduces maximum inner product search to nearest neighbour search for a normalised query.

    Each page of an array has a prefix bitset of the vectors on all earlier pages, so a window of
    any width is the difference of two bitsets.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        miss_rate: float,
        seed: int,
    ):
        self.ids, self.vectors = ids, vectors
        scaled, self.longest = _scale_to_unit_ball(vectors)
        self.scaled = scaled.astype(np.float32)
        self.rounding = 4 * vectors.shape[1] * float(np.finfo(np.float32).eps)
        extra_coord = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        self.directions = _generate_random_directions(
            projections, vectors.shape[1] + 1, seed
        )
        projected = self.directions @ np.column_stack([scaled, extra_coord]).T

        # Offset the arrays into disjoint ranges so that one searchsorted call locates all windows.
        self.reach = np.abs(projected).max() + 1
        self.origins = np.arange(projections) * 3 * self.reach
        order = np.argsort(projected, axis=1, kind="stable")
        page_starts = np.minimum(
            -(np.arange(NUM_PAGES) * -len(ids) // NUM_PAGES), len(ids) - 1
        )
        page_minima = np.take_along_axis(projected, order[:, page_starts], 1)
        self.lowest_on_page = (page_minima + self.origins[:, None]).ravel()
        pages = (np.argsort(order, axis=1) * NUM_PAGES // len(ids)).astype(np.uint8)
        limits = np.arange(NUM_PAGES + 1, dtype=np.uint8)[:, None]
        self.before_page = np.stack(
            [np.packbits(page_ids < limits, axis=1) for page_ids in pages]
        )

        p_collision = 2 * NormalDist().cdf(BUCKET_HALF_WIDTH) - 1
        collision_dist = NormalDist(
            projections * p_collision,
            sqrt(projections * p_collision * (1 - p_collision)),
        )
        self.threshold = min(
            projections, max(1, int(collision_dist.inv_cdf(miss_rate)))
        )
        self.first_radii: dict[int, float] = {}

    def search(
        self, query: np.ndarray, k: int, exclude_id: int, floor: float = -inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors, excluding ``exclude_id``.

        Vectors that score below ``floor`` are dropped, so fewer than ``k`` may be returned.
        """
        if k not in self.first_radii:
            trials = zip(self.vectors[:TRIAL_QUERIES], self.ids)
            radii = (
                self._widen(vector, k, vec_id, INITIAL_RADIUS)[1]
                for vector, vec_id in trials
            )
            self.first_radii[k] = min(radii) or INITIAL_RADIUS
        candidates, _ = self._widen(query, k, exclude_id, self.first_radii[k], floor)
        scores = np.multiply(self.vectors[candidates], query, dtype=np.float64).sum(
            axis=1
        )
        top = np.lexsort((candidates, -scores))[
            : min(k, np.count_nonzero(~(scores < floor)))
        ]
        return self.ids[candidates[top]], scores[top]

    def _widen(
        self,
        query: np.ndarray,
        k: int,
        exclude_id: int,
        initial_radius: float,
        floor: float = -inf,
    ) -> tuple[np.ndarray, float]:
        """Expand the radius and return the top ``k`` indices, with ties, and the final radius."""
        (unit_query,), query_norm = _scale_to_unit_ball(query[None])
        centres = self.directions[:, :-1] @ unit_query
        unverified = self.ids != exclude_id
        candidates = np.empty(0, np.int64)
        scores = np.empty(0, np.float32)
        # Prune only candidates that fall short by more than the float32 rounding tolerance.
        min_score = (
            float(floor) / query_norm / self.longest - self.rounding
            if isfinite(floor)
            else -inf
        )
        radius = 0.0
        while (
            radius < (max_radius := sqrt(max(0, 2 - 2 * min_score)))
            and unverified.any()
        ):
            radius = min(max(radius * RADIUS_GROWTH, initial_radius), max_radius)
            collisions = self._collisions(centres, BUCKET_HALF_WIDTH * radius)
            new_candidates = np.flatnonzero((collisions >= self.threshold) & unverified)
            unverified[new_candidates] = False
            candidates = np.append(candidates, new_candidates)
            scores = np.append(
                scores,
                self.scaled.take(new_candidates, 0) @ unit_query.astype(np.float32),
            )
            if len(candidates) >= k:
                min_score = max(
                    min_score, float(np.partition(scores, -k)[-k]) - self.rounding
                )
            meets_min_score = scores >= np.float64(min_score)
            candidates = candidates[meets_min_score]
            scores = scores[meets_min_score]
        return candidates, radius

    def _collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count how many of the windows around ``centres`` contain each vector."""
        projection_ids = np.arange(len(centres))
        bounds = (centres + [[-half_width], [half_width]]).clip(-self.reach, self.reach)
        low, high = (
            np.searchsorted(self.lowest_on_page, bounds + self.origins)
            - projection_ids * NUM_PAGES
        )
        windows = self.before_page[projection_ids, high]
        windows ^= self.before_page[projection_ids, np.maximum(low - 1, 0)]
        in_window = np.unpackbits(windows, axis=1, count=len(self.ids))
        return in_window.sum(axis=0, dtype=np.min_scalar_type(len(centres)))


def _scale_to_unit_ball(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors divided by their maximum L2 norm, along with that norm."""
    # Scale in two steps to avoid overflow and underflow when squaring.
    max_abs = float(np.abs(vectors).max())
    vectors = np.divide(vectors, max_abs, dtype=np.float64)
    max_norm = float(np.linalg.norm(vectors, axis=1).max())
    return vectors / max_norm, max_abs * max_norm


def _generate_random_directions(count: int, dim: int, seed: int) -> np.ndarray:
    """Generate random directions, orthogonal where possible to reduce collision count variance."""
    rng = np.random.default_rng(seed)
    shape = (dim, min(dim, count))
    bases = [np.linalg.qr(rng.normal(size=shape)).Q.T for _ in range(ceil(count / dim))]
    return np.vstack(bases)[:count] * sqrt(dim)
