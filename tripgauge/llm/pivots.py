"""Exact top-k integer inner product search using a pivot-distance index (Jagadish, Ooi, Tan, Yu and Zhang, 2005).

An extra coordinate maps all vectors onto a sphere, where a higher inner product means a smaller distance (Bachrach et
al., 2014). Vectors are sorted by their nearest pivot and their distance to it, then split into *annuli* with a bounded
row count, so a skewed pivot simply gets more annuli. By the triangle inequality, the distance between a vector and a
query is at least the difference between their distances to a pivot.

Each query first searches its home annulus (the one it falls in), and is then routed only to the annuli that those
results can't prune. Distances are used only for pruning, with a rounding tolerance; scores are compared as integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tripgauge.llm.batches import to_list_array, to_single_row_list_array
from tripgauge.llm.checkpoints import checkpoint_and_release_shuffles
from tripgauge.llm.columns import draw
from tripgauge.llm.vectors import (
    as_matrix,
    get_top_k_per_query,
    filter_finite_vectors,
    assign_query_blocks,
)

# An annulus is scanned in rings of this many rows, starting with the ring closest to the query.
RING_ROWS = 256
# Pruning tolerance: on the unit sphere, the distance error is at most the square root of the rounding error.
MARGIN = 1e-6
NO_SCORE = -(2**63) + 1

_ANNULUS_SCHEMA = "pivot int, inner double, outer double, distances array<double>, ids array<long>, vectors array<long>"


@dataclass(frozen=True)
class Sphere:
    """Projects vectors with ``width`` dimensions and a norm of at most ``radius`` onto the unit sphere."""

    width: int
    radius: float

    def place_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )

    def place_queries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projected queries and their score-to-cosine scale factors. Zero vectors stay zero."""
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1)
        return np.pad(vectors / norms[:, None], [(0, 0), (0, 1)]), 1 / (
            norms * self.radius
        )

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert vectors to a ``width``-column matrix, dropping extra dimensions as they would only multiply zeros."""
        return as_matrix(vectors, self.width)[:, : self.width]


@dataclass(frozen=True)
class PivotIndex:
    """The sphere projection, the pivots, and a DataFrame with one row per annulus."""

    sphere: Sphere
    pivots: np.ndarray
    annuli: DataFrame


def quantize(rows: DataFrame, steps: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` quantized to ``floor(steps * x)`` for rows with an id and a finite vector."""
    return filter_finite_vectors(rows).withColumn(
        "embedding", transform("embedding", lambda x: floor(steps * x))
    )


def _squared_norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return filter_finite_vectors(rows, "long").filter(_squared_norm() < 9e18)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_kmeans(points: np.ndarray, n_clusters: int, rounds: int = 8) -> np.ndarray:
    """Fit centroids with Lloyd's k-means, initialized from the first points. Empty clusters are dropped."""
    centroids = points[:n_clusters]
    for _ in range(rounds):
        labels = _distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def build_pivot_index(
    rows: DataFrame,
    *,
    n_pivots: int = 64,
    annulus_rows: int = 4096,
    sample_rows: int = 8192,
) -> PivotIndex:
    """Build a pivot index over the integer ``embedding`` column, keyed by ``vec_id``.

    Rows are skipped if the id is null, the vector is null or contains a null, or its norm exceeds 3e9 (inner products
    could overflow 64 bits). Zero and empty vectors are indexed, and shorter vectors are zero-padded. Other columns
    are ignored. Empty input produces an index with no annuli.

    Args:
        n_pivots: Maximum number of pivots (cluster centroids). Only affects performance.
        annulus_rows: Maximum number of rows per annulus.
        sample_rows: Maximum number of rows sampled to fit the pivots.
    """
    vectors = _filter_valid_vectors(rows)
    n_rows, width, max_sq_norm = vectors.agg(
        count("*"), F.max(size("embedding")), F.max(_squared_norm())
    ).first()
    sphere = Sphere(width or 1, math.sqrt(max_sq_norm or 1))
    sampled = (
        vectors.filter(draw("vec_id") * n_rows < sample_rows)
        .orderBy(draw("vec_id"))
        .limit(sample_rows)
    )
    sample_points = sphere.place_rows(
        sphere.matrix(sampled.toArrow()["embedding"].combine_chunks())
    )
    pivots = (
        _fit_kmeans(sample_points, n_pivots)
        if len(sample_points)
        else np.zeros((1, sphere.width + 1))
    )

    @arrow_udf("pivot int, distance double")
    def assign_pivot(embeddings: pa.Array) -> pa.Array:
        distances = _distances(sphere.place_rows(sphere.matrix(embeddings)), pivots)
        columns = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(columns, ["pivot", "distance"])

    def split_into_annuli(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot_offsets = np.flatnonzero(
                np.diff(batch["pivot"].to_numpy(), prepend=-1, append=-1)
            )
            for pivot_start, pivot_end in pairwise(pivot_offsets.tolist()):
                for start in range(pivot_start, pivot_end, annulus_rows):
                    yield _build_annulus(
                        batch[start : min(start + annulus_rows, pivot_end)], sphere
                    )

    keyed = checkpoint_and_release_shuffles(
        vectors.withColumn("key", assign_pivot("embedding")).select(
            "key.*", "vec_id", "embedding"
        )
    )
    annuli = keyed.orderBy("pivot", "distance", "vec_id").mapInArrow(
        split_into_annuli, _ANNULUS_SCHEMA
    )
    return PivotIndex(
        sphere,
        pivots,
        checkpoint_and_release_shuffles(
            annuli.withColumn("annulus", monotonically_increasing_id())
        ),
    )


def _build_annulus(rows: pa.RecordBatch, sphere: Sphere) -> pa.RecordBatch:
    distances = rows["distance"].to_numpy()
    return pa.record_batch(
        {
            "pivot": rows["pivot"][:1],
            "inner": distances[:1],
            "outer": distances[-1:],
            "distances": to_single_row_list_array(distances),
            "ids": to_single_row_list_array(rows["vec_id"].to_numpy()),
            "vectors": to_single_row_list_array(sphere.matrix(rows["embedding"])),
        }
    )


def find_top_inner_products(
    index: PivotIndex, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending id. Queries use the same schema and validation rules as indexed rows. Rows with the
    query's own id are excluded, and duplicate indexed rows are not deduplicated. The result is empty if there are no
    queries or no indexed rows.
    """
    sphere, pivots = index.sphere, index.pivots

    @arrow_udf("to_cosine double, distances array<double>")
    def compute_pivot_distances(embeddings: pa.Array) -> pa.Array:
        points, cosine_scale = sphere.place_queries(sphere.matrix(embeddings))
        distances = to_list_array(
            _distances(points, pivots).ravel(), np.arange(len(points) + 1) * len(pivots)
        )
        return pa.StructArray.from_arrays(
            [cosine_scale, distances], ["to_cosine", "distances"]
        )

    projected = assign_query_blocks(_filter_valid_vectors(queries)).withColumn(
        "place", compute_pivot_distances("embedding")
    )
    projected = checkpoint_and_release_shuffles(
        projected.select(
            "query_id", "embedding", "block", "place.*", lit(NO_SCORE).alias("to_beat")
        )
    )
    block_ids = sequence(lit(0), lit(projected.agg(F.max("block")).first()[0] or 0))
    annulus_bounds = index.annuli.select(
        "annulus", "pivot", "inner", "outer", explode(block_ids).alias("block")
    )
    lower_bound = greatest(
        col("inner") - col("distance"), col("distance") - col("outer")
    )

    def join_annulus_bounds(query_df: DataFrame, pivot_filter: Column) -> DataFrame:
        per_pivot = query_df.select(
            "*", posexplode("distances").alias("pivot", "distance")
        ).filter(pivot_filter)
        return per_pivot.drop("distances").join(annulus_bounds, ["pivot", "block"])

    home_candidates = join_annulus_bounds(
        projected, col("distance") == array_min("distances")
    )
    home_annuli = home_candidates.groupBy("query_id").agg(
        F.min(struct(lower_bound, "annulus"))["annulus"].alias("home")
    )
    with_home = checkpoint_and_release_shuffles(
        projected.join(home_annuli, "query_id", "left")
    )
    home_results = checkpoint_and_release_shuffles(
        _search_annuli(index, with_home.withColumn("annulus", col("home")), k)
    )

    kth_scores = home_results.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("kth_score")
    )
    with_threshold = with_home.join(kth_scores, "query_id", "left").withColumn(
        "to_beat", coalesce("kth_score", "to_beat")
    )
    search_radius = (
        sqrt(greatest(2 - 2 * col("to_cosine") * col("to_beat"), lit(0.0))) + MARGIN
    )
    visits = join_annulus_bounds(with_threshold, lit(True)).filter(
        (lower_bound <= search_radius) & ~col("annulus").eqNullSafe(col("home"))
    )
    return get_top_k_per_query(
        home_results.unionByName(_search_annuli(index, visits, k)), desc("score"), k
    )


def _search_annuli(index: PivotIndex, visits: DataFrame, k: int) -> DataFrame:
    """Join each annulus to the queries routed to it, and search it once per query block."""
    sphere, pivots = index.sphere, index.pivots

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for visit in batch.to_struct_array():
                yield _search_annulus(visit, sphere, pivots[visit["pivot"].as_py()], k)

    query_list = collect_list(struct("query_id", "embedding", "to_beat")).alias(
        "queries"
    )
    blocks = (
        visits.groupBy("annulus", "block")
        .agg(query_list)
        .join(index.annuli.hint("merge"), "annulus")
    )
    return blocks.mapInArrow(search_partition, "query_id long, vec_id long, score long")


def _search_annulus(
    visit: pa.StructScalar, sphere: Sphere, pivot: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` in one annulus that meet its threshold, scanning rings in lower-bound order."""
    distances, ids, flat_vectors = (
        visit[name].values.to_numpy() for name in ("distances", "ids", "vectors")
    )
    query_ids, embeddings, initial_thresholds = visit["queries"].values.flatten()
    query_ids = query_ids.to_numpy()
    queries = sphere.matrix(embeddings)
    thresholds = initial_thresholds.to_numpy().copy()
    points, cosine_scale = sphere.place_queries(queries)
    # float64 multiplication is much faster, and is exact as long as every sum stays below 2 ** 53.
    dtype = np.float64 if cosine_scale.min() > 2.0**-52 else np.int64
    queries = queries.astype(dtype)
    vectors = flat_vectors.reshape(len(ids), -1).astype(dtype)

    starts = np.arange(0, len(ids), RING_ROWS)
    query_distances = _distances(points, pivot[None])
    lower_bounds = np.maximum(
        distances[starts] - query_distances,
        query_distances - np.maximum.reduceat(distances, starts),
    )
    best_scores = np.full((len(queries), k), NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    for next_ring, lower_bound in zip(
        np.argsort(lower_bounds, axis=1).T, np.sort(lower_bounds, axis=1).T
    ):
        is_active = (
            lower_bound
            <= np.sqrt(np.maximum(2 - 2 * cosine_scale * thresholds, 0)) + MARGIN
        )
        if not is_active.any():
            break
        for ring in np.unique(next_ring[is_active]):
            query_idx = np.flatnonzero(is_active & (next_ring == ring))
            rows = slice(starts[ring], starts[ring] + RING_ROWS)
            scores = (queries[query_idx] @ vectors[rows].T).astype(np.int64)
            scores[query_ids[query_idx, None] == ids[rows]] = NO_SCORE
            meets_threshold = scores.max(axis=1) >= thresholds[query_idx]
            query_idx = query_idx[meets_threshold]
            candidate_scores = np.hstack(
                [best_scores[query_idx], scores[meets_threshold]]
            )
            candidate_ids = np.hstack(
                [best_ids[query_idx], np.tile(ids[rows], (len(query_idx), 1))]
            )
            top_k_idx = (
                np.arange(len(query_idx))[:, None],
                np.lexsort([candidate_ids, -candidate_scores])[:, :k],
            )
            best_scores[query_idx], best_ids[query_idx] = (
                candidate_scores[top_k_idx],
                candidate_ids[top_k_idx],
            )
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx], best_scores[query_idx, -1]
            )

    result_idx = query_idx, _ = np.nonzero(
        (best_scores > NO_SCORE) & (best_scores >= thresholds[:, None])
    )
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": best_ids[result_idx],
            "score": best_scores[result_idx],
        }
    )
