"""Shared vector search utilities: filtering invalid vectors, assigning query blocks and merging partial results."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, lit, pmod, row_number, xxhash64

from tripgauge.llm.checkpoints import checkpoint_and_release_shuffles

# Target number of queries per block. A task searches one index partition with one block at a time.
BLOCK_QUERIES = 4096


def filter_finite_vectors(rows: DataFrame, element_type: str = "double") -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows where either is null or a component is null or non-finite."""
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return rows.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )


def assign_query_blocks(queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``embedding`` and ``block`` per query, keeping the minimum embedding for duplicate ids."""
    unique_queries = queries.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("embedding").alias("embedding")
    )
    unique_queries = checkpoint_and_release_shuffles(unique_queries)
    n_blocks = max(1, math.ceil(unique_queries.count() / BLOCK_QUERIES))
    return unique_queries.withColumn("block", pmod(xxhash64("query_id"), lit(n_blocks)))


def as_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or ``min_width``, whichever is larger."""
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def get_top_k_per_query(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Merge partial results into the top ``k`` per query. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
