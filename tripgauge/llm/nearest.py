"""Approximate nearest neighbour search: build an HNSW graph per shard, query each in blocks, and merge the results.

Rows are sharded by a hash of their id, so duplicate vectors and dense clusters can't cause skew. The index is a regular
DataFrame with one row of flat arrays per shard, so it can be persisted and reused.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    collect_list,
    exists,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tripgauge.llm.batches import (
    sizes_to_offsets,
    to_single_row_list_array,
    concat_ranges,
)
from tripgauge.llm.checkpoints import checkpoint_and_release_shuffles
from tripgauge.llm.shards import with_shard
from tripgauge.llm.small_world import BATCH_SIZE, HNSWGraph
from tripgauge.llm.vectors import (
    as_matrix,
    get_top_k_per_query,
    filter_finite_vectors,
    assign_query_blocks,
)

INDEX_SCHEMA = """shard int, degree int, layer_sizes array<long>, neighbours array<int>, vectors array<double>,
    members array<long>, member_offsets array<long>"""


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter(
        exists("embedding", lambda component: component != 0)
    )


def build_hnsw_index(
    df: DataFrame, *, shard_rows: int = 8192, degree: int = 16, beam: int = 80
) -> DataFrame:
    """Build a sharded HNSW index over ``embedding``, keyed by ``vec_id``.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate vectors within a shard share one node, which lists their ids.
    Other columns are ignored, and empty input gives an empty index.

    Args:
        shard_rows: Approximate number of rows per shard.
        degree: Edges per layer for a new node (HNSW ``M``), at least 2. The bottom layer allows twice as many.
        beam: Number of candidates those edges are selected from (HNSW ``efConstruction``).
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")

    def build_shard_index(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        unique_vectors, inverse = np.unique(
            as_matrix(shard["embedding"].combine_chunks()), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        graph = HNSWGraph.build(unique_vectors[permutation], degree, beam)
        nodes = np.argsort(permutation)[inverse]
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "degree": pa.array([degree], pa.int32()),
                "layer_sizes": [[len(layer) for layer in graph.layers]],
                "neighbours": to_single_row_list_array(
                    np.concatenate(graph.layers, axis=None)
                ),
                "vectors": to_single_row_list_array(graph.vectors),
                "members": to_single_row_list_array(ids[np.lexsort([ids, nodes])]),
                "member_offsets": to_single_row_list_array(
                    sizes_to_offsets(np.bincount(nodes))
                ),
            }
        )

    n_shards = max(1, math.ceil(df.count() / shard_rows))
    sharded = with_shard(
        _filter_valid_vectors(df), xxhash64("vec_id"), n_shards, shard_rows
    )
    # Graph construction is compute-heavy relative to its input size, so run one task per shard.
    return checkpoint_and_release_shuffles(
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard_index, INDEX_SCHEMA)
    )


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 10, *, beam: int = 128
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact Euclidean distance, and ties go to the smaller id. Queries follow the same schema and
    filtering rules as indexed rows. A query never matches its own id; a row that was indexed twice can be returned
    twice. The result is empty if either input is empty. A wider ``beam`` improves recall but takes longer.
    """
    blocks = (
        assign_query_blocks(_filter_valid_vectors(queries))
        .groupBy("block")
        .agg(collect_list(struct("query_id", "embedding")))
    )
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    probes = blocks.toDF("block", "queries").withColumn(
        "shard", explode(sequence(lit(0), lit(max_shard_id)))
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in batch.to_struct_array():
                yield from _search_shard(probe, k + 1, max(beam, k + 1))

    candidates = probes.join(index.hint("merge"), "shard").mapInArrow(
        search_batches, "query_id long, vec_id long, score double"
    )
    return get_top_k_per_query(candidates, asc("score"), k)


def _search_shard(
    probe: pa.StructScalar, top_k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    """For each query in a block, yield up to ``top_k`` ids from each of its ``top_k`` nearest nodes, except its own."""
    layer_sizes, neighbours, flat_vectors, members, offsets = (
        probe[name].values.to_numpy()
        for name in (
            "layer_sizes",
            "neighbours",
            "vectors",
            "members",
            "member_offsets",
        )
    )
    query_ids, embeddings = probe["queries"].values.flatten()
    vectors = flat_vectors.reshape(layer_sizes[0], -1)
    queries = as_matrix(embeddings, vectors.shape[1])
    vectors = np.pad(vectors, [(0, 0), (0, queries.shape[1] - vectors.shape[1])])
    graph = HNSWGraph.from_flat(
        vectors, neighbours, layer_sizes, probe["degree"].as_py()
    )

    for start in range(0, len(queries), BATCH_SIZE):
        nodes, distances = graph.search(queries[start : start + BATCH_SIZE], beam)
        ranks = np.lexsort([members[offsets[:-1][nodes]], distances]).argsort(axis=1)
        query_idx, candidate_idx = np.nonzero((ranks < top_k) & (nodes >= 0))
        counts = np.minimum(np.diff(offsets)[nodes[query_idx, candidate_idx]], top_k)
        candidates = {
            "query_id": np.repeat(query_ids.to_numpy()[start + query_idx], counts),
            "vec_id": members[
                concat_ranges(offsets[nodes[query_idx, candidate_idx]], counts)
            ],
            "score": np.repeat(np.sqrt(distances[query_idx, candidate_idx]), counts),
        }
        yield pa.record_batch(candidates).filter(
            candidates["query_id"] != candidates["vec_id"]
        )
